"""Whitening of embeddings with distributed block matrices.

Entries are read on a grid of 1/64 (``floor(64 * entry) + 1000000``), so that counts,
sums and deviations are exact integers. The distinct vectors are centred and laid out
as blocks of an MLlib ``BlockMatrix``; its transpose times itself gives the scatter
matrix. The eigenvectors of that small matrix, scaled to unit variance, are the
whitening matrix, and multiplying the blocks of all rows by it projects them.

The scatter is computed block by block: the left factor holds the blocks on its
diagonal, the right one stacks them, so every product is a block of its own and no
task meets more than its share of rows. Only sums of ``d x d`` numbers, for vectors of
``d`` entries, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millguard.llm.storage import keep, read

SCALE, SHIFT, COMPONENTS = 64, 1_000_000, 16
#: Rows of a block.
ROWS = 1024
#: Larger entries leave no exact integers to count with.
LARGEST = float(1 << 40)


def grid_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id and x, the entries on the grid, of every row with a usable vector: not null, and without
    null, non-finite or huge (2**40) entries."""
    entry = F.col("embedding")
    usable = (F.size(entry) > 0) & F.forall(entry, lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False)))
    on_grid = F.transform(entry, lambda c: F.floor(c.cast("double") * SCALE).cast("long") + SHIFT)
    return embeddings.where(usable).select("vec_id", on_grid.alias("x"))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width)


def centred_blocks(vectors: DataFrame, n: int, sums: np.ndarray) -> DataFrame:
    """The rows of ``vectors`` (vec_id, x) minus the mean ``sums / n``, in blocks of up to 1,024 rows.

    Columns: vec_ids and deviations (lists), and the block's values, column by column, filled up with
    zero rows. A deviation beyond 64 bits is null."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.slice(at, ROWS)
                spread = matrix(part.column(1), len(sums)) * n - sums
                exact = (spread.astype(float) ** 2).sum(1) < 2.0**62
                deviations = pa.array((spread * spread).sum(1), pa.int64(), mask=~exact)
                values = np.zeros((ROWS, len(sums)))
                values[: len(part)] = spread / n
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.column(0).to_pylist()], pa.list_(pa.int64())), pa.array([deviations.to_pylist()], pa.list_(pa.int64())), pa.array([values.tobytes("F")])],
                    ["vec_ids", "deviations", "block"],
                )

    return vectors.select(F.col("vec_id").cast("long"), "x").mapInArrow(build, "vec_ids array<long>, deviations array<long>, block binary")


def numbered(blocks: DataFrame) -> DataFrame:
    """``blocks`` with consecutive numbers, written once."""
    rows = keep(blocks, "blocks").rdd.zipWithIndex().map(lambda b: (b[1], *b[0]))
    return keep(blocks.sparkSession.createDataFrame(rows, "number long, vec_ids array<long>, deviations array<long>, block binary"), "numbered_blocks")


def stacked(blocks: DataFrame, width: int, diagonal: bool = False) -> BlockMatrix:
    """The numbered ``blocks`` below each other, or on the diagonal."""
    def place(row) -> tuple[tuple[int, int], DenseMatrix]:
        return (row.number, row.number if diagonal else 0), DenseMatrix(ROWS, width, np.frombuffer(row.block))

    return BlockMatrix(blocks.select("number", "block").rdd.map(place), ROWS, width)


def total(blocks: RDD, measure) -> np.ndarray:
    """The sum of ``measure(array)`` over the blocks of a distributed matrix."""
    return blocks.map(lambda b: measure(b[1].toArray())).treeReduce(lambda a, b: a + b)


def whitened(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row for each usable row of ``embeddings`` (vec_id, embedding) and component, the strongest first.

    The mean and covariance are those of the distinct vectors. Columns: vec_id; component; n, the number
    of distinct vectors; deviation, the squared distance from the mean times n squared; whitened, the
    projection at unit variance; explained, the component's share of all variance; identity_error, the
    largest entry by which the whitened vectors' covariance departs from the identity.

    Rows without a usable vector (see ``grid_vectors``) are left out, as are vectors of another length than
    most. Directions in which the vectors don't vary have no component, so equal vectors or an empty table
    give no rows. A row that comes twice is returned twice."""
    spark = embeddings.sparkSession
    vectors = keep(grid_vectors(embeddings), "grid_vectors")
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    common = vectors.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if common is None:
        return spark.createDataFrame([], schema)
    width = common["width"]
    vectors = vectors.where(F.size("x") == width)
    distinct = keep(vectors.select("x").distinct().withColumn("vec_id", F.lit(0)), "distinct_vectors")
    n, *sums = distinct.agg(F.count("*"), *(F.sum(F.col("x")[k]) for k in range(width))).first()
    sums = np.array(sums, np.int64)

    fitted = numbered(centred_blocks(distinct, n, sums))
    scatter = stacked(fitted, width, diagonal=True).transpose().multiply(stacked(fitted, width))
    covariance = total(scatter.blocks, lambda product: product) / n
    values, directions = np.linalg.eigh(covariance)
    strongest = np.argsort(-values, kind="stable")[:components]
    strongest = strongest[values[strongest] > 1e-12 * max(values[-1], 1e-300) * width]
    if not len(strongest):
        return spark.createDataFrame([], schema)
    scaled = directions[:, strongest] / np.sqrt(values[strongest])
    found = len(strongest)
    whitening = BlockMatrix(spark.sparkContext.parallelize([((0, 0), DenseMatrix(width, found, scaled.ravel("F")))], 1), width, found)

    projected = stacked(fitted, width).multiply(whitening)
    moments = total(projected.blocks, lambda z: np.vstack([z.sum(0), z.T @ z])) / n
    error = float(np.abs(moments[1:] - np.outer(moments[0], moments[0]) - np.eye(found)).max())
    shares = values[strongest] / np.trace(covariance)

    blocks = numbered(centred_blocks(vectors, n, sums))
    results = stacked(blocks, width).multiply(whitening).blocks.map(lambda b: (b[0][0], b[1].toArray().tobytes()))
    results = spark.createDataFrame(results, "number long, projected binary")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, deviations, block in zip(*(batch.column(k) for k in range(3)), strict=True):
                size = len(ids)
                each = pa.array(np.repeat(np.arange(size), found))
                yield pa.RecordBatch.from_arrays(
                    [ids.values.take(each), pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), size)), pa.array(np.full(size * found, n)),
                     deviations.values.take(each), pa.array(np.frombuffer(block.as_py())[: size * found]),
                     pa.array(np.tile(shares, size)), pa.array(np.full(size * found, error))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    return blocks.select("number", "vec_ids", "deviations").join(results, "number").select("vec_ids", "deviations", "projected").mapInArrow(rows, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embeddings table, projected on its 16 strongest components at unit variance."""
    return whitened(read(spark, data_dir, "embeddings"))
