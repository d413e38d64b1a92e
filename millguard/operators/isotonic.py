"""Isotonic regression: the closest function that never falls, for tables of any length."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millguard.session import ship_package, work_dir


def pool(rows: list[int], hits: list[int]) -> list[list[int]]:
    """Merge neighbours until the share of hits never falls from one block to the next.

    Returns (first index, rows, hits) of each block. Shares are compared as whole numbers."""
    blocks: list[list[int]] = []
    for at, (n, k) in enumerate(zip(rows, hits, strict=True)):
        while blocks and blocks[-1][2] * n >= k * blocks[-1][1]:
            at, before, some = blocks.pop()
            n, k = n + before, k + some
        blocks.append([at, n, k])
    return blocks


def _pooled(points: DataFrame) -> DataFrame:
    """``points`` (x, rows, hits), sorted within their partitions, each with its block there: its
    first x (``block``), block_rows and block_hits; and ``range``, the partition's first x."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [batch for batch in batches if len(batch)]
        if not parts:
            return
        whole = pa.Table.from_batches(parts)
        x = whole["x"].to_pylist()
        blocks = pool(whole["rows"].to_pylist(), whole["hits"].to_pylist())
        ends = [b[0] for b in blocks[1:]] + [len(x)]
        of = [k for k, (b, end) in enumerate(zip(blocks, ends, strict=True)) for _ in range(end - b[0])]
        whole = whole.append_column("block", pa.array([x[blocks[k][0]] for k in of], pa.float64()))
        for name, place in (("block_rows", 1), ("block_hits", 2)):
            whole = whole.append_column(name, pa.array([blocks[k][place] for k in of], pa.int64()))
        yield from whole.append_column("range", pa.array([x[0]] * len(x), pa.float64())).to_batches(10_000)

    return points.mapInArrow(merge, "x double, rows long, hits long, block double, block_rows long, block_hits long, range double")


def isotonic(points: DataFrame) -> DataFrame:
    """Adds ``fitted`` to ``points`` (x, rows, hits; each x once): of all functions of x that never
    fall, the one closest to the shares hits / rows by squared distance over all rows.

    Violating neighbours are merged within ranges of x first, then across them. Only blocks
    whose share isn't clearly above all ranges before and below all ranges after can
    still merge; they go through the second, single task, and the rest is final."""
    spark, path = points.sparkSession, work_dir(points.sparkSession, "isotonic")
    ship_package(spark)
    typed = points.select(F.col("x").cast("double"), F.col("rows").cast("long"), F.col("hits").cast("long"))
    _pooled(typed.repartitionByRange("x").sortWithinPartitions("x")).write.parquet(path)
    merged = spark.read.parquet(path)
    share = F.col("block_hits") / F.col("block_rows")
    blocks = merged.where(F.col("x") == F.col("block")).select("range", "block", "block_rows", "block_hits", share.alias("share"))
    in_order = Window.orderBy("range")  # one row for each partition
    spans = blocks.groupBy("range").agg(F.min("share").alias("low"), F.max("share").alias("high")).select(
        "range",
        F.coalesce(F.max("high").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(-1.0)).alias("before"),
        F.coalesce(F.min("low").over(in_order.rowsBetween(1, Window.unboundedFollowing)), F.lit(2.0)).alias("after"),
    )
    final = (F.col("share") > F.col("before") + 1e-12) & (F.col("share") < F.col("after") - 1e-12)
    left = blocks.join(F.broadcast(spans), "range").where(~final)
    left = left.select(F.col("block").alias("x"), F.col("block_rows").alias("rows"), F.col("block_hits").alias("hits"))
    again = _pooled(left.repartition(1).sortWithinPartitions("x")).select(
        F.col("x").alias("_block"), (F.col("block_hits") / F.col("block_rows")).alias("_share")
    )
    return merged.join(again, F.col("block") == F.col("_block"), "left").select("x", "rows", "hits", F.coalesce("_share", share).alias("fitted"))
