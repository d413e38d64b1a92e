"""Near duplicates by SimHash, compared exactly in tiles.

A document's fingerprint has a bit for each bit of a 64-bit hash: it is set if most
of the document's three-word shingles have it set. Documents are linked when their
fingerprints differ in at most ``radius`` bits.

Fingerprints are compared in tiles, by exclusive-or and bit counts. Cut into
``radius // 2 + 1`` pieces, two linked fingerprints have a piece that differs in one
bit at most. A tile holds the fingerprints whose piece has the same population counts
in each of its groups of four bits. Tiles whose counts differ by more than one bit can't
hold such a pair and never meet; of the others, the one with fewer bits visits the other.
That skips more than 99.9% of all comparisons without losing a link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millguard.llm.components import components
from millguard.llm.near_dedup import whole_cells
from millguard.llm.storage import keep, read
from millguard.llm.text import U64

SHINGLE, SEED, RADIUS = 3, 42, 3
#: Rows of a tile that are compared in one task; larger tiles are dealt out in pairs of parts.
PART = 4096


def fingerprint(text: bytes) -> int:
    """The SimHash of ``text`` as a signed 64-bit number; 0 if it has no words."""
    words = text.lower().split()
    if not words:
        return 0
    width = min(SHINGLE, len(words))
    n, bits = len(words) - width + 1, np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):  # a long text's shingles are never all in memory
        shingles = zip(*(words[at + k : min(at + (1 << 16), n) + k] for k in range(width)), strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles], U64)
        bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * bits > n, bitorder="little").view(np.int64)[0])


def fingerprints(documents: DataFrame) -> DataFrame:
    """doc_id and fingerprint of every row of ``documents`` (doc_id, text)."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "").cast(pa.large_binary())
            found = pa.array([fingerprint(t.as_py()) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["doc_id", "fingerprint"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(compute, "doc_id long, fingerprint long")


def tiled(distinct: DataFrame, radius: int) -> DataFrame:
    """Each row of ``distinct`` (first, fingerprint) in its own tiles (``home``) and in those it visits."""
    pieces = np.array_split(np.arange(16), radius // 2 + 1)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch.column(1).to_numpy().view(U64)
            counts = np.bitwise_count(codes[:, None] >> (4 * np.arange(16, dtype=U64)) & U64(15)).astype(np.int64)
            for number, piece in enumerate(pieces):
                home = (counts[:, piece] << 3 * np.arange(len(piece))).sum(1) | number << 48
                yield pa.RecordBatch.from_arrays([pa.array(home), pa.array(np.ones(len(home), bool)), *batch.columns], names)
                for place, group in enumerate(piece):
                    room = np.flatnonzero(counts[:, group] < 4)
                    rows = [c.take(pa.array(room)) for c in batch.columns]
                    yield pa.RecordBatch.from_arrays([pa.array(home[room] + (1 << 3 * place)), pa.array(np.zeros(len(room), bool)), *rows], names)

    names = ["tile", "home", "first", "fingerprint"]
    return distinct.select("first", "fingerprint").mapInArrow(deal, "tile long, home boolean, first long, fingerprint long")


def joining_links(codes: np.ndarray, home: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Pairs of rows of one tile that differ in at most ``radius`` bits, at least one of them at
    home there: as many as it takes to join all rows that such pairs connect."""
    group, own = np.arange(len(codes)), np.flatnonzero(home)
    step = max(1, (1 << 20) // len(codes))
    for at in range(0, len(own), step):
        rows = own[at : at + step]
        close = np.bitwise_count(codes[rows, None] ^ codes) <= radius
        for k in np.flatnonzero(close.sum(1) > 1):
            partners = np.flatnonzero(close[k])
            partners = partners[group[partners] != group[rows[k]]]
            if len(partners):
                joined, one_each = np.unique(group[partners], return_index=True)
                yield from ((int(rows[k]), int(p)) for p in partners[one_each])
                group[np.isin(group, joined)] = group[rows[k]]


def close_links(distinct: DataFrame, radius: int) -> DataFrame:
    """Edges a, b that connect all rows of ``distinct`` (first, fingerprint) within ``radius`` bits of each other."""
    tiles = tiled(distinct, radius)
    # With two pieces there are at most 2 * 5**8 tiles, whatever the number of documents.
    large = tiles.groupBy("tile").agg(F.ceil(F.count("*") / PART).alias("parts")).where("parts > 1")
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    met = F.filter(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda other: other != part)
    dealt = tiles.join(F.broadcast(large) if radius in (2, 3) else large, "tile", "left").select(
        "tile", "home", "first", "fingerprint", part.alias("part"), F.explode_outer(met).alias("other")
    )
    cell = F.when(F.col("part").isNull(), F.col("tile")).otherwise(F.xxhash64("tile", F.least("part", "other"), F.greatest("part", "other")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_cells(batches):
            cells, first, codes = (batch.column(k).to_numpy() for k in (0, 2, 3))
            home = batch.column(1).to_numpy(zero_copy_only=False)
            starts = np.flatnonzero(np.append(True, cells[1:] != cells[:-1]))
            ends = np.append(starts[1:], len(cells))
            worth = (ends - starts > 1) & np.logical_or.reduceat(home, starts)
            edges = [
                (first[s + i], first[s + j]) for s, e in zip(starts[worth], ends[worth], strict=True)
                for i, j in joining_links(codes[s:e].view(U64), home[s:e], radius)
            ]
            yield pa.RecordBatch.from_arrays([pa.array([e[n] for e in edges], pa.int64()) for n in (0, 1)], ["a", "b"])

    cells = dealt.select(cell.alias("cell"), "home", "first", "fingerprint")
    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "a long, b long")


def close_groups(documents: DataFrame, radius: int = RADIUS) -> DataFrame:
    """doc_id, fingerprint (16 hexadecimal digits) and component_id for every row of ``documents`` (doc_id, text).

    A component's id is its smallest doc_id. Texts without words, null texts included,
    have fingerprint zero and are linked like any other; shorter texts than three words
    are one shingle. A row that comes twice is returned twice; a null doc_id takes part
    in no group but that of its own fingerprint. Other columns are ignored."""
    found = keep(fingerprints(documents), "fingerprints")
    distinct = keep(found.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct_fingerprints")
    groups = components(keep(close_links(distinct.where("first is not null"), radius), "close_links"))
    labels = distinct.join(groups, F.col("first") == F.col("node"), "left").select("fingerprint", F.coalesce("component", "first").alias("component_id"))
    return found.join(labels, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def similar_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents in the documents table with close fingerprints."""
    return close_groups(read(spark, data_dir, "documents"))
