"""Fingerprints of the phrases that a Lempel-Ziv parse finds in a document.

The parse reads word by word and cuts a phrase as soon as it is new, so that
phrases get longer where a text repeats itself, as in compression. The phrase
set is summed up by one-permutation minimum hashing: two fingerprints agree in
about the share of phrases that their documents have in common.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millguard.llm.storage import read
from millguard.llm.text import U64, blocks, mix, utf8, words

#: Places of a fingerprint, of 16 bits each.
PLACES = 128
MASK = (1 << 60) - 1
TEXTS, LIKENESSES = ("edited_sha256", "fingerprint", "edited_fingerprint"), ("near_edited", "near_next")


def parse(codes: list[int], phrases: set[int], phrase: int = 0) -> int:
    """Continue a parse over the hashes of further words; returns the open phrase."""
    add = phrases.add
    for code in codes:
        phrase = (phrase * 1000003 ^ code) & MASK
        if phrase not in phrases:
            add(phrase)
            phrase = 0
    return phrase


def signature(phrases: set[int]) -> np.ndarray:
    """The least hash in each place; a place without one borrows from the next that has one.
    Without phrases it is empty."""
    if not phrases:
        return np.zeros(0, ">u2")
    hashes = np.sort(mix(np.fromiter(phrases, U64, len(phrases))))
    place = (hashes >> U64(57)).astype(np.int64)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    least = ((hashes[first] >> U64(41)) & U64(0xFFFF)).astype(np.int64)
    lender = np.searchsorted(place[first], np.arange(PLACES)) % len(first)
    distance = (place[first][lender] - np.arange(PLACES)) % PLACES
    return ((least[lender] + distance * 40503) & 0xFFFF).astype(">u2")


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The share of places that agree; two empty signatures are alike, one is like no other."""
    return float((a == b).mean()) if len(a) and len(b) else float(len(a) == len(b))


def compare_parses(texts: list[str], edited: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The signatures of each text and of its edited version. What both begin with is parsed once."""
    data, offsets = utf8(pa.array([t for pair in zip(texts, edited, strict=True) for t in pair], pa.large_string()))
    for i, j in blocks(offsets[::2]):
        start = offsets[2 * i]
        codes, bounds = words(data[start : offsets[2 * j]], offsets[2 * i : 2 * j + 1] - start, wide=True)
        codes >>= U64(4)
        for k in range(0, len(bounds) - 1, 2):
            a, b = codes[bounds[k] : bounds[k + 1]], codes[bounds[k + 1] : bounds[k + 2]]
            size = min(len(a), len(b))
            differ = a[:size] != b[:size]
            same = int(differ.argmax()) if differ.any() else size
            phrases: set[int] = set()
            phrase = parse(a[:same].tolist(), phrases)
            other = phrases.copy()
            parse(a[same:].tolist(), phrases, phrase)
            parse(b[same:].tolist(), other, phrase)
            yield signature(phrases), signature(other)


def fingerprint(documents: DataFrame, ranges: int | None = None) -> DataFrame:
    """Fingerprints of ``documents`` (doc_id, text; null: empty) and of an edited version,
    whose last third of code points gives way to as many from the start of the next
    document, in descending order of doc_id and from the last on to the first.

    Documents are dealt out by ranges of doc_id and read in order, so that neighbours
    meet without ranking the table; each range also gets the first document of the
    next one. Of rows that repeat a doc_id, each follows the other. Returns one row
    per document: doc_id, n_chars, edited_sha256, fingerprint and edited_fingerprint
    (hexadecimal, empty for a text without words), near_edited and near_next."""
    ranges = ranges or int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4
    documents = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    cuts = sorted({int(x) for x in documents.approxQuantile("doc_id", [k / ranges for k in range(1, ranges)], 0.2 / ranges)}) or [0]
    reach = F.aggregate(F.array(*map(F.lit, cuts)), F.lit(0), lambda n, cut: n + (cut <= F.col("doc_id")).cast("int"))
    placed = documents.withColumn("range", -reach)
    heads = [(r["range"], r["head"]) for r in placed.groupBy("range").agg(F.max("doc_id").alias("head")).orderBy("range").collect()]
    follows = [(head, before) for (_, head), (before, _) in zip(heads, [*heads[-1:], *heads[:-1]], strict=True)]
    borrowed = F.broadcast(documents.sparkSession.createDataFrame(follows, "head long, before int"))  # one row per range
    places = F.filter(F.array(
        F.struct("range", F.lit(False).alias("extra")), F.struct(F.col("before").alias("range"), F.lit(True).alias("extra"))
    ), lambda p: p["range"].isNotNull())
    dealt = (
        placed.join(borrowed, F.col("doc_id") == F.col("head"), "left").select("doc_id", "text", F.inline(places))
        .repartition(ranges, "range").sortWithinPartitions("range", "extra", F.desc("doc_id"))
    )

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []  # the last row so far, whose next document is yet to come
        for batch in batches:
            for part in range(0, batch.num_rows, 500):
                rows = held + list(zip(*(c.to_pylist() for c in batch.slice(part, 500).columns), strict=True))
                held = rows[-1:]
                if len(rows) > 1:
                    yield compare(rows)

    def compare(rows: list[tuple]) -> pa.RecordBatch:
        """Results for all rows but the last, which is only the next document of the one before."""
        texts = [text for _, text, _, _ in rows]
        edited = [a[: len(a) - len(a) // 3] + b[: len(a) // 3] for a, b in zip(texts, texts[1:], strict=False)]
        found = list(compare_parses(texts, [*edited, texts[-1]]))
        out = [
            (doc_id, len(text), hashlib.sha256(new.encode()).hexdigest(), own.tobytes().hex(), other.tobytes().hex(), likeness(own, other), likeness(own, after))
            for (doc_id, text, _, extra), new, (own, other), (after, _) in zip(rows, edited, found, found[1:], strict=False) if not extra
        ]
        schema = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), *((c, pa.string()) for c in TEXTS), *((c, pa.float64()) for c in LIKENESSES)])
        return pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True)) for row in out], schema)

    return dealt.mapInArrow(
        follow, "doc_id long, n_chars long, " + ", ".join([*(f"{c} string" for c in TEXTS), *(f"{c} double" for c in LIKENESSES)])
    )


def phrase_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how an edit and a neighbour compare."""
    return fingerprint(read(spark, data_dir, "documents"))
