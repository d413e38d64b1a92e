"""Removing passages that occur more than once in the corpus, to the byte.

A longest-previous-factor array says for every position how long a match there
is at a smaller position. Sorting all suffixes of a corpus for it would move
each byte many times, so suffixes are first dealt out: the least hash among the
substrings of ANCHOR bytes in a window of ``length`` bytes names the window's
group, equal windows fall into one group, and neighbouring windows mostly share
theirs. Groups with one member hold nothing repeated; runs of windows that agree
as a whole are settled by their hash. Only the rest, where repeated passages
begin and end, is put into suffix order. Groups too large for one task's memory are
dealt out again there, window by window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millguard.llm.storage import keep, read
from millguard.llm.text import BASE, BYTE_CODES, U64, SpanHashes, blocks, utf8

ANCHOR = 64
#: Bytes of text that are put into suffix order at once. Larger groups are dealt out by window.
SORTED = 1 << 21


def least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    return np.minimum(values[: len(values) - (width - span)], values[width - span :]) if width > span else values


def window_runs(data: np.ndarray, offsets: np.ndarray, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows of one group: start, number of windows, group, hash of
    the whole run, and whether the run repeats a window within itself."""
    if len(data) < length:
        return tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, U64, U64, bool))
    hashes = SpanHashes(BYTE_CODES[data])
    group = least_in_windows(hashes.of(slice(0, len(data) - anchor + 1), slice(anchor, None)), length - anchor + 1)
    # Windows that reach over the end of a text don't count.
    whole = np.zeros(len(group) + 1, np.int8)
    sizes = np.diff(offsets)
    full = sizes >= length
    np.add.at(whole, offsets[:-1][full], 1)
    np.add.at(whole, offsets[1:][full] - length + 1, -1)
    whole = np.cumsum(whole[:-1]).astype(bool)
    new = np.ones(len(group), bool)
    new[1:] = (group[1:] != group[:-1]) | (whole[1:] != whole[:-1])
    new[offsets[:-1][full]] = True
    number = np.cumsum(new) - 1
    own = hashes.of(slice(0, len(group)), slice(length, None)) + number.astype(U64) * U64(BASE)
    order = np.sort(own)
    again = order[1:][order[1:] == order[:-1]]
    starts = np.flatnonzero(new)
    periodic = np.zeros(len(starts), bool)
    if len(again):
        periodic[number[np.isin(own, again)]] = True
    ends = np.append(starts[1:], len(group))
    kept = whole[starts]
    starts, ends = starts[kept], ends[kept]
    return starts, ends - starts, group[starts], hashes.of(starts, ends + length - 1), periodic[kept]


def matches(texts: list[bytes], windows: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each of the first ``windows[i]`` positions of every text, whether an earlier and
    whether a later position starts the same ``length`` bytes.

    Suffixes are ordered by their first ``length`` bytes, by prefix doubling, and then by
    position. The previous smaller position with a long enough match is then the one
    just before, if it has the same prefix; the next larger one is just behind."""
    data = np.frombuffer(b"".join(texts) + bytes(length + 8), np.uint8)
    size = len(data) - length - 8
    rank = np.zeros(len(data), U64)
    for k in range(8):
        rank[: size + length] |= data[k : k + size + length].astype(U64) << U64(8 * (7 - k))
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    heads = np.repeat(np.cumsum(lengths) - lengths - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())
    prefix, known = rank[heads], min(8, length)
    if length < 8:
        prefix >>= U64(8 * (8 - length))
    while known < length:
        rank, step = _ranks(rank), min(known, length - known)
        if known + step == length:  # the last comparison needs the windows' own suffixes only
            prefix = rank[heads] << U64(32) | rank[heads + step]
        else:
            rank[:-step] = rank[:-step] << U64(32) | rank[step:]
            rank[-step:] <<= U64(32)
        known += step
    order = np.argsort(prefix, kind="stable")
    same = prefix[order][1:] == prefix[order][:-1]
    earlier, later = np.zeros(len(heads), bool), np.zeros(len(heads), bool)
    earlier[order[1:]], later[order[:-1]] = same, same
    return earlier, later


def _ranks(values: np.ndarray) -> np.ndarray:
    """The place of each value among the distinct values."""
    order = np.argsort(values)
    ordered = values[order]
    ranks = np.empty(len(values), U64)
    ranks[order] = np.cumsum(np.append(False, ordered[1:] != ordered[:-1]))
    return ranks


def repeated_windows(documents: DataFrame, length: int, first_stays: bool) -> DataFrame:
    """doc_id, start and windows (1) of every window in the ``spans`` of ``documents``
    (doc_id, text, spans) that another one equals, or an earlier one with ``first_stays``.
    Windows meet by their own hash, so a group of any size is spread over all tasks."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            ids = batch.column(0).to_numpy()
            for i, j in blocks(offsets, 1 << 17):
                hashes = SpanHashes(BYTE_CODES[data[offsets[i] : offsets[j]]])
                spans = [(k, s["start"], s["windows"]) for k, found in enumerate(batch.column(2)[i:j].to_pylist(), i) for s in found]
                row, first, windows = np.array(spans, np.int64).reshape(-1, 3).T
                start = np.repeat(first - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())
                row = np.repeat(row, windows)
                at = start + offsets[row] - offsets[i]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (hashes.of(at, at + length).view(np.int64), ids[row], start)], ["window", "doc_id", "start"])

    windows = keep(documents.select("doc_id", "text", "spans").mapInArrow(hashed, "window long, doc_id long, start long"), "windows")
    at = F.struct("doc_id", "start")
    shared = windows.groupBy("window").agg(F.min(at).alias("first"), F.count("*").alias("n")).where("n > 1")
    found = windows.join(shared, "window")
    return (found.where(at != F.col("first")) if first_stays else found).select("doc_id", "start", F.lit(1).cast("long").alias("windows"))


def repeated_spans(documents: DataFrame, length: int = 200, first_stays: bool = True) -> DataFrame:
    """doc_id and spans: runs of byte positions in ``documents`` (doc_id, text) at which a
    repeated string of ``length`` bytes starts. With ``first_stays`` its first occurrence,
    in order of doc_id and position, isn't listed. Matches lie within single documents;
    documents without any have no row."""
    anchor = min(ANCHOR, (length + 1) // 2)
    documents = documents.select(F.col("doc_id").cast("long"), "text")

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for i, j in blocks(offsets, 1 << 17):  # its arrays stay in the processor's cache
                near = offsets[i : j + 1] - offsets[i]
                start, windows, group, whole, periodic = window_runs(data[offsets[i] : offsets[j]], near, length, anchor)
                row = np.searchsorted(near, start, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (ids[i:j][row], start - near[row], windows, group.view(np.int64), whole.view(np.int64), periodic)],
                    ["doc_id", "start", "windows", "group", "whole", "periodic"],
                )

    found = documents.mapInArrow(runs, "doc_id long, start long, windows long, group long, whole long, periodic boolean")
    in_order = Window.partitionBy("group").orderBy("whole", "doc_id", "start")
    together = Window.partitionBy("group")
    before = F.coalesce(F.lag("whole").over(in_order) == F.col("whole"), F.lit(False))
    after = F.coalesce(F.lead("whole").over(in_order) == F.col("whole"), F.lit(False))
    marked = found.select("*", before.alias("before"), after.alias("after")).withColumn(
        "several", F.min("whole").over(together) != F.max("whole").over(together)
    )
    marked = keep(marked.select(
        "doc_id", "start", "windows", "group",
        (F.col("before") if first_stays else F.col("before") | F.col("after")).alias("copied"),
        (~F.col("before") & (F.col("several") | F.col("periodic"))).alias("open"),
    ).where("copied or open"), "window_runs")

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            rows, size = [], 0
            for doc_id, at, spans in zip(batch.column(0).to_pylist(), offsets, batch.column(2).to_pylist(), strict=False):
                for s in spans:
                    rows.append((s["group"], doc_id, s["start"], s["windows"], data[at + s["start"] : at + s["start"] + s["windows"] + length - 1].tobytes()))
                    size += s["windows"] + length
                if size > SORTED:
                    yield _batch(rows, OPEN)
                    rows, size = [], 0
            if rows:
                yield _batch(rows, OPEN)

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if size > SORTED and row[0] != rows[-1][0]:
                    yield settle(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[4])
        if rows:
            yield settle(rows)

    def settle(rows: list[tuple]) -> pa.RecordBatch:
        windows = np.array([r[3] for r in rows])
        earlier, later = matches([r[4] for r in rows], windows, length)
        hit = np.concatenate([[False], earlier if first_stays else earlier | later, [False]])
        edge = np.zeros(len(hit), bool)
        edge[np.cumsum(windows)[:-1] + 1] = True  # a run of hits ends with its row
        starts = np.flatnonzero(hit[1:-1] & (~hit[:-2] | edge[1:-1]))
        ends = np.flatnonzero(hit[1:-1] & (~hit[2:] | edge[2:])) + 1
        row = np.searchsorted(np.cumsum(windows), starts, "right")
        skipped = np.cumsum(windows) - windows
        ids, first = np.array([r[1] for r in rows]), np.array([r[2] for r in rows])
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (ids[row], first[row] + starts - skipped[row], ends - starts)], ["doc_id", "start", "windows"])

    span = F.struct("start", "windows", "group")
    unsettled = marked.where("open")
    large = keep(unsettled.groupBy("group").agg(F.sum(F.col("windows") + length - 1).alias("size")).where(F.col("size") > SORTED).select("group"), "large_groups")
    opened = unsettled.join(large, "group", "left_anti").groupBy("doc_id").agg(F.collect_list(span).alias("spans"))
    sorted_out = (
        documents.join(opened, "doc_id").mapInArrow(texts, ", ".join(f"{n} {k}" for n, k in OPEN))
        .repartition("group").sortWithinPartitions("group", "doc_id", "start")
        .mapInArrow(sort, "doc_id long, start long, windows long")
    )
    every = marked.where("copied").select("doc_id", "start", "windows").union(sorted_out)
    if large.take(1):
        spans = unsettled.join(large, "group", "left_semi").groupBy("doc_id").agg(F.collect_list(span).alias("spans"))
        every = every.union(repeated_windows(documents.join(spans, "doc_id"), length, first_stays))
    return every.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("spans"))


OPEN = [("group", "long"), ("doc_id", "long"), ("start", "long"), ("windows", "long"), ("text", "binary")]


def _batch(rows: list[tuple], columns: list[tuple[str, str]]) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(zip(*rows, strict=True), columns, strict=True)], [n for n, _ in columns])


CLEANED = [("doc_id", "long"), ("n_bytes", "long"), ("n_removed", "long"), ("n_spans", "long"), ("kept", "binary")]


def remove_spans(documents: DataFrame, spans: DataFrame, length: int = 200) -> DataFrame:
    """Cut every byte out of ``documents`` that a string at one of ``spans`` covers.

    Returns doc_id, n_bytes, n_removed, n_spans (gaps) and kept, the bytes that are left,
    for every document; null texts are empty. A cut may part a character, so ``kept``
    is binary."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            rows, size = [], 0
            for k, (doc_id, found) in enumerate(zip(batch.column(0).to_pylist(), batch.column(2), strict=True)):
                text = data[offsets[k] : offsets[k + 1]]
                cover = np.zeros(len(text) + 1, np.int64)
                for s in found.as_py() or ():
                    cover[s["start"]] += 1
                    cover[s["start"] + s["windows"] + length - 1] -= 1
                gone = np.cumsum(cover)[:-1] > 0
                gaps = int((gone & ~np.append(False, gone[:-1])).sum()) if len(text) else 0
                rows.append((doc_id, len(text), int(gone.sum()), gaps, text[~gone].tobytes()))
                size += len(text)
                if size > SORTED:
                    yield _batch(rows, CLEANED)
                    rows, size = [], 0
            if rows:
                yield _batch(rows, CLEANED)

    return (
        documents.select(F.col("doc_id").cast("long"), "text").join(spans, "doc_id", "left")
        .mapInArrow(cut, ", ".join(f"{n} {k}" for n, k in CLEANED))
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without any passage of 200 bytes that occurs twice."""
    documents = read(spark, data_dir, "documents")
    cleaned = remove_spans(documents, repeated_spans(documents, first_stays=False))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
