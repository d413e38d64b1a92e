"""Deleting lines that an earlier line of the corpus repeats, up to one edited word.

Lines are compared as sequences of words, or of characters in scripts without
spaces. Two of them are within one edit if one
becomes the other by changing, inserting or deleting a word. Then deleting the
edited word from the longer one, or from both, gives the same sequence: every
line emits its deletion variants as hashed keys, equal keys meet, and a line
goes when an earlier one meets it and the edit distance holds. Each key carries
its earliest line only, so a key that very many lines share costs a minimum,
not pairs.

Two such lines also agree in their first or last half. Lines that share no half
with another are left out before the variants are made.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millguard.llm.storage import keep, read
from millguard.llm.text import BASE, SPACE, SPACELESS, U64, SpanHashes, blocks, mix, spaceless, utf8, words


@dataclass(frozen=True)
class Rules:
    """Which repeats are no chance. With ``Rules(least_words=1, words_for_edit=1)`` every line with a word counts.

    Lines of ``least_words`` or more always count. Shorter ones count with ``long`` characters besides
    spaces, or with ``least_characters`` if they are in ``common`` documents. Lines of fewer than
    ``words_for_edit`` words must be repeated exactly: one changed word mostly makes another statement."""

    least_words: int = 4
    long: int = 16
    least_characters: int = 8
    common: int = 20
    words_for_edit: int = 8


WORD = rf"[^\x20\x09-\x0D][^\x20\x09-\x0D{SPACELESS}]*"


def line_offsets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the lines of all rows begin, with the end of the last, and how many each row has."""
    breaks = np.flatnonzero(data == 10)
    row = np.searchsorted(offsets, breaks, "right") - 1
    starts = np.concatenate([offsets[:-1], breaks + 1])
    order = np.lexsort((starts, np.concatenate([np.arange(len(offsets) - 1), row])))
    return np.append(starts[order], offsets[-1]), 1 + np.bincount(row, minlength=len(offsets) - 1)


def _lines(batches: Iterator[pa.RecordBatch], rules: Rules) -> Iterator[pa.RecordBatch]:
    """Each line's number of words, hash, whether it is too long to repeat by chance, whether it
    is new in its document, and hashes of its halves; see half lengths below."""
    for batch in batches:
        data, offsets = utf8(batch.column(1))
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for i, j in blocks(offsets):
            part, near = data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
            starts, lines = line_offsets(part, near)
            codes, bounds = words(part, starts, begins=spaceless(part))
            size, first, end = np.diff(bounds), bounds[:-1], bounds[1:]
            number = np.arange(len(size)) - np.repeat(np.cumsum(lines) - lines, lines)
            characters = np.diff(np.append(0, np.cumsum(~SPACE[part] & (part & 0xC0 != 0x80)))[starts])
            long = (size >= rules.least_words) | (characters >= rules.least_characters)
            size, first, end = size[long], first[long], end[long]
            certain = (size >= rules.least_words) | (characters[long] >= rules.long)
            hashes = SpanHashes(codes)
            whole, row = hashes.of(first, end), np.repeat(np.arange(i, j), lines)[long]
            new = np.zeros(len(whole), bool)
            new[np.unique(mix(whole + row.astype(U64) * U64(BASE)), return_index=True)[1]] = True
            halves = []
            for shorter in (size, size - 1):  # the other line may have a word less
                half = shorter // 2
                tag = (2 * shorter).astype(U64)
                halves += [mix(hashes.of(first, first + half) + tag), mix(hashes.of(end - half, end) + tag + U64(1))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (ids[row], number[long], size, whole.view(np.int64), certain, new, *(h.view(np.int64) for h in halves))],
                ["doc_id", "line", "words", "whole", "certain", "new", "h0", "h1", "h2", "h3"],
            )


def _variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys of each line (doc_id, line, text): itself (role 0), itself without each word
    (role 1), and the latter with the word's place, which equals that of a line in which
    only this word differs (role 2)."""
    for batch in batches:
        data, offsets = utf8(batch.column(2))
        for i, j in blocks(offsets, 1 << 18):
            part = data[offsets[i] : offsets[j]]
            codes, bounds = words(part, offsets[i : j + 1] - offsets[i], begins=spaceless(part))
            hashes, size = SpanHashes(codes), np.diff(bounds)
            row = np.repeat(np.arange(j - i), size)
            gap = np.arange(len(row)) + bounds[0]
            without = hashes.without(bounds[row], gap, bounds[row + 1])
            place = mix(without + (gap - bounds[row] + 1).astype(U64) * U64(BASE))
            keys = np.concatenate([hashes.of(bounds[:-1], bounds[1:]), without, place])
            rows = pa.array(np.concatenate([np.arange(j - i), row, row]) + i)
            roles = np.repeat(np.arange(3, dtype=np.int32), [j - i, len(row), len(row)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), pa.array(roles), batch.column(0).take(rows), batch.column(1).take(rows)], ["key", "role", "doc_id", "line"]
            )


def within_one_edit(a, b):
    """Whether two arrays of words are at most one changed, inserted or deleted word apart."""
    short, long = F.when(F.size(a) <= F.size(b), a).otherwise(b), F.when(F.size(a) <= F.size(b), b).otherwise(a)
    differ = F.filter(F.sequence(F.lit(0), F.size(long) - 1), lambda i: ~F.get(short, i).eqNullSafe(F.get(long, i)))
    at = F.coalesce(F.get(differ, F.lit(0)), F.size(long)) + 2  # slice() counts from 1; skip the edited word
    rest = F.when(F.size(short) == F.size(long), F.slice(short, at, F.size(short))).otherwise(F.slice(short, at - 1, F.size(long)))
    return (F.size(long) - F.size(short) <= 1) & (rest == F.slice(long, at, F.size(long)))


def repeated_lines(documents: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """doc_id and lines: the numbers (from 0) of lines in ``documents`` (doc_id, text) that an
    earlier line, by doc_id and number, repeats, whether or not the earlier line stays. Lines of
    few words must be repeated exactly, longer ones may have one word changed, inserted
    or deleted; ``rules`` draws the lines. Documents without such lines have no row.

    Each doc_id stands for one text: repeated rows are fine, but of different texts under one
    doc_id, each would lose the lines found in the other."""
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    halves = ["h0", "h1", "h2", "h3"]
    lines = keep(documents.mapInArrow(lambda batches: _lines(batches, rules), "doc_id long, line long, words long, whole long, certain boolean, new boolean, " + ", ".join(f"{h} long" for h in halves)), "lines")
    at = F.struct("doc_id", "line")
    firsts = lines.groupBy("whole").agg(F.min(at).alias("first"), F.count("*").alias("n"), F.max("certain").alias("certain"), F.count_if("new").alias("documents"))
    firsts = firsts.where((F.col("n") > 1) & (F.col("certain") | (F.col("documents") >= rules.common))).select("whole", "first")
    exact = lines.join(firsts, "whole").where(at != F.col("first")).select("doc_id", "line")

    distinct = lines.where(F.col("words") >= rules.words_for_edit).groupBy("whole", *halves).agg(F.min(at).alias("first"))
    by_half = distinct.select("first", F.explode(F.array(*halves)).alias("half"))
    shared = by_half.groupBy("half").agg(F.min("first").alias("low"), F.max("first").alias("high")).where("low <> high").select("half")
    wanted = by_half.join(shared, "half", "left_semi").select("first.*").distinct().groupBy("doc_id").agg(F.collect_list("line").alias("lines"))
    candidates = keep(
        documents.join(wanted, "doc_id")
        .select("doc_id", F.split("text", "\n").alias("text"), F.explode("lines").alias("line"))
        .select("doc_id", "line", F.get("text", F.col("line").cast("int")).alias("text")), "candidate_lines",
    )
    variants = candidates.mapInArrow(_variants, "key long, role int, doc_id long, line long")
    earliest = variants.groupBy("key").agg(*(F.min(F.when(F.col("role") == r, at)).alias(f"r{r}") for r in range(3)), F.count("*").alias("n")).where("n > 1")
    other = F.when(F.col("role") == 0, F.col("r1")).when(F.col("role") == 1, F.col("r0")).otherwise(F.col("r2"))
    met = variants.join(earliest, "key").select("doc_id", "line", other.alias("earlier")).where(F.col("earlier") < at)
    met = met.groupBy("doc_id", "line").agg(F.min("earlier").alias("earlier"))
    spelled = candidates.select("doc_id", "line", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"))
    before = spelled.select(F.struct("doc_id", "line").alias("earlier"), F.col("words").alias("earlier_words"))
    near = met.join(spelled, ["doc_id", "line"]).join(before, "earlier").where(within_one_edit(F.col("words"), F.col("earlier_words")))
    return exact.union(near.select("doc_id", "line")).groupBy("doc_id").agg(F.collect_list("line").alias("lines"))


def remove_lines(documents: DataFrame, repeated: DataFrame) -> DataFrame:
    """``documents`` with their text without the lines in ``repeated`` (doc_id, lines), and
    n_removed. Other texts, null included, stay as they are."""
    names = [c for c in documents.columns if c not in ("n_removed", "_lines")]
    text = names.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed = [], []
            for value, lines in zip(batch.column(text), batch.column(len(names)), strict=True):
                gone, value = set(lines.as_py() or ()), value.as_py()
                texts.append("\n".join(x for k, x in enumerate(value.split("\n")) if k not in gone) if gone else value)
                removed.append(len(gone))
            columns = batch.columns[:-1]
            columns[text] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array(removed, pa.int64())], [*names, "n_removed"])

    joined = documents.select(*names).join(repeated.withColumnRenamed("lines", "_lines"), "doc_id", "left").select(*names, "_lines")
    return joined.mapInArrow(cut, documents.select(*names).schema.add("n_removed", "long"))


def line_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without repeated lines."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    return remove_lines(documents, repeated_lines(documents))
