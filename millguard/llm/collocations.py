"""Phrases whose words occur together more often than their parts suggest.

Phrases are counted level by level: first words, then pairs of frequent words, then
frequent pairs with one more word, and so on. At each level the most frequent phrases
are ranked, and the ranks of a phrase and the word behind it are an address in a large
square table. It is cut into tiles of 256 x 256 counters: crowded tiles are counted
directly, with one ``bincount``, sparse ones as sorted coordinates, and so is everything
beyond the ranks. Counts are added up per task before they are shuffled.

A phrase can only be frequent if its beginning and its end are. A bitmap of fixed size
marks the frequent phrases of the level before; it may let others pass, which the counts
rule out, but never hides one. Words are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millguard.llm.storage import keep, read
from millguard.llm.text import BASE, LOWER, SPACE, U64, blocks, mix, utf8, words

LONGEST, LEAST, FIRST, UNKNOWN = 3, 10, 2000, "und"
#: A longer phrase that makes up this share of a phrase's occurrences replaces it.
COVERED = (50, 100)
#: Ranked phrases of a level: 256 tiles of 256.
RANKED = 1 << 16
#: Occurrences from which a tile counts as crowded.
CROWDED = 1 << 12
#: The bitmap's size in words of 64 bits.
SLOTS = 1 << 20
#: Shares in which a language's phrases are ranked.
SHARES = 64
#: Letters in lower case, and every character that ends a piece of text as a line feed.
READ = np.where(np.isin(np.arange(256), list(b".,;:!?\n\v\f\r")), 10, LOWER).astype(np.uint8)


@dataclass
class Level:
    """The frequent phrases of one length: a bitmap of all their keys, and the keys and word ids of
    the ranked ones, with their order by key."""

    bits: np.ndarray
    keys: np.ndarray
    ids: np.ndarray
    order: np.ndarray

    def holds(self, keys: np.ndarray) -> np.ndarray:
        return (self.bits[keys % U64(SLOTS)] >> (keys >> U64(58)) & U64(1)).astype(bool)

    def ranks(self, keys: np.ndarray) -> np.ndarray:
        """The rank of each key, or -1."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        found = self.order[np.searchsorted(self.keys, keys, sorter=self.order).clip(max=len(self.keys) - 1)]
        return np.where(self.keys[found] == keys, found, -1)


def longer(keys: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The keys of phrases with one more word."""
    return mix(keys * U64(BASE) + last)


def tokens(data: np.ndarray, offsets: np.ndarray, langs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each word's key, which depends on its language; its piece of text; its row; and where it starts."""
    data = READ[data]
    hashes, bounds = words(data, offsets)
    starts = ~SPACE[data]
    starts[1:] &= SPACE[data[:-1]]
    heads = offsets[:-1][np.diff(offsets) > 0]
    starts[heads] = ~SPACE[data[heads]]
    starts = np.flatnonzero(starts)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    return mix(hashes ^ langs[row]), np.cumsum(data == 10)[starts] + row, row, starts


def parts(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, list[str]]]:
    """A batch (lang, text) in parts of about 1 MB: bytes, offsets, hashes of the languages and their names."""
    langs = pc.fill_null(batch.column(0), UNKNOWN).to_pylist()
    codes = {lang: xxhash.xxh64_intdigest(lang) for lang in set(langs)}
    hashes = np.array([codes[lang] for lang in langs], U64)
    data, offsets = utf8(batch.column(1))
    for i, j in blocks(offsets):
        yield data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], hashes[i:j], langs[i:j]


def word_counts(documents: DataFrame) -> DataFrame:
    """lang, word, key and total of every word in ``documents`` (lang, text)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, offsets, codes, langs in parts(batch):
                keys, _, row, starts = tokens(data, offsets, codes)
                keys, first, counts = np.unique(keys, return_index=True, return_counts=True)
                blank = np.append(np.flatnonzero(SPACE[READ[data]]), len(data))
                ends = np.minimum(blank[np.searchsorted(blank, starts[first])], offsets[row[first] + 1])
                text = LOWER[data].tobytes()
                found = [text[a:b].decode() for a, b in zip(starts[first], ends, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([langs[r] for r in row[first]], pa.string()), pa.array(found, pa.string()), pa.array(keys.view(np.int64)), pa.array(counts)],
                    ["lang", "word", "key", "total"],
                )

    counted = documents.select("lang", "text").mapInArrow(count, "lang string, word string, key long, total long")
    return counted.groupBy("lang", "word", "key").agg(F.sum("total").alias("total"))


def tile_counts(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of ranks and how often each occurs."""
    tile, place = left >> 8 << 8 | right >> 8, (left & 255) << 8 | right & 255
    crowded = np.flatnonzero(np.bincount(tile, minlength=1 << 16) >= CROWDED)
    number = np.full(1 << 16, -1)
    number[crowded] = np.arange(len(crowded))
    number = number[tile]
    dense = number >= 0
    counters = np.bincount(number[dense] << 16 | place[dense], minlength=len(crowded) << 16)
    full = np.flatnonzero(counters)
    sparse, counts = np.unique(tile[~dense] << 16 | place[~dense], return_counts=True)
    codes = np.concatenate([crowded[full >> 16] << 16 | full & 0xFFFF, sparse])
    return codes >> 24 << 8 | codes >> 8 & 255, (codes >> 16 & 255) << 8 | codes & 255, np.concatenate([counters[full], counts])


def phrase_counts(documents: DataFrame, length: int, vocabulary: Level, shorter: Level) -> DataFrame:
    """The word ids w0, w1, ... and the total of phrases of ``length`` words that may be frequent."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, offsets, codes, _ in parts(batch):
                single, piece, _, _ = tokens(data, offsets, codes)
                if len(single) < length:
                    continue
                keys = single
                for k in range(1, length - 1):
                    keys = longer(keys[:-1], single[k:])
                frequent = shorter.holds(keys)
                at = np.flatnonzero(frequent[:-1] & frequent[1:] & (piece[: len(piece) - length + 1] == piece[length - 1 :]))
                rank = vocabulary.ranks(single)
                left, right = shorter.ranks(keys[at]) if length > 2 else rank[at], rank[at + length - 1]
                ranked = (left >= 0) & (right >= 0)
                begin, end, totals = tile_counts(left[ranked], right[ranked])
                rest = at[~ranked]
                _, first, counts = np.unique(longer(keys[rest], single[rest + length - 1]), return_index=True, return_counts=True)
                ids = np.where(rank >= 0, rank, single.view(np.int64))
                columns = [np.concatenate([shorter.ids[begin, k], ids[rest[first] + k]]) for k in range(length - 1)]
                columns += [np.concatenate([end, ids[rest[first] + length - 1]]), np.concatenate([totals, counts])]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [*names, "total"])

    names = [f"w{k}" for k in range(length)]
    counted = documents.select("lang", "text").mapInArrow(count, ", ".join(f"{c} long" for c in [*names, "total"]))
    return counted.groupBy(*names).agg(F.sum("total").alias("total"))


def level(phrases: DataFrame, length: int, vocabulary: Level | None = None) -> Level:
    """What the next level needs to know of ``phrases`` (words, total) of ``length`` words; of single
    words (key, total) without a ``vocabulary``. Its size is fixed: 8 MB of bits and 65,536 ranks."""
    def keys_of(ids: np.ndarray) -> np.ndarray:
        """The keys of phrases, from the ids of their words: ranks or, beyond these, keys."""
        if vocabulary is None:
            return ids[:, 0].view(U64)
        ranked = (ids >= 0) & (ids < len(vocabulary.keys))
        single = np.where(ranked, vocabulary.keys[np.where(ranked, ids, 0)], ids.view(U64))
        keys = single[:, 0]
        for k in range(1, length):
            keys = longer(keys, single[:, k])
        return keys

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                keys = keys_of(batch.column(0).flatten().to_numpy().reshape(-1, length))
                slots = (keys % U64(SLOTS)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array((U64(1) << (keys >> U64(58))).view(np.int64))], ["slot", "bits"])

    phrases = phrases.select((F.array("key") if vocabulary is None else F.col("words")).alias("ids"), "total")
    marked = phrases.select("ids").mapInArrow(mark, "slot long, bits long").groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow()
    bits = np.zeros(SLOTS, U64)
    bits[marked["slot"].to_numpy()] = marked["bits"].to_numpy().view(U64)
    # The lowest total that at most RANKED phrases reach; phrases have far fewer different totals than words.
    reached = F.sum("count").over(Window.orderBy(F.desc("total")))
    lowest = phrases.groupBy("total").count().withColumn("reached", reached).where(F.col("reached") <= RANKED).agg(F.min("total")).first()[0]
    top = sorted(phrases.where(F.col("total") >= lowest).collect(), key=lambda r: (-r.total, r.ids)) if lowest else []
    ids = np.array([r.ids for r in top], np.int64).reshape(-1, length)
    keys = keys_of(ids)
    return Level(bits, keys, ids if vocabulary else np.arange(len(top))[:, None], np.argsort(keys))


def collocations(documents: DataFrame, longest: int = LONGEST, least: int = LEAST, first: int = FIRST, covered: tuple[int, int] = COVERED) -> DataFrame:
    """The ``first`` phrases of each language in ``documents`` (lang, text), by how closely their words belong together.

    Words are separated by spaces and tabs, and phrases don't cross punctuation or line ends. Phrases have 2 to
    ``longest`` words and occur at least ``least`` times (a). Cut in two, a phrase scores a * a / (l * r) millionths,
    where its parts occur l and r times; its weakest cut counts. A phrase is left out if a longer one around it
    occurs ``covered`` (numerator, denominator) as often.

    Columns: lang, rank, phrase, a, l, r, n (all words of the language) and score. Null texts count as empty and
    null languages as ``und``; repeated rows count each time; other columns are ignored."""
    spark = documents.sparkSession
    every = keep(word_counts(documents), "words")
    frequent = every.where(F.col("total") >= least)
    vocabulary = level(frequent, 1)
    ranks = spark.createDataFrame(list(enumerate(vocabulary.keys.view(np.int64).tolist())), "rank long, key long")
    single = keep(frequent.join(F.broadcast(ranks), "key", "left").select("lang", "word", F.coalesce("rank", "key").alias("id"), "total"), "vocabulary")
    totals, shorter = single.select(F.array("id").alias("words"), "total"), vocabulary
    for length in range(2, longest + 1):
        found = phrase_counts(documents, length, vocabulary, shorter).where(F.col("total") >= least)
        phrases = keep(found.select(F.array(*(f"w{k}" for k in range(length))).alias("words"), "total"), "phrases")
        totals = totals.union(phrases)
        if length < longest:
            shorter = level(phrases, length, vocabulary)

    candidates, size = totals.where(F.size("words") > 1), F.size("words")
    cut = candidates.select("words", F.col("total").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cut = cut.withColumns({"left": F.slice("words", 1, F.col("k")), "right": F.slice("words", F.col("k") + 1, size - F.col("k"))})
    for part, name in (("left", "l"), ("right", "r")):
        cut = cut.join(totals.select(F.col("words").alias(part), F.col("total").alias(name)), part)
    score = F.expr("(1000000 * cast(a as decimal(38, 0)) * a) div (cast(l as decimal(38, 0)) * r)")
    scored = cut.groupBy("words", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("weakest"))
    inside = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda m: F.transform(F.sequence(F.lit(1), size - m + 1), lambda s: F.slice("words", s, m))))
    around = candidates.where(size > 2).select(F.explode(inside).alias("words"), "total").groupBy("words").agg(F.max("total").alias("around"))
    left = scored.join(around, "words", "left").where(F.col("around").isNull() | (F.col("around") * covered[1] < F.col("a") * covered[0]))
    left = left.join(single.select("lang", "id"), F.col("words")[0] == F.col("id")).select("lang", "words", "a", "weakest.score", "weakest.l", "weakest.r")

    spelled = left.select("words", F.posexplode("words").alias("at", "id")).join(single.select("id", "word"), "id").groupBy("words").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("phrase")
    )
    # A language's phrases are ranked in shares first, of which only the best are compared.
    left = left.join(spelled, "words").withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(SHARES)))
    for among in (["lang", "share"], ["lang"]):
        rank = F.row_number().over(Window.partitionBy(*among).orderBy(F.desc("score"), F.desc("a"), "phrase"))
        left = left.withColumn("rank", rank.cast("long")).where(F.col("rank") <= first)
    sizes = every.groupBy(F.col("lang").alias("of")).agg(F.sum("total").alias("n"))
    return left.join(sizes, F.col("lang") == F.col("of")).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 closest phrases of two or three words in each language of the documents table."""
    return collocations(read(spark, data_dir, "documents"))
