"""Language identification with error-correcting output codes.

Every language has a codeword of +1 and -1. One binary classifier a bit tells
from byte trigrams whether a text's language has +1 there. Decoding compares
the classifiers' margins with all codewords, weighing each bit by how well it
tells that language apart, and picks the codeword of least loss, so that a
few wrong bits are corrected. A text without a clear winner is ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millguard.llm.storage import keep, read
from millguard.llm.text import blocks, utf8

BUCKETS = 1 << 15
UNKNOWN = "und"
#: Letters in lower case; other ASCII counts as a space. Bytes of other scripts stay.
FOLD = np.array([b | 32 if chr(b).isalpha() and b < 128 else b if b >= 128 else 32 for b in range(256)], np.uint32)


def trigrams(data: np.ndarray) -> np.ndarray:
    """The hashed trigram that begins at each byte; the last two are padded."""
    b = np.append(FOLD[data], np.array([32, 32], np.uint32))
    return ((b[:-2] * np.uint32(0x9E3779B1) + b[1:-1] * np.uint32(0x85EBCA77) + b[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(17)).astype(np.int32)


def codewords(languages: int) -> np.ndarray:
    """One row of +1 and -1 per language. Up to six languages get every distinct way
    to part them in two, more get random columns, about 10 log2 of their number."""
    if languages <= 6:
        columns = range(1, 1 << (languages - 1))
        return np.array([[1 if i == 0 or not c >> (i - 1) & 1 else -1 for c in columns] for i in range(languages)])
    bits = int(np.ceil(10 * np.log2(languages)))
    draw = np.random.default_rng(languages)
    while True:
        codes = draw.choice([-1, 1], (languages, bits))
        same = codes @ codes.T
        if (same - np.diag(np.diag(same))).max() <= bits // 2 and (abs(codes.sum(0)) < languages).all():
            return codes


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray  # language x bit
    weights: np.ndarray  # trigram bucket x bit: log-odds of +1
    trust: np.ndarray  # language x bit: weight of the bit's loss


def fit(documents: DataFrame, most_languages: int = 256) -> LanguageModel:
    """Learn from all rows of ``documents`` (text, lang) with a language.

    Trigrams are counted where the rows lie; one table of languages by hashed
    trigrams comes to the driver, whose size doesn't depend on the rows. More than
    ``most_languages`` distinct values are refused. Without rows the model
    knows no language."""
    labelled = documents.where("lang is not null").select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            langs = batch.column(0).dictionary_encode()
            names, codes = langs.dictionary.to_pylist(), langs.indices.to_numpy()
            for i, j in blocks(offsets):
                part = data[offsets[i] : offsets[j]]
                owner = np.repeat(codes[i:j], np.diff(offsets[i : j + 1]))
                counts = np.bincount(owner.astype(np.int64) * BUCKETS + trigrams(part), minlength=len(names) * BUCKETS)
                for name, row in zip(names, counts.reshape(-1, BUCKETS), strict=True):
                    found[name] = found.get(name, 0) + row
        for name, row in found.items():
            some = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(some), pa.string()), pa.array(some, pa.int32()), pa.array(row[some], pa.int64())], ["lang", "bucket", "n"])

    totals = keep(labelled.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")), "trigram_counts")
    languages = [row.lang for row in totals.select("lang").distinct().limit(most_languages + 1).collect()]
    if len(languages) > most_languages:
        raise ValueError(f"more than {most_languages} languages; raise most_languages if they are real")
    languages.sort()
    counts = np.zeros((len(languages), BUCKETS))
    table = totals.toArrow()
    place = {name: i for i, name in enumerate(languages)}
    counts[[place[x] for x in table["lang"].to_pylist()], table["bucket"].to_numpy()] = table["n"].to_numpy()
    share = (counts + 0.05) / (counts + 0.05).sum(1, keepdims=True)
    codes = codewords(len(languages)) if len(languages) > 1 else np.ones((len(languages), 0))
    plus, minus = (codes > 0).astype(float), (codes < 0).astype(float)
    weights = np.log((share.T @ plus) / plus.sum(0)) - np.log((share.T @ minus) / minus.sum(0))
    trust = np.maximum(codes * (share @ weights), 1e-6)
    return LanguageModel(languages, codes, weights.astype(np.float32), trust / trust.sum(1, keepdims=True) if codes.size else trust)


def identify(documents: DataFrame, model: LanguageModel, clear: float = 0.6) -> DataFrame:
    """lang_pred, score and ambiguous beside all columns of ``documents`` but those names.

    ``score`` is the share of the winner among all languages, ``ambiguous`` a score
    below ``clear``. Null texts and texts without a letter are ``und`` with score 0,
    as is everything when the model knows no language."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    own = [c for c in documents.columns if c not in ("lang_pred", "score", "ambiguous", "_letters")]
    rows = documents.select(*own, F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("_letters"))
    text = rows.columns.index("text")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            data, offsets = utf8(batch.column(text))
            margins = np.zeros((batch.num_rows, known.codes.shape[1]))
            for i, j in blocks(offsets, 1 << 19):
                full = i + np.flatnonzero(np.diff(offsets[i : j + 1]))
                if len(full):
                    found = known.weights[trigrams(data[offsets[i] : offsets[j]])]
                    margins[full] = np.add.reduceat(found, offsets[full] - offsets[i], axis=0, dtype=np.float64)
            size = np.maximum(np.diff(offsets), 1)[:, None]
            margins = margins / size * np.minimum(size, 200) ** 0.5
            loss = np.stack([np.logaddexp(0, -margins * c) @ t for c, t in zip(known.codes, known.trust, strict=True)], 1) if known.languages else np.zeros((len(size), 1))
            share = np.exp(8 * (loss.min(1, keepdims=True) - loss))
            score = 1 / share.sum(1)
            letters = np.array(batch.column(-1).to_numpy(zero_copy_only=False), bool) & bool(known.languages)
            best = loss.argmin(1)
            names = [known.languages[b] if ok else UNKNOWN for b, ok in zip(best, letters, strict=True)]
            score = np.where(letters, score, 0.0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(names, pa.string()), pa.array(score), pa.array(letters & (score < clear))],
                [*own, "lang_pred", "score", "ambiguous"],
            )

    schema = documents.select(*own).schema.add("lang_pred", "string").add("score", "double").add("ambiguous", "boolean")
    return rows.mapInArrow(predict, schema)


def held_out(doc_id: str = "doc_id"):
    """A quarter of all documents, by a checksum of the id, for measuring accuracy."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from those not held out."""
    documents = read(spark, data_dir, "documents")
    model = fit(documents.where(~held_out()))
    return identify(documents.select("doc_id", "text"), model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous")
