"""Packing token sequences without padding and without mixing documents.

A document's tokens are cut into pieces whose lengths are powers of two, the
largest first (13 tokens: 8, 4, 1). Every piece is a training sequence of its
own; batches are drawn from one length at a time, so nothing is padded and no
attention crosses documents.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millguard.llm.storage import read

#: How the vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"
PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary"


@functools.cache
def encoder(folder: str):
    """text -> token ids of the byte-level vocabulary byte_bpe_50k in ``folder``.

    The rank file gives the same ids as the JSON file at about a third of the time;
    only texts that spell the special token go through the latter."""
    import tiktoken
    from tokenizers import Tokenizer

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    full = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))

    def encode(text: str) -> list[int]:
        if SPECIAL in text:
            return full.encode(text, add_special_tokens=False).ids
        return fast.encode_ordinary(text)

    return encode


def binary_lengths(tokens: int, longest: int) -> list[int]:
    """``longest`` as often as it fits, then the powers of two that sum to the rest."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << k for k in range(longest.bit_length() - 2, -1, -1) if rest >> k & 1]


def pack(documents: DataFrame, tokenizer_dir: str, longest: int = 2048, end_id: int = 1) -> DataFrame:
    """The training sequences of ``documents`` (doc_id, text), one row each.

    Every text (null: empty) is encoded and closed with ``end_id``. Returns doc_id,
    start (the document's tokens before the piece), length (a power of two up to
    ``longest``, itself one), doc_tokens, ids (little-endian unsigned 32-bit),
    sequence_id and offset (always 0: a piece fills its sequence). Repeated rows
    are packed once each, under sequence ids of their own."""
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_dir)
        for batch in batches:
            rows, size = [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.array([*encode(text.as_py() or ""), end_id], "<u4")
                start = 0
                for length in binary_lengths(len(ids), longest):
                    rows.append((doc_id, start, length, len(ids), ids[start : start + length].tobytes()))
                    start += length
                size += len(ids)
                if size >= 1 << 20:
                    yield as_batch(rows)
                    rows, size = [], 0
            if rows:
                yield as_batch(rows)

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64()] * 4 + [pa.binary()]
        names = ["doc_id", "start", "length", "doc_tokens", "ids"]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    pieces = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)
    return pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


def write_by_length(sequences: DataFrame, path: str) -> None:
    """Store sequences in one folder per length, for a loader that batches equal lengths."""
    sequences.write.partitionBy("length").parquet(path)


def packed_pieces(documents: DataFrame) -> DataFrame:
    """Where each piece lies, with a checksum of its token ids in place of the ids."""
    return pack(documents, os.environ["TOKENIZER_DIR"]).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return packed_pieces(read(spark, data_dir, "documents"))
