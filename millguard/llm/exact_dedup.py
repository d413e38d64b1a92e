"""Exact duplicates against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest. A batch is reduced
to one row per digest, anti-joined with the index by sort-merge join (the
index side needs no shuffle), and what is new is appended, so a batch costs in
proportion to its own size plus one sorted read of the index.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millguard.llm.storage import read
from millguard.session import work_dir

WHITE_SPACE = r"[\x20\x09-\x0D]+"


class DigestIndex:
    """One row per distinct text: digest, keep_id, group_size.

    ``path`` is a shared folder; an index left there by an earlier session is
    continued, with the same number of buckets. One writer at a time."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark, self.path, self.buckets = spark, path, buckets
        self.table = f"digest_index_{uuid.uuid4().hex}"
        spark.sql(
            f"CREATE TABLE {self.table} (digest STRING, keep_id BIGINT, group_size BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def add(self, documents: DataFrame) -> DataFrame:
        """Enter the texts of ``documents`` (doc_id, text) and say which rows stay.

        Texts are equal when they agree after white space is deleted; null counts
        as empty. Of equal texts in a batch the longest original stays, then the
        smallest doc_id; a text that the index already holds keeps its earlier row.
        Returns doc_id, keep_id, group_size (equal rows in the batch that brought
        the text), kept and text_sha256, one row per input row."""
        text = F.coalesce("text", F.lit(""))
        rows = documents.select(
            "doc_id",
            F.sha2(F.regexp_replace(text, WHITE_SPACE, ""), 256).alias("digest"),
            F.length(text).alias("n"),
        )
        groups = rows.groupBy("digest").agg(
            F.min(F.struct(-F.col("n"), "doc_id"))["doc_id"].alias("keep_id"),
            F.count("*").alias("group_size"),
        )
        new = groups.join(self.spark.table(self.table).hint("merge"), "digest", "left_anti")
        (
            new.repartition(self.buckets, "digest")
            .write.bucketBy(self.buckets, "digest").sortBy("digest")
            .format("parquet").mode("append").saveAsTable(self.table)
        )
        # Read by path, so that the join may split a digest that many rows share.
        index = self.spark.read.schema(self.spark.table(self.table).schema).parquet(self.path)
        return rows.join(index, "digest").select(
            "doc_id", "keep_id", "group_size",
            (F.col("doc_id") == F.col("keep_id")).alias("kept"),
            F.col("digest").alias("text_sha256"),
        )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates within the documents table, entered into a new index."""
    return DigestIndex(spark, work_dir(spark, "digest_index")).add(read(spark, data_dir, "documents"))
