"""Comparing what was published with what was logged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

READING = ["machine_id", "timestamp_utc"]


def audit(topic: DataFrame, log: DataFrame) -> DataFrame:
    """The readings (machine_id, timestamp_utc) that ``topic`` and ``log`` don't hold equally often.

    The scorer writes to both, and either write can fail. Problems: 'lost' (never logged),
    'partly lost' (logged too rarely), 'repeated' (logged too often), 'unpublished' (only
    logged). Rows without a machine or a time can't be told apart and are left out."""
    def counts(rows: DataFrame, name: str) -> DataFrame:
        return rows.dropna(subset=READING).groupBy(*READING).agg(F.count("*").alias(name))

    published, logged = (F.coalesce(c, F.lit(0).cast("long")) for c in ("published", "logged"))
    both = counts(topic, "published").join(counts(log, "logged"), READING, "full").withColumns({"published": published, "logged": logged})
    problem = F.when(F.col("logged") == 0, "lost").when(F.col("published") == 0, "unpublished").when(F.col("logged") > F.col("published"), "repeated")
    return both.where("published <> logged").select(*READING, "published", "logged", problem.otherwise("partly lost").alias("problem"))
