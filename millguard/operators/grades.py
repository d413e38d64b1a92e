"""Product quality grades and per-grade failure summaries."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millguard.session import ship_package


def _clean_grade(value):
    if value is None:
        return None
    text = unicodedata.normalize("NFKC", value).strip().upper()
    return text or None


@F.pandas_udf(T.StringType())
def normalize_grade(types: pd.Series) -> pd.Series:
    """NFKC (full-width letters become ASCII), trim white space, upper-case;
    empty or missing is NULL. Spark has no NFKC built-in, so this is a small
    vectorized helper; callers apply it to distinct values only."""
    return types.map(_clean_grade)


def failure_summary_by_grade(unique: DataFrame) -> DataFrame:
    """Records, failures and failure rate per normalized product grade.

    Counts are first taken per raw ``type`` string (partial aggregation, a
    handful of distinct values), the Python normalizer runs on that small
    table only, and the counts are then summed per grade."""
    ship_package(unique.sparkSession)
    per_raw = unique.groupBy("type").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("machine_failure") == 1).alias("failures"),
    )
    return (
        per_raw.withColumn("grade", normalize_grade(F.col("type")))
        .groupBy("grade")
        .agg(F.sum("records").cast("bigint").alias("records"), F.sum("failures").cast("bigint").alias("failures"))
        .withColumn("failure_rate", F.col("failures").cast("double") / F.col("records").cast("double"))
    )
