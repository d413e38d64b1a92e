"""Exact, repeatable sampling, splitting, ranking and augmentation.

All randomness is a hash of (seed, purpose, key) (see
:mod:`millguard.functions.randomness`), so results do not depend on how the
data is partitioned or on task retries. None of these operators sends a
whole group, a whole label or the whole table through one task.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millguard.functions.numeric import r2, to_celsius
from millguard.functions.randomness import HASH_BITS, hash_bits, unit_uniform

SPLIT_BUCKET_BITS = 16
INDEX_BUCKETS = 1 << 10


def stratified_split(df: DataFrame, key: str, label: str, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Adds ``split`` ('test' or 'train'): for each label with n rows exactly
    floor(test_share * n + 0.5) rows are 'test', namely those with the smallest
    hash of (seed, key), ties broken by key.

    A window partitioned by label alone would put almost every row in one task
    (labels are few and skewed). Instead rows are bucketed by the top 16 bits
    of their hash; a table of at most labels x 65,536 bucket counts locates, per
    label, the bucket where the cut falls and how many of its rows are still
    needed. Only the rows of that bucket are ranked, to find the last 'test' row;
    all others are compared with it where they lie."""
    h = hash_bits(seed, "split", F.col(key))
    staged = df.withColumn("_h", h).withColumn("_b", F.shiftright(F.col("_h"), HASH_BITS - SPLIT_BUCKET_BITS))
    counts = staged.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_n"))
    by_label = Window.partitionBy(label)
    upto = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    cut = (
        counts.withColumn("_total", F.sum("_n").over(by_label))
        .withColumn("_cum", F.sum("_n").over(upto))
        .withColumn("_target", F.floor(F.col("_total") * F.lit(test_share) + F.lit(0.5)))
        .where((F.col("_cum") >= F.col("_target")) & (F.col("_cum") - F.col("_n") < F.col("_target")))
        .select(label, F.col("_b").alias("_cut_b"), (F.col("_target") - (F.col("_cum") - F.col("_n"))).alias("_need"))
    )
    inside = staged.select(label, "_b", "_h", key).join(F.broadcast(cut), label).where(F.col("_b") == F.col("_cut_b"))
    ranked = inside.withColumn("_r", F.row_number().over(Window.partitionBy(label).orderBy("_h", key)))
    last = ranked.where(F.col("_r") == F.col("_need")).select(label, F.struct("_h", F.col(key).alias("_k")).alias("_last"))
    joined = staged.join(F.broadcast(last), on=label, how="left")
    is_test = F.struct("_h", F.col(key).alias("_k")) <= F.col("_last")
    return joined.withColumn(
        "split", F.when(F.coalesce(is_test, F.lit(False)), F.lit("test")).otherwise(F.lit("train"))
    ).drop("_h", "_b", "_last")


def sample_rows(df: DataFrame, key: str, n: int = 10, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) distinct rows: those with the n smallest hashes of
    (seed, key). Plans as a distributed top-n, never a full sort."""
    h = hash_bits(seed, "sample", F.col(key))
    return df.withColumn("_h", h).orderBy("_h", key).limit(n).drop("_h")


def dense_index(df: DataFrame, key: str, out: str = "row_index", buckets: int = INDEX_BUCKETS) -> DataFrame:
    """Adds ``out`` = 0, 1, 2, ... in ascending order of the unique integral ``key``.

    Rows are bucketed at approximate quantiles of the key, so a few keys far from
    the rest leave the buckets even; a small table of bucket
    counts gives each bucket's starting offset and rows are numbered within
    their bucket. No single-task window over the data."""
    edges = df.approxQuantile(key, [i / buckets for i in range(1, buckets)], 0.5 / buckets)
    if not edges:
        return df.withColumn(out, F.lit(None).cast("bigint"))
    splits = [-math.inf, *sorted(set(edges)), math.inf]
    bucketed = Bucketizer(splits=splits, inputCol="_key", outputCol="_ib", handleInvalid="skip")
    staged = bucketed.transform(df.withColumn("_key", F.col(key).cast("double"))).drop("_key")
    offsets = (
        staged.groupBy("_ib").agg(F.count(F.lit(1)).alias("_c"))
        .withColumn(
            "_off",
            F.coalesce(F.sum("_c").over(Window.orderBy("_ib").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        )
        .drop("_c")
    )
    within = Window.partitionBy("_ib").orderBy(key)
    return (
        staged.join(F.broadcast(offsets), "_ib")
        .withColumn(out, (F.col("_off") + F.row_number().over(within) - 1).cast("bigint"))
        .drop("_ib", "_off")
    )


def space_timestamps(df: DataFrame, key: str, start=None, step_seconds: int = 3, out: str = "timestamp_utc") -> DataFrame:
    """Stamp the i-th row in ``key`` order (from 0) with start + step_seconds * i.
    ``start`` None means the time the job runs. Uses :func:`dense_index`, so no
    single task numbers the whole table."""
    base = F.current_timestamp() if start is None else F.lit(start).cast("timestamp")
    indexed = dense_index(df, key, "_i")
    return indexed.withColumn(out, F.timestamp_add("SECOND", F.col("_i") * F.lit(step_seconds), base)).drop("_i")


def jitter(col: Column, key: Column, name: str, amplitude: float = 0.05, seed: int = 42) -> Column:
    """col + e with e uniform in [-amplitude, amplitude), drawn from (seed, name, key)."""
    e = (F.lit(2.0) * unit_uniform(seed, name, key) - F.lit(1.0)) * F.lit(amplitude)
    return col + e


def jittered_celsius(kelvin: str, key: str, name: str, amplitude: float = 0.05, seed: int = 42) -> Column:
    """r2(kelvin - 273.15 + e): a noisy Celsius reading at two decimals."""
    return r2(jitter(to_celsius(F.col(kelvin)), F.col(key), name, amplitude, seed))


def masked(key: Column, name: str, rate: float = 0.01, seed: int = 42) -> Column:
    """True with probability ``rate``, decided by (seed, name, key) only."""
    return unit_uniform(seed, name, key) < F.lit(rate)
