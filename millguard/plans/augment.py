"""Splitting, sampling and the augmentations used to replay readings as telemetry."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millguard.functions.encode import encode_json
from millguard.functions.numeric import nan_to_null, r2, to_celsius
from millguard.operators import sampling
from millguard.plans.readings import COMPLETE_CONDITION, UNIQUE_READINGS_CTE
from millguard.sources.readings import eligible_readings, read_readings, unique_readings

SEED = 42
# Default emission time for telemetry built from a table, so the job is repeatable.
DEFAULT_AT = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)

# Equivalent SQL (DuckDB), used to test these jobs. hv(tag) is the 52-bit draw for (seed 42, tag, udi).
def _hv(tag: str) -> str:
    return f"('0x' || substr(md5(concat_ws(':', '42', '{tag}', CAST(udi AS VARCHAR))), 1, 13))::BIGINT"


def _u(tag: str) -> str:
    return f"({_hv(tag)}::DOUBLE / 4503599627370496.0::DOUBLE)"


STRATIFIED_SPLIT_SQL = f"""
WITH {UNIQUE_READINGS_CTE},
e AS (SELECT udi, machine_failure FROM u WHERE {COMPLETE_CONDITION} AND machine_failure IS NOT NULL),
r AS (
  SELECT udi, machine_failure,
         row_number() OVER (PARTITION BY machine_failure ORDER BY {_hv('split')}, udi) AS rn,
         count(*) OVER (PARTITION BY machine_failure) AS n
  FROM e
)
SELECT udi, machine_failure,
       CASE WHEN rn <= floor(n * 0.2::DOUBLE + 0.5::DOUBLE) THEN 'test' ELSE 'train' END AS split
FROM r
"""

SAMPLE_READINGS_SQL = f"""
WITH {UNIQUE_READINGS_CTE}
SELECT * FROM u WHERE {COMPLETE_CONDITION}
ORDER BY {_hv('sample')}, udi
LIMIT 10
"""

JITTER_TEMPERATURES_SQL = f"""
WITH {UNIQUE_READINGS_CTE}
SELECT udi,
  round_even(((CASE WHEN isnan(air_temperature_k) THEN NULL ELSE air_temperature_k END - 273.15::DOUBLE)
    + (2.0::DOUBLE * {_u('air_temperature_c')} - 1.0::DOUBLE) * 0.05::DOUBLE) * 100, 0) / 100 AS air_temperature_c,
  round_even(((CASE WHEN isnan(process_temperature_k) THEN NULL ELSE process_temperature_k END - 273.15::DOUBLE)
    + (2.0::DOUBLE * {_u('process_temperature_c')} - 1.0::DOUBLE) * 0.05::DOUBLE) * 100, 0) / 100 AS process_temperature_c
FROM u
"""

MASK_TOOL_WEAR_SQL = f"""
WITH {UNIQUE_READINGS_CTE}
SELECT udi,
       CASE WHEN {_u('tool_wear_min')} < 0.01::DOUBLE THEN NULL ELSE tool_wear_min END AS tool_wear_min,
       ({_u('tool_wear_min')} < 0.01::DOUBLE AND tool_wear_min IS NOT NULL) AS masked
FROM u
"""


def split_readings(readings: DataFrame, test_share: float = 0.2, seed: int = SEED) -> DataFrame:
    """Eligible unique readings (five sensors and label present) with ``split``."""
    return sampling.stratified_split(
        eligible_readings(readings, labeled=True), "udi", "machine_failure", test_share, seed
    )


def telemetry_fields(at: Column, amplitude: float | None, mask_rate: float | None,
                     seed: int = SEED) -> list[Column]:
    """The ten telemetry fields of each reading stamped ``at``; noise and dropped
    wear values are applied when ``amplitude`` / ``mask_rate`` are given."""
    if amplitude is None:
        air = r2(to_celsius(F.col("air_temperature_k")))
        process = r2(to_celsius(F.col("process_temperature_k")))
    else:
        air = sampling.jittered_celsius("air_temperature_k", "udi", "air_temperature_c", amplitude, seed)
        process = sampling.jittered_celsius("process_temperature_k", "udi", "process_temperature_c", amplitude, seed)
    wear = F.col("tool_wear_min")
    if mask_rate is not None:
        wear = F.when(~sampling.masked(F.col("udi"), "tool_wear_min", mask_rate, seed), wear)
    return [
        at.cast("timestamp").alias("timestamp_utc"),
        F.col("udi").alias("machine_id"),
        F.col("product_id"),
        F.col("type"),
        air.alias("air_temperature_c"),
        process.alias("process_temperature_c"),
        F.col("rotational_speed_rpm"),
        r2(nan_to_null(F.col("torque_nm"))).alias("torque_nm"),
        wear.cast("bigint").alias("tool_wear_min"),
        F.col("machine_failure").alias("failure_target"),
    ]


MESSAGE_FIELDS = [
    "timestamp_utc", "machine_id", "product_id", "type", "air_temperature_c", "process_temperature_c",
    "rotational_speed_rpm", "torque_nm", "tool_wear_min", "failure_target",
]


def with_message(df: DataFrame) -> DataFrame:
    """Adds ``value``: the ten telemetry fields as one UTF-8 JSON object."""
    return df.withColumn("value", encode_json(*[F.col(c) for c in MESSAGE_FIELDS]))


# Jobs ---------------------------------------------------------------------

def stratified_split(spark: SparkSession, data_dir: str, test_share: float = 0.2, seed: int = SEED) -> DataFrame:
    """80/20 split of eligible readings per label, repeatable for a seed."""
    return split_readings(read_readings(spark, data_dir), test_share, seed).select("udi", "machine_failure", "split")


def sample_readings(spark: SparkSession, data_dir: str, n: int = 10, seed: int = SEED) -> DataFrame:
    """Exactly n complete unique readings without replacement (all if fewer)."""
    return sampling.sample_rows(eligible_readings(read_readings(spark, data_dir)), "udi", n, seed)


def jitter_temperatures(spark: SparkSession, data_dir: str, amplitude: float = 0.05, seed: int = SEED) -> DataFrame:
    """Both temperatures in Celsius with bounded repeatable noise, at two decimals."""
    unique = unique_readings(read_readings(spark, data_dir))
    return unique.select(
        "udi",
        sampling.jittered_celsius("air_temperature_k", "udi", "air_temperature_c", amplitude, seed).alias("air_temperature_c"),
        sampling.jittered_celsius("process_temperature_k", "udi", "process_temperature_c", amplitude, seed)
        .alias("process_temperature_c"),
    )


def mask_tool_wear(spark: SparkSession, data_dir: str, rate: float = 0.01, seed: int = SEED) -> DataFrame:
    """Tool wear nulled on about ``rate`` of the readings, every row kept."""
    unique = unique_readings(read_readings(spark, data_dir))
    drop = sampling.masked(F.col("udi"), "tool_wear_min", rate, seed)
    return unique.select(
        "udi",
        F.when(~drop, F.col("tool_wear_min")).alias("tool_wear_min"),
        (drop & F.col("tool_wear_min").isNotNull()).alias("masked"),
    )


def telemetry_records(spark: SparkSession, data_dir: str, at=DEFAULT_AT) -> DataFrame:
    """The ten-field telemetry message of every reading, without noise, as JSON."""
    unique = unique_readings(read_readings(spark, data_dir))
    fields = telemetry_fields(F.lit(at), None, None)
    return with_message(unique.select(*fields)).select("machine_id", "value")
