"""Jobs over the raw sensor export: cleaning, features, summaries and ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millguard.operators import features, grades, metrics
from millguard.schemas import USED_READING_COLUMNS
from millguard.session import work_dir
from millguard.sources.readings import (
    eligible_readings,
    is_complete,
    quarantined_readings,
    read_readings,
    unique_readings,
)

# Equivalent SQL (DuckDB) for the readings jobs, used to test them. ``readings`` is the raw table.
# Distinct rows, then only udis with a single distinct row.
UNIQUE_READINGS_CTE = """
d AS (
  SELECT DISTINCT udi, product_id, type, air_temperature_k, process_temperature_k,
         rotational_speed_rpm, torque_nm, tool_wear_min, machine_failure, twf, hdf, pwf, osf, rnf
  FROM readings
),
u AS (
  SELECT * FROM d WHERE udi IN (SELECT udi FROM d GROUP BY udi HAVING count(*) = 1)
)"""

COMPLETE_CONDITION = """
  air_temperature_k IS NOT NULL AND NOT isnan(air_temperature_k)
  AND process_temperature_k IS NOT NULL AND NOT isnan(process_temperature_k)
  AND rotational_speed_rpm IS NOT NULL
  AND torque_nm IS NOT NULL AND NOT isnan(torque_nm)
  AND tool_wear_min IS NOT NULL"""

NORMALIZED_READINGS_SQL = f"""
WITH {UNIQUE_READINGS_CTE}
SELECT udi AS machine_id, product_id, type,
       round_even((CASE WHEN isnan(air_temperature_k) THEN NULL ELSE air_temperature_k END - 273.15::DOUBLE) * 100, 0) / 100 AS air_temperature_c,
       round_even((CASE WHEN isnan(process_temperature_k) THEN NULL ELSE process_temperature_k END - 273.15::DOUBLE) * 100, 0) / 100 AS process_temperature_c,
       rotational_speed_rpm,
       CASE WHEN isnan(torque_nm) THEN NULL ELSE torque_nm END AS torque_nm,
       tool_wear_min,
       machine_failure AS failure_target
FROM u
"""

FEATURE_TABLE_SQL = f"""
WITH {UNIQUE_READINGS_CTE},
c AS (
  SELECT udi,
         round_even((CASE WHEN isnan(air_temperature_k) THEN NULL ELSE air_temperature_k END - 273.15::DOUBLE) * 100, 0) / 100 AS air_temperature_c,
         round_even((CASE WHEN isnan(process_temperature_k) THEN NULL ELSE process_temperature_k END - 273.15::DOUBLE) * 100, 0) / 100 AS process_temperature_c,
         rotational_speed_rpm,
         CASE WHEN isnan(torque_nm) THEN NULL ELSE torque_nm END AS torque_nm,
         tool_wear_min, machine_failure
  FROM u
)
SELECT udi, air_temperature_c, process_temperature_c,
       round_even((process_temperature_c - air_temperature_c) * 100, 0) / 100 AS temperature_differential_c,
       rotational_speed_rpm, torque_nm, tool_wear_min,
       CASE WHEN rotational_speed_rpm > 2500 THEN 1.0 ELSE 0.0 END::DOUBLE AS is_high_speed_anomalous,
       CASE WHEN tool_wear_min >= 200 THEN 1.0 ELSE 0.0 END::DOUBLE AS is_critical_wear_risk,
       machine_failure AS has_failed
FROM c
"""

COMPLETE_READINGS_SQL = f"""
SELECT udi, product_id, type, air_temperature_k, process_temperature_k, rotational_speed_rpm,
       torque_nm, tool_wear_min, machine_failure, twf, hdf, pwf, osf, rnf
FROM readings
WHERE {COMPLETE_CONDITION}
"""

DATASET_SUMMARY_SQL = f"""
WITH {UNIQUE_READINGS_CTE}
SELECT count(*) AS records,
       count(*) FILTER (WHERE machine_failure = 1) AS failures,
       count(*) FILTER (WHERE machine_failure IS NULL) AS unlabeled,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE machine_failure = 1))::DOUBLE / count(*) END AS failure_rate
FROM u
"""

INVALID_READINGS_SQL = f"""
WITH d AS (
  SELECT DISTINCT udi, product_id, type, air_temperature_k, process_temperature_k,
         rotational_speed_rpm, torque_nm, tool_wear_min, machine_failure, twf, hdf, pwf, osf, rnf
  FROM readings
),
k AS (SELECT udi, count(*) > 1 AS conflicting FROM d GROUP BY udi)
SELECT d.*, CASE WHEN k.conflicting THEN 'conflicting_udi' ELSE 'incomplete' END AS reason
FROM d JOIN k USING (udi)
WHERE k.conflicting OR NOT ({COMPLETE_CONDITION})
"""

INGESTED_READINGS_SQL = f"""
WITH {UNIQUE_READINGS_CTE}
SELECT udi, product_id, type, air_temperature_k, process_temperature_k, rotational_speed_rpm,
       torque_nm, tool_wear_min, machine_failure
FROM u
WHERE {COMPLETE_CONDITION}
"""


def normalize_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, renamed readings with Celsius temperatures at two decimals; one row
    per unambiguous udi, incomplete rows included."""
    return features.normalize_readings(unique_readings(read_readings(spark, data_dir)))


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight model features in order plus the label, per unambiguous udi."""
    return features.feature_table(unique_readings(read_readings(spark, data_dir)))


def complete_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows, unchanged and with repeats, whose five sensors are all present."""
    return read_readings(spark, data_dir).where(is_complete())


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, failures, unlabeled rows and failure rate before any split."""
    return metrics.dataset_summary(unique_readings(read_readings(spark, data_dir)))


def failure_summary_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, failures and failure rate per normalized product grade."""
    return grades.failure_summary_by_grade(unique_readings(read_readings(spark, data_dir)))


def invalid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw rows the ingest job quarantines, with the reason."""
    return quarantined_readings(read_readings(spark, data_dir))


def ingest(readings: DataFrame, out_dir: str) -> dict:
    """Write the clean table and the quarantine, and return counts per outcome.

    ``out_dir/clean``: complete, unambiguous readings (nine used columns).
    ``out_dir/quarantine``: rejected distinct rows with their reason.
    ``out_dir/outcomes``: one row per outcome with its count."""
    clean = eligible_readings(readings).select(*USED_READING_COLUMNS)
    clean.write.mode("overwrite").parquet(f"{out_dir}/clean")
    quarantined_readings(readings).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    spark = readings.sparkSession
    written_clean = spark.read.parquet(f"{out_dir}/clean")
    written_bad = spark.read.parquet(f"{out_dir}/quarantine")
    outcomes = written_clean.select(F.lit("clean").alias("outcome")).unionByName(
        written_bad.select(F.col("reason").alias("outcome"))
    ).groupBy("outcome").count()
    outcomes.write.mode("overwrite").parquet(f"{out_dir}/outcomes")
    return {r["outcome"]: r["count"] for r in spark.read.parquet(f"{out_dir}/outcomes").collect()}


def ingest_readings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the export into a clean table of complete, unambiguous readings,
    quarantining the rest; returns the clean table as written."""
    out_dir = out_dir or work_dir(spark, "ingest_readings")
    ingest(read_readings(spark, data_dir), out_dir)
    return spark.read.parquet(f"{out_dir}/clean").select(*USED_READING_COLUMNS)

