"""The eight model features, defined once for training, batch and stream scoring.

Features, in model order: air and process temperature in Celsius, their
signed difference, rpm, torque, tool wear, and two flags (rpm above 2500,
wear of 200 minutes or more). Temperatures from the raw export are converted
from kelvin and rounded to two decimals before the difference is taken, and
the difference is rounded again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millguard.functions.numeric import nan_to_null, r2, to_celsius
from millguard.functions.rules import critical_wear_flag, high_speed_flag
from millguard.schemas import FEATURES


def feature_columns(air_c: Column, process_c: Column, rpm: Column, torque: Column, wear: Column) -> list[Column]:
    """The eight feature expressions, named, from Celsius temperatures."""
    air = nan_to_null(air_c)
    process = nan_to_null(process_c)
    return [
        air.alias("air_temperature_c"),
        process.alias("process_temperature_c"),
        r2(process - air).alias("temperature_differential_c"),
        rpm.cast("bigint").alias("rotational_speed_rpm"),
        nan_to_null(torque).alias("torque_nm"),
        wear.cast("bigint").alias("tool_wear_min"),
        high_speed_flag(rpm).alias("is_high_speed_anomalous"),
        critical_wear_flag(wear).alias("is_critical_wear_risk"),
    ]


def reading_features() -> list[Column]:
    """Features of a raw reading (kelvin temperatures rounded after conversion)."""
    return feature_columns(
        r2(to_celsius(F.col("air_temperature_k"))),
        r2(to_celsius(F.col("process_temperature_k"))),
        F.col("rotational_speed_rpm"),
        F.col("torque_nm"),
        F.col("tool_wear_min"),
    )


def logged_features() -> list[Column]:
    """Features rebuilt from a log row or telemetry message (Celsius as stored)."""
    return feature_columns(
        F.col("air_temperature_c"),
        F.col("process_temperature_c"),
        F.col("rotational_speed_rpm"),
        F.col("torque_nm"),
        F.col("tool_wear_min"),
    )


def with_features(df: DataFrame, features: list[Column], keep: list[str]) -> DataFrame:
    """``keep`` columns followed by the eight features in model order."""
    return df.select(*[F.col(c) for c in keep], *features)


def normalize_readings(unique: DataFrame) -> DataFrame:
    """Rename and type the used columns; temperatures to Celsius at two decimals."""
    return unique.select(
        F.col("udi").alias("machine_id"),
        F.col("product_id"),
        F.col("type"),
        r2(to_celsius(F.col("air_temperature_k"))).alias("air_temperature_c"),
        r2(to_celsius(F.col("process_temperature_k"))).alias("process_temperature_c"),
        F.col("rotational_speed_rpm"),
        nan_to_null(F.col("torque_nm")).alias("torque_nm"),
        F.col("tool_wear_min"),
        F.col("machine_failure").alias("failure_target"),
    )


def feature_table(unique: DataFrame) -> DataFrame:
    """udi, the eight features in order, and the label ``has_failed``."""
    return unique.select(
        F.col("udi"), *reading_features(), F.col("machine_failure").alias("has_failed")
    )


def sensor_features_present() -> Column:
    """True when none of the six sensor-derived features is missing."""
    cond = None
    for name in FEATURES[:6]:
        c = F.col(name).isNotNull()
        cond = c if cond is None else cond & c
    return cond
