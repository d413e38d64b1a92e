"""What failed before under conditions like those of today's critical readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millguard.functions.numeric import r2, to_celsius
from millguard.operators.nearest import nearest
from millguard.plans.telemetry import unique_valid_messages
from millguard.schemas import SENSORS_C, SENSORS_K
from millguard.sources.readings import eligible_readings, read_readings

CRITICAL = 0.7
MODES = ["twf", "hdf", "pwf", "osf", "rnf"]


def similar_failures(messages: DataFrame, readings: DataFrame, count: int = 5) -> DataFrame:
    """For each critical one of ``messages`` (valid, each once), its ``count`` most similar failures in
    ``readings``, with their failure modes, nearest first (see :func:`millguard.operators.nearest.nearest`).

    Critical are messages with a failure probability above 0.7 and all sensors."""
    critical = messages.where(F.col("ml_failure_probability") > CRITICAL).dropna(subset=SENSORS_C)
    failures = eligible_readings(readings, labeled=True).where("machine_failure = 1")
    celsius = [r2(to_celsius(F.col(k))) if k.endswith("_k") else F.col(k) for k in SENSORS_K]
    past = failures.select("udi", *(c.cast("double").alias(name) for c, name in zip(celsius, SENSORS_C, strict=True)))
    found = nearest(critical.select("message_id", *(F.col(c).cast("double") for c in SENSORS_C)), past, SENSORS_C, "udi", count)
    return found.join(failures.select("udi", *MODES), "udi").select("message_id", "rank", "udi", "distance", *MODES)


def similar_past_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Past failures like the critical readings on the scored topic."""
    return similar_failures(unique_valid_messages(spark, data_dir), read_readings(spark, data_dir))
