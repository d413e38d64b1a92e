"""How far live telemetry has moved away from the training readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millguard.functions.numeric import r2, to_celsius
from millguard.plans.telemetry import unique_valid_messages
from millguard.schemas import SENSORS_C
from millguard.session import work_dir
from millguard.sources import telemetry as tm
from millguard.sources.readings import read_readings, unique_readings

#: Ranges of values that are summed up on their own, for each sensor.
RANGES = 64


def value_counts(rows: DataFrame, keys: list[Column]) -> DataFrame:
    """How often each value of each sensor occurs for ``keys``; null and NaN don't count."""
    values = F.array(*(F.struct(F.lit(c).alias("sensor"), F.col(c).cast("double").alias("value")) for c in SENSORS_C))
    long = rows.select(*keys, F.inline(values)).where(F.col("value").isNotNull() & ~F.isnan("value"))
    return long.groupBy(*long.columns).agg(F.count("*").alias("rows"))


def with_running_total(counts: DataFrame, keys: list[str], edges: DataFrame) -> DataFrame:
    """Adds ``upto``, the rows of the same ``keys`` with this value or a smaller one.

    Rows are added up within ranges of values, whose totals give each range its start, so no
    task sees all values of a sensor."""
    ranged = counts.join(F.broadcast(edges), "sensor").withColumn("range", F.size(F.filter("edges", lambda e: e < F.col("value")))).drop("edges")
    before = Window.partitionBy(*keys).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy(*keys, "range").agg(F.sum("rows").alias("start")).withColumn("start", F.coalesce(F.sum("start").over(before), F.lit(0)))
    within = F.sum("rows").over(Window.partitionBy(*keys, "range").orderBy("value"))
    return ranged.withColumn("upto", within).join(starts, [*keys, "range"]).withColumn("upto", F.col("upto") + F.col("start")).drop("start", "range")


def drift(live: DataFrame, training: DataFrame) -> DataFrame:
    """Per event_date and sensor, the largest distance between the distributions of the ``live`` values
    (event_date, sensor, value, rows) of that day and of the ``training`` values (sensor, value, rows).

    Both distributions are steps, and the training one only grows between two live values, so the
    distance is largest at a live value or just below one."""
    edges = live.groupBy("sensor").agg(F.percentile_approx("value", F.array(*(F.lit(k / RANGES) for k in range(1, RANGES))), F.lit(1000)).alias("edges"))
    # Training values and live ones on one scale: a live value needn't occur in training.
    scale = live.select("sensor", "value").distinct().withColumn("rows", F.lit(0).cast("long")).unionByName(training)
    scale = scale.groupBy("sensor", "value").agg(F.sum("rows").alias("rows"))
    scale = with_running_total(scale, ["sensor"], edges).select("sensor", "value", F.col("rows").alias("there"), F.col("upto").alias("there_upto"))
    totals = training.groupBy("sensor").agg(F.sum("rows").alias("there_all"), (F.sum(F.col("value") * F.col("rows")) / F.sum("rows")).alias("training_mean"))
    days = live.groupBy("event_date", "sensor").agg(F.sum("rows").alias("live_rows"), (F.sum(F.col("value") * F.col("rows")) / F.sum("rows")).alias("live_mean"))
    met = with_running_total(live, ["event_date", "sensor"], edges).join(scale, ["sensor", "value"])
    met = met.join(days.join(totals, "sensor", "left"), ["event_date", "sensor"])

    def apart(ours: Column, theirs: Column) -> Column:
        return F.abs(ours / F.col("live_rows") - theirs / F.col("there_all"))

    furthest = F.greatest(apart(F.col("upto"), F.col("there_upto")), apart(F.col("upto") - F.col("rows"), F.col("there_upto") - F.col("there")))
    return met.groupBy("event_date", "sensor", "live_rows", "live_mean", "training_mean").agg(F.max(furthest).alias("drift"))


def sensor_drift_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift of each sensor on each UTC day, against the unambiguous readings."""
    path = work_dir(spark, "live_values")
    value_counts(unique_valid_messages(spark, data_dir), [tm.event_date().alias("event_date")]).write.parquet(path)
    celsius = {f"{name}_temperature_c": r2(to_celsius(F.col(f"{name}_temperature_k"))) for name in ("air", "process")}
    readings = unique_readings(read_readings(spark, data_dir)).withColumns(celsius)
    return drift(spark.read.parquet(path), value_counts(readings, []))
