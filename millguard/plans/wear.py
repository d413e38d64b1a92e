"""Filling in tool wear that was lost on the way."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millguard.functions.time import utc_hour
from millguard.operators.trees import TreeEnsemble
from millguard.plans.model import load_model
from millguard.plans.telemetry import SCORED_COLUMNS, scored_messages, unique_valid_messages
from millguard.session import work_dir


def nearest_wear(messages: DataFrame) -> DataFrame:
    """The messages without tool wear, with ``source``: time in microseconds, message_id and wear of the
    machine's message nearest in time that has it. Ties go to the earlier time, then to the smaller
    message_id; null if the machine has none. ``messages`` is read twice.

    No window spans a machine's history: each message looks within its hour, and a table with one row for each
    machine and hour gives the last known value before and the first one after."""
    rows = messages.withColumns({"_hour": utc_hour(F.col("timestamp_utc")), "_t": F.unix_micros("timestamp_utc")})
    known = F.when(F.col("tool_wear_min").isNotNull(), F.struct("_t", "message_id", "tool_wear_min"))
    hour = Window.partitionBy("machine_id", "_hour")
    up, down = hour.orderBy("_t"), hour.orderBy(F.desc("_t"))
    # Of several known values at one moment, the smallest message_id speaks for all.
    at_once = rows.withColumn("_known", F.min(known).over(up.rangeBetween(Window.currentRow, Window.currentRow)))
    so_far = (Window.unboundedPreceding, Window.currentRow)
    beside = at_once.withColumn("_before", F.max("_known").over(up.rangeBetween(*so_far))).withColumn("_after", F.min("_known").over(down.rangeBetween(*so_far)))
    beside = beside.where("tool_wear_min is null")

    seen = rows.where("tool_wear_min is not null").groupBy("machine_id", "_hour").agg(
        F.min(known).alias("_first"), F.min(F.struct((-F.col("_t")).alias("_back"), "message_id", "tool_wear_min")).alias("_last")
    )
    seen = seen.withColumn("_last", F.when(F.col("_last").isNotNull(), F.struct((-F.col("_last._back")).alias("_t"), "_last.message_id", "_last.tool_wear_min")))
    asked = rows.where("tool_wear_min is null").select("machine_id", "_hour").distinct()
    hours, machine = asked.join(seen, ["machine_id", "_hour"], "full"), Window.partitionBy("machine_id")
    hours = hours.select(
        "machine_id", "_hour",
        F.max("_last").over(machine.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier"),
        F.min("_first").over(machine.orderBy(F.desc("_hour")).rowsBetween(Window.unboundedPreceding, -1)).alias("_later"),
    )
    before, after = F.coalesce("_before", "_earlier"), F.coalesce("_after", "_later")
    nearer = before.isNotNull() & (after.isNull() | (F.col("_t") - before["_t"] <= after["_t"] - F.col("_t")))
    return beside.join(hours, ["machine_id", "_hour"]).select(*messages.columns, F.when(nearer, before).otherwise(after).alias("source"))


def fill_wear(messages: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Each message without tool wear (``messages`` are valid, each message_id once), with the machine's
    nearest known wear and the failure probability that follows from it. Another missing sensor
    leaves the probability null."""
    spark, path = messages.sparkSession, work_dir(messages.sparkSession, "wear")
    messages.select(*SCORED_COLUMNS).write.parquet(path)  # parsed and told apart once
    found = nearest_wear(spark.read.parquet(path))
    away = (F.abs(F.unix_micros("timestamp_utc") - F.col("source._t")) / F.lit(1e6)).alias("seconds_apart")
    filled = found.withColumn("tool_wear_min", F.col("source.tool_wear_min")).select(*SCORED_COLUMNS, F.col("source.message_id").alias("source_message_id"), away)
    return scored_messages(filled, model, ["source_message_id", "seconds_apart"]).select(
        "message_id", "machine_id", "timestamp_utc", "source_message_id", "seconds_apart", "tool_wear_min", "ml_failure_probability", "ml_prediction_lead"
    )


def fill_dropped_wear(spark: SparkSession, data_dir: str) -> DataFrame:
    """The telemetry messages that lost their tool wear."""
    return fill_wear(unique_valid_messages(spark, data_dir), load_model(spark, data_dir))
