"""Batch jobs over landed telemetry: quarantine lists, daily machine counts and
scored alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millguard.functions.numeric import round_to
from millguard.functions.rules import failure_flag, stream_alert_status
from millguard.operators.features import logged_features
from millguard.operators.trees import TreeEnsemble, score
from millguard.plans.model import load_model
from millguard.sources import telemetry as tm

SCORED_COLUMNS = [
    "message_id", "timestamp_utc", "machine_id", "product_id", "type", "air_temperature_c",
    "process_temperature_c", "rotational_speed_rpm", "torque_nm", "tool_wear_min", "failure_target",
]
FEATURE_NAMES = [f"feature_{i}" for i in range(8)]


def scored_messages(messages: DataFrame, model: TreeEnsemble, extra: list[str] = (),
                    collapse_copies: bool = False) -> DataFrame:
    """Valid messages with the model's probability ``p`` (unrounded), the stored
    probability at 4 decimals and the 0/1 flag. A probability inside the message
    is ignored. Stateless: works on streams. With ``collapse_copies``, copies of
    a message id within one Arrow batch are dropped before scoring (see
    :func:`millguard.operators.trees.score`)."""
    keep = list(dict.fromkeys([*SCORED_COLUMNS, *extra]))
    feats = [c.alias(n) for c, n in zip(logged_features(), FEATURE_NAMES)]
    framed = messages.select(*keep, *feats)
    scored = score(framed, model, keep, FEATURE_NAMES, "message_id" if collapse_copies else None)
    return scored.select(
        *keep,
        F.col("probability").alias("p"),
        round_to(F.col("probability"), 4).alias("ml_failure_probability"),
        failure_flag(F.col("probability")).alias("ml_prediction_lead"),
    )


def risk_percent(p: Column) -> Column:
    """The probability as a percentage at two decimals: rint(10000 p) / 100."""
    return F.rint(p * F.lit(10000.0)) / F.lit(100.0)


def unique_valid_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct message_id of a valid message (redeliveries are
    exact copies, so any copy is the message)."""
    return tm.valid(tm.parse(tm.read_telemetry(spark, data_dir))).dropDuplicates(["message_id"])


def invalid_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine list: each invalid message once, with reason and body size."""
    return tm.invalid(tm.parse(tm.read_telemetry(spark, data_dir))).dropDuplicates(["message_id"])


def distinct_machines_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of the message time: exact distinct messages and an
    approximate (HyperLogLog++, 1% relative standard error) machine count.

    Messages are de-duplicated by id first (copies of an id are identical, so
    they share a day); then one plain aggregate per day counts rows and merges
    one sketch per task. Mixing a DISTINCT count with the sketch in one
    aggregate would make Spark build a sketch per (day, message) group."""
    messages = unique_valid_messages(spark, data_dir)
    return messages.groupBy(tm.event_date().alias("event_date")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.approx_count_distinct("machine_id", 0.01).cast("double").alias("machines"),
    )


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scored message: risk as a percentage at two decimals and the alert label."""
    scored = scored_messages(unique_valid_messages(spark, data_dir), load_model(spark, data_dir))
    return scored.select(
        "message_id", "timestamp_utc", "machine_id",
        risk_percent(F.col("p")).alias("risk_percent"),
        stream_alert_status(F.col("p")).alias("alert_status"),
    )
