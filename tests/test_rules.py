"""Threshold, NULL, tie and empty-input boundaries of the business rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from millguard.functions.numeric import round_to
from millguard.functions.rules import (
    alert_message, alert_reason, alert_severity, failure_flag, health_status, stream_alert_status,
)
from millguard.plans import dashboard
from millguard.schemas import LOG


@pytest.mark.parametrize("torque,wear,expected", [
    (60.0, 200, "Normal"), (60.1, 201, "High Torque"), (60.0, 201, "High Tool Wear"),
    (None, 201, "High Tool Wear"), (None, None, "Normal"), (61.0, None, "High Torque"),
])
def test_alert_reason(spark, torque, wear, expected):
    df = spark.createDataFrame([(torque, wear)], "t double, w long")
    assert df.select(alert_reason(F.col("t"), F.col("w"))).first()[0] == expected


@pytest.mark.parametrize("p,flag,status,message,severity", [
    (0.5, 0, "HEALTHY", "System Stable", "success"),
    (0.50004, 1, "HEALTHY", "System Stable", "success"),
    (0.7, 1, "WARNING", "Probability: 0.70", "warning"),
    (0.7001, 1, "CRITICAL", "Probability: 0.70", "danger"),
    (0.625, 1, "WARNING", "Probability: 0.62", "warning"),
    (0.635, 1, "WARNING", "Probability: 0.64", "warning"),
    (None, None, None, None, None),
])
def test_probability_rules(spark, p, flag, status, message, severity):
    df = spark.createDataFrame([(p,)], "p double")
    stored = round_to(F.col("p"), 4)
    row = df.select(
        failure_flag(F.col("p")).alias("flag"), health_status(stored).alias("status"),
        alert_message(stored).alias("message"), alert_severity(stored).alias("severity"),
    ).first()
    assert (row["flag"], row["status"], row["message"], row["severity"]) == (flag, status, message, severity)


def test_stream_alert_status(spark):
    df = spark.createDataFrame([(0.5,), (0.5000001,), (None,)], "p double")
    assert [r[0] for r in df.select(stream_alert_status(F.col("p"))).collect()] == [
        "Normal Operations", "CRITICAL FAILURE RISK", None]


def log_rows(spark, rows):
    """A prediction log built from rows made up for the test."""
    return spark.createDataFrame(rows, LOG)


def test_snapshot_of_empty_log(spark):
    row = dashboard.snapshot(log_rows(spark, [])).first()
    assert (row["recent_count"], row["status"], row["alert_message"]) == (0, "N/A", "Waiting...")
    assert row["latest_timestamp"] is None and row["latest_probability"] is None


def test_snapshot_caps_and_fills(spark):
    base = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(base + dt.timedelta(seconds=i), 1, None, None, 20.0, 30.0, 1500, 40.0, 10, 0, 0.1, 0) for i in range(101)]
    # The newest row has no probability: it reads as 0 and is marked filled.
    rows.append((base + dt.timedelta(seconds=500), 1, None, None, 20.0, 30.0, 1500, 40.0, 10, 0, None, None))
    log = log_rows(spark, rows)
    row = dashboard.snapshot(log).first()
    assert row["recent_count"] == 100
    assert row["latest_probability"] == 0.0 and row["was_filled"] is True and row["status"] == "HEALTHY"
    series = dashboard.probability_series_of(log).orderBy("position").collect()
    assert len(series) == 100 and series[-1]["ml_failure_probability"] is None
    assert series[0]["timestamp_utc"] > series[0]["timestamp_utc"] - dt.timedelta(1)


def test_ties_break_on_the_other_columns(spark):
    t = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(t, 5, None, None, None, None, None, None, None, None, 0.2, None),
            (t, 7, None, None, None, None, None, None, None, None, 0.9, None),
            (t, None, None, None, None, None, None, None, None, None, 0.8, None)]
    log = log_rows(spark, rows)
    ranked = dashboard.recent_predictions_of(log).orderBy("rank").collect()
    assert [r["machine_id"] for r in ranked] == [7, 5, None]
    assert dashboard.snapshot(log).first()["latest_probability"] == 0.9
    refreshes = spark.createDataFrame([(1, t), (2, t - dt.timedelta(seconds=1))], "refresh_id long, refresh_time timestamp")
    snaps = {r["refresh_id"]: r for r in dashboard.snapshots_at(log, refreshes).collect()}
    assert snaps[1]["recent_count"] == 3 and snaps[1]["latest_probability"] == 0.9
    assert snaps[2]["recent_count"] == 0 and snaps[2]["status"] == "N/A"
