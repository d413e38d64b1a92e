"""Fleet trends: rolling machine risk, model drift and per-grade quality."""

import os

import pytest
from pyspark.sql import functions as F

from millguard.plans import trends
from tests.compare import assert_same
from tests.conftest import data_root


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_machine_risk_trend_matches_sql(spark, dataset):
    data_dir = os.path.join(data_root(), dataset)
    assert_same(trends.machine_risk_trend(spark, data_dir), trends.MACHINE_RISK_TREND_SQL, data_dir)


def test_drift_and_grade_quality(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    drift = trends.model_drift_daily(spark, data_dir).collect()
    log = spark.read.parquet(os.path.join(data_dir, "predictions_log.parquet"))
    assert sum(r["rows"] for r in drift) == log.count()
    assert all(r["compared"] >= r["matching"] for r in drift)
    grades = {r["grade"]: r for r in trends.fleet_quality_by_grade(spark, data_dir).collect()}
    assert set(grades) <= {"L", "M", "H", None}
    total = sum(r["tp"] + r["fp"] + r["fn"] + r["tn"] for r in grades.values())
    from millguard.sources.readings import eligible_readings, read_readings

    assert total == eligible_readings(read_readings(spark, data_dir), labeled=True).count()


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_alert_episodes_match_sql(spark, dataset):
    data_dir = os.path.join(data_root(), dataset)
    assert_same(trends.alert_episodes(spark, data_dir), trends.ALERT_EPISODES_SQL, data_dir)


def test_episodes_stitch_across_hours(spark):
    import datetime as dt

    from millguard.schemas import LOG

    t0 = dt.datetime(2026, 3, 1, 10, 58, tzinfo=dt.timezone.utc)

    def row(minutes, p, machine=1):
        return (t0 + dt.timedelta(minutes=minutes), machine, None, None, None, None, None, None, None, None, p, None)

    # Machine 1: a run crossing three hours (one hour fully critical), broken by a
    # NULL probability, then a one-row run. Machine 2: one non-critical row.
    rows = [row(0, 0.9), row(1, 0.8), row(30, 0.75), row(61, 0.71), row(125, 0.95), row(126, None), row(127, 0.99),
            row(200, 0.1), row(0, 0.2, machine=2)]
    got = sorted(
        (r["rows"], r["peak_probability"]) for r in trends.critical_episodes(spark.createDataFrame(rows, LOG)).collect()
    )
    assert got == [(1, 0.99), (5, 0.95)]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_failure_lead_time_matches_sql(spark, dataset):
    data_dir = os.path.join(data_root(), dataset)
    assert_same(trends.machine_failure_lead_time(spark, data_dir), trends.FAILURE_LEAD_TIME_SQL, data_dir)


def test_telemetry_gaps_match_a_plain_window(spark):
    from millguard.plans.telemetry import unique_valid_messages

    data_dir = os.path.join(data_root(), "sf0.01")
    messages = unique_valid_messages(spark, data_dir).select("message_id", "machine_id", "timestamp_utc")
    rows = messages.collect()
    import duckdb
    import pandas as pd

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.register("telemetry_valid", pd.DataFrame([r.asDict() for r in rows]))
    expected = sorted(
        (r[0], round(r[3], 6)) for r in con.execute(trends.TELEMETRY_GAPS_SQL).fetchall()
    )
    got = sorted((r["machine_id"], round(r["gap_minutes"], 6)) for r in trends.telemetry_gaps(spark, data_dir).collect())
    assert got == expected and len(got) > 0


def test_episodes_equal_a_plain_grouping(spark):
    import datetime as dt
    import itertools
    import random

    from millguard.schemas import LOG

    draw, start, rows, expected = random.Random(6), dt.datetime(2026, 1, 1), [], []
    for machine in range(60):
        levels = [draw.choice([0.9, 0.9, 0.1]) for _ in range(draw.randrange(1, 12))]
        at = start
        for level in levels:
            at += dt.timedelta(minutes=draw.choice([5, 20, 50, 130]))
            rows.append({"timestamp_utc": at, "machine_id": machine, "ml_failure_probability": level})
        expected += [(machine, len(list(g))) for high, g in itertools.groupby(levels, lambda x: x > 0.7) if high]
    log = spark.createDataFrame([tuple(r.get(c) for c in LOG.names) for r in rows], LOG)
    assert sorted((r.machine_id, r["rows"]) for r in trends.critical_episodes(log).collect()) == sorted(expected)
