"""Physical plan shapes the jobs rely on to scale: no all-pairs joins, top-k
and group limits before shuffles, partial aggregation, pruned scans."""

import os

import pytest

from millguard.plans import augment, dashboard, log_reports, model, readings, telemetry, trends
from tests.conftest import data_root

BATCH_JOBS = [
    readings.normalize_readings, readings.feature_table, readings.dataset_summary, readings.invalid_readings,
    readings.failure_summary_by_type, dashboard.recent_predictions, dashboard.status_snapshot,
    dashboard.refresh_snapshots, log_reports.log_roc_auc, log_reports.roc_auc_binned,
    log_reports.machine_latest_status, log_reports.machine_recent_predictions, log_reports.daily_health_summary,
    log_reports.probability_quantiles, augment.stratified_split, augment.sample_readings,
    model.failure_probabilities, model.explain_predictions, model.global_feature_importance, model.rescore_log,
    telemetry.invalid_messages, telemetry.distinct_machines_daily, trends.machine_risk_trend,
    trends.alert_episodes, trends.machine_failure_lead_time, trends.telemetry_gaps,
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf001():
    return os.path.join(data_root(), "sf0.01")


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_all_pairs_joins(spark, sf001, job):
    text = plan(job(spark, sf001))
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text


def test_per_machine_top_k_is_trimmed_before_the_shuffle(spark, sf001):
    text = plan(log_reports.machine_recent_predictions(spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_dashboard_query_is_a_top_k(spark, sf001):
    assert "TakeOrderedAndProject" in plan(dashboard.recent_predictions(spark, sf001))


def test_rollups_aggregate_partially(spark, sf001):
    for job in (log_reports.daily_health_summary, log_reports.machine_daily_risk, log_reports.machine_latest_status):
        text = plan(job(spark, sf001))
        assert "partial_" in text


def test_scans_read_only_needed_columns(spark, sf001):
    text = plan(dashboard.alert_banners(spark, sf001))
    schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert "torque_nm" not in schema and "ml_failure_probability" in schema
