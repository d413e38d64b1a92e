"""Each job against its equivalent DuckDB SQL, on the regular and the odd tables
(nulls, NaN, repeated rows and repeated keys)."""

import os

import pytest

from millguard.plans import dashboard, log_reports, readings
from tests.compare import assert_same
from tests.conftest import data_root

CASES = [
    (readings.normalize_readings, readings.NORMALIZED_READINGS_SQL),
    (readings.feature_table, readings.FEATURE_TABLE_SQL),
    (readings.complete_readings, readings.COMPLETE_READINGS_SQL),
    (readings.dataset_summary, readings.DATASET_SUMMARY_SQL),
    (readings.invalid_readings, readings.INVALID_READINGS_SQL),
    (readings.ingest_readings, readings.INGESTED_READINGS_SQL),
    (dashboard.recent_predictions, dashboard.RECENT_PREDICTIONS_SQL),
    (dashboard.probability_series, dashboard.PROBABILITY_SERIES_SQL),
    (dashboard.latest_prediction, dashboard.LATEST_PREDICTION_SQL),
    (dashboard.recent_count, dashboard.RECENT_COUNT_SQL),
    (dashboard.alert_reasons, dashboard.ALERT_REASONS_SQL),
    (dashboard.health_statuses, dashboard.HEALTH_STATUSES_SQL),
    (dashboard.alert_banners, dashboard.ALERT_BANNERS_SQL),
    (dashboard.status_snapshot, dashboard.STATUS_SNAPSHOT_SQL),
    (dashboard.refresh_snapshots, dashboard.REFRESH_SNAPSHOTS_SQL),
    (log_reports.log_classification_report, log_reports.LOG_CLASSIFICATION_REPORT_SQL),
    (log_reports.log_roc_auc, log_reports.LOG_ROC_AUC_SQL),
    (log_reports.daily_health_summary, log_reports.DAILY_HEALTH_SUMMARY_SQL),
    (log_reports.daily_alert_reasons, log_reports.DAILY_ALERT_REASONS_SQL),
    (log_reports.machine_latest_status, log_reports.MACHINE_LATEST_STATUS_SQL),
    (log_reports.machine_recent_predictions, log_reports.MACHINE_RECENT_PREDICTIONS_SQL),
    (log_reports.daily_model_quality, log_reports.DAILY_MODEL_QUALITY_SQL),
    (log_reports.hourly_probability, log_reports.HOURLY_PROBABILITY_SQL),
    (log_reports.machine_daily_risk, log_reports.MACHINE_DAILY_RISK_SQL),
    (log_reports.compact_log, log_reports.COMPACTED_LOG_SQL),
    (log_reports.append_log, log_reports.APPENDED_LOG_SQL),
]

DATASETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, dataset):
    data_dir = os.path.join(data_root(), dataset)
    if not os.path.isdir(data_dir):
        pytest.skip(f"{dataset} not available")
    assert_same(job(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("job,sql", [
    (log_reports.daily_health_summary, log_reports.DAILY_HEALTH_SUMMARY_SQL),
    (log_reports.hourly_probability, log_reports.HOURLY_PROBABILITY_SQL),
    (log_reports.machine_daily_risk, log_reports.MACHINE_DAILY_RISK_SQL),
], ids=["daily_health_summary", "hourly_probability", "machine_daily_risk"])
def test_days_and_hours_are_utc_in_any_session_zone(spark, job, sql):
    data_dir = os.path.join(data_root(), "sf0.01")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        result = job(spark, data_dir)
        rows = result.collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert_same(spark.createDataFrame(rows, result.schema), sql, data_dir)
