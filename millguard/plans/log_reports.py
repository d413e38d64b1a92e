"""Reports over the whole prediction log: quality, daily and hourly rollups,
per-machine views, publishing and maintenance.

Every rollup is a grouped aggregate with map-side partial aggregation, so a
machine or a day holding a third of the log collapses to one partial row per
task before the shuffle. Per-machine top-k uses Spark's window group limit,
which also trims each task's rows to k per machine before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millguard.functions.encode import encode_json
from millguard.functions.rules import alert_reason, health_status
from millguard.functions.time import utc_date, utc_hour
from millguard.operators import metrics
from millguard.plans.dashboard import ALERT_REASON_SQL, NEWEST_FIRST_SQL
from millguard.schemas import LOG_COLUMNS
from millguard.session import work_dir
from millguard.sources import log as logio
from millguard.sources.log import log_row_struct, newest_first, read_log

CRITICAL = 0.7
WARNING = 0.5

# Equivalent SQL (DuckDB) over the table ``predictions_log``, used to test these jobs.
EVENT_DATE_SQL = "CAST(timezone('UTC', timestamp_utc) AS DATE)"

LOG_CLASSIFICATION_REPORT_SQL = """
WITH c AS (
  SELECT count(*) FILTER (WHERE failure_target = 1 AND ml_prediction_lead = 1) AS tp,
         count(*) FILTER (WHERE failure_target = 0 AND ml_prediction_lead = 1) AS fp,
         count(*) FILTER (WHERE failure_target = 1 AND ml_prediction_lead = 0) AS fn,
         count(*) FILTER (WHERE failure_target = 0 AND ml_prediction_lead = 0) AS tn
  FROM predictions_log WHERE failure_target IS NOT NULL AND ml_prediction_lead IS NOT NULL
),
m AS (
  SELECT *, tn + fp AS s0, tp + fn AS s1, tp + fp + fn + tn AS n,
         CASE WHEN tn + fn = 0 THEN 0 ELSE tn / (tn + fn) END AS p0,
         CASE WHEN tn + fp = 0 THEN 0 ELSE tn / (tn + fp) END AS r0,
         CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS p1,
         CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS r1
  FROM c
),
f AS (
  SELECT *, CASE WHEN p0 + r0 = 0 THEN 0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,
            CASE WHEN p1 + r1 = 0 THEN 0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1
  FROM m
)
SELECT '0' AS label, p0::DOUBLE AS precision, r0::DOUBLE AS recall, f0::DOUBLE AS f1_score, s0 AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, CASE WHEN n = 0 THEN 0 ELSE (tp + tn) / n END, n FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
UNION ALL SELECT 'weighted avg',
  CASE WHEN n = 0 THEN 0 ELSE (p0 * s0 + p1 * s1) / n END,
  CASE WHEN n = 0 THEN 0 ELSE (r0 * s0 + r1 * s1) / n END,
  CASE WHEN n = 0 THEN 0 ELSE (f0 * s0 + f1 * s1) / n END, n FROM f
"""

LOG_ROC_AUC_SQL = """
WITH s AS (
  SELECT ml_failure_probability AS score,
         count(*) FILTER (WHERE failure_target = 1) AS pos,
         count(*) FILTER (WHERE failure_target = 0) AS neg
  FROM predictions_log
  WHERE failure_target IS NOT NULL AND ml_failure_probability IS NOT NULL
  GROUP BY 1
),
r AS (
  SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM s
),
t AS (
  SELECT coalesce(sum(pos), 0)::BIGINT AS positives, coalesce(sum(neg), 0)::BIGINT AS negatives,
         coalesce(sum(pos * (2 * below + neg)), 0) AS twice_wins
  FROM r
)
SELECT positives, negatives,
       CASE WHEN positives > 0 AND negatives > 0
            THEN round_even(twice_wins::DOUBLE / (2.0 * positives * negatives) * 10000, 0) / 10000 END AS roc_auc
FROM t
"""

DAILY_HEALTH_SUMMARY_SQL = f"""
SELECT {EVENT_DATE_SQL} AS event_date, count(*) AS rows,
       count(*) FILTER (WHERE ml_failure_probability <= 0.5) AS healthy,
       count(*) FILTER (WHERE ml_failure_probability > 0.5 AND ml_failure_probability <= 0.7) AS warning,
       count(*) FILTER (WHERE ml_failure_probability > 0.7) AS critical,
       count(*) FILTER (WHERE ml_failure_probability IS NULL) AS unscored,
       (count(*) FILTER (WHERE ml_failure_probability > 0.7))::DOUBLE / count(*) AS critical_share
FROM predictions_log GROUP BY 1
"""

DAILY_ALERT_REASONS_SQL = f"""
SELECT {EVENT_DATE_SQL} AS event_date, {ALERT_REASON_SQL} AS alert_reason,
       count(*) AS rows, avg(ml_failure_probability) AS mean_probability
FROM predictions_log GROUP BY 1, 2
"""

MACHINE_LATEST_STATUS_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY machine_id ORDER BY {NEWEST_FIRST_SQL}) AS rn,
         count(*) OVER (PARTITION BY machine_id) AS predictions
  FROM predictions_log WHERE machine_id IS NOT NULL
)
SELECT machine_id, timestamp_utc, ml_failure_probability,
       CASE WHEN ml_failure_probability IS NULL THEN NULL
            WHEN ml_failure_probability > 0.7 THEN 'CRITICAL'
            WHEN ml_failure_probability > 0.5 THEN 'WARNING' ELSE 'HEALTHY' END AS health_status,
       {ALERT_REASON_SQL} AS alert_reason, predictions
FROM r WHERE rn = 1
"""

MACHINE_RECENT_PREDICTIONS_SQL = f"""
SELECT machine_id,
       CAST(row_number() OVER (PARTITION BY machine_id ORDER BY {NEWEST_FIRST_SQL}) AS INTEGER) AS rank,
       timestamp_utc, ml_failure_probability, torque_nm, tool_wear_min,
       {ALERT_REASON_SQL} AS alert_reason
FROM predictions_log WHERE machine_id IS NOT NULL
QUALIFY rank <= 100
"""

DAILY_MODEL_QUALITY_SQL = f"""
WITH c AS (
  SELECT {EVENT_DATE_SQL} AS event_date,
         count(*) FILTER (WHERE ml_prediction_lead = 1 AND failure_target = 1) AS tp,
         count(*) FILTER (WHERE ml_prediction_lead = 1 AND failure_target = 0) AS fp,
         count(*) FILTER (WHERE ml_prediction_lead = 0 AND failure_target = 1) AS fn,
         count(*) FILTER (WHERE ml_prediction_lead = 0 AND failure_target = 0) AS tn
  FROM predictions_log WHERE failure_target IS NOT NULL AND ml_prediction_lead IS NOT NULL
  GROUP BY 1
)
SELECT event_date, tp, fp, fn, tn,
       CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END::DOUBLE AS precision,
       CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END::DOUBLE AS recall
FROM c
"""

HOURLY_PROBABILITY_SQL = """
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', timestamp_utc))) AS hour_start,
       count(*) AS rows, count(ml_failure_probability) AS scored_rows,
       avg(ml_failure_probability) AS mean_probability, max(ml_failure_probability) AS max_probability
FROM predictions_log GROUP BY 1
"""

MACHINE_DAILY_RISK_SQL = f"""
SELECT machine_id, {EVENT_DATE_SQL} AS event_date, count(*) AS predictions,
       max(ml_failure_probability) AS max_probability,
       count(*) FILTER (WHERE ml_failure_probability > 0.7) AS critical,
       count(*) FILTER (WHERE ml_prediction_lead = 1) AS flagged,
       count(*) FILTER (WHERE failure_target = 1) AS failures
FROM predictions_log WHERE machine_id IS NOT NULL GROUP BY 1, 2
"""

COMPACTED_LOG_SQL = f"""
SELECT DISTINCT *, {EVENT_DATE_SQL} AS event_date FROM predictions_log
"""

APPENDED_LOG_SQL = f"""
SELECT *, {EVENT_DATE_SQL} AS event_date, 'batch-0001' AS write_id FROM predictions_log
"""


def event_date():
    """UTC calendar date of the prediction."""
    return utc_date(F.col("timestamp_utc"))


# Operators ----------------------------------------------------------------

def daily_health(log: DataFrame) -> DataFrame:
    p = F.col("ml_failure_probability")
    return (
        log.groupBy(event_date().alias("event_date"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(p <= WARNING).alias("healthy"),
            F.count_if((p > WARNING) & (p <= CRITICAL)).alias("warning"),
            F.count_if(p > CRITICAL).alias("critical"),
            F.count_if(p.isNull()).alias("unscored"),
        )
        .withColumn("critical_share", F.col("critical").cast("double") / F.col("rows").cast("double"))
    )


def daily_reasons(log: DataFrame) -> DataFrame:
    return log.groupBy(
        event_date().alias("event_date"),
        alert_reason(F.col("torque_nm"), F.col("tool_wear_min")).alias("alert_reason"),
    ).agg(F.count(F.lit(1)).alias("rows"), F.avg("ml_failure_probability").alias("mean_probability"))


def latest_per_machine(log: DataFrame) -> DataFrame:
    """Newest row and row count per machine in one aggregate: max(row struct)
    under the log's total order, with partial aggregation for hot machines."""
    latest = (
        log.where(F.col("machine_id").isNotNull())
        .groupBy("machine_id")
        .agg(F.max(log_row_struct()).alias("latest"), F.count(F.lit(1)).alias("predictions"))
    )
    p = F.col("latest.ml_failure_probability")
    return latest.select(
        "machine_id",
        F.col("latest.timestamp_utc").alias("timestamp_utc"),
        p.alias("ml_failure_probability"),
        health_status(p).alias("health_status"),
        alert_reason(F.col("latest.torque_nm"), F.col("latest.tool_wear_min")).alias("alert_reason"),
        "predictions",
    )


def recent_per_machine(log: DataFrame, n: int = 100) -> DataFrame:
    """The n newest rows of every machine, ranked. ``row_number() <= n`` lets
    Spark insert a partial window group limit before the shuffle, so a hot
    machine sends at most n rows per task across the network."""
    w = Window.partitionBy("machine_id").orderBy(*newest_first())
    return (
        log.where(F.col("machine_id").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select(
            "machine_id", F.col("rank").cast("int"), "timestamp_utc", "ml_failure_probability",
            "torque_nm", "tool_wear_min",
            alert_reason(F.col("torque_nm"), F.col("tool_wear_min")).alias("alert_reason"),
        )
    )


def hourly(log: DataFrame) -> DataFrame:
    p = F.col("ml_failure_probability")
    return log.groupBy(utc_hour(F.col("timestamp_utc")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(p).alias("scored_rows"),
        F.avg(p).alias("mean_probability"),
        F.max(p).alias("max_probability"),
    )


def machine_daily(log: DataFrame) -> DataFrame:
    p = F.col("ml_failure_probability")
    return (
        log.where(F.col("machine_id").isNotNull())
        .groupBy("machine_id", event_date().alias("event_date"))
        .agg(
            F.count(F.lit(1)).alias("predictions"),
            F.max(p).alias("max_probability"),
            F.count_if(p > CRITICAL).alias("critical"),
            F.count_if(F.col("ml_prediction_lead") == 1).alias("flagged"),
            F.count_if(F.col("failure_target") == 1).alias("failures"),
        )
    )


def daily_quantiles(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p90 and p99 per day (Greenwald-Khanna sketches merged
    across tasks; rank error about rows/accuracy)."""
    p = F.col("ml_failure_probability")
    q = F.percentile_approx(p, [0.5, 0.9, 0.99], accuracy)
    return (
        log.where(p.isNotNull())
        .groupBy(event_date().alias("event_date"))
        .agg(F.count(F.lit(1)).alias("scored_rows"), q.alias("q"))
        .select(
            "event_date", "scored_rows",
            F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
        )
    )


def encode_messages(log: DataFrame) -> DataFrame:
    """Each log row plus ``value``: its twelve fields as UTF-8 JSON, nulls explicit."""
    return log.select(*LOG_COLUMNS, encode_json(*[F.col(c) for c in LOG_COLUMNS]).alias("value"))


# Jobs ---------------------------------------------------------------------

def log_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision/recall/F1/support of logged flags against logged labels."""
    return metrics.classification_report(read_log(spark, data_dir), "failure_target", "ml_prediction_lead")


def log_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC area of logged probabilities against logged labels."""
    return metrics.roc_auc(read_log(spark, data_dir), "failure_target", "ml_failure_probability")


def roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area from a fixed grid of score bins, for logs too large to rank."""
    return metrics.binned_roc_auc(read_log(spark, data_dir), "failure_target", "ml_failure_probability")


def probability_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily median, p90 and p99 of logged probabilities."""
    return daily_quantiles(read_log(spark, data_dir))


def daily_health_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day, rows per health status and the critical share."""
    return daily_health(read_log(spark, data_dir))


def daily_alert_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day and alert reason, rows and mean probability."""
    return daily_reasons(read_log(spark, data_dir))


def machine_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every machine's newest prediction with status, reason and row count."""
    return latest_per_machine(read_log(spark, data_dir))


def machine_recent_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard query per machine: its 100 newest predictions, ranked."""
    return recent_per_machine(read_log(spark, data_dir))


def daily_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day, confusion counts, precision and recall of logged flags."""
    return metrics.confusion_by(
        read_log(spark, data_dir), [event_date().alias("event_date")], "failure_target", "ml_prediction_lead"
    )


def hourly_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly rows, scored rows, mean and max probability over the whole log."""
    return hourly(read_log(spark, data_dir))


def machine_daily_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per machine and UTC day: predictions, max probability, critical, flagged, failures."""
    return machine_daily(read_log(spark, data_dir))


def encode_log_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log row encoded as one JSON message, ready to publish."""
    return encode_messages(read_log(spark, data_dir))


def append_log(spark: SparkSession, data_dir: str, out_dir: str | None = None,
               write_id: str = "batch-0001") -> DataFrame:
    """Appends the log rows as one batch to an empty log folder, then retries the
    same batch; returns the folder read back (the retry replaced itself)."""
    out_dir = out_dir or work_dir(spark, "append_log")
    rows = read_log(spark, data_dir)
    logio.append_log(rows, out_dir, write_id)
    logio.append_log(rows, out_dir, write_id)
    return logio.read_log_folder(spark, out_dir).select(*LOG_COLUMNS, "event_date", "write_id")


def compact_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rewrites the log without exact duplicate rows, partitioned by date."""
    out_dir = out_dir or work_dir(spark, "compact_log")
    logio.compact_log(read_log(spark, data_dir), out_dir)
    return logio.read_log_folder(spark, out_dir).select(*LOG_COLUMNS, "event_date")
