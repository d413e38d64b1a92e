"""The dashboard's questions, answered as Spark jobs over the prediction log.

The dashboard shows the 100 newest predictions with their alert reason, a
probability chart, a 'Total Predictions' figure, a health status and an alert
banner for the newest prediction. Each is a separate job here so it can run
on its own; :func:`snapshot` computes the refresh-time bundle in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millguard.functions.numeric import r2
from millguard.functions.rules import alert_message, alert_reason, alert_severity, health_status
from millguard.schemas import REFRESHES
from millguard.sources.log import log_row_struct, newest_first, oldest_first, read_log
from millguard.sources.tables import read_table

RECENT_LIMIT = 100

# Equivalent SQL (DuckDB) over the table ``predictions_log``, used to test these jobs.
NEWEST_FIRST_SQL = """timestamp_utc DESC, machine_id DESC NULLS LAST, product_id DESC NULLS LAST,
  type DESC NULLS LAST, air_temperature_c DESC NULLS LAST, process_temperature_c DESC NULLS LAST,
  rotational_speed_rpm DESC NULLS LAST, torque_nm DESC NULLS LAST, tool_wear_min DESC NULLS LAST,
  failure_target DESC NULLS LAST, ml_failure_probability DESC NULLS LAST, ml_prediction_lead DESC NULLS LAST"""

ALERT_REASON_SQL = """CASE WHEN torque_nm > 60 THEN 'High Torque'
       WHEN tool_wear_min > 200 THEN 'High Tool Wear' ELSE 'Normal' END"""

RECENT_PREDICTIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {NEWEST_FIRST_SQL}) AS INTEGER) AS rank,
       timestamp_utc, machine_id, ml_failure_probability, torque_nm, tool_wear_min,
       air_temperature_c, process_temperature_c,
       round_even((process_temperature_c - air_temperature_c) * 100, 0) / 100 AS temperature_differential_c,
       rotational_speed_rpm,
       {ALERT_REASON_SQL} AS alert_reason
FROM predictions_log
QUALIFY rank <= 100
"""

PROBABILITY_SERIES_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (ORDER BY {NEWEST_FIRST_SQL}) AS rn, count(*) OVER () AS n
  FROM predictions_log
)
SELECT CAST(least(n, 100) - rn + 1 AS INTEGER) AS position, timestamp_utc, ml_failure_probability
FROM r WHERE rn <= 100
"""

LATEST_PREDICTION_SQL = f"""
SELECT * FROM predictions_log ORDER BY {NEWEST_FIRST_SQL} LIMIT 1
"""

RECENT_COUNT_SQL = """
SELECT least(count(*), 100) AS recent_count FROM predictions_log
"""

ALERT_REASONS_SQL = f"""
SELECT *, {ALERT_REASON_SQL} AS alert_reason FROM predictions_log
"""

HEALTH_STATUSES_SQL = """
SELECT *, CASE WHEN ml_failure_probability IS NULL THEN NULL
               WHEN ml_failure_probability > 0.7 THEN 'CRITICAL'
               WHEN ml_failure_probability > 0.5 THEN 'WARNING' ELSE 'HEALTHY' END AS health_status
FROM predictions_log
"""

ALERT_BANNERS_SQL = """
SELECT timestamp_utc, machine_id, ml_failure_probability,
       CASE WHEN ml_failure_probability IS NULL THEN NULL
            WHEN ml_failure_probability > 0.5
              THEN 'Probability: ' || printf('%.2f', round_even(ml_failure_probability * 100, 0) / 100)
            ELSE 'System Stable' END AS alert_message,
       CASE WHEN ml_failure_probability IS NULL THEN NULL
            WHEN ml_failure_probability > 0.7 THEN 'danger'
            WHEN ml_failure_probability > 0.5 THEN 'warning' ELSE 'success' END AS alert_severity
FROM predictions_log
"""

STATUS_SNAPSHOT_SQL = f"""
WITH n AS (SELECT count(*) AS n FROM predictions_log),
l AS (SELECT timestamp_utc, ml_failure_probability FROM predictions_log ORDER BY {NEWEST_FIRST_SQL} LIMIT 1),
s AS (
  SELECT least(n.n, 100) AS recent_count, l.timestamp_utc AS latest_timestamp,
         CASE WHEN n.n > 0 THEN coalesce(l.ml_failure_probability, 0.0) END AS latest_probability,
         CASE WHEN n.n > 0 THEN l.ml_failure_probability IS NULL END AS was_filled, n.n AS n
  FROM n LEFT JOIN l ON true
)
SELECT recent_count, latest_timestamp, latest_probability, was_filled,
       CASE WHEN n = 0 THEN 'N/A' WHEN latest_probability > 0.7 THEN 'CRITICAL'
            WHEN latest_probability > 0.5 THEN 'WARNING' ELSE 'HEALTHY' END AS status,
       CASE WHEN n = 0 THEN 'Waiting...'
            WHEN latest_probability > 0.5
              THEN 'Probability: ' || printf('%.2f', round_even(latest_probability * 100, 0) / 100)
            ELSE 'System Stable' END AS alert_message,
       CASE WHEN n = 0 THEN NULL WHEN latest_probability > 0.7 THEN 'danger'
            WHEN latest_probability > 0.5 THEN 'warning' ELSE 'success' END AS alert_severity
FROM s
"""

REFRESH_SNAPSHOTS_SQL = f"""
WITH j AS (
  SELECT r.refresh_id, r.refresh_time AS at_time, l.*
  FROM refreshes r LEFT JOIN predictions_log l ON l.timestamp_utc <= r.refresh_time
),
v AS (
  SELECT *, count(timestamp_utc) OVER (PARTITION BY refresh_id) AS visible,
         row_number() OVER (PARTITION BY refresh_id ORDER BY {NEWEST_FIRST_SQL}) AS rn
  FROM j
),
s AS (
  SELECT refresh_id, at_time AS refresh_time, least(visible, 100) AS recent_count,
         CASE WHEN visible > 0 THEN timestamp_utc END AS latest_timestamp,
         CASE WHEN visible > 0 THEN coalesce(ml_failure_probability, 0.0) END AS latest_probability, visible
  FROM v WHERE rn = 1
)
SELECT refresh_id, refresh_time, recent_count, latest_timestamp, latest_probability,
       CASE WHEN visible = 0 THEN 'N/A' WHEN latest_probability > 0.7 THEN 'CRITICAL'
            WHEN latest_probability > 0.5 THEN 'WARNING' ELSE 'HEALTHY' END AS status,
       CASE WHEN visible = 0 THEN 'Waiting...'
            WHEN latest_probability > 0.5
              THEN 'Probability: ' || printf('%.2f', round_even(latest_probability * 100, 0) / 100)
            ELSE 'System Stable' END AS alert_message
FROM s
"""


def recent(log: DataFrame, n: int = RECENT_LIMIT) -> DataFrame:
    """The n newest rows in the log's total order. Plans as a distributed top-k
    (each partition keeps its n best, then one merge of n x partitions rows)."""
    return log.orderBy(*newest_first()).limit(n)


def newest(log: DataFrame, n: int = RECENT_LIMIT) -> DataFrame:
    """:func:`recent` for a stored log. The time of the n-th newest row is found first, from
    that column alone, so that other columns are only read where rows can be among the newest."""
    times = log.select("timestamp_utc").orderBy(F.desc("timestamp_utc")).limit(n)
    return recent(log.where(F.col("timestamp_utc") >= times.agg(F.min("timestamp_utc")).scalar()), n)


def with_alert_reason(log: DataFrame) -> DataFrame:
    return log.withColumn("alert_reason", alert_reason(F.col("torque_nm"), F.col("tool_wear_min")))


def ranked_recent(log: DataFrame, n: int = RECENT_LIMIT) -> DataFrame:
    """The recent rows with rank 1 for the newest (window over at most n rows)."""
    return recent(log, n).withColumn("rank", F.row_number().over(Window.orderBy(*newest_first())))


def recent_predictions_of(log: DataFrame, n: int = RECENT_LIMIT) -> DataFrame:
    return ranked_recent(log, n).select(
        F.col("rank").cast("int"),
        "timestamp_utc", "machine_id", "ml_failure_probability", "torque_nm", "tool_wear_min",
        "air_temperature_c", "process_temperature_c",
        r2(F.col("process_temperature_c") - F.col("air_temperature_c")).alias("temperature_differential_c"),
        "rotational_speed_rpm",
        alert_reason(F.col("torque_nm"), F.col("tool_wear_min")).alias("alert_reason"),
    )


def probability_series_of(log: DataFrame, n: int = RECENT_LIMIT) -> DataFrame:
    return recent(log, n).select(
        F.row_number().over(Window.orderBy(*oldest_first())).cast("int").alias("position"),
        "timestamp_utc", "ml_failure_probability",
    )


def _snapshot_columns(count: Column, latest_time: Column, latest_p: Column, empty: Column) -> dict[str, Column]:
    """Snapshot fields by name; a NULL newest probability is read as 0."""
    filled = F.coalesce(latest_p, F.lit(0.0))
    return {
        "recent_count": F.least(count, F.lit(RECENT_LIMIT)).cast("bigint"),
        "latest_timestamp": F.when(~empty, latest_time),
        "latest_probability": F.when(~empty, filled),
        "was_filled": F.when(~empty, latest_p.isNull()),
        "status": F.when(empty, F.lit("N/A")).otherwise(health_status(filled)),
        "alert_message": F.when(empty, F.lit("Waiting...")).otherwise(alert_message(filled)),
        "alert_severity": F.when(~empty, alert_severity(filled)),
    }


def snapshot(log: DataFrame) -> DataFrame:
    """The dashboard status for the whole log, in one global aggregate.

    The count of the 100 newest rows is min(100, rows) and the newest of them
    is the newest row overall, so no sort is needed: one pass with partial
    aggregation gives the count and max(row struct)."""
    agg = log.agg(F.count(F.lit(1)).alias("n"), F.max(log_row_struct()).alias("latest"))
    cols = _snapshot_columns(
        F.col("n"), F.col("latest.timestamp_utc"), F.col("latest.ml_failure_probability"), F.col("n") == 0
    )
    return agg.select(*[c.alias(name) for name, c in cols.items()])


TARGET_BUCKETS = 100_000


def bucket_width(log: DataFrame, refreshes: DataFrame, target: int = TARGET_BUCKETS) -> int:
    """Seconds per time bucket so that the span of log and refresh times is
    cut into about ``target`` buckets (two scalars come back to the driver)."""
    span = log.select(F.col("timestamp_utc").alias("t")).unionByName(refreshes.select(F.col("refresh_time").alias("t")))
    bounds = span.agg(F.min("t").alias("lo"), F.max("t").alias("hi")).first()
    if bounds["lo"] is None:
        return 3600
    seconds = (bounds["hi"] - bounds["lo"]).total_seconds()
    return max(1, int(seconds // target) + 1)


def snapshots_at(log: DataFrame, refreshes: DataFrame, bucket_seconds: int | None = None) -> DataFrame:
    """For every refresh, the status as the log stood at ``refresh_time``
    (rows with timestamp_utc <= refresh_time are visible).

    An as-of prefix computation without a single-task window:
    1. log rows collapse to one row per distinct timestamp (count, newest row),
       with map-side partial aggregation;
    2. timestamps and refreshes are grouped into time buckets; a window
       partitioned by bucket gives the running count and newest row inside
       each bucket (log rows sort before a refresh at the same instant);
    3. a small per-bucket table carries the totals of all earlier buckets.
    The visible count is the earlier buckets' total plus the in-bucket running
    count, and the newest visible row the greater of the two maxima. By
    default the bucket width adapts to the time span, keeping the per-bucket
    table near 100,000 rows and each bucket a small slice of time."""
    micros = (bucket_seconds or bucket_width(log, refreshes)) * 1_000_000
    ticks = log.groupBy("timestamp_utc").agg(
        F.count(F.lit(1)).alias("n"), F.max(log_row_struct()).alias("best")
    )
    best_type = ticks.schema["best"].dataType
    events = ticks.select(
        F.col("timestamp_utc").alias("t"), F.lit(0).alias("kind"), "n", "best",
        F.lit(None).cast("bigint").alias("refresh_id"),
    ).unionByName(
        refreshes.select(
            F.col("refresh_time").alias("t"), F.lit(1).alias("kind"), F.lit(0).cast("bigint").alias("n"),
            F.lit(None).cast(best_type).alias("best"), F.col("refresh_id"),
        )
    ).withColumn("bucket", F.coalesce(F.floor(F.unix_micros("t") / F.lit(micros)), F.lit(-1)))

    in_bucket = Window.partitionBy("bucket").orderBy("t", "kind").rowsBetween(Window.unboundedPreceding, 0)
    running = events.withColumn("run_n", F.sum("n").over(in_bucket)).withColumn(
        "run_best", F.max("best").over(in_bucket)
    )

    # A bucket's totals are its largest running values, so both branches read
    # the same windowed rows and share one shuffle of the events.
    totals = running.groupBy("bucket").agg(F.max("run_n").alias("bucket_n"), F.max("run_best").alias("bucket_best"))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    prefix = totals.select(
        "bucket",
        F.coalesce(F.sum("bucket_n").over(before), F.lit(0)).alias("prior_n"),
        F.max("bucket_best").over(before).alias("prior_best"),
    )
    at_refresh = running.where(F.col("kind") == 1).join(prefix, "bucket")
    visible = F.col("prior_n") + F.col("run_n")
    latest = F.greatest(F.col("prior_best"), F.col("run_best"))
    joined = at_refresh.select("refresh_id", "t", visible.alias("visible"), latest.alias("latest"))
    cols = _snapshot_columns(
        F.col("visible"), F.col("latest.timestamp_utc"), F.col("latest.ml_failure_probability"),
        F.col("visible") == 0,
    )
    keep = ["recent_count", "latest_timestamp", "latest_probability", "status", "alert_message"]
    return joined.select("refresh_id", F.col("t").alias("refresh_time"), *[cols[k].alias(k) for k in keep])


# Jobs ---------------------------------------------------------------------

def recent_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 newest predictions across all machines with the alert reason."""
    return recent_predictions_of(newest(read_log(spark, data_dir)))


def probability_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recent probabilities oldest first for the chart; NULLs stay as gaps."""
    return probability_series_of(newest(read_log(spark, data_dir)))


def latest_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single newest logged prediction with all twelve fields."""
    return newest(read_log(spark, data_dir), 1)


def recent_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """'Total Predictions': the number of recent rows, capped at 100 on purpose."""
    return read_log(spark, data_dir).agg(
        F.least(F.count(F.lit(1)), F.lit(RECENT_LIMIT)).cast("bigint").alias("recent_count")
    )


def alert_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log row with its alert reason from torque and tool wear."""
    return with_alert_reason(read_log(spark, data_dir))


def health_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log row with a health status from its stored probability."""
    return read_log(spark, data_dir).withColumn("health_status", health_status(F.col("ml_failure_probability")))


def alert_banners(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard alert text and severity for every log row."""
    p = F.col("ml_failure_probability")
    return read_log(spark, data_dir).select(
        "timestamp_utc", "machine_id", "ml_failure_probability",
        alert_message(p).alias("alert_message"), alert_severity(p).alias("alert_severity"),
    )


def status_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One dashboard refresh: recent count, newest probability, status and alert."""
    return snapshot(newest(read_log(spark, data_dir)))


def refresh_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replays the dashboard: the status snapshot at every recorded refresh."""
    return snapshots_at(read_log(spark, data_dir), read_table(spark, data_dir, "refreshes", REFRESHES))

