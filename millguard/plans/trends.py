"""Fleet-level trends built on the prediction log and the model: rising risk
per machine, model drift, and model quality per product grade."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millguard.functions.rules import failure_flag
from millguard.functions.time import utc_date, utc_hour
from millguard.operators import metrics
from millguard.operators.grades import normalize_grade
from millguard.session import ship_package, work_dir
from millguard.plans.model import load_model, probabilities_of, rescore_log
from millguard.sources.log import read_log
from millguard.sources.readings import eligible_readings, read_readings

WINDOW_HOURS = 24

# Equivalent SQL (DuckDB) over ``predictions_log``, used to test these jobs.
MACHINE_RISK_TREND_SQL = """
WITH h AS (
  SELECT machine_id, timezone('UTC', date_trunc('hour', timezone('UTC', timestamp_utc))) AS hour_start,
         count(*) AS predictions, count(ml_failure_probability) AS scored,
         sum(ml_failure_probability) AS total, max(ml_failure_probability) AS max_probability
  FROM predictions_log WHERE machine_id IS NOT NULL GROUP BY 1, 2
)
SELECT machine_id, hour_start, predictions, max_probability,
       sum(total) OVER w / nullif(sum(scored) OVER w, 0) AS rolling_mean_24h,
       max(max_probability) OVER w AS rolling_max_24h
FROM h
WINDOW w AS (PARTITION BY machine_id ORDER BY hour_start RANGE BETWEEN INTERVAL 23 HOURS PRECEDING AND CURRENT ROW)
"""


def risk_trend(log: DataFrame, hours: int = WINDOW_HOURS) -> DataFrame:
    """Per machine and UTC hour: predictions, the hour's highest probability,
    and the mean and maximum probability over the trailing ``hours`` hours.

    The log is first rolled up per (machine, hour) with partial aggregation;
    the rolling window then runs over those hourly rows, so even a machine with
    a third of the log contributes one row per hour to its window partition."""
    p = F.col("ml_failure_probability")
    hourly = (
        log.where(F.col("machine_id").isNotNull())
        .groupBy("machine_id", utc_hour(F.col("timestamp_utc")).alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("predictions"),
            F.count(p).alias("scored"),
            F.sum(p).alias("total"),
            F.max(p).alias("max_probability"),
        )
    )
    w = (
        Window.partitionBy("machine_id")
        .orderBy(F.unix_seconds(F.col("hour_start")))
        .rangeBetween(-(hours - 1) * 3600, 0)
    )
    return hourly.select(
        "machine_id", "hour_start", "predictions", "max_probability",
        F.try_divide(F.sum("total").over(w), F.sum("scored").over(w).cast("double")).alias("rolling_mean_24h"),
        F.max("max_probability").over(w).alias("rolling_max_24h"),
    )


def drift_by_day(rescored: DataFrame) -> DataFrame:
    """Per UTC day: rows, rows both stored and rescored, the share whose 4-decimal
    probabilities match, and the mean absolute difference."""
    both = F.col("ml_failure_probability").isNotNull() & F.col("rescored_probability").isNotNull()
    diff = F.abs(F.col("rescored_probability") - F.col("ml_failure_probability"))
    return (
        rescored.groupBy(utc_date(F.col("timestamp_utc")).alias("event_date"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(both).alias("compared"),
            F.count_if(F.col("matches")).alias("matching"),
            F.avg(F.when(both, diff)).alias("mean_abs_difference"),
        )
        .withColumn("match_share", F.try_divide(F.col("matching").cast("double"), F.col("compared").cast("double")))
    )


def quality_by_grade(scored: DataFrame) -> DataFrame:
    """Confusion counts, precision, recall and F1 of class 1, and the exact ROC
    area, per normalized grade. The grade normalizer runs on the distinct raw
    ``type`` values only."""
    ship_package(scored.sparkSession)
    grades = scored.select("type").distinct().withColumn("grade", normalize_grade(F.col("type")))
    labeled = scored.join(grades, scored["type"].eqNullSafe(grades["type"]), "left").drop(grades["type"])
    predicted = labeled.withColumn("prediction", failure_flag(F.col("probability")))
    counts = metrics.confusion_by(predicted, ["grade"], "machine_failure", "prediction")
    counts = counts.withColumn(
        "f1", F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")),
                         F.lit(0.0))
    )
    auc = metrics.roc_auc(labeled, "machine_failure", "probability", keys=["grade"]).select(
        F.col("grade").alias("_grade"), "roc_auc"
    )
    return counts.join(auc, counts["grade"].eqNullSafe(auc["_grade"]), "left").drop("_grade")


def machine_risk_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per machine and hour, the rolling 24-hour mean and maximum of logged
    probability, to spot machines whose risk is rising."""
    return risk_trend(read_log(spark, data_dir))


def model_drift_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, how far today's model disagrees with the probabilities it logged."""
    return drift_by_day(rescore_log(spark, data_dir))


def fleet_quality_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's failure-prediction quality on labeled readings, per product grade."""
    eligible = eligible_readings(read_readings(spark, data_dir), labeled=True)
    path = work_dir(spark, "scored_readings")  # every part of the report reads it, so readings are scored once
    scored = probabilities_of(eligible, load_model(spark, data_dir), ["type", "machine_failure"])
    scored.select("type", "machine_failure", "probability").write.parquet(path)
    return quality_by_grade(spark.read.parquet(path))


OLDEST_FIRST_SQL = """timestamp_utc, machine_id NULLS FIRST, product_id NULLS FIRST, type NULLS FIRST,
  air_temperature_c NULLS FIRST, process_temperature_c NULLS FIRST, rotational_speed_rpm NULLS FIRST,
  torque_nm NULLS FIRST, tool_wear_min NULLS FIRST, failure_target NULLS FIRST,
  ml_failure_probability NULLS FIRST, ml_prediction_lead NULLS FIRST"""

ALERT_EPISODES_SQL = f"""
WITH u AS (
  SELECT *, count(*) AS copies FROM predictions_log WHERE machine_id IS NOT NULL GROUP BY ALL
),
r AS (
  SELECT *, coalesce(ml_failure_probability > 0.7, false) AS crit,
         row_number() OVER (PARTITION BY machine_id ORDER BY {OLDEST_FIRST_SQL}) AS rn,
         row_number() OVER (PARTITION BY machine_id, coalesce(ml_failure_probability > 0.7, false)
                            ORDER BY {OLDEST_FIRST_SQL}) AS rc
  FROM u
)
SELECT machine_id, min(timestamp_utc) AS episode_start, max(timestamp_utc) AS episode_end,
       sum(copies)::BIGINT AS rows, max(ml_failure_probability) AS peak_probability
FROM r WHERE crit GROUP BY machine_id, rn - rc
"""


def run_rows(log: DataFrame, flag: Column) -> DataFrame:
    """The rows of machines' logs (oldest first, ties broken by the other
    columns) where ``flag`` holds, each with the key (machine_id, _anchor,
    _local) of the maximal run of consecutive flagged rows it belongs to.

    Two levels, so no task holds a whole machine's history:
    1. Inside each (machine, hour), one ordered window numbers the rows and
       counts flag changes; the running count names each local run. Both come
       from a single sort, so exact duplicate rows cannot be ordered two ways.
       A run notes whether it touches the hour's first or last row.
    2. Per machine, a table of its non-empty hours (one row per hour, even for
       a machine with a third of the log) links an hour that ends flagged to
       the next one that starts flagged. Each linked chain gets the hour where
       it began as its anchor, by a running maximum over that small table.
    Runs inside one hour keep their own local key instead."""
    from millguard.sources.log import oldest_first

    rows = (
        log.where(F.col("machine_id").isNotNull())
        .withColumn("_flag", F.coalesce(flag, F.lit(False)))
        .withColumn("_b", utc_hour(F.col("timestamp_utc")))
    )
    in_hour = Window.partitionBy("machine_id", "_b").orderBy(*oldest_first())
    upto = in_hour.rowsBetween(Window.unboundedPreceding, 0)
    changed = F.when(F.lag("_flag").over(in_hour).eqNullSafe(F.col("_flag")), F.lit(0)).otherwise(F.lit(1))
    ranked = (
        rows.withColumn("_rn", F.row_number().over(in_hour))
        .withColumn("_chg", changed)
        .withColumn("_g", F.sum("_chg").over(upto))
        .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("machine_id", "_b")))
    )
    flagged = ranked.where(F.col("_flag"))
    runs = (
        flagged.groupBy("machine_id", "_b", "_g")
        .agg(F.min("_rn").alias("_first"), F.max("_rn").alias("_last"), F.max("_n").alias("_n"))
        .withColumn("_touch_start", F.col("_first") == 1)
        .withColumn("_touch_end", F.col("_last") == F.col("_n"))
    )
    edges = runs.groupBy("machine_id", "_b").agg(
        F.max(F.col("_touch_start").cast("int")).alias("_starts"),
        F.max(F.col("_touch_end").cast("int")).alias("_ends"),
        F.max((F.col("_touch_start") & F.col("_touch_end")).cast("int")).alias("_through"),
    )
    hours = (
        rows.select("machine_id", "_b").distinct()
        .join(edges, ["machine_id", "_b"], "left")
        .fillna(0, subset=["_starts", "_ends", "_through"])
    )
    order = Window.partitionBy("machine_id").orderBy("_b")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    linked = (F.coalesce(F.lag("_ends").over(order), F.lit(0)) == 1) & (F.col("_starts") == 1)
    hours = hours.withColumn("_new", ~linked)
    origin = F.when((F.col("_through") == 0) | F.col("_new"), F.col("_b"))
    hours = hours.withColumn("_prior_origin", F.max(origin).over(before))
    hours = hours.withColumn("_anchor_start", F.when(F.col("_new"), F.col("_b")).otherwise(F.col("_prior_origin")))
    hours = hours.withColumn(
        "_anchor_end", F.when(F.col("_through") == 1, F.col("_anchor_start")).otherwise(F.col("_b"))
    ).select("machine_id", "_b", "_new", "_anchor_start", "_anchor_end")
    keys = (
        runs.join(hours, ["machine_id", "_b"])
        .withColumn(
            "_anchor",
            # A run that begins with its hour continues another only if that one is linked.
            F.when(F.col("_touch_start") & ~F.col("_new"), F.col("_anchor_start")).when(F.col("_touch_end"), F.col("_anchor_end")),
        )
        .withColumn("_local", F.when(F.col("_anchor").isNull(), F.struct("_b", "_g")))
        .select("machine_id", "_b", "_g", "_anchor", "_local")
    )
    return flagged.join(keys, ["machine_id", "_b", "_g"])


def critical_episodes(log: DataFrame, critical: float = 0.7) -> DataFrame:
    """Maximal runs of consecutive CRITICAL predictions (stored probability above
    ``critical``) per machine, in the log's order (oldest first, ties broken by
    the other columns); a non-critical or unscored prediction ends a run. See
    :func:`run_rows` for how runs are found without a per-machine window."""
    p = F.col("ml_failure_probability")
    rows = run_rows(log, p > F.lit(critical))
    return rows.groupBy("machine_id", "_anchor", "_local").agg(
        F.min("timestamp_utc").alias("episode_start"),
        F.max("timestamp_utc").alias("episode_end"),
        F.count(F.lit(1)).alias("rows"),
        F.max(p).alias("peak_probability"),
    ).drop("_anchor", "_local")


def failure_lead_times(log: DataFrame) -> DataFrame:
    """For every logged true failure (failure_target = 1), whether the model had
    flagged that prediction (ml_prediction_lead = 1) and, if so, how long before
    it the unbroken run of flagged predictions containing it began.

    Runs come from :func:`run_rows`; the failure rows are joined to the start
    time of their run, so each failure costs a lookup, not a scan of its
    machine's history."""
    flag = F.col("ml_prediction_lead") == 1
    rows = run_rows(log, flag)
    starts = rows.groupBy("machine_id", "_anchor", "_local").agg(F.min("timestamp_utc").alias("first_flag_time"))
    starts = starts.select(
        F.col("machine_id").alias("_m"), F.col("_anchor").alias("_a"), F.col("_local").alias("_l"), "first_flag_time"
    )
    failures = rows.where(F.col("failure_target") == 1)
    # A run key has either an anchor hour or a local key, the other being NULL.
    same_run = (
        (failures["machine_id"] == starts["_m"])
        & failures["_anchor"].eqNullSafe(starts["_a"])
        & failures["_local"].eqNullSafe(starts["_l"])
    )
    flagged_failures = (
        failures.join(starts, same_run)
        .select(
            "machine_id", F.col("timestamp_utc").alias("failure_time"), F.lit(True).alias("flagged"),
            "first_flag_time",
            ((F.unix_micros("timestamp_utc") - F.unix_micros("first_flag_time")) / F.lit(1e6)).alias("lead_seconds"),
        )
    )
    missed = log.where(
        F.col("machine_id").isNotNull() & (F.col("failure_target") == 1) & ~F.coalesce(flag, F.lit(False))
    ).select(
        "machine_id", F.col("timestamp_utc").alias("failure_time"), F.lit(False).alias("flagged"),
        F.lit(None).cast("timestamp").alias("first_flag_time"), F.lit(None).cast("double").alias("lead_seconds"),
    )
    return flagged_failures.unionByName(missed)


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per machine, each unbroken run of CRITICAL predictions: start, end, rows
    and peak probability."""
    return critical_episodes(read_log(spark, data_dir))


FAILURE_LEAD_TIME_SQL = f"""
WITH u AS (
  SELECT *, count(*) AS copies FROM predictions_log WHERE machine_id IS NOT NULL GROUP BY ALL
),
r AS (
  SELECT *, coalesce(ml_prediction_lead = 1, false) AS flag,
         row_number() OVER (PARTITION BY machine_id ORDER BY {OLDEST_FIRST_SQL}) AS rn,
         row_number() OVER (PARTITION BY machine_id, coalesce(ml_prediction_lead = 1, false)
                            ORDER BY {OLDEST_FIRST_SQL}) AS rc
  FROM u
),
i AS (SELECT machine_id, rn - rc AS g, min(timestamp_utc) AS first_flag FROM r WHERE flag GROUP BY 1, 2),
f AS (
  SELECT r.machine_id, r.timestamp_utc AS failure_time, r.flag AS flagged,
         CASE WHEN r.flag THEN i.first_flag END AS first_flag_time,
         CASE WHEN r.flag THEN (epoch_us(r.timestamp_utc) - epoch_us(i.first_flag)) / 1e6 END AS lead_seconds,
         r.copies
  FROM r LEFT JOIN i ON r.flag AND i.machine_id = r.machine_id AND i.g = r.rn - r.rc
  WHERE r.failure_target = 1
)
SELECT machine_id, failure_time, flagged, first_flag_time, lead_seconds
FROM (SELECT *, unnest(range(copies)) AS copy FROM f)
"""


def machine_failure_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """How early the model warned before each logged true failure."""
    return failure_lead_times(read_log(spark, data_dir))


GAP_MINUTES = 60

# Equivalent SQL (DuckDB) over a view ``telemetry_valid`` of the valid messages
# (message_id, machine_id, timestamp_utc), used to test telemetry_gaps.
TELEMETRY_GAPS_SQL = """
WITH m AS (
  SELECT DISTINCT message_id, machine_id, timestamp_utc FROM telemetry_valid
),
s AS (
  SELECT machine_id, lag(timestamp_utc) OVER (PARTITION BY machine_id ORDER BY timestamp_utc) AS gap_start,
         timestamp_utc AS gap_end
  FROM m
)
SELECT machine_id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 6e7 AS gap_minutes
FROM s WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 3600000000::BIGINT
"""


def silent_periods(messages: DataFrame, minutes: int = GAP_MINUTES) -> DataFrame:
    """Per machine, every stretch longer than ``minutes`` between two consecutive
    valid messages (by message time): gap_start, gap_end and gap_minutes.

    Consecutive messages are either in the same (machine, hour), found with a
    window inside that hour, or the last message of one non-empty hour and the
    first of the machine's next non-empty hour, found with a window over a
    table of one row per machine-hour. No window spans a machine's history."""
    limit = minutes * 60_000_000
    m = messages.select("machine_id", "timestamp_utc").withColumn("_b", utc_hour(F.col("timestamp_utc")))
    in_hour = Window.partitionBy("machine_id", "_b").orderBy("timestamp_utc")
    inside = m.select(
        "machine_id", F.lag("timestamp_utc").over(in_hour).alias("gap_start"), F.col("timestamp_utc").alias("gap_end")
    )
    hours = m.groupBy("machine_id", "_b").agg(F.min("timestamp_utc").alias("_first"), F.max("timestamp_utc").alias("_last"))
    across = hours.select(
        "machine_id",
        F.lag("_last").over(Window.partitionBy("machine_id").orderBy("_b")).alias("gap_start"),
        F.col("_first").alias("gap_end"),
    )
    span = F.unix_micros("gap_end") - F.unix_micros("gap_start")
    return (
        inside.unionByName(across)
        .where(F.col("gap_start").isNotNull() & (span > F.lit(limit)))
        .withColumn("gap_minutes", span / F.lit(60_000_000.0))
    )


def telemetry_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per machine, periods of more than an hour without a valid telemetry message."""
    from millguard.plans.telemetry import unique_valid_messages

    return silent_periods(unique_valid_messages(spark, data_dir))
