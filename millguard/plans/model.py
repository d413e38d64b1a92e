"""Scoring and explaining readings and log rows with a tree model given as a
node table (``tree_nodes``)."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millguard.functions.numeric import round_to, to_celsius
from millguard.functions.rules import failure_flag
from millguard.operators import explain as shap
from millguard.operators import metrics, sampling
from millguard.operators.features import logged_features, reading_features
from millguard.operators.trees import TreeEnsemble, score
from millguard.schemas import FEATURE_LABELS, FEATURES, LOG_COLUMNS, SENSORS_C, TREE_NODES
from millguard.session import work_dir
from millguard.sources import log as logio
from millguard.sources.readings import eligible_readings, read_readings, unique_readings
from millguard.sources.tables import read_table

# Default first stamp of a batch-scored table, so the job is repeatable.
DEFAULT_START = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
BATCH_SPACING_SECONDS = 3
# Feature columns rebuilt from logged values get their own names so they do
# not collide with the log's own columns.
LOGGED_FEATURES = [f"feature_{name}" for name in FEATURES]


def load_model(spark: SparkSession, data_dir: str) -> TreeEnsemble:
    """The tree model stored as table ``tree_nodes`` (bounded size, checked)."""
    return TreeEnsemble.from_table(read_table(spark, data_dir, "tree_nodes", TREE_NODES))


def reading_frame(readings: DataFrame, keep: list[str]) -> DataFrame:
    return readings.select(*[F.col(c) for c in keep], *reading_features())


def logged_frame(log: DataFrame, keep: list[str]) -> DataFrame:
    feats = [c.alias(name) for c, name in zip(logged_features(), LOGGED_FEATURES)]
    return log.select(*[F.col(c) for c in keep], *feats)


def probabilities_of(readings: DataFrame, model: TreeEnsemble, keep: list[str]) -> DataFrame:
    return score(reading_frame(readings, keep), model, keep)


def explanations_of(readings: DataFrame, model: TreeEnsemble, keep: list[str]) -> DataFrame:
    return shap.explain(reading_frame(readings, keep), model, keep)


def importance(explained: DataFrame) -> DataFrame:
    """Mean absolute and signed contribution per feature, ranked (one global
    aggregate, then eight rows)."""
    aggs = []
    for name in FEATURES:
        c = F.col(f"contrib_{name}")
        aggs += [F.avg(F.abs(c)).alias(f"abs_{name}"), F.avg(c).alias(f"mean_{name}")]
    totals = explained.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(k).alias("feature_index"), F.lit(label).alias("label"),
            F.col(f"abs_{name}").alias("mean_abs_contribution"), F.col(f"mean_{name}").alias("mean_contribution"),
        )
        for k, (name, label) in enumerate(zip(FEATURES, FEATURE_LABELS))
    ])
    ranked = totals.select(F.inline(rows))
    order = F.row_number().over(
        Window.orderBy(F.col("mean_abs_contribution").desc_nulls_last(), F.col("feature_index"))
    )
    return ranked.withColumn("importance_rank", order.cast("int"))


def missing_as_zero(df: DataFrame) -> DataFrame:
    """The five sensor columns with NULL and NaN read as 0 (the dashboard's view
    of an incomplete newest row)."""
    from millguard.functions.numeric import nan_to_null

    filled = {c: F.coalesce(nan_to_null(F.col(c).cast("double")), F.lit(0.0)).cast(df.schema[c].dataType)
              for c in SENSORS_C}
    return df.withColumns(filled)


def batch_rows(eligible: DataFrame, model: TreeEnsemble, start=None, extra: list[str] = ()) -> DataFrame:
    """Batch-scored log rows: stamped start + 3 s * i in udi order (``start``
    None means the time the job runs), with unrounded Celsius temperatures and
    the probability at 4 decimals, behind the ``extra`` columns."""
    stamped = sampling.space_timestamps(eligible, "udi", start, BATCH_SPACING_SECONDS)
    kelvin = ["air_temperature_k", "process_temperature_k"]
    keep = [*extra, "timestamp_utc", *kelvin, "rotational_speed_rpm", "torque_nm", "tool_wear_min"]
    scored = score(reading_frame(stamped, [*extra, "timestamp_utc", *kelvin]), model, keep)
    return scored.select(
        *extra, "timestamp_utc",
        to_celsius(F.col("air_temperature_k")).alias("air_temperature_c"),
        to_celsius(F.col("process_temperature_k")).alias("process_temperature_c"),
        "rotational_speed_rpm", "torque_nm", "tool_wear_min",
        round_to(F.col("probability"), 4).alias("ml_failure_probability"),
    )


# Jobs ---------------------------------------------------------------------

def failure_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-odds and probability of failure of every unambiguous reading."""
    unique = unique_readings(read_readings(spark, data_dir))
    return probabilities_of(unique, load_model(spark, data_dir), ["udi"]).select("udi", "log_odds", "probability")


def failure_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard 0/1 prediction per reading, cut at probability 0.5."""
    unique = unique_readings(read_readings(spark, data_dir))
    scored = probabilities_of(unique, load_model(spark, data_dir), ["udi", "machine_failure"])
    return scored.select(
        "udi", failure_flag(F.col("probability")).alias("prediction"), F.col("machine_failure").alias("failure_target")
    )


def model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classification report of the model on labeled, complete readings."""
    eligible = eligible_readings(read_readings(spark, data_dir), labeled=True)
    scored = probabilities_of(eligible, load_model(spark, data_dir), ["udi", "machine_failure"])
    predicted = scored.withColumn("prediction", failure_flag(F.col("probability")))
    return metrics.classification_report(predicted, "machine_failure", "prediction")


def model_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC area of the model's probabilities on labeled, complete readings."""
    eligible = eligible_readings(read_readings(spark, data_dir), labeled=True)
    scored = probabilities_of(eligible, load_model(spark, data_dir), ["udi", "machine_failure"])
    path = work_dir(spark, "scored_readings")  # both halves of the report read it, so readings are scored once
    scored.select("machine_failure", "probability").write.parquet(path)
    return metrics.roc_auc(spark.read.parquet(path), "machine_failure", "probability")


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-reading base value, eight feature contributions and log-odds."""
    unique = unique_readings(read_readings(spark, data_dir))
    return explanations_of(unique, load_model(spark, data_dir), ["udi"])


def feature_impacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per complete reading and feature: label, contribution, impact."""
    eligible = eligible_readings(read_readings(spark, data_dir))
    explained = explanations_of(eligible, load_model(spark, data_dir), ["udi"])
    return shap.per_feature_rows(explained, ["udi"]).select(
        "udi", "feature_index", "label", "contribution", "impact"
    )


def global_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight features ranked by mean absolute contribution over complete readings."""
    eligible = eligible_readings(read_readings(spark, data_dir))
    return importance(explanations_of(eligible, load_model(spark, data_dir), ["udi"]))


def latest_explanation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's 'why this prediction' panel for the newest log row,
    whose missing values are read as 0."""
    log = logio.read_log(spark, data_dir)
    newest = log.agg(F.max(logio.log_row_struct()).alias("r")).where(F.col("r").isNotNull()).select("r.*")
    filled = missing_as_zero(newest)
    frame = logged_frame(filled, [])
    explained = shap.explain(frame, load_model(spark, data_dir), LOGGED_FEATURES, LOGGED_FEATURES)
    renamed = explained.select(
        *[F.col(f).alias(name) for f, name in zip(LOGGED_FEATURES, FEATURES)], *shap.CONTRIB_COLUMNS
    )
    return shap.per_feature_rows(renamed, [], with_values=True).select(
        "feature_index", "label", "feature_value", "contribution", "impact"
    )


def rescore_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log row re-scored from its logged sensors, compared with the stored probability."""
    log = logio.read_log(spark, data_dir)
    scored = score(logged_frame(log, LOG_COLUMNS), load_model(spark, data_dir), LOG_COLUMNS, LOGGED_FEATURES)
    rescored = round_to(F.col("probability"), 4)
    return scored.select(
        *LOG_COLUMNS,
        rescored.alias("rescored_probability"),
        failure_flag(F.col("probability")).alias("rescored_lead"),
        (rescored == F.col("ml_failure_probability")).alias("matches"),
    )


def score_batch(spark: SparkSession, data_dir: str, start=DEFAULT_START, log_dir: str | None = None,
                n: int | None = None, seed: int = 42, run_id: str | None = None) -> DataFrame:
    """Scores every complete reading (or ``n`` of them, sampled repeatably),
    stamps the rows 3 s apart from ``start`` in udi order and appends them to
    the prediction log; returns the written rows. ``start=None`` stamps from now.

    Every run adds its own rows. To repeat a run that failed, pass both times the same
    ``run_id``: its rows then replace those of the first attempt."""
    log_dir = log_dir or work_dir(spark, "score_batch")
    start = start or dt.datetime.now(dt.timezone.utc)
    eligible = eligible_readings(read_readings(spark, data_dir))
    if n is not None:
        eligible = sampling.sample_rows(eligible, "udi", n, seed)
    eligible = eligible.persist()
    try:
        rows = batch_rows(eligible, load_model(spark, data_dir), start)
        write_id = f"batch-{run_id or uuid.uuid4().hex}"
        if not logio.append_log(rows, log_dir, write_id):
            return logio.to_log_rows(rows).limit(0)
    finally:
        eligible.unpersist()
    return logio.read_log_folder(spark, log_dir).where(F.col("write_id") == write_id).select(*LOG_COLUMNS)


CLICK_BATCH_SIZE = 10
CLICK_TRIGGER = "btn-generate"


def click_picks(clicks: DataFrame, population: int, k: int = CLICK_BATCH_SIZE, seed: int = 42) -> DataFrame:
    """For every click, k distinct row indexes in [0, population) (all if fewer),
    uniformly at random from (seed, refresh_id), as (refresh_id, refresh_time,
    seq, row_index).

    Floyd's algorithm, run per click as a Spark ``aggregate`` over k draws:
    for j = population-k .. population-1 draw t in [0, j]; take t unless it was
    already taken, else take j. Exactly k distinct indexes with no retries and
    without pairing clicks with every reading."""
    from millguard.functions.randomness import hash_bits

    if population <= k:
        picks = F.sequence(F.lit(0).cast("bigint"), F.lit(population - 1).cast("bigint")) if population else F.array()
    else:
        def step(acc, j):
            t = F.pmod(hash_bits(seed, "click", F.col("refresh_id"), j), j + 1)
            return F.when(F.array_contains(acc, t), F.array_append(acc, j)).otherwise(F.array_append(acc, t))

        picks = F.aggregate(
            F.sequence(F.lit(population - k).cast("bigint"), F.lit(population - 1).cast("bigint")),
            F.array().cast("array<bigint>"),
            step,
        )
    return clicks.select("refresh_id", "refresh_time", F.posexplode(picks).alias("seq", "row_index"))


def click_rows(clicks: DataFrame, eligible: DataFrame, model: TreeEnsemble, seed: int = 42) -> DataFrame:
    indexed = sampling.dense_index(eligible, "udi")
    population = indexed.count()
    picks = click_picks(clicks, population, seed=seed)
    chosen = picks.join(indexed, "row_index")
    kelvin = ["air_temperature_k", "process_temperature_k"]
    keep = ["refresh_id", "refresh_time", "seq", "udi", *kelvin, "rotational_speed_rpm", "torque_nm", "tool_wear_min"]
    scored = score(reading_frame(chosen, ["refresh_id", "refresh_time", "seq", "udi", *kelvin]), model, keep)
    return scored.select(
        "refresh_id",
        F.col("seq").cast("int").alias("seq"),
        F.timestamp_add("SECOND", F.col("seq") * BATCH_SPACING_SECONDS, F.col("refresh_time")).alias("timestamp_utc"),
        "udi",
        to_celsius(F.col("air_temperature_k")).alias("air_temperature_c"),
        to_celsius(F.col("process_temperature_k")).alias("process_temperature_c"),
        "rotational_speed_rpm", "torque_nm", "tool_wear_min",
        round_to(F.col("probability"), 4).alias("ml_failure_probability"),
    )


def click_batches(spark: SparkSession, data_dir: str, seed: int = 42, log_dir: str | None = None) -> DataFrame:
    """For every 'Generate New Predictions' click: ten sampled complete readings,
    scored and stamped 3 s apart from the click, appended to the prediction log
    (one write id per click, so a rerun replaces rather than duplicates)."""
    from millguard.schemas import REFRESHES

    log_dir = log_dir or work_dir(spark, "click_batches")
    clicks = read_table(spark, data_dir, "refreshes", REFRESHES).where(F.col("triggered_id") == CLICK_TRIGGER)
    eligible = eligible_readings(read_readings(spark, data_dir)).persist()
    try:
        rows = click_rows(clicks, eligible, load_model(spark, data_dir), seed)
        rows.write.mode("overwrite").parquet(f"{log_dir}/clicks")
    finally:
        eligible.unpersist()
    written = spark.read.parquet(f"{log_dir}/clicks")
    logio.append_log(written, f"{log_dir}/log", F.concat(F.lit("click-"), F.col("refresh_id").cast("string")))
    return written


def dashboard_tables(log: DataFrame, model: TreeEnsemble) -> dict[str, DataFrame]:
    """Everything one dashboard refresh shows, from one cached read of the 100
    newest log rows: the probability series, the recent count, the status and
    alert of the newest row, and its feature impacts (missing values read as 0).
    An empty log gives count 0, status 'N/A', 'Waiting...', and no series or impacts."""
    from millguard.plans import dashboard

    recent = dashboard.newest(log).persist()
    newest = missing_as_zero(dashboard.recent(recent, 1))
    explained = shap.explain(logged_frame(newest, []), model, LOGGED_FEATURES, LOGGED_FEATURES)
    renamed = explained.select(
        *[F.col(f).alias(name) for f, name in zip(LOGGED_FEATURES, FEATURES)], *shap.CONTRIB_COLUMNS
    )
    return {
        "recent": recent,
        "series": dashboard.probability_series_of(recent),
        "snapshot": dashboard.snapshot(recent),
        "impacts": shap.per_feature_rows(renamed, [], with_values=True),
    }
