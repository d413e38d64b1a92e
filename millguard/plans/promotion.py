"""Retraining on live telemetry, and replacing the model only by a better one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millguard.operators import metrics, training
from millguard.operators.features import logged_features
from millguard.operators.ranking import numbered
from millguard.operators.trees import TreeEnsemble, score
from millguard.plans.telemetry import unique_valid_messages
from millguard.schemas import FEATURES, SENSORS_C, TREE_NODES
from millguard.session import work_dir
from millguard.sources import models
from millguard.sources.tables import read_table

TEST_SHARE = 0.2


def compare_models(test: DataFrame, contenders: dict[str, TreeEnsemble]) -> DataFrame:
    """One row per model, judged on all of ``test`` (failure_target and the eight features): messages,
    failures, alerts (p > 0.5), caught (alerts that are failures) and the exact roc_auc."""
    spark, path = test.sparkSession, work_dir(test.sparkSession, "judged")
    for name, model in contenders.items():
        score(test, model, ["failure_target"]).withColumn("model", F.lit(name)).write.mode("append").parquet(path)
    judged = spark.read.parquet(path)
    failed, alert = F.col("failure_target") == 1, F.col("probability") > 0.5
    counts = judged.groupBy("model").agg(
        F.count("*").alias("messages"), F.count_if(failed).alias("failures"), F.count_if(alert).alias("alerts"), F.count_if(alert & failed).alias("caught")
    )
    areas = metrics.roc_auc(judged, "failure_target", "probability", keys=["model"]).select("model", "roc_auc")
    names = spark.createDataFrame([(name,) for name in contenders], "model string")
    return names.join(counts, "model", "left").join(areas, "model", "left").na.fill(0, ["messages", "failures", "alerts", "caught"])


def retrain(messages: DataFrame, folder: str, trees: int = training.TREES) -> DataFrame:
    """Train a candidate on the older 80% of ``messages`` (valid, each once) and judge it and the current
    model of ``folder`` (see :mod:`millguard.sources.models`) on the newest 20%.

    The candidate becomes the current model only if its ROC area is larger. Only messages with a 0/1 label
    and all sensors count. Returns the two rows of :func:`compare_models` with ``promoted``."""
    spark = messages.sparkSession
    usable = messages.where(F.col("failure_target").isin(0, 1)).dropna(subset=SENSORS_C)
    frame = numbered(usable.select("timestamp_utc", "message_id", "failure_target", *(c.alias(f"feature_{k}") for k, c in enumerate(logged_features()))), [F.asc("timestamp_utc"), F.asc("message_id")], "place")
    frame = frame.select("place", "failure_target", *(F.col(f"feature_{k}").alias(name) for k, name in enumerate(FEATURES)))
    n = frame.count()
    kept = n - int(TEST_SHARE * n + 0.5)
    if not kept:
        raise ValueError("there are no labelled, complete messages to train on")
    model, path = training.fit(frame.where(F.col("place") <= kept), "failure_target", trees), work_dir(spark, "candidate")
    training.save(model, path)
    candidate = models.save_version(training.node_table(spark, path), folder)
    contenders = {
        "current": models.load_current(spark, folder),
        "candidate": TreeEnsemble.from_table(spark.read.parquet(f"{folder}/versions/{candidate}")),
    }
    rows = compare_models(frame.where(F.col("place") > kept), contenders).collect()  # one for each model
    area = {r.model: r.roc_auc for r in rows}
    better = None not in area.values() and area["candidate"] > area["current"]
    if better:
        models.promote(spark, folder, candidate)
    result = spark.createDataFrame(rows, "model string, messages long, failures long, alerts long, caught long, roc_auc double")
    return result.withColumn("promoted", (F.col("model") == "candidate") & F.lit(better))


def promote_model(spark: SparkSession, data_dir: str, folder: str | None = None, trees: int = training.TREES) -> DataFrame:
    """Retrain on the telemetry of ``data_dir``. A model folder without a current model starts with the table tree_nodes."""
    folder = folder or work_dir(spark, "models")
    if models.current_version(spark, folder) is None:
        models.promote(spark, folder, models.save_version(read_table(spark, data_dir, "tree_nodes", TREE_NODES), folder))
    return retrain(unique_valid_messages(spark, data_dir), folder, trees)
