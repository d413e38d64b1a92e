"""Labels that a model which never saw them contradicts."""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millguard.functions.randomness import hash_bits
from millguard.operators import training
from millguard.operators.features import reading_features
from millguard.operators.ranking import numbered
from millguard.operators.trees import TreeEnsemble, score
from millguard.session import work_dir
from millguard.sources.readings import eligible_readings, read_readings

FOLDS = 5


def dealt_in_folds(readings: DataFrame, folds: int = FOLDS, seed: int = training.SEED) -> DataFrame:
    """udi, machine_failure, the eight features and ``fold`` (1 to ``folds``) of every complete reading labelled
    0 or 1. Within a label, the sizes of folds differ by at most one: its readings lie side
    by side in one order, by a hash of their udi, and are dealt out in turn."""
    labelled = eligible_readings(readings).where(F.col("machine_failure").isin(0, 1))
    frame = labelled.select("udi", "machine_failure", *reading_features(), hash_bits(seed, "fold", F.col("udi")).alias("_hash"))
    placed = numbered(frame, [F.asc("machine_failure"), F.asc("_hash"), F.asc("udi")], "place")
    return placed.withColumn("fold", (F.col("place") % folds + 1).cast("int")).drop("_hash", "place")


def doubtful_labels(readings: DataFrame, folds: int = FOLDS, trees: int = training.TREES, at_once: int = FOLDS) -> DataFrame:
    """Every complete labelled reading with the failure probability that a model trained on the other folds
    gives it, and ``label_doubt``, how far that is from its label.

    Up to ``at_once`` models are trained side by side, since the steps of one leave most of a cluster
    idle; each keeps its training rows in memory. A fold without any other reading to learn from raises an error."""
    spark, path = readings.sparkSession, work_dir(readings.sparkSession, "folds")
    dealt = dealt_in_folds(readings, folds)
    dealt.write.partitionBy("fold").parquet(path)
    frame = spark.read.schema(dealt.schema).parquet(path)
    used = [row.fold for row in frame.select("fold").distinct().orderBy("fold").collect()]
    if len(used) == 1:
        raise ValueError("there are too few labelled, complete readings to train on")

    def judged(fold: int) -> DataFrame:
        model = training.fit(frame.where(F.col("fold") != fold), "machine_failure", trees)
        training.save(model, f"{path}-models/{fold}")
        ensemble = TreeEnsemble.from_table(training.node_table(spark, f"{path}-models/{fold}"))
        return score(frame.where(F.col("fold") == fold), ensemble, ["udi", "machine_failure", "fold"])

    scored = frame.select("udi", "machine_failure", "fold", F.lit(0.0).alias("log_odds"), F.lit(0.0).alias("probability")).limit(0)
    if used:
        with ThreadPool(at_once) as pool:
            for part in pool.map(inheritable_thread_target(spark)(judged), used, chunksize=1):
                scored = scored.union(part)
    return scored.select(
        "udi", "machine_failure", "fold", F.col("probability").alias("failure_probability"),
        F.abs(F.col("machine_failure") - F.col("probability")).alias("label_doubt"),
    )


def find_doubtful_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Doubt about the labels of the readings table, from five models."""
    return doubtful_labels(read_readings(spark, data_dir))
