"""Comparing the current model with the predictions that were logged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millguard.functions.numeric import round_to
from millguard.operators.roc_comparison import compare_roc
from millguard.operators.trees import TreeEnsemble, score
from millguard.plans.model import LOGGED_FEATURES, load_model, logged_frame
from millguard.sources.log import read_log


def compare_with_log(log: DataFrame, model: TreeEnsemble) -> DataFrame:
    """ROC areas of the logged probabilities and of ``model`` on the labelled rows of ``log`` (each
    distinct row once), and their difference: if its interval holds 0, it may be chance."""
    labelled = log.distinct().where(F.col("failure_target").isin(0, 1) & F.col("ml_failure_probability").isNotNull())
    keep = ["failure_target", "ml_failure_probability"]
    scored = score(logged_frame(labelled, keep), model, keep, LOGGED_FEATURES)
    both = scored.select("failure_target", F.col("ml_failure_probability").alias("logged"), round_to(F.col("probability"), 4).alias("current"))
    return compare_roc(both, "failure_target", "logged", "current")


def compare_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The given model against the prediction log."""
    return compare_with_log(read_log(spark, data_dir), load_model(spark, data_dir))
