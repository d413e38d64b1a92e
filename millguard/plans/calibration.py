"""From logged failure probabilities to the failure rates that were observed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millguard.operators.isotonic import isotonic
from millguard.sources.log import read_log


def calibration(log: DataFrame) -> DataFrame:
    """One row per logged probability with its true labels, and the calibrated probability: the
    observed failure rate, smoothed so that it never falls as the logged probability rises.

    Training weights failures fifteen times, so logged probabilities rank readings well but
    overstate how often machines fail."""
    p, label = F.col("ml_failure_probability"), F.col("failure_target")
    judged = log.where(label.isin(0, 1) & p.isNotNull() & ~F.isnan(p))
    counts = judged.groupBy(p.alias("x")).agg(F.count("*").alias("rows"), F.sum(label.cast("long")).alias("hits"))
    return isotonic(counts).select(
        F.col("x").alias("ml_failure_probability"), "rows", F.col("hits").alias("failures"), F.col("fitted").alias("calibrated_probability")
    )


def calibrate_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calibration table of the prediction log."""
    return calibration(read_log(spark, data_dir))
