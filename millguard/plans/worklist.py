"""Which machines to inspect first, and why."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millguard.functions.numeric import round_to
from millguard.operators import explain as shap
from millguard.operators.ranking import numbered
from millguard.operators.trees import TreeEnsemble, score
from millguard.plans.model import LOGGED_FEATURES, load_model, logged_frame
from millguard.schemas import FEATURE_LABELS, SENSORS_C
from millguard.sources import telemetry as tm

MACHINE = ["machine_id", "message_id", "timestamp_utc"]


def worklist(messages: DataFrame, model: TreeEnsemble) -> DataFrame:
    """All machines by the failure risk of their newest complete message (``messages`` are valid ones,
    copies included), with the feature that raises the risk most.

    Only one message per machine is scored and explained. Priorities are 1, 2, ... by falling risk,
    ties by machine_id; main_cause and contribution are null if no feature raises the risk."""
    complete = messages.dropna(subset=SENSORS_C)
    newest = complete.groupBy("machine_id").agg(F.max(F.struct("timestamp_utc", "message_id", *SENSORS_C)).alias("m")).select("machine_id", "m.*")
    scored = score(logged_frame(newest, MACHINE), model, [*MACHINE, *LOGGED_FEATURES], LOGGED_FEATURES)
    scored = scored.withColumn("ml_failure_probability", round_to(F.col("probability"), 4))
    explained = shap.explain(scored, model, [*MACHINE, "ml_failure_probability"], LOGGED_FEATURES)
    causes = F.array(*shap.CONTRIB_COLUMNS)
    most = F.array_max(causes)
    ranked = explained.select(
        *MACHINE, "ml_failure_probability",
        F.when(most > 0, F.element_at(F.array(*map(F.lit, FEATURE_LABELS)), F.array_position(causes, most).cast("int"))).alias("main_cause"),
        F.when(most > 0, most).alias("contribution"),
    )
    ranked = numbered(ranked, [F.desc("ml_failure_probability"), F.asc("machine_id")], "priority")
    return ranked.select(
        "machine_id", F.col("priority").cast("int"), "message_id", "timestamp_utc", "ml_failure_probability", "main_cause", "contribution"
    )


def inspection_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """The worklist of all machines that send telemetry."""
    return worklist(tm.valid(tm.parse(tm.read_telemetry(spark, data_dir))), load_model(spark, data_dir))
