"""Training jobs: fit the failure model on a stratified split, evaluate it on
held-out readings, save it, and export it as a node table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millguard.functions.rules import failure_flag
from millguard.operators import metrics, sampling, training
from millguard.operators.features import reading_features
from millguard.operators.trees import TreeEnsemble, score
from millguard.schemas import FEATURES
from millguard.session import work_dir
from millguard.sources.readings import eligible_readings, read_readings


def split_complete(spark: SparkSession, readings: DataFrame, seed: int = training.SEED) -> DataFrame:
    """Complete unique readings with their split: 'train', 'test', or null without a label.

    Written once, because splitting, fitting, evaluating and scoring all read these rows, and
    finding the unique ones shuffles the whole table."""
    path = work_dir(spark, "split_readings")
    eligible_readings(readings).write.parquet(f"{path}/complete")
    split = sampling.stratified_split(spark.read.parquet(f"{path}/complete"), "udi", "machine_failure", seed=seed)
    split.withColumn("split", F.when(F.col("machine_failure").isNotNull(), F.col("split"))).write.parquet(f"{path}/split")
    return spark.read.parquet(f"{path}/split")


def fit_and_export(spark: SparkSession, complete: DataFrame, model_dir: str, trees: int = training.TREES,
                   seed: int = training.SEED):
    """Fit on the train split of the rows of :func:`split_complete`, save (overwriting), reload,
    export the node table and check that the reloaded model and the node table score the held-out
    rows identically. Returns (labelled rows with their features, cached; reloaded model; node table path)."""
    frame = complete.where(F.col("split").isNotNull()).select("udi", "machine_failure", "split", *reading_features()).persist()
    train = frame.where(F.col("split") == "train")
    model = training.fit(train, "machine_failure", trees=trees, seed=seed)
    training.save(model, f"{model_dir}/model")
    reloaded = training.load(f"{model_dir}/model")
    training.node_table(spark, f"{model_dir}/model").write.mode("overwrite").parquet(f"{model_dir}/tree_nodes")
    nodes = spark.read.parquet(f"{model_dir}/tree_nodes")

    test = frame.where(F.col("split") == "test")
    by_mllib = training.model_probability(reloaded, test, FEATURES).withColumnRenamed("probability", "p_mllib")
    by_both = score(by_mllib, TreeEnsemble.from_table(nodes), ["p_mllib"])
    worst = by_both.agg(F.max(F.abs(F.col("p_mllib") - F.col("probability")))).first()[0]
    if worst is not None and worst > 1e-9:
        raise AssertionError(f"exported node table disagrees with the saved model by {worst}")
    return frame, reloaded, f"{model_dir}/tree_nodes"


EVALUATION = T.StructType([
    T.StructField("records", T.LongType()),
    T.StructField("failures", T.LongType()),
    T.StructField("dropped", T.LongType()),
    T.StructField("train_rows", T.LongType()),
    T.StructField("test_rows", T.LongType()),
    T.StructField("test_failures", T.LongType()),
    T.StructField("roc_auc", T.DoubleType()),
    T.StructField("precision_1", T.DoubleType()),
    T.StructField("recall_1", T.DoubleType()),
    T.StructField("f1_1", T.DoubleType()),
])


def evaluate(spark: SparkSession, readings: DataFrame, frame: DataFrame, model) -> DataFrame:
    """One row of counts and held-out quality for a fitted model. Each metric
    is a distributed aggregate; only its one-row result reaches the driver."""
    test = frame.where(F.col("split") == "test")
    scored = training.model_probability(model, test, ["machine_failure"]).persist()
    predicted = scored.withColumn("prediction", failure_flag(F.col("probability")))
    auc = metrics.roc_auc(scored, "machine_failure", "probability").first()
    report = metrics.classification_report(predicted, "machine_failure", "prediction").where(F.col("label") == "1").first()
    scored.unpersist()
    counts = frame.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("machine_failure") == 1).alias("failures"),
        F.count_if(F.col("split") == "train").alias("train_rows"),
        F.count_if(F.col("split") == "test").alias("test_rows"),
        F.count_if((F.col("split") == "test") & (F.col("machine_failure") == 1)).alias("test_failures"),
    ).first()
    distinct_rows = readings.distinct().count()
    row = (
        counts["records"], counts["failures"], distinct_rows - counts["records"], counts["train_rows"],
        counts["test_rows"], counts["test_failures"], auc["roc_auc"], report["precision"], report["recall"],
        report["f1_score"],
    )
    return spark.createDataFrame([row], EVALUATION)


def train_and_evaluate(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                       trees: int = training.TREES) -> DataFrame:
    """Train on 80% of eligible readings (stratified, seed 42), report held-out
    quality and save the model, overwriting the previous one."""
    model_dir = model_dir or work_dir(spark, "train_and_evaluate")
    readings = read_readings(spark, data_dir)
    frame, model, _ = fit_and_export(spark, split_complete(spark, readings), model_dir, trees)
    result = evaluate(spark, readings, frame, model)
    result.write.mode("overwrite").parquet(f"{model_dir}/evaluation")
    frame.unpersist()
    return spark.read.parquet(f"{model_dir}/evaluation")


def fit_failure_model(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                      trees: int = training.TREES) -> DataFrame:
    """Fit the failure model on the train split and return it as a node table."""
    model_dir = model_dir or work_dir(spark, "fit_failure_model")
    frame, _, nodes_path = fit_and_export(spark, split_complete(spark, read_readings(spark, data_dir)), model_dir, trees)
    frame.unpersist()
    return spark.read.parquet(nodes_path)
