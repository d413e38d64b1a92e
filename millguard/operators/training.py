"""Training the class-weighted boosted-tree failure model, and exporting it as a
node table.

The model is an MLlib GBTClassificationModel; its margin is
sum(tree_weight * leaf prediction) and the probability of failure is
1 / (1 + exp(-2 * margin)), so ``log-odds = 2 * sum(weight * leaf value)``,
the same convention as the node table. Failures weigh ``positive_weight``,
all other rows 1.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millguard.operators import boosting
from millguard.schemas import FEATURES, TREE_NODE_COLUMNS
from millguard.session import work_dir

TREES = 150
DEPTH = 5
LEARNING_RATE = 0.05
POSITIVE_WEIGHT = 15.0
SEED = 42
MAX_BINS = 256
MLLIB_ROWS = 250_000
# The node rows of a saved MLlib tree ensemble.
SAVED_NODES = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: long, gain: double, "
    "leftChild: int, rightChild: int, split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)


def fit(train: DataFrame, label: str, trees: int = TREES, depth: int = DEPTH, rate: float = LEARNING_RATE,
        positive_weight: float = POSITIVE_WEIGHT, seed: int = SEED, max_bins: int = MAX_BINS) -> GBTClassificationModel:
    """Fit on rows that carry the eight features (no NULLs) and a 0/1 label.

    The training set is cached, dealt out by its values into :func:`training_partitions` and
    sorted there. Split points are drawn from each partition, so this makes the trees depend
    on the rows alone, not on the cluster or the order of the files.

    Up to ``MLLIB_ROWS`` rows are left to MLlib's own trainer, which has the least overhead
    for each tree. More rows go to :mod:`millguard.operators.boosting`, which grows the same trees
    in a fraction of the time and memory for each row. Both checkpoint their state under
    spark.checkpoint.dir."""
    n, values = train.count(), [*FEATURES, label]
    large = n > MLLIB_ROWS
    parts = training_partitions(n, boosting.BLOCK_ROWS) if large else training_partitions(n)
    dealt = train.select(*values).repartition(parts, *values).sortWithinPartitions(*values)
    params = {"maxIter": trees, "maxDepth": depth, "stepSize": rate, "seed": seed, "maxBins": max_bins}
    if large:
        dealt.persist()
        try:
            grown, limits = boosting.boost(dealt, n, FEATURES, label, trees, depth, rate, positive_weight, max_bins)
        finally:
            dealt.unpersist()
        return as_model(train.sparkSession, grown, limits, params)
    sized = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(dealt).select(
        "features",
        F.col(label).cast("double").alias("label"),
        F.when(F.col(label) == 1, F.lit(float(positive_weight))).otherwise(F.lit(1.0)).alias("weight"),
    ).persist()
    try:
        return GBTClassifier(featuresCol="features", labelCol="label", weightCol="weight", checkpointInterval=10, **params).fit(sized)
    finally:
        sized.unpersist()


def as_model(spark: SparkSession, trees: list[boosting.Tree], limits: list, params: dict) -> GBTClassificationModel:
    """The trees as an MLlib model, by way of a saved one (see :func:`node_table` for its layout).

    Predictions, explanations and feature importances need no node impurities; those are NaN."""
    path, nan = work_dir(spark, "boosted"), float("nan")

    def about(kind: str, uid: str, more: dict) -> str:
        common = {"timestamp": int(time.time() * 1000), "sparkVersion": spark.version, "defaultParamMap": {}}
        return json.dumps({"class": f"org.apache.spark.ml.{kind}", "uid": uid, **common, **more})

    nodes = []
    for t, tree in enumerate(trees):
        for k, (rows, weight, gradient) in enumerate(tree.sums):
            inner = tree.left[k] != k
            split = (tree.feature[k], [float(limits[tree.feature[k]][tree.cut[k]])], -1) if inner else (-1, [], -1)
            children = (tree.left[k], tree.left[k] + 1) if inner else (-1, -1)
            nodes.append((t, (k, tree.value(k), nan, [weight, gradient, nan], rows, tree.gain[k], *children, split)))
    kept = {"maxDepth": params["maxDepth"], "maxBins": params["maxBins"], "seed": params["seed"], "impurity": "variance"}
    of_trees = [(t, about("regression.DecisionTreeRegressionModel", f"dtr_{t}", {"paramMap": kept}), tree.weight) for t, tree in enumerate(trees)]
    whole = about("classification.GBTClassificationModel", f"GBTClassifier_{uuid.uuid4().hex[:12]}",
                  {"paramMap": {**params, "impurity": "variance"}, "numFeatures": len(FEATURES), "numTrees": len(trees)})
    spark.createDataFrame(nodes, SAVED_NODES).coalesce(1).write.parquet(f"{path}/data")
    spark.createDataFrame(of_trees, "_1 int, _2 string, _3 double").coalesce(1).write.parquet(f"{path}/treesMetadata")
    spark.createDataFrame([(whole,)], "value string").coalesce(1).write.text(f"{path}/metadata")
    return load(path)


def training_partitions(rows: int, per_task: int = 10_000, max_per_task: int = 1_000_000, several: int = 64) -> int:
    """Partitions for the boosting loop, from the number of rows alone. Every iteration
    runs several Spark jobs over the cached training set, so on small data per-task
    overhead dominates: use about ``per_task`` rows per partition up to ``several``
    partitions, and beyond that let them grow to ``max_per_task`` rows first."""
    return max(1, min(-(-rows // per_task), max(several, -(-rows // max_per_task))))


def model_probability(model: GBTClassificationModel, df: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` plus the model's probability of class 1, computed by MLlib."""
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(df)
    out = model.transform(assembled)
    return out.select(*keep, vector_to_array("probability")[1].alias("probability"))


def save(model: GBTClassificationModel, path: str) -> None:
    """Save, replacing any previous model at ``path``."""
    model.write().overwrite().save(path)


def load(path: str, missing_ok: bool = False) -> GBTClassificationModel | None:
    """Load a saved model; with ``missing_ok``, a missing model gives None
    (callers then skip scoring) instead of an error."""
    if missing_ok:
        from pyspark.sql import SparkSession

        from millguard.sources.tables import path_exists

        spark = SparkSession.getActiveSession()
        if spark is not None and not path_exists(spark, f"{path}/metadata"):
            return None
    return GBTClassificationModel.load(path)


def node_table(spark: SparkSession, path: str) -> DataFrame:
    """The saved model at ``path`` as a node table (``tree_nodes`` layout).

    Reads MLlib's saved tree data with Spark: one row per node with its split
    (left when value <= threshold), children, leaf prediction and weighted
    count (``impurityStats[0]``, the cover). This file layout is MLlib's, not a
    public API, so only this module reads and writes it."""
    data = spark.read.parquet(f"{path}/data")
    weights = spark.read.parquet(f"{path}/treesMetadata").select(
        F.col("_1").alias("tree_id"), F.col("_3").alias("tree_weight")
    )
    inner = F.col("nodeData.leftChild") >= 0
    nodes = data.select(
        F.col("treeID").cast("int").alias("tree_id"),
        F.col("nodeData.id").cast("int").alias("node_id"),
        F.when(inner, F.col("nodeData.split.featureIndex")).cast("int").alias("feature_index"),
        F.when(inner, F.col("nodeData.split.leftCategoriesOrThreshold")[0]).alias("threshold"),
        F.when(inner, F.col("nodeData.leftChild")).cast("int").alias("left_child"),
        F.when(inner, F.col("nodeData.rightChild")).cast("int").alias("right_child"),
        F.when(~inner, F.col("nodeData.prediction")).alias("leaf_value"),
        F.col("nodeData.impurityStats")[0].alias("cover"),
    )
    return nodes.join(F.broadcast(weights), "tree_id").select(*TREE_NODE_COLUMNS)
