"""Training, export to a node table, and per-click sampling."""

import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from millguard.operators.trees import TreeEnsemble
from millguard.plans import model as model_jobs
from millguard.plans import training
from tests.conftest import data_root


@pytest.fixture(scope="module")
def sf001():
    return os.path.join(data_root(), "sf0.01")


def test_fit_exports_a_valid_node_table(spark, sf001, scratch):
    nodes = training.fit_failure_model(spark, sf001, model_dir=os.path.join(scratch, "fit"), trees=12)
    rows = nodes.collect()
    assert sorted({r["tree_id"] for r in rows}) == list(range(12))
    ensemble = TreeEnsemble.from_rows([r.asDict() for r in rows])
    assert ensemble.weights[0] == 1.0 and all(ensemble.weights[t] == 0.05 for t in range(1, 12))
    assert ensemble.depth() <= 5
    for tree in ensemble.nodes.values():
        for n in tree.values():
            assert (n.left is None) == (n.value is not None)


def test_train_and_evaluate_reports_held_out_quality(spark, sf001, scratch):
    out = training.train_and_evaluate(spark, sf001, model_dir=os.path.join(scratch, "train"), trees=30).collect()
    assert len(out) == 1
    r = out[0]
    assert r["train_rows"] + r["test_rows"] == r["records"]
    negatives, positives = r["records"] - r["failures"], r["failures"]
    assert r["test_failures"] == math.floor(0.2 * positives + 0.5)
    assert r["test_rows"] - r["test_failures"] == math.floor(0.2 * negatives + 0.5)
    assert r["roc_auc"] > 0.85
    assert 0 <= r["precision_1"] <= 1 and 0 <= r["recall_1"] <= 1
    assert round(r["roc_auc"], 4) == r["roc_auc"]


@pytest.mark.parametrize("population", [0, 3, 10, 11, 25, 1000])
def test_click_picks_are_distinct_and_repeatable(spark, population):
    clicks = spark.createDataFrame([(i, None) for i in range(40)], "refresh_id long, refresh_time timestamp")
    picks = model_jobs.click_picks(clicks, population).collect()
    by_click = {}
    for p in picks:
        by_click.setdefault(p["refresh_id"], []).append((p["seq"], p["row_index"]))
    expected = min(10, population)
    for rid in range(40):
        chosen = [i for _, i in sorted(by_click.get(rid, []))]
        assert len(chosen) == expected
        assert len(set(chosen)) == expected
        assert all(0 <= i < population for i in chosen)
    again = model_jobs.click_picks(clicks.repartition(5), population).collect()
    assert sorted(map(tuple, picks)) == sorted(map(tuple, again))


def test_click_picks_cover_the_population(spark):
    clicks = spark.range(0, 3000).select(F.col("id").alias("refresh_id"), F.lit(None).cast("timestamp").alias("refresh_time"))
    counts = Counter(r["row_index"] for r in model_jobs.click_picks(clicks, 50).collect())
    assert set(counts) == set(range(50))
    expected = 3000 * 10 / 50
    assert max(abs(c - expected) for c in counts.values()) < 5 * math.sqrt(expected)


def test_click_batches_rows(spark, sf001, scratch):
    out = model_jobs.click_batches(spark, sf001, log_dir=os.path.join(scratch, "clicks"))
    rows = out.collect()
    refreshes = spark.read.parquet(os.path.join(sf001, "refreshes.parquet"))
    clicks = refreshes.where(F.col("triggered_id") == "btn-generate").count()
    assert len(rows) == 10 * clicks
    seen = Counter((r["refresh_id"], r["seq"]) for r in rows)
    assert max(seen.values()) == 1
    assert all(0 <= r["ml_failure_probability"] <= 1 for r in rows)


def test_missing_model_is_none_when_allowed(spark, scratch):
    from millguard.operators import training as ops

    assert ops.load(os.path.join(scratch, "no-model-here"), missing_ok=True) is None
    with pytest.raises(Exception):
        ops.load(os.path.join(scratch, "no-model-here"))


def test_trees_depend_on_the_rows_alone(spark):
    """Above 65,536 rows MLlib samples rows to choose split points."""
    from pyspark.sql import functions as F

    from millguard.operators import training as op
    from millguard.schemas import FEATURES

    noise = [(F.rand(k) * 100).alias(name) for k, name in enumerate(FEATURES)]
    rows = spark.range(70_000, numPartitions=4).select("id", *noise).withColumn("failed", (F.col(FEATURES[4]) + F.col(FEATURES[5]) > 150).cast("int")).cache()
    models = [op.fit(rows.orderBy(order).repartition(parts), "failed", trees=2, max_bins=32) for order, parts in ((F.asc("id"), 2), (F.desc("id"), 16))]
    assert models[0].toDebugString.split("\n")[1:] == models[1].toDebugString.split("\n")[1:]
    assert op.training_partitions(38_808) == 4 and op.training_partitions(10**9) == 1000


def test_rows_are_split_once_for_all_steps(spark):
    """Steps after the split read its rows: no shuffle of the whole table each time."""
    from millguard.plans.augment import split_readings
    from millguard.schemas import READINGS

    def reading(udi, failed, torque=40.0):
        return (udi, f"M{udi}", "M", 300.0, 310.0, 1500, torque, 7, failed, 0, 0, 0, 0, 0)

    rows = [reading(k, None if k % 7 == 0 else int(k % 5 == 0)) for k in range(60)]
    rows += [rows[3], reading(4, 0, 41.0), reading(60, 1, None)]  # a repeat, a conflict and a missing sensor
    readings = spark.createDataFrame(rows, READINGS)
    complete = training.split_complete(spark, readings)
    assert "Exchange" not in complete._jdf.queryExecution().executedPlan().toString()
    found = {r["udi"]: r["split"] for r in complete.collect()}
    assert complete.count() == len(found) and set(found) == set(range(60)) - {4}
    assert {k for k, side in found.items() if side is None} == set(range(0, 60, 7))
    assert {k: side for k, side in found.items() if side} == {r["udi"]: r["split"] for r in split_readings(readings).collect()}


def test_few_blocks_keep_several_cores_busy():
    from millguard.operators import boosting
    from millguard.operators import training as op

    assert op.training_partitions(4_000_000, boosting.BLOCK_ROWS) == 8


def test_large_training_sets_give_the_trees_of_mllib(spark, monkeypatch):
    from millguard.operators import boosting
    from millguard.operators import training as op
    from millguard.schemas import FEATURES

    noise = [F.round(F.rand(k) * 100, 1).alias(name) for k, name in enumerate(FEATURES)]
    rows = spark.range(9_000, numPartitions=3).select("id", *noise)
    rows = rows.withColumn("failed", ((F.col(FEATURES[4]) + F.col(FEATURES[5]) > 110) != (F.rand(9) < 0.3)).cast("int")).cache()
    expected = op.fit(rows, "failed", trees=4)
    monkeypatch.setattr(op, "MLLIB_ROWS", 1_000)
    monkeypatch.setattr(boosting, "BLOCK_ROWS", 2_000)
    monkeypatch.setattr(boosting, "CHECKPOINT_TREES", 2)
    found = op.fit(rows, "failed", trees=4)
    # Where all gradients of a node are equal, MLlib may still split it on a rounding error; no prediction depends on that.
    assert found.treeWeights == expected.treeWeights
    assert found.featureImportances.toArray() == pytest.approx(expected.featureImportances.toArray(), abs=1e-6)
    both = op.model_probability(found, rows, ["id"]).join(op.model_probability(expected, rows, ["id"]).withColumnRenamed("probability", "p"), "id")
    assert both.agg(F.max(F.abs(F.col("probability") - F.col("p")))).first()[0] < 1e-6
    with pytest.raises(Exception, match="finite features"):
        op.fit(rows.withColumn(FEATURES[0], F.when(F.col("id") > 5, F.col(FEATURES[0]))), "failed", trees=1)
