"""Tree scoring and path-dependent Shapley values."""

import itertools
import math
import os
from math import factorial

import numpy as np
import pytest
from pyspark.sql import functions as F

from millguard.operators.explain import ShapTables, explain
from millguard.operators.trees import TreeEnsemble, score
from millguard.plans import model as model_jobs
from millguard.schemas import FEATURES
from tests.conftest import data_root

# A two-tree model small enough to check by hand: tree 0 splits on torque then
# wear; tree 1 splits twice on wear.
TWO_TREES = [
    (0, 1.0, 0, 4, 60.0, 1, 4, None, 100.0),
    (0, 1.0, 1, 5, 199.5, 2, 3, None, 90.0),
    (0, 1.0, 2, None, None, None, None, -1.0, 75.0),
    (0, 1.0, 3, None, None, None, None, 0.25, 15.0),
    (0, 1.0, 4, None, None, None, None, 0.5, 10.0),
    (1, 0.05, 0, 5, 100.0, 1, 2, None, 100.0),
    (1, 0.05, 1, None, None, None, None, -0.5, 40.0),
    (1, 0.05, 2, 5, 220.0, 3, 4, None, 60.0),
    (1, 0.05, 3, None, None, None, None, 0.0, 50.0),
    (1, 0.05, 4, None, None, None, None, 1.0, 10.0),
]
NAMES = ["tree_id", "tree_weight", "node_id", "feature_index", "threshold", "left_child", "right_child",
         "leaf_value", "cover"]


def two_trees() -> TreeEnsemble:
    return TreeEnsemble.from_rows([dict(zip(NAMES, r)) for r in TWO_TREES])


def row(torque, wear):
    x = [25.0, 35.0, 10.0, 1500.0, torque, wear, 0.0, 0.0]
    return np.array([x])


def brute_force(ensemble: TreeEnsemble, x):
    """Shapley values from the definition: all 2**8 feature subsets."""

    def v(tree, nid, known):
        n = tree[nid]
        if n.left is None:
            return n.value
        if n.feature in known:
            return v(tree, n.left if x[n.feature] <= n.threshold else n.right, known)
        return (tree[n.left].cover * v(tree, n.left, known) + tree[n.right].cover * v(tree, n.right, known)) / n.cover

    def value(known):
        return sum(2 * ensemble.weights[t] * v(ensemble.nodes[t], 0, known) for t in ensemble.tree_ids)

    m = len(FEATURES)
    cache = {}
    for size in range(m + 1):
        for s in itertools.combinations(range(m), size):
            cache[frozenset(s)] = value(frozenset(s))
    phi = np.zeros(m)
    for i in range(m):
        for s, val in cache.items():
            if i in s:
                continue
            w = factorial(len(s)) * factorial(m - 1 - len(s)) / factorial(m)
            phi[i] += w * (cache[s | {i}] - val)
    return cache[frozenset()], phi


def test_two_tree_fixture_values():
    tables = ShapTables.build(two_trees())
    assert tables.base_value == pytest.approx(-1.335)
    contrib, lo = tables.explain(row(65, 230))
    assert contrib[0, 4] == pytest.approx(1.3875)
    assert contrib[0, 5] == pytest.approx(1.0475)
    assert lo[0] == pytest.approx(1.1)
    assert 1 / (1 + math.exp(-lo[0])) == pytest.approx(0.7503, abs=5e-5)
    contrib, lo = tables.explain(row(40, 50))
    assert contrib[0, 4] == pytest.approx(-0.279167, abs=1e-6)
    assert contrib[0, 5] == pytest.approx(-0.435833, abs=1e-6)
    assert lo[0] == pytest.approx(-2.05)
    assert np.count_nonzero(contrib[0, [0, 1, 2, 3, 6, 7]]) == 0


@pytest.mark.parametrize("torque,wear", [(65, 230), (40, 50), (60, 199.5), (60.0001, 220), (10, 100)])
def test_two_tree_brute_force(torque, wear):
    ens = two_trees()
    base, phi = brute_force(ens, row(torque, wear)[0])
    contrib, lo = ShapTables.build(ens).explain(row(torque, wear))
    assert np.allclose(contrib[0], phi, atol=1e-12)
    assert base + phi.sum() == pytest.approx(lo[0])
    assert lo[0] == pytest.approx(ens.log_odds_local(list(row(torque, wear)[0])))


@pytest.fixture(scope="module")
def real_model(spark):
    return TreeEnsemble.from_table(spark.read.parquet(os.path.join(data_root(), "sf0.01", "tree_nodes.parquet")))


def test_real_model_brute_force(real_model):
    tables = ShapTables.build(real_model)
    rng = np.random.default_rng(7)
    for _ in range(2):
        x = np.array([[rng.uniform(20, 33), rng.uniform(30, 42), rng.uniform(7, 13), rng.uniform(1200, 2900),
                       rng.uniform(5, 75), rng.uniform(0, 250), float(rng.integers(0, 2)), float(rng.integers(0, 2))]])
        base, phi = brute_force(real_model, x[0])
        contrib, lo = tables.explain(x)
        assert tables.base_value == pytest.approx(base, abs=1e-9)
        assert np.allclose(contrib[0], phi, atol=1e-9)
        assert lo[0] == pytest.approx(real_model.log_odds_local(list(x[0])), abs=1e-9)


def test_kernel_scores_equal_local_walk_and_are_additive(spark, real_model):
    data_dir = os.path.join(data_root(), "sf0.01")
    probs = model_jobs.failure_probabilities(spark, data_dir)
    explained = model_jobs.explain_predictions(spark, data_dir)
    joined = probs.join(explained, "udi").collect()
    assert len(joined) > 0
    nulls = 0
    for r in joined:
        if r["log_odds"] is None:
            nulls += 1
            assert r["probability"] is None and r["base_value"] is None
            continue
        total = r["base_value"] + sum(r[f"contrib_{f}"] for f in FEATURES)
        assert total == pytest.approx(r["log_odds"], abs=1e-9)
        assert r["probability"] == pytest.approx(1 / (1 + math.exp(-r["log_odds"])), abs=1e-12)
    assert nulls < len(joined)


def test_scoring_matches_local_walk(spark, real_model):
    data_dir = os.path.join(data_root(), "sf0.01")
    from millguard.plans.readings import feature_table

    feats = feature_table(spark, data_dir).where(F.col("torque_nm").isNotNull())
    scored = score(feats, real_model, ["udi", *FEATURES]).limit(200).collect()
    for r in scored:
        x = [r[f] for f in FEATURES]
        if any(v is None for v in x):
            assert r["log_odds"] is None
            continue
        assert r["log_odds"] == pytest.approx(real_model.log_odds_local(x), abs=1e-12)


def test_missing_sensor_gives_null(spark):
    ens = two_trees()
    df = spark.createDataFrame(
        [(1, 25.0, 35.0, 10.0, 1500, None, 10, 0.0, 0.0), (2, 25.0, 35.0, 10.0, 1500, 65.0, 230, 0.0, 1.0)],
        "udi long, air_temperature_c double, process_temperature_c double, temperature_differential_c double, "
        "rotational_speed_rpm long, torque_nm double, tool_wear_min long, is_high_speed_anomalous double, "
        "is_critical_wear_risk double",
    )
    out = {r["udi"]: r for r in explain(df, ens, ["udi"]).collect()}
    assert out[1]["log_odds"] is None and out[1]["contrib_torque_nm"] is None
    assert out[2]["log_odds"] == pytest.approx(1.1)
    scored = {r["udi"]: r for r in score(df, ens, ["udi"]).collect()}
    assert scored[1]["probability"] is None
    assert scored[2]["probability"] == pytest.approx(1 / (1 + math.exp(-1.1)))


def test_damaged_models_are_refused():
    rows = [dict(zip(NAMES, r)) for r in TWO_TREES]
    broken = [dict(r) for r in rows]
    broken[0]["left_child"] = None
    with pytest.raises(ValueError, match="lacks a child"):
        TreeEnsemble.from_rows(broken)
    broken = [dict(r) for r in rows]
    broken[2]["leaf_value"] = None
    with pytest.raises(ValueError, match="leaf_value"):
        TreeEnsemble.from_rows(broken)
    broken = [dict(r) for r in rows if r["node_id"] != 4 or r["tree_id"] != 0]
    with pytest.raises(ValueError, match="missing"):
        TreeEnsemble.from_rows(broken)
