"""Whitening against plain numpy, on made-up vectors."""

import math

import numpy as np
import pytest

from millguard.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component string"


def plain(rows, components):
    """vec_id -> (deviation, projections), n, shares; the sign of each projection is open."""
    def usable(v):
        return bool(v) and all(c is not None and math.isfinite(c) for c in v)

    grid = [(i, [math.floor(64 * float(np.float32(c))) + 10**6 for c in v]) for i, v in rows if usable(v)]
    distinct = sorted({tuple(x) for _, x in grid})
    n, sums = len(distinct), [sum(d) for d in zip(*distinct, strict=True)]
    spread = np.array([[n * a - s for a, s in zip(x, sums, strict=True)] for x in distinct], float) / n
    values, directions = np.linalg.eigh(spread.T @ spread / n)
    order = np.argsort(-values)[:components]
    found = {}
    for i, x in grid:
        centred = [n * a - s for a, s in zip(x, sums, strict=True)]
        found[i] = sum(c * c for c in centred), np.array(centred, float) / n @ directions[:, order] / np.sqrt(values[order])
    return found, n, values[order] / values.sum()


@pytest.mark.parametrize("block", [1024, 7])
def test_projections_match_numpy(spark, monkeypatch, block):
    monkeypatch.setattr(whitening, "ROWS", block)
    draw = np.random.default_rng(1)
    base = draw.normal(size=(60, 5)) @ draw.normal(size=(5, 5)) * [1, 2, 3, 4, 9]
    rows = [(i, [float(c) for c in base[i % 60]]) for i in range(90)]  # a third of the vectors come twice
    odd = [(900, None), (901, [1.0, None, 2.0, 3.0, 4.0]), (902, [math.nan] * 5), (903, [math.inf] * 5), (904, []), (905, [0.0] * 5)]
    table = spark.createDataFrame([(*r, "other") for r in rows + odd], SCHEMA).repartition(3)
    expected, n, shares = plain(rows + odd, 3)
    found = whitening.whitened(table, 3).collect()
    assert len(found) == 3 * len(expected) and {r.vec_id for r in found} == set(expected)
    signs = {}
    for r in sorted(found, key=lambda r: (r.vec_id, r.component)):
        deviation, projections = expected[r.vec_id]
        value = projections[r.component - 1]
        sign = signs.setdefault(r.component, math.copysign(1, value * r.whitened))
        assert (r.n, r.deviation) == (n, deviation) and r.whitened * sign == pytest.approx(value, abs=1e-9)
        assert r.explained == pytest.approx(shares[r.component - 1], rel=1e-9) and r.identity_error < 1e-9


def test_directions_without_variance_have_no_component(spark):
    flat = spark.createDataFrame([(i, [float(i), 1.0, 2.0 * i], None) for i in range(20)] + [(99, [1.0], None)], SCHEMA)
    found = whitening.whitened(flat).collect()
    assert {r.component for r in found} == {1} and len(found) == 20 and found[0].explained == pytest.approx(1)
    assert whitening.whitened(flat.where("vec_id = 3")).count() == 0
    assert whitening.whitened(flat.where("vec_id < 0")).count() == 0
