"""Property-based checks of rounding, splitting and message encoding."""

import json
import math

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millguard.functions.encode import encode_json
from millguard.functions.numeric import r2
from millguard.operators import sampling

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=50))
def test_r2_matches_numpy_rint(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(r2(F.col("x"))).collect()]
    assert got == [float(np.rint(v * 100.0) / 100.0) for v in values]


@SETTINGS
@given(st.lists(st.sampled_from([0, 1]), min_size=0, max_size=300), st.integers(0, 10_000))
def test_split_counts_hold_for_any_mix(spark, labels, seed):
    df = spark.createDataFrame([(i, y) for i, y in enumerate(labels)], "udi long, machine_failure int")
    out = sampling.stratified_split(df, "udi", "machine_failure", seed=seed).collect()
    assert len(out) == len(labels)
    for label in (0, 1):
        n = labels.count(label)
        tests = sum(1 for r in out if r["machine_failure"] == label and r["split"] == "test")
        assert tests == math.floor(0.2 * n + 0.5)


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(-2**62, 2**62)),
                          st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False)),
                          st.one_of(st.none(), st.text(max_size=20))), min_size=1, max_size=20))
def test_json_round_trip_keeps_nulls(spark, rows):
    df = spark.createDataFrame(rows, "a long, b double, c string")
    for r in df.select(encode_json(F.col("a"), F.col("b"), F.col("c")).alias("v"), "a", "b", "c").collect():
        body = json.loads(bytes(r["v"]).decode("utf-8"))
        assert sorted(body) == ["a", "b", "c"]
        assert (body["a"], body["b"], body["c"]) == (r["a"], r["b"], r["c"])
