"""Splits, samples and augmentations: exact, repeatable, partition-independent."""

import math
import os

import pytest
from pyspark.sql import functions as F

from millguard.operators import sampling
from millguard.plans import augment
from tests.compare import assert_same
from tests.conftest import data_root


def small_labeled(spark, n0, n1):
    rows = [(i, 0) for i in range(n0)] + [(100_000 + i, 1) for i in range(n1)]
    return spark.createDataFrame(rows, "udi long, machine_failure int")


@pytest.mark.parametrize("n0,n1", [(0, 0), (1, 0), (2, 3), (7, 1), (1000, 37), (5, 5)])
def test_split_counts_are_exact(spark, n0, n1):
    df = small_labeled(spark, n0, n1)
    out = sampling.stratified_split(df, "udi", "machine_failure").collect()
    assert len(out) == n0 + n1
    for label, n in ((0, n0), (1, n1)):
        test = sum(1 for r in out if r["machine_failure"] == label and r["split"] == "test")
        assert test == math.floor(0.2 * n + 0.5)


def test_split_ignores_partitioning_and_order(spark):
    df = small_labeled(spark, 3000, 120)
    a = {r["udi"]: r["split"] for r in sampling.stratified_split(df, "udi", "machine_failure").collect()}
    shuffled = df.repartition(13).orderBy(F.rand(3))
    b = {r["udi"]: r["split"] for r in sampling.stratified_split(shuffled, "udi", "machine_failure").collect()}
    assert a == b
    c = {r["udi"]: r["split"] for r in sampling.stratified_split(df, "udi", "machine_failure", seed=7).collect()}
    assert a != c


def test_dense_index_is_a_permutation_in_key_order(spark):
    keys = [5, 9, 1_000_000, 17, 3, 2_000_000_000, 42]
    df = spark.createDataFrame([(k,) for k in keys], "udi long")
    out = sampling.dense_index(df, "udi", buckets=4).collect()
    got = sorted((r["row_index"], r["udi"]) for r in out)
    assert [u for _, u in got] == sorted(keys)
    assert [i for i, _ in got] == list(range(len(keys)))


def test_an_outlying_key_leaves_the_buckets_even(spark):
    df = spark.range(2000).selectExpr("if(id = 7, 1L << 60, id) AS udi")
    indexed = sampling.dense_index(df, "udi", buckets=16)
    got = {r["udi"]: r["row_index"] for r in indexed.collect()}
    assert got == {u: i for i, u in enumerate(sorted(got))} and len(got) == 2000
    splits = df.approxQuantile("udi", [i / 16 for i in range(1, 16)], 0.5 / 16)
    assert len(set(splits)) == 15


def test_sample_is_exact_and_capped(spark):
    df = spark.range(0, 50).withColumnRenamed("id", "udi")
    assert sampling.sample_rows(df, "udi", 10).count() == 10
    assert sampling.sample_rows(df, "udi", 80).count() == 50
    a = sorted(r["udi"] for r in sampling.sample_rows(df, "udi", 10, seed=1).collect())
    b = sorted(r["udi"] for r in sampling.sample_rows(df.repartition(7), "udi", 10, seed=1).collect())
    assert a == b


def test_jitter_bounds_and_mask_rate(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    jittered = augment.jitter_temperatures(spark, data_dir).alias("j")
    raw = spark.read.parquet(os.path.join(data_dir, "readings.parquet")).dropDuplicates(["udi"]).alias("r")
    rows = jittered.join(raw, "udi").select(
        "j.air_temperature_c", "r.air_temperature_k", "j.process_temperature_c", "r.process_temperature_k"
    ).collect()
    for r in rows:
        for c, k in (("air_temperature_c", "air_temperature_k"), ("process_temperature_c", "process_temperature_k")):
            if r[k] is None or math.isnan(r[k]):
                assert r[c] is None
            else:
                assert abs(r[c] - (r[k] - 273.15)) <= 0.055 + 1e-9
                assert abs(r[c] * 100 - round(r[c] * 100)) < 1e-6
    masked = augment.mask_tool_wear(spark, data_dir).collect()
    n = len(masked)
    hits = sum(1 for r in masked if r["masked"])
    assert abs(hits - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1
    assert all(r["tool_wear_min"] is None for r in masked if r["masked"])


def test_telemetry_records_round_trip(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    from millguard.schemas import MESSAGE_BODY

    out = augment.telemetry_records(spark, data_dir)
    parsed = out.select("machine_id", F.from_json(F.col("value").cast("string"), MESSAGE_BODY).alias("m"))
    bad = parsed.where(F.col("m.machine_id") != F.col("machine_id")).count()
    assert bad == 0
    keys = out.select(F.json_object_keys(F.col("value").cast("string")).alias("k")).first()["k"]
    assert sorted(keys) == sorted(augment.MESSAGE_FIELDS)
    nulls = out.where(F.col("value").cast("string").contains('"tool_wear_min":null')).count()
    missing = spark.read.parquet(os.path.join(data_dir, "readings.parquet")).where("tool_wear_min is null").count()
    assert (nulls > 0) == (missing > 0)


CASES = [
    (augment.stratified_split, augment.STRATIFIED_SPLIT_SQL),
    (augment.sample_readings, augment.SAMPLE_READINGS_SQL),
    (augment.jitter_temperatures, augment.JITTER_TEMPERATURES_SQL),
    (augment.mask_tool_wear, augment.MASK_TOOL_WEAR_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_augment_matches_sql(spark, job, sql, dataset):
    data_dir = os.path.join(data_root(), dataset)
    assert_same(job(spark, data_dir), sql, data_dir)
