"""Jobs without equivalent SQL: approximate reports against exact values,
round trips, and brute-force recomputation on small inputs."""

import json
import math
import os
import unicodedata

import pytest
from pyspark.sql import functions as F

from millguard.operators import metrics
from millguard.plans import log_reports, model as model_jobs, readings
from millguard.sources import log as logio
from millguard.sources.readings import read_readings
from millguard.schemas import FEATURES, LOG_COLUMNS, MESSAGE_BODY
from tests.conftest import data_root


@pytest.fixture(scope="module")
def sf001():
    return os.path.join(data_root(), "sf0.01")


def exact_auc(pairs):
    pos = [s for y, s in pairs if y == 1]
    neg = [s for y, s in pairs if y == 0]
    if not pos or not neg:
        return None
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_roc_auc_exact_on_ties_and_odd_scores(spark):
    rows = [(1, 0.9), (0, 0.9), (1, 0.5), (0, 0.1), (0, 0.5), (1, None), (None, 0.3), (1, 2.5), (0, -1.0), (0, 0.9)]
    df = spark.createDataFrame(rows, "y int, s double")
    got = metrics.roc_auc(df, "y", "s").first()
    expected = exact_auc([(y, s) for y, s in rows if y is not None and s is not None])
    assert got["positives"] == 3 and got["negatives"] == 5
    assert got["roc_auc"] == pytest.approx(round(expected, 4))
    only_neg = metrics.roc_auc(spark.createDataFrame([(0, 0.2)], "y int, s double"), "y", "s").first()
    assert only_neg["roc_auc"] is None
    empty = metrics.roc_auc(spark.createDataFrame([], "y int, s double"), "y", "s").first()
    assert (empty["positives"], empty["negatives"], empty["roc_auc"]) == (0, 0, None)


def test_binned_auc_within_tolerance(spark, sf001):
    got = log_reports.roc_auc_binned(spark, sf001).first()
    exact = log_reports.log_roc_auc(spark, sf001).first()
    assert (got["positives"], got["negatives"]) == (exact["positives"], exact["negatives"])
    assert abs(got["roc_auc"] - exact["roc_auc"]) <= 0.005


def test_quantile_ranks_within_tolerance(spark, sf001):
    got = {r["event_date"]: r for r in log_reports.probability_quantiles(spark, sf001).collect()}
    log = spark.read.parquet(os.path.join(sf001, "predictions_log.parquet")).where("ml_failure_probability is not null")
    by_day = {}
    for r in log.select(F.to_date("timestamp_utc").alias("d"), "ml_failure_probability").collect():
        by_day.setdefault(r["d"], []).append(r["ml_failure_probability"])
    assert set(got) == set(by_day)
    for day, values in by_day.items():
        values.sort()
        n = len(values)
        assert got[day]["scored_rows"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[day][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_grades_normalized(spark, sf001):
    got = {r["grade"]: r for r in readings.failure_summary_by_type(spark, sf001).collect()}
    raw = spark.read.parquet(os.path.join(sf001, "readings.parquet")).distinct().collect()
    by_udi = {}
    for r in raw:
        by_udi.setdefault(r["udi"], []).append(r)
    expected = {}
    for rows in by_udi.values():
        if len(rows) != 1:
            continue
        r = rows[0]
        grade = None if r["type"] is None else (unicodedata.normalize("NFKC", r["type"]).strip().upper() or None)
        rec, fail = expected.get(grade, (0, 0))
        expected[grade] = (rec + 1, fail + (r["machine_failure"] == 1))
    assert {g: (v["records"], v["failures"]) for g, v in got.items()} == expected
    assert set(got) <= {"L", "M", "H", None}


def test_encoded_messages_round_trip(spark, sf001):
    out = log_reports.encode_log_messages(spark, sf001)
    rows = out.collect()
    for r in rows[:500]:
        body = json.loads(bytes(r["value"]).decode("utf-8"))
        assert sorted(body) == sorted(LOG_COLUMNS)
        for c in LOG_COLUMNS[1:]:
            assert body[c] == r[c]
        assert body["timestamp_utc"].endswith("+00:00") and "." in body["timestamp_utc"]
    parsed = out.select(F.from_json(F.col("value").cast("string"), "timestamp_utc timestamp").alias("m"), "timestamp_utc")
    assert parsed.where(F.col("m.timestamp_utc") != F.col("timestamp_utc")).count() == 0


def test_impacts_importance_and_latest_explanation(spark, sf001):
    impacts = model_jobs.feature_impacts(spark, sf001)
    explained = model_jobs.explain_predictions(spark, sf001).where(F.col("log_odds").isNotNull())
    assert impacts.count() == 8 * explained.count()
    assert impacts.where((F.col("contribution") > 0) != (F.col("impact") == "Risk")).count() == 0
    ranks = model_jobs.global_feature_importance(spark, sf001).orderBy("importance_rank").collect()
    assert [r["importance_rank"] for r in ranks] == list(range(1, 9))
    values = [r["mean_abs_contribution"] for r in ranks]
    assert values == sorted(values, reverse=True)
    latest = model_jobs.latest_explanation(spark, sf001).orderBy("feature_index").collect()
    assert [r["feature_index"] for r in latest] == list(range(8))
    assert [r["label"] for r in latest][:3] == ["Air Temp", "Proc Temp", "Temp Diff"]


def test_rescore_and_batch_rows(spark, sf001, scratch):
    rescored = model_jobs.rescore_log(spark, sf001)
    assert rescored.count() == spark.read.parquet(os.path.join(sf001, "predictions_log.parquet")).count()
    bad = rescored.where(
        F.col("rescored_probability").isNotNull()
        & ((F.col("rescored_probability") > 0.5) != (F.col("rescored_lead") == 1))
        & (F.col("rescored_probability") != 0.5)
    )
    assert bad.count() == 0
    batch = model_jobs.score_batch(spark, sf001, log_dir=os.path.join(scratch, "batch")).orderBy("timestamp_utc").collect()
    assert len(batch) > 0
    gaps = {(b["timestamp_utc"] - a["timestamp_utc"]).total_seconds() for a, b in zip(batch, batch[1:])}
    assert gaps == {3.0}
    assert all(r["machine_id"] is None and r["ml_prediction_lead"] is None for r in batch)


def test_features_of_the_example_reading(spark):
    df = spark.createDataFrame(
        [(1, "L1", "L", 298.1, 308.6, 2500, 40.0, 200, 0, 0, 0, 0, 0, 0),
         (2, "L2", "L", float("nan"), 308.6, 2501, None, 199, 1, 0, 0, 0, 0, 0),
         (3, "L3", "L", 298.1, 308.6, None, 40.0, None, None, 0, 0, 0, 0, 0)],
        ",".join(f"{n} {t}" for n, t in zip(
            ["udi", "product_id", "type", "air_temperature_k", "process_temperature_k", "rotational_speed_rpm",
             "torque_nm", "tool_wear_min", "machine_failure", "twf", "hdf", "pwf", "osf", "rnf"],
            ["long", "string", "string", "double", "double", "long", "double", "long", "int", "int", "int", "int",
             "int", "int"])),
    )
    from millguard.operators.features import feature_table

    rows = {r["udi"]: r for r in feature_table(df).collect()}
    assert (rows[1]["air_temperature_c"], rows[1]["process_temperature_c"], rows[1]["temperature_differential_c"]) == (
        24.95, 35.45, 10.5)
    assert rows[1]["is_high_speed_anomalous"] == 0.0 and rows[1]["is_critical_wear_risk"] == 1.0
    assert rows[2]["air_temperature_c"] is None and rows[2]["temperature_differential_c"] is None
    assert rows[2]["is_high_speed_anomalous"] == 1.0 and rows[2]["is_critical_wear_risk"] == 0.0
    assert rows[3]["is_high_speed_anomalous"] == 0.0 and rows[3]["is_critical_wear_risk"] == 0.0
    assert list(FEATURES) == [c for c in feature_table(df).columns if c not in ("udi", "has_failed")]


def test_ingest_reports_every_distinct_row_once(spark, sf001, scratch):
    counts = readings.ingest(read_readings(spark, sf001), os.path.join(scratch, "ingest"))
    distinct = spark.read.parquet(os.path.join(sf001, "readings.parquet")).distinct().count()
    assert sum(counts.values()) == distinct
    assert set(counts) <= {"clean", "conflicting_udi", "incomplete"}


def test_sampled_batch_scoring(spark, sf001, scratch):
    rows = model_jobs.score_batch(spark, sf001, log_dir=os.path.join(scratch, "sampled"), n=10).collect()
    assert len(rows) == 10
    assert len({r["timestamp_utc"] for r in rows}) == 10


def test_compaction_is_idempotent_and_empty_appends_write_nothing(spark, sf001, scratch):
    from millguard.schemas import LOG
    from millguard.sources import log as logio

    first = os.path.join(scratch, "compact-1")
    second = os.path.join(scratch, "compact-2")
    logio.compact_log(logio.read_log(spark, sf001), first)
    once = logio.read_log_folder(spark, first).select(*LOG_COLUMNS)
    logio.compact_log(once, second)
    twice = logio.read_log_folder(spark, second).select(*LOG_COLUMNS)
    assert once.count() == twice.count()
    assert once.exceptAll(twice).count() == 0
    empty_target = os.path.join(scratch, "empty-append")
    assert logio.append_log(spark.createDataFrame([], LOG), empty_target, "w") is False
    assert not os.path.exists(empty_target)


def test_a_compacted_log_takes_appends_and_is_never_doubled(spark, sf001, scratch):
    from millguard.sources import log as logio

    path = os.path.join(scratch, "live-log")
    rows = logio.read_log(spark, sf001)
    early, late = rows.where("machine_id % 2 = 0"), rows.where("machine_id % 2 = 1")
    logio.append_log(early, path, "a")
    logio.append_log(early, path, "b")  # the same rows once more
    before = logio.read_log_folder(spark, path)
    logio.append_log(late, path, "c")  # arrives while the rest is compacted
    logio.compact_log(before, path)
    expected = early.distinct().count() + late.count()
    assert logio.read_log_folder(spark, path).count() == expected
    logio.append_log(early, path, "d")
    assert logio.read_log_folder(spark, path).count() == expected + early.count()
    logio.compact_log(logio.read_log_folder(spark, path), path)
    final = logio.read_log_folder(spark, path).select(*LOG_COLUMNS)
    assert final.count() == rows.where("machine_id is not null").distinct().count()
    # A compaction that was cut off before its list was written doesn't count.
    rows.withColumn("event_date", F.to_date("timestamp_utc")).withColumn("write_id", F.lit("compacted-broken")).write.mode(
        "append").partitionBy("event_date", "write_id").parquet(path)
    assert logio.read_log_folder(spark, path).count() == final.count()


def test_grouped_auc_matches_pairs(spark):
    # Made-up scores: two groups, ties across labels, a group with one class only.
    rows = [("a", 1, 0.9), ("a", 0, 0.9), ("a", 0, 0.2), ("a", 1, 0.4), ("b", 1, 0.3), ("b", 1, 0.8),
            (None, 0, 0.1), (None, 1, 0.7), (None, 0, 0.7)]
    df = spark.createDataFrame(rows, "g string, y int, s double")
    got = {r["g"]: r for r in metrics.roc_auc(df, "y", "s", keys=["g"]).collect()}
    for g in ("a", None):
        expected = exact_auc([(y, s) for gg, y, s in rows if gg == g])
        assert got[g]["roc_auc"] == pytest.approx(round(expected, 4))
    assert got["b"]["roc_auc"] is None and got["b"]["positives"] == 2


def test_latest_explanation_reads_missing_as_zero(spark, scratch):
    import datetime as dt

    from millguard.plans import model as model_jobs
    from millguard.schemas import LOG

    # A made-up log whose newest row lacks torque (NULL) and air temperature (NaN).
    t = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(t, 1, None, None, float("nan"), 35.0, 1500, None, 10, 0, 0.1, 0),
            (t - dt.timedelta(hours=1), 1, None, None, 25.0, 35.0, 1500, 40.0, 10, 0, 0.1, 0)]
    folder = os.path.join(scratch, "nan-log")
    spark.createDataFrame(rows, LOG).write.parquet(os.path.join(folder, "predictions_log.parquet"))
    data_dir = os.path.join(data_root(), "sf0.01")
    for name in ("tree_nodes",):
        spark.read.parquet(os.path.join(data_dir, f"{name}.parquet")).write.parquet(os.path.join(folder, f"{name}.parquet"))
    got = {r["label"]: r for r in model_jobs.latest_explanation(spark, folder).collect()}
    assert got["Air Temp"]["feature_value"] == 0.0 and got["Torque"]["feature_value"] == 0.0
    assert all(r["contribution"] is not None for r in got.values())


def test_replaced_files_are_not_read_and_their_ids_not_reused(spark, sf001, scratch):
    path, rows = os.path.join(scratch, "replaced-log"), logio.read_log(spark, sf001).limit(50)
    for write_id in ("a:b c", "d"):
        logio.append_log(rows, path, write_id)
    old = set(logio.read_log_folder(spark, path).inputFiles())
    logio.compact_log(logio.read_log_folder(spark, path), path)
    compacted = logio.read_log_folder(spark, path)
    assert old and not old & set(compacted.inputFiles())
    assert compacted.count() == rows.distinct().count()
    with pytest.raises(ValueError, match="compaction"):
        logio.append_log(rows, path, "a:b c")
    assert logio.append_log(rows, path, "d", retried=True) is False
    assert logio.read_log_folder(spark, path).count() == compacted.count()


def test_every_batch_run_keeps_its_rows(spark, sf0001, scratch):
    from millguard.plans.model import score_batch

    path = os.path.join(scratch, "batch-log")
    assert score_batch(spark, sf0001, log_dir=path, n=10).count() == 10
    assert score_batch(spark, sf0001, log_dir=path, n=10, seed=1, run_id="second").count() == 10
    assert score_batch(spark, sf0001, log_dir=path, n=10, seed=1, run_id="second").count() == 10  # repeats the run
    assert logio.read_log_folder(spark, path).count() == 20
    logio.compact_log(logio.read_log_folder(spark, path), path)
    assert score_batch(spark, sf0001, log_dir=path, n=10, seed=2).count() == 10
    assert logio.read_log_folder(spark, path).count() == 30
