"""Streaming jobs: equal to their batch counterparts, and exactly-once across
restarts and retried micro-batches."""

import glob
import os
import time
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from millguard.functions.rules import health_status
from millguard.operators.trees import TreeEnsemble
from millguard.plans import dashboard, model as model_jobs, telemetry
from millguard.schemas import LOG, LOG_COLUMNS, TELEMETRY
from millguard.sources import telemetry as tm
from millguard.streaming import monitor, telemetry as st
from millguard.streaming.runner import DRAIN, drain, latest_version
from tests.conftest import data_root
from tests.test_trees import NAMES, TWO_TREES


@pytest.fixture(scope="module")
def sf001():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="module")
def flagging_model():
    """A small model that flags high torque with high wear, so alerts occur."""
    return TreeEnsemble.from_rows([dict(zip(NAMES, r)) for r in TWO_TREES])


def split_into_files(spark, df, parts, folder):
    """Write ``df`` as ``parts`` Parquet files (by a hash of the first column) and
    return the file paths in order."""
    first = df.columns[0]
    paths = []
    for i in range(parts):
        out = os.path.join(folder, f"part-{i}")
        df.where(F.pmod(F.hash(F.col(first)), F.lit(parts)) == i).coalesce(1).write.parquet(out)
        paths.append(glob.glob(os.path.join(out, "*.parquet"))[0])
    return paths


def split_by_publish_time(spark, raw, parts, folder):
    """Files in broker order (publish time ranges), as a topic delivers them, with
    a redelivered copy of some messages in the next file."""
    from pyspark.sql import Window

    ordered = raw.withColumn("part", F.ntile(parts).over(Window.orderBy("publish_time", "message_id")))
    copies = ordered.where(F.col("part") < parts).withColumn("part", F.col("part") + 1).sample(0.05, seed=3)
    both = ordered.unionByName(copies)
    paths = []
    for i in range(1, parts + 1):
        out = os.path.join(folder, f"part-{i}")
        both.where(F.col("part") == i).drop("part").coalesce(1).write.parquet(out)
        paths.append(glob.glob(os.path.join(out, "*.parquet"))[0])
    return paths


def forget_last_commit(checkpoint):
    """Simulate a crash after a micro-batch's writes but before its commit: the
    restarted query runs that batch again with the same batch id."""
    commits = sorted(glob.glob(os.path.join(checkpoint, "commits", "[0-9]*")), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def feed(paths, source):
    """Copy files into the watched folder under new names (the file source
    remembers names it has seen), with increasing modification times, as
    files arrive from a topic one after another."""
    start = len(os.listdir(source))
    now = time.time() - 1000
    for i, p in enumerate(paths):
        target = os.path.join(source, f"input-{start + i:03d}.parquet")
        shutil.copy(p, target)
        os.utime(target, (now + start + i, now + start + i))


def test_stream_scores_equal_batch_scores(spark, sf001):
    streamed = st.score_stream(spark, sf001)
    batch = telemetry.scored_messages(telemetry.unique_valid_messages(spark, sf001), model_jobs.load_model(spark, sf001))
    batch = batch.select(*st.SCORED_OUTPUT)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_delivery_survives_restart_and_batch_retry(spark, sf001, flagging_model):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = spark.read.parquet(os.path.join(sf001, "telemetry.parquet"))
    paths = split_by_publish_time(spark, raw, 3, os.path.join(work, "parts"))
    source = os.path.join(work, "source")
    os.makedirs(source)
    log, topic, ck = (os.path.join(work, n) for n in ("log", "topic", "checkpoint"))

    def run():
        stream = spark.readStream.schema(TELEMETRY).option("maxFilesPerTrigger", 1).parquet(source)
        drain(st.start_delivery(stream, flagging_model, log, topic, ck, trigger=DRAIN))

    feed(paths[:2], source)
    run()
    # Forget that the last micro-batch committed: the restart re-runs it.
    forget_last_commit(ck)
    run()
    feed(paths[2:], source)
    run()

    expected = telemetry.scored_messages(telemetry.unique_valid_messages(spark, sf001), flagging_model)
    logged = spark.read.parquet(log)
    assert logged.count() == expected.count()
    assert logged.select(*LOG_COLUMNS).exceptAll(expected.select(*LOG_COLUMNS)).count() == 0
    published = spark.read.parquet(topic)
    assert published.count() == expected.count()
    assert published.select("message_id").distinct().count() == expected.count()


def test_landing_keeps_each_message_once(spark, sf001):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = spark.read.parquet(os.path.join(sf001, "telemetry.parquet"))
    # Broker order, with redelivered copies of some messages in the next file.
    paths = split_by_publish_time(spark, raw, 4, os.path.join(work, "parts"))
    source = os.path.join(work, "source")
    os.makedirs(source)
    table, quarantine, ck = os.path.join(work, "table"), os.path.join(work, "quarantine"), os.path.join(work, "ck")

    def run():
        stream = spark.readStream.schema(TELEMETRY).option("maxFilesPerTrigger", 1).parquet(source)
        drain(st.start_landing(stream, table, quarantine, ck, DRAIN))

    feed(paths[:3], source)
    run()
    forget_last_commit(ck)
    run()
    feed(paths[3:], source)
    run()
    landed = spark.read.parquet(table)
    expected = telemetry.unique_valid_messages(spark, sf001)
    assert landed.count() == expected.count()
    assert landed.select("message_id").distinct().count() == expected.count()
    bad = spark.read.parquet(quarantine).select("message_id").distinct().count()
    assert bad == telemetry.invalid_messages(spark, sf001).count()


def test_alerts_counts_and_machine_table_match_batch(spark, sf001, flagging_model):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    def source():
        return tm.stream_telemetry(spark, sf001)

    scored = telemetry.scored_messages(telemetry.unique_valid_messages(spark, sf001), flagging_model)

    drain(st.start_critical_alerts(source(), flagging_model, f"{work}/alerts", f"{work}/ck1", DRAIN))
    alerts = spark.read.parquet(f"{work}/alerts")
    flagged = scored.where(F.col("p") > 0.5)
    assert flagged.count() > 0
    assert alerts.count() == flagged.count()
    assert alerts.select("message_id").distinct().count() == alerts.count()

    drain(st.start_critical_explanations(source(), flagging_model, f"{work}/why", f"{work}/ck2", DRAIN))
    assert spark.read.parquet(f"{work}/why").count() == 8 * flagged.count()

    drain(st.start_health_counts(source(), flagging_model, f"{work}/counts", f"{work}/ck3", DRAIN))
    counts = {r["health_status"]: r["messages"] for r in latest_version(spark, f"{work}/counts").collect()}
    expected = {
        r["s"]: r["n"]
        for r in scored.groupBy(health_status(F.col("ml_failure_probability")).alias("s")).agg(F.count("*").alias("n")).collect()
    }
    assert counts == expected

    drain(st.start_machine_status(source(), flagging_model, f"{work}/machines", f"{work}/ck4", DRAIN))
    table = {r["machine_id"]: r for r in st.read_machine_table(spark, f"{work}/machines").collect()}
    newest = scored.groupBy("machine_id").agg(
        F.max(F.struct("timestamp_utc", "message_id")).alias("m"), F.count("*").alias("n")
    ).collect()
    assert len(table) == len(newest)
    for r in newest:
        got = table[r["machine_id"]]
        assert got["message_id"] == r["m"]["message_id"] and got["messages"] == r["n"]


def test_monitor_matches_snapshot_after_restart(spark, sf001):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    log = spark.read.parquet(os.path.join(sf001, "predictions_log.parquet"))
    paths = split_into_files(spark, log, 3, os.path.join(work, "parts"))
    source = os.path.join(work, "source")
    os.makedirs(source)
    out, ck = os.path.join(work, "out"), os.path.join(work, "ck")

    def run():
        stream = spark.readStream.schema(LOG).option("maxFilesPerTrigger", 1).parquet(source)
        drain(monitor.start_monitor(stream, out, ck, DRAIN))

    feed(paths[:2], source)
    run()
    forget_last_commit(ck)
    run()
    feed(paths[2:], source)
    run()
    got = monitor.current_snapshot(spark, out).collect()
    expected = dashboard.status_snapshot(spark, sf001).collect()
    assert got == expected


def test_replay_publishes_each_reading_once(spark, sf001):
    import json
    import math

    from millguard.streaming import replay

    out = replay.telemetry_stream(spark, sf001).collect()
    ids = [r["machine_id"] for r in out]
    assert len(ids) == len(set(ids))
    raw = {r["udi"]: r for r in spark.read.parquet(os.path.join(sf001, "readings.parquet")).collect()}
    masked = 0
    for r in out:
        body = json.loads(bytes(r["value"]).decode("utf-8"))
        assert body["machine_id"] == r["machine_id"] and len(body) == 10
        k = raw[r["machine_id"]]["air_temperature_k"]
        if k is None or math.isnan(k):
            assert r["air_temperature_c"] is None
        else:
            assert abs(r["air_temperature_c"] - (k - 273.15)) <= 0.055 + 1e-9
        if r["tool_wear_min"] is None and raw[r["machine_id"]]["tool_wear_min"] is not None:
            masked += 1
    n = len(out)
    assert abs(masked - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1


def test_replay_leaves_out_what_an_earlier_batch_published(spark, sf0001):
    from millguard.schemas import READINGS
    from millguard.sources.readings import unique_readings
    from millguard.sources.tables import read_table, stream_table
    from millguard.streaming import replay
    from millguard.streaming.runner import DRAIN, drain

    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    export = read_table(spark, sf0001, "readings", READINGS)
    for _ in range(2):  # the same export, delivered twice
        export.write.mode("append").parquet(f"{work}/readings")
        drain(replay.start_replay(stream_table(spark, work, "readings", READINGS), f"{work}/topic", f"{work}/checkpoint", DRAIN))
    published = spark.read.parquet(f"{work}/topic")
    assert published.count() == published.select("machine_id").distinct().count() == unique_readings(export).count()


def test_machine_table_over_many_batches_and_a_restart(spark, sf001, flagging_model):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = spark.read.parquet(os.path.join(sf001, "telemetry.parquet"))
    paths = split_by_publish_time(spark, raw, 4, os.path.join(work, "parts"))
    source = os.path.join(work, "source")
    os.makedirs(source)
    out, ck = os.path.join(work, "machines"), os.path.join(work, "ck")

    def run():
        stream = spark.readStream.schema(TELEMETRY).option("maxFilesPerTrigger", 1).parquet(source)
        drain(st.start_machine_status(stream, flagging_model, out, ck, DRAIN))

    feed(paths[:2], source)
    run()
    forget_last_commit(ck)
    run()
    feed(paths[2:], source)
    run()
    scored = telemetry.scored_messages(telemetry.unique_valid_messages(spark, sf001), flagging_model)
    expected = {
        r["machine_id"]: (r["m"]["message_id"], r["n"])
        for r in scored.groupBy("machine_id").agg(
            F.max(F.struct("timestamp_utc", "message_id")).alias("m"), F.count("*").alias("n")
        ).collect()
    }
    got = {r["machine_id"]: (r["message_id"], r["messages"]) for r in st.read_machine_table(spark, out).collect()}
    assert got == expected


def test_monitor_refreshes_impacts_with_a_model(spark, sf001):
    from millguard.plans import model as model_jobs

    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stream = spark.readStream.schema(LOG).parquet(os.path.join(sf001, "predictions_log.parq[u]et"))
    drain(monitor.start_monitor(stream, f"{work}/out", f"{work}/ck", DRAIN, model=model_jobs.load_model(spark, sf001)))
    impacts = latest_version(spark, f"{work}/out/impacts").orderBy("feature_index").collect()
    assert [r["feature_index"] for r in impacts] == list(range(8))


def test_stream_scoring_on_odd_telemetry(spark, sf001):
    from millguard.plans.model import load_model

    odd = os.path.join(data_root(), "odd")
    model = load_model(spark, sf001)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    drain(st.start_scoring(tm.stream_telemetry(spark, odd), model, f"{work}/out", f"{work}/ck", DRAIN))
    streamed = spark.read.parquet(f"{work}/out").select(*st.SCORED_OUTPUT)
    batch = telemetry.scored_messages(telemetry.unique_valid_messages(spark, odd), model).select(*st.SCORED_OUTPUT)
    assert streamed.count() == batch.count() > 0
    assert streamed.exceptAll(batch).count() == 0


def test_copy_storm_is_collapsed_and_counted_once(spark, sf001, flagging_model):
    import pyarrow as pa

    from millguard.operators.trees import first_per_key

    batch = pa.RecordBatch.from_arrays([pa.array(["a", "b", "a", "c", "b"]), pa.array([1, 2, 3, 4, 5])], names=["k", "v"])
    assert first_per_key(batch, "k").column("v").to_pylist() == [1, 2, 4]

    # One made-up message redelivered 3,000 times among the regular telemetry.
    raw = spark.read.parquet(os.path.join(sf001, "telemetry.parquet"))
    storm = raw.where(F.col("data").cast("string").startswith("{")).limit(1)
    copies = storm.select(*raw.columns, F.explode(F.sequence(F.lit(1), F.lit(3000))).alias("copy")).drop("copy")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw.unionByName(copies).write.parquet(os.path.join(work, "src"))
    stream = spark.readStream.schema(TELEMETRY).parquet(os.path.join(work, "src"))
    drain(st.start_scoring(stream, flagging_model, f"{work}/out", f"{work}/ck", DRAIN))
    out = spark.read.parquet(f"{work}/out")
    assert out.count() == out.select("message_id").distinct().count()
    expected = telemetry.unique_valid_messages(spark, sf001).count()
    assert out.count() == expected


def test_landing_collapses_a_copy_storm(spark, sf001):
    # One made-up message redelivered 3,000 times among the regular telemetry.
    raw = spark.read.parquet(os.path.join(sf001, "telemetry.parquet"))
    storm = raw.where(F.col("data").cast("string").startswith("{")).limit(1)
    copies = storm.select(*raw.columns, F.explode(F.sequence(F.lit(1), F.lit(3000))).alias("copy")).drop("copy")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw.unionByName(copies).write.parquet(os.path.join(work, "src"))
    stream = spark.readStream.schema(TELEMETRY).parquet(os.path.join(work, "src"))
    drain(st.start_landing(stream, f"{work}/table", f"{work}/quarantine", f"{work}/ck", DRAIN))
    landed = spark.read.parquet(f"{work}/table")
    assert landed.count() == landed.select("message_id").distinct().count()
    assert landed.count() == telemetry.unique_valid_messages(spark, sf001).count()


def test_no_message_is_too_late_and_a_new_checkpoint_adds(spark, flagging_model, tmp_path):
    import datetime as dt

    body = '{"timestamp_utc": "2026-01-0%dT00:00:00+00:00", "machine_id": %d}'  # made up for the test
    folder, log = str(tmp_path / "in"), str(tmp_path / "log")

    def deliver(ids, published, checkpoint):
        rows = [(str(i), published, (body % (1 + i % 5, i)).encode()) for i in ids]
        spark.createDataFrame(rows, TELEMETRY).coalesce(1).write.mode("append").parquet(folder)
        source = spark.readStream.schema(TELEMETRY).parquet(folder)
        drain(st.start_delivery(source, flagging_model, log, str(tmp_path / "topic"), str(tmp_path / checkpoint), trigger=DRAIN))
        return spark.read.parquet(log).count(), spark.read.parquet(str(tmp_path / "topic")).count()

    assert deliver(range(10), dt.datetime(2026, 3, 1), "one") == (10, 10)
    assert deliver(range(5, 20), dt.datetime(2026, 1, 1), "one") == (20, 20)
    assert deliver([], dt.datetime(2026, 1, 1), "two") == (40, 40)
