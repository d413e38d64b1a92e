"""Telemetry validation against a plain-Python reading of the same bodies."""

import json
import math
import os
import re

import pytest
from pyspark.sql import functions as F

from millguard.plans import telemetry
from tests.conftest import data_root

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$")


def python_reason(data: bytes):
    if len(data) == 0:
        return "empty"
    try:
        body = json.loads(data.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return "not_json"
    if not isinstance(body, dict):
        return "not_json"
    ts = body.get("timestamp_utc")
    if not isinstance(ts, str) or not ISO.match(ts):
        return "bad_timestamp"
    mid = body.get("machine_id")
    if not isinstance(mid, int) or isinstance(mid, bool):
        return "bad_machine_id"
    return None


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_reasons_match_python(spark, dataset):
    data_dir = os.path.join(data_root(), dataset)
    raw = spark.read.parquet(os.path.join(data_dir, "telemetry.parquet")).collect()
    expected = {}
    for r in raw:
        reason = python_reason(bytes(r["data"]))
        if reason:
            expected[r["message_id"]] = (reason, len(r["data"]))
    got = {r["message_id"]: (r["reason"], r["size"]) for r in telemetry.invalid_messages(spark, data_dir).collect()}
    assert got == expected


def test_made_up_bodies(spark):
    # Bodies made up for the test: one per validation rule, plus valid edge cases.
    rows = [
        ("1", b""),
        ("2", b'{"timestamp_utc": "2026-03-02T00:19:26+00:00", "machine_id": 5'),
        ("3", b"[1, 2]"),
        ("4", b"\xc3\x28"),
        ("5", b'{"machine_id": 5}'),
        ("6", b'{"timestamp_utc": "2026-03-02 00:19:26", "machine_id": 5}'),
        ("7", b'{"timestamp_utc": "2026-03-02T00:19:26+00:00", "machine_id": "5"}'),
        ("8", b'{"timestamp_utc": "2026-03-02T00:19:26+00:00", "machine_id": 5.5}'),
        ("9", b'{"timestamp_utc": "2026-03-02T00:19:26.5Z", "machine_id": 5, "torque_nm": NaN, "rotational_speed_rpm": "x"}'),
        ("10", b'{"timestamp_utc": 1700000000, "machine_id": 5}'),
        ("11", b"null"),
    ]
    df = spark.createDataFrame(
        [(m, None, d) for m, d in rows], "message_id string, publish_time timestamp, data binary"
    )
    from millguard.sources import telemetry as tm

    parsed = {r["message_id"]: r for r in tm.parse(df).collect()}
    reasons = {k: v["reason"] for k, v in parsed.items()}
    assert reasons == {
        "1": "empty", "2": "not_json", "3": "not_json", "4": "not_json", "5": "bad_timestamp",
        "6": "bad_timestamp", "7": "bad_machine_id", "8": "bad_machine_id", "9": None,
        "10": "bad_timestamp", "11": "not_json",
    }
    ok = parsed["9"]
    assert ok["torque_nm"] is None and ok["rotational_speed_rpm"] is None and ok["machine_id"] == 5


def test_daily_machine_estimate_is_close(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    approx = {r["event_date"]: r for r in telemetry.distinct_machines_daily(spark, data_dir).collect()}
    valid = telemetry.unique_valid_messages(spark, data_dir)
    exact = valid.groupBy(F.to_date("timestamp_utc").alias("d")).agg(
        F.countDistinct("machine_id").alias("m"), F.count("*").alias("n")
    ).collect()
    assert len(exact) == len(approx)
    for r in exact:
        got = approx[r["d"]]
        assert got["messages"] == r["n"]
        assert abs(got["machines"] - r["m"]) <= 0.03 * r["m"]


def test_stream_alert_labels(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    rows = telemetry.stream_alerts(spark, data_dir).collect()
    ids = [r["message_id"] for r in rows]
    assert len(ids) == len(set(ids))
    for r in rows:
        if r["risk_percent"] is None:
            assert r["alert_status"] is None
        else:
            assert (r["alert_status"] == "CRITICAL FAILURE RISK") == (r["risk_percent"] > 50) or math.isclose(
                r["risk_percent"], 50.0
            )


def test_only_one_strict_json_object_is_a_body(spark):
    from millguard.schemas import TELEMETRY
    from millguard.sources import telemetry as tm

    # Made-up bodies, the later ones deliberately malformed.
    good = '{"timestamp_utc": "2026-01-01T00:00:00+00:00", "machine_id": 7, "torque_nm": NaN}'
    bodies = [good, good + " xyz", good + good, good + "," + good, good.replace('"', "'"), "[1]", "3"]
    frame = spark.createDataFrame([(str(i), None, b.encode()) for i, b in enumerate(bodies)], "message_id string, publish_time timestamp, data binary")
    reasons = {r.message_id: r.reason for r in tm.parse(frame.select(*TELEMETRY.names)).collect()}
    assert reasons["0"] is None and {reasons[str(i)] for i in range(1, 7)} == {"not_json"}


def test_numbers_are_not_text(spark):
    from millguard.sources import telemetry as tm

    # Made-up bodies with text fields of several JSON types.
    values = ['"L1"', "12", "true", '{"a": 1}', "null", '"12"']
    bodies = ['{"timestamp_utc": "2026-01-01T00:00:00Z", "machine_id": 7, "product_id": %s, "type": %s}' % (v, v) for v in values]
    frame = spark.createDataFrame([(str(i), None, b.encode()) for i, b in enumerate(bodies)], "message_id string, publish_time timestamp, data binary")
    got = {int(r.message_id): (r.product_id, r.type, r.reason) for r in tm.parse(frame).collect()}
    assert [got[i] for i in range(6)] == [(v, v, None) for v in ("L1", None, None, None, None, "12")]
