"""Comparing, drawing, filling in and repairing what was logged, and clearing alerts, each against a plain
version on small made-up rows."""

import datetime as dt
import math
import random
import statistics
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from millguard.operators.roc_comparison import compare_roc
from millguard.operators.trees import Node, TreeEnsemble
from millguard.plans import chart, repair, wear
from millguard.plans.telemetry import scored_messages
from millguard.schemas import FEATURES, LOG, LOG_COLUMNS
from millguard.sources.log import append_log, read_log_folder

NOON = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)
MESSAGE = "message_id string, timestamp_utc timestamp, machine_id long, product_id string, type string, air_temperature_c double, process_temperature_c double, rotational_speed_rpm long, torque_nm double, tool_wear_min long, failure_target int"


def areas(rows):
    """Mean, and standard error after DeLong, of both scores and of their difference, from all pairs."""
    wins = [{} for _ in range(2)]
    failures, others = ([r for r in rows if r[0] == y] for y in (1, 0))
    for s in (0, 1):
        for i, a in enumerate(failures):
            for j, b in enumerate(others):
                wins[s][i, j] = 1.0 if a[s + 1] > b[s + 1] else 0.5 if a[s + 1] == b[s + 1] else 0.0
    for w in (wins[0], wins[1], {k: wins[1][k] - wins[0][k] for k in wins[0]}):
        f = [statistics.mean(w[i, j] for j in range(len(others))) for i in range(len(failures))]
        n = [statistics.mean(w[i, j] for i in range(len(failures))) for j in range(len(others))]
        yield statistics.mean(f), math.sqrt(statistics.variance(f) / len(f) + statistics.variance(n) / len(n))


def test_roc_comparison_equals_all_pairs(spark):
    draw = random.Random(4)
    rows = [(int(draw.random() < 0.3), draw.randrange(20) / 20, draw.random()) for _ in range(120)]
    odd = [(None, 0.1, 0.2), (1, None, 0.3), (0, 0.4, float("nan")), (7, 0.5, 0.5)]
    found = compare_roc(spark.createDataFrame(rows + odd, "y int, a double, b double"), "y", "a", "b").collect()
    assert [r.score for r in found] == ["a", "b", "difference"]
    for r, (area, error) in zip(found, areas(rows), strict=True):
        assert (r.failures, r.non_failures) == (sum(y for y, *_ in rows), sum(1 - y for y, *_ in rows))
        assert (r.roc_auc, r.standard_error) == (pytest.approx(area), pytest.approx(error))
        assert (r.low, r.high) == (pytest.approx(area - 1.96 * error), pytest.approx(area + 1.96 * error))


def test_roc_comparison_of_equal_scores_and_few_rows(spark):
    def run(rows):
        return [tuple(r)[1:5] for r in compare_roc(spark.createDataFrame(rows, "y int, a double, b double"), "y", "a", "b").collect()]

    assert run([(y, s / 7, s / 7) for y in (0, 1) for s in range(5)])[2] == (5, 5, 0.0, 0.0)
    assert run([(1, 0.5, 0.1), (0, 0.2, 0.3)]) == [(1, 1, 1.0, None), (1, 1, 0.0, None), (1, 1, -1.0, None)]
    assert run([(1, 0.5, 0.1)]) == [(1, 0, None, None)] * 3
    assert run([]) == [(0, 0, None, None)] * 3


def drawn(points, buckets):
    """Largest triangles over all points of each bucket, in exact fractions."""
    points = sorted({(t, Fraction(str(p))) for t, p in points})
    first, last = points[0][0], points[-1][0]
    dealt = {}
    for t, p in points:
        dealt.setdefault(min(buckets * (t - first) // (last - first), buckets - 1) if last > first else 0, []).append((t, p))
    keys, out = sorted(dealt), []
    for i, key in enumerate(keys):
        if i == 0:
            best = dealt[key][0]
        elif i == len(keys) - 1:
            best = min(dealt[key], key=lambda q: (-q[0], q[1]))
        else:
            a, ahead = out[-1][1], dealt[keys[i + 1]]
            c = [Fraction(sum(q[k] for q in ahead)) / len(ahead) for k in (0, 1)]
            best = min(dealt[key], key=lambda q: (-abs((q[0] - a[0]) * (c[1] - a[1]) - (q[1] - a[1]) * (c[0] - a[0])), q))
        out.append((key, best))
    return [(key, t, float(p)) for key, (t, p) in out]


@pytest.mark.parametrize("shape", ["random", "flat", "ties", "one moment", "far apart"])
def test_chart_keeps_the_largest_triangles(spark, shape):
    draw = random.Random(6)
    time = {"one moment": lambda: 5, "ties": lambda: draw.randrange(60), "far apart": lambda: draw.choice([0, 10**17 + draw.randrange(9)])}.get(shape, lambda: draw.randrange(10**9))
    level = {"flat": lambda: 0.0013, "ties": lambda: draw.randrange(4) / 10}.get(shape, lambda: round(draw.random() ** 3, 4))
    points = [(time(), level()) for _ in range(700)]
    rows = spark.createDataFrame(points + points[:50] + [(None, 0.5), (3, None)], "t long, ml_failure_probability double").repartition(5)
    found = chart.chart(rows.withColumn("timestamp_utc", F.timestamp_micros("t")), 12)
    assert [tuple(r) for r in found.select("bucket", F.unix_micros("timestamp_utc"), "ml_failure_probability").orderBy("bucket").collect()] == drawn(points, 12)


def test_chart_of_an_empty_log(spark):
    assert chart.chart(spark.createDataFrame([], LOG)).count() == 0


def grown(draw, trees=7, depth=4):
    """A model with random splits near the values that made_up_reading draws."""
    ranges = [(20, 30), (28, 40), (5, 12), (1200, 2800), (4, 75), (0, 250), (0, 1), (0, 1)]

    def grow(tree, node_id, level):
        if level == depth or draw.random() < 0.15:
            tree[node_id] = Node(None, None, None, None, draw.uniform(-1, 1), 1.0)
            return
        f = draw.randrange(8)
        threshold = 0.5 if f > 5 else round(draw.uniform(*ranges[f]), draw.choice([0, 2, 5]))
        tree[node_id] = Node(f, threshold, 2 * node_id + 1, 2 * node_id + 2, None, 1.0)
        grow(tree, 2 * node_id + 1, level + 1)
        grow(tree, 2 * node_id + 2, level + 1)

    nodes = {}
    for t in range(trees):
        nodes[t] = {}
        grow(nodes[t], 0, 0)
    return TreeEnsemble(dict.fromkeys(nodes, 0.5), nodes)


def made_up_reading(draw):
    places = draw.choice([2, 2, 4])  # some sensors send more digits than others
    return [round(draw.uniform(20, 30), places), round(draw.uniform(28, 40), places), draw.randrange(1200, 2800), round(draw.uniform(4, 75), places), draw.randrange(250)]


def features(sensors):
    """The eight features of sensor values (rows x 5)."""
    air, process, rpm, torque, minutes = np.asarray(sensors, float).T
    return np.column_stack([air, process, np.rint((process - air) * 100.0) / 100.0, rpm, torque, minutes, rpm > 2500, minutes >= 200]).astype(float)


def test_dropped_wear_takes_the_nearest_known_value(spark):
    draw, rows = random.Random(10), []
    for i in range(600):
        machine = draw.choice([1, 1, 1, 2, 3])
        known = machine != 3 and draw.random() < 0.4
        seconds = draw.choice([0, 5, 1800, 3599, 3600, 7200, 90000]) + draw.randrange(3) * 100_000
        rows.append((f"{draw.randrange(10**6)}-{i}", NOON + dt.timedelta(seconds=seconds + draw.randrange(3)), machine, None, "L", 25.0, draw.choice([35.0, None]), 1500, 40.0, draw.randrange(250) if known else None, 0))
    model = grown(draw)
    found = {r.message_id: r for r in wear.fill_wear(spark.createDataFrame(rows, MESSAGE), model).collect()}
    assert set(found) == {r[0] for r in rows if r[9] is None}
    filled = []
    for row in rows:
        if row[9] is not None:
            continue
        near = min((r for r in rows if r[2] == row[2] and r[9] is not None), key=lambda r: (abs(r[1] - row[1]), r[1], r[0]), default=None)
        r = found[row[0]]
        assert (r.source_message_id, r.tool_wear_min, r.seconds_apart) == ((near[0], near[9], abs(near[1] - row[1]).total_seconds()) if near else (None, None, None))
        filled.append((*row[:9], near and near[9], 0))
    scored = {r.message_id: r for r in scored_messages(spark.createDataFrame(filled, MESSAGE), model).collect()}
    assert all((r.ml_failure_probability, r.ml_prediction_lead) == (scored[m].ml_failure_probability, scored[m].ml_prediction_lead) for m, r in found.items())
    assert {r.ml_failure_probability is None for r in found.values()} == {True, False}


def test_log_repair(spark, tmp_path):
    def row(machine, hours, torque=40.0):
        return (NOON + dt.timedelta(hours=hours), machine, "made up", "L", 25.0, 35.0, 1500, torque, 10, 0, 0.25, 0)

    sent = [row(1, 0), row(2, 0), row(2, 0, 50.0), row(3, 30), row(4, 0), row(4, 0)]  # machine 4 published one body twice
    others = [row(None, 0), row(None, 0), row(1, 1), row(1, 1), row(9, 400)]
    path = str(tmp_path / "log")
    append_log(spark.createDataFrame([row(1, 0), row(1, 0), row(2, 0, 60.0), row(4, 0), *others], LOG), path, "batch")
    topic = spark.createDataFrame(sent, LOG)

    def logged():
        return Counter(tuple(r) for r in read_log_folder(spark, path).select(*LOG_COLUMNS).collect())

    expected = Counter(tuple(r) for r in spark.createDataFrame(sent + others, LOG).collect())
    untouched = [f for f in read_log_folder(spark, path).inputFiles() if "event_date=2026-03-18" in f]
    for _ in range(2):  # a second repair changes nothing
        repair.repair_log(topic, path)
        assert logged() == expected
    assert untouched and set(untouched) <= set(read_log_folder(spark, path).inputFiles())
    repair.repair_log(topic.limit(0), path)
    assert logged() == expected
