"""Keeping the model in shape: calibration, drift, inspections, audits and promotion,
each against a plain version on small made-up rows."""

import datetime as dt
import json
import os
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from millguard.operators import isotonic as iso
from millguard.operators.ranking import numbered
from millguard.operators.trees import TreeEnsemble
from millguard.plans import audit, drift, promotion, worklist
from millguard.plans.calibration import calibration
from millguard.plans.model import load_model
from millguard.schemas import FEATURE_LABELS, LOG
from millguard.sources import models

NOON = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)


def closest_rising(points):
    """Isotonic regression by its min-max formula, in exact fractions."""
    n, sums = len(points), [(0, 0)]
    for _, rows, hits in points:
        sums.append((sums[-1][0] + rows, sums[-1][1] + hits))

    def mean(i, j):
        return Fraction(sums[j + 1][1] - sums[i][1], sums[j + 1][0] - sums[i][0])

    return [max(min(mean(i, j) for j in range(k, n)) for i in range(k + 1)) for k in range(n)]


@pytest.mark.parametrize("shape", ["random", "rising", "falling", "sawtooth", "flat", "one"])
def test_isotonic_regression(spark, shape):
    draw = random.Random(3)
    n = 1 if shape == "one" else 60
    share = {"rising": lambda k: k / n, "falling": lambda k: 1 - k / n, "sawtooth": lambda k: k % 15 / 15, "flat": lambda k: 0.5}.get(shape, lambda k: draw.random())
    points = []
    for k in range(n):
        rows = 20 if shape != "random" else draw.randrange(1, 9)
        points.append((k / 64, rows, round(rows * share(k))))
    expected = dict(zip([p[0] for p in points], closest_rising(points), strict=True))
    found = iso.isotonic(spark.createDataFrame(points, "x double, rows long, hits long")).collect()
    assert {r.x: r.fitted for r in found} == {x: pytest.approx(float(e), abs=1e-12) for x, e in expected.items()}


def test_calibration_of_logged_rows(spark):
    def row(p, label):
        return (*[None] * 9, label, p, 1)

    rows = [row(0.1, 0), row(0.2, 1), row(0.3, 0), row(0.3, None), row(None, 1), row(float("nan"), 1), row(0.9, 1), row(0.9, 1)]
    found = calibration(spark.createDataFrame(rows, LOG)).orderBy("ml_failure_probability").collect()
    assert [tuple(r) for r in found] == [(0.1, 1, 0, 0.0), (0.2, 1, 1, 0.5), (0.3, 1, 0, 0.5), (0.9, 2, 2, 1.0)]
    assert calibration(spark.createDataFrame([], LOG)).count() == 0


def test_drift_is_the_largest_distance_between_distributions(spark):
    draw, sensors = random.Random(5), ["torque_nm", "tool_wear_min", "rotational_speed_rpm"]
    training = {s: [draw.randrange(50) / 2 for _ in range(300)] for s in sensors[:2]}
    live = {(NOON.date() + dt.timedelta(d), s): [draw.randrange(d, 60) / 2 for _ in range(1 + 50 * d)] for d in range(4) for s in sensors}
    counted = [(*key, v, n) for key, values in live.items() for v, n in Counter(values).items()]
    there = [(s, v, n) for s, values in training.items() for v, n in Counter(values).items()]
    found = drift.drift(
        spark.createDataFrame(counted, "event_date date, sensor string, value double, rows long"), spark.createDataFrame(there, "sensor string, value double, rows long")
    ).collect()
    assert len(found) == len(live)
    for r in found:
        ours, theirs = live[r.event_date, r.sensor], training.get(r.sensor)
        assert r.live_rows == len(ours) and r.live_mean == pytest.approx(sum(ours) / len(ours))
        if theirs is None:
            assert r.drift is None and r.training_mean is None
            continue
        apart = max(abs(sum(x <= v for x in ours) / len(ours) - sum(x <= v for x in theirs) / len(theirs)) for v in [*ours, *theirs])
        assert r.drift == pytest.approx(apart) and r.training_mean == pytest.approx(sum(theirs) / len(theirs))


def test_values_of_sensors_without_null_and_nan(spark):
    rows = spark.createDataFrame([(1.0, None, 5, float("nan"), 7), (1.0, 2.0, 5, 3.0, None)], "air_temperature_c double, process_temperature_c double, rotational_speed_rpm long, torque_nm double, tool_wear_min long")
    found = {(r.sensor, r.value): r.rows for r in drift.value_counts(rows, []).collect()}
    assert found == {("air_temperature_c", 1.0): 2, ("process_temperature_c", 2.0): 1, ("rotational_speed_rpm", 5.0): 2, ("torque_nm", 3.0): 1, ("tool_wear_min", 7.0): 1}


def test_rows_are_numbered_in_order(spark):
    values = [(i, random.Random(i).randrange(9)) for i in range(500)]
    found = numbered(spark.createDataFrame(values, "id long, v long").repartition(7), [F.desc("v"), F.asc("id")], "place").collect()
    assert [(r.id, r.v) for r in sorted(found, key=lambda r: r.place)] == sorted(values, key=lambda r: (-r[1], r[0]))
    assert sorted(r.place for r in found) == list(range(1, 501))
    assert numbered(spark.createDataFrame([], "id long, v long"), [F.asc("id")], "place").count() == 0


MESSAGE = "message_id string, timestamp_utc timestamp, machine_id long, product_id string, type string, air_temperature_c double, process_temperature_c double, rotational_speed_rpm long, torque_nm double, tool_wear_min long, failure_target int"


def made_up_messages(n, seed=2):
    draw = random.Random(seed)
    rows = []
    for i in range(n):
        wear = draw.randrange(250)
        rows.append((str(i), NOON + dt.timedelta(seconds=i // 3), i % 17, None, "L", round(draw.uniform(20, 30), 2), round(draw.uniform(30, 40), 2),
                     draw.randrange(1200, 2800), round(draw.uniform(4, 75), 1), wear, int(wear > 200 and draw.random() < 0.9)))
    return rows


def test_worklist_ranks_machines_by_their_newest_message(spark, sf0001):
    from millguard.operators import explain as shap
    from millguard.plans.model import LOGGED_FEATURES, logged_frame

    rows = made_up_messages(200)
    rows += [("x", NOON + dt.timedelta(days=1), 3, None, None, None, 30.0, 1500, 40.0, 1, 0), rows[-1]]  # incomplete; a copy
    messages, model = spark.createDataFrame(rows, MESSAGE), load_model(spark, sf0001)
    newest = {}
    for r in rows[:200]:
        newest[r[2]] = max(newest.get(r[2], r), r, key=lambda m: (m[1], m[0]))
    explained = {r.message_id: r for r in shap.explain(logged_frame(messages, ["message_id"]), model, ["message_id"], LOGGED_FEATURES).collect()}
    found = sorted(worklist.worklist(messages, model).collect(), key=lambda r: r.priority)
    assert {r.machine_id: r.message_id for r in found} == {m: r[0] for m, r in newest.items()}
    assert [r.priority for r in found] == list(range(1, 18))
    assert [r.machine_id for r in found] == [r.machine_id for r in sorted(found, key=lambda r: (-r.ml_failure_probability, r.machine_id))]
    for r in found:
        causes = [explained[r.message_id][c] for c in shap.CONTRIB_COLUMNS]
        top = max(causes)
        assert (r.main_cause, r.contribution) == ((FEATURE_LABELS[causes.index(top)], pytest.approx(top)) if top > 0 else (None, None))


def test_audit_names_each_problem(spark):
    published, logged = {1: 1, 2: 1, 3: 3, 4: 2, 5: 0, 6: 0}, {1: 1, 2: 0, 3: 2, 4: 5, 5: 1, 6: 0}

    def table(counts):
        return spark.createDataFrame([(m, NOON) for m, n in counts.items() for _ in range(n)] + [(None, NOON), (9, None)], "machine_id long, timestamp_utc timestamp")

    found = {r.machine_id: (r.published, r.logged, r.problem) for r in audit.audit(table(published), table(logged)).collect()}
    assert found == {2: (1, 0, "lost"), 3: (3, 2, "partly lost"), 4: (2, 5, "repeated"), 5: (0, 1, "unpublished")}


def test_a_candidate_is_only_promoted_if_it_is_better(spark, tmp_path):
    folder = str(tmp_path / "models")
    leaf = "tree_id int, tree_weight double, node_id int, feature_index int, threshold double, left_child int, right_child int, leaf_value double, cover double"
    wear = [(0, 1.0, 0, 5, 200.0, 1, 2, None, 9.0), (0, 1.0, 1, None, None, None, None, -1.0, 5.0), (0, 1.0, 2, None, None, None, None, 1.0, 4.0)]
    with pytest.raises(FileNotFoundError):
        models.load_current(spark, folder)
    constant = models.save_version(spark.createDataFrame([(0, 1.0, 0, None, None, None, None, 0.1, 1.0)], leaf), folder)
    assert models.current_version(spark, folder) is None
    models.promote(spark, folder, constant)
    rows = made_up_messages(900)
    rows += [(f"odd{i}", NOON - dt.timedelta(1), 1, None, None, 20.0, 30.0, 1500, None if i else 40.0, 1, 1 if i else None) for i in range(2)]
    messages = spark.createDataFrame(rows, MESSAGE)
    found = {r.model: r for r in promotion.retrain(messages, folder, trees=3).collect()}
    ordered = sorted(rows[:900], key=lambda r: (r[1], r[0]))
    test = ordered[-180:]
    failures = sum(r[-1] for r in test)
    current = found["current"]
    assert (current.messages, current.failures, current.alerts, current.caught, current.roc_auc, current.promoted) == (180, failures, 180, failures, 0.5, False)
    assert found["candidate"].promoted and found["candidate"].roc_auc > 0.8
    better = models.current_version(spark, folder)
    assert better != constant and isinstance(models.load_current(spark, folder), TreeEnsemble)

    # Against a model that knows the rule by which the labels were made up, the same candidate loses or ties.
    models.promote(spark, folder, models.save_version(spark.createDataFrame(wear, leaf), folder))
    best = models.current_version(spark, folder)
    again = {r.model: r for r in promotion.retrain(messages, folder, trees=1).collect()}
    assert again["candidate"].promoted == (again["candidate"].roc_auc > again["current"].roc_auc)
    assert (models.current_version(spark, folder) == best) != again["candidate"].promoted
    with pytest.raises(FileNotFoundError):
        models.promote(spark, folder, "missing")
