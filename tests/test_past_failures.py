"""Similar past failures, against a plain version on small made-up rows."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from millguard.operators.nearest import nearest
from millguard.plans.similar_failures import similar_failures
from millguard.schemas import READINGS
from millguard.sources.telemetry import MESSAGE_COLUMNS

POINT = "key long, x double, y double, z double"


def by_brute_force(queries, points, count):
    spread = [float(np.std([p[k] for p in points])) for k in (1, 2, 3)] if points else []
    rows = []
    for q in queries:
        apart = sorted((round(math.sqrt(sum(((q[k] - p[k]) / s) ** 2 for k, s in zip((1, 2, 3), spread) if s)), 6), p[0]) for p in points)
        rows += [(q[0], rank, key, distance) for rank, (distance, key) in enumerate(apart[:count], 1)]
    return rows


@pytest.mark.parametrize("shape", ["even", "lumpy", "flat", "few", "alike", "none"])
def test_nearest_equals_brute_force(spark, shape):
    draw = random.Random(7)

    def place():
        if shape == "lumpy":  # many ties, copies and two far outliers
            return draw.choice([(draw.randrange(4), draw.randrange(4), 5.0), (1.0, 1.0, 1.0), (1e6, 0.0, 0.0), (0.0, -1e5, 3.0)])
        if shape == "alike":
            return (2.0, 2.0, 2.0)
        return (draw.random(), draw.gauss(0, 9), 1.0 if shape == "flat" else draw.random())

    points = [(k, *map(float, place())) for k in range({"few": 3, "none": 0}.get(shape, 700))]
    queries = [(k, *map(float, place())) for k in range(60)] + [(60, 1e7, -1e7, 0.0)]
    found = nearest(
        spark.createDataFrame(queries, POINT.replace("key", "id")), spark.createDataFrame(points, POINT), ["x", "y", "z"], "key", leaf=16
    ).select("id", "rank", "key", "distance").orderBy("id", "rank").collect()
    expected = by_brute_force(queries, points, 5)
    assert [r[:2] for r in found] == [e[:2] for e in expected]
    assert [r.distance for r in found] == pytest.approx([e[3] for e in expected], abs=2e-6, rel=1e-9)
    same = sum(r.key == e[2] for r, e in zip(found, expected))
    assert same >= len(expected) - 2  # a distance on the edge of rounding may fall to either side


def test_similar_failures_of_critical_messages(spark):
    def reading(udi, air, failed, twf=None):
        return (udi, "M1", "M", air, 310.0, 1500, 40.0, 100, failed, twf, 0, 0, 0, 0)

    readings = spark.createDataFrame([
        reading(1, 300.15, 1, 1), reading(1, 300.15, 1, 1),  # an exact repeat counts once
        reading(2, 301.15, 1), reading(3, 300.15, 0), reading(4, float("nan"), 1), reading(5, None, 1),
        reading(6, 300.15, 1), reading(6, 299.15, 1),  # two versions: left out
    ], READINGS)

    def message(name, probability, air=27.0):
        return spark.range(1).select(*(
            {"message_id": F.lit(name), "ml_failure_probability": F.lit(probability), "air_temperature_c": F.lit(air).cast("double"),
             "process_temperature_c": F.lit(36.85), "rotational_speed_rpm": F.lit(1500), "torque_nm": F.lit(40.0), "tool_wear_min": F.lit(100)}
            .get(c, F.lit(None)).alias(c) for c in MESSAGE_COLUMNS))

    messages = message("high", 0.9).union(message("edge", 0.7)).union(message("blind", 0.9, None)).union(message("unscored", None))
    found = similar_failures(messages, readings).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [("high", 1, 1, 0.0, 1, 0, 0, 0, 0), ("high", 2, 2, 2.0, None, 0, 0, 0, 0)]
