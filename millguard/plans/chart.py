"""The failure-probability line of a whole log, drawn with few points."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millguard.functions.numeric import nan_to_null
from millguard.session import ship_package, work_dir
from millguard.sources.log import read_log

POINTS = 1000
#: Probabilities are compared as decimals with this many places, so that a flat line is exactly flat.
PLACES = 18
CORNER = "bucket int, t long, level decimal(38,18), p double"


def corners(points: Iterable[tuple]) -> list[tuple]:
    """The corners of the convex hull of ``points`` (t, level, ...), by t, then level.

    Whatever line is laid through the plane, the point farthest from it is a corner."""
    ordered = sorted(set(points))
    if len(ordered) < 3:
        return ordered
    found = set()
    for side in (ordered, ordered[::-1]):
        chain = []
        for p in side:
            while len(chain) > 1 and _cross(chain[-2], chain[-1], p) <= 0:
                chain.pop()
            chain.append(p)
        found.update(chain)
    return sorted(found)


def _cross(a: tuple, b: tuple, c: tuple) -> int:
    """Twice the signed area of a triangle."""
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def _points(rows: pd.DataFrame) -> Iterator[tuple]:
    return zip(rows["t"].tolist(), [int(v.scaleb(PLACES)) for v in rows["level"]], rows["level"], rows["p"].tolist(), strict=True)


def _frame(bucket: int, points: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame({"bucket": bucket, "t": [p[0] for p in points], "level": [p[2] for p in points], "p": [p[3] for p in points]})


def _corners_of_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The corners of each bucket among the rows of one task; only corners are kept in memory."""
    kept: dict[int, list[tuple]] = {}
    for batch in batches:
        for bucket, rows in batch.groupby("bucket"):
            kept[bucket] = corners([*kept.get(bucket, []), *_points(rows)])
    for bucket, points in kept.items():
        yield _frame(bucket, points)


def _corners_of_bucket(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    return _frame(key[0], corners(_points(rows)))


def choose(buckets: list[tuple[int, list[tuple], tuple[int, int, int]]]) -> list[tuple[int, tuple]]:
    """The point to draw for each bucket (number, corners, (rows, sum of t, sum of level)), in order.

    The line begins at the earliest point and ends at the latest. In between, a bucket gives the point
    that makes the largest triangle with the point drawn before and the mean of the next bucket; ties go
    to the earlier, then the lower point."""
    drawn: list[tuple[int, tuple]] = []
    for i, (bucket, points, _) in enumerate(buckets):
        if i == 0:
            best = min(points)
        elif i == len(buckets) - 1:
            best = min(points, key=lambda p: (-p[0], p[1]))
        else:
            last, (rows, t, level) = drawn[-1][1], buckets[i + 1][2]

            def area(p):  # times the rows of the next bucket, which keeps it whole
                return abs((p[0] - last[0]) * (level - rows * last[1]) - (p[1] - last[1]) * (t - rows * last[0]))

            best = min(points, key=lambda p: (-area(p), p[0], p[1]))
        drawn.append((bucket, best))
    return drawn


def chart(log: DataFrame, points: int = POINTS) -> DataFrame:
    """At most ``points`` logged (timestamp_utc, ml_failure_probability) pairs that keep the shape and the
    peaks of the whole line: one for each of as many equal stretches of time, by largest triangles.

    Repeated pairs count once; rows without a time or a probability are left out. Pairs are first
    reduced to the earliest and latest time of each probability in a stretch, then to convex hulls, by task
    and by stretch. Only their corners, a few for each stretch, reach the driver, which picks one after another."""
    spark = log.sparkSession
    ship_package(spark)
    pairs = log.select(F.unix_micros("timestamp_utc").alias("t"), nan_to_null(F.col("ml_failure_probability")).alias("p")).dropna()
    first, last = pairs.agg(F.min("t"), F.max("t")).first()
    schema = "bucket int, timestamp_utc timestamp, ml_failure_probability double"
    if first is None:
        return spark.createDataFrame([], schema)
    since = (F.col("t") - F.lit(first)).cast("decimal(20,0)")
    bucket = F.lit(0) if first == last else F.least(F.call_function("div", since * points, F.lit(last - first).cast("decimal(20,0)")), F.lit(points - 1))
    level = F.col("p").cast("decimal(38,18)")
    path = work_dir(spark, "chart_levels")
    (
        pairs.distinct().groupBy(bucket.cast("int").alias("bucket"), "p")
        .agg(F.min("t").alias("earliest"), F.max("t").alias("latest"), F.count("*").alias("rows"), F.sum(F.col("t").cast("decimal(20,0)")).alias("times"))
        .withColumn("level", level).write.parquet(path)
    )
    levels = spark.read.parquet(path)
    sums = levels.groupBy("bucket").agg(F.sum("rows"), F.sum("times"), F.sum(F.col("level") * F.col("rows").cast("decimal(19,0)")))
    totals = {r[0]: (r[1], int(r[2]), r[3]) for r in sums.collect()}  # one row for each stretch
    ends = levels.select("bucket", F.explode(F.array("earliest", "latest")).alias("t"), "level", "p")
    hulls = ends.mapInPandas(_corners_of_task, CORNER).groupBy("bucket").applyInPandas(_corners_of_bucket, CORNER)
    found: dict[int, list[tuple]] = {}
    for r in hulls.collect():
        found.setdefault(r.bucket, []).append((r.t, int(r.level.scaleb(PLACES)), r.p))
    drawn = choose([(b, found[b], (totals[b][0], totals[b][1], int(totals[b][2].scaleb(PLACES)))) for b in sorted(found)])
    rows = spark.createDataFrame([(b, p[0], p[2]) for b, p in drawn], "bucket int, t long, p double")
    return rows.select("bucket", F.timestamp_micros("t").alias("timestamp_utc"), F.col("p").alias("ml_failure_probability"))


def probability_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chart of the prediction log."""
    return chart(read_log(spark, data_dir))
