"""The nearest rows of another table, exactly, without comparing all pairs.

The points are dealt out over the leaves of a k-d tree whose cuts come from a sample;
each leaf becomes one row. A query first looks into the leaf it falls into, which
bounds the distance of its last neighbour, and then into all leaves whose box lies within that bound.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millguard.functions.numeric import round_to
from millguard.session import ship_package, work_dir

#: Points that a leaf should hold, and how many of them are sampled to place the cuts.
LEAF, SAMPLED = 256, 16
#: At most 65,536 leaves: their cuts and boxes (10 MB) reach every task. Beyond 16 million points leaves grow.
MOST_LEVELS = 16
DIGITS = 6


@dataclass
class Tree:
    """A complete binary tree in an array: node i has the children 2i + 1 (up to the cut) and 2i + 2."""

    scales: np.ndarray
    axes: np.ndarray
    cuts: np.ndarray
    low: np.ndarray | None = None
    high: np.ndarray | None = None

    @classmethod
    def grown(cls, sample: np.ndarray, scales: np.ndarray, levels: int, least: int) -> Tree:
        """Cut the (unscaled) ``sample`` near its medians, with at least ``least`` of it in every leaf
        that is in use. A node that can't be cut so sends everything to its first child."""
        parts, axes, cuts = [sample / scales], [], []
        for node in range((1 << levels) - 1):
            part = parts[node]
            axis, cut = 0, math.inf
            for candidate in np.argsort(-np.ptp(part, axis=0), kind="stable") if len(part) else ():
                values = np.sort(part[:, candidate])
                sizes = np.flatnonzero(values[1:] > values[:-1]) + 1
                sizes = sizes[(sizes >= least) & (sizes <= len(values) - least)]
                if len(sizes):
                    axis, cut = int(candidate), values[sizes[np.abs(sizes - len(values) // 2).argmin()] - 1]
                    break
            left = part[:, axis] <= cut
            parts += [part[left], part[~left]]
            axes.append(axis)
            cuts.append(cut)
        return cls(scales, np.array(axes, np.int64), np.array(cuts, float))

    def leaf(self, rows: np.ndarray) -> np.ndarray:
        """The number of the leaf that each row falls into."""
        rows, node = rows / self.scales, np.zeros(len(rows), np.int64)
        while len(node) and node[0] < len(self.cuts):
            node = 2 * node + 1 + ~(rows[np.arange(len(rows)), self.axes[node]] <= self.cuts[node])
        return node - len(self.cuts)

    def bound(self, leaves: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
        """Take the boxes of the ``leaves`` in use, and join them up to the root."""
        self.low, self.high = (np.full((2 * len(self.cuts) + 1, len(self.scales)), x) for x in (math.inf, -math.inf))
        self.low[leaves + len(self.cuts)], self.high[leaves + len(self.cuts)] = low / self.scales, high / self.scales
        for node in range(len(self.cuts) - 1, -1, -1):
            self.low[node] = self.low[2 * node + 1 : 2 * node + 3].min(0)
            self.high[node] = self.high[2 * node + 1 : 2 * node + 3].max(0)

    def within(self, rows: np.ndarray, reach: np.ndarray) -> list[np.ndarray]:
        """For each row, the leaves whose box is no farther than its ``reach``."""
        rows, found = rows / self.scales, []
        for start in range(0, len(rows), 64):  # however many leaves a row reaches, 64 fit into memory
            some, far = rows[start : start + 64], reach[start : start + 64]
            row, node = np.arange(len(some)), np.zeros(len(some), np.int64)
            while True:
                gap = np.maximum(np.maximum(self.low[node] - some[row], some[row] - self.high[node]), 0)
                near = ~(np.sqrt((gap * gap).sum(1)) > far[row]) & (self.low[node, 0] <= self.high[node, 0])
                row, node = row[near], node[near]
                if not len(node) or node[0] >= len(self.cuts):
                    break
                row, node = np.concatenate([row, row]), np.concatenate([2 * node + 1, 2 * node + 2])
            order = np.argsort(row, kind="stable")
            found += np.split(node[order] - len(self.cuts), np.searchsorted(row[order], np.arange(1, len(some))))
        return found


def nearest(queries: DataFrame, points: DataFrame, columns: list[str], key: str, count: int = 5, leaf: int = LEAF) -> DataFrame:
    """``queries`` with ``rank`` (1 to ``count``), ``key`` and ``distance`` of their nearest ``points``.

    Both tables have the ``columns``, doubles without null or NaN; ``key`` is unique in ``points``. The
    distance is Euclidean, each column divided by its population standard deviation over the
    points (a column without any is left out), and rounded to six decimals. Ties go to the
    smaller key. Queries have fewer ranks only if there are fewer points, and no row without any.

    Equal queries are answered once, and of equal points only the first ``count`` can be among
    the nearest, so copies cost nothing however many there are."""
    spark, path = points.sparkSession, work_dir(points.sparkSession, "nearest")
    ship_package(spark)
    points.select(key, *columns).write.parquet(f"{path}/points")
    points = spark.read.parquet(f"{path}/points")
    spread = points.agg(*(F.stddev_pop(c) for c in columns)).first()
    scales = np.array([s if s and math.isfinite(s) else math.inf for s in spread])
    first = F.row_number().over(Window.partitionBy(*columns).orderBy(key))
    points.withColumn("_copy", first).where(F.col("_copy") <= count).drop("_copy").write.parquet(f"{path}/distinct")
    points = spark.read.parquet(f"{path}/distinct")

    n = points.count()
    levels = min(MOST_LEVELS, max(0, math.ceil(math.log2(max(n, 1) / leaf))))
    share = min(1.0, (SAMPLED << levels) / max(n, 1))
    sample = (points if share == 1 else points.sample(share, 0)).select(columns).toPandas().to_numpy(float)
    tree = Tree.grown(sample, scales, levels, count)

    @F.pandas_udf("int")
    def home(*values: pd.Series) -> pd.Series:
        return pd.Series(tree.leaf(np.column_stack(values)))

    @F.pandas_udf("array<int>")
    def around(reach: pd.Series, *values: pd.Series) -> pd.Series:
        return pd.Series(tree.within(np.column_stack(values), reach.to_numpy(float)))

    point = F.struct(key, *columns)
    boxes = [f(c).alias(f"{name}_{k}") for name, f in (("low", F.min), ("high", F.max)) for k, c in enumerate(columns)]
    points.groupBy(home(*columns).alias("_leaf")).agg(F.collect_list(point).alias("_points"), *boxes).write.parquet(f"{path}/leaves")
    leaves = spark.read.parquet(f"{path}/leaves")
    edges = leaves.drop("_points").toPandas().to_numpy(float).reshape(-1, 1 + 2 * len(columns))  # one row for each leaf
    tree.bound(edges[:, 0].astype(np.int64), *np.split(edges[:, 1:], 2, axis=1))
    leaves = leaves.select("_leaf", "_points")

    def distance(p: Column) -> Column:
        gaps = [(F.col(c) - p[c]) / F.lit(float(s)) for c, s in zip(columns, scales, strict=True)]
        return round_to(F.sqrt(sum((g * g for g in gaps[1:]), gaps[0] * gaps[0])), DIGITS)

    best = F.slice(F.sort_array(F.transform("_points", lambda p: F.struct(distance(p).alias("distance"), p[key].alias(key)))), 1, count)
    asked = queries.select(columns).distinct()
    met = asked.withColumn("_leaf", home(*columns)).join(leaves, "_leaf").select(*columns, best.alias("_best"))
    # Distances are compared after rounding, so a box may be farther by one last decimal.
    reach = F.when(F.size("_best") == count, F.element_at("_best", -1)["distance"] + 2 * 10.0**-DIGITS).otherwise(F.lit(math.inf))
    visits = met.select(*columns, F.explode(around(reach, *columns)).alias("_leaf"))
    found = visits.join(leaves, "_leaf").select(*columns, best.alias("_best"))
    found = found.groupBy(*columns).agg(F.slice(F.sort_array(F.flatten(F.collect_list("_best"))), 1, count).alias("_best"))
    return queries.join(found, columns).select(*queries.columns, F.posexplode("_best").alias("_place", "_near")).select(
        *queries.columns, (F.col("_place") + 1).alias("rank"), "_near.*"
    )
