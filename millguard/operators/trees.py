"""Boosted-tree ensembles given as a node table, and distributed scoring.

The node table (``tree_nodes`` layout) is model metadata of bounded size: at
most ``trees * (2**(depth+1) - 1)`` rows. It is read once per job, checked
against ``max_nodes``, turned into dense NumPy arrays and broadcast. Scoring
is a narrow ``mapInArrow`` over Arrow batches: every tree is walked for the
whole batch at once (one vectorized step per tree level), so the per-row cost
is a few hundred array operations amortized over thousands of rows, with no
shuffle and no join.

A compiled Catalyst expression (one CASE tree per tree) was measured as the
alternative: a 150-tree model is too large for Spark's code generator to keep
in one method, and it ran about 4x slower than this kernel.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from millguard.schemas import FEATURES, SENSOR_FEATURES, TREE_NODE_COLUMNS
from millguard.session import ship_package

MAX_NODES = 200_000
# Upper bound on what a kernel broadcasts to every executor.
MAX_BROADCAST_BYTES = 512 * 1024 * 1024
# Rows that are walked through the trees together.
WALK_ROWS = 1 << 13


@dataclass(frozen=True)
class Node:
    feature: int | None
    threshold: float | None
    left: int | None
    right: int | None
    value: float | None
    cover: float


@dataclass
class TreeEnsemble:
    """Trees keyed by id: weight and nodes by node id. Log-odds of failure is
    2 * sum(weight * reached leaf value); a row goes left when value <= threshold."""

    weights: dict[int, float]
    nodes: dict[int, dict[int, Node]]

    @classmethod
    def from_rows(cls, rows) -> "TreeEnsemble":
        weights: dict[int, float] = {}
        nodes: dict[int, dict[int, Node]] = {}
        for r in rows:
            tid = int(r["tree_id"])
            weights[tid] = float(r["tree_weight"])
            nodes.setdefault(tid, {})[int(r["node_id"])] = Node(
                None if r["feature_index"] is None else int(r["feature_index"]),
                None if r["threshold"] is None else float(r["threshold"]),
                None if r["left_child"] is None else int(r["left_child"]),
                None if r["right_child"] is None else int(r["right_child"]),
                None if r["leaf_value"] is None else float(r["leaf_value"]),
                float(r["cover"]),
            )
        ensemble = cls(weights, nodes)
        ensemble.validate()
        return ensemble

    @classmethod
    def from_table(cls, nodes: DataFrame, max_nodes: int = MAX_NODES) -> "TreeEnsemble":
        """Load a node table. Copies of a (tree_id, node_id) row are dropped; a
        table larger than ``max_nodes`` is refused rather than pulled to the driver."""
        distinct = nodes.select(*TREE_NODE_COLUMNS).dropDuplicates(["tree_id", "node_id"])
        rows = distinct.limit(max_nodes + 1).collect()
        if len(rows) > max_nodes:
            raise ValueError(f"model has more than {max_nodes} nodes; raise max_nodes if intended")
        return cls.from_rows([r.asDict() for r in rows])

    def validate(self) -> None:
        """Refuse a damaged model instead of scoring with it: every node is either
        a leaf (no children, a finite value) or a split (feature, threshold and
        two children present in the same tree)."""
        for tid, tree in self.nodes.items():
            if 0 not in tree:
                raise ValueError(f"tree {tid} has no root node 0")
            for nid, n in tree.items():
                if n.left is None and n.right is None:
                    if n.value is None or not math.isfinite(n.value):
                        raise ValueError(f"leaf {tid}/{nid} has no finite leaf_value")
                elif n.left is None or n.right is None:
                    raise ValueError(f"node {tid}/{nid} splits but lacks a child")
                elif n.left not in tree or n.right not in tree:
                    raise ValueError(f"node {tid}/{nid} points to a child missing from tree {tid}")
                elif n.feature is None or n.threshold is None or not math.isfinite(n.threshold):
                    raise ValueError(f"node {tid}/{nid} has children but no split")
                elif not 0 <= n.feature < len(FEATURES):
                    raise ValueError(f"node {tid}/{nid} splits on unknown feature {n.feature}")

    @property
    def tree_ids(self) -> list[int]:
        return sorted(self.nodes)

    def depth(self) -> int:
        def d(tree, nid):
            n = tree[nid]
            return 0 if n.left is None else 1 + max(d(tree, n.left), d(tree, n.right))

        return max((d(t, 0) for t in self.nodes.values()), default=0)

    def leaf_count(self) -> int:
        return sum(1 for t in self.nodes.values() for n in t.values() if n.left is None)

    def log_odds_local(self, x: list[float]) -> float:
        """Plain walk of one feature vector, one tree at a time (used by tests and checks)."""
        total = 0.0
        for tid in self.tree_ids:
            tree, nid = self.nodes[tid], 0
            while tree[nid].left is not None:
                n = tree[nid]
                nid = n.left if x[n.feature] <= n.threshold else n.right
            total += 2.0 * self.weights[tid] * tree[nid].value
        return total

    def arrays(self) -> "WalkArrays":
        return WalkArrays.build(self)


@dataclass
class WalkArrays:
    """Dense, flat per-tree node arrays for vectorized walking. Node ids are
    renumbered per tree; leaves point to themselves so that walking a fixed
    number of levels is safe for trees of any shape."""

    width: int
    depth: int
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray  # 2 * tree_weight * leaf_value at leaves, else 0

    @classmethod
    def build(cls, ensemble: TreeEnsemble) -> "WalkArrays":
        tids = ensemble.tree_ids
        width = max(len(t) for t in ensemble.nodes.values()) if tids else 1
        size = len(tids) * width
        if size * 40 > MAX_BROADCAST_BYTES:
            raise ValueError(f"scoring arrays for {len(tids)} trees of up to {width} nodes exceed the broadcast limit")
        feature = np.zeros(size, np.int64)
        threshold = np.zeros(size)
        left = np.zeros(size, np.int64)
        right = np.zeros(size, np.int64)
        value = np.zeros(size)
        for i, tid in enumerate(tids):
            tree = ensemble.nodes[tid]
            order = [0] + sorted(n for n in tree if n != 0)
            index = {nid: i * width + k for k, nid in enumerate(order)}
            for nid, n in tree.items():
                at = index[nid]
                if n.left is None:
                    left[at] = right[at] = at
                    value[at] = 2.0 * ensemble.weights[tid] * n.value
                else:
                    feature[at], threshold[at] = n.feature, n.threshold
                    left[at], right[at] = index[n.left], index[n.right]
        return cls(width, ensemble.depth(), feature, threshold, left, right, value)

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        """Sum of weighted reached leaves, accumulated in tree order. One tree is walked at a
        time, so that what a step needs stays in the processor's cache."""
        total = np.zeros(x.shape[0])
        for k in range(0, len(x), WALK_ROWS):
            part = x[k : k + WALK_ROWS]
            flat, rows = part.T.ravel(), np.arange(len(part))
            start = self.feature * len(part)
            for root in range(0, len(self.feature), self.width):
                node = np.full(len(part), root)
                for _ in range(self.depth):
                    right = ~(flat.take(start.take(node) + rows) <= self.threshold.take(node))  # NaN goes right
                    node = np.where(right, self.right.take(node), self.left.take(node))
                total[k : k + WALK_ROWS] += self.value.take(node)
        return total


def feature_matrix(batch: pa.RecordBatch, names: list[str] = FEATURES) -> np.ndarray:
    """Rows x features as float64; NULL becomes NaN."""
    cols = []
    for name in names:
        col = batch.column(name).cast(pa.float64())
        cols.append(col.to_numpy(zero_copy_only=False))
    return np.column_stack(cols) if cols else np.zeros((batch.num_rows, 0))


def missing_sensor(x: np.ndarray) -> np.ndarray:
    """True for rows where any of the six sensor features is NULL."""
    return np.isnan(x[:, : len(SENSOR_FEATURES)]).any(axis=1)


def score(df: DataFrame, ensemble: TreeEnsemble, keep: list[str], features: list[str] = FEATURES,
          distinct_key: str | None = None) -> DataFrame:
    """``keep`` columns plus ``log_odds`` and ``probability`` (unrounded) for each
    row of ``df``; ``features`` names its eight feature columns in model order.
    Both outputs are NULL when a sensor feature is missing.

    With ``distinct_key`` (a column in ``keep`` whose equal values mark exact
    copies), each Arrow batch keeps only the first row per key, so a storm of
    copies collapses where it is read, before any shuffle by that key."""
    ship_package(df.sparkSession)
    arrays = df.sparkSession.sparkContext.broadcast(ensemble.arrays())
    out_schema = T.StructType(
        [df.schema[c] for c in keep]
        + [T.StructField("log_odds", T.DoubleType()), T.StructField("probability", T.DoubleType())]
    )
    names = list(keep) + ["log_odds", "probability"]

    def kernel(batches):
        walk = arrays.value
        for batch in batches:
            if distinct_key is not None and batch.num_rows > 1:
                batch = first_per_key(batch, distinct_key)
            x = feature_matrix(batch, features)
            lo = walk.log_odds(x)
            with np.errstate(over="ignore"):
                prob = 1.0 / (1.0 + np.exp(-lo))
            mask = missing_sensor(x)
            cols = [batch.column(c) for c in keep]
            cols.append(pa.array(lo, mask=mask, type=pa.float64()))
            cols.append(pa.array(prob, mask=mask, type=pa.float64()))
            yield pa.RecordBatch.from_arrays(cols, names=names)

    rows = df.select(*dict.fromkeys([*keep, *features]))
    return rows.mapInArrow(kernel, out_schema)


def first_per_key(batch: pa.RecordBatch, key: str) -> pa.RecordBatch:
    """The batch with only the first row of each distinct ``key`` value."""
    values = batch.column(key).to_numpy(zero_copy_only=False)
    _, first = np.unique(values.astype(str), return_index=True)
    if len(first) == batch.num_rows:
        return batch
    return batch.take(pa.array(np.sort(first)))


def sigmoid(x: float) -> float:
    return 1.0 / (1.0 + math.exp(-x))
