"""Gradient-boosted trees for a 0/1 label, grown level by level over binned rows.

The trees are those of MLlib's GBTClassifier, whose time for each row is several times longer.
The training set is kept in blocks of small arrays: the bin of every feature value (one byte
each), the label and the margin so far. Sending blocks to the Python workers takes much of the
time, so they hold nothing that can be derived, and come in slices small enough to be sent while others are
worked on. A level of a tree is one Spark job in
which every task adds up its rows by node, feature and bin; Spark merges these sums, whose
size depends on the number of bins and nodes only, and the best splits are read off them.
Of two siblings only the smaller one is added up; the other has the rest of their parent's sums.
All sums are of integers, so the trees don't depend on how the rows are dealt out.

The loss is 2 * log(1 + exp(-2 * y * margin)) with y = -1 or 1. The first tree is fitted to y
and counts fully, each later one to the loss's negative gradient and counts ``rate``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millguard.operators.ranking import ROW_BITS
from millguard.operators.trees import feature_matrix
from millguard.session import ship_package

#: Gradients are added up in whole multiples of 1 / GRADIENT_UNITS.
GRADIENT_UNITS = 2.0**24
#: Rows of a block, the part of one task, as long as there are few blocks.
BLOCK_ROWS = 500_000
#: The sums of so many blocks, at most 0.4 MB each by default, are merged without a shuffle.
FEW_BLOCKS = 64
#: A slice of a block is closed once it has so many rows. Its intermediate results fit a processor's cache.
SLICE_ROWS = 1 << 15
#: After so many trees the blocks are checkpointed, which keeps their lineage short.
CHECKPOINT_TREES = 50


@dataclass
class Tree:
    """Nodes in order of their level. The children of an inner node k are ``left[k]`` and ``left[k] + 1``, and
    rows up to bin ``cut[k]`` go left; a leaf is its own child."""

    weight: float
    feature: list[int] = field(default_factory=list)
    cut: list[int] = field(default_factory=list)
    left: list[int] = field(default_factory=list)
    gain: list[float] = field(default_factory=list)
    sums: list[tuple[int, float, float]] = field(default_factory=list)  # rows, their weight, weighted gradient

    def add_leaf(self, sums: tuple[int, float, float]) -> None:
        self.left.append(len(self.left))
        self.feature.append(0)
        self.cut.append(np.iinfo(np.int32).max)
        self.gain.append(-1.0)
        self.sums.append(sums)

    def value(self, node: int) -> float:
        _, weight, gradient = self.sums[node]
        return gradient / weight

    def reached(self, bins: np.ndarray, levels: int) -> np.ndarray:
        """The node of each row (a column of ``bins``) after ``levels`` steps from the root."""
        rows, node = np.arange(bins.shape[1]), np.zeros(bins.shape[1], np.int64)
        start, cut, left = np.array(self.feature) * bins.shape[1], np.array(self.cut), np.array(self.left)
        flat = bins.ravel()
        for _ in range(levels):
            node = left.take(node) + (flat.take(start.take(node) + rows) > cut.take(node))
        return node


def thresholds(values: np.ndarray, weights: np.ndarray, max_bins: int) -> np.ndarray:
    """Limits between at most ``max_bins`` bins of about equal weight, each halfway between two neighbouring values."""
    distinct, place = np.unique(values, return_inverse=True)
    between = (distinct[:-1] + distinct[1:]) / 2
    if len(between) < max_bins:
        return between
    upto, stride = np.cumsum(np.bincount(place, weights)), weights.sum() / max_bins
    chosen, target = [], stride
    for k in range(len(between)):
        if abs(upto[k] - target) < abs(upto[k + 1] - target):
            chosen.append(between[k])
            target += stride
    return np.array(chosen[: max_bins - 1])


def bin_limits(rows: DataFrame, n: int, features: list[str], label: str, positive_weight: float, max_bins: int) -> list[np.ndarray]:
    """The thresholds of each feature. Of more than ``max_bins`` squared rows (at least 10,000), about so many are
    drawn for this, evenly from each partition; the trees themselves are fitted to all rows."""
    share = max(max_bins * max_bins, 10_000) / n
    if share < 1:
        place = F.monotonically_increasing_id().bitwiseAND((1 << ROW_BITS) - 1)
        rows = rows.withColumn("_place", place).where(F.floor((F.col("_place") + 1) * share) > F.floor(F.col("_place") * share))
    drawn = rows.select(*features, label).toPandas().to_numpy(np.float64)
    weights = np.where(drawn[:, -1] == 1, positive_weight, 1.0)
    return [thresholds(drawn[:, k], weights, max_bins) for k in range(len(features))]


def binned_blocks(rows: DataFrame, features: list[str], label: str, limits: list[np.ndarray]) -> RDD:
    """The rows in slices of about SLICE_ROWS: bins (features x rows), whether the label is 1, and margins."""
    kind = np.min_scalar_type(max(len(x) for x in limits))

    def encode(batches):
        parts, held = [], 0
        for batch in batches:
            x, y = feature_matrix(batch, features), feature_matrix(batch, [label])[:, 0]
            if not (np.isfinite(x).all() and np.isin(y, (0, 1)).all()):
                raise ValueError("training rows need finite features and a label of 0 or 1")
            parts.append(np.stack([*(np.searchsorted(limit, x[:, k]) for k, limit in enumerate(limits)), y]).astype(kind))
            held += len(y)
            if held >= SLICE_ROWS:
                yield pa.RecordBatch.from_pydict({"part": [np.hstack(parts).tobytes()]})
                parts, held = [], 0
        if held:
            yield pa.RecordBatch.from_pydict({"part": [np.hstack(parts).tobytes()]})

    def decode(row):
        part = np.frombuffer(bytes(row.part), kind).reshape(len(features) + 1, -1)
        return part[:-1], part[-1] == 1, np.zeros(part.shape[1], np.float32)

    return rows.select(*features, label).mapInArrow(encode, "part binary").rdd.map(decode)


def level_sums(block, tree: Tree, level: int, nodes: list[int], features: int, width: int, positive_weight: float, share: float) -> np.ndarray:
    """Rows, failures and gradient units of a block by feature, node of ``nodes`` and bin: shape (3, features, nodes, width).
    ``share`` is the part of the gradient that counts."""
    slots = np.full(len(tree.left), -1)
    slots[nodes] = np.arange(len(nodes)) * width
    size = len(nodes) * width
    sums = np.zeros((3, features, size), np.int64)
    for bins, failed, margin in block:
        start = slots.take(tree.reached(bins, level))
        rows = np.flatnonzero(start >= 0)
        if len(rows) < len(start):
            start, failed, margin, bins = start.take(rows), failed.take(rows), margin.take(rows), bins.take(rows, axis=1)
        with np.errstate(over="ignore"):
            slope = 4 * share * GRADIENT_UNITS / (1 + np.exp(np.where(failed, 2 * margin, -2 * margin))).astype(np.float64)
        units, hit = np.rint(np.where(failed, positive_weight, -1.0) * slope), np.flatnonzero(failed)
        for k, column in enumerate(bins):
            key = start + column
            sums[0, k] += np.bincount(key, minlength=size)
            sums[1, k] += np.bincount(key.take(hit), minlength=size)
            sums[2, k] += np.bincount(key, units, size).astype(np.int64)
    return sums.reshape(3, features, len(nodes), width)


def best_split(sums: np.ndarray, positive_weight: float):
    """The cut of one node that lowers the squared error most: (gain, feature, bin, sums on the left, on the right),
    or None if no cut lowers it. ``sums`` has the shape (3, features, width)."""
    def weighed(part):
        return part[0] + (positive_weight - 1) * part[1], part[2] / GRADIENT_UNITS

    left = np.cumsum(sums, axis=2)
    whole = left[:, :, -1:]
    right = whole - left
    (lw, lg), (rw, rg), (w, g) = weighed(left), weighed(right), weighed(whole)
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = np.where((left[0] > 0) & (right[0] > 0), (lg * lg / lw + rg * rg / rw - g * g / w) / w, -1.0)
    feature, cut = np.unravel_index(np.argmax(gain), gain.shape)
    if gain[feature, cut] <= 1e-12 * (g[0, 0] / w[0, 0]) ** 2:  # rounding alone
        return None
    sides = [(int(part[0, feature, cut]), float(a[feature, cut]), float(b[feature, cut])) for part, a, b in ((left, lw, lg), (right, rw, rg))]
    return float(gain[feature, cut]), int(feature), int(cut), *sides


def grow(blocks: RDD, weight: float, depth: int, features: int, width: int, positive_weight: float, share: float) -> Tree:
    """One tree of up to ``depth`` levels of splits, fitted to the gradients of all blocks."""
    tree, smaller, parents = Tree(weight), [0], {}
    turns = 1 if blocks.getNumPartitions() <= FEW_BLOCKS else 2
    tree.add_leaf((0, 1.0, 0.0))
    for level in range(depth):
        added = blocks.mapPartitions(lambda part, n=level, s=smaller: [level_sums(part, tree, n, s, features, width, positive_weight, share)]).treeReduce(np.add, turns)
        sums = {node: added[:, :, slot] for slot, node in enumerate(smaller)}
        if level == 0:
            rows, failures, units = (int(x) for x in sums[0][:, 0].sum(axis=1))
            tree.sums[0] = rows, rows + (positive_weight - 1) * failures, units / GRADIENT_UNITS
        for (node, sibling), whole in parents.items():
            sums[sibling] = whole - sums[node]
        smaller, parents = [], {}
        for node in sorted(sums):
            split = best_split(sums[node], positive_weight)
            if split is not None:
                tree.gain[node], tree.feature[node], tree.cut[node], *sides = split
                left = tree.left[node] = len(tree.left)
                for side in sides:
                    tree.add_leaf(side)
                pair = (left, left + 1) if sides[0][0] <= sides[1][0] else (left + 1, left)
                smaller.append(pair[0])
                parents[pair] = sums[node]
        if not smaller:
            break
    return tree


def advance(part, tree: Tree, depth: int):
    """A slice with ``tree`` added to its margins."""
    values = np.array([tree.weight * tree.value(k) for k in range(len(tree.left))], np.float32)
    bins, failed, margin = part
    return bins, failed, margin + values.take(tree.reached(bins, depth))


def boost(rows: DataFrame, n: int, features: list[str], label: str, trees: int, depth: int, rate: float,
          positive_weight: float, max_bins: int) -> tuple[list[Tree], list[np.ndarray]]:
    """Fit ``trees`` trees to the ``n`` rows. Returns them and the thresholds between each feature's bins."""
    ship_package(rows.sparkSession)
    limits = bin_limits(rows, n, features, label, positive_weight, max_bins)
    width = max(len(x) for x in limits) + 1
    blocks = binned_blocks(rows, features, label, limits).persist(StorageLevel.MEMORY_AND_DISK_DESER)
    grown, before = [], None
    for k in range(trees):
        # At margin 0 the gradient is 2 * y; the first tree is fitted to y.
        tree = grow(blocks, rate if k else 1.0, depth, len(limits), width, positive_weight, 1.0 if k else 0.5)
        grown.append(tree)
        if before is not None:
            before.unpersist()
        before, blocks = blocks, blocks.map(lambda part, t=tree: advance(part, t, depth)).persist(StorageLevel.MEMORY_AND_DISK_DESER)
        if len(grown) % CHECKPOINT_TREES == 0 and len(grown) < trees and rows.sparkSession.sparkContext.getCheckpointDir():
            blocks.checkpoint()
    before.unpersist()
    blocks.unpersist()
    return grown, limits
