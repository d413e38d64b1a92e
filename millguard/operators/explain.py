"""Per-feature explanations: path-dependent tree Shapley values (TreeSHAP).

For one tree and a set S of known features, v(S) is the expected tree output
when the other features are unknown: at a split on a known feature follow the
row's branch, otherwise average both children weighted by cover. A feature's
contribution is its Shapley value over v, summed over trees, in log-odds; the
base value (v of the empty set) plus all contributions equals the log-odds.

Because Shapley values are linear, each leaf can be handled on its own. A
leaf's term in v(S) is value * prod_j (o_j if j in S else z_j) over the m
distinct features j on its path, where z_j is the product of cover ratios of
the path's splits on j and o_j is 1 if the row passes all of them. So a
leaf's contribution to each feature depends only on the bit pattern o, of
which there are at most 2**m <= 256. Those tables are computed once from the
model (Lundberg, Erion and Lee, 2018: "Consistent Individualized Feature
Attribution for Tree Ensembles"), broadcast, and indexed for a whole Arrow
batch at a time on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millguard.operators.trees import MAX_BROADCAST_BYTES, TreeEnsemble, feature_matrix, missing_sensor
from millguard.schemas import FEATURE_LABELS, FEATURES
from millguard.session import ship_package

CONTRIB_COLUMNS = [f"contrib_{name}" for name in FEATURES]
_ROW_CHUNK = 1024


def _leaf_table(o_bits: np.ndarray, z: np.ndarray, value: float, nfeat: np.ndarray) -> np.ndarray:
    """Contributions of one leaf for every pattern: shape (2**m, 8)."""
    m = len(z)
    patterns = o_bits.shape[0]
    coef = np.array([factorial(s) * factorial(m - 1 - s) / factorial(m) for s in range(m)])
    table = np.zeros((patterns, len(FEATURES)))
    for i in range(m):
        poly = np.ones((patterns, 1))
        for j in range(m):
            if j == i:
                continue
            grown = np.zeros((patterns, poly.shape[1] + 1))
            grown[:, :-1] += poly * z[j]
            grown[:, 1:] += poly * o_bits[:, j : j + 1]
            poly = grown
        weight = poly @ coef[: poly.shape[1]]
        table[:, nfeat[i]] += value * (o_bits[:, i] - z[i]) * weight
    return table


@dataclass
class ShapTables:
    base_value: float
    constant: float              # log-odds from trees that are a single leaf
    node_feature: np.ndarray     # inner nodes (flattened over trees)
    node_threshold: np.ndarray
    slot_nodes: np.ndarray       # (slots, depth): inner nodes of each (leaf, path feature) slot,
    slot_left: np.ndarray        #   padded with a node that always passes; whether the path goes left
    leaf_slots: np.ndarray       # (leaves, <= 8): slots of each leaf, padded with a slot that never passes
    leaf_offset: np.ndarray      # first table row of each leaf
    leaf_full: np.ndarray        # pattern where every path split passes
    leaf_value: np.ndarray       # 2 * tree_weight * leaf_value
    table: np.ndarray            # (patterns, 8)
    feature_leaves: list         # per feature, the leaves whose path splits on it

    @classmethod
    def build(cls, ensemble: TreeEnsemble) -> "ShapTables":
        node_feature, node_threshold = [], []
        slots, leaf_slot_lists, leaf_offset, leaf_full, leaf_value, tables, leaf_feats = [], [], [], [], [], [], []
        base = constant = 0.0
        offset = 0
        for tid in ensemble.tree_ids:
            tree, weight = ensemble.nodes[tid], ensemble.weights[tid]
            inner = {}
            for nid, n in tree.items():
                if n.left is not None:
                    inner[nid] = len(node_feature)
                    node_feature.append(n.feature)
                    node_threshold.append(n.threshold)
            stack = [(0, [])]
            while stack:
                nid, path = stack.pop()
                n = tree[nid]
                if n.left is not None:
                    for child, went_left in ((n.left, True), (n.right, False)):
                        ratio = tree[child].cover / n.cover if n.cover > 0 else 0.0
                        stack.append((child, path + [(inner[nid], went_left, n.feature, ratio)]))
                    continue
                value = 2.0 * weight * n.value
                feats = sorted({f for _, _, f, _ in path})
                z = np.array([np.prod([r for _, _, f, r in path if f == j]) for j in feats])
                base += value * float(np.prod(z)) if feats else value
                if not feats:
                    constant += value
                    continue
                mine = []
                for j in feats:
                    mine.append(len(slots))
                    slots.append([(node_index, went_left) for node_index, went_left, f, _ in path if f == j])
                leaf_slot_lists.append(mine)
                leaf_feats.append(feats)
                m = len(feats)
                if (offset + (1 << m)) * len(FEATURES) * 8 > MAX_BROADCAST_BYTES:
                    raise ValueError("Shapley tables for this model exceed the broadcast limit")
                bits = ((np.arange(1 << m)[:, None] >> np.arange(m)[None, :]) & 1).astype(float)
                tables.append(_leaf_table(bits, z, value, np.array(feats)))
                leaf_offset.append(offset)
                leaf_full.append((1 << m) - 1)
                leaf_value.append(value)
                offset += 1 << m
        inner = len(node_feature)
        depth = max((len(sl) for sl in slots), default=1)
        slot_nodes = np.full((len(slots), depth), inner, np.int64)
        slot_left = np.ones((len(slots), depth), bool)
        for q, splits in enumerate(slots):
            for d, (node_index, went_left) in enumerate(splits):
                slot_nodes[q, d], slot_left[q, d] = node_index, went_left
        widest = max((len(mine) for mine in leaf_slot_lists), default=1)
        leaf_slots = np.full((len(leaf_slot_lists), widest), len(slots), np.int64)
        for leaf, mine in enumerate(leaf_slot_lists):
            leaf_slots[leaf, : len(mine)] = mine
        feature_leaves = [
            np.array([i for i, feats in enumerate(leaf_feats) if k in feats], np.int64) for k in range(len(FEATURES))
        ]
        return cls(
            base, constant,
            np.array(node_feature, np.int64), np.array(node_threshold, float),
            slot_nodes, slot_left, leaf_slots,
            np.array(leaf_offset, np.int64), np.array(leaf_full, np.int64), np.array(leaf_value, float),
            np.vstack(tables) if tables else np.zeros((0, len(FEATURES))),
            feature_leaves,
        )

    def explain(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(contributions of shape (rows, 8), log-odds of shape (rows,)).

        Works on the transposed batch (model elements x rows) with fixed-shape
        index matrices, so every step is a handful of whole-array gathers."""
        n = x.shape[0]
        contrib = np.zeros((n, len(FEATURES)))
        log_odds = np.full(n, self.constant)
        if n == 0 or len(self.leaf_value) == 0:
            return contrib, log_odds
        for lo in range(0, n, _ROW_CHUNK):
            xt = np.ascontiguousarray(x[lo : lo + _ROW_CHUNK].T)
            width = xt.shape[1]
            le = np.ones((len(self.node_feature) + 1, width), bool)
            le[:-1] = xt[self.node_feature] <= self.node_threshold[:, None]
            passes = np.zeros((len(self.slot_nodes) + 1, width), bool)
            passes[:-1] = le[self.slot_nodes[:, 0]] == self.slot_left[:, 0:1]
            for d in range(1, self.slot_nodes.shape[1]):
                passes[:-1] &= le[self.slot_nodes[:, d]] == self.slot_left[:, d : d + 1]
            pattern = np.zeros((len(self.leaf_slots), width), np.uint8)
            for j in range(self.leaf_slots.shape[1]):
                pattern |= passes[self.leaf_slots[:, j]].view(np.uint8) << np.uint8(j)
            index = self.leaf_offset[:, None] + pattern
            for k, leaves in enumerate(self.feature_leaves):
                if len(leaves):
                    contrib[lo : lo + _ROW_CHUNK, k] = self.table_t[k][index[leaves]].sum(axis=0)
            log_odds[lo : lo + _ROW_CHUNK] += self.leaf_value @ (pattern == self.leaf_full[:, None])
        return contrib, log_odds

    @property
    def table_t(self) -> np.ndarray:
        """The pattern table feature-major, so each feature's gather is contiguous."""
        cached = self.__dict__.get("_table_t")
        if cached is None:
            cached = np.ascontiguousarray(self.table.T)
            self.__dict__["_table_t"] = cached
        return cached


def explain(df: DataFrame, ensemble: TreeEnsemble, keep: list[str], features: list[str] = FEATURES) -> DataFrame:
    """``keep`` columns plus base_value, the eight contrib_* columns and log_odds
    for each row of ``df``; ``features`` names its eight feature columns in
    model order. All are NULL for rows with a missing sensor feature."""
    ship_package(df.sparkSession)
    tables = df.sparkSession.sparkContext.broadcast(ShapTables.build(ensemble))
    numeric = ["base_value", *CONTRIB_COLUMNS, "log_odds"]
    out_schema = T.StructType(
        [df.schema[c] for c in keep] + [T.StructField(c, T.DoubleType()) for c in numeric]
    )
    names = list(keep) + numeric

    def kernel(batches):
        shap = tables.value
        for batch in batches:
            x = feature_matrix(batch, features)
            contrib, log_odds = shap.explain(x)
            mask = missing_sensor(x)
            cols = [batch.column(c) for c in keep]
            cols.append(pa.array(np.full(batch.num_rows, shap.base_value), mask=mask, type=pa.float64()))
            for k in range(len(FEATURES)):
                cols.append(pa.array(contrib[:, k], mask=mask, type=pa.float64()))
            cols.append(pa.array(log_odds, mask=mask, type=pa.float64()))
            yield pa.RecordBatch.from_arrays(cols, names=names)

    rows = df.select(*dict.fromkeys([*keep, *features]))
    return rows.mapInArrow(kernel, out_schema)


def impact(contribution: Column) -> Column:
    """'Risk' when a contribution pushes the score up, else 'Stable' (0 included)."""
    return F.when(contribution > 0, F.lit("Risk")).otherwise(F.lit("Stable"))


def per_feature_rows(explained: DataFrame, keep: list[str], with_values: bool = False) -> DataFrame:
    """Unpivot to one row per feature: feature_index, label, [feature_value,]
    contribution, impact. A narrow generator: no shuffle."""
    entries = []
    for k, (name, label) in enumerate(zip(FEATURES, FEATURE_LABELS)):
        fields = [F.lit(k).alias("feature_index"), F.lit(label).alias("label")]
        if with_values:
            fields.append(F.col(name).cast("double").alias("feature_value"))
        fields.append(F.col(f"contrib_{name}").alias("contribution"))
        entries.append(F.struct(*fields))
    return (
        explained.select(*keep, F.inline(F.array(*entries)))
        .withColumn("impact", impact(F.col("contribution")))
    )
