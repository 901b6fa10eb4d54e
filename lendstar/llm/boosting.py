"""Gradient-boosted trees in numpy for two classes, with monotonic features.

Trees are complete and of fixed depth, so a forest is three flat node arrays
and scoring walks all rows down one level at a time.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 32


@dataclass
class BoostedTrees:
    features: np.ndarray  # (trees, 2 ** depth - 1): the feature each node splits on, the root first
    cuts: np.ndarray  # alike: rows above the cut go right
    leaves: np.ndarray  # (trees, 2 ** depth)
    base: float

    def raw(self, rows: np.ndarray) -> np.ndarray:
        """Log odds of class 1."""
        total, each = np.full(len(rows), self.base), np.arange(len(rows))
        for features, cuts, leaves in zip(self.features, self.cuts, self.leaves):
            node = np.zeros(len(rows), np.int64)
            while len(node) and node[0] < len(features):
                node = 2 * node + 1 + (rows[each, features[node]] > cuts[node])
            total += leaves[node - len(features)] if len(node) else 0
        return total

    def probability(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.raw(rows)))


def fit_trees(
    rows: np.ndarray, labels: np.ndarray, monotonic: Mapping[int, int] | None = None,
    trees: int = 60, depth: int = 3, rate: float = 0.2, shrink: float = 1.0, least: float = 1.0,
) -> BoostedTrees:
    """Fit by Newton steps on the logistic loss over binned features.

    monotonic: 1 for features along which class 1 may only get likelier, -1 for
    less likely.  A split against that is not taken, and both sides of one that
    is taken keep to their half of the range in all later splits.
    """
    n_rows, n_features = rows.shape
    edges = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T if n_rows else np.zeros((n_features, BINS - 1))
    binned = np.stack([np.searchsorted(e, x) for e, x in zip(edges, rows.T)], axis=1)  # bin b: x <= edge b
    sign = np.array([(monotonic or {}).get(i, 0) for i in range(n_features)])
    share = np.clip(labels.mean() if n_rows else 0.5, 1e-3, 1 - 1e-3)
    n_nodes = 2**depth - 1
    model = BoostedTrees(
        np.zeros((trees, n_nodes), np.int64), np.full((trees, n_nodes), np.inf), np.zeros((trees, n_nodes + 1)), float(np.log(share / (1 - share)))
    )
    raw, places = np.full(n_rows, model.base), np.arange(n_features)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-raw))
        slope, bend = chance - labels, chance * (1 - chance)
        node = np.zeros(n_rows, np.int64)
        low, high = np.array([-np.inf]), np.array([np.inf])
        for level in range(depth):
            width = 2**level
            cells = ((node[:, None] * n_features + places) * BINS + binned).ravel()
            left_slope, left_bend = (
                np.cumsum(np.bincount(cells, np.repeat(x, n_features), width * n_features * BINS).reshape(width, n_features, BINS), axis=2)
                for x in (slope, bend)
            )
            right_slope, right_bend = (x[:, :, -1:] - x for x in (left_slope, left_bend))

            def best(g: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
                value = np.clip(-g / (h + shrink), low[:, None, None], high[:, None, None])
                return value, g * value + (h + shrink) * value**2 / 2

            (left, left_loss), (right, right_loss) = best(left_slope, left_bend), best(right_slope, right_bend)
            _, loss = best(left_slope[:, :, -1:], left_bend[:, :, -1:])
            gain = loss - left_loss - right_loss
            wrong = (left_bend < least) | (right_bend < least) | (sign[:, None] * (right - left) < 0)
            gain = np.where(wrong, 0, gain).reshape(width, -1)
            choice = gain.argmax(axis=1)
            feature, edge = np.divmod(choice, BINS)
            splits = gain[np.arange(width), choice] > 1e-6
            at = slice(width - 1, 2 * width - 1)
            model.features[tree, at] = np.where(splits, feature, 0)
            model.cuts[tree, at] = np.where(splits, edges[feature, np.minimum(edge, BINS - 2)], np.inf)
            middle = (left.reshape(width, -1)[np.arange(width), choice] + right.reshape(width, -1)[np.arange(width), choice]) / 2
            bound = np.where(splits, sign[feature], 0)
            low, high = (
                np.stack([np.where(bound < 0, middle, low), np.where(bound > 0, middle, low)], axis=1).ravel(),
                np.stack([np.where(bound > 0, middle, high), np.where(bound < 0, middle, high)], axis=1).ravel(),
            )
            node = 2 * node + (splits[node] & (binned[np.arange(n_rows), feature[node]] > edge[node]))
        total_slope, total_bend = (np.bincount(node, x, n_nodes + 1) for x in (slope, bend))
        model.leaves[tree] = rate * np.clip(-total_slope / (total_bend + shrink), low, high)
        raw += model.leaves[tree][node]
    return model


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """text and label of at most ``most`` labelled documents, chosen by a hash of the id.

    The chosen ids, and so the broadcast side of the join, have that bound.
    """
    chosen = (
        labels.where(F.col(label).isNotNull())
        .select("doc_id", F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most)
    )
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")


def features_and_labels(sample: DataFrame, columns: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Collect a bounded sample's features and labels, in a fixed order."""
    found = sample.select("label", *columns).toPandas().sort_values(["label", *columns], ignore_index=True)
    return found[columns].to_numpy(np.float64), found["label"].to_numpy(np.float64)
