"""Gradient-boosted trees on numeric features, which score NumPy arrays within tasks.

Equal rows of a DataFrame are fitted as one with a weight. If few differ, that happens in memory, and
otherwise where they lie, by Spark's own trees.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NODE = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


class BoostedTrees:
    """Binary classification by trees of fixed depth, each fitted to the slope and curvature of the logistic
    loss that the trees before it leave. Splits are sought among at most ``bins`` quantiles of a
    feature. Without examples of both classes every score is zero."""

    def __init__(self, trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 32, ridge: float = 1.0) -> None:
        self.trees, self.depth, self.rate, self.bins, self.ridge = trees, depth, rate, bins, ridge
        self.start = -np.inf
        #: Per tree the feature and the bound of each inner node, in the order of a heap, and the leaves' values.
        self.fitted: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def fit(self, features: np.ndarray, labels: np.ndarray, weights: np.ndarray | None = None) -> BoostedTrees:
        if len(set(labels.tolist())) < 2:
            return self
        weights = np.ones(len(labels)) if weights is None else weights
        n, width = features.shape
        bounds = np.quantile(features, np.linspace(0, 1, self.bins + 1)[1:-1], axis=0)
        binned = np.stack([np.searchsorted(np.unique(b), f, "left") for b, f in zip(bounds.T, features.T)], axis=1)
        edges = [np.append(np.unique(b), np.inf) for b in bounds.T]
        columns = np.arange(width) * self.bins
        share = np.average(labels, weights=weights)
        self.start = float(np.log(share / (1 - share)))
        raw = np.full(n, self.start)
        for _ in range(self.trees):
            p = 1 / (1 + np.exp(-raw))
            slope, curve = weights * (labels - p), weights * p * (1 - p)
            node, chosen, limits = np.zeros(n, np.int64), [], []
            for level in range(self.depth):
                nodes = 1 << level
                at = ((node * width * self.bins)[:, None] + columns + binned).ravel()
                g, h = (np.bincount(at, np.repeat(v, width), nodes * width * self.bins).reshape(nodes, width, self.bins).cumsum(axis=2) for v in (slope, curve))
                gain = g ** 2 / (h + self.ridge) + (g[..., -1:] - g) ** 2 / (h[..., -1:] - h + self.ridge)
                best = gain.reshape(nodes, -1).argmax(axis=1)
                feature, cut = best // self.bins, best % self.bins
                chosen.append(feature)
                limits.append(np.array([edges[f][min(c, len(edges[f]) - 1)] for f, c in zip(feature, cut)]))
                node = 2 * node + (features[np.arange(n), feature[node]] > limits[-1][node])
            g, h = (np.bincount(node, v, 1 << self.depth) for v in (slope, curve))
            leaves = self.rate * g / (h + self.ridge)
            self.fitted.append((np.concatenate(chosen), np.concatenate(limits), leaves))
            raw += leaves[node]
        return self

    def fit_rows(self, rows: DataFrame, in_memory: int = 50_000) -> BoostedTrees:
        """Fit to all rows of a DataFrame with a ``label`` of 0 or 1 and an array of ``features``. Up to
        ``in_memory`` different rows are fitted on the driver, more by Spark."""
        different = rows.groupBy("label", "features").agg(F.count("*").alias("weight"))
        few = different.limit(in_memory + 1).collect()
        if len(few) <= in_memory:
            few.sort()
            return self.fit(np.array([r.features for r in few]), np.array([r.label for r in few]), np.array([r.weight for r in few], float))
        if different.select("label").distinct().count() < 2:
            return self
        model = GBTClassifier(maxIter=self.trees, maxDepth=self.depth, stepSize=self.rate, maxBins=self.bins, weightCol="weight", seed=0).fit(
            different.select(F.col("label").cast("double").alias("label"), array_to_vector("features").alias("features"), F.col("weight").cast("double").alias("weight")))
        self.start = 0.0
        # Spark's margins are half the logarithm of the odds.
        self.fitted = [self._filled(tree.toDebugString, 2 * weight) for tree, weight in zip(model.trees, model.treeWeights)]
        return self

    def _filled(self, description: str, weight: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A tree from its description, in which each node stands before its left and then its right branch.
        A leaf above the lowest level takes the place of all leaves below it."""
        inner = (1 << self.depth) - 1
        chosen, limits, leaves = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(inner + 1)
        open_nodes = [(0, 0)]
        for feature, limit, value in NODE.findall(description):
            node, level = open_nodes.pop()
            if value:
                below = 1 << (self.depth - level)
                first = (node + 1) * below - 1 - inner
                leaves[first:first + below] = weight * float(value)
            else:
                chosen[node], limits[node] = int(feature), float(limit)
                open_nodes += [(2 * node + 2, level + 1), (2 * node + 1, level + 1)]
        return chosen, limits, leaves

    def score(self, features: np.ndarray) -> np.ndarray:
        """The likelihood of the class 1 for each row."""
        raw, rows = np.full(len(features), self.start), np.arange(len(features))
        for chosen, limits, leaves in self.fitted:
            node = np.zeros(len(features), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (features[rows, chosen[node]] > limits[node])
            raw += leaves[node - len(chosen)]
        return 1 / (1 + np.exp(-raw))
