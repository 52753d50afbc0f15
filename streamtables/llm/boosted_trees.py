"""Gradient-boosted decision trees for two classes, small enough to train on one machine."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass
class BoostedTrees:
    """Complete binary trees of one depth: feature, threshold and leaf value by node number."""

    depth: int
    features: np.ndarray  # trees x inner nodes
    thresholds: np.ndarray
    leaves: np.ndarray  # trees x leaves

    @classmethod
    def train(cls, x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 4, rate: float = 0.3, least: float = 1.0) -> BoostedTrees:
        """Fit the logarithm of the odds that y is 1, level by level with Newton steps on binned features."""
        n, width = x.shape
        edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, BINS)[1:-1])) for f in range(width)]
        binned = np.stack([np.searchsorted(edges[f], x[:, f], "left") for f in range(width)], axis=1) + np.arange(width) * BINS
        score = np.zeros(n)
        features = np.zeros((trees, (1 << depth) - 1), np.int64)
        thresholds = np.full(features.shape, np.inf)
        leaves = np.zeros((trees, 1 << depth))
        for t in range(trees):
            p = 1 / (1 + np.exp(-score))
            slope, curve = y - p, p * (1 - p)
            node = np.zeros(n, np.int64)
            for level in range(depth):
                cell = (node[:, None] * width * BINS + binned).ravel()
                sums = [np.bincount(cell, np.repeat(v, width), (1 << level) * width * BINS).reshape(-1, width, BINS).cumsum(axis=2) for v in (slope, curve)]
                (g, h), (all_g, all_h) = sums, (s[:, :, -1:] for s in sums)
                gain = g**2 / (h + least) + (all_g - g) ** 2 / (all_h - h + least)
                gain[:, :, -1] = -1
                best = gain.reshape(1 << level, -1).argmax(axis=1)
                first = (1 << level) - 1
                for k, (f, b) in enumerate(zip(*np.divmod(best, BINS), strict=True)):
                    if b < len(edges[f]):
                        features[t, first + k], thresholds[t, first + k] = f, edges[f][b]
                node = 2 * node + (x[np.arange(n), features[t, first + node]] > thresholds[t, first + node])
            g, h = (np.bincount(node, v, 1 << depth) for v in (slope, curve))
            leaves[t] = rate * g / (h + least)
            score += leaves[t][node]
        return cls(depth, features, thresholds, leaves)

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        """Logarithm of the odds of class 1 for each row."""
        rows, out = np.arange(len(x)), np.zeros(len(x))
        for features, thresholds, leaves in zip(self.features, self.thresholds, self.leaves, strict=True):
            node = np.zeros(len(x), np.int64)
            for level in range(self.depth):
                at = (1 << level) - 1 + node
                node = 2 * node + (x[rows, features[at]] > thresholds[at])
            out += leaves[node]
        return out
