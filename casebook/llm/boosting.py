"""Gradient-boosted trees for two classes, for data that fits one machine."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Trees of one depth, each a list of (feature, threshold) by node and a value by leaf.

    A row goes right where its feature is above the threshold.
    """

    def __init__(self, trees: int = 60, depth: int = 4, rate: float = 0.3, cuts: int = 24, penalty: float = 1.0):
        self.count, self.depth, self.rate, self.cuts, self.penalty = trees, depth, rate, cuts, penalty
        self.trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        edges = [np.unique(np.quantile(column, np.linspace(0, 1, self.cuts + 1)[:-1])) for column in x.T]
        width = max(map(len, edges)) + 1
        binned = np.stack([np.searchsorted(e, c, side="left") for e, c in zip(edges, x.T)], 1)
        flat = (binned + np.arange(x.shape[1]) * width).ravel()
        score = np.zeros(len(y))
        for _ in range(self.count):
            p = 1 / (1 + np.exp(-score))
            slope, bend = y - p, p * (1 - p)
            features, thresholds = np.zeros(2 ** self.depth - 1, int), np.full(2 ** self.depth - 1, np.inf)
            node = np.zeros(len(y), int)
            for at in range(2 ** self.depth - 1):
                own = node == at
                if not own.any():
                    continue
                places = flat.reshape(x.shape)[own].ravel()
                g, h = (np.bincount(places, np.repeat(v[own], x.shape[1]), width * x.shape[1]).reshape(-1, width).cumsum(1)
                        for v in (slope, bend))
                total_g, total_h = g[:, -1:], h[:, -1:]
                gain = g ** 2 / (h + self.penalty) + (total_g - g) ** 2 / (total_h - h + self.penalty) - total_g ** 2 / (total_h + self.penalty)
                feature, cut = np.unravel_index(gain.argmax(), gain.shape)
                if gain[feature, cut] > 1e-6 and cut < len(edges[feature]):
                    features[at], thresholds[at] = feature, edges[feature][cut]
                node[own] = 2 * at + 1 + (x[own, features[at]] > thresholds[at])
            leaf = node - (2 ** self.depth - 1)
            g, h = (np.bincount(leaf, v, 2 ** self.depth) for v in (slope, bend))
            values = self.rate * g / (h + self.penalty)
            self.trees.append((features, thresholds, values))
            score += values[leaf]
        return self

    def score(self, x: np.ndarray) -> np.ndarray:
        """Log odds of each row."""
        out, rows = np.zeros(len(x)), np.arange(len(x))
        for features, thresholds, values in self.trees:
            node = np.zeros(len(x), int)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, features[node]] > thresholds[node])
            out += values[node - (2 ** self.depth - 1)]
        return out
