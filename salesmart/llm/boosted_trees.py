"""Gradient boosting for yes-or-no decisions on a few small whole-number features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Complete binary trees: ``feature`` and ``bound`` of each inner node in level order, ``value`` of each leaf."""

    start: float
    feature: np.ndarray
    bound: np.ndarray
    value: np.ndarray

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, bound, value in zip(self.feature, self.bound, self.value):
            at = np.zeros(len(x), int)
            while len(x) and at[0] < inner:
                at = 2 * at + 1 + (x[rows, feature[at]] > bound[at])
            total += value[at - inner]
        return total

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.log_odds(x)))


def fit_boosted_trees(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 3, rate: float = 0.3, penalty: float = 1.0) -> BoostedTrees:
    """Trees that each fit what is left of the logistic loss, by its first and second derivatives."""
    prior = np.clip(y.mean(), 0.01, 0.99)
    start = float(np.log(prior / (1 - prior)))
    total, inner = np.full(len(y), start), 2**depth - 1
    out = BoostedTrees(start, np.zeros((trees, inner), int), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)))
    bounds = [np.unique(column)[:-1] for column in x.T]
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, curve, at = y - p, p * (1 - p), np.zeros(len(y), int)
        for node in range(inner):
            here = at == node
            g, h, few = slope[here], curve[here], x[here]
            best = 1e-6 + g.sum() ** 2 / (h.sum() + penalty)
            for f, tried in enumerate(bounds):
                if len(tried) and here.any():
                    above = few[:, f, None] > tried
                    g1, h1 = g @ above, h @ above
                    gain = g1**2 / (h1 + penalty) + (g.sum() - g1) ** 2 / (h.sum() - h1 + penalty)
                    if gain.max() > best:
                        best, out.feature[t, node], out.bound[t, node] = gain.max(), f, tried[gain.argmax()]
            at[here] = 2 * node + 1 + (few[:, out.feature[t, node]] > out.bound[t, node])
        for leaf in range(inner + 1):
            here = at == inner + leaf
            out.value[t, leaf] = rate * slope[here].sum() / (curve[here].sum() + penalty)
        total += out.value[t, at - inner]
    return out
