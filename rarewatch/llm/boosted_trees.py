"""Gradient-boosted trees with monotonic constraints, as flat NumPy node arrays."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostedTrees:
    """``feature[t, i]`` below ``threshold[t, i]`` or equal to it leads from node i
    to node 2i + 1, else to 2i + 2; the last level holds the values."""

    prior: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """The chance of class 1 for each row of features."""
        score = np.full(len(rows), self.prior)
        index = np.arange(len(rows))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(rows), dtype=np.int64)
            for _ in range(int(np.log2(len(value)))):
                node = 2 * node + 1 + (rows[index, feature[node]] > threshold[node])
            score += value[node - len(feature)]
        return 1 / (1 + np.exp(-score))


def fit_boosted_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    monotone: Sequence[int],
    trees: int = 50,
    depth: int = 3,
    rate: float = 0.2,
    bins: int = 48,
    penalty: float = 1.0,
) -> BoostedTrees:
    """Fit the logistic loss.  ``monotone[j]`` is 1 or -1 where a larger feature j
    may only raise or only lower the probability, else 0.

    A split that would break a constraint is not taken, and the values below a
    constrained split stay on their side of its middle.  Without both classes
    every row gets the smoothed share of class 1.
    """
    inner, leaves = 2**depth - 1, 2**depth
    share = (labels.sum() + 1.0) / (len(labels) + 2.0)
    prior = float(np.log(share / (1 - share)))
    if len(np.unique(labels)) < 2:
        trees = 0
    feature = np.zeros((trees, inner), dtype=np.int64)
    threshold = np.full((trees, inner), np.inf)
    value = np.zeros((trees, leaves))
    if not trees:
        return BoostedTrees(prior, feature, threshold, value)
    n, width = rows.shape
    edges = [np.unique(np.quantile(rows[:, j], np.linspace(0, 1, bins + 1)[1:-1])) for j in range(width)]
    binned = np.stack([np.searchsorted(e, rows[:, j]) + j * bins for j, e in enumerate(edges)], axis=1)
    sign = np.asarray(monotone)[:, None]
    score = np.full(n, prior)
    for t in range(trees):
        chance = 1 / (1 + np.exp(-score))
        pull, weight = labels - chance, chance * (1 - chance)
        node = np.zeros(n, dtype=np.int64)
        bounds = {0: (-np.inf, np.inf)}
        for i in range(inner):
            low, high = bounds[i]
            bounds[2 * i + 1] = bounds[2 * i + 2] = (low, high)
            inside = np.flatnonzero(node == i)
            cells = binned[inside].ravel()
            g = np.bincount(cells, np.repeat(pull[inside], width), width * bins).reshape(width, bins).cumsum(axis=1)
            h = np.bincount(cells, np.repeat(weight[inside], width), width * bins).reshape(width, bins).cumsum(axis=1)
            g_all, h_all = g[:, -1:], h[:, -1:]
            left = np.clip(g / (h + penalty), low, high)
            right = np.clip((g_all - g) / (h_all - h + penalty), low, high)
            gain = _gain(g, h, left, penalty) + _gain(g_all - g, h_all - h, right, penalty)
            gain -= _gain(g_all, h_all, np.clip(g_all / (h_all + penalty), low, high), penalty)
            gain[(sign * (right - left) < 0) | (h < 1e-3) | (h_all - h < 1e-3)] = -np.inf
            j, cut = np.unravel_index(np.argmax(gain), gain.shape)
            if gain[j, cut] > 1e-9 and cut < len(edges[j]):
                feature[t, i], threshold[t, i] = j, edges[j][cut]
                middle = (left[j, cut] + right[j, cut]) / 2
                if monotone[j] > 0:
                    bounds[2 * i + 1], bounds[2 * i + 2] = (low, middle), (middle, high)
                elif monotone[j] < 0:
                    bounds[2 * i + 1], bounds[2 * i + 2] = (middle, high), (low, middle)
            node[inside] = 2 * i + 1 + (rows[inside, feature[t, i]] > threshold[t, i])
        leaf = node - inner
        best = np.bincount(leaf, pull, leaves) / (np.bincount(leaf, weight, leaves) + penalty)
        for i in range(leaves):
            value[t, i] = rate * np.clip(best[i], *bounds[inner + i])
        score += value[t, leaf]
    return BoostedTrees(prior, feature, threshold, value)


def _gain(g: np.ndarray, h: np.ndarray, value: np.ndarray, penalty: float) -> np.ndarray:
    """How much ``value`` lowers the loss of rows with gradient g and curvature h."""
    return 2 * g * value - (h + penalty) * value**2
