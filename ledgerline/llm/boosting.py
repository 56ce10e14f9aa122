"""A small gradient-boosted tree classifier for candidate spans."""

from __future__ import annotations

import numpy as np


def _grow(x: np.ndarray, residual: np.ndarray, weight: np.ndarray, depth: int):
    """A regression tree of nested (feature, edge, low side, high side) tuples with Newton leaf values."""
    value = float(residual.sum() / (weight.sum() + 1.0))
    if depth == 0 or len(x) < 20:
        return value
    best, chosen = residual.sum() ** 2 / (weight.sum() + 1.0) + 1e-6, None
    for feature in range(x.shape[1]):
        for edge in np.unique(x[:, feature])[:-1]:
            low = x[:, feature] <= edge
            gain = residual[low].sum() ** 2 / (weight[low].sum() + 1.0)
            gain += residual[~low].sum() ** 2 / (weight[~low].sum() + 1.0)
            if gain > best:
                best, chosen = gain, (feature, edge)
    if chosen is None:
        return value
    low = x[:, chosen[0]] <= chosen[1]
    sides = [_grow(x[side], residual[side], weight[side], depth - 1) for side in (low, ~low)]
    return *chosen, *sides


def _walk(tree, row) -> float:
    while isinstance(tree, tuple):
        feature, edge, low, high = tree
        tree = low if row[feature] <= edge else high
    return tree


class BoostedTrees:
    """Logistic boosting with shallow trees over a few small-valued features."""

    def __init__(self, n_trees: int = 30, depth: int = 3, rate: float = 0.3):
        self.n_trees, self.depth, self.rate = n_trees, depth, rate
        self.trees: list = []

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        margin = np.zeros(len(x))
        for _ in range(self.n_trees):
            chance = 1 / (1 + np.exp(-margin))
            tree = _grow(x, y - chance, chance * (1 - chance), self.depth)
            self.trees.append(tree)
            margin += self.rate * np.array([_walk(tree, row) for row in x])
        return self

    def score(self, row) -> float:
        """The chance that a candidate with these features is a true one."""
        return float(1 / (1 + np.exp(-self.rate * sum(_walk(tree, row) for tree in self.trees))))
