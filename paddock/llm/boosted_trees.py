"""Small gradient-boosted trees for two classes, in numpy."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


def grow(x: np.ndarray, gradient: np.ndarray, weight: np.ndarray, depth: int) -> tuple | float:
    """A tree as nested (feature, cut, left, right); leaves are Newton steps of the logistic loss."""
    leaf = float(gradient.sum() / (weight.sum() + 1))
    if not depth or len(x) < 10:
        return leaf
    best, place = gradient.sum() ** 2 / (weight.sum() + 1) + 1e-6, None
    for feature in range(x.shape[1]):
        for cut in np.unique(np.quantile(x[:, feature], np.linspace(0.05, 0.95, 15))):
            left = x[:, feature] <= cut
            g, h = gradient[left].sum(), weight[left].sum()
            gain = g * g / (h + 1) + (gradient.sum() - g) ** 2 / (weight.sum() - h + 1)
            if gain > best and 0 < left.sum() < len(x):
                best, place = gain, (feature, cut)
    if place is None:
        return leaf
    left = x[:, place[0]] <= place[1]
    return (*place, grow(x[left], gradient[left], weight[left], depth - 1), grow(x[~left], gradient[~left], weight[~left], depth - 1))


def walk(tree: tuple | float, row: list[float]) -> float:
    while isinstance(tree, tuple):
        tree = tree[2] if row[tree[0]] <= tree[1] else tree[3]
    return tree


@dataclass
class BoostedTrees:
    """Trees whose sum is the log odds of the positive class."""

    trees: list = field(default_factory=list)
    rate: float = 0.3

    def fit(self, x: np.ndarray, y: np.ndarray, rounds: int = 30, depth: int = 3) -> BoostedTrees:
        total = np.zeros(len(x))
        for _ in range(rounds):
            p = 1 / (1 + np.exp(-total))
            self.trees.append(grow(x, y - p, p * (1 - p), depth))
            total += self.rate * np.array([walk(self.trees[-1], row) for row in x.tolist()])
        return self

    def log_odds(self, row: list[float]) -> float:
        return self.rate * sum(walk(tree, row) for tree in self.trees)
