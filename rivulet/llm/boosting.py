"""Gradient-boosted trees for a bounded sample of rows with few numeric features."""

from __future__ import annotations

import numpy as np

TREES = 40
DEPTH = 3
RATE = 0.2
CUTS = 16
LEAST = 20


def _grow(x: np.ndarray, gradient: np.ndarray, weight: np.ndarray, depth: int) -> tuple | float:
    """A tree as nested (feature, cut, lower part, upper part), leaves as values."""
    score = lambda g, h: g * g / (h + 1)
    total, best = score(gradient.sum(), weight.sum()), (1e-6, 0, 0.0)
    for k in range(x.shape[1] if depth and len(x) >= 2 * LEAST else 0):
        for cut in np.unique(np.quantile(x[:, k], np.linspace(0, 1, CUTS + 1)[:-1])):
            low = x[:, k] <= cut
            if LEAST <= low.sum() <= len(x) - LEAST:
                gain = score(gradient[low].sum(), weight[low].sum()) + score(gradient[~low].sum(), weight[~low].sum()) - total
                best = max(best, (gain, k, float(cut)))
    gain, k, cut = best
    if gain <= 1e-6:
        return float(gradient.sum() / (weight.sum() + 1) * RATE)
    low = x[:, k] <= cut
    return k, cut, _grow(x[low], gradient[low], weight[low], depth - 1), _grow(x[~low], gradient[~low], weight[~low], depth - 1)


def _value(tree: tuple | float, x: np.ndarray) -> np.ndarray:
    if isinstance(tree, float):
        return np.full(len(x), tree)
    k, cut, low, high = tree
    return np.where(x[:, k] <= cut, _value(low, x), _value(high, x))


def fit(x: np.ndarray, y: np.ndarray) -> list[tuple | float]:
    """Trees whose sum is the log-odds of ``y`` = 1."""
    trees, odds = [], np.zeros(len(x))
    for _ in range(TREES if len(x) else 0):
        p = 1 / (1 + np.exp(-odds))
        trees.append(_grow(x, y - p, p * (1 - p), DEPTH))
        odds += _value(trees[-1], x)
    return trees


def predict(trees: list[tuple | float], x: np.ndarray) -> np.ndarray:
    """Probability that ``y`` = 1."""
    return 1 / (1 + np.exp(-sum((_value(t, x) for t in trees), np.zeros(len(x)))))
