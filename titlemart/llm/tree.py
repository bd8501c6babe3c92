"""A small decision tree for tables of labelled examples that fit in a page."""

from __future__ import annotations

import numpy as np


def fit_tree(x: np.ndarray, y: np.ndarray, depth: int = 6) -> tuple:
    """A binary tree over numeric features by Gini impurity: (feature,
    threshold, tree at or below, tree above) or (share of positives,)."""
    best = None
    if depth and 0 < y.mean() < 1:
        for f in range(x.shape[1]):
            values = np.unique(x[:, f])
            for t in (values[1:] + values[:-1]) / 2:
                low = x[:, f] <= t
                cost = sum(s.sum() * y[s].mean() * (1 - y[s].mean()) for s in (low, ~low))
                if best is None or cost < best[0] - 1e-12:
                    best = cost, f, float(t), low
    if best is None:
        return (float(y.mean()),)
    _, f, t, low = best
    return f, t, fit_tree(x[low], y[low], depth - 1), fit_tree(x[~low], y[~low], depth - 1)


def classify(tree: tuple, row: tuple) -> bool:
    """Whether the tree finds a row more likely positive."""
    while len(tree) > 1:
        tree = tree[2] if row[tree[0]] <= tree[1] else tree[3]
    return tree[0] >= 0.5
