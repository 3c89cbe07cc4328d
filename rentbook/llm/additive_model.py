"""A generalised additive model with pairwise interactions for 0/1 targets.

Every feature is cut into bins. Boosting visits the features in turn and adds to each
one's lookup table a small tree fitted to what is still unexplained; then the same
happens for the pairs of features that explain most of the rest. A score is the sum
of one table entry per feature and pair, so scoring is a few vectorised look-ups.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np


@dataclass
class AdditiveModel:
    edges: list[np.ndarray]
    start: float
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_tables: list[np.ndarray]

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, c, side="right") for e, c in zip(self.edges, x.T)])

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of 1 for every row of ``x``."""
        b = self.bins(x)
        total = self.start + sum(t[i] for t, i in zip(self.tables, b))
        for (i, j), t in zip(self.pairs, self.pair_tables):
            total = total + t[b[i], b[j]]
        return 1 / (1 + np.exp(-total))


def _leaf(gradient, weight, smooth=1.0):
    return gradient / (weight + smooth)


def _gain(gradient, weight, smooth=1.0):
    return gradient ** 2 / (weight + smooth)


def _shallow_tree(gradient: np.ndarray, weight: np.ndarray, leaves: int = 3) -> np.ndarray:
    """Values per bin of a tree that cuts the bins at the best places, one after another."""
    parts = [(0, len(gradient))]
    for _ in range(leaves - 1):
        best = (1e-9, None, None)
        for k, (a, b) in enumerate(parts):
            if b - a > 1:
                g, w = np.cumsum(gradient[a:b]), np.cumsum(weight[a:b])
                gains = _gain(g[:-1], w[:-1]) + _gain(g[-1] - g[:-1], w[-1] - w[:-1]) - _gain(g[-1], w[-1])
                at = int(np.argmax(gains))
                best = max(best, (float(gains[at]), k, a + at + 1), key=lambda x: x[0])
        if best[1] is None:
            break
        a, b = parts.pop(best[1])
        parts += [(a, best[2]), (best[2], b)]
    out = np.zeros(len(gradient))
    for a, b in parts:
        out[a:b] = _leaf(gradient[a:b].sum(), weight[a:b].sum())
    return out


def _quadrants(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best cut of a pair's grid into four: its gain and the value of each cell."""
    g, w = gradient.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)

    def four(c):
        a, top, left, whole = c[:-1, :-1], c[:-1, -1:], c[-1:, :-1], c[-1, -1]
        return np.stack([a, top - a, left - a, whole - top - left + a])

    parts, weights = four(g), four(w)
    gains = _gain(parts, weights).sum(0)
    if not gains.size:
        return 0.0, np.zeros_like(gradient)
    i, j = np.unravel_index(np.argmax(gains), gains.shape)
    v = _leaf(parts[:, i, j], weights[:, i, j])
    out = np.empty_like(gradient)
    out[:i + 1, :j + 1], out[:i + 1, j + 1:], out[i + 1:, :j + 1], out[i + 1:, j + 1:] = v
    return float(gains[i, j]), out


def fit_additive_model(x: np.ndarray, y: np.ndarray, max_bins: int = 32, rounds: int = 150, rate: float = 0.1,
                       max_pairs: int = 6) -> AdditiveModel:
    """Fits rows ``x`` to 0/1 targets ``y``. Without rows every score is one half, with
    one kind of target all scores are near it."""
    n, width = x.shape
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, max_bins + 1)[1:-1])) if n else np.zeros(0) for c in x.T]
    start = float(np.log((y.sum() + 0.5) / (n - y.sum() + 0.5)))
    model = AdditiveModel(edges, start, [np.zeros(len(e) + 1) for e in edges], [], [])
    if not 0 < y.sum() < n:
        return model
    bins = model.bins(x)
    total = np.full(n, start)

    def rest():
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for table, b in zip(model.tables, bins):
            g, w = (np.bincount(b, v, len(table)) for v in rest())
            step = rate * _shallow_tree(g, w)
            table += step
            total += step[b]

    def grid(i, j):
        shape = len(model.tables[i]), len(model.tables[j])
        cell = bins[i] * shape[1] + bins[j]
        return cell, [np.bincount(cell, v, shape[0] * shape[1]).reshape(shape) for v in rest()]

    ranked = sorted(combinations(range(width), 2), key=lambda p: -_quadrants(*grid(*p)[1])[0])
    model.pairs = ranked[:max_pairs]
    model.pair_tables = [np.zeros((len(model.tables[i]), len(model.tables[j]))) for i, j in model.pairs]
    for _ in range(rounds // 3):
        for (i, j), table in zip(model.pairs, model.pair_tables):
            cell, sums = grid(i, j)
            step = rate * _quadrants(*sums)[1]
            table += step
            total += step.ravel()[cell]
    return model
