"""Gradient-boosted decision trees for two classes, on numpy arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

DEPTH, TREES, RATE, SMOOTHING, BINS = 4, 50, 0.3, 1.0, 32


@dataclass(frozen=True)
class Trees:
    """Complete trees of one depth: feature and threshold of each inner node, value of each leaf."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for features, thresholds, leaves in zip(self.features, self.thresholds, self.leaves, strict=True):
            at = np.zeros(len(x), np.intp)
            for _ in range(DEPTH):
                at = 2 * at + 1 + (x[rows, features[at]] > thresholds[at])
            total += leaves[at - len(features)]
        return total


def fit(x: np.ndarray, y: np.ndarray) -> Trees:
    """Logistic loss, second-order splits over at most ``BINS`` thresholds of each feature."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, x.T, strict=True)])
    base = float(np.log((y.mean() + 1e-6) / (1 - y.mean() + 1e-6)))
    score, trees = np.full(len(y), base), []
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-score))
        gradient, hessian = y - p, p * (1 - p)
        inner = 2 ** DEPTH - 1
        features, thresholds = np.zeros(inner, np.intp), np.full(inner, np.inf)
        at = np.zeros(len(y), np.intp)
        for level in range(DEPTH):
            first, width = 2 ** level - 1, 2 ** level
            best = np.full(width, 1e-9)
            for f, e in enumerate(edges):
                slot = (at - first) * (BINS + 1) + binned[f]
                g, h = (np.bincount(slot, w, width * (BINS + 1)).reshape(width, -1).cumsum(axis=1) for w in (gradient, hessian))
                gain = (g ** 2 / (h + SMOOTHING) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + SMOOTHING)
                        - g[:, -1:] ** 2 / (h[:, -1:] + SMOOTHING))[:, :len(e)]
                if not len(e):
                    continue
                split = gain.argmax(axis=1)
                better = np.flatnonzero(gain[np.arange(width), split] > best)
                best[better] = gain[better, split[better]]
                features[first + better], thresholds[first + better] = f, e[split[better]]
            at = 2 * at + 1 + (x[np.arange(len(y)), features[at]] > thresholds[at])
        leaf = at - inner
        g, h = (np.bincount(leaf, w, inner + 1) for w in (gradient, hessian))
        values = RATE * g / (h + SMOOTHING)
        score += values[leaf]
        trees.append((features, thresholds, values))
    return Trees(base, *(np.stack(part) for part in zip(*trees, strict=True)))
