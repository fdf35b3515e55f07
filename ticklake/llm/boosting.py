"""Gradient-boosted trees for two classes, and isotonic calibration, in numpy.

Meant for a few dozen dense features and a bounded training sample.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

BINS = 32


@dataclass
class BoostedTrees:
    """Trees of fixed depth, kept as one feature and threshold per inner node in heap order."""

    depth: int = 3
    rate: float = 0.2
    start: float = 0.0
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)

    def fit(self, x: np.ndarray, y: np.ndarray, rounds: int = 40) -> BoostedTrees:
        edges = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
        binned = np.stack([np.searchsorted(edges[:, f], x[:, f], side="left") for f in range(x.shape[1])], axis=1)
        share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
        self.start = float(np.log(share / (1 - share)))
        score = np.full(len(y), self.start)
        for _ in range(rounds):
            chance = 1 / (1 + np.exp(-score))
            tree = self._grow(binned, edges, chance - y, chance * (1 - chance))
            self.trees.append(tree)
            score += self._leaves(tree, x)
        return self

    def _grow(self, binned: np.ndarray, edges: np.ndarray, slope: np.ndarray, curve: np.ndarray):
        inner = 2**self.depth - 1
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(len(binned), np.int64)
        for at in range(inner):
            rows = np.flatnonzero(node == at)
            best = 0.0
            for f in range(binned.shape[1]) if len(rows) else ():
                g = np.cumsum(np.bincount(binned[rows, f], slope[rows], BINS))
                h = np.cumsum(np.bincount(binned[rows, f], curve[rows], BINS))
                gain = g**2 / (h + 1) + (g[-1] - g) ** 2 / (h[-1] - h + 1) - g[-1] ** 2 / (h[-1] + 1)
                cut = int(gain[:-1].argmax())
                if gain[cut] > best + 1e-9:
                    best, feature[at], threshold[at] = gain[cut], f, edges[cut, f]
                    right = binned[rows, f] > cut
            node[rows] = 2 * at + 1 + (right if best else 0)
        leaf = node - inner
        sums = [np.bincount(leaf, w, inner + 1) for w in (slope, curve)]
        return feature, threshold, -self.rate * sums[0] / (sums[1] + 1)

    def _leaves(self, tree, x: np.ndarray) -> np.ndarray:
        feature, threshold, value = tree
        node, rows = np.zeros(len(x), np.int64), np.arange(len(x))
        for _ in range(self.depth):
            node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
        return value[node - len(feature)]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of class 1."""
        return self.start + sum((self._leaves(t, x) for t in self.trees), np.zeros(len(x)))


def fit_isotonic(score: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising steps nearest to ``y`` by pooling adjacent violators: scores and their values, for ``np.interp``."""
    order = np.argsort(score, kind="stable")
    pools: list[list[float]] = []  # sum, count, first score, last score
    for s, v in zip(score[order], y[order]):
        if pools and pools[-1][3] == s:
            pools[-1][0] += v
            pools[-1][1] += 1
        else:
            pools.append([float(v), 1, s, s])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [pools[-1][0] + last[0], pools[-1][1] + last[1], pools[-1][2], last[3]]
    at = np.array([s for p in pools for s in p[2:]])
    return at, np.repeat([p[0] / p[1] for p in pools], 2)
