"""Gradient-boosted trees for two classes, trained with numpy on a bounded sample.

The trained trees are flat arrays of nodes, which numpy scores for whole
batches and which can also be written out as one Spark column.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass
class Forest:
    """Nodes of all trees in one run of arrays; a leaf has feature -1.

    A row goes left where its value is at most the node's threshold.
    """

    base: float
    roots: list[int] = field(default_factory=list)
    feature: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int32))
    threshold: np.ndarray = field(default_factory=lambda: np.zeros(0))
    left: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int32))
    right: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int32))
    value: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row, all trees walked together."""
        at = np.tile(np.array(self.roots, np.int32), (len(rows), 1))
        index = np.arange(len(rows))[:, None]
        while at.size and (inner := self.feature[at] >= 0).any():
            down = np.where(rows[index, self.feature[at]] <= self.threshold[at],
                            self.left[at], self.right[at])
            at = np.where(inner, down, at)
        margin = self.base + (self.value[at].sum(axis=1) if at.size else 0.0)
        return 1 / (1 + np.exp(-margin)) * np.ones(len(rows))

    def column(self, features: list[Column]) -> Column:
        """The same probability as a Spark expression over feature columns."""
        def node(i: int) -> Column:
            if self.feature[i] < 0:
                return F.lit(float(self.value[i]))
            goes_left = features[self.feature[i]] <= F.lit(float(self.threshold[i]))
            return F.when(goes_left, node(self.left[i])).otherwise(node(self.right[i]))

        margin = reduce(lambda a, b: a + b, map(node, self.roots), F.lit(float(self.base)))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def train(rows: np.ndarray, labels: np.ndarray, monotone: list[int] | None = None,
          trees: int = 30, depth: int = 3, rate: float = 0.3, bins: int = 64,
          least: float = 2.0, shrink: float = 1.0) -> Forest:
    """Boost ``trees`` trees on logistic loss over histograms of the features.

    ``monotone`` gives -1, 0 or 1 for each feature: with -1 the probability
    never rises with the feature, with 1 it never falls.  ``least`` is the
    least sum of second derivatives in a leaf.  Without rows, or with one class
    only, the forest is a constant.
    """
    n, width = rows.shape
    signs = monotone or [0] * width
    share = (labels.sum() + 0.5) / (n + 1.0)
    forest = Forest(float(np.log(share / (1 - share))))
    if n == 0 or labels.min() == labels.max():
        return forest
    cuts = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1],
                                  method="lower")) for f in range(width)]
    binned = np.stack([np.searchsorted(cuts[f], rows[:, f], side="left")
                       for f in range(width)], axis=1)
    nodes: list[list[float]] = []
    margin = np.full(n, forest.base)

    def grow(chosen: np.ndarray, level: int, low: float, high: float) -> int:
        """Add the subtree of the chosen rows, its values held in [low, high]."""
        g, h = gradient[chosen], second[chosen]
        value = float(np.clip(g.sum() / (h.sum() + shrink), low, high))
        at = len(nodes)
        nodes.append([-1, 0.0, -1, -1, rate * value])
        best = (1e-6, None)
        for f in range(width) if level else ():
            gl = np.cumsum(np.bincount(binned[chosen, f], g, len(cuts[f]) + 1))
            hl = np.cumsum(np.bincount(binned[chosen, f], h, len(cuts[f]) + 1))
            gl, gr, hl, hr = gl[:-1], gl[-1] - gl[:-1], hl[:-1], hl[-1] - hl[:-1]
            wl = np.clip(gl / (hl + shrink), low, high)
            wr = np.clip(gr / (hr + shrink), low, high)
            gain = (gl * wl - 0.5 * (hl + shrink) * wl ** 2
                    + gr * wr - 0.5 * (hr + shrink) * wr ** 2
                    - (g.sum() * value - 0.5 * (h.sum() + shrink) * value ** 2))
            gain[(hl < least) | (hr < least) | (signs[f] * (wr - wl) < 0)] = 0
            if len(gain) and gain.max() > best[0]:
                b = int(gain.argmax())
                best = (float(gain[b]), (f, b, float(wl[b] + wr[b]) / 2))
        if best[1] is None:
            margin[chosen] += rate * value
            return at
        f, b, middle = best[1]
        goes_left = binned[chosen, f] <= b
        # Neither side of a constrained split may cross the middle further down.
        left = (low, middle) if signs[f] > 0 else (middle, high) if signs[f] < 0 else (low, high)
        right = (middle, high) if signs[f] > 0 else (low, middle) if signs[f] < 0 else (low, high)
        # Half-way between the sides, so that rows like those of a side fall there.
        nodes[at][:2] = [f, float(rows[chosen[goes_left], f].max()
                                  + rows[chosen[~goes_left], f].min()) / 2]
        nodes[at][2] = grow(chosen[goes_left], level - 1, *left)
        nodes[at][3] = grow(chosen[~goes_left], level - 1, *right)
        return at

    for _ in range(trees):
        p = 1 / (1 + np.exp(-margin))
        gradient, second = labels - p, p * (1 - p)
        forest.roots.append(grow(np.arange(n), depth, -np.inf, np.inf))
    columns = np.array(nodes, dtype=float).T
    forest.feature, forest.left, forest.right = (columns[i].astype(np.int32) for i in (0, 2, 3))
    forest.threshold, forest.value = columns[1], columns[4]
    return forest
