"""Gradient-boosted trees with monotonic features, stored and scored as flat numpy arrays."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

_INF = float("inf")


@dataclass
class BoostedTrees:
    """Binary classifier; node k tests ``x[feature[k]] <= threshold[k]``, a leaf has feature -1.

    ``directions`` holds +1, -1 or 0 per feature: the predicted probability
    never falls, never rises, or moves freely as that feature grows.
    """

    directions: np.ndarray
    rounds: int = 60
    depth: int = 3
    rate: float = 0.2
    least: float = 3.0
    start: float = 0.0
    roots: list[int] = field(default_factory=list)
    feature: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    threshold: np.ndarray = field(default_factory=lambda: np.empty(0))
    left: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    right: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    value: np.ndarray = field(default_factory=lambda: np.empty(0))

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        """Fit to rows ``x`` with labels ``y`` of 0 and 1; one label alone gives a constant."""
        share = np.clip(y.mean() if len(y) else 1.0, 1e-3, 1 - 1e-3)
        self.start = float(np.log(share / (1 - share)))
        nodes: list[list[float]] = []
        if len(np.unique(y)) == 2:
            cuts = [np.unique(np.quantile(column, np.linspace(0, 1, 33)[1:-1], method="lower")) for column in x.T]
            score = np.full(len(y), self.start)
            for _ in range(self.rounds):
                p = 1 / (1 + np.exp(-score))
                self.roots.append(len(nodes))
                self._grow(nodes, x, p - y, p * (1 - p), np.arange(len(y)), cuts, self.depth, -_INF, _INF, score)
        table = np.array(nodes, float).reshape(-1, 5)
        self.feature, self.left, self.right = (table[:, k].astype(np.int64) for k in (0, 2, 3))
        self.threshold, self.value = table[:, 1], table[:, 4]
        return self

    def _grow(self, nodes, x, grad, hess, rows, cuts, depth, low, high, score) -> int:
        """Add the subtree over ``rows`` whose leaf values stay within [low, high]."""
        at = len(nodes)
        g, h = grad[rows].sum(), hess[rows].sum()
        value = float(np.clip(-g / (h + 1), low, high))
        nodes.append([-1, 0.0, at, at, self.rate * value])
        best = (1e-3, None)
        for f in range(x.shape[1]) if depth else ():
            if not len(cuts[f]):
                continue
            place = np.searchsorted(cuts[f], x[rows, f], side="left")
            gl = np.cumsum(np.bincount(place, grad[rows], len(cuts[f]) + 1))[:-1]
            hl = np.cumsum(np.bincount(place, hess[rows], len(cuts[f]) + 1))[:-1]
            vl, vr = np.clip(-gl / (hl + 1), low, high), np.clip(-(g - gl) / (h - hl + 1), low, high)
            gain = -(gl * vl + (hl + 1) * vl**2 / 2) - ((g - gl) * vr + (h - hl + 1) * vr**2 / 2)
            gain += g * value + (h + 1) * value**2 / 2
            fine = (hl * 4 >= self.least) & ((h - hl) * 4 >= self.least) & (self.directions[f] * (vr - vl) >= 0)
            gain = np.where(fine, gain, -_INF)
            k = int(gain.argmax())
            if gain[k] > best[0]:
                best = (gain[k], (f, cuts[f][k], (vl[k] + vr[k]) / 2))
        if best[1] is None:
            score[rows] += self.rate * value
            return at
        f, cut, middle = best[1]
        below = x[rows, f] <= cut
        # Values on either side of a monotonic split may not cross its middle.
        up, down = self.directions[f] > 0, self.directions[f] < 0
        sides = ((below, middle if down else low, middle if up else high),
                 (~below, middle if up else low, middle if down else high))
        children = [self._grow(nodes, x, grad, hess, rows[side], cuts, depth - 1, lo, hi, score)
                    for side, lo, hi in sides]
        nodes[at] = [f, cut, *children, 0.0]
        return at

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every row; each step moves all rows down one level."""
        score = np.full(len(x), self.start)
        rows = np.arange(len(x))
        for root in self.roots:
            at = np.full(len(x), root)
            for _ in range(self.depth):
                f = self.feature[at]
                at = np.where(f < 0, at, np.where(x[rows, f] <= self.threshold[at], self.left[at], self.right[at]))
            score += self.value[at]
        return 1 / (1 + np.exp(-score))
