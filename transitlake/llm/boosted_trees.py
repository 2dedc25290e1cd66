"""Gradient-boosted trees for two classes on a bounded sample, with monotonic features.

Trees are complete and stored as flat arrays, so scoring a batch is a few
array look-ups per level instead of a walk per row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """``feature`` and ``threshold`` of every inner node and ``value`` of every leaf, one row per tree.

    Node ``i`` of a tree has the children ``2i + 1`` (feature below or equal to
    the threshold) and ``2i + 2``.
    """

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for every row of features."""
        total = np.full(len(rows), self.base)
        at = np.arange(len(rows))
        inner = self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(rows), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[at, feature[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray, monotonic: Sequence[int], trees: int = 60, depth: int = 3,
        rate: float = 0.15, bins: int = 32, min_rows: int = 10, ridge: float = 1.0) -> BoostedTrees:
    """Fit trees by logistic loss.

    ``monotonic`` holds 1, 0 or -1 per feature: the score may only rise, do
    anything, or only fall with it. Splits that break this are not taken, and
    the leaves below a split on such a feature stay on their side of its
    middle.
    """
    n, width = rows.shape
    share = (labels.sum() + 1) / (n + 2)
    base = float(np.log(share / (1 - share)))
    cuts = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1])) if n else np.zeros(0) for f in range(width)]
    binned = np.stack([np.searchsorted(c, rows[:, f], "left") for f, c in enumerate(cuts)], axis=1)
    keys = binned + np.arange(width) * bins
    inner, leaves = 2 ** depth - 1, 2 ** depth
    feature = np.zeros((trees, inner), np.int64)
    threshold = np.full((trees, inner), np.inf)
    value = np.zeros((trees, leaves))
    total = np.full(n, base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = labels - p, p * (1 - p)
        members = {0: (np.arange(n), -np.inf, np.inf)}
        for node in range(inner):
            at, low, high = members.pop(node)
            split = _best_split(keys[at], gradient[at], weight[at], cuts, monotonic, bins, min_rows, ridge, low, high)
            if split is None:
                members[2 * node + 1], members[2 * node + 2] = (at, low, high), (at[:0], low, high)
                continue
            f, cut, left, right = split
            feature[t, node], threshold[t, node] = f, cuts[f][cut]
            goes_left = binned[at, f] <= cut
            middle = (left + right) / 2
            bounds = {0: ((low, high), (low, high)), 1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}
            (a, b), (c, d) = bounds[monotonic[f]]
            members[2 * node + 1], members[2 * node + 2] = (at[goes_left], a, b), (at[~goes_left], c, d)
        for leaf in range(leaves):
            at, low, high = members[inner + leaf]
            value[t, leaf] = rate * np.clip(gradient[at].sum() / (weight[at].sum() + ridge), low, high)
            total[at] += value[t, leaf]
    return BoostedTrees(base, feature, threshold, value)


def _best_split(keys, gradient, weight, cuts, monotonic, bins, min_rows, ridge, low, high):
    """Feature, bin, and both sides' values of the split that lowers the loss most; None if none helps."""
    width = len(cuts)
    flat = keys.ravel()
    sums = [np.bincount(flat, np.repeat(x, width), width * bins).reshape(width, bins).cumsum(axis=1)
            for x in (gradient, weight, np.ones(len(gradient)))]
    (g, h, n), (all_g, all_h, all_n) = sums, [s[:, -1:] for s in sums]
    left = np.clip(g / (h + ridge), low, high)
    right = np.clip((all_g - g) / (all_h - h + ridge), low, high)
    worth = lambda g, h, v: g * v - (h + ridge) * v * v / 2
    whole = np.clip(all_g / (all_h + ridge), low, high)
    gain = worth(g, h, left) + worth(all_g - g, all_h - h, right) - worth(all_g, all_h, whole)
    sign = np.asarray(monotonic)[:, None]
    real = np.arange(bins) < np.array([len(c) for c in cuts])[:, None]
    gain[~real | (n < min_rows) | (all_n - n < min_rows) | (sign * (right - left) < 0)] = 0
    f, cut = np.unravel_index(np.argmax(gain), gain.shape)
    return (int(f), int(cut), left[f, cut], right[f, cut]) if gain[f, cut] > 1e-6 else None
