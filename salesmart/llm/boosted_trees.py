"""Gradient boosted decision trees for yes-or-no questions over a few dozen features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Thresholds tried per feature.
MOST_CUTS = 24


@dataclass(frozen=True)
class BoostedTrees:
    """Complete trees as arrays: node i has the children 2i + 1 and 2i + 2, the last level holds leaf values."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray
    bias: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The chance of yes for each row."""
        total = np.full(len(rows), self.bias)
        each = np.arange(len(rows))
        for features, cuts, leaves in zip(self.features, self.cuts, self.leaves):
            node = np.zeros(len(rows), int)
            while node.size and node[0] < len(features):
                node = 2 * node + 1 + (rows[each, features[node]] > cuts[node])
            total += leaves[node - len(features)]
        return 1 / (1 + np.exp(-np.clip(total, -35, 35)))


def _best_cut(rows, pull, weight, candidates, penalty):
    """The feature and threshold that part the rows with the greatest gain; feature 0 with an open threshold if none gains."""
    best = (1e-9, 0, np.inf)
    whole = pull.sum() ** 2 / (weight.sum() + penalty)
    for feature, cuts in enumerate(candidates):
        if len(cuts) and len(rows):
            place = np.searchsorted(cuts, rows[:, feature])  # rows above cut k have a place beyond k
            left = np.cumsum(np.bincount(place, pull, len(cuts) + 1))[:-1]
            weight_left = np.cumsum(np.bincount(place, weight, len(cuts) + 1))[:-1]
            right, weight_right = pull.sum() - left, weight.sum() - weight_left
            gain = left**2 / (weight_left + penalty) + right**2 / (weight_right + penalty) - whole
            gain[(weight_left < 1) | (weight_right < 1)] = 0
            if gain.max() > best[0]:
                best = (gain.max(), feature, cuts[gain.argmax()])
    return best[1:]


def train(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.2, penalty: float = 1.0) -> BoostedTrees:
    """Fit each tree to the gradient and curvature of the logistic loss that the trees before it leave."""
    candidates = [np.unique(np.quantile(np.unique(column), np.linspace(0, 1, MOST_CUTS), method="lower"))[:-1] for column in rows.T]
    share = np.clip(labels.mean(), 0.01, 0.99)
    bias, inner = float(np.log(share / (1 - share))), 2**depth - 1
    total, grown = np.full(len(rows), bias), []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-total))
        pull, weight = labels - chance, chance * (1 - chance)
        features, cuts, node = np.zeros(inner, int), np.full(inner, np.inf), np.zeros(len(rows), int)
        for at in range(inner):
            here = np.flatnonzero(node == at)
            features[at], cuts[at] = _best_cut(rows[here], pull[here], weight[here], candidates, penalty)
            node[here] = 2 * at + 1 + (rows[here, features[at]] > cuts[at])
        leaf = node - inner
        leaves = rate * np.bincount(leaf, pull, inner + 1) / (np.bincount(leaf, weight, inner + 1) + penalty)
        total += leaves[leaf]
        grown.append((features, cuts, leaves))
    return BoostedTrees(*(np.array(part) for part in zip(*grown)), bias)
