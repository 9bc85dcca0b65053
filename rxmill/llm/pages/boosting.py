"""Gradient-boosted trees for a yes-or-no label, small enough to be evaluated inside a task.

MLlib's trees would score in the JVM, which means sending every node of every page there and back.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_NUM_BINS = 32
_L2_PENALTY = 2.0
_FEATURE_FRACTION = 0.5
_SAMPLES_PER_TREE = 12_000


class _Tree(NamedTuple):
    """A complete binary tree in heap order: node n has the children 2n and 2n + 1."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, matrix: np.ndarray) -> np.ndarray:
        cases = np.arange(matrix.shape[1])
        rows = self.features * matrix.shape[1]
        at = np.ones(len(cases), np.int64)
        for _ in range(len(self.leaves).bit_length() - 1):
            at = 2 * at + (matrix.take(rows[at] + cases) > self.thresholds[at])
        return self.leaves[at - len(self.leaves)]


@dataclass(frozen=True)
class BoostedTrees:
    """Trees whose predictions add up. Matrices have one row per feature and one column per case."""

    trees: Sequence[_Tree]

    def log_odds(self, matrix: np.ndarray) -> np.ndarray:
        """Score each case."""
        return sum(tree.predict(matrix) for tree in self.trees)

    @classmethod
    def fit(
        cls,
        matrix: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 100,
        depth: int = 6,
        rate: float = 0.2,
    ) -> "BoostedTrees":
        """Minimise the logistic loss by Newton steps.

        Each tree is grown on cases drawn in proportion to their error and weighted to make up for
        that, so that the many easy ones cost little.
        """
        edges = np.quantile(
            matrix, np.linspace(0, 1, _NUM_BINS), axis=1, method="lower"
        ).T
        bins = np.array(
            [found.astype(np.uint8) for found in map(np.searchsorted, edges, matrix)]
        )
        chance = np.random.default_rng(0)
        scores = np.zeros(len(labels))
        trees = []
        for _ in range(n_trees):
            belief = 1 / (1 + np.exp(-scores))
            error = labels - belief
            odds = np.minimum(
                np.abs(error) * _SAMPLES_PER_TREE / np.abs(error).sum(), 1
            )
            drawn = np.flatnonzero(chance.random(len(labels)) < odds)
            slopes = tuple(
                each[drawn] / odds[drawn] for each in (error, belief * (1 - belief))
            )
            offered = chance.permutation(len(matrix))[
                : max(int(len(matrix) * _FEATURE_FRACTION), 1)
            ]
            choices, cuts, steps = _grow_tree(
                bins[np.ix_(offered, drawn)], slopes, depth
            )
            trees.append(
                _Tree(offered[choices], edges[offered[choices], cuts], rate * steps)
            )
            scores += trees[-1].predict(matrix)
        return cls(trees)


def _grow_tree(
    bins: np.ndarray, slopes: tuple[np.ndarray, ...], depth: int
) -> tuple[np.ndarray, ...]:
    """Each inner node's feature and last bin to the left, and each leaf's Newton step."""
    width = 1 << depth
    cases = np.arange(bins.shape[1])
    choices, cuts = np.zeros((2, width), np.int64)
    at = np.ones(len(cases), np.int64)
    for level in range(depth):
        nodes = slice(1 << level, 2 << level)
        cells = (at - nodes.start) * _NUM_BINS
        gains = np.hstack(
            [_split_gains(cells + feature, nodes.start, slopes) for feature in bins]
        )
        choices[nodes], cuts[nodes] = np.divmod(gains.argmax(axis=1), _NUM_BINS)
        at = 2 * at + (bins[choices[at], cases] > cuts[at])
    gradient, curvature = (np.bincount(at - width, each, width) for each in slopes)
    return choices, cuts, gradient / (curvature + _L2_PENALTY)


def _split_gains(
    cells: np.ndarray, nodes: int, slopes: tuple[np.ndarray, ...]
) -> np.ndarray:
    """For each node and bin of one feature, the worth of splitting after that bin."""
    gradient, curvature = (
        np.bincount(cells, each, nodes * _NUM_BINS)
        .reshape(nodes, _NUM_BINS)
        .cumsum(axis=1)
        for each in slopes
    )
    right = (gradient[:, -1:] - gradient) ** 2 / (
        curvature[:, -1:] - curvature + _L2_PENALTY
    )
    return gradient**2 / (curvature + _L2_PENALTY) + right
