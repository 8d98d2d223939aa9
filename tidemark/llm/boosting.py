"""Gradient-boosted trees that learn from all rows of a table, in the tasks that hold them."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark import RDD

Node = tuple[int, float, "Node", "Node"] | float

#: Bins of a feature: the values up to each of at most 16 limits, and those above.
BINS = 17


@dataclass
class BoostedTrees:
    """Sum of trees, read as log-odds. A node is ``(feature, limit, at or below, above)`` or a value."""

    base: float
    trees: list[Node]

    def probability(self, features: np.ndarray) -> np.ndarray:
        total = np.full(len(features), self.base)
        for tree in self.trees:
            total += _values(tree, features)
        return 1 / (1 + np.exp(-total))

    def with_limits(self, limits: list[np.ndarray]) -> BoostedTrees:
        """Trees over bins as trees over the features' own values."""

        def restore(node: Node) -> Node:
            return node if isinstance(node, float) else (node[0], float(limits[node[0]][int(node[1])]), *map(restore, node[2:]))

        return BoostedTrees(self.base, [restore(tree) for tree in self.trees])


def _values(node: Node, features: np.ndarray) -> np.ndarray:
    if isinstance(node, float):
        return np.full(len(features), node)
    feature, limit, low, high = node
    return np.where(features[:, feature] <= limit, _values(low, features), _values(high, features))


class Examples(NamedTuple):
    """Examples as arrays; ``bins`` holds, for each feature, how many of its limits lie below the value."""

    bins: np.ndarray
    labels: np.ndarray
    weights: np.ndarray


def fit_boosted_trees(examples: RDD, trees: int = 40, depth: int = 3, rate: float = 0.3) -> BoostedTrees:
    """Fit trees over bins with the logistic loss; ``examples`` has one ``Examples`` per block of rows.

    Every example counts. Tasks sum slope and curvature of the loss by node, feature and
    bin, and only these sums, whose size does not depend on the number of examples, reach
    Spark's driver, which picks the splits.
    """
    total, right = examples.map(lambda e: np.array([e.weights.sum(), e.weights @ e.labels])).reduce(np.add)
    mean = float(np.clip(right / max(total, 1), 0.01, 0.99))
    model = BoostedTrees(float(np.log(mean / (1 - mean))), [])
    for _ in range(trees):
        model.trees.append(_grow(examples, model, depth, rate))
    return model


def _sums(e: Examples, model: BoostedTrees, tree: Node, first: int) -> np.ndarray:
    """Slope and curvature by node from ``first`` on (one level of ``tree``), feature and bin."""
    p = model.probability(e.bins)
    node = _values(tree, e.bins).astype(int) - first
    here = node >= 0
    place = node[here] * BINS
    loss = (e.weights * (e.labels - p))[here], (e.weights * p * (1 - p))[here]
    by_feature = [[np.bincount(place + column, part, first * BINS) for part in loss] for column in e.bins[here].T]
    return np.array(by_feature).reshape(e.bins.shape[1], 2, first, BINS)


def _grow(examples: RDD, model: BoostedTrees, depth: int, rate: float) -> Node:
    """One tree. Nodes are numbered from 1, the two below node ``n`` are ``2n`` and ``2n + 1``."""
    splits: dict[int, tuple[int, float]] = {}
    values: dict[int, float] = {}

    def tree(leaf: Callable[[int], float], node: int = 1) -> Node:
        return (*splits[node], tree(leaf, 2 * node), tree(leaf, 2 * node + 1)) if node in splits else leaf(node)

    for first in (2**level for level in range(depth)):
        shape = tree(float)
        sums = examples.map(lambda e: _sums(e, model, shape, first)).reduce(np.add)
        for node in range(first, 2 * first):
            slope, curve = sums[:, 0, node - first], sums[:, 1, node - first]
            g, c = slope[0].sum(), curve[0].sum()
            low_g, low_c = slope.cumsum(1), curve.cumsum(1)
            better = np.round(low_g**2 / (low_c + 1) + (g - low_g) ** 2 / (c - low_c + 1) - g**2 / (c + 1), 9)
            best = np.unravel_index(better.argmax(), better.shape)
            values[node] = float(rate * g / (c + 1))
            if better[best] > 1e-3:
                splits[node] = int(best[0]), float(best[1])
                values[2 * node] = float(rate * low_g[best] / (low_c[best] + 1))
                values[2 * node + 1] = float(rate * (g - low_g[best]) / (c - low_c[best] + 1))
    return tree(values.__getitem__)
