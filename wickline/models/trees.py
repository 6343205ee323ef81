"""Gradient-boosted regression trees on binned features (Friedman 2001; Chen and Guestrin 2016).

Several independent models are trained together. The root of model ``m`` is node ``m``, and node ``i`` has children
``2i`` and ``2i + 1`` on the next level. Each node evaluates every candidate split of every feature.

Residuals and leaf values are doubles. Floating-point summation rounds each term to the precision of the running total,
so the result depends on order. Each tree's residuals are pre-rounded to a common unit (Demmel and Nguyen 2013), which
makes all sums exact. Models are therefore reproducible regardless of row order, partitioning or batching.
"""

from __future__ import annotations

from typing import NamedTuple, Protocol

import numpy as np

from wickline.settings import Boosting

BINS = 256


class Trees(NamedTuple):
    """Splits in breadth-first order and the bottom level's leaf values. A node without a split sends all rows left."""

    feature: np.ndarray
    cut: np.ndarray
    gain: np.ndarray
    leaf: np.ndarray


class BestSplits(NamedTuple):
    """The best split for each searched node, with its left and total residual sums and row counts.

    Sums are expressed in multiples of :func:`exact_sum_unit`.
    """

    node: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    merit: np.ndarray
    left_sum: np.ndarray
    left_rows: np.ndarray
    sum: np.ndarray
    rows: np.ndarray


class TrainingData(Protocol):
    """Interface to the training rows of one or more models, whether in memory or distributed."""

    def masses(self) -> np.ndarray:
        """Return each model's sum of absolute residuals."""

    def begin_tree(self, sum_units: np.ndarray) -> None:
        """Assign each row to its root and quantize its residual using its model's entry in ``sum_units``."""

    def best_splits(
        self, nodes: np.ndarray, node_sizes: np.ndarray, penalty: float
    ) -> BestSplits:
        """Find the best split for each of ``nodes``.

        ``node_sizes`` holds the row count of every node on the current level, except at the root level.
        """

    def descend(self, feature: np.ndarray, cut: np.ndarray) -> None:
        """Route every row to a child node according to its current node's split."""

    def finish_tree(self, leaf_values: np.ndarray) -> None:
        """Subtract each row's leaf value from its residual."""


def exact_sum_unit(abs_sum: np.ndarray) -> np.ndarray:
    """Return the quantization unit that makes summation exact for doubles whose absolute values total ``abs_sum``."""
    return 2 * np.spacing(abs_sum)


def boost(data: TrainingData, settings: Boosting) -> list[Trees]:
    """Run gradient boosting and return the trees of each model."""
    rounds = [_grow_trees(data, settings) for _ in range(settings.trees)]
    return [
        Trees(*fields)
        for fields in zip(*(np.stack(field, axis=1) for field in zip(*rounds)))
    ]


def _grow_trees(data: TrainingData, settings: Boosting) -> Trees:
    """Run one boosting round, growing one tree per model."""
    sum_units = exact_sum_unit(data.masses())
    penalty = settings.l2_penalty
    data.begin_tree(sum_units)
    num_models = len(sum_units)
    nodes = np.arange(num_models)
    totals = np.zeros((2, num_models))
    levels = []
    for level in range(settings.depth):
        level_size = num_models << level
        feature = np.zeros(level_size, np.intp)
        cut = np.full(level_size, BINS - 1, np.uint8)
        gain = np.zeros(level_size)
        right_totals = np.zeros((2, level_size))
        if len(nodes):
            best = data.best_splits(nodes, totals[1], penalty)
            totals[:, best.node] = best.sum, best.rows
            weight = best.rows + 2 * penalty
            gains = best.merit * weight - penalty * np.square(best.sum) / (
                weight * (best.rows + penalty)
            )
            best = BestSplits(*(field[gains > 0] for field in best))
            feature[best.node], cut[best.node] = best.feature, best.cut
            gain[best.node] = np.square(
                np.sqrt(gains[gains > 0]) * sum_units[best.node >> level]
            )
            right_totals[:, best.node] = (
                best.sum - best.left_sum,
                best.rows - best.left_rows,
            )
        levels.append((feature.astype(np.int16), cut, gain))
        data.descend(feature, cut)
        totals = np.stack([totals - right_totals, right_totals], axis=-1).reshape(2, -1)
        nodes = np.flatnonzero((right_totals[1] > 0).repeat(2) & (totals[1] > 1))

    leaf_values = (settings.learning_rate * totals[0] / (totals[1] + penalty)).reshape(
        num_models, -1
    ) * sum_units[:, None]
    data.finish_tree(leaf_values.ravel())
    return Trees(
        *(
            np.hstack([values.reshape(num_models, -1) for values in field])
            for field in zip(*levels)
        ),
        leaf_values,
    )
