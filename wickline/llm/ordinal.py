"""L1-regularised ordinal regression (cumulative logit model), fitted by coordinate descent."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_NEW_WEIGHTS_PER_STEP = 16
_NUM_SWEEPS = 4
_CHUNK_SIZE = 1 << 18


class SparseFeatures(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with one row per example."""

    rows: np.ndarray
    buckets: np.ndarray
    values: np.ndarray


def fit_cumulative_logit(
    features: SparseFeatures, levels: np.ndarray, penalty: float, steps: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit zero-based ``levels`` and return ascending thresholds, and the buckets and values of the non-zero weights.

    Each step adds the few features with the highest gain to the active set, then takes Newton steps on all its weights.
    """
    thresholds = np.concatenate(
        [[-np.inf], np.arange(levels.max(), dtype=float) - levels.max(), [np.inf]]
    )
    scores = np.zeros(len(levels))
    all_rows = slice(None)
    weights: dict[int, float] = {}
    columns: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def compute_tail_probs(rows: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return ``P(Y >= level)`` and ``P(Y > level)`` for each example's observed level."""
        return _sigmoid(scores[rows] - thresholds[levels[rows]]), _sigmoid(
            scores[rows] - thresholds[levels[rows] + 1]
        )

    def compute_derivatives(rows: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        p_at_least, p_above = compute_tail_probs(rows)
        return (
            p_at_least + p_above - 1,
            p_at_least * (1 - p_at_least) + p_above * (1 - p_above) + 1e-9,
        )

    def update_weight(bucket: int) -> None:
        rows, values = columns[bucket]
        gradients, hessians = compute_derivatives(rows)
        curvature = hessians @ values**2
        max_step = 2 / values.max()
        unpenalised = weights[bucket] - gradients @ values / curvature
        delta = np.clip(
            np.sign(unpenalised) * max(abs(unpenalised) - penalty / curvature, 0)
            - weights[bucket],
            -max_step,
            max_step,
        )
        weights[bucket] += delta
        scores[rows] += delta * values

    def update_threshold(level: int) -> None:
        p_upper = compute_tail_probs(levels == level)[0]
        p_lower = compute_tail_probs(levels == level - 1)[1]
        gaps = np.diff(thresholds[level - 1 : level + 2])
        gap_terms = np.exp(-gaps) / -np.expm1(-gaps)
        gradient = (1 - p_upper + gap_terms[1]).sum() - (p_lower + gap_terms[0]).sum()
        curvature = (
            p_upper @ (1 - p_upper)
            + p_lower @ (1 - p_lower)
            + gap_terms * (1 + gap_terms) @ (len(p_lower), len(p_upper))
            + 1e-9
        )
        # Clip the step to half the gap to an adjacent threshold, so the thresholds stay ordered.
        thresholds[level] += np.clip(
            -gradient / curvature, -min(gaps[0] / 2, 2), min(gaps[1] / 2, 2)
        )

    for _ in range(steps):
        for level in range(1, len(thresholds) - 1):
            update_threshold(level)
        for bucket in _select_new_features(
            features, *compute_derivatives(all_rows), penalty, list(weights)
        ):
            entries = np.flatnonzero(features.buckets == bucket)
            rows, inverse = np.unique(features.rows[entries], return_inverse=True)
            weights[bucket], columns[bucket] = 0.0, (
                rows,
                np.bincount(inverse, features.values[entries]),
            )
        for _ in range(_NUM_SWEEPS):
            for bucket in weights:
                update_weight(bucket)
            for level in range(1, len(thresholds) - 1):
                update_threshold(level)
        weights = {bucket: weight for bucket, weight in weights.items() if weight}

    return (
        thresholds[1:-1],
        np.array(list(weights), int),
        np.array(list(weights.values())),
    )


def _select_new_features(
    features: SparseFeatures,
    gradients: np.ndarray,
    hessians: np.ndarray,
    penalty: float,
    active_buckets: list[int],
) -> list[int]:
    """Return the inactive buckets whose weights would most reduce the penalised loss, given per-example derivatives."""
    bucket_gradients, curvatures = np.zeros(
        (2, features.buckets.max(initial=0) + 1), np.float32
    )
    for start in range(0, len(features.rows), _CHUNK_SIZE):
        rows, buckets, values = (
            array[start : start + _CHUNK_SIZE] for array in features
        )
        np.add.at(
            bucket_gradients, buckets, (gradients[rows] * values).astype(np.float32)
        )
        np.add.at(curvatures, buckets, (hessians[rows] * values**2).astype(np.float32))
    bucket_gradients[active_buckets] = 0
    candidates = np.flatnonzero(
        np.abs(bucket_gradients, out=bucket_gradients) > penalty
    )
    gains = (bucket_gradients[candidates] - penalty) ** 2 / (curvatures[candidates] + 1)
    return candidates[
        np.argsort(-gains, kind="stable")[:_NEW_WEIGHTS_PER_STEP]
    ].tolist()


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
