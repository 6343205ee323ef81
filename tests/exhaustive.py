"""Brute-force reference implementation of gradient boosting, used to validate the library's results."""

from __future__ import annotations

import numpy as np


def brute_force_tree_predictions(
    features: np.ndarray, residuals: np.ndarray, depth: int
) -> np.ndarray:
    """Fit one tree by exhaustive split search and return its predictions. Training ignores rows with NaN residuals."""
    train_mask = ~np.isnan(residuals)
    prediction = np.full(
        len(residuals), 0.3 * residuals[train_mask].sum() / (train_mask.sum() + 1)
    )
    left_masks = (
        np.vstack(
            [values <= np.unique(values[train_mask])[:-1, None] for values in features]
        )
        if depth
        else []
    )
    if not len(left_masks):
        return prediction

    def score_node(mask: np.ndarray) -> np.ndarray:
        return np.where(mask & train_mask, residuals, 0).sum(axis=-1) ** 2 / (
            (mask & train_mask).sum(axis=-1) + 1
        )

    left_mask = left_masks[np.argmax(score_node(left_masks) + score_node(~left_masks))]
    if score_node(left_mask) + score_node(~left_mask) > score_node(train_mask):
        for child in (left_mask, ~left_mask):
            prediction[child] = brute_force_tree_predictions(
                features[:, child], residuals[child], depth - 1
            )
    return prediction


def brute_force_staged_predictions(
    features: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    """Return the predictions before and after each of 200 trees of depth 6. Training ignores rows with NaN labels."""
    stages = [np.full(len(labels), np.nanmean(labels))]
    for _ in range(200):
        stages.append(
            stages[-1] + brute_force_tree_predictions(features, labels - stages[-1], 6)
        )
    return stages
