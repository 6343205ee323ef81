"""The fitted model and its row representation in a model table."""

from __future__ import annotations

import io
import zlib
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wickline.models.trees import Trees

_PREDICT_ROWS = 128
_ZSTD_MAGIC = b"\x28\xb5\x2f\xfd"

MODEL_DDL = (
    "train_rows bigint, train_from timestamp, train_to timestamp, label_mean double, label_std double, trees int, "
    "train_rmse double, feature_use array<struct<feature: string, splits: bigint, gain_share: double>>, "
    "model binary, error string"
)
# Value of the ``error`` column for a model whose labels overflow when squared.
LABEL_OVERFLOW_REASON = "labels_overflow"


def to_bins(features: np.ndarray, bin_edges: np.ndarray) -> np.ndarray:
    """Map each feature value to its bin index: the number of that feature's ``bin_edges`` below it."""
    return np.array(
        [np.searchsorted(edges, values) for edges, values in zip(bin_edges, features)],
        np.uint8,
    )


class Model(NamedTuple):
    """A tree ensemble that predicts ``mean`` plus the sum of a row's leaf values."""

    mean: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    @classmethod
    def of(cls, trees: Trees, bin_edges: np.ndarray, mean: float) -> Model:
        """Build a model from trees trained on binned features, mapping split bins to thresholds with ``bin_edges``."""
        thresholds = np.pad(bin_edges, ((0, 0), (0, 1)), constant_values=np.inf)[
            trees.feature, trees.cut
        ]
        return cls(mean, trees.feature, thresholds, trees.leaf)

    @classmethod
    def from_bytes(cls, data: bytes) -> Model:
        """Deserialize the output of :meth:`to_bytes`, or a legacy zlib-compressed model."""
        if data.startswith(_ZSTD_MAGIC):
            stream = io.BytesIO(pa.input_stream(pa.py_buffer(data), "zstd").read())
        else:
            stream = io.BytesIO(zlib.decompress(data))
        return cls(*(np.load(stream) for _ in cls._fields))

    def to_bytes(self) -> bytes:
        stream = io.BytesIO()
        for field in self:
            np.save(stream, field)
        return pa.compress(stream.getvalue(), "zstd", asbytes=True)

    def predict(self, features: np.ndarray) -> np.ndarray:
        return self.predict_stages(features, [len(self.leaf)])[0]

    def predict_stages(self, features: np.ndarray, stages: Sequence[int]) -> np.ndarray:
        """Return per-row predictions from the first ``n`` trees, for each ``n`` in ``stages``."""
        num_trees, num_splits = self.feature.shape
        # Nodes at each level are numbered across all trees, so node i has children 2i and 2i + 1.
        level_slices = [
            slice(2**level - 1, 2 ** (level + 1) - 1)
            for level in range(1, num_splits.bit_length())
        ]
        levels = [
            (
                self.feature[:, nodes].ravel().astype(np.intp),
                self.threshold[:, nodes].ravel(),
            )
            for nodes in level_slices
        ]
        stage_sums = []
        for values in np.array_split(
            features, features.shape[1] // _PREDICT_ROWS + 1, axis=1
        ):
            node = np.arange(0, 2 * num_trees, 2)[:, None] + (
                values[self.feature[:, 0]] > self.threshold[:, :1]
            )
            values, row_offsets = values.T.ravel(), np.arange(values.shape[1]) * len(
                values
            )
            for feature, threshold in levels:
                value_index = feature.take(node)
                value_index += row_offsets
                go_right = values.take(value_index) > threshold.take(node)
                node += node
                node += go_right
            cumulative_sums = np.pad(self.leaf.take(node), ((1, 0), (0, 0))).cumsum(
                axis=0
            )
            stage_sums.append(cumulative_sums.take(stages, axis=0, mode="clip"))
        return self.mean + np.hstack(stage_sums)


def model_columns(
    trees: Trees, bin_edges: np.ndarray, mean: float, feature_names: Sequence[str]
) -> dict:
    """Return the tree count, feature importance and serialized model columns of a model table row."""
    is_split = trees.gain > 0
    split_counts = np.bincount(trees.feature[is_split], minlength=len(feature_names))
    gains = np.bincount(
        trees.feature[is_split], trees.gain[is_split], len(feature_names)
    )
    return {
        "trees": len(trees.leaf),
        "feature_use": list(
            zip(
                feature_names,
                split_counts.tolist(),
                (gains / (gains.sum() or 1)).tolist(),
            )
        ),
        "model": Model.of(trees, bin_edges, mean).to_bytes(),
    }
