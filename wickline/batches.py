"""Helpers for the Arrow batches that tasks receive."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def group_sorted_batches(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Regroup batches that are sorted by non-null ``keys``: one stream of slices per key, never held whole."""

    def slices() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            changed = np.any(
                [
                    np.asarray(pc.not_equal(batch[key][1:], batch[key][:-1]))
                    for key in keys
                ],
                axis=0,
            )
            for start, end in pairwise([0, *(np.flatnonzero(changed) + 1), len(batch)]):
                yield batch.slice(start, end - start)

    return (
        group
        for _, group in groupby(
            slices(), lambda part: [part[key][0].as_py() for key in keys]
        )
    )


def without_repeats(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """One row per ``key`` of each batch."""
    return (
        batch.take(np.unique(batch[key], return_index=True)[1]) for batch in batches
    )


def to_feature_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """The struct column ``features`` as an array with one line per feature."""
    return np.array(
        [np.asarray(field) for field in rows["features"].flatten()], np.float32
    )
