"""Approximate corpus-wide document frequencies for each row's hashed keys.

Shingles and deletion variants outnumber the words in a corpus, and nearly all occur once. A row-wise count would
shuffle several times the corpus size. Instead, each block pre-aggregates its keys, sends each counting shard one
packed message (five bytes per key), and receives one byte per key. A hot key adds just one entry per block to its shard.

Keys that collide on both shard and 32-bit fingerprint are counted together. A key's frequency can therefore be
overestimated but never underestimated, and every occurrence of the key gets the same estimate.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wickline.llm.arrays import to_binary_array, to_bytes_and_offsets, run_start_mask
from wickline.llm.blocks import BlockStore, Columns

# Block weight per counting shard. A row has at most about one key per unit of weight.
_SHARD_WEIGHT = 2 << 20


class Keys(NamedTuple):
    """Uniform 64-bit hashes (``values``), their row indices in a block (``owners``) and optional per-key details."""

    owners: np.ndarray
    values: np.ndarray
    details: np.ndarray | None = None


def map_with_key_frequencies(
    blocks: BlockStore,
    extract_keys: Callable[[pa.Table], Keys],
    block_fn: Callable[[pa.Table, Keys, np.ndarray], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``block_fn`` to each block's rows, their keys and each key's frequency level.

    The level is 0 for a key found in only one document and grows logarithmically with document frequency.
    """
    num_shards = np.uint64(blocks.weight() // _SHARD_WEIGHT + 1)

    def get_sorted_slots(keys: Keys) -> tuple[np.ndarray, np.ndarray]:
        slots = ((keys.values >> 32) * num_shards >> 32 << 32) | (
            keys.values & 0xFFFFFFFF
        )
        order = np.argsort(slots)
        return slots[order], order

    def count_block_keys(rows: pa.Table) -> Columns:
        keys = extract_keys(rows)
        slots, order = get_sorted_slots(keys)
        run_starts = np.flatnonzero(run_start_mask(slots))
        doc_counts = np.add.reduceat(
            run_start_mask(slots, keys.owners[order]), run_starts, dtype=np.int32
        )
        shard_ids = slots[run_starts] >> 32
        shard_offsets = np.append(
            np.flatnonzero(run_start_mask(shard_ids)), len(shard_ids)
        )
        return {
            "shard": shard_ids[shard_offsets[:-1]],
            "prints": to_binary_array(
                slots[run_starts].astype(np.uint32), shard_offsets
            ),
            "owners": to_binary_array(
                np.minimum(doc_counts, 255).astype(np.uint8), shard_offsets
            ),
        }

    def apply_with_frequencies(rows: pa.Table, shard_levels: pa.Table) -> Columns:
        keys = extract_keys(rows)
        slots, order = get_sorted_slots(keys)
        slot_levels = np.frombuffer(
            b"".join(shard_levels.sort_by("shard")["levels"].to_pylist()), np.uint8
        )
        key_levels = np.empty(len(slots), np.uint8)
        key_levels[order] = slot_levels[np.cumsum(run_start_mask(slots)) - 1]
        return block_fn(rows, keys, key_levels)

    partial_counts_df = blocks.scan(
        count_block_keys, "shard long, prints binary, owners binary"
    )
    levels_df = partial_counts_df.groupBy("shard").applyInArrow(
        _count_shard, "block long, shard long, levels binary"
    )
    return blocks.meet(levels_df, apply_with_frequencies, schema)


def _count_shard(questions: pa.Table) -> pa.Table:
    fingerprints, _ = to_bytes_and_offsets(questions["prints"].combine_chunks())
    doc_counts, offsets = to_bytes_and_offsets(questions["owners"].combine_chunks())
    _, codes = np.unique(fingerprints.view(np.uint32), return_inverse=True)
    levels = np.ceil(4 * np.log2(np.bincount(codes, doc_counts))).astype(np.uint8)
    return questions.select(["block", "shard"]).append_column(
        "levels", to_binary_array(levels[codes], offsets)
    )
