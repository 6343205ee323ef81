"""Distributed word lookup: compute a result once per distinct word and return it to every block containing that word.

Each block hash-partitions its distinct words, sends one compressed request per shard, and receives the results in the
same order. A hot word therefore costs its shard only one entry per block, and individual occurrences are not shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.llm.arrays import (
    to_binary_array,
    hash_strings,
    counts_to_offsets,
    to_bytes_and_offsets,
    run_start_mask,
)
from wickline.llm.blocks import BlockStore, Columns
from wickline.session import task_count

_SHARD_WEIGHT = 16 << 20
_MIN_TASK_WEIGHT = 256 << 10
_TASK_WEIGHT = 8 << 20


def map_with_word_lookup(
    blocks: BlockStore,
    extract_vocabulary: Callable[[pa.Table], pa.BinaryArray],
    resolve_words: Callable[[DataFrame], DataFrame],
    map_block: Callable[
        [pa.Table, Callable[[pa.BinaryArray], pa.BinaryArray]], Columns
    ],
    schema: str,
) -> DataFrame:
    """Apply ``map_block`` to each block's rows, passing a function that looks up the results for its vocabulary.

    ``resolve_words`` maps a DataFrame of (``key``, ``word``), partitioned by ``key``, to (``key``, binary result).
    """
    total_weight = blocks.weight()
    num_shards = total_weight // _SHARD_WEIGHT + 1

    def build_requests(rows: pa.Table) -> Columns:
        vocabulary = extract_vocabulary(rows)
        shard_ids = hash_strings(vocabulary) % num_shards
        order = np.argsort(shard_ids, kind="stable")
        boundaries = [*np.flatnonzero(run_start_mask(shard_ids[order])), len(order)]
        messages = [
            _pack(vocabulary.take(order[start:end]))
            for start, end in pairwise(boundaries)
        ]
        return {"shard": shard_ids[order[boundaries[:-1]]], "message": messages}

    def apply_responses(rows: pa.Table, responses: pa.Table) -> Columns:
        def lookup_results(vocabulary: pa.BinaryArray) -> pa.BinaryArray:
            inverse_order = np.argsort(
                np.argsort(hash_strings(vocabulary) % num_shards, kind="stable")
            )
            return (
                _unpack(responses.sort_by("shard")).combine_chunks().take(inverse_order)
            )

        return map_block(rows, lookup_results)

    requests_by_shard = blocks.scan(
        build_requests, "shard long, message binary"
    ).groupBy("shard")
    words_df = requests_by_shard.applyInArrow(
        _deduplicate_words, "key long, word string"
    )
    # Assume that resolving a word costs far more than its size in bytes suggests.
    num_partitions = task_count(
        words_df.sparkSession, total_weight, _MIN_TASK_WEIGHT, _TASK_WEIGHT
    )
    results_df = resolve_words(words_df.repartition(num_partitions, "key")).toDF(
        "key", "result"
    )
    results_by_shard = results_df.withColumn(
        "own_shard", F.shiftright("key", 32)
    ).groupBy("own_shard")
    responses_df = requests_by_shard.cogroup(results_by_shard).applyInArrow(
        _build_lookup_responses, "block long, shard long, message binary"
    )
    return blocks.meet(responses_df, apply_responses, schema)


def _deduplicate_words(questions: pa.Table) -> pa.Table:
    """Key each distinct word by its shard and index. Sorting by block keeps keys deterministic across task retries."""
    words = _unpack(questions.sort_by("block")).unique()
    keys = questions["shard"][0].as_py() << 32 | np.arange(len(words))
    return pa.table({"key": keys, "word": words.view(pa.string())})


def _build_lookup_responses(questions: pa.Table, results: pa.Table) -> pa.Table:
    questions, values = (
        questions.sort_by("block"),
        results.sort_by("key")["result"].combine_chunks(),
    )
    messages = [
        _pack(values.take(request.indices))
        for request in _unpack(questions).dictionary_encode().chunks
    ]
    return questions.select(["block", "shard"]).append_column("message", [messages])


def _pack(values: pa.BinaryArray) -> bytes:
    data, offsets = to_bytes_and_offsets(values)
    header = np.concatenate([[len(values)], np.diff(offsets)]).astype("<u4")
    return zstandard.compress(header.tobytes() + data.tobytes())


def _unpack(messages: pa.Table) -> pa.ChunkedArray:
    chunks = []
    for payload in map(zstandard.decompress, messages["message"].to_pylist()):
        lengths = np.frombuffer(
            payload, "<u4", int.from_bytes(payload[:4], "little"), 4
        )
        chunks.append(
            to_binary_array(
                np.frombuffer(payload, np.uint8, offset=4 + lengths.nbytes),
                counts_to_offsets(lengths),
            )
        )
    return pa.chunked_array(chunks, pa.binary())
