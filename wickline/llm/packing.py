"""Harmonic bin packing of tokenised documents into training sequences.

A piece of ``n`` tokens belongs to class ``k = capacity // n``, and a sequence of class ``k`` holds exactly ``k`` pieces
(Lee and Lee, "A Simple On-Line Bin-Packing Algorithm", 1985). Each task packs its own documents in one streaming pass,
with one open sequence per size class, so packing needs no shuffle, no coordination and little memory.

On its own that rule leaves up to half a sequence empty, so a piece that would need too much padding is first split at
the largest slot size below its length. Pieces too short for the last class, and those still pending when a task ends,
are concatenated and split at sequence boundaries. Each task thus emits at most one sequence with more than the allowed
padding.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wickline.llm.arrays import WORKING_BYTES, rebatch, get_text_array
from wickline.llm.frames import Corpus
from wickline.llm.tokens import Encoder


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings.

    ``classes`` caps the pieces per harmonic sequence. With ``max_padding`` 0.5, no piece is split to fit a slot.
    """

    capacity: int = 2048
    end_id: int = 1
    classes: int = 32
    max_padding: float = 0.02

    def __post_init__(self) -> None:
        if min(self.capacity, self.classes) < 1 or not 0 <= self.max_padding < 1:
            raise ValueError(
                "capacity and classes must be at least 1, and max_padding must lie in [0, 1)"
            )


class Piece(NamedTuple):
    id: object
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    config: PackingConfig = PackingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise and pack documents into one row per sequence: ``sequence_id``, ``size_class``, ``ids`` and ``pieces``.

    ``ids`` holds little-endian 32-bit token ids, without padding. ``pieces`` records their source: a document's
    ``id`` and ``doc_tokens``, the ``start`` in it, the ``length``, and the ``offset`` in the sequence. ``size_class``
    is null for sequences packed by concatenation. Sequence ids are unique, but not consecutive.

    Every row is packed with ``end_id`` appended, so null or empty text yields just that token. Which pieces share a
    sequence depends on how the rows are partitioned, but not on their order, so task retries are deterministic.
    """
    corpus = Corpus(docs, id_column, text_column)
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )
    pieces_type = f"array<struct<id: {corpus.id_type}, doc_tokens: long, start: long, length: long, offset: long>>"
    schema = StructType.fromDDL(f"size_class int, ids binary, pieces {pieces_type}")
    arrow_schema = to_arrow_schema(schema)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = pack_harmonic(
            _tokenize_documents(batches, tokenizer_broadcast.value, config.end_id),
            config,
        )
        for batch in batched(sequences, WORKING_BYTES // config.capacity + 1):
            yield pa.RecordBatch.from_pylist(
                [_to_sequence_row(*sequence) for sequence in batch], arrow_schema
            )

    sorted_docs = corpus.rows.select("id", "text").sortWithinPartitions("id", "text")
    return sorted_docs.mapInArrow(pack_partition, schema).select(
        F.monotonically_increasing_id().alias("sequence_id"), "*"
    )


def explode_sequence_pieces(
    sequences: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Explode ``sequences`` into one row per piece, with its slice of ``ids`` and their checksum ``ids_crc32``."""
    pieces = sequences.select("*", F.inline("pieces"))
    sliced = pieces.withColumn(
        "ids", F.expr("substring(ids, int(offset) * 4 + 1, int(length) * 4)")
    )
    source_columns = (
        F.col("id").alias(id_column),
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
    )
    return sliced.select(*source_columns, "sequence_id", "offset", "size_class", "ids")


def pack_harmonic(
    documents: Iterable[Piece], config: PackingConfig
) -> Iterator[tuple[int | None, list[Piece]]]:
    """Yield the size class and pieces of each sequence as soon as it is full."""
    capacity = config.capacity
    open_bins: dict[int, list[Piece]] = defaultdict(list)
    mixed_bin, free_space = [], capacity

    def add_to_mixed_bin(piece: Piece) -> Iterator[tuple[None, list[Piece]]]:
        nonlocal mixed_bin, free_space
        while len(piece.ids):
            head, piece = piece.cut(free_space)
            mixed_bin.append(head)
            if not (free_space := free_space - len(head.ids)):
                yield None, mixed_bin
                mixed_bin, free_space = [], capacity

    for remainder in documents:
        while len(remainder.ids) > capacity // (config.classes + 1):
            length = min(len(remainder.ids), capacity)
            if capacity % length > config.max_padding * capacity:
                length = capacity // (capacity // length + 1)
            piece, remainder = remainder.cut(length)
            open_bins[size_class := capacity // length].append(piece)
            if len(open_bins[size_class]) == size_class:
                yield size_class, open_bins.pop(size_class)
        yield from add_to_mixed_bin(remainder)

    for size_class in sorted(open_bins):
        for piece in open_bins[size_class]:
            yield from add_to_mixed_bin(piece)
    if mixed_bin:
        yield None, mixed_bin


def _tokenize_documents(
    batches: Iterator[pa.RecordBatch], tokenizer_definition: str, end_id: int
) -> Iterator[Piece]:
    encoder = None
    end_token = np.array([end_id], np.uint32)
    for batch in rebatch(batches, WORKING_BYTES):
        encoder = encoder or Encoder(tokenizer_definition)
        token_ids, offsets = encoder(get_text_array(batch))
        for doc_id, (start, end) in zip(
            batch["id"].to_pylist(), pairwise(offsets.tolist()), strict=True
        ):
            yield Piece(
                doc_id,
                end - start + 1,
                0,
                np.concatenate([token_ids[start:end], end_token]),
            )


def _to_sequence_row(size_class: int | None, pieces: list[Piece]) -> dict[str, object]:
    piece_metadata, offset = [], 0
    for piece in pieces:
        piece_metadata.append(
            (piece.id, piece.doc_tokens, piece.start, len(piece.ids), offset)
        )
        offset += len(piece.ids)
    token_ids = np.concatenate([piece.ids for piece in pieces], dtype="<u4")
    return {
        "size_class": size_class,
        "ids": token_ids.tobytes(),
        "pieces": piece_metadata,
    }
