"""SentencePiece encoding and decoding, with the segmentation lattice built from DataFrame operations.

Texts are split into *words* at boundaries that no piece can span. Each distinct word in the corpus is segmented once:
its substrings up to the maximum piece length are joined with the piece table, the resulting edges are grouped by word,
and ``aggregate`` reduces them to the minimum-cost path; see :mod:`wickline.llm.lattice`. Texts are never shuffled.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.llm.arrays import (
    WORKING_BYTES,
    to_binary_array,
    counts_to_offsets,
    to_bytes_and_offsets,
    rebatch,
    get_text_array,
)
from wickline.llm.blocks import BlockStore, Columns
from wickline.llm.frames import Corpus
from wickline.llm.lattice import cheapest_paths
from wickline.llm.piece_model import UNKNOWN_SURFACE, PieceModel
from wickline.llm.spans import let
from wickline.llm.vocabulary import map_with_word_lookup

_BLOCK_BYTES = 16 << 20


def encode(
    docs: DataFrame,
    model: PieceModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Encode each row's text into a new ``piece_ids`` column, which is empty for null or empty text.

    The ids match SentencePiece's, with byte fallback for out-of-vocabulary characters. Only U+2581 differs:
    SentencePiece treats it as a space, but here it is also byte-encoded, so :func:`decode` restores every text exactly.
    """
    corpus = Corpus(docs, id_column, text_column)
    blocks = BlockStore(corpus.rows, _BLOCK_BYTES)
    split_words = partial(_split_words, model.bonds(), model.prefix)
    id_dtype = model.byte_ids.dtype

    def get_vocabulary(rows: pa.Table) -> pa.BinaryArray:
        return split_words(rows)[0].chunk(0).dictionary

    def encode_block(
        rows: pa.Table, lookup: Callable[[pa.BinaryArray], pa.BinaryArray]
    ) -> Columns:
        words, offsets_by_chunk = split_words(rows)
        encoded_words = lookup(words.chunk(0).dictionary)
        id_chunks = []
        for chunk, text_offsets in zip(words.chunks, offsets_by_chunk, strict=True):
            data, offsets = to_bytes_and_offsets(encoded_words.take(chunk.indices))
            id_chunks.append(
                pa.ListArray.from_arrays(
                    offsets[text_offsets] // id_dtype.itemsize, data.view(id_dtype)
                )
            )
        return dict(zip(rows.column_names, rows.columns, strict=True)) | {
            "piece_ids": pa.chunked_array(id_chunks)
        }

    schema = f"{corpus.rows.schema.toNullable().toDDL()}, piece_ids array<int>"
    encoded = map_with_word_lookup(
        blocks,
        get_vocabulary,
        partial(cheapest_paths, model=model),
        encode_block,
        schema,
    )
    return corpus.restore(encoded, piece_ids=F.col("piece_ids"))


def decode(
    rows: DataFrame,
    model: PieceModel,
    ids_column: str = "piece_ids",
    text_column: str = "decoded",
) -> DataFrame:
    """Decode each row's piece ids into ``text_column``.

    A null or empty array decodes to an empty string, control ids are skipped, and null or out-of-range ids decode to
    the unknown piece. Invalid UTF-8 is replaced with U+FFFD.
    """
    base64_surfaces = [
        base64.b64encode(surface).decode() for surface in model.surfaces.to_pylist()
    ]
    # Constant lookup array. Byte pieces are not valid text on their own, but Spark concatenates strings bytewise.
    surfaces = F.from_json(F.lit(json.dumps(base64_surfaces)), "array<binary>").cast(
        "array<string>"
    )
    decoded = F.array_join(
        F.transform(ids_column, lambda piece_id: F.get(surfaces, piece_id)),
        "",
        UNKNOWN_SURFACE,
    )

    def strip_prefix(text: Column) -> Column:
        return F.when(
            text.startswith(model.prefix), F.substr(text, F.lit(len(model.prefix) + 1))
        ).otherwise(text)

    return rows.withColumn(
        text_column,
        F.coalesce(let(F.make_valid_utf8(decoded), strip_prefix), F.lit("")),
    )


def _split_words(
    bonds: np.ndarray, prefix: str, rows: pa.Table
) -> tuple[pa.ChunkedArray, list[np.ndarray]]:
    """Split texts into words, returning chunks that share one dictionary and the text boundary offsets of each."""
    chunks, offsets_by_chunk = [], []
    for batch in rebatch(rows.to_batches(), WORKING_BYTES):
        texts = get_text_array(batch)
        data, offsets = to_bytes_and_offsets(
            pc.if_else(
                pc.equal(texts, ""), "", pc.binary_join_element_wise(prefix, texts, "")
            )
        )
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~bonds[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        # Arrow drops empty chunks, so append a dummy word that belongs to no text.
        chunks.append(
            pa.concat_arrays(
                [to_binary_array(data, np.flatnonzero(is_boundary)), pa.array([b" "])]
            )
        )
        offsets_by_chunk.append(counts_to_offsets(is_boundary)[offsets])
    return pa.chunked_array(chunks).dictionary_encode(), offsets_by_chunk
