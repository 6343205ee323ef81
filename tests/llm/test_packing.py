from __future__ import annotations

import zlib
from collections import defaultdict
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.helpers import to_multiset, get_query_plan, prose, read_sample_rows
from wickline.llm import queries
from wickline.llm.packing import (
    PackingConfig,
    Piece,
    pack_harmonic,
    pack_sequences,
    explode_sequence_pieces,
)
from wickline.llm.tokens import Encoder, resolve_tokenizer_path


@cache
def both_tokenizers(name: str = queries.WORD_TOKENIZER) -> tuple[Tokenizer, Encoder]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer, Encoder(Path(resolve_tokenizer_path(name)).read_text("utf-8"))


def reference_token_ids(text: str | None) -> list[int]:
    return [*both_tokenizers()[0].encode(text or "", add_special_tokens=False).ids, 1]


FRAGMENTS = st.sampled_from(
    [*" \n\x0b\xa0A.<'", "'s", "J̌", "́", "ΟΔΟΣ", "<|endoftext|>", "word", "42"]
)


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, "byte_bpe_50k.json"])
@given(st.lists(st.lists(FRAGMENTS | st.text(max_size=4)).map("".join), max_size=4))
def test_encoder_matches_reference_tokenizer(name, texts):
    tokenizer, encode = both_tokenizers(name)
    ids, offsets = encode(pa.array(texts, pa.string()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@given(
    st.lists(st.integers(1, 300), max_size=60),
    st.integers(1, 128),
    st.integers(1, 40),
    st.floats(0, 0.5),
)
def test_packs_every_token_once_into_bins_by_size_class(
    lengths, capacity, classes, max_padding
):
    documents = [
        Piece(doc_id, length, 0, np.arange(length))
        for doc_id, length in enumerate(lengths)
    ]
    sequences = list(
        pack_harmonic(
            documents, PackingConfig(capacity, classes=classes, max_padding=max_padding)
        )
    )
    packed = [
        (piece.id, token)
        for _, pieces in sequences
        for piece in pieces
        for token in piece.ids
    ]
    assert sorted(packed) == [
        (doc_id, token)
        for doc_id, length in enumerate(lengths)
        for token in range(length)
    ]
    for i, (size_class, pieces) in enumerate(sequences):
        n_tokens = sum(len(piece.ids) for piece in pieces)
        assert (
            all(piece.ids[0] == piece.start for piece in pieces)
            and n_tokens <= capacity
        )
        if size_class:
            assert [capacity // len(piece.ids) for piece in pieces] == [
                size_class
            ] * size_class
            assert capacity - n_tokens <= max(max_padding * capacity, size_class)
        else:
            assert n_tokens == capacity or i == len(sequences) - 1


def test_packs_entire_sample_contiguously_with_low_padding(spark, sample):
    expected = {
        row["doc_id"]: np.array(reference_token_ids(row["text"]), "<u4")
        for row in read_sample_rows(sample, "documents")
    }
    pieces = queries.packed_pieces(spark, sample).collect()
    doc_lengths = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = expected[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            doc_lengths[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        doc_lengths[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in expected.items()
    }
    assert max(sequence_lengths.values()) == 2048 and sum(
        sequence_lengths.values()
    ) > 0.99 * 2048 * len(sequence_lengths)


def test_packs_null_empty_duplicate_and_long_documents(documents):
    long_text = prose(0, 60_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (None, "nameless"),
        (4, long_text),
    ]
    tokens_by_doc = defaultdict(list)
    pieces_df = explode_sequence_pieces(
        pack_sequences(documents(rows), resolve_tokenizer_path(queries.WORD_TOKENIZER))
    )
    for piece in sorted(pieces_df.collect(), key=lambda piece: piece.start):
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert tokens_by_doc == {
        1: [1],
        2: [1],
        3: reference_token_ids("twice") * 2,
        None: reference_token_ids("nameless"),
        4: reference_token_ids(long_text),
    }


def test_packing_avoids_shuffle_and_ignores_row_order_within_partition(spark, capsys):
    def pack_range(*range_args: int):
        docs = spark.range(*range_args, numPartitions=1).selectExpr(
            "id AS doc_id", "repeat('word ', int(id) * 37) AS text"
        )
        return explode_sequence_pieces(
            pack_sequences(docs, resolve_tokenizer_path(queries.WORD_TOKENIZER))
        )

    assert to_multiset(pack_range(0, 90, 1)) == to_multiset(pack_range(89, -1, -1))
    assert "Exchange" not in get_query_plan(pack_range(0, 90, 1), capsys)
