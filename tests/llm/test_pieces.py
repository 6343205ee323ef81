from __future__ import annotations

import inspect
import random
import struct
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.helpers import to_multiset, prose, read_sample_rows
from wickline.llm import queries
from wickline.llm.piece_model import PieceModel
from wickline.llm.pieces import decode, encode
from wickline.llm.tokens import resolve_tokenizer_path


def build_unigram_model_proto(
    scores: dict[str, float], byte_fallback: bool = True
) -> bytes:
    """Serialize a synthetic unigram model with the given piece scores in SentencePiece's protobuf format."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    normal_type, unknown_type, byte_type = 1, 2, 6
    pieces = [
        encode_piece("<unk>", 0, unknown_type),
        *(encode_piece(text, score, normal_type) for text, score in scores.items()),
    ]
    pieces += [
        encode_piece(f"<0x{value:02X}>", 0, byte_type)
        for value in range(256 * byte_fallback)
    ]
    trainer_spec = b"\x18\x01\x98\x02" + bytes([byte_fallback])
    keep_whitespace = b"\x20\x00"
    return b"".join(
        [
            *pieces,
            encode_field(2, trainer_spec),
            encode_field(3, encode_field(1, b"identity") + keep_whitespace),
        ]
    )


def test_unigram_encoding_matches_sentencepiece(documents, tmp_path):
    rng = random.Random(0)
    pieces = [
        *"▁abé",
        *("".join(rng.choices("▁abcé", k=rng.randint(2, 5))) for _ in range(30)),
    ]
    path = tmp_path / "made_up.model"
    path.write_bytes(
        build_unigram_model_proto({piece: -rng.randint(2, 12) / 2 for piece in pieces})
    )
    texts = [
        "".join(rng.choices("aabbcé 😀\n", k=length)) for length in [*range(60), 900]
    ] + ["ab" * 700]
    processor = SentencePieceProcessor(model_file=str(path))
    encoded_df = encode(documents(enumerate(texts)), PieceModel.load(str(path)))
    assert dict(encoded_df.select("doc_id", "piece_ids").collect()) == dict(
        enumerate(processor.encode(texts))
    )


def test_rejects_model_without_byte_fallback(tmp_path):
    (path := tmp_path / "lossy.model").write_bytes(
        build_unigram_model_proto({"a": -1}, byte_fallback=False)
    )
    with pytest.raises(ValueError, match="byte fallback"):
        PieceModel.load(str(path))


def test_sample_encoding_matches_sentencepiece_and_round_trips(spark, sample):
    processor = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(queries.PIECE_MODEL)
    )
    expected = {
        row["doc_id"]: processor.encode(row["text"])
        for row in read_sample_rows(sample, "documents")
    }
    actual = queries.sentence_pieces(spark, sample).toArrow().to_pylist()
    assert {row["doc_id"]: row["piece_ids"] for row in actual} == expected
    assert all(
        row["round_trip"] and row["n_pieces"] == len(row["piece_ids"]) for row in actual
    )


def test_encoding_matches_sentencepiece_for_code_repeated_characters_and_long_words(
    documents, piece_model
):
    rng = random.Random(0)
    processor = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(queries.PIECE_MODEL)
    )
    texts = [
        inspect.getsource(random),
        "日本語の文章、𠀀と😀。",
        *(char * length for char in " a-=." for length in range(70)),
    ]
    texts += [
        "".join(rng.choices(alphabet, k=3000))
        for alphabet in ("a", " ", "-=", "aeinrst", "ab- ")
    ]
    encoded_df = encode(documents(enumerate(texts)), piece_model)
    assert dict(encoded_df.select("doc_id", "piece_ids").collect()) == dict(
        enumerate(processor.encode(texts))
    )


def test_edge_case_texts_round_trip(documents, piece_model):
    texts = [
        None,
        "",
        " ",
        "  two  spaces ",
        "\x00\t\r\n",
        "▁marked▁",
        "<s></s><0x41>",
        "😀𠀀﻿�é́",
        "a" * 20_000,
    ]
    rows = [
        *enumerate(texts),
        (20, prose(0, 40_000)),
        (21, "twice"),
        (21, "twice"),
        (None, "nameless"),
    ]
    round_trip_df = decode(encode(documents(rows), piece_model), piece_model)
    assert to_multiset(
        round_trip_df.selectExpr("doc_id", "text", "decoded", "size(piece_ids) = 0")
    ) == Counter((doc_id, text, text or "", not text) for doc_id, text in rows)


def test_decode_handles_null_special_and_invalid_ids(spark, piece_model):
    the_id = piece_model.surfaces.index(b" the").as_py()
    lead_byte_id = int(piece_model.byte_ids[0xE2])
    cases = [
        (None, ""),
        ([], ""),
        ([1, the_id, the_id, 2], "the the"),
        ([the_id, lead_byte_id], "the�"),
    ]
    cases += [([the_id, None, -5, 10**6, 0], "the" + " ⁇ " * 4)]
    decoded = decode(
        spark.createDataFrame(cases, "piece_ids array<int>, expected string"),
        piece_model,
    ).collect()
    assert [row.decoded for row in decoded] == [row.expected for row in decoded]
