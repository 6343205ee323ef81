"""Batch encoding of texts to token ids using a ``tokenizers`` file."""

from __future__ import annotations

import os
import string
from array import array
from itertools import batched

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from wickline.llm.arrays import (
    TokenizedTexts,
    to_binary_array,
    counts_to_offsets,
    to_bytes_and_offsets,
)

_MAX_CACHED_WORDS = 1_000_000
_MAX_CACHED_WORD_LENGTH = 64
_CHAR_CLASS_TABLE = bytes.maketrans(
    (string.ascii_letters + string.punctuation).encode(),
    b"a" * 26 + b"A" * 26 + b"." * 32,
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Batch equivalent of ``Tokenizer.encode`` that adds no special tokens and treats their names as ordinary text.

    A tokenizer that discards whitespace encodes a word the same way in any context, so each distinct word is encoded
    once and cached, which is several times faster. If it is also case-insensitive and splits on punctuation,
    normalising first leaves far fewer distinct words. These properties are detected by encoding a probe string.
    """

    def __init__(self, tokenizer_json: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = True
        self._known: dict[str, bytes] = {}
        probe = f" It's  a\tPROBE,\r\nwith 12 \x0bwords\x0cor so{'a'.join(string.punctuation)} "
        self._simplifies = self._encode([probe]) == self._encode(
            _normalize_texts(pa.array([probe])).to_pylist()
        )
        self._by_word = self._encode([probe])[0] == b"".join(
            self._encode(probe.split())
        )
        self._keeps_letters = self._encode(
            [string.ascii_lowercase]
        ) == self._encode_bare([string.ascii_lowercase])

    def __call__(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self._by_word:
            words = TokenizedTexts.of(
                _normalize_texts(texts) if self._simplifies else texts
            )
            data, offsets = to_bytes_and_offsets(
                self._lookup(words.vocabulary).take(words.codes)
            )
            offsets = offsets[counts_to_offsets(words.counts)]
        else:
            data, offsets = to_bytes_and_offsets(
                pa.array(self._encode(texts.to_pylist()), pa.binary())
            )
        return data.view(np.uint32), offsets // 4

    def _lookup(self, vocabulary: pa.StringArray) -> pa.BinaryArray:
        cache = self._known
        words = vocabulary.to_numpy(zero_copy_only=False).tolist()
        if len(cache) > _MAX_CACHED_WORDS:
            cache.clear()
        cache_misses = [word for word in words if word not in cache]
        if self._keeps_letters:
            lowercase_words = [
                word
                for word in cache_misses
                if word.isascii() and word.isalpha() and word.islower()
            ]
            cache.update(
                zip(lowercase_words, self._encode_bare(lowercase_words), strict=True)
            )
        remaining_words = [word for word in cache_misses if word not in cache]
        cache.update(zip(remaining_words, self._encode(remaining_words), strict=True))
        encoded = pa.array(list(map(cache.__getitem__, words)), pa.binary())
        for word in cache_misses:
            if len(word) > _MAX_CACHED_WORD_LENGTH:
                del cache[word]
        return encoded

    def _encode(self, texts: list[str]) -> list[bytes]:
        encoded_batches = (
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batched(texts, 256)
        )
        return [
            array("I", encoding.ids).tobytes()
            for batch in encoded_batches
            for encoding in batch
        ]

    def _encode_bare(self, words: list[str]) -> list[bytes]:
        """Encode words containing only a-z directly with the model; they need no normalisation or pre-tokenization."""
        tokenize = self._tokenizer.model.tokenize
        return [
            array("I", [token.id for token in tokenize(word)]).tobytes()
            for word in words
        ]


def _normalize_texts(texts: pa.StringArray) -> pa.StringArray:
    """Insert a space between ASCII letters and following punctuation, and lowercase A-Z unless an accent may follow."""
    data, offsets = to_bytes_and_offsets(texts)
    char_classes = np.frombuffer(
        data.tobytes().translate(_CHAR_CLASS_TABLE) + b" ", np.uint8
    )
    current = char_classes[:-1]
    following = char_classes[1:]
    lowercased = data + ((current == ord("A")) & (following < 128)).view(np.uint8) * (
        ord("a") - ord("A")
    )
    space_positions = (
        np.flatnonzero(
            ((current == ord("A")) | (current == ord("a"))) & (following == ord("."))
        )
        + 1
    )
    return to_binary_array(
        np.insert(lowercased, space_positions, ord(" ")),
        offsets + np.searchsorted(space_positions, offsets),
    ).view(pa.string())
