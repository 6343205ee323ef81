"""NumPy and Arrow helpers for the batches of text that tasks receive."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Text that a task works on at once. The arrays derived from it are some tens of times larger.
WORKING_BYTES = 2 << 20

RowWeightFn = Callable[[pa.RecordBatch], np.ndarray]


def row_bytes(batch: pa.RecordBatch) -> np.ndarray:
    """Each row's bytes of ``text`` plus its share of all other columns."""
    lengths = np.asarray(pc.binary_length(batch["text"]).fill_null(0), np.int64)
    return lengths + 16 + (batch.nbytes - batch["text"].nbytes) // len(batch)


def rebatch(
    batches: Iterable[pa.RecordBatch], budget: int, weigh: RowWeightFn = row_bytes
) -> Iterator[pa.Table]:
    """The same rows as tables that each end with the row that brings their weight up to ``budget``."""
    held, room = [], budget
    for batch in filter(len, batches):
        totals = np.cumsum(weigh(batch))
        start = 0
        while (end := int(np.searchsorted(totals, room)) + 1) <= len(batch):
            yield pa.Table.from_batches([*held, batch.slice(start, end - start)])
            held = []
            start = end
            room = totals[end - 1] + budget
        room -= totals[-1]
        if start < len(batch):
            held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)
    release_memory()


def release_memory() -> None:
    """Python workers are reused, and Arrow would keep what one step has freed while the next needs it for NumPy."""
    pa.default_memory_pool().release_unused()


def get_text_array(rows: pa.Table) -> pa.StringArray:
    """The column ``text`` as one array, with nulls as empty texts."""
    return rows["text"].cast(pa.string()).fill_null("").combine_chunks()


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings or binaries end to end, and the offsets that part them."""
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """The stretches of ``data`` between consecutive ``offsets``, as binary values."""
    bounds = pa.array(np.asarray(offsets, np.int64) * data.itemsize).cast(pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, bounds.buffers()[1], pa.py_buffer(data)]
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where consecutive stretches of the given lengths start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every element of stretches of the given lengths, its stretch and its place in that."""
    owners = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
    return owners, np.arange(len(owners)) - counts_to_offsets(counts)[owners]


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first or differs from the one before it."""
    starts = np.ones(len(columns[0]), bool)
    starts[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return starts


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, with the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


@dataclass(frozen=True)
class TokenizedTexts:
    """Texts cut at ASCII white space. Each distinct word is held once, so work on words need not be repeated."""

    vocabulary: pa.StringArray
    codes: np.ndarray
    counts: np.ndarray

    @staticmethod
    def of(texts: pa.StringArray) -> TokenizedTexts:
        """``codes`` index the vocabulary, text after text, and ``counts`` are the words in each text.

        The vocabulary may also hold an empty word, which no code names.
        """
        split = pc.ascii_split_whitespace(texts)
        encoded = split.flatten().dictionary_encode()
        codes = np.asarray(encoded.indices)
        real = codes != pc.index(encoded.dictionary, "").as_py()
        return TokenizedTexts(
            encoded.dictionary,
            codes[real],
            np.diff(counts_to_offsets(real)[np.asarray(split.offsets)]),
        )


def hash_strings(words: pa.StringArray) -> np.ndarray:
    """A 64-bit hash of each word."""
    encoded = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(words))
