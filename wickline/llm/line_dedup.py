"""Exact and near-duplicate line removal using a self-join on deletion neighbourhoods.

Two lines are within ``k`` edits only if deleting at most ``k`` characters from each can make them equal. Each deletion
variant is therefore hashed into a join key, candidate pairs are verified by edit distance, and the earliest line is
kept (Bocek, Hunt and Stiller, "Fast Similarity Search in Large Dictionaries", 2007). The same holds for word-level
edits, so a line can be tokenised into both characters and words, with both sets of keys going through a single join.

Three optimisations reduce the work without losing any matches:

- ``k`` edits leave one of ``k + 1`` segments intact, so a line that shares no segment with any other needs no variants;
- a variant that occurs in only one line is counted, but filtered out before the join;
- the distance between two lines through a shared variant is their total number of deletions, where two at the same gap
  count as one substitution. Among lines that share the same gaps with a given line and have the same number of
  unmatched gaps, only the earliest is a join candidate. Each key therefore matches at most ``k + 1`` candidates,
  regardless of how many lines or gaps share its variant.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.llm.arrays import (
    TokenizedTexts,
    expand_counts,
    hash_strings,
    mix64,
    counts_to_offsets,
    to_bytes_and_offsets,
    get_text_array,
)
from wickline.llm.blocks import ROW_LOCATION_COLUMNS, BlockStore, Columns
from wickline.llm.commonness import Keys, map_with_key_frequencies
from wickline.llm.frames import Corpus, id_sort_keys, stage
from wickline.llm.spans import let

_VARIANTS_PER_BLOCK = 1 << 20
_HASH_BASE = 0x9E3779B97F4A7C15

# Word-level matches only make sense if most words are unchanged: "Yes" is one word edit away from "No".
_MIN_WORDS_PER_EDIT = 5


def drop_repeated_lines(
    docs: DataFrame,
    max_edits: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
    by_words: bool = False,
) -> DataFrame:
    """Remove lines within ``max_edits`` of an earlier line, and return every row with ``n_lines_removed`` added.

    Lines are split on line feeds and ordered by id, then by position in the text. Each is compared with all earlier
    lines, including removed ones and those in the same document. An edit inserts, deletes or substitutes a code point.
    Blank lines are always kept, null text stays null, and only one copy of a duplicated row keeps its lines.

    With ``by_words``, lines also match on word-level edit distance, with words split on ASCII whitespace. This applies
    only when both lines have at least five words per allowed edit.

    A line of ``n`` characters has about ``n ** max_edits`` variants, which must fit in one task's memory, so values
    above 1 are only suitable for corpora of short lines.
    """
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    corpus = Corpus(docs, id_column, text_column)
    blocks = BlockStore(corpus.rows)
    schema = (
        f"row int, id {corpus.id_type}, tie long, number int, text string, line binary"
    )
    candidates = map_with_key_frequencies(
        blocks,
        partial(_build_line_keys, _build_segment_keys, max_edits, by_words),
        _find_candidate_lines,
        schema,
    )
    candidates = stage(
        candidates.select(
            "line",
            "text",
            F.struct(*id_sort_keys(), "tie", *ROW_LOCATION_COLUMNS, "number").alias(
                "seen"
            ),
        )
    )

    distinct_lines = stage(
        candidates.groupBy("line").agg(
            F.first("text").alias("text"), F.min("seen").alias("first")
        )
    )
    retained = distinct_lines.join(
        _find_near_duplicate_lines(distinct_lines, max_edits, by_words),
        "line",
        "left_anti",
    )
    duplicates = candidates.join(
        retained.select(F.col("first").alias("seen")), "seen", "left_anti"
    ).select("seen.*")
    removals_by_row = duplicates.groupBy(*ROW_LOCATION_COLUMNS).agg(
        F.collect_list("number").alias("going")
    )

    def join_retained_lines(doc_lines: Column) -> Column:
        line_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(doc_lines) - 1), "going"
        )
        return F.array_join(F.transform(line_numbers, lambda i: doc_lines[i]), "\n")

    # If the split lines were a separate column, a downstream filter would make Spark re-split the text for every line.
    deduped_text = F.when(F.col("going").isNull(), F.col("text")).otherwise(
        let(F.split("text", "\n"), join_retained_lines)
    )
    deduped = blocks.attach(removals_by_row).withColumn("text", deduped_text)
    return corpus.restore(
        deduped,
        n_lines_removed=F.coalesce(F.array_size("going"), F.lit(0)).cast("long"),
    )


def is_within_edit_distance(left: Sequence, right: Sequence, edits: int) -> bool:
    """Return whether the Levenshtein distance is at most ``edits``. Linear in the length, unlike Spark's function."""
    if left == right or not edits or abs(len(left) - len(right)) > edits:
        return left == right
    prefix_len = len(commonprefix([left, right]))
    return any(
        is_within_edit_distance(
            left[prefix_len + a :], right[prefix_len + b :], edits - 1
        )
        for a, b in ((1, 1), (1, 0), (0, 1))
    )


def _is_within_word_edit_distance(left: str, right: str, edits: int) -> bool:
    left_words = left.encode().split()
    right_words = right.encode().split()
    return 0 < edits * _MIN_WORDS_PER_EDIT <= min(
        len(left_words), len(right_words)
    ) and is_within_edit_distance(left_words, right_words, edits)


def _find_near_duplicate_lines(
    lines: DataFrame, max_edits: int, by_words: bool
) -> DataFrame:
    """Return the ``line`` digests of the distinct lines that are within ``max_edits`` of an earlier line."""

    def estimate_variant_counts(batch: pa.RecordBatch) -> np.ndarray:
        return (
            np.asarray(pc.binary_length(batch["text"]), np.int64) ** max(max_edits, 1)
            + 1
        )

    @F.arrow_udf("boolean")
    def is_near_duplicate(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        pairs = zip(left_texts.to_pylist(), right_texts.to_pylist(), strict=True)
        matches = [
            is_within_edit_distance(*pair, max_edits)
            or (by_words and _is_within_word_edit_distance(*pair, max_edits))
            for pair in pairs
        ]
        return pa.array(matches, pa.bool_())

    schema = f"line binary, first {lines.schema['first'].dataType.simpleString()}, variant long, gaps array<int>"
    blocks = BlockStore(lines, _VARIANTS_PER_BLOCK, estimate_variant_counts)
    build_variant_keys = partial(
        _build_line_keys, _hash_deletion_variants, max_edits, by_words
    )
    keys = _build_alignment_keys(
        stage(
            map_with_key_frequencies(
                blocks, build_variant_keys, _find_shared_variants, schema
            )
        )
    )
    earliest = stage(
        keys.groupBy("key", "unmatched").agg(
            F.min(F.struct("first", "line")).alias("other")
        )
    )
    joined = keys.drop("unmatched").join(earliest, "key")
    aligned = joined.where(
        f"other.first < first AND deleted + unmatched <= {max_edits}"
    )
    candidate_pairs = aligned.select(
        "line", F.col("other.line").alias("other")
    ).distinct()
    texts = lines.select("line", "text")
    text_pairs = candidate_pairs.join(texts, "line").join(
        texts.toDF("other", "other_text"), "other"
    )
    return text_pairs.where(is_near_duplicate("text", "other_text")).select("line")


def _build_alignment_keys(variants: DataFrame) -> DataFrame:
    """Build a join ``key`` for each variant and subset of its gaps. ``unmatched`` counts the remaining gaps."""
    gap_subsets = variants.selectExpr(
        "*", "explode(sequence(0, shiftleft(1, size(gaps)) - 1)) AS chosen"
    )
    key_expr = "xxhash64(variant, filter(gaps, (gap, place) -> bit_get(chosen, place) = 1)) AS key"
    unmatched_expr = "size(gaps) - bit_count(chosen) AS unmatched"
    return gap_subsets.selectExpr(
        "line", "first", key_expr, "size(gaps) AS deleted", unmatched_expr
    )


def _split_nonblank_lines(
    rows: pa.Table,
) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
    """Return the non-blank lines, with the row index and line number of each."""
    lines_by_row = pc.split_pattern(get_text_array(rows), "\n")
    lines = lines_by_row.flatten()
    row_indices, line_numbers = expand_counts(np.diff(lines_by_row.offsets))
    is_nonblank = ~np.asarray(pc.ascii_is_space(lines)) & (
        np.asarray(pc.binary_length(lines)) > 0
    )
    return (
        lines.filter(is_nonblank),
        row_indices[is_nonblank],
        line_numbers[is_nonblank],
    )


def _to_code_points(lines: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all lines, and each line's length in code points."""
    utf32_bytes = str(to_bytes_and_offsets(lines)[0], "utf-8").encode("utf-32-le")
    return np.frombuffer(utf32_bytes, np.uint32), np.asarray(
        pc.utf8_length(lines), np.int64
    )


def _build_line_keys(
    make: Callable[[int, np.ndarray, np.ndarray], Keys],
    edits: int,
    by_words: bool,
    rows: pa.Table,
) -> Keys:
    """Build keys by applying ``make`` to the lines' code points and, with ``by_words``, to their word hashes."""
    lines = _split_nonblank_lines(rows)[0]
    char_keys = make(edits, *_to_code_points(lines))
    if not (by_words and edits):
        return char_keys
    words = TokenizedTexts.of(lines)
    has_min_words = words.counts >= edits * _MIN_WORDS_PER_EDIT
    word_keys = make(
        edits,
        hash_strings(words.vocabulary)[words.codes[has_min_words.repeat(words.counts)]],
        words.counts[has_min_words],
    )
    word_keys = word_keys._replace(
        owners=np.flatnonzero(has_min_words).astype(np.int32)[word_keys.owners]
    )
    return Keys(
        *(
            np.concatenate(arrays)
            for arrays in zip(char_keys, word_keys, strict=True)
            if arrays[0] is not None
        )
    )


def _build_segment_keys(edits: int, points: np.ndarray, lengths: np.ndarray) -> Keys:
    """Build blocking keys such that any two lines within ``edits`` share at least one.

    The shorter line is split into ``edits + 1`` equal-width segments, with the last aligned to the end of the line. One
    of them also occurs in the other line, shifted by at most the number of preceding segments. The last needs no shift.
    """
    offsets = counts_to_offsets(lengths)
    num_segments = edits + 1
    chunks = []
    max_widths = lengths // num_segments
    min_widths = np.maximum(lengths - edits, 0) // num_segments
    for line_indices, widths in (
        (np.arange(len(max_widths)), max_widths),
        (np.flatnonzero(min_widths < max_widths), min_widths[min_widths < max_widths]),
    ):
        min_start, max_start = offsets[line_indices], offsets[line_indices + 1] - widths
        starts = [
            (segment, min_start + segment * widths + shift)
            for segment in range(edits)
            for shift in range(-segment, segment + 1)
        ]
        for segment, start in (*starts, (edits, max_start)):
            spans = zip(
                np.clip(start, min_start, max_start).tolist(),
                widths.tolist(),
                strict=True,
            )
            keys = (
                xxhash.xxh3_64_intdigest(points[pos : pos + width], segment)
                for pos, width in spans
            )
            chunks.append(
                (line_indices, np.fromiter(keys, np.uint64, len(line_indices)))
            )
    return Keys(*map(np.concatenate, zip(*chunks, strict=True)))


def _find_candidate_lines(
    rows: pa.Table, keys: Keys, commonness: np.ndarray
) -> Columns:
    lines, row_indices, line_numbers = _split_nonblank_lines(rows)
    candidate_indices = np.unique(keys.owners[commonness > 0])
    lines = lines.take(candidate_indices)
    row_indices = row_indices[candidate_indices]
    return {
        "row": row_indices,
        "id": rows["id"].take(row_indices),
        "tie": hash_strings(get_text_array(rows)).view(np.int64)[row_indices],
        "number": line_numbers[candidate_indices],
        "text": lines,
        "line": list(
            map(
                xxhash.xxh3_128_digest,
                lines.cast(pa.binary()).to_numpy(zero_copy_only=False),
            )
        ),
    }


def _hash_deletion_variants(
    edits: int, points: np.ndarray, lengths: np.ndarray
) -> Keys:
    """Hash every variant of a line with up to ``edits`` deletions. ``details`` holds the gap positions, padded with -1.

    The hash is polynomial, so a variant's hash is derived from its parent's in constant time without materialising it:
    a deletion removes one term and lowers the exponent of all later terms by one.
    """
    offsets = counts_to_offsets(lengths)
    inverse_base = np.uint64(pow(_HASH_BASE, -1, 1 << 64))
    terms = np.cumprod(np.full(len(points), _HASH_BASE, np.uint64)) * (points + 1)
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)])
    scales = np.cumprod(np.full(len(points), inverse_base))[offsets[:-1]]

    line_indices = np.arange(len(lengths), dtype=np.int32)
    next_pos = offsets[:-1]
    hashes = np.diff(prefix_sums[offsets]) * scales
    gaps = np.full((len(lengths), edits), -1, np.int32)
    chunks = [(line_indices, mix64(hashes), gaps)]
    for depth in range(edits):
        parents, steps = expand_counts(offsets[line_indices + 1] - next_pos)
        line_indices = line_indices[parents]
        deleted_pos = next_pos[parents] + steps
        gaps = gaps[parents]
        suffix_sums = (
            prefix_sums[offsets[line_indices + 1]] - prefix_sums[deleted_pos + 1]
        )
        hashes = (
            hashes[parents]
            + (suffix_sums * inverse_base - suffix_sums - terms[deleted_pos])
            * scales[line_indices]
        )
        gaps[:, depth] = deleted_pos - offsets[line_indices] - depth
        chunks.append((line_indices, mix64(hashes), gaps))
        next_pos = deleted_pos + 1
        scales = scales * inverse_base
    return Keys(*map(np.concatenate, zip(*chunks, strict=True)))


def _find_shared_variants(
    lines: pa.Table, keys: Keys, commonness: np.ndarray
) -> Columns:
    is_shared = commonness > 0
    gaps = keys.details[is_shared]
    source_lines = lines.select(["line", "first"]).take(keys.owners[is_shared])
    return {
        "line": source_lines["line"],
        "first": source_lines["first"],
        "variant": keys.values[is_shared].view(np.int64),
        "gaps": pa.ListArray.from_arrays(
            counts_to_offsets((gaps >= 0).sum(axis=1)), gaps[gaps >= 0]
        ),
    }
