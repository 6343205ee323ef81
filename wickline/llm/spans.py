"""Column expressions that find and replace text spans in roughly linear time in the text length.

A span is a struct with zero-based ``start`` (inclusive) and ``end`` (exclusive) offsets in code points.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_CHUNK_SIZE = 64


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often the lambdas in ``body`` reference it."""
    return F.transform(F.array(value), body)[0]


def slice_array(items: Column, start: Column, length: Column | int) -> Column:
    """Return up to ``length`` items from index ``start``. In a lambda, Spark's ``slice`` would copy the whole array."""
    placeholders = F.array_repeat(
        F.lit(0), F.least(F.lit(length), F.size(items) - start)
    )
    return F.transform(placeholders, lambda _, index: items[start + index])


def exclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the exclusive prefix sum or maximum of ``values``, which must be non-negative integers.

    Appending to an array copies it, so the scan runs within small chunks, and once over the chunk totals.
    """

    def scan_array(items: Column, initial: Column) -> Column:
        running_totals = F.aggregate(
            items,
            F.array(initial),
            lambda acc, x: F.array_append(acc, combine(_last(acc), x)),
        )
        return F.slice(running_totals, 1, F.size(items))

    def scan_chunks(chunks: Column) -> Column:
        chunk_totals = F.transform(
            chunks,
            lambda chunk: F.aggregate(chunk, F.lit(0), lambda acc, x: combine(acc, x)),
        )
        return F.flatten(
            F.zip_with(chunks, scan_array(chunk_totals, F.lit(0)), scan_array)
        )

    def split_into_chunks(items: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(items), F.lit(_CHUNK_SIZE))
        return F.transform(starts, lambda start: slice_array(items, start, _CHUNK_SIZE))

    return let(let(values, split_into_chunks), scan_chunks)


def find_matches(text: Column, pattern: str) -> Column:
    """Return the span and ``value`` of each leftmost non-overlapping match. ``pattern`` must not match empty text."""

    def locate_matches(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        strides = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        ends = let(
            strides,
            lambda lengths: F.zip_with(
                exclusive_scan(lengths, lambda acc, x: acc + x),
                lengths,
                lambda a, b: a + b,
            ),
        )
        return F.zip_with(
            values,
            F.when(F.size(values) > 0, ends).otherwise(F.array().cast("array<int>")),
            to_span,
        )

    def to_span(value: Column, end: Column) -> Column:
        return F.struct(
            (end - F.length(value)).alias("start"),
            end.alias("end"),
            value.alias("value"),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def between(text: Column, spans: Column) -> Column:
    """Return the text segments before each span and after the last one. ``spans`` must be sorted but may overlap."""
    segment_ends = F.array_append(spans["start"], F.length(text))
    segment_starts = exclusive_scan(F.array_append(spans["end"], 0), F.greatest)

    def split_into_segments(chars: Column) -> Column:
        def extract_segment(start: Column, end: Column) -> Column:
            return F.array_join(slice_array(chars, start, end - start), "")

        return F.zip_with(segment_starts, segment_ends, extract_segment)

    return F.when(
        F.size(spans) > 0, let(F.split(text, ""), split_into_segments)
    ).otherwise(F.array(text))


def replace(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with its ``replacement``. ``spans`` must be sorted but may overlap."""
    return F.array_join(
        F.zip_with(
            between(text, spans),
            spans["replacement"],
            lambda a, b: F.concat_ws("", a, b),
        ),
        "",
    )


def _last(items: Column) -> Column:
    return F.element_at(items, -1)
