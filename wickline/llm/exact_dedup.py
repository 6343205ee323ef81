"""Exact deduplication using most-significant-digit (MSD) radix partitioning.

All documents start in one group. Each pass splits every unresolved group by its members' next bytes (the radix digit).
A group is resolved when it has one member or its texts are exhausted. Equality is therefore based on the actual bytes
rather than a hash, and only the digits needed to distinguish a document from all others are shuffled. The digit width
grows with each pass, so 256 KiB texts need four passes.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.llm.arrays import get_text_array
from wickline.llm.blocks import ROW_LOCATION_COLUMNS, BlockStore, Columns
from wickline.llm.frames import Corpus, id_sort_keys, stage

WHITE_SPACE = " \t\n\x0b\x0c\r"

_DIGIT_GROWTH_FACTOR = 16
_MAX_DIGIT_WIDTH = 4 << 20


def mark_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    ignored: str = WHITE_SPACE,
    first_digit_bytes: int = 64,
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to every row. Filter on ``kept`` to deduplicate.

    Texts are compared after removing the ``ignored`` ASCII characters, so null, empty and blank texts form one group.
    Exactly one row per group is kept, even among identical rows: the one with the most code points in its original
    text, with ties broken by smallest id. ``keep_id`` is that row's id.
    """
    if not ignored.isascii() or first_digit_bytes < 1:
        raise ValueError(
            "only ASCII characters can be ignored, and a digit needs at least one byte"
        )
    corpus = Corpus(docs, id_column, text_column)
    blocks = BlockStore(corpus.rows)
    schema = f"row int, id {corpus.id_type}, chars int, group long, digit binary"

    resolved_dfs = []
    unresolved_df = None
    start = 0
    width = first_digit_bytes
    while unresolved_df is None or not unresolved_df.isEmpty():
        extract_digits = partial(_extract_radix_digits, ignored.encode(), start, width)
        refined_df = _refine_groups(
            (
                blocks.scan(extract_digits, schema)
                if unresolved_df is None
                else blocks.meet(unresolved_df, extract_digits, schema)
            ),
            width,
        )
        resolved_dfs.append(
            refined_df.where("ended").select(
                *ROW_LOCATION_COLUMNS, "keep_id", "group_size", "kept"
            )
        )
        unresolved_df = refined_df.where("NOT ended").select(
            *ROW_LOCATION_COLUMNS, "group"
        )
        start = start + width
        width = min(width * _DIGIT_GROWTH_FACTOR, _MAX_DIGIT_WIDTH)

    return corpus.restore(
        blocks.attach(reduce(DataFrame.unionByName, resolved_dfs)),
        keep_id=F.when(F.col("kept").isNull(), F.col("id")).otherwise(F.col("keep_id")),
        group_size=F.coalesce("group_size", F.lit(1)),
        kept=F.coalesce("kept", F.lit(True)),
    )


def _extract_radix_digits(
    ignored: bytes,
    start: int,
    width: int,
    rows: pa.Table,
    members: pa.Table | None = None,
) -> Columns:
    """Extract the next radix digit for ``members`` of unresolved groups, or for all rows on the first pass."""
    if members is None:
        members = pa.table(
            {"row": np.arange(len(rows)), "group": np.zeros(len(rows), np.int64)}
        )
    rows = rows.select(["id", "text"]).take(members["row"])
    texts = get_text_array(rows)
    return {
        "row": members["row"],
        "id": rows["id"],
        "chars": pc.utf8_length(texts),
        "group": members["group"],
        "digit": [
            text.translate(None, ignored)[start : start + width]
            for text in texts.cast(pa.binary()).to_pylist()
        ],
    }


def _refine_groups(digits_df: DataFrame, width: int) -> DataFrame:
    """Split groups by digit, drop singletons, and label each row with its new group, group size and row to keep.

    Groups are aggregated and joined back rather than collected, so a single group can be arbitrarily large.
    """
    sort_key = F.struct(
        (-F.col("chars")).alias("shortness"), *id_sort_keys(), *ROW_LOCATION_COLUMNS
    )
    subgroups_df = digits_df.groupBy("group", "digit").agg(
        F.count("*").alias("group_size"), F.min(sort_key).alias("best")
    )
    candidates_df = stage(
        subgroups_df.where("group_size > 1").withColumn(
            "branch", F.monotonically_increasing_id()
        )
    )
    return stage(
        digits_df.join(candidates_df, ["group", "digit"]).select(
            *ROW_LOCATION_COLUMNS,
            F.col("branch").alias("group"),
            (F.length("digit") < width).alias("ended"),
            F.col("best.id").alias("keep_id"),
            "group_size",
            F.expr("block = best.block AND row = best.row").alias("kept"),
        )
    )
