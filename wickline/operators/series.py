"""Skew-aware window operations on series of any length.

A window over a series runs in a single task, and one symbol may hold a third of the store, so
:class:`Series` counts rows first. Series within the session's row limit are shuffled once and processed
whole. Longer ones are numbered and split into blocks that run in parallel. Dependencies between blocks
are resolved with a few overlapping rows, or with a pass over one summary row per block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.times import DAY, floor_time
from wickline.session import block_rows, materialize, task_count

BLOCK = "_block"
_POSITION = "_position"
_RUNNING_FRAME = "ROWS UNBOUNDED PRECEDING"
_FULL_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"

RowStep = Callable[[DataFrame], DataFrame]
WindowStep = Callable[[DataFrame, str], DataFrame]


@dataclass(frozen=True)
class Series:
    """A collection of time series, each identified by the non-null ``keys`` and ordered by a unique ``ts``.

    ``members`` holds the keys of every input row, so the series can be listed without evaluating any windows.
    """

    keys: tuple[str, ...]
    members: DataFrame
    short: DataFrame
    long: DataFrame | None
    block_size: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        preprocess: RowStep = lambda df: df,
        range_keys: Sequence[str] = (),
    ) -> Series:
        """Split ``df`` into short and long series. Triggers one count job.

        ``preprocess`` converts a series' raw rows to at most as many rows with a unique ``ts``. Passing it here
        keeps it out of the count and lets it reuse the shuffle of the short series. If ``range_keys`` gives an
        ordering of the keys, the short series are range-partitioned in that order.
        """
        keys, members, row_limit = (
            list(keys),
            df.selectExpr(*keys),
            block_rows(df.sparkSession),
        )
        # Keep blocks well under the limit, since hash partitioning puts several of them in one task.
        block_size = math.ceil(row_limit / 5)
        counts = (
            members.groupBy(*keys)
            .count()
            .selectExpr("*", f"count > {row_limit} AS is_long")
        )
        short_row_count, has_long_series = counts.selectExpr(
            "sum(if(is_long, 0, count))", "any(is_long)"
        ).first()
        num_partitions = task_count(
            df.sparkSession, short_row_count or 0, least=4_000, usual=150_000
        )

        def repartition(short_df: DataFrame) -> DataFrame:
            return (
                short_df.repartitionByRange(num_partitions, *range_keys)
                if range_keys
                else short_df.repartition(num_partitions, *keys)
            )

        if not has_long_series:
            return cls(
                tuple(keys), members, preprocess(repartition(df)), None, block_size
            )

        long_keys = materialize(counts.where("is_long").select(*keys))
        short = preprocess(repartition(df.join(long_keys, keys, "left_anti")))
        long = preprocess(df.join(long_keys, keys, "left_semi"))
        daily_blocks = long.withColumns(
            {BLOCK: floor_time("ts", DAY), "_item": F.lit(True)}
        )
        numbered = _rank_across_blocks(daily_blocks, keys).selectExpr(
            *long.columns, f"row_no - 1 AS {_POSITION}"
        )
        return cls(
            tuple(keys),
            members,
            short,
            _with_block_id(materialize(numbered), block_size),
            block_size,
        )

    def rows(self) -> DataFrame:
        if self.long is None:
            return self.short
        return self.short.unionByName(self.long.drop(BLOCK, _POSITION))

    def map(self, transform: RowStep) -> Series:
        """Apply a row-wise transform. It may drop rows only if no window operation follows."""
        return replace(
            self,
            short=transform(self.short),
            long=None if self.long is None else transform(self.long),
        )

    def among(self, keys_df: DataFrame) -> Series:
        """Filter to the series that match a row of ``keys_df``, whose columns are a subset of the keys."""
        return self.map(lambda df: df.join(keys_df, keys_df.columns, "left_semi"))

    def windowed(
        self, transform: WindowStep, before: int = 0, after: int = 0
    ) -> Series:
        """Apply a transform that adds window columns over at most ``before`` preceding and ``after`` following rows.

        The transform receives the DataFrame and the ``PARTITION BY ... ORDER BY ...`` clause to use.
        """
        short = transform(self.short, _window_spec(self.keys))
        if self.long is None:
            return replace(self, short=short)

        def block_id_at(offset: int) -> str:
            return f"greatest({_POSITION} + {offset}, 0) div {self.block_size}"

        overlapping = self.long.withColumn(
            BLOCK,
            F.expr(f"explode(sequence({block_id_at(-after)}, {block_id_at(before)}))"),
        )
        transformed = transform(overlapping, _window_spec([*self.keys, BLOCK]))
        return replace(
            self, short=short, long=transformed.where(f"{BLOCK} = {block_id_at(0)}")
        )

    def ranked(self, condition: str, item_expr: str) -> Series:
        """Rank each row against the rows matching ``condition`` across its entire series.

        Adds ``row_no``, the running count of matching rows; ``series_rows``, their total count; and ``next_item``,
        the value of ``item_expr`` on the next matching row.
        """
        marked = self.map(
            lambda df: df.selectExpr(
                "*", f"if({condition}, {item_expr}, NULL) AS _item"
            )
        )
        short = _rank_within_partition(marked.short, self.keys)
        long = (
            None if marked.long is None else _rank_across_blocks(marked.long, self.keys)
        )
        return replace(self, short=short, long=long).map(lambda df: df.drop("_item"))

    def with_extremes(self, **exprs: str) -> Series:
        """Add ``NAME_min`` and ``NAME_max``, the minimum and maximum of each named expression over the whole series."""
        agg_specs = {
            f"{name}_{func}": (func, expr)
            for name, expr in exprs.items()
            for func in ("min", "max")
        }
        over = f"OVER ({_window_spec(self.keys)} {_FULL_FRAME})"
        short = self.short.selectExpr(
            "*",
            *[
                f"{func}({expr}) {over} AS {name}"
                for name, (func, expr) in agg_specs.items()
            ],
        )
        if self.long is None:
            return replace(self, short=short)
        block_keys, over = [
            *self.keys,
            BLOCK,
        ], f"OVER ({_window_spec(self.keys, BLOCK)} {_FULL_FRAME})"
        block_aggs = [
            F.expr(f"{func}({expr}) AS {name}")
            for name, (func, expr) in agg_specs.items()
        ]
        series_aggs = [
            f"{func}({name}) {over} AS {name}" for name, (func, _) in agg_specs.items()
        ]
        summaries = (
            self.long.groupBy(*block_keys)
            .agg(*block_aggs)
            .selectExpr(*block_keys, *series_aggs)
        )
        return replace(
            self, short=short, long=self.long.join(summaries, block_keys, "left")
        )

    def only_ranked(self, condition: str) -> Series:
        """Filter to the rows counted by :meth:`ranked`, so that later windows treat them as consecutive."""
        filtered = self.map(lambda df: df.where(condition))
        if filtered.long is None:
            return filtered
        return replace(
            filtered,
            long=_with_block_id(
                filtered.long.withColumn(_POSITION, F.expr("row_no - 1")),
                self.block_size,
            ),
        )


def _window_spec(keys: Sequence[str], order_by: str = "ts") -> str:
    return f"PARTITION BY {', '.join(keys)} ORDER BY {order_by}"


def _with_block_id(df: DataFrame, block_size: int) -> DataFrame:
    return df.withColumn(BLOCK, F.expr(f"{_POSITION} div {block_size}"))


def _rank_within_partition(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    window = _window_spec(keys)
    return df.selectExpr(
        "*",
        f"count(_item) OVER ({window} {_RUNNING_FRAME}) AS row_no",
        f"count(_item) OVER ({window} {_FULL_FRAME}) AS series_rows",
        f"lead(_item) IGNORE NULLS OVER ({window}) AS next_item",
    )


def _rank_across_blocks(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    block_keys = [*keys, BLOCK]
    window = _window_spec(keys, BLOCK)
    summaries = df.groupBy(*block_keys).agg(
        F.expr("count(_item) AS items"),
        F.expr("min_by(_item, ts) FILTER (WHERE _item IS NOT NULL) AS first_item"),
    )
    block_context = summaries.selectExpr(
        *block_keys,
        f"sum(items) OVER ({window} {_RUNNING_FRAME}) - items AS _earlier",
        f"sum(items) OVER ({window} {_FULL_FRAME}) AS _total",
        f"lead(first_item) IGNORE NULLS OVER ({window}) AS _later",
    )
    series_level_cols = {
        "row_no": F.expr("row_no + _earlier"),
        "series_rows": F.expr("_total"),
        "next_item": F.expr("coalesce(next_item, _later)"),
    }
    ranked = _rank_within_partition(df, block_keys).join(
        block_context, block_keys, "left"
    )
    return ranked.withColumns(series_level_cols).drop("_earlier", "_total", "_later")
