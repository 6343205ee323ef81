"""Deduplicate stored candle versions into one current bar per series and start time."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions.numbers import finite_or_null
from wickline.functions.rows import all_present
from wickline.operators.series import Series
from wickline.schemas import BAR, BAR_KEY, DETAILS, PRICES, SERIES, VALUES
from wickline.session import materialize


def has_timestamps() -> Column:
    return all_present(["start_ts", "end_ts"])


def with_finite_values(candles: DataFrame) -> DataFrame:
    return candles.withColumns(_finite_value_columns())


@cache
def _finite_value_columns() -> dict[str, Column]:
    return {column: finite_or_null(F.col(column)) for column in (*PRICES, "vwap")}


def first_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, count: int = 1
) -> DataFrame:
    """Return the first ``count`` rows per key. Spark applies the limit before the shuffle, so hot keys stay small."""
    ranked = df.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by}) AS _rank",
    )
    return ranked.where(f"_rank <= {count}").drop("_rank")


def deduplicate_bars(
    candles: DataFrame, by_series: bool = False, within: Sequence[str] = ()
) -> DataFrame:
    """Keep the entire row with the highest ``row_id`` for each bar, ignoring rows that lack either timestamp.

    Sorting by time first is faster in Spark. ``by_series`` sorts by series first, for callers that need that order
    downstream. If the input is already partitioned by columns shared by all versions of a bar, pass them as
    ``within`` to avoid a shuffle.
    """
    key = BAR_KEY if by_series else ("start_ts", *SERIES)
    return with_finite_values(
        first_n_per_key(candles.where(has_timestamps()), [*key, *within], "row_id DESC")
    )


def recent_bars(candles: DataFrame) -> DataFrame:
    """Apply :func:`deduplicate_bars` to a tail of each series covering its two newest bars and the one that ends last.

    A first pass computes a lower bound for the tail, so older history is never shuffled. The latest start with an even
    hash and the latest with an odd hash are distinct, so they bound the two newest bars. The last stored row is always
    current, and any bar that ends later cannot start more than the maximum bar duration before that row's end.
    """
    timestamped = candles.where(has_timestamps())
    latest_starts = [
        f"coalesce(max(start_ts) FILTER (WHERE pmod(xxhash64(start_ts), 2) = {parity}), min(start_ts))"
        for parity in (0, 1)
    ]
    max_duration = "max(unix_micros(end_ts) - unix_micros(start_ts))"
    start_bound = (
        f"timestamp_micros(unix_micros(max_by(end_ts, row_id)) - {max_duration})"
    )
    cutoffs = timestamped.groupBy(*SERIES).agg(
        F.expr(f"least({', '.join(latest_starts)}, {start_bound}) AS tail_start")
    )
    return deduplicate_bars(
        timestamped.join(materialize(cutoffs), list(SERIES))
        .where("start_ts >= tail_start")
        .drop("tail_start")
    )


def with_start_as_ts(bars: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Select the indicator input columns, renaming ``start_ts`` to ``ts`` and dropping the end time."""
    return bars.selectExpr(*keys, "start_ts AS ts", *VALUES)


def series_from_bars(bars: DataFrame, keys: Sequence[str] = SERIES) -> Series:
    """Build series from bars that are already deduplicated, as in the candle store."""
    return Series.of(with_start_as_ts(bars, keys), keys)


def series_from_candles(candles: DataFrame) -> Series:
    """Build series from raw history, deduplicating bars that have multiple versions."""
    return Series.of(
        candles,
        SERIES,
        lambda df: with_start_as_ts(deduplicate_bars(df, by_series=True)),
    )


def series_marks(bars: DataFrame) -> DataFrame:
    """Return each series' high-water mark, ``last_end``, from which incremental updates resume.

    The output of :func:`recent_bars` is sufficient as input.
    """
    return bars.groupBy(*SERIES).agg(F.max("end_ts").alias("last_end"))


def catalog_by_symbol(catalog: DataFrame, *columns: str) -> DataFrame:
    """Select catalog columns with the requested symbol as the join key, rather than the record's own ticker."""
    return catalog.select(F.col("requested").alias("symbol"), *columns)


def describe_series(bars: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each series' bar count and time range, with its catalog metadata if available."""
    series_stats = bars.groupBy(*SERIES).agg(
        F.count("*").alias("bars"),
        F.min("start_ts").alias("first_start"),
        F.max("end_ts").alias("last_end"),
    )
    metadata = catalog_by_symbol(catalog, "requested", "symbol_id", *DETAILS)
    return series_stats.join(metadata, "symbol", "left").select(
        *series_stats.columns,
        F.col("requested").isNotNull().alias("has_metadata"),
        "symbol_id",
        *DETAILS,
    )


def newest_bars(bars: DataFrame) -> DataFrame:
    """Return each series' latest bar with the change in close from the previous bar."""
    window = Window.partitionBy(*SERIES).orderBy(F.desc("start_ts"))
    last_two = first_n_per_key(bars, SERIES, "start_ts DESC", count=2)
    changes = last_two.select(
        *BAR,
        (F.col("close_px") - F.lead("close_px").over(window)).alias("close_change"),
    )
    return first_n_per_key(changes, SERIES, "start_ts DESC")
