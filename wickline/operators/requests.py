"""Plan the time ranges to request from the broker, and serve those ranges from the landed feed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.intervals import (
    DURATIONS,
    Durations,
    duration_map,
    lookback_start,
    try_duration,
)
from wickline.functions.times import (
    EXCHANGE_ZONE,
    MICROS_PER_SECOND,
    add_seconds,
    timestamp_literal,
    format_iso_timestamp,
)
from wickline.operators.bars import catalog_by_symbol, series_marks
from wickline.operators.symbols import catalog_symbols
from wickline.schemas import FEED, SERIES

# Lookback for each request type, in intervals of elapsed time.
BACKFILL_BARS = 100_000
DOWNLOAD_BARS = 20_000
FETCH_BARS = 2_000

_BUCKETS_PER_RANGE = 32


def _in_range() -> Column:
    return F.expr("start_ts >= range_start AND start_ts < range_end")


def _with_formatted_range(plan: DataFrame, zone: str, micros: bool) -> DataFrame:
    formatted_bounds = {
        f"{bound}_text": format_iso_timestamp(F.col(f"range_{bound}"), zone, micros)
        for bound in ("start", "end")
    }
    return plan.select(*SERIES, "symbol_id", "range_start", "range_end").withColumns(
        formatted_bounds
    )


def plan_backfill(
    catalog: DataFrame,
    stored: DataFrame,
    now: datetime,
    durations: Durations = DURATIONS,
    lookback_bars: int = BACKFILL_BARS,
) -> DataFrame:
    """Return the range to request for each catalog symbol and interval in ``durations`` missing from ``stored``."""
    intervals = F.explode(F.map_keys(duration_map(durations)))
    expected = catalog_symbols(catalog).withColumn("bar_interval", intervals)
    missing = expected.join(
        stored.select(*SERIES).distinct(), list(SERIES), "left_anti"
    )
    start = lookback_start(
        timestamp_literal(now), try_duration("bar_interval", durations), lookback_bars
    )
    ranges = missing.withColumns(
        {"range_start": start, "range_end": timestamp_literal(now)}
    )
    return _with_formatted_range(ranges, "UTC", micros=False)


def plan_update(bars: DataFrame, catalog: DataFrame, now: datetime) -> DataFrame:
    """Return the range from each series' high watermark to ``now``. ``symbol_id`` is null if the catalog has none."""
    watermarks = series_marks(bars).join(
        catalog_by_symbol(catalog, "symbol_id"), "symbol", "left"
    )
    ranges = watermarks.withColumns(
        {"range_start": F.col("last_end"), "range_end": timestamp_literal(now)}
    )
    return _with_formatted_range(ranges, EXCHANGE_ZONE, micros=True)


def resolve_series_ids(stored: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the stored series with the ``symbol_id`` that identifies them in the feed, dropping those without one."""
    return (
        stored.select(*SERIES)
        .distinct()
        .join(catalog_by_symbol(catalog, "symbol_id").dropna(), "symbol")
    )


def filter_responses(responses: DataFrame, requested: DataFrame) -> DataFrame:
    """Filter responses to the ids and intervals in ``requested`` to avoid parsing the rest."""
    return responses.join(requested.select(*FEED), list(FEED), "left_semi")


def select_planned_candles(plan: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the feed candles within each series' planned range, labelled with that series' symbol."""
    return feed.join(
        plan.select("symbol", *FEED, "range_start", "range_end"), list(FEED)
    ).where(_in_range())


def validate_requests(
    requests: DataFrame, durations: Durations = DURATIONS, named: bool = False
) -> DataFrame:
    """Add a rejection ``reason``, null for valid requests. If ``named``, also require a symbol to store under."""
    reason = F.when(F.col("symbol_id").isNull(), "no_id")
    reason = reason.when(
        try_duration("bar_interval", durations).isNull(), "unknown_interval"
    )
    if named:
        reason = reason.when(F.coalesce("symbol", F.lit("")) == "", "no_symbol")
    return requests.withColumn("reason", reason)


def _time_bucket(ts_col: str, durations: Durations, lookback_bars: int) -> Column:
    """Return the time bucket index for ``ts_col``. The bucket width is a fixed fraction of the lookback."""
    bucket_seconds = (
        F.greatest(try_duration("bar_interval", durations) * lookback_bars, F.lit(1))
        / _BUCKETS_PER_RANGE
    )
    return F.floor(F.unix_micros(ts_col) / (bucket_seconds * MICROS_PER_SECOND))


def with_ranges(
    requests: DataFrame, durations: Durations, lookback_bars: int
) -> DataFrame:
    """Add ``range_start`` and ``range_end``, covering the ``lookback_bars`` intervals before ``requested_at``."""
    start = add_seconds(
        "requested_at", -try_duration("bar_interval", durations) * lookback_bars
    )
    return requests.withColumns(
        {"range_start": start, "range_end": F.col("requested_at")}
    )


def _explode_time_buckets(
    requests: DataFrame, durations: Durations, lookback_bars: int
) -> DataFrame:
    ranges = with_ranges(requests, durations, lookback_bars)
    buckets = F.sequence(
        _time_bucket("range_start", durations, lookback_bars),
        _time_bucket("range_end", durations, lookback_bars),
    )
    return ranges.withColumn("stretch", F.explode(buckets))


def join_requests_to_feed(
    requests: DataFrame,
    feed: DataFrame,
    durations: Durations = DURATIONS,
    lookback_bars: int = FETCH_BARS,
) -> DataFrame:
    """Join each request to the candles that start within ``lookback_bars`` intervals before ``requested_at``.

    Adding the time bucket to the join key prunes most out-of-range pairs, and reduces skew by spreading a
    frequently requested series over many tasks.
    """
    candles = feed.withColumn(
        "stretch", _time_bucket("start_ts", durations, lookback_bars)
    )
    joined = candles.join(
        _explode_time_buckets(requests, durations, lookback_bars), [*FEED, "stretch"]
    )
    return joined.where(_in_range()).drop("stretch", "range_start", "range_end")


def requests_with_candles(
    requests: DataFrame, feed: DataFrame, durations: Durations, lookback_bars: int
) -> DataFrame:
    """Return the requests that :func:`join_requests_to_feed` would match, without joining every candle.

    A range covers at least one boundary of every time bucket it overlaps, so it contains a candle if and only if
    it contains the first or last candle of one of those buckets. The result may contain duplicates.
    """
    by_bucket = feed.groupBy(
        *FEED, _time_bucket("start_ts", durations, lookback_bars).alias("stretch")
    )
    endpoints = by_bucket.agg(
        F.explode(F.array(F.min("start_ts"), F.max("start_ts"))).alias("start_ts")
    )
    joined = _explode_time_buckets(requests, durations, lookback_bars).join(
        endpoints, [*FEED, "stretch"]
    )
    return joined.where(_in_range()).select(*requests.columns)
