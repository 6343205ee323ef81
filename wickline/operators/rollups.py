"""Roll up bars into coarser intervals."""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.intervals import (
    DURATIONS,
    ONE_DAY,
    ONE_MINUTE,
    Durations,
    duration_map,
    try_duration,
)
from wickline.functions.rows import all_present, any_differs
from wickline.functions.times import (
    DAY,
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    add_seconds,
    floor_time,
    trading_day,
)
from wickline.operators.bars import deduplicate_bars, has_timestamps
from wickline.operators.series import RowStep, Series
from wickline.schemas import BAR, BAR_KEY, PRICES, SERIES, VALUES
from wickline.session import bounded_task_count, materialize

SYMBOL = ("symbol",)
_TIME_PARTITION_KEYS = ("symbol", "stretch")
_LOW_32_BITS_MASK = 2**32 - 1


def filter_by_interval(df: DataFrame, interval: str = ONE_MINUTE) -> DataFrame:
    return df.where(F.col("bar_interval") == interval)


def ohlcv_aggregates(order_by: str = "start_ts") -> list[Column]:
    """Return the OHLCV aggregate expressions, which ignore nulls. ``vwap`` is a simple mean, not volume-weighted.

    The high and low 32 bits of the volume are summed separately, so it is null only if the total overflows 64 bits.
    """
    low_sum = f"sum(coalesce(volume, 0L) & {_LOW_32_BITS_MASK})"
    high_sum = f"sum(shiftright(coalesce(volume, 0L), 32)) + shiftright({low_sum}, 32)"
    return [
        F.expr("min(low_px) AS low_px"),
        F.expr("max(high_px) AS high_px"),
        F.expr(
            f"min_by(open_px, {order_by}) FILTER (WHERE open_px IS NOT NULL) AS open_px"
        ),
        F.expr(
            f"max_by(close_px, {order_by}) FILTER (WHERE close_px IS NOT NULL) AS close_px"
        ),
        F.expr(
            f"shiftleft(bigint(try_cast({high_sum} AS int)), 32) | ({low_sum} & {_LOW_32_BITS_MASK}) AS volume"
        ),
        F.expr("avg(vwap) AS vwap"),
        F.expr("count(*) AS bars"),
    ]


def closing_hour() -> Column:
    """Truncate ``end_ts`` to the UTC hour, so a bar ending at 10:00 is the first bar of hour 10:00."""
    return floor_time("end_ts", SECONDS_PER_HOUR).alias("ts")


def _hour_sort_key() -> str:
    """Return a numeric key that orders an hour's bars by end, then start. A struct would make Spark sort all bars."""
    end_offset = f"coalesce(pmod(unix_micros(end_ts), {SECONDS_PER_HOUR * MICROS_PER_SECOND}), 0)"
    return f"cast({end_offset} AS decimal(10)) * {2**64} + coalesce(unix_micros(start_ts), {-(2**63)})"


def roll_up_hours(bars: DataFrame, incomplete: bool = False) -> DataFrame:
    """Roll up bars of a single interval to hourly bars. Hours with a null value are dropped unless ``incomplete``."""
    hourly_bars = bars.groupBy("symbol", closing_hour()).agg(
        *ohlcv_aggregates(_hour_sort_key())
    )
    return hourly_bars if incomplete else hourly_bars.where(all_present(VALUES))


def hourly_series_from_bars(bars: DataFrame, interval: str = ONE_MINUTE) -> Series:
    """Build hourly series in one scan. Partial aggregation means hourly rows are shuffled instead of input bars."""
    hourly_bars = materialize(
        roll_up_hours(filter_by_interval(bars, interval), incomplete=True).drop("bars")
    )
    return replace(
        Series.of(hourly_bars.where(all_present(VALUES)), SYMBOL),
        members=hourly_bars.select(*SYMBOL),
    )


def hourly_series_from_candles(
    candles: DataFrame, interval: str = ONE_MINUTE
) -> Series:
    source = filter_by_interval(candles, interval)
    return Series.of(
        source, SYMBOL, lambda df: roll_up_hours(deduplicate_bars(df)).drop("bars")
    )


def intraday_rollup_durations(durations: Durations) -> Durations:
    return {name: seconds for name, seconds in durations.items() if 60 < seconds < DAY}


def roll_up_intraday(
    bars: DataFrame,
    durations: Durations = DURATIONS,
    preprocess: RowStep = lambda df: df,
) -> DataFrame:
    """Roll up minute bars to every interval between a minute and a day. Triggers one count job.

    With sparse trading, each minute can create a bucket in every interval, so partitions are sized for that worst case.
    ``preprocess`` converts raw rows to bars after the shuffle.
    """
    target_durations = intraday_rollup_durations(durations)
    minute_bars = filter_by_interval(bars)
    num_partitions = bounded_task_count(
        bars.sparkSession, minute_bars.count() * len(target_durations)
    )
    minute_bars = preprocess(
        _partition_by_time(minute_bars, target_durations).repartition(
            num_partitions, *_TIME_PARTITION_KEYS
        )
    )
    return _roll_up_to_targets(
        minute_bars.withColumn("targets", F.map_keys(duration_map(target_durations))),
        target_durations,
    ).drop("stretch")


def roll_up_intraday_candles(
    candles: DataFrame, durations: Durations = DURATIONS
) -> DataFrame:
    """Apply :func:`roll_up_intraday` to raw candle history, reusing its shuffle for deduplication."""
    return roll_up_intraday(
        candles.where(has_timestamps()),
        durations,
        lambda df: deduplicate_bars(df, within=["stretch"]),
    )


def _partition_by_time(bars: DataFrame, durations: Durations) -> DataFrame:
    """Add a time partition key. No bucket crosses a multiple of the durations' LCM, so one shuffle is enough."""
    return bars.withColumn(
        "stretch", floor_time("start_ts", math.lcm(*durations.values()))
    )


def _roll_up_to_targets(minute_bars: DataFrame, durations: Durations) -> DataFrame:
    """Roll up each minute bar to the intervals listed in its ``targets``, within its time partition."""
    bucket_seconds = try_duration("bar_interval", durations)
    exploded = minute_bars.withColumn("bar_interval", F.explode("targets"))
    aggregated = exploded.groupBy(
        *SERIES, "stretch", floor_time("start_ts", bucket_seconds).alias("bucket")
    ).agg(*ohlcv_aggregates())
    timestamped = aggregated.withColumns(
        {"start_ts": F.col("bucket"), "end_ts": add_seconds("bucket", bucket_seconds)}
    )
    return timestamped.select(*BAR, "bars", "stretch")


def roll_up_calendar(bars: DataFrame) -> DataFrame:
    """Roll up minute bars to days, and daily bars to weeks (starting Monday), months and years, by exchange date."""

    def period_struct(unit: str) -> Column:
        start = F.col("day") if unit == "day" else F.trunc("day", unit)
        return F.struct(F.lit(unit).alias("period"), start.alias("period_start"))

    multi_day_periods = F.array(
        period_struct("week"), period_struct("month"), period_struct("year")
    )
    periods = F.when(
        F.col("bar_interval") == ONE_MINUTE, F.array(period_struct("day"))
    ).otherwise(multi_day_periods)
    dated = bars.where(F.col("bar_interval").isin(ONE_MINUTE, ONE_DAY)).withColumn(
        "day", trading_day("start_ts")
    )
    grouped = dated.select("*", F.inline(periods)).groupBy(
        "symbol", "period", "period_start"
    )
    return grouped.agg(*ohlcv_aggregates())


def reconcile_rollups(bars: DataFrame, durations: Durations = DURATIONS) -> DataFrame:
    """Count the bars in each stored intraday series that differ from a rollup of the same symbol's minute bars."""
    target_durations = intraday_rollup_durations(durations)
    stored = _partition_by_time(
        bars.where(F.col("bar_interval").isin(list(target_durations))), target_durations
    )
    targets = stored.groupBy(*_TIME_PARTITION_KEYS).agg(
        F.collect_set("bar_interval").alias("targets")
    )
    derived = _roll_up_to_targets(
        _partition_by_time(filter_by_interval(bars), target_durations).join(
            targets, list(_TIME_PARTITION_KEYS)
        ),
        target_durations,
    )
    is_matched = F.col("derived.bars").isNotNull()
    joined = stored.alias("stored").join(
        derived.alias("derived"), list(BAR_KEY), "left"
    )
    return joined.groupBy(*SERIES).agg(
        F.count("*").alias("bars"),
        F.count_if(is_matched).alias("compared"),
        F.count_if(is_matched & any_differs("stored", "derived", PRICES)).alias(
            "price_mismatches"
        ),
        F.count_if(is_matched & any_differs("stored", "derived", ["volume"])).alias(
            "volume_mismatches"
        ),
    )
