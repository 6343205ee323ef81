"""Data quality checks on stored history: records that would distort indicators, and gaps from missing downloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions.numbers import integer_divide
from wickline.functions.rows import all_present
from wickline.functions.times import MICROS_PER_SECOND, trading_day
from wickline.operators.arrival import STRETCH, in_stretches, with_overtaker
from wickline.operators.bars import has_timestamps, with_finite_values
from wickline.schemas import BAR_KEY, PRICES, SERIES, VALUES
from wickline.session import materialize


def _is_invalid_bar() -> Column:
    return (
        (F.col("end_ts") <= F.col("start_ts"))
        | (F.col("volume") < 0)
        | (F.least(*PRICES) <= 0)
        | (F.least(*PRICES) < F.col("low_px"))
        | (F.greatest(*PRICES) > F.col("high_px"))
    )


def audit_candles(candles: DataFrame) -> DataFrame:
    """Count, per series, rows that lack timestamps, are superseded or arrived late, and incomplete or invalid bars.

    A row is late if it starts before a previously stored row of the same series.
    """
    checks = {
        "incomplete_bars": ~all_present(VALUES),
        "impossible_bars": _is_invalid_bar(),
    }
    timestamped = with_finite_values(candles.where(has_timestamps())).withColumns(
        checks
    )
    # Nearly every row is a distinct bar, so map-side aggregation would buffer a whole file split for no benefit.
    versions = in_stretches(timestamped, SERIES, "start_ts")
    bars = versions.groupBy(*BAR_KEY, STRETCH).agg(
        F.min("row_id").alias("row_id"),
        F.max("row_id").alias("last_row_id"),
        *[F.max_by(check, "row_id").alias(check) for check in checks],
    )

    # Only the few bars with a late version keep their own row, so the join below can count those versions.
    late_cols = {
        name: F.when(F.expr("last_row_id > overtaker"), F.col(name))
        for name in ("start_ts", "overtaker")
    }
    groups = (
        with_overtaker(bars, SERIES, "start_ts", arrivals=timestamped)
        .withColumns(late_cols)
        .groupBy(*SERIES, *late_cols)
    )
    groups = materialize(
        groups.agg(
            F.count("*").alias("bars"),
            *[F.count_if(check).alias(check) for check in checks],
        )
    )
    joined = candles.join(groups.select(*SERIES, *late_cols), list(BAR_KEY), "left")
    row_counts = joined.groupBy(*SERIES).agg(
        F.count("*").alias("stored_rows"),
        F.count_if(~has_timestamps()).alias("untimed_rows"),
        F.count_if(has_timestamps() & F.expr("row_id > overtaker")).alias("late_rows"),
    )
    bar_counts = groups.groupBy(*SERIES).agg(
        *[F.sum(metric).alias(metric) for metric in ("bars", *checks)]
    )
    superseded = "stored_rows - untimed_rows - bars AS superseded_rows"
    counts = row_counts.join(bar_counts, list(SERIES), "left").fillna(0)
    return counts.selectExpr(
        *SERIES, "stored_rows", "untimed_rows", superseded, "bars", "late_rows", *checks
    )


def find_gaps(bars: DataFrame) -> DataFrame:
    """Return the gap count and the total and longest gap in seconds, for each series and trading day with gaps."""
    day_keys = [*SERIES, "trading_day"]
    previous_end = F.lag("end_ts").over(
        Window.partitionBy(*day_keys).orderBy("start_ts")
    )
    bar_gaps = bars.withColumn("trading_day", trading_day("start_ts"))
    bar_gaps = bar_gaps.withColumn(
        "pause", F.unix_micros("start_ts") - F.unix_micros(previous_end)
    )
    gap_seconds = F.when(
        F.col("pause") > 0, integer_divide(F.col("pause"), MICROS_PER_SECOND)
    )
    daily_stats = bar_gaps.groupBy(*day_keys).agg(
        F.count("*").alias("bars"),
        F.count(gap_seconds).alias("gaps"),
        F.sum(gap_seconds).alias("missing_s"),
        F.max(gap_seconds).alias("longest_s"),
    )
    return daily_stats.where(F.col("gaps") > 0)


def daily_coverage(candles: DataFrame, relative_error: float = 0.02) -> DataFrame:
    """Return the stored row count and a HyperLogLog estimate of distinct symbols per interval and trading day."""
    dated = candles.where(F.col("start_ts").isNotNull())
    return dated.groupBy(
        "bar_interval", trading_day("start_ts").alias("trading_day")
    ).agg(
        F.count("*").alias("stored_rows"),
        F.approx_count_distinct("symbol", relative_error).alias("symbols"),
    )
