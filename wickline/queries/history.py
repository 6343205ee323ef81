"""Summary, data quality and rollup queries over the stored candle history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wickline.operators import quality, rollups
from wickline.operators.bars import (
    deduplicate_bars,
    describe_series,
    newest_bars,
    recent_bars,
)
from wickline.operators.profiles import move_quantiles
from wickline.queries import load_stored_series
from wickline.sources.inputs import Inputs


def _load_bars(spark: SparkSession, folder: str) -> DataFrame:
    return deduplicate_bars(Inputs(spark, folder)["candles"])


def series_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stored series with its time range and catalog record."""
    return describe_series(
        _load_bars(spark, folder), Inputs(spark, folder)["symbol_catalog"]
    )


def latest_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest bar of each series and the change in its close."""
    return newest_bars(recent_bars(Inputs(spark, folder)["candles"]))


def candle_quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit each series for duplicate, late, incomplete and invalid candles."""
    return quality.audit_candles(Inputs(spark, folder)["candles"])


def candle_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps within trading days, which indicators silently ignore."""
    return quality.find_gaps(_load_bars(spark, folder))


def approx_active_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct symbol count per day and interval. A drop suggests missed downloads."""
    return quality.daily_coverage(Inputs(spark, folder)["candles"])


def approx_move_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of bar-to-bar changes in highs and lows, to show how rare a breach is."""
    return move_quantiles(load_stored_series(spark, folder))


def hourly_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up each symbol's minute candles to hourly bars."""
    return rollups.roll_up_hours(rollups.filter_by_interval(_load_bars(spark, folder)))


def intraday_interval_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Derive all coarser intraday intervals from minute candles instead of downloading them."""
    inputs = Inputs(spark, folder)
    return rollups.roll_up_intraday_candles(inputs["candles"], inputs.durations())


def calendar_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Build daily, weekly, monthly and yearly bars on the exchange's calendar."""
    return rollups.roll_up_calendar(_load_bars(spark, folder))


def rollup_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Find mismatches between stored intraday series and rollups of the same symbol's minute candles."""
    return rollups.reconcile_rollups(
        _load_bars(spark, folder), Inputs(spark, folder).durations()
    )
