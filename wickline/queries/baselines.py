"""Signals and error metrics for the naive (no-change) forecast, the baseline for evaluating models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wickline.operators import signals
from wickline.operators.features import (
    HOLDOUT,
    in_split,
    trailing_features,
    filter_trainable_series,
)
from wickline.operators.rollups import hourly_series_from_candles
from wickline.plans.predict import raise_baseline_alerts
from wickline.queries import load_stored_series
from wickline.schemas import SERIES
from wickline.sources.inputs import Inputs
from wickline.sources.workspace import Workspace


def _baseline_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return signals.with_naive_forecast(
        filter_trainable_series(
            trailing_features(load_stored_series(spark, folder)).rows()
        )
    )


def baseline_band_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Return holdout bars that broke out of the previous bar's range, with the indicators at that time."""
    signal_rows = signals.baseline_signals(
        trailing_features(load_stored_series(spark, folder)).rows()
    )
    context_columns = ("close_px", "rsi", "upper_bb", "lower_bb")
    return signal_rows.select(
        *SERIES, "ts", "side", "target_ts", "actual", "predicted", *context_columns
    )


def baseline_hourly_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each symbol's latest hourly low fell far enough below the previous low to trigger an alert."""
    return raise_baseline_alerts(
        Workspace.temporary(spark),
        hourly_series_from_candles(Inputs(spark, folder)["candles"]),
    )


def baseline_error_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the naive forecast's holdout and cross-validation errors per series."""
    return signals.forecast_errors(_baseline_forecast(spark, folder))


def breach_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Count signals per interval at several margins, to help tune the threshold."""
    return signals.sweep_margins(
        _baseline_forecast(spark, folder).where(in_split(HOLDOUT))
    )


def signal_follow_through(spark: SparkSession, folder: str) -> DataFrame:
    """Compute forward returns to show whether prices rose after buy signals and fell after sell signals."""
    return signals.compute_forward_returns(
        trailing_features(load_stored_series(spark, folder))
    )
