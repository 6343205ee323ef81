"""Jobs that train models on each run and output predicted bands, signals and alerts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.intervals import DURATIONS, Durations
from wickline.functions.text import report_title
from wickline.models.bands import fit_predict_holdout_bands, build_model_input
from wickline.operators.bars import catalog_by_symbol, series_from_bars
from wickline.operators.features import trailing_features, filter_trainable_series
from wickline.operators.requests import validate_requests
from wickline.operators.series import Series
from wickline.operators.signals import (
    latest_checks,
    with_signal_flags,
    with_naive_forecast,
)
from wickline.plans.ingest import fetch_ranges
from wickline.schemas import BAND, FEED, LABELS, SERIES
from wickline.session import materialize
from wickline.settings import Strategy
from wickline.sources.table import Table
from wickline.sources.workspace import Workspace

HOURLY_CHECK = ("symbol", "ts", *LABELS, "pred_high", "pred_low", "alert", "payload")

_ALERT_DDL = "symbol string, ts timestamp, target_ts timestamp, next_low double, pred_low double, payload string"


def to_hourly_strategy(strategy: Strategy) -> Strategy:
    """Return a copy of ``strategy`` with the zero-filled RSI used for hourly series."""
    return replace(
        strategy, indicators=replace(strategy.indicators, rsi_zero_filled=True)
    )


def alert_table(workspace: Workspace, name: str = "alerts") -> Table:
    """Return the alert outbox table, which holds one message per symbol and target hour."""
    return workspace.table(name, _ALERT_DDL, key=["symbol", "target_ts"])


def _hourly_band_table(workspace: Workspace) -> Table:
    return workspace.table("hourly_bands", key=["symbol", "ts"], group=["symbol"])


def read_hourly_checks(
    workspace: Workspace, strategy: Strategy = Strategy()
) -> DataFrame:
    """Return the latest hourly check for each symbol across all runs."""
    return latest_checks(
        _hourly_band_table(workspace).read(), strategy.margin_bp
    ).select(*HOURLY_CHECK)


def _predict_holdout_bands(
    series: Series, strategy: Strategy
) -> tuple[DataFrame, DataFrame]:
    """Return the model input and its holdout rows with predicted bands."""
    model_input = build_model_input(series, strategy, bands_only=True)
    return model_input, fit_predict_holdout_bands(model_input, series.keys, strategy)


def _find_skipped_series(
    expected: DataFrame,
    model_input: DataFrame,
    reported: DataFrame,
    keys: Sequence[str],
) -> DataFrame:
    """Return the ``expected`` series missing from ``reported``.

    The reason is ``too_short`` if the series is also missing from ``model_input``, and ``failed`` otherwise.
    """

    def tag_stage(stage: int, df: DataFrame) -> DataFrame:
        return df.selectExpr(*keys, f"{stage} AS stage")

    stages_by_series = (
        tag_stage(0, expected)
        .union(tag_stage(1, model_input))
        .union(tag_stage(2, reported))
        .groupBy(*keys)
    )
    reasons = stages_by_series.agg(
        F.expr(
            "CASE max(stage) WHEN 0 THEN 'too_short' WHEN 1 THEN 'failed' END AS reason"
        )
    )
    return reasons.where("reason IS NOT NULL")


def write_band_report(
    workspace: Workspace,
    series: Series,
    catalog: DataFrame,
    strategy: Strategy = Strategy(),
) -> DataFrame:
    """Write each catalogued series' actual and predicted holdout bands, signal flags and title to ``report``."""
    metadata = catalog_by_symbol(catalog, "requested", "description")
    model_input, bands = _predict_holdout_bands(
        series.among(metadata.select("symbol")), strategy
    )
    report_rows = bands.join(metadata, "symbol").select(
        *SERIES, *BAND, report_title("description", "symbol").alias("title")
    )
    report = workspace.table("report", key=[*SERIES, "ts"]).replace(report_rows)

    skipped = _find_skipped_series(series.members, model_input, report, SERIES).join(
        metadata, "symbol", "left"
    )
    reason = F.when(F.col("requested").isNull(), "no_metadata").otherwise(
        F.col("reason")
    )
    workspace.reject("report", skipped.select(*SERIES, reason.alias("reason")))
    return report


def raise_hourly_alerts(
    workspace: Workspace, hourly_series: Series, strategy: Strategy = Strategy()
) -> DataFrame:
    """Check each symbol's latest hour against its predicted band, and append buy signals to ``alerts`` idempotently.

    Overwrites these symbols' holdout bands in ``hourly_bands``. Returns the check result for each symbol.
    """
    model_input, bands = _predict_holdout_bands(
        hourly_series, to_hourly_strategy(strategy)
    )
    bands = _hourly_band_table(workspace).swap(
        bands.select("symbol", *BAND, "row_no", "series_rows")
    )
    checks = latest_checks(bands, strategy.margin_bp).select(*HOURLY_CHECK)
    with workspace.rejecting(
        "hourly_bands",
        _find_skipped_series(
            hourly_series.members, model_input, bands, hourly_series.keys
        ),
    ):
        alert_table(workspace).append_missing(checks.where("alert"))
    return checks


def raise_baseline_alerts(
    workspace: Workspace, hourly_series: Series, strategy: Strategy = Strategy()
) -> DataFrame:
    """Like :func:`raise_hourly_alerts`, but use the previous hour as the forecast and append to ``baseline_alerts``."""
    features = filter_trainable_series(
        trailing_features(
            hourly_series, to_hourly_strategy(strategy).indicators
        ).rows(),
        strategy,
    )
    checks = latest_checks(
        with_signal_flags(with_naive_forecast(features), strategy.margin_bp),
        strategy.margin_bp,
    )
    checks = materialize(checks.select(*HOURLY_CHECK).drop("next_high", "pred_high"))
    alert_table(workspace, "baseline_alerts").append_missing(checks.where("alert"))
    return checks


def predict_requests(
    workspace: Workspace,
    requests: DataFrame,
    responses: DataFrame,
    durations: Durations = DURATIONS,
    strategy: Strategy = Strategy(),
) -> DataFrame:
    """Write bands predicted from each request's recent candles to ``request_bands``. Needs no store or catalog."""
    keys = ["request_id", *FEED]
    fetched = materialize(fetch_ranges(workspace, requests, responses, durations))
    model_input, bands = _predict_holdout_bands(
        series_from_bars(fetched, keys), strategy
    )
    report = workspace.table("request_bands", key=["request_id", "ts"]).replace(
        bands.select(*keys, *BAND)
    )
    valid_requests = validate_requests(requests, durations).where(
        F.col("reason").isNull()
    )
    workspace.reject(
        "request_bands", _find_skipped_series(valid_requests, model_input, report, keys)
    )
    return report
