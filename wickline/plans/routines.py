"""End-to-end pipelines. Stages run in order and stop at the first failure; rerun a failed pipeline to complete it."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.intervals import ONE_MINUTE, choose_intervals
from wickline.operators.bars import first_n_per_key, series_from_bars
from wickline.operators.rollups import hourly_series_from_bars
from wickline.operators.symbols import split_watchlists
from wickline.plans.ingest import (
    backfill,
    import_candle_files,
    store_imported_candles,
    stored_series,
    update,
)
from wickline.plans.predict import raise_hourly_alerts, write_band_report
from wickline.plans.universe import (
    export_portfolio,
    import_symbol_documents,
    sync_catalog,
)
from wickline.schemas import BAND, SERIES
from wickline.settings import Strategy
from wickline.sources.inputs import Inputs
from wickline.sources.workspace import Workspace


def onboard(
    workspace: Workspace,
    inputs: Inputs,
    now: datetime,
    intervals: Sequence[str] = (ONE_MINUTE,),
    strategy: Strategy = Strategy(),
) -> DataFrame:
    """Run the initial load: sync account holdings to the catalog, backfill the store and write the band report."""
    durations = choose_intervals(intervals, inputs.durations())
    holdings = export_portfolio(
        workspace, inputs["account_payloads"], inputs["position_payloads"]
    )
    portfolio = holdings.selectExpr("'portfolio' AS list_name", "symbol AS list_text")
    sync_catalog(workspace, portfolio, inputs["symbol_directory"])
    catalog = workspace.catalog.read()
    backfill(workspace, catalog, inputs["candle_payloads"], durations, now)
    return write_band_report(
        workspace, series_from_bars(workspace.store.read()), catalog, strategy
    )


def add_tickers(
    workspace: Workspace,
    inputs: Inputs,
    watchlists: DataFrame,
    now: datetime,
    intervals: Sequence[str] = (ONE_MINUTE,),
    strategy: Strategy = Strategy(),
) -> DataFrame:
    """Upsert the tickers in ``watchlists`` into the catalog, backfill missing series and overwrite the band report.

    Returns one row per input ticker and interval, with the latest band of its series. ``outcome`` is ``unknown`` if no
    symbol matches, ``kept`` if the series was already stored, ``loaded`` if it was backfilled, or else ``no_data``.
    """
    keys = list(SERIES)
    durations = choose_intervals(intervals, inputs.durations())
    sync_catalog(workspace, watchlists, inputs["symbol_directory"])
    catalog = workspace.catalog.read()
    existing_series = (
        stored_series(workspace).distinct().withColumn("kept", F.lit(True))
    )
    backfill(workspace, catalog, inputs["candle_payloads"], durations, now)
    report = write_band_report(
        workspace, series_from_bars(workspace.store.read()), catalog, strategy
    )

    tokens = split_watchlists(watchlists).select("token").distinct()
    resolved_tokens = tokens.join(
        catalog.selectExpr("requested AS token", "symbol"), "token", "left"
    )
    requested_series = resolved_tokens.withColumn(
        "bar_interval", F.explode(F.lit(list(durations)))
    )
    bar_counts = workspace.store.read().groupBy(*keys).agg(F.count("*").alias("bars"))
    summary = (
        requested_series.join(existing_series, keys, "left")
        .join(bar_counts, keys, "left")
        .fillna({"bars": 0})
    )
    outcome = "CASE WHEN symbol IS NULL THEN 'unknown' WHEN kept THEN 'kept' ELSE if(bars > 0, 'loaded', 'no_data') END"
    latest_bands = summary.join(
        first_n_per_key(report, SERIES, "ts DESC"), keys, "left"
    )
    return latest_bands.selectExpr(
        "token", "bar_interval", "symbol", f"{outcome} AS outcome", "bars", *BAND
    )


def import_and_report(
    workspace: Workspace,
    candle_lines: DataFrame,
    documents: DataFrame,
    strategy: Strategy = Strategy(),
) -> DataFrame:
    """Run the initial load from existing candle files and symbol documents, then write the band report."""
    import_symbol_documents(workspace, documents)
    store_imported_candles(workspace, import_candle_files(workspace, candle_lines))
    return write_band_report(
        workspace,
        series_from_bars(workspace.store.read()),
        workspace.catalog.read(),
        strategy,
    )


def update_and_report(
    workspace: Workspace,
    catalog: DataFrame,
    responses: DataFrame,
    now: datetime,
    strategy: Strategy = Strategy(),
) -> DataFrame:
    """Update the store, then retrain every series and overwrite the band report."""
    update(workspace, catalog, responses, now)
    return write_band_report(
        workspace, series_from_bars(workspace.store.read()), catalog, strategy
    )


def update_and_alert(
    workspace: Workspace,
    catalog: DataFrame,
    responses: DataFrame,
    now: datetime,
    interval: str = ONE_MINUTE,
    strategy: Strategy = Strategy(),
) -> DataFrame:
    """Update the store, then roll up ``interval`` bars to hourly bars and raise buy alerts."""
    update(workspace, catalog, responses, now)
    return raise_hourly_alerts(
        workspace, hourly_series_from_bars(workspace.store.read(), interval), strategy
    )
