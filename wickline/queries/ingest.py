"""Queries for ingesting candle files and broker responses and maintaining the candle store."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.functions.intervals import choose_intervals
from wickline.operators import requests
from wickline.operators.bars import deduplicate_bars, recent_bars
from wickline.plans import ingest
from wickline.queries import (
    AS_OF,
    BACKFILL_INTERVALS,
    workspace_with_store,
    workspace_with_store_and_feed,
)
from wickline.schemas import BAR, CANDLE, FEED, SERIES
from wickline.sources import candle_csv
from wickline.sources.candle_responses import flatten_candles, with_validation_verdict
from wickline.sources.inputs import Inputs
from wickline.sources.workspace import Workspace


def candle_csv_import(spark: SparkSession, folder: str) -> DataFrame:
    """Import all valid candle CSV files and return the typed rows."""
    inputs = Inputs(spark, folder)
    lines = candle_csv.split_file_lines(inputs["candle_files"], inputs.durations())
    return ingest.import_candle_files(Workspace.temporary(spark), lines)


def candle_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Report each candle file's series, validation status and last end time."""
    inputs = Inputs(spark, folder)
    return candle_csv.summarize_files(
        candle_csv.split_file_lines(inputs["candle_files"], inputs.durations())
    )


def candle_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the store to one CSV file per series and read the exported rows back."""
    export_path = Workspace.temporary(spark).path("export")
    candle_csv.write_candle_files(
        deduplicate_bars(Inputs(spark, folder)["candles"]), export_path
    )
    parsed = candle_csv.parse_lines(
        candle_csv.read_folder_lines(spark, export_path, durations=None)
    )
    return parsed.where("reason IS NULL").select(
        *SERIES, "file_name", "line_no", *CANDLE
    )


def payload_schema_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each candle response for merging and report any rejection reason."""
    return ingest.validate_responses(
        Workspace.temporary(spark), Inputs(spark, folder).distinct_responses()
    )


def payload_candles_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten well-formed responses into one typed row per candle, keeping every version received."""
    flattened = flatten_candles(
        with_validation_verdict(Inputs(spark, folder).distinct_responses())
    )
    return flattened.where(F.col("pos").isNotNull()).select(
        "payload_id", "pos", *FEED, "fetched_at", *CANDLE
    )


def feed_latest_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each candle received from the broker."""
    return ingest.build_feed(
        Workspace.temporary(spark), Inputs(spark, folder)["candle_payloads"]
    ).drop("fetched_at")


def backfill_request_plan(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the time range to request for each catalog symbol and interval with no stored series."""
    inputs = Inputs(spark, folder)
    return requests.plan_backfill(
        inputs["symbol_catalog"], inputs["candles"], now, inputs.durations()
    )


def update_request_plan(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the time range to request to bring each stored series up to date."""
    inputs = Inputs(spark, folder)
    plan = requests.plan_update(
        recent_bars(inputs["candles"]), inputs["symbol_catalog"], now
    )
    return plan.where(F.col("symbol_id").isNotNull())


def candle_store_compact(spark: SparkSession, folder: str) -> DataFrame:
    """Return the store compacted to the latest version of each bar."""
    return (
        workspace_with_store(Inputs(spark, folder)).store.read().select(*BAR, "row_id")
    )


def candle_backfill(
    spark: SparkSession,
    folder: str,
    now: datetime = AS_OF,
    intervals: Sequence[str] = BACKFILL_INTERVALS,
) -> DataFrame:
    """Backfill missing series and return the bars added to the store."""
    inputs = Inputs(spark, folder)
    selected_intervals = choose_intervals(intervals, inputs.durations())
    workspace = workspace_with_store_and_feed(inputs)
    return ingest.backfill(
        workspace,
        inputs["symbol_catalog"],
        inputs["candle_payloads"],
        selected_intervals,
        now,
    ).select(*BAR)


def candle_update(spark: SparkSession, folder: str, now: datetime = AS_OF) -> DataFrame:
    """Incrementally update every series and return the store, labeling each bar as fetched or previously stored."""
    inputs = Inputs(spark, folder)
    workspace = workspace_with_store_and_feed(inputs)
    ingest.update(workspace, inputs["symbol_catalog"], inputs["candle_payloads"], now)
    origin = F.when(F.col("payload_id").isNull(), "stored").otherwise("fetched")
    return workspace.store.read().select(*BAR, origin.alias("origin"))


def candle_upsert_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the broker's new and corrected candles into the store and return the changes."""
    inputs = Inputs(spark, folder)
    workspace = workspace_with_store_and_feed(inputs)
    return ingest.apply_corrections(
        workspace, inputs["symbol_catalog"], inputs["candle_payloads"]
    )


def candle_merge_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct union of stored and fetched candles, keeping every revision."""
    inputs = Inputs(spark, folder)
    workspace = Workspace.temporary(spark)
    return ingest.merge_revisions(
        workspace,
        inputs["candles"],
        inputs["symbol_catalog"],
        inputs["candle_payloads"],
    )


def candle_range_fetch(spark: SparkSession, folder: str) -> DataFrame:
    """Return the recent candles for each user fetch request."""
    inputs = Inputs(spark, folder)
    workspace = Workspace.temporary(spark)
    return ingest.fetch_ranges(
        workspace,
        inputs["fetch_requests"],
        inputs["candle_payloads"],
        inputs.durations(),
    )


def series_download_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite each requested series with a fresh download and return the store."""
    inputs = Inputs(spark, folder)
    workspace = workspace_with_store_and_feed(inputs)
    ingest.download_series(
        workspace,
        inputs["fetch_requests"],
        inputs["candle_payloads"],
        inputs.durations(),
    )
    return workspace.store.read().select(*BAR, "request_id")
