"""Predefined queries. Each takes a session and a folder of input tables, and returns a DataFrame.

Queries that run a job use a fresh temporary workspace, so the input folder is never modified.
Each module's ``*_sql.py`` counterpart holds the DuckDB reference SQL used to test queries with exact results.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import SparkSession

from wickline.operators.bars import series_from_candles
from wickline.operators.series import Series
from wickline.plans.ingest import load_history, ingest_new_responses
from wickline.session import meanwhile
from wickline.sources.inputs import Inputs
from wickline.sources.workspace import Workspace

# Fixed default for "now", so that query results are reproducible.
AS_OF = datetime(2024, 3, 15, 19, tzinfo=UTC)

BACKFILL_INTERVALS = ("OneMinute", "ThreeMinutes", "FiveMinutes", "FifteenMinutes")


def load_stored_series(spark: SparkSession, folder: str) -> Series:
    """Load all series from the folder's ``candles`` table."""
    return series_from_candles(Inputs(spark, folder)["candles"])


def workspace_with_store(inputs: Inputs) -> Workspace:
    """Create a temporary workspace with the input history loaded into its candle store."""
    workspace = Workspace.temporary(inputs.spark)
    load_history(workspace, inputs["candles"])
    return workspace


def workspace_with_store_and_feed(inputs: Inputs) -> Workspace:
    """Create a temporary workspace, concurrently loading the history into its store and the responses into its feed."""
    workspace = Workspace.temporary(inputs.spark)
    with meanwhile(
        inputs.spark, lambda: ingest_new_responses(workspace, inputs["candle_payloads"])
    ):
        load_history(workspace, inputs["candles"])
    return workspace


def workspace_with_catalog(inputs: Inputs) -> Workspace:
    """Create a temporary workspace initialized with the input catalog."""
    workspace = Workspace.temporary(inputs.spark)
    workspace.catalog.replace(inputs["symbol_catalog"])
    return workspace
