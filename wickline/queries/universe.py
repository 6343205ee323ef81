"""Queries for accounts, watchlists, symbol search and the symbol catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wickline.operators import symbols
from wickline.operators.bars import recent_bars
from wickline.plans import universe
from wickline.queries import workspace_with_catalog
from wickline.sources.inputs import Inputs
from wickline.sources.symbol_records import get_top_search_hits
from wickline.sources.workspace import Workspace


def account_positions_listing(spark: SparkSession, folder: str) -> DataFrame:
    """List positions for every account number, including accounts with no positions or a failed fetch."""
    inputs = Inputs(spark, folder)
    return universe.list_positions(
        Workspace.temporary(spark),
        inputs["account_payloads"],
        inputs["position_payloads"],
    )


def portfolio_watchlist_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the symbols held in any account as a single-line watchlist."""
    inputs = Inputs(spark, folder)
    workspace = Workspace.temporary(spark)
    return universe.export_portfolio(
        workspace, inputs["account_payloads"], inputs["position_payloads"]
    )


def watchlist_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Split each watchlist into trimmed tickers, each with its index in the list."""
    return symbols.split_watchlists(Inputs(spark, folder)["watchlists"])


def watchlist_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve watchlist tickers against the symbol directory to catch unknown or ambiguous ones before downloading."""
    inputs = Inputs(spark, folder)
    return symbols.resolve_tokens(inputs["watchlists"], inputs["symbol_directory"])


def watchlist_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report each watchlist's catalog and store coverage and the oldest high-water mark among its series."""
    inputs = Inputs(spark, folder)
    return symbols.measure_coverage(
        inputs["watchlists"], inputs["symbol_catalog"], recent_bars(inputs["candles"])
    )


def symbol_prefix_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return all listed instruments matching each prefix that users have searched for."""
    inputs = Inputs(spark, folder)
    return symbols.search_symbols(inputs["search_payloads"], inputs["symbol_directory"])


def search_first_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Return the broker's top-ranked instrument for each search term."""
    return get_top_search_hits(Inputs(spark, folder)["search_payloads"])


def symbol_catalog_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the top search hit for each watchlist ticker and return the updated catalog."""
    inputs = Inputs(spark, folder)
    return universe.sync_catalog(
        workspace_with_catalog(inputs), inputs["watchlists"], inputs["symbol_directory"]
    )


def symbol_documents_import(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert symbol documents into the catalog and return the inserted or replaced records."""
    inputs = Inputs(spark, folder)
    return universe.import_symbol_documents(
        workspace_with_catalog(inputs), inputs["symbol_documents"]
    )


def catalog_drift_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Flag catalog records that are retired, renamed, outdated or keyed by a different ticker."""
    inputs = Inputs(spark, folder)
    return symbols.audit_catalog(inputs["symbol_catalog"], inputs["symbol_directory"])
