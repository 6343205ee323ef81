"""Jobs that maintain the symbol universe: the portfolio watchlist and the symbol catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.operators.holdings import (
    account_positions,
    held_symbols,
    find_invalid_accounts,
)
from wickline.operators.symbols import catalog_records, with_upsert_outcome
from wickline.schemas import INSTRUMENT
from wickline.session import materialize
from wickline.sources.symbol_records import parse_symbol_documents
from wickline.sources.text_files import read_whole_files, write_files
from wickline.sources.workspace import Workspace

PORTFOLIO_FILE = "portfolio.csv"


def read_watchlists(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of single-line watchlists, naming each after its file."""
    return read_whole_files(spark, folder, "list_name", "list_text")


def list_positions(
    workspace: Workspace, account_responses: DataFrame, position_responses: DataFrame
) -> DataFrame:
    """Return each account's positions. Invalid account lists and accounts without a number are recorded as rejected."""
    workspace.reject("accounts", find_invalid_accounts(account_responses))
    return account_positions(account_responses, position_responses)


def export_portfolio(
    workspace: Workspace, account_responses: DataFrame, position_responses: DataFrame
) -> DataFrame:
    """Save the held symbols as one CSV line in the workspace's ``watchlists``, and return them."""
    holdings = materialize(
        held_symbols(account_positions(account_responses, position_responses))
    )
    csv_options = {
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    csv_fields = holdings.select(
        F.to_csv(F.struct("symbol"), csv_options).alias("text")
    )
    if holdings.isEmpty():
        csv_fields = workspace.spark.createDataFrame([("",)], "text string")
    output_rows = csv_fields.withColumn("file_name", F.lit(PORTFOLIO_FILE))
    write_files(
        output_rows,
        F.col("text"),
        workspace.path("watchlists"),
        ["text"],
        separator=",",
    )
    return holdings


def sync_catalog(
    workspace: Workspace, watchlists: DataFrame, symbol_directory: DataFrame
) -> DataFrame:
    """Upsert each watchlist ticker's first search result, and return the catalog with each record's ``outcome``."""
    catalog = workspace.catalog
    previous_catalog = catalog.read()
    outcomes = with_upsert_outcome(
        catalog.upsert(catalog_records(watchlists, symbol_directory)).select(
            "requested"
        ),
        previous_catalog,
    )
    return (
        catalog.read().join(outcomes, "requested", "left").fillna({"outcome": "kept"})
    )


def import_symbol_documents(workspace: Workspace, documents: DataFrame) -> DataFrame:
    """Upsert valid documents into the catalog and reject the rest. Returns the upserted records."""
    catalog = workspace.catalog
    previous_catalog = catalog.read()
    parsed = parse_symbol_documents(documents)
    is_invalid = F.col("reason").isNotNull()
    workspace.reject(
        "symbol_documents",
        parsed.where(is_invalid).select("file_name", "json_text", "reason"),
    )
    return with_upsert_outcome(
        catalog.upsert(parsed.where(~is_invalid).select("requested", *INSTRUMENT)),
        previous_catalog,
    )
