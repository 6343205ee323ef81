"""Parse accounts and holdings from the broker's account and position responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.json_values import json_string
from wickline.operators.bars import first_n_per_key
from wickline.sources.json_text import (
    LATEST_FIRST,
    is_successful_response,
    with_response_body,
)


def _parse_account_entries(account_responses: DataFrame) -> DataFrame:
    """Return one row per listed account or unusable response, with a rejection ``reason`` for invalid entries."""
    parsed = with_response_body(
        account_responses, "accounts array<struct<number variant>>"
    )
    entries = parsed.select(
        "payload_id",
        F.when(~is_successful_response(), "http_error")
        .when(F.col("body.accounts").isNull(), "malformed")
        .alias("reason"),
        F.posexplode_outer("body.accounts").alias("pos", "account"),
    )
    account_number = F.nullif(json_string(F.col("account.number")), F.lit(""))
    reason = F.coalesce(
        "reason",
        F.when(F.col("pos").isNotNull() & account_number.isNull(), "no_number"),
    )
    return entries.select(
        "payload_id",
        "pos",
        account_number.alias("account_number"),
        reason.alias("reason"),
    )


def find_invalid_accounts(account_responses: DataFrame) -> DataFrame:
    """Return failed or malformed account responses, and entries in valid responses that lack an account number."""
    entries = _parse_account_entries(account_responses)
    return entries.where(F.col("reason").isNotNull()).drop("account_number").distinct()


def account_positions(
    account_responses: DataFrame, position_responses: DataFrame
) -> DataFrame:
    """Join every account that has an account number to the positions in its latest snapshot.

    An account with no positions keeps one row with null position columns. ``fetched`` is false if the latest
    snapshot is missing or unusable. There is no fallback to an older snapshot, since it may be stale.
    """
    accounts = (
        _parse_account_entries(account_responses)
        .select("account_number")
        .dropna()
        .distinct()
    )
    latest_responses = first_n_per_key(
        position_responses, ["account_number"], LATEST_FIRST
    )
    snapshots = accounts.join(latest_responses, "account_number", "left")
    positions = with_response_body(
        snapshots, "positions array<struct<symbol variant>>"
    ).select(
        "account_number",
        F.col("body.positions").isNotNull().alias("fetched"),
        F.posexplode_outer("body.positions").alias("pos", "position"),
    )
    return positions.select(
        "account_number",
        "pos",
        json_string(F.col("position.symbol")).alias("symbol"),
        "fetched",
    )


def holdings(positions: DataFrame) -> DataFrame:
    """Return the distinct (account, symbol) pairs, excluding null and empty symbols."""
    return (
        positions.where(F.col("symbol") != "")
        .select("account_number", "symbol")
        .distinct()
    )


def held_symbols(positions: DataFrame) -> DataFrame:
    """Count the accounts that hold each symbol."""
    return holdings(positions).groupBy("symbol").agg(F.count("*").alias("accounts"))
