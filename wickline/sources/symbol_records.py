"""Parse JSON instrument records from search responses and from single-record files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.json_values import json_boolean, json_string, json_whole_number
from wickline.functions.rows import all_present
from wickline.operators.bars import first_n_per_key
from wickline.sources.json_text import (
    LATEST_FIRST,
    with_json_object,
    with_response_body,
)

# (catalog column, broker JSON key, value parser)
_FIELDS = (
    ("symbol_id", "symbolId", json_whole_number),
    ("symbol", "symbol", json_string),
    ("description", "description", json_string),
    ("security_type", "securityType", json_string),
    ("listing_exchange", "listingExchange", json_string),
    ("is_tradable", "isTradable", json_boolean),
    ("is_quotable", "isQuotable", json_boolean),
    ("currency", "currency", json_string),
)
_RECORD_SCHEMA = ", ".join(f"{key} variant" for _, key, _ in _FIELDS)
_EXTENSION = ".json"


def _extract_instrument_columns(record: Column) -> list[Column]:
    return [parse(record[key]).alias(column) for column, key, parse in _FIELDS]


def get_top_search_hits(responses: DataFrame) -> DataFrame:
    """Return the top hit from the latest non-empty response for each search term."""
    parsed = with_response_body(responses, f"symbols array<struct<{_RECORD_SCHEMA}>>")
    hits = parsed.withColumn("hit", F.get("body.symbols", 0)).where(
        F.col("hit").isNotNull()
    )
    typed = hits.select(
        "requested",
        "payload_id",
        "fetched_at",
        *_extract_instrument_columns(F.col("hit")),
    )
    return first_n_per_key(typed, ["requested"], LATEST_FIRST).drop("fetched_at")


def parse_symbol_documents(documents: DataFrame) -> DataFrame:
    """Parse each file into a catalog record keyed by its file name stem. Invalid records get a rejection ``reason``."""
    name = F.col("file_name")
    parsed = with_json_object(
        documents, F.when(name.endswith(_EXTENSION), F.col("json_text")), _RECORD_SCHEMA
    )
    requested = F.left(name, F.length(name) - len(_EXTENSION)).alias("requested")
    reason = (
        F.when(~name.endswith(_EXTENSION), "bad_name")
        .when(F.col("body").isNull(), "malformed")
        .when(~all_present(["symbol", "symbol_id"]), "no_key")
    )
    return (
        parsed.select("*", requested, *_extract_instrument_columns(F.col("body")))
        .withColumn("reason", reason)
        .drop("body")
    )
