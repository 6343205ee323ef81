"""Parse and validate the broker's raw JSON candle responses into typed candles."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.json_values import json_instant, json_number, json_whole_number
from wickline.operators.bars import first_n_per_key, has_timestamps
from wickline.schemas import CANDLE, CANDLE_FIELDS, FEED
from wickline.sources.json_text import (
    LATEST_FIRST,
    is_successful_response,
    with_column_evaluated_once,
    with_response_body,
)

ACCEPTED = "accepted"
FAILURE_VERDICTS = ("http_error", "malformed")

_ELEMENT_SCHEMA = ", ".join(f"`{field}` variant" for field in CANDLE_FIELDS.values())
_PARSERS = {
    "start_ts": json_instant,
    "end_ts": json_instant,
    "volume": json_whole_number,
}


def distinct_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate responses by ``payload_id``. Redelivered responses are identical rows."""
    return responses.dropDuplicates(["payload_id"])


def is_accepted() -> Column:
    return F.expr(f"verdict = '{ACCEPTED}'")


def with_validation_verdict(responses: DataFrame) -> DataFrame:
    """Add each response's raw ``candles``, their count as ``elements``, and a validation ``verdict``.

    A response is accepted if every stored column appears in at least one of its candles, even as null. Otherwise the
    verdict is the first of ``http_error``, ``malformed``, ``no_candles`` and ``missing_column`` that applies.
    """
    parsed = with_response_body(responses, f"candles array<struct<{_ELEMENT_SCHEMA}>>")
    with_counts = parsed.selectExpr(
        "*", "body.candles", "coalesce(array_size(body.candles), 0) AS elements"
    )
    has_all_fields = " AND ".join(
        f"exists(candles, c -> c.`{field}` IS NOT NULL)"
        for field in CANDLE_FIELDS.values()
    )
    verdict = (
        F.when(~is_successful_response(), "http_error")
        .when(F.expr("body IS NULL"), "malformed")
        .when(F.expr("elements = 0"), "no_candles")
        .when(F.expr(has_all_fields), ACCEPTED)
        .otherwise("missing_column")
    )
    return with_column_evaluated_once(with_counts, "verdict", verdict).drop("body")


@cache
def _typed_columns() -> dict[str, Column]:
    return {
        name: _PARSERS.get(name, json_number)(F.col("candle")[field])
        for name, field in CANDLE_FIELDS.items()
    }


def flatten_candles(validated: DataFrame) -> DataFrame:
    """Explode responses into one typed row per candle, with its index ``pos`` and the response's columns.

    A response without candles produces one row with a null ``pos``.
    """
    exploded = validated.selectExpr("*", "posexplode_outer(candles) AS (pos, candle)")
    return exploded.withColumns(_typed_columns()).drop("json_text", "candles", "candle")


def select_latest_versions(candles: DataFrame) -> DataFrame:
    """Return the feed: the most recently fetched version of each accepted candle that has both timestamps."""
    latest = first_n_per_key(
        candles.where(is_accepted() & has_timestamps()),
        [*FEED, "start_ts"],
        f"{LATEST_FIRST}, pos DESC",
    )
    return latest.selectExpr(*FEED, *CANDLE, "payload_id", "fetched_at")


def find_rejections(candles: DataFrame) -> DataFrame:
    """Return rejected responses and candles with an unparsable timestamp (at ``pos``), each with a ``reason``."""
    accepted = is_accepted()
    pos = F.when(accepted, F.col("pos"))
    reason = F.when(accepted, "unreadable_time").otherwise(F.col("verdict"))
    rejected = candles.where(~(accepted & has_timestamps())).withColumns(
        {"pos": pos, "reason": reason}
    )
    return rejected.selectExpr(
        "payload_id", "pos", *FEED, "fetched_at", "http_status", "reason"
    ).distinct()
