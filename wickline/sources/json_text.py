"""Strict parsing of JSON text that must contain exactly one well-formed object."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HTTP_OK = 200
LATEST_FIRST = "fetched_at DESC, payload_id DESC"

_END_MARKER_FIELD = "end_of_text"
# Random, so that the input cannot spoof the end marker.
_END_MARKER_VALUE = uuid.uuid4().hex


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Like ``withColumn``, but prevents predicate pushdown from re-evaluating an expensive expression."""
    return df.withColumn(name, F.explode(F.array(value)))


def with_json_object(df: DataFrame, text: Column, fields: str) -> DataFrame:
    """Add ``body``, a struct of the declared, case-sensitive ``fields``; null unless ``text`` is one JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped in an array
    with an end marker, which is the second element only if the text contains exactly one value.
    Duplicate keys are allowed and the last value wins. Spark only offers this as a session option, which is set here.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    wrapped = F.try_parse_json(
        F.concat(
            F.lit("["),
            text,
            F.lit(f',{{"{_END_MARKER_FIELD}":"{_END_MARKER_VALUE}"}}]'),
        )
    )
    parsed = with_column_evaluated_once(
        df,
        "body",
        wrapped.try_cast(f"array<struct<{fields}, {_END_MARKER_FIELD} string>>"),
    )
    is_single_value = (
        f"size(body) = 2 AND get(body, 1).{_END_MARKER_FIELD} = '{_END_MARKER_VALUE}'"
    )
    return parsed.withColumn(
        "body", F.expr(f"if({is_single_value}, get(body, 0), NULL)")
    )


def is_successful_response() -> Column:
    return F.expr(f"http_status <=> {HTTP_OK}")


def with_response_body(responses: DataFrame, fields: str) -> DataFrame:
    """Add the parsed ``body`` of each successful, well-formed broker response."""
    return with_json_object(
        responses, F.when(is_successful_response(), F.col("json_text")), fields
    )
