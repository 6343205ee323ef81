"""Strictly typed JSON extraction. Missing, null or wrongly typed values return null instead of being coerced."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wickline.functions.numbers import parse_whole_number
from wickline.functions.times import parse_instant


def json_string(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def json_boolean(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "BOOLEAN", value.cast("boolean"))


def json_number(value: Column) -> Column:
    """Extract a double. Serializing back to JSON first ensures that only finite numbers cast successfully."""
    return F.to_json(value).try_cast("double")


def json_whole_number(value: Column) -> Column:
    return parse_whole_number(F.to_json(value))


def json_instant(value: Column) -> Column:
    return parse_instant(value.try_cast("string"))
