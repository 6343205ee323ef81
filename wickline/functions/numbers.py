"""Numeric parsing and validation for external data. Invalid values become null."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d{1,4})?\z"


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null, since Spark would sort them above or below every valid price."""
    return F.when(F.abs(value) < math.inf, value)


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a finite double, rejecting forms like ``1d`` and ``0x1p3`` that Spark accepts."""
    is_plain_decimal = (
        (F.right(text, F.lit(1)) <= "9") & ~text.contains("x") & ~text.contains("X")
    )
    return F.when(is_plain_decimal, finite_or_null(text.try_cast("double")))


def parse_whole_number(text: Column) -> Column:
    """Parse a decimal string as a 64-bit integer; ``1200.0`` is accepted and ``1200.5`` returns null.

    A cast would round off a tiny fractional part, so the digits are checked directly: after applying the exponent,
    the last nonzero digit must precede the decimal point.
    """
    mantissa = F.regexp_extract(text, r"[\d.]+", 0)
    exponent = F.coalesce(
        F.regexp_extract(text, "[eE](.*)", 1).try_cast("bigint"), F.lit(0)
    )
    last_nonzero_pos = F.length(F.rtrim(F.replace(mantissa, F.lit(".")), F.lit("0")))
    is_integer = (last_nonzero_pos == 0) | (
        last_nonzero_pos - F.length(F.substring_index(mantissa, ".", 1)) <= exponent
    )
    from_decimal = F.when(
        text.rlike(_DECIMAL_PATTERN) & is_integer,
        text.try_cast("decimal(38,18)").try_cast("bigint"),
    )
    return F.coalesce(text.try_cast("bigint"), from_decimal)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, exact for all 64-bit values."""
    return F.call_function("div", dividend, F.lit(divisor))
