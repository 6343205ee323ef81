"""Row-level null checks, comparisons and hashes over multiple columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_present(columns: Iterable[str]) -> Column:
    return F.expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def any_differs(left_alias: str, right_alias: str, columns: Iterable[str]) -> Column:
    """Check whether any of ``columns`` differs between the two sides of a join, using null-safe equality."""
    return ~F.expr(
        " AND ".join(
            f"{left_alias}.{column} <=> {right_alias}.{column}" for column in columns
        )
    )


def row_hash(columns: Iterable[str]) -> Column:
    """Return a 64-bit hash of ``columns``. Null flags are included because Spark's hash functions skip nulls."""
    return F.expr(
        f"xxhash64({', '.join(f'{column}, {column} IS NULL' for column in columns)})"
    )
