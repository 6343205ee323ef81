"""Time-based partitioning and time range filters for large tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.times import trading_day


class TimeRange(NamedTuple):
    """An inclusive range in epoch microseconds, limited to rows that match the column values in ``where``."""

    first: int
    last: int
    where: dict[str, str]

    def ends(self) -> list[Column]:
        return [F.timestamp_micros(F.lit(bound)) for bound in (self.first, self.last)]


def get_time_ranges(
    df: DataFrame,
    start: Column | str,
    end: Column | str,
    partition_cols: Sequence[str] = (),
) -> list[TimeRange]:
    """Return the range from the minimum ``start`` to the maximum ``end`` of ``df``, grouped by ``partition_cols``."""
    bounds = (
        df.groupBy(*partition_cols)
        .agg(F.unix_micros(F.min(start)), F.unix_micros(F.max(end)))
        .toDF(*partition_cols, "first", "last")
    )
    return [
        TimeRange(*row[-2:], dict(zip(partition_cols, row)))
        for row in bounds.dropna().collect()
    ]


@dataclass(frozen=True)
class PartitionSpec:
    """Partitions by the string columns ``by``, then by the ``month`` of ``time``; all must be part of the key.

    For sparse data, ``months`` sets the number of months per partition, as a SQL expression over ``by``.
    """

    time: str
    by: tuple[str, ...] = ()
    months: str = "1"

    def month(self, timestamp: Column) -> Column:
        """Return the first UTC month of the partition containing ``timestamp``, as an integer like 202403."""
        day = trading_day(timestamp, "UTC")
        month_index = 12 * F.year(day) + F.month(day) - 1
        start_index = month_index - F.pmod(month_index, F.expr(self.months))
        return (
            100 * F.floor(start_index / 12) + F.pmod(start_index, F.lit(12)) + 1
        ).cast("int")

    def covers(self, time_ranges: Sequence[TimeRange]) -> Column:
        """Build a predicate for rows in any of ``time_ranges`` that allows partition and row-group pruning."""

        def build_predicate(time_range: TimeRange) -> Column:
            conditions = [
                F.col(name) == value for name, value in time_range.where.items()
            ]
            conditions.append(
                F.col("month").between(*map(self.month, time_range.ends()))
            )
            return reduce(
                and_, conditions, F.col(self.time).between(*time_range.ends())
            )

        return reduce(or_, map(build_predicate, time_ranges), F.lit(False))
