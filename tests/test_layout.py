"""Test the partition layout of stored bars."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import functions as F

from wickline.sources.layout import PartitionSpec


def test_month_partitions_start_at_utc_midnight_without_per_row_timezone_lookup(
    spark, capsys
):
    month_starts = [datetime(1970, 1, 1, tzinfo=UTC), datetime(2024, 3, 1, tzinfo=UTC)]
    timestamps = [
        (start - timedelta(microseconds=offset),)
        for start in month_starts
        for offset in (1, 0)
    ]
    df = spark.createDataFrame([*timestamps, (None,)], "ts timestamp")
    months = df.select(PartitionSpec("ts").month(F.col("ts")).alias("month"))
    assert [row.month for row in months.collect()] == [
        196912,
        197001,
        202402,
        202403,
        None,
    ]
    months.explain()
    assert "from_utc_timestamp" not in capsys.readouterr().out
