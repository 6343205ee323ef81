"""Test hourly rollups of edge-case minute bars."""

from __future__ import annotations

from datetime import timedelta

from tests.odd_tables import MINUTE, START, make_bar, numbered, to_arrow
from wickline.operators.rollups import hourly_series_from_bars, roll_up_hours


def test_hourly_open_and_close_are_selected_by_end_then_start_time_without_sort(
    spark, capsys
):
    microsecond = timedelta(microseconds=1)
    large_offset = timedelta(days=30_000)
    end = START + MINUTE
    time_ranges = [
        (START, end),
        (START + microsecond, end),
        (START + large_offset, end),
        (START - large_offset, end + microsecond),
    ]
    minute_bars = [
        make_bar("A", start, price, open_px=price, end_ts=end)
        for price, (start, end) in enumerate(time_ranges, 1)
    ]
    hourly_bars = roll_up_hours(
        spark.createDataFrame(
            to_arrow("candles", numbered(minute_bars[::-1]))
        ).repartition(3)
    )
    assert [(row.open_px, row.close_px, row.bars) for row in hourly_bars.collect()] == [
        (1, 4, 4)
    ]
    hourly_bars.explain()
    assert "Sort" not in capsys.readouterr().out


def test_hourly_volume_is_exact_when_total_fits_int64(spark):
    int64_max = 2**63 - 1
    in_range_cases = [
        [int64_max, int64_max, -int64_max],
        [-int64_max, -1],
        [2**32 - 1, 1],
        [-1, None, -(2**40)],
        [None],
    ]
    cases = {
        str(volumes): volumes
        for volumes in [*in_range_cases, [int64_max, 1], [-int64_max, -2]]
    }
    minute_bars = [
        make_bar(name, START, 5.0, volume=volume)
        for name, volumes in cases.items()
        for volume in volumes
    ]
    hourly_bars = roll_up_hours(
        spark.createDataFrame(to_arrow("candles", numbered(minute_bars)))
    )
    assert dict(hourly_bars.select("symbol", "volume").collect()) == {
        str(volumes): sum(filter(None, volumes)) for volumes in in_range_cases
    }


def test_hourly_series_lists_all_symbols_without_rescanning_bars(spark, workspace):
    minute_bars = numbered(
        [make_bar("WHOLE", START, 5.0), make_bar("PARTIAL", START, 5.0, vwap=None)]
    )
    bars = workspace.store.replace(
        spark.createDataFrame(to_arrow("candles", minute_bars))
    )
    hourly_series = hourly_series_from_bars(bars)
    assert [row.symbol for row in hourly_series.rows().collect()] == ["WHOLE"]
    assert {row.symbol for row in hourly_series.members.collect()} == {
        "WHOLE",
        "PARTIAL",
    }
    assert not set(hourly_series.members.inputFiles()) & set(bars.inputFiles())
