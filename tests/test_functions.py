from __future__ import annotations

import json
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from wickline.functions import intervals, numbers, text, times


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, values, data_type="string"):
        df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
        return df.select(column_fn(F.col("value"))).toArrow().column(0).to_pylist()

    return evaluate


def test_parse_instant_requires_iso_format_with_offset(apply):
    valid = [
        f"2024-03-11T{time}"
        for time in ("09:30:00.000000-04:00", "13:30:00Z", "19:00+05:30", "14:30:00+01")
    ]
    invalid = [
        "2024-03-11T13:30:00",
        "2024-03-11 13:30:00Z",
        "2024-02-30T00:00:00Z",
        "2024-03-11T13:30:00Z\n",
        "",
        None,
    ]
    assert (
        apply(times.parse_instant, valid + invalid)
        == [datetime(2024, 3, 11, 13, 30, tzinfo=UTC)] * 4 + [None] * 6
    )


def test_format_iso_timestamp_uses_correct_offset_across_dst_transition(apply):
    dst_overlap = [datetime(2023, 11, 5, hour, 30, tzinfo=UTC) for hour in (5, 6)]
    formatted = apply(
        lambda ts: times.format_iso_timestamp(ts, times.EXCHANGE_ZONE),
        [*dst_overlap, None],
        "timestamp",
    )
    assert formatted == [
        "2023-11-05T01:30:00.000000-04:00",
        "2023-11-05T01:30:00.000000-05:00",
        None,
    ]


def test_trading_day_starts_at_new_york_midnight(apply):
    timestamps = [
        datetime(2024, 3, 12, 3, 59, tzinfo=UTC),
        datetime(2024, 3, 12, 4, tzinfo=UTC),
    ]
    assert apply(times.trading_day, timestamps, "timestamp") == [
        date(2024, 3, 11),
        date(2024, 3, 12),
    ]


def test_timestamp_literal_rejects_naive_datetime():
    with pytest.raises(ValueError, match="time zone"):
        times.timestamp_literal(datetime(2024, 3, 15))


def test_lookback_start_is_clamped_to_1900(apply):
    end = times.timestamp_literal(datetime(2024, 1, 3, tzinfo=UTC))
    names = ["OneMinute", "OneYear"]
    starts = apply(
        lambda name: intervals.lookback_start(end, intervals.try_duration(name), 2880),
        names,
    )
    assert starts == [datetime(2024, 1, 1, tzinfo=UTC), intervals.EARLIEST_REQUEST]


def test_interval_names_require_exact_match(apply):
    assert apply(intervals.try_duration, ["HalfHour", "halfhour", None]) == [
        1800,
        None,
        None,
    ]
    with pytest.raises(ValueError, match="Hourly"):
        intervals.choose_intervals(["OneDay", "Hourly"])


def test_parse_number_accepts_only_finite_decimal_values(apply):
    inputs = ["1.5", "-.5e1", "NaN", "Infinity", "1e999", "1d", "0x1p1", ""]
    assert apply(numbers.parse_number, inputs) == [1.5, -5.0] + [None] * 6


def test_parse_whole_number_accepts_only_int64_values(apply):
    inputs = [
        "1200.0",
        "1.2e3",
        str(2**63 - 1),
        f"{2**63 - 1}.0",
        str(2**63),
        "12.5",
        "1e999",
        "true",
    ]
    assert (
        apply(numbers.parse_whole_number, inputs)
        == [1200, 1200, 2**63 - 1, 2**63 - 1] + [None] * 4
    )


def test_file_name_escaping_round_trips(apply):
    names = ["A_B.TO_OneDay.csv", "../up", ".dot", "_under", "a b+c%20*", "é/:\\"]
    escaped = apply(text.escape_file_name, names)
    assert escaped[0] == names[0]
    assert not any(name[0] in "._" or set(name) & set("/\\:*") for name in escaped)
    assert apply(text.unescape_file_name, escaped) == names


def test_alert_payload_is_valid_json_and_includes_threshold(apply):
    (payload,) = apply(lambda symbol: text.alert_payload(symbol, 250), ['A"%s'])
    description = (
        'The actual low value is less than 97.5% of the predicted value for A"%s.'
    )
    embed = {"title": 'Alert for A"%s', "description": description, "color": 0xFF0000}
    assert json.loads(payload) == {"embeds": [embed]}
