"""Bar interval durations and lookback windows for fetch requests."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from wickline.functions.times import add_seconds, timestamp_literal

Durations = Mapping[str, int]

ONE_MINUTE = "OneMinute"
ONE_DAY = "OneDay"

# Nominal duration in seconds for each broker interval name. Assumes 30-day months and 365-day years.
DURATIONS: Durations = {
    "OneMinute": 60,
    "TwoMinutes": 120,
    "ThreeMinutes": 180,
    "FourMinutes": 240,
    "FiveMinutes": 300,
    "TenMinutes": 600,
    "FifteenMinutes": 900,
    "TwentyMinutes": 1_200,
    "HalfHour": 1_800,
    "OneHour": 3_600,
    "TwoHours": 7_200,
    "FourHours": 14_400,
    "OneDay": 86_400,
    "OneWeek": 604_800,
    "OneMonth": 2_592_000,
    "OneYear": 31_536_000,
}

EARLIEST_REQUEST = datetime(1900, 1, 1, tzinfo=UTC)


def duration_map(durations: Durations = DURATIONS) -> Column:
    """Return ``durations`` as a constant map column."""
    return F.from_json(F.lit(json.dumps(dict(durations))), "map<string, bigint>")


def try_duration(interval: Column | str, durations: Durations = DURATIONS) -> Column:
    """Return the bar duration in seconds, or null for an unknown interval name."""
    return F.try_element_at(duration_map(durations), interval)


def choose_intervals(
    names: Sequence[str], durations: Durations = DURATIONS
) -> Durations:
    """Return the durations of the named intervals. Raise ``ValueError`` for unknown names."""
    unknown_names = [name for name in names if name not in durations]
    if unknown_names:
        raise ValueError(
            f"unknown intervals {unknown_names}; choose from {list(durations)}"
        )
    return {name: durations[name] for name in names}


def lookback_start(end: Column, duration: Column, num_bars: int) -> Column:
    """Return ``end`` minus ``num_bars`` intervals of elapsed time, clamped to no earlier than 1900."""
    return F.greatest(
        add_seconds(end, -duration * num_bars), timestamp_literal(EARLIEST_REQUEST)
    )
