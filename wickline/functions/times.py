"""Timestamp helpers: ISO 8601 parsing and formatting, time buckets and exchange-local dates."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EXCHANGE_ZONE = "America/New_York"
MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3600
DAY = 86_400

_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
)


def timestamp_literal(moment: datetime) -> Column:
    """Build a timestamp literal. Naive datetimes are rejected because they depend on the system time zone."""
    if moment.tzinfo is None:
        raise ValueError(f"{moment} needs a time zone")
    return F.timestamp_micros(
        F.lit((moment - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(microseconds=1))
    )


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with a UTC offset or ``Z``. Return null for any other input."""
    with_seconds = F.regexp_replace(text, r"(T\d\d:\d\d)(?!:)", "$1:00")
    return F.when(
        text.rlike(_ISO_TIMESTAMP_PATTERN),
        F.coalesce(text.try_cast("timestamp"), with_seconds.try_cast("timestamp")),
    )


def iso_options(zone: str = "UTC", include_micros: bool = True) -> dict[str, str]:
    """Return CSV writer options that format timestamps as local time in ``zone`` with the applicable UTC offset."""
    fraction_pattern = ".SSSSSS" if include_micros else ""
    return {
        "timeZone": zone,
        "timestampFormat": f"yyyy-MM-dd'T'HH:mm:ss{fraction_pattern}xxxxx",
    }


def format_iso_timestamp(
    moment: Column, zone: str = "UTC", include_micros: bool = True
) -> Column:
    """Format a timestamp as ISO 8601 in ``zone``, e.g. ``2024-03-15T15:00:00.000000-04:00``.

    Uses ``to_csv`` because ``date_format`` only supports the session time zone.
    """
    return F.when(
        moment.isNotNull(),
        F.to_csv(F.struct(moment), iso_options(zone, include_micros)),
    )


def floor_time(moment: Column | str, bucket_seconds: Column | int) -> Column:
    """Round ``moment`` down to the start of its time bucket. Buckets are aligned to the Unix epoch."""
    epoch_micros = F.unix_micros(moment)
    return F.timestamp_micros(
        epoch_micros
        - F.pmod(epoch_micros, F.lit(bucket_seconds).cast("bigint") * MICROS_PER_SECOND)
    )


def add_seconds(moment: Column | str, seconds: Column | int) -> Column:
    """Add elapsed seconds to ``moment``, unaffected by clock changes such as DST transitions."""
    return F.timestamp_micros(
        F.unix_micros(moment) + F.lit(seconds).cast("bigint") * MICROS_PER_SECOND
    )


def trading_day(moment: Column | str, zone: str = EXCHANGE_ZONE) -> Column:
    """Return the calendar date in the exchange's time zone."""
    local_seconds = F.unix_seconds(
        moment if zone == "UTC" else F.from_utc_timestamp(moment, zone)
    )
    return F.date_from_unix_date(F.floor(local_seconds / DAY).cast("int"))
