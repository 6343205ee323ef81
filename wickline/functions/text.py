"""String expressions for tickers, file names, report titles and alert messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Title template, body template and color (red) for buy alert chat messages.
ALERT_TITLE = "Alert for %s"
ALERT_TEXT = "The actual low value is less than %s%% of the predicted value for %s."
ALERT_COLOR = 16711680

_SERIES_FILE_PATTERN = r"(?s)\A(.*)_([^_]*)\.csv\z"


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` only removes ASCII spaces."""
    return F.regexp_replace(text, r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", "")


def series_file_name(symbol: Column | str, interval: Column | str) -> Column:
    return F.concat(symbol, F.lit("_"), interval, F.lit(".csv"))


def parse_series_file_name(name: Column | str) -> tuple[Column, Column]:
    """Extract the symbol and interval from ``SYMBOL_INTERVAL.csv``.

    Both are empty strings if the name does not match. The symbol may contain underscores.
    """
    return F.regexp_extract(name, _SERIES_FILE_PATTERN, 1), F.regexp_extract(
        name, _SERIES_FILE_PATTERN, 2
    )


def escape_file_name(name: Column) -> Column:
    """Percent-encode a file name so that it is filesystem-safe and Spark does not treat it as hidden."""
    encoded = F.regexp_replace(
        F.regexp_replace(F.url_encode(name), r"\+", "%20"), r"\*", "%2A"
    )
    return F.regexp_replace(F.regexp_replace(encoded, r"\A\.", "%2E"), r"\A_", "%5F")


def unescape_file_name(name: Column) -> Column:
    """Decode a percent-encoded file name, returning it unchanged if the encoding is invalid."""
    return F.coalesce(F.try_url_decode(F.regexp_replace(name, r"\+", "%2B")), name)


def report_title(description: Column | str, symbol: Column | str) -> Column:
    """Format the title as ``DESCRIPTION (SYMBOL)``, or ``(SYMBOL)`` if the description is null."""
    return F.concat_ws(" ", description, F.format_string("(%s)", symbol))


def alert_payload(symbol: Column | str, margin_bp: int) -> Column:
    """Build the chat webhook JSON payload for a buy alert."""
    threshold_pct = F.lit(f"{(10_000 - margin_bp) / 100:g}")
    embed = F.struct(
        F.format_string(ALERT_TITLE, symbol).alias("title"),
        F.format_string(ALERT_TEXT, threshold_pct, symbol).alias("description"),
        F.lit(ALERT_COLOR).alias("color"),
    )
    return F.to_json(F.struct(F.array(embed).alias("embeds")))
