"""Read and write candle CSV files: one ``SYMBOL_INTERVAL.csv`` per series, with a header row.

Column order varies by file, and rejected lines are reported by line number. Spark's CSV reader supports
neither, so each file is read as numbered lines and parsed using its own header.
"""

from __future__ import annotations

from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.functions.intervals import DURATIONS, Durations, try_duration
from wickline.functions.numbers import parse_number, parse_whole_number
from wickline.functions.text import series_file_name, parse_series_file_name
from wickline.functions.times import iso_options, parse_instant
from wickline.operators.bars import has_timestamps
from wickline.schemas import CANDLE, CANDLE_FIELDS, SERIES
from wickline.sources.text_files import split_files_into_lines, read_lines, write_files

HEADER = ",".join(CANDLE_FIELDS.values())

_PARSERS = {
    "start_ts": parse_instant,
    "end_ts": parse_instant,
    "volume": parse_whole_number,
}


def split_file_lines(
    files: DataFrame, durations: Durations | None = DURATIONS
) -> DataFrame:
    """Split files given as ``file_name`` and ``csv_text`` into numbered lines, each with its file's layout."""
    return split_files_into_lines(
        files.select("file_name", "csv_text"),
        partial(_with_layout, durations=durations),
    )


def read_folder_lines(
    spark: SparkSession, folder: str, durations: Durations | None = DURATIONS
) -> DataFrame:
    """Read files of any size from ``folder`` as numbered lines, each with its file's layout.

    If ``durations`` is None, any symbol and interval are accepted.
    """
    return read_lines(spark, folder, partial(_with_layout, durations=durations))


def _with_layout(files: DataFrame, durations: Durations | None) -> DataFrame:
    """Add the series key, header ``width``, candle column ``positions`` and any validation error (``file_fault``)."""
    symbol, interval = parse_series_file_name("file_name")
    has_valid_name = (
        interval != ""
        if durations is None
        else try_duration(interval, durations).isNotNull() & (symbol != "")
    )
    header = F.col("header")
    required_fields = F.split(F.lit(HEADER), ",")
    header_fields = F.split(header, ",")
    has_valid_header = F.forall(
        required_fields,
        lambda field: F.size(header_fields)
        - F.size(F.array_remove(header_fields, field))
        == 1,
    )
    layout = {
        "symbol": F.when(has_valid_name, symbol),
        "bar_interval": F.when(has_valid_name, interval),
        "width": F.size(header_fields),
        "positions": F.transform(
            required_fields,
            lambda field: (F.array_position(header_fields, field) - 1).cast("int"),
        ),
        "file_fault": F.when(~has_valid_name, "bad_name")
        .when(header.isNull(), "empty")
        .when(~has_valid_header, "bad_header"),
    }
    return files.withColumns(layout).drop("header")


@cache
def _raw_and_parsed_columns() -> tuple[dict[str, Column], dict[str, Column]]:
    raw_columns = {
        name: F.expr(f"trim(get(cells, positions[{index}]))")
        for index, name in enumerate(CANDLE_FIELDS)
    }
    return raw_columns, {
        name: _PARSERS.get(name, parse_number)(F.col(name)) for name in CANDLE_FIELDS
    }


def _is_data_line() -> Column:
    return F.expr("line_no > 1 AND line <> ''")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into typed candles. A non-null ``reason`` marks a rejected line, or a rejected file on line 1."""
    has_file_error = F.col("file_fault").isNotNull()
    lines_to_parse = lines.where(
        F.when(has_file_error, F.col("line_no") == 1).otherwise(_is_data_line())
    )
    raw_columns, parsed_columns = _raw_and_parsed_columns()
    line_error = F.when(F.size("cells") != F.col("width"), "field_count").when(
        ~has_timestamps(), "unreadable_time"
    )
    parsed = (
        lines_to_parse.withColumn("cells", F.split("line", ","))
        .withColumns(raw_columns)
        .withColumns(parsed_columns)
    )
    reason = F.coalesce("file_fault", line_error)
    rejected_line = F.when(reason.isNotNull(), F.col("line")).alias("line")
    return parsed.select(
        *SERIES, "file_name", "line_no", *CANDLE, reason.alias("reason"), rejected_line
    )


def summarize_files(lines: DataFrame) -> DataFrame:
    """Return each file's series, validation status, data line count and the second field of its last data line."""
    files = lines.groupBy("file_name", *SERIES, "file_fault").agg(
        F.count_if(_is_data_line()).alias("data_lines"),
        F.max_by("line", F.when(_is_data_line(), F.col("line_no"))).alias("last_line"),
    )
    status = F.coalesce(
        "file_fault", F.when(F.col("data_lines") == 0, "no_rows").otherwise("ok")
    )
    last_end = F.get(F.split("last_line", ","), 1)
    return files.select(
        "file_name",
        *SERIES,
        status.alias("status"),
        "data_lines",
        last_end.alias("last_end"),
    )


def write_candle_files(bars: DataFrame, folder: str) -> DataFrame:
    """Write one CSV file per series, sorted by start time and at full precision. Return the file names."""
    export_rows = bars.select(series_file_name(*SERIES).alias("file_name"), *CANDLE)
    return write_files(
        export_rows,
        F.to_csv(F.struct(*CANDLE), iso_options()),
        folder,
        ["start_ts"],
        header=f"{HEADER}\n",
    )
