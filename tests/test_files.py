"""Test that reading files from disk matches reading their contents from a table, and that writes are lossless."""

from __future__ import annotations

import csv
from pathlib import Path

import pytest

from tests import odd_tables
from tests.compare import assert_tables_equal
from wickline.operators.bars import deduplicate_bars
from wickline.plans import ingest, universe
from wickline.schemas import BAR
from wickline.sources import candle_csv, folders
from wickline.sources.text_files import read_whole_files


def write_to_folder(rows: list[dict], folder: Path) -> str:
    for name, text in map(dict.values, rows):
        (folder / name).write_bytes(text.encode())
    return str(folder)


def read_folder_files(folder: str | Path) -> dict[str, str]:
    return {path.name: path.read_text() for path in Path(folder).iterdir()}


def test_candle_files_split_across_partitions_preserve_line_numbers(
    spark, odd, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", 3000)
    disk_lines = candle_csv.read_folder_lines(
        spark, write_to_folder(odd_tables.candle_files(), tmp_path)
    )
    table_lines = candle_csv.split_file_lines(odd["candle_files"])
    assert_tables_equal(
        candle_csv.summarize_files(disk_lines), candle_csv.summarize_files(table_lines)
    )
    parsed = candle_csv.parse_lines(disk_lines)
    assert_tables_equal(
        parsed, candle_csv.parse_lines(table_lines).to(parsed.schema.toNullable())
    )


def test_invalid_files_and_lines_are_rejected_with_reason(odd, workspace):
    ingest.import_candle_files(
        workspace, candle_csv.split_file_lines(odd["candle_files"])
    )
    rejected = {
        (row.file_name, row.line_no): row.reason
        for row in workspace.rejected("candle_files").read().collect()
    }
    line_reasons = {
        line_no: reason
        for (name, line_no), reason in rejected.items()
        if name == "A_B.TO_OneDay.csv"
    }
    assert line_reasons == {
        4: "unreadable_time",
        8: "unreadable_time",
        9: "field_count",
        10: "field_count",
    }
    file_reasons = [
        rejected[f"{name}.csv", 1]
        for name in ("EMPTY_OneDay", "TWICE_OneDay", "HOT_Hourly")
    ]
    assert file_reasons == ["empty", "bad_header", "bad_name"]


def test_reads_each_document_as_one_row(spark, odd, tmp_path):
    folder = write_to_folder(odd_tables.symbol_documents(), tmp_path)
    assert_tables_equal(
        read_whole_files(spark, folder, "file_name", "json_text"),
        odd["symbol_documents"],
    )


def test_export_round_trips_and_preserves_unrelated_files(
    spark, odd, workspace, tmp_path
):
    bars = deduplicate_bars(odd["candles"]).where("bar_interval <> 'Fortnight'")
    folder = tmp_path / "out put"
    candle_csv.write_candle_files(bars, str(folder))
    exported = read_folder_files(folder)
    header, *lines = exported["HOT_OneMinute.csv"].splitlines()
    assert header == "start,end,low,high,open,close,volume,VWAP"
    assert lines == sorted(lines) and len(lines) == odd_tables.HOT_KEY_BAR_COUNT

    imported = ingest.import_candle_files(
        workspace, candle_csv.read_folder_lines(spark, str(folder))
    )
    assert_tables_equal(
        ingest.store_imported_candles(workspace, imported).select(*BAR),
        bars.select(*BAR),
        tolerance=0,
    )

    (folder / "HOT_OneMinute.csv").write_text("outdated")
    (folder / "notes.txt").write_text("mine")
    candle_csv.write_candle_files(bars.repartition(3), str(folder))
    assert read_folder_files(folder) == exported | {"notes.txt": "mine"}


def test_portfolio_export_overwrites_file_with_single_csv_line(
    odd, workspace, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    universe.export_portfolio(
        workspace, odd["account_payloads"], odd["position_payloads"]
    )
    portfolio_csv = read_folder_files(workspace.path("watchlists"))[
        universe.PORTFOLIO_FILE
    ]
    assert [sorted(line) for line in csv.reader(portfolio_csv.splitlines())] == [
        [" JUST,SHORT", "A_B", "HOT", "NEW"]
    ]

    universe.export_portfolio(
        workspace, odd["account_payloads"], odd["position_payloads"].limit(0)
    )
    assert read_folder_files(workspace.path("watchlists")) == {
        universe.PORTFOLIO_FILE: "\n"
    }


def test_empty_store_exports_empty_folder(spark, odd, tmp_path):
    candle_csv.write_candle_files(odd["candles"].limit(0), str(tmp_path / "out"))
    assert candle_csv.read_folder_lines(spark, str(tmp_path / "out")).isEmpty()


def test_ignores_partial_file_from_interrupted_write(spark, tmp_path):
    (tmp_path / ".dotted").write_text("IBM")
    with pytest.raises(InterruptedError), folders.whole_file(
        folders.qualify_path(spark, str(tmp_path)), "torn"
    ) as file:
        file.write(b"AAPL,MS")
        raise InterruptedError
    assert len(read_folder_files(tmp_path)) == 2
    assert universe.read_watchlists(spark, str(tmp_path)).collect() == [
        (".dotted", "IBM")
    ]
