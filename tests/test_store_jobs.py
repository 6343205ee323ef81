"""Tests for the output, failure recovery and idempotency of the ingest and catalog jobs."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_tables_equal
from tests.odd_tables import (
    MINUTE,
    START,
    make_bar,
    element,
    numbered,
    response,
    to_arrow,
    make_oscillating_bars,
    write,
)
from wickline.functions.intervals import choose_intervals
from wickline.functions.times import timestamp_literal
from wickline.operators.bars import deduplicate_bars, series_from_bars
from wickline.operators.features import feature_rows
from wickline.plans import feature_table, ingest, universe
from wickline.queries import AS_OF
from wickline.schemas import BAR_KEY, SERIES


@pytest.fixture
def loaded(odd, workspace):
    ingest.load_history(workspace, odd["candles"])
    return workspace


def count_rejection_reasons(workspace, name: str) -> Counter:
    return Counter(row.reason for row in workspace.rejected(name).read().collect())


def test_update_is_atomic_and_idempotent(odd, loaded):
    catalog = odd["symbol_catalog"]
    responses = odd["candle_payloads"]
    before_df = loaded.store.read()
    failing_responses = responses.withColumn(
        "json_text", F.expr("if(payload_id = 3, raise_error('stopped'), json_text)")
    )
    with pytest.raises(Exception, match="stopped"):
        ingest.update(loaded, catalog, failing_responses, AS_OF)
    assert_tables_equal(loaded.store.read(), before_df)

    added_count = ingest.update(loaded, catalog, responses, AS_OF).count()
    assert (
        added_count and loaded.store.read().count() == before_df.count() + added_count
    )
    assert count_rejection_reasons(loaded, ingest.UNTIMED_TABLE) == {"no_time": 2}
    assert {"DAY", "OLD"} < {
        row.symbol for row in loaded.rejected("update").read().collect()
    }
    expected_rejections = {
        "http_error": 2,
        "malformed": 8,
        "no_candles": 3,
        "missing_column": 1,
        "unreadable_time": 6,
    }
    assert count_rejection_reasons(loaded, "feed") == expected_rejections
    assert ingest.update(loaded, catalog, responses, AS_OF).isEmpty()


def corrupt_parquet_files(folder: str, pattern: str) -> dict[Path, bytes]:
    """Corrupt the matching Parquet files so that any job reading them fails, and return their original contents."""
    original_contents = {
        path: path.read_bytes() for path in Path(folder).glob(f"{pattern}/*.parquet")
    }
    assert original_contents
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))
    return original_contents


def test_incremental_update_does_not_reread_old_bars_or_responses(
    spark, odd, loaded, tmp_path
):
    def with_next_candle(responses, batch_id: int):
        body = {
            "candles": [
                element(make_bar("HOT", AS_OF + 60 * 24 * 40 * batch_id * MINUTE, 5.0))
            ]
        }
        landing_path = tmp_path / f"{batch_id}.parquet"
        write(
            "candle_payloads",
            [response(900 + batch_id, body, symbol_id=1, bar_interval="OneMinute")],
            landing_path,
        )
        unreadable_df = responses.withColumn(
            "json_text", F.expr("if(payload_id >= 0, raise_error('parsed again'), '')")
        )
        return unreadable_df.union(spark.read.parquet(str(landing_path)))

    catalog, responses, now = (
        odd["symbol_catalog"],
        odd["candle_payloads"],
        AS_OF.replace(year=2025),
    )
    ingest.update(loaded, catalog, responses, now)
    corrupt_parquet_files(loaded.store.path, "*-replace-*/*/*")
    for batch_id in (1, 2):
        responses = with_next_candle(responses, batch_id)
        assert [
            row.payload_id
            for row in ingest.update(loaded, catalog, responses, now).collect()
        ] == [900 + batch_id]
        corrupt_parquet_files(loaded.feed.path, "*/*/month=202403")


def test_high_water_marks_track_replace_upsert_and_swap(spark, workspace):
    def make_bars_df(*rows: dict):
        return spark.createDataFrame(to_arrow("candles", list(rows)))

    store = workspace.store
    history = (
        make_oscillating_bars("A", 5)
        + make_oscillating_bars("B", 5)
        + make_oscillating_bars("C", 5)
    )
    shortened_bar = history[4] | {"end_ts": START}
    lengthened_bar = history[5] | {"end_ts": AS_OF}
    operations = [
        (store.replace, make_bars_df(*history)),
        (
            store.upsert,
            make_bars_df(
                shortened_bar, lengthened_bar, history[11], make_bar("D", START, 1.0)
            ),
        ),
        (store.swap, make_bars_df(history[6])),
    ]
    for operation, df in operations:
        operation(df)
        assert_tables_equal(
            ingest.store_marks(workspace),
            store.read().groupBy(*SERIES).agg(F.max("end_ts").alias("end_ts")),
        )


def test_backfill_skips_existing_series_and_is_idempotent(odd, loaded):
    def run_backfill():
        intervals = choose_intervals(["OneMinute"])
        return ingest.backfill(
            loaded, odd["symbol_catalog"], odd["candle_payloads"], intervals, AS_OF
        )

    assert dict(run_backfill().groupBy("symbol").count().collect()) == {"NEW": 260}
    assert run_backfill().isEmpty()
    assert loaded.store.read().where("symbol = 'NEW'").count() == 260


def test_corrections_are_applied_once(odd, loaded):
    before_df = loaded.store.read()
    change_log = ingest.apply_corrections(
        loaded, odd["symbol_catalog"], odd["candle_payloads"]
    )
    after_df = loaded.store.read()
    join_keys = list(BAR_KEY)
    assert_tables_equal(
        after_df.join(change_log, join_keys, "left_anti"),
        before_df.join(change_log, join_keys, "left_anti"),
    )
    assert_tables_equal(
        after_df.join(change_log, join_keys, "left_semi").select(
            *join_keys, "close_px"
        ),
        change_log.select(*join_keys, "close_px"),
    )
    assert ingest.apply_corrections(
        loaded, odd["symbol_catalog"], odd["candle_payloads"]
    ).isEmpty()


def test_download_replaces_only_requested_series_and_reports_invalid_requests(
    odd, loaded
):
    for _ in range(2):
        ingest.download_series(loaded, odd["fetch_requests"], odd["candle_payloads"])
    row_counts = dict(loaded.store.read().groupBy("symbol").count().collect())
    assert (
        row_counts["SHORT"],
        row_counts["EDGE"],
        row_counts["new"],
        row_counts["JUST"],
    ) == (20, 1, 260, 206)
    assert count_rejection_reasons(loaded, "requests") == {
        "no_id": 1,
        "unknown_interval": 2,
        "no_symbol": 2,
    }


def test_rejected_responses_preserve_raw_text(odd, workspace):
    ingest.validate_responses(workspace, odd["candle_payloads"])
    reason_by_text = {
        row.json_text: row.reason
        for row in workspace.rejected("responses").read().collect()
    }
    assert reason_by_text["<html>busy</html>"] == "malformed"
    assert "accepted" not in reason_by_text.values()


def test_catalog_keeps_one_record_per_requested_symbol(odd, workspace):
    workspace.catalog.replace(odd["symbol_catalog"])
    universe.import_symbol_documents(workspace, odd["symbol_documents"])
    assert count_rejection_reasons(workspace, "symbol_documents") == {
        "bad_name": 1,
        "malformed": 4,
        "no_key": 2,
    }
    assert (
        workspace.catalog.read().where("requested = 'HOT'").first().symbol_id == 2**40
    )

    first_sync, second_sync = (
        universe.sync_catalog(workspace, odd["watchlists"], odd["symbol_directory"])
        for _ in range(2)
    )
    assert_tables_equal(second_sync.drop("outcome"), first_sync.drop("outcome"))
    symbols = second_sync.select("requested", "symbol").collect()
    assert len(symbols) == len(dict(symbols))
    assert [
        dict(symbols).get(requested) for requested in ("A", "AA", "Z", "hot", "GONE")
    ] == ["A", "AAB", None, None, "GONE"]


def test_invalid_accounts_are_reported(odd, workspace):
    universe.list_positions(
        workspace, odd["account_payloads"], odd["position_payloads"]
    )
    assert count_rejection_reasons(workspace, "accounts") == {
        "no_number": 5,
        "http_error": 1,
        "malformed": 1,
    }


def test_feature_refresh_matches_full_rebuild_after_inserts_corrections_and_deletes(
    odd, workspace
):
    def refresh_and_verify(bars) -> set[tuple]:
        workspace.store.replace(bars)
        changes = feature_table.refresh_features(workspace)
        expected = feature_rows(series_from_bars(bars)).drop("row_no", "series_rows")
        assert_tables_equal(feature_table.read_features(workspace), expected)
        return set(map(tuple, changes.select("symbol", "outcome").distinct().collect()))

    bars = deduplicate_bars(odd["candles"])
    start_ts = F.col("start_ts")
    is_other_symbol = F.col("symbol") != "HOT"
    refresh_and_verify(
        bars.where(
            (start_ts < timestamp_literal(START + 470 * MINUTE)) | is_other_symbol
        )
    )
    assert refresh_and_verify(bars) == {("HOT", "inserted"), ("HOT", "relabelled")}
    corrected_bars = bars.where(
        (start_ts != timestamp_literal(START + 650 * MINUTE)) | is_other_symbol
    ).where("symbol <> 'DAY'")
    assert refresh_and_verify(corrected_bars) == {
        ("HOT", "removed"),
        ("HOT", "relabelled"),
        ("HOT", "revised"),
        ("DAY", "removed"),
    }
    assert refresh_and_verify(corrected_bars) == set()
