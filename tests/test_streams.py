"""Tests that streaming output is independent of micro-batch boundaries, failures and restarts."""

from __future__ import annotations

import os
import random
from collections.abc import Callable
from functools import partial
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests import odd_tables
from tests.compare import assert_tables_equal, run_sql
from wickline.models.bands import build_model_input
from wickline.models.scoring import score
from wickline.operators.rollups import hourly_series_from_bars
from wickline.plans import ingest, predict
from wickline.queries import streams_sql
from wickline.schemas import BAR
from wickline.session import CHECKPOINT_DIR
from wickline.settings import Boosting, Strategy
from wickline.sources.inputs import Inputs
from wickline.sources.table import Table
from wickline.sources.workspace import Workspace
from wickline.streaming import feed, hours

STRATEGY = Strategy(boosting=Boosting(trees=10))

# Row offsets into the edge-case candles: within a run of missing closes, within a flat-price run,
# and before the late-arriving rows.
CANDLE_SPLIT_POINTS = (100, 448, 1228)


@pytest.fixture
def run_in_batches(spark, tmp_path, monkeypatch):
    """Return a runner that streams rows one file per micro-batch.

    The stream processes the first file, restarts, hits an injected failure before a write, and then resumes.
    """

    def run(
        table: str,
        rows: list[dict],
        split_points: tuple[int, ...],
        start_query: Callable,
        fail_before: str,
    ) -> None:
        def process_available_files() -> None:
            start_query(
                Inputs(spark, str(tmp_path / "landed")).stream(table, files_per_batch=1)
            ).awaitTermination()

        for batch_id, (start, end) in enumerate(
            pairwise([0, *split_points, len(rows)])
        ):
            path = tmp_path / "landed" / f"{table}.parquet" / f"{batch_id}.parquet"
            odd_tables.write(table, rows[start:end], path)
            os.utime(path, (path.stat().st_mtime + batch_id,) * 2)
            if batch_id == 0:
                process_available_files()

        original_write = Table._write

        def failing_write(self: Table, *args):
            if self.path.endswith(fail_before):
                raise RuntimeError("stopped on purpose")
            return original_write(self, *args)

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped on purpose"
        ):
            patch.setattr(Table, "_write", failing_write)
            process_available_files()
        process_available_files()

    return run


def test_ingest_keeps_latest_fetch_regardless_of_arrival_order(
    odd, workspace, run_in_batches
):
    def start_query(responses):
        return feed.ingest_candles(workspace, responses, odd["symbol_catalog"])

    ingest.load_history(workspace, odd["candles"])
    run_in_batches(
        "candle_payloads",
        odd_tables.candle_payloads(),
        (1, 20),
        start_query,
        fail_before="store",
    )
    stored_bars = workspace.store.read().select(*BAR, "payload_id")
    assert_tables_equal(
        stored_bars, run_sql(streams_sql.STREAM_CANDLE_INGEST, odd.folder)
    )
    assert (
        workspace.rejected("ingest").read().where("reason = 'malformed'").count() == 8
    )


def test_freshness_counts_late_duplicate_once(odd, workspace, run_in_batches):
    def start_query(responses):
        return feed.track_freshness(workspace, responses)

    run_in_batches(
        "candle_payloads",
        odd_tables.candle_payloads(),
        (1, 20),
        start_query,
        fail_before="feed_status",
    )
    assert_tables_equal(
        feed.get_status_table(workspace).read(),
        run_sql(streams_sql.STREAM_FEED_FRESHNESS, odd.folder),
    )
    assert (
        "RocksDB"
        in Path(workspace.path("checkpoints/freshness"), "offsets", "0").read_text()
    )


@pytest.mark.parametrize("shuffled", [False, True])
def test_live_hours_match_batch_rollup_regardless_of_arrival_order(
    odd, workspace, run_in_batches, shuffled
):
    rows = odd_tables.candles()
    if shuffled:
        random.Random(0).shuffle(rows)
    run_in_batches(
        "candles",
        rows,
        CANDLE_SPLIT_POINTS[1:],
        partial(hours.maintain_live_hours, workspace),
        "live_minutes",
    )
    assert_tables_equal(
        hours.read_live_hours(workspace),
        run_sql(streams_sql.STREAM_HOURLY_BARS, odd.folder),
    )


def test_long_running_stream_processes_new_files_and_cleans_up_scratch_data(
    spark, workspace, tmp_path
):
    rows = odd_tables.numbered(odd_tables.make_oscillating_bars("A", 100))
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR)
    landing_dir = tmp_path / "candles.parquet"
    initial_entries = set(os.listdir(checkpoint_dir))
    landing_dir.mkdir()
    query = hours.maintain_live_hours(
        workspace, Inputs(spark, str(tmp_path)).stream("candles"), every="1 second"
    )
    try:
        for end in (50, 100):
            odd_tables.write("candles", rows[end - 50 : end], tmp_path / "unfinished")
            (tmp_path / "unfinished").rename(landing_dir / f"{end}.parquet")
            # The first call may return based on a directory listing that started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert (
                hours.read_live_hours(workspace).groupBy().sum("bars").first()[0] == end
            )
    finally:
        query.stop()
    assert set(os.listdir(checkpoint_dir)) == initial_entries


def test_closed_hours_are_emitted_exactly_once(odd, workspace, run_in_batches):
    def start_query(candles):
        return hours.emit_closed_hours(workspace, candles)

    run_in_batches(
        "candles",
        odd_tables.candles(),
        CANDLE_SPLIT_POINTS,
        start_query,
        fail_before="open_hours",
    )
    assert_tables_equal(
        hours.get_closed_hours_table(workspace).read(),
        run_sql(streams_sql.STREAM_CLOSED_HOURS, odd.folder),
    )


def test_alert_loop_matches_batch_job_and_alerts_once_per_hour(
    spark, odd, workspace, run_in_batches
):
    always_alert_strategy = Strategy(boosting=Boosting(trees=10), margin_bp=-9000)

    def start_query(responses):
        return feed.run_alert_loop(
            workspace, responses, odd["symbol_catalog"], strategy=always_alert_strategy
        )

    ingest.load_history(workspace, odd["candles"])
    run_in_batches(
        "candle_payloads",
        odd_tables.candle_payloads(),
        (10,),
        start_query,
        fail_before="rejected/hourly_bands",
    )
    stored_hours = hourly_series_from_bars(workspace.store.read())
    batch_result = predict.raise_hourly_alerts(
        Workspace.temporary(spark), stored_hours, always_alert_strategy
    )
    assert_tables_equal(
        predict.read_hourly_checks(workspace, always_alert_strategy), batch_result
    )
    alerts = predict.alert_table(workspace).read().collect()
    assert len(alerts) == len({alert.target_ts for alert in alerts}) == 2
