"""Streaming queries over incoming broker responses."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wickline.batches import without_repeats
from wickline.functions.intervals import ONE_MINUTE
from wickline.functions.json_values import json_instant
from wickline.operators.requests import resolve_series_ids
from wickline.operators.rollups import filter_by_interval, hourly_series_from_bars
from wickline.plans.ingest import stored_series
from wickline.plans.marks import rows_of
from wickline.plans.predict import raise_hourly_alerts
from wickline.schemas import BAR_KEY, CANDLE_FIELDS, FEED
from wickline.session import configured, materialize
from wickline.settings import Strategy
from wickline.sources.candle_responses import (
    FAILURE_VERDICTS,
    distinct_responses,
    flatten_candles,
    with_validation_verdict,
    is_accepted,
    select_latest_versions,
    find_rejections,
)
from wickline.sources.layout import get_time_ranges
from wickline.sources.table import Table
from wickline.sources.workspace import Workspace
from wickline.streaming.runner import start

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_STATUS_DDL = (
    "symbol_id bigint, bar_interval string, responses bigint, accepted bigint, failed bigint, "
    "last_fetched_at timestamp, last_end timestamp"
)


def _ingest_batch(
    workspace: Workspace,
    series: DataFrame,
    responses: DataFrame,
    stream_name: str,
    batch_id: int,
) -> DataFrame:
    """Upsert the batch's candles for ``series`` unless a newer version is stored. Return them all, upserted or not."""
    candles = materialize(flatten_candles(with_validation_verdict(responses)))
    workspace.rejected(stream_name).append(find_rejections(candles), batch=batch_id)
    incoming = select_latest_versions(candles).join(series, list(FEED))

    version = F.struct("fetched_at", "payload_id")
    stored_bars = workspace.store.read(
        get_time_ranges(candles, "start_ts", "start_ts", ["bar_interval"])
    )
    stored_versions = stored_bars.where(F.col("payload_id").isNotNull()).select(
        *BAR_KEY, version.alias("stored")
    )
    joined = incoming.join(stored_versions, list(BAR_KEY), "left")
    workspace.store.upsert(
        joined.where(F.col("stored").isNull() | (version > F.col("stored")))
    )
    return incoming


def ingest_candles(
    workspace: Workspace,
    responses: DataFrame,
    catalog: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert new and revised candles for the series that are in the store when the query starts."""
    name = "ingest"
    series = materialize(resolve_series_ids(stored_series(workspace), catalog))
    return start(
        workspace,
        name,
        responses,
        lambda batch_df, batch_id: _ingest_batch(
            workspace, series, batch_df, name, batch_id
        ),
        trigger_interval,
    )


def run_alert_loop(
    workspace: Workspace,
    responses: DataFrame,
    catalog: DataFrame,
    trigger_interval: str | None = None,
    bar_interval: str = ONE_MINUTE,
    strategy: Strategy = Strategy(),
) -> StreamingQuery:
    """Ingest each batch, then retrain and check alerts for symbols with candles in it. The first batch checks all."""
    name = "alert_loop"
    series = materialize(resolve_series_ids(stored_series(workspace), catalog))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_symbols = (
            filter_by_interval(
                _ingest_batch(workspace, series, batch_df, name, batch_id), bar_interval
            )
            .select("symbol")
            .distinct()
        )
        bars = rows_of(
            workspace.store.read(), materialize(batch_symbols) if batch_id else None
        )
        raise_hourly_alerts(
            workspace, hourly_series_from_bars(bars, bar_interval), strategy
        )

    return start(workspace, name, responses, process_batch, trigger_interval)


def get_status_table(workspace: Workspace) -> Table:
    return workspace.table("feed_status", _STATUS_DDL, key=FEED)


def track_freshness(
    workspace: Workspace, responses: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain ``feed_status``: response counts, failure counts and the latest candle time per polled series.

    Duplicates can arrive arbitrarily late, so the deduplication state retains every ``payload_id``, but no
    other columns. The RocksDB state store keeps it on disk rather than on the heap.
    """
    end_times = F.transform(
        "candles", lambda candle: json_instant(candle[CANDLE_FIELDS["end_ts"]])
    )
    last_end = F.when(is_accepted(), F.array_max(end_times)).alias("last_end")
    verdicts = with_validation_verdict(responses).select(
        "payload_id", *FEED, "fetched_at", "verdict", last_end
    )
    # Streaming deduplication only runs after the shuffle, so drop most duplicates map-side first.
    verdicts = distinct_responses(
        verdicts.mapInArrow(partial(without_repeats, key="payload_id"), verdicts.schema)
    )
    status = verdicts.groupBy(*FEED).agg(
        F.count("*").alias("responses"),
        F.count_if(is_accepted()).alias("accepted"),
        F.count_if(F.col("verdict").isin(*FAILURE_VERDICTS)).alias("failed"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.max("last_end").alias("last_end"),
    )
    table = get_status_table(workspace)
    with configured(
        status.sparkSession,
        "spark.sql.streaming.stateStore.providerClass",
        _ROCKSDB_PROVIDER,
    ):
        return start(
            workspace,
            "freshness",
            status,
            lambda batch_df, _: table.upsert(batch_df),
            trigger_interval,
        )
