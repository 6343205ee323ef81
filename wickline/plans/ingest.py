"""Jobs that load and incrementally update the candle store.

Each job modifies the store in one atomic write, so an interrupted job leaves every series unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.intervals import DURATIONS, Durations
from wickline.functions.rows import any_differs
from wickline.operators import requests as ranges
from wickline.operators.bars import (
    deduplicate_bars,
    first_n_per_key,
    has_timestamps,
    with_finite_values,
)
from wickline.plans.marks import MARK_DDL, follow_marks
from wickline.schemas import (
    BAR,
    BAR_KEY,
    CANDLE,
    FEED,
    FEED_DDL,
    SERIES,
    SERIES_DDL,
    VALUES,
)
from wickline.session import materialize, meanwhile
from wickline.sources.candle_csv import parse_lines
from wickline.sources.candle_responses import (
    distinct_responses,
    flatten_candles,
    with_validation_verdict,
    is_accepted,
    select_latest_versions,
    find_rejections,
)
from wickline.sources.json_text import LATEST_FIRST
from wickline.sources.layout import get_time_ranges
from wickline.sources.table import Table
from wickline.sources.workspace import Workspace

UNTIMED_TABLE = "untimed_candles"

_IS_VALID = "reason IS NULL"
_IS_REJECTED = "reason IS NOT NULL"


def load_history(workspace: Workspace, candles: DataFrame) -> DataFrame:
    """Overwrite the store with the latest version of each bar in ``candles``. Rows missing a timestamp are rejected."""
    with workspace.rejecting(
        UNTIMED_TABLE,
        candles.where(~has_timestamps()).selectExpr("*", "'no_time' AS reason"),
    ):
        return _load_deduplicated_bars(workspace.store, candles)


def _load_deduplicated_bars(store: Table, candles: DataFrame) -> DataFrame:
    """Deduplicate and load bars. A single range shuffle both clusters files by key and colocates a bar's versions."""
    timestamped = candles.where(has_timestamps()).withColumn(
        "month", store.layout.month(F.col("start_ts"))
    )
    partitioned = timestamped.repartitionByRange(
        "bar_interval", "month", "symbol", "start_ts"
    )
    return store.load(deduplicate_bars(partitioned, by_series=True, within=["month"]))


def import_candle_files(workspace: Workspace, lines: DataFrame) -> DataFrame:
    """Parse candle file lines into ``imported_candles``, rejecting invalid files and lines."""
    parsed = materialize(parse_lines(lines))
    with workspace.rejecting(
        "candle_files",
        parsed.where(_IS_REJECTED).select("file_name", "line_no", "line", "reason"),
    ):
        return workspace.table("imported_candles").replace(
            parsed.where(_IS_VALID).select(*SERIES, "line_no", *CANDLE)
        )


def store_imported_candles(workspace: Workspace, imported: DataFrame) -> DataFrame:
    """Overwrite each imported file's series in the store, keeping the last line for each start time."""
    store = workspace.store
    candles = imported.withColumn("row_id", F.col("line_no").cast("bigint"))
    return (
        store.swap(deduplicate_bars(candles))
        if store.exists()
        else _load_deduplicated_bars(store, candles)
    )


def validate_responses(workspace: Workspace, responses: DataFrame) -> DataFrame:
    """Return each response's validation verdict, and record rejected responses with their raw JSON."""
    validated = with_validation_verdict(distinct_responses(responses)).drop("candles")
    verdicts = materialize(
        validated.withColumn("json_text", F.when(~is_accepted(), F.col("json_text")))
    )
    workspace.reject(
        "responses",
        verdicts.where(~is_accepted()).withColumnRenamed("verdict", "reason"),
    )
    return verdicts.select("payload_id", *FEED, "verdict", "elements")


def ingest_new_responses(workspace: Workspace, responses: DataFrame) -> None:
    """Incrementally parse new responses into the feed and record rejections.

    Payload ids increase in arrival order, so the scan can skip ids up to the high-water mark. If the response count
    reveals a late arrival below that mark, all responses are reprocessed.
    """
    feed = workspace.feed
    rejected = workspace.rejected("feed")
    parsed_count, max_parsed_id = feed.noted("parsed") or (0, None)
    is_new = (
        F.lit(True) if max_parsed_id is None else F.col("payload_id") > max_parsed_id
    )
    ids = responses.select("payload_id").distinct()
    total_count, max_id, new_count = ids.agg(
        F.count("*"), F.max("payload_id"), F.count_if(is_new)
    ).first()
    if feed.exists() and (total_count, max_id) == (parsed_count, max_parsed_id):
        return
    received = materialize(
        flatten_candles(
            with_validation_verdict(
                responses.where(is_new | F.lit(total_count - new_count > parsed_count))
            )
        )
    )
    rejected.append(find_rejections(received), batch=[total_count, max_id])
    feed.append(select_latest_versions(received), parsed=[total_count, max_id])


def read_feed(
    workspace: Workspace, requested_ranges: DataFrame | None = None
) -> DataFrame:
    """Return the latest version of each candle in the feed, optionally pruned to ``requested_ranges``.

    ``requested_ranges`` has a symbol id, an interval, ``range_start`` and ``range_end``. Only matching partitions are
    read and deduplicated, but the result may still include candles outside the ranges.
    """
    if requested_ranges is None:
        candles = workspace.feed.read()
    else:
        time_ranges = get_time_ranges(
            requested_ranges, "range_start", "range_end", ["bar_interval"]
        )
        candles = workspace.feed.read(time_ranges).join(
            requested_ranges.select(*FEED), list(FEED), "left_semi"
        )
    return first_n_per_key(candles, [*FEED, "start_ts"], LATEST_FIRST)


def build_feed(workspace: Workspace, responses: DataFrame) -> DataFrame:
    """Update ``feed`` and return the latest version of every candle received from the broker."""
    ingest_new_responses(workspace, responses)
    return read_feed(workspace)


def store_marks(workspace: Workspace) -> DataFrame:
    """Return the high-water mark (maximum ``end_ts``) of each stored series."""
    marks_table = workspace.table("store_marks", f"{SERIES_DDL}, {MARK_DDL}", SERIES)
    return follow_marks(workspace.store, marks_table, "end_ts").toDF(*SERIES, "end_ts")


def stored_series(workspace: Workspace) -> DataFrame:
    """Return stored series keys, possibly with duplicates. Includes series whose rows all lacked a timestamp."""
    stored = store_marks(workspace).select(*SERIES)
    untimed = workspace.rejected(UNTIMED_TABLE, SERIES_DDL)
    return stored.union(untimed.read())


def backfill(
    workspace: Workspace,
    catalog: DataFrame,
    responses: DataFrame,
    intervals: Durations,
    now: datetime,
) -> DataFrame:
    """Load the history of every catalog symbol that has no series yet at ``intervals``. Returns the added bars."""
    with meanwhile(workspace.spark, lambda: ingest_new_responses(workspace, responses)):
        plan = materialize(
            ranges.plan_backfill(catalog, stored_series(workspace), now, intervals)
        )
    return workspace.store.append(
        ranges.select_planned_candles(plan, read_feed(workspace, plan))
    )


def update(
    workspace: Workspace, catalog: DataFrame, responses: DataFrame, now: datetime
) -> DataFrame:
    """Extend each stored series from its high-water mark to ``now``. Returns the fetched bars.

    The update is incremental: stored bars are not rescanned and responses are not reparsed. Series without a catalog
    id are recorded as rejected and left unchanged. For corrections to earlier bars, see :func:`apply_corrections`.
    """

    def refresh_feed_marks() -> DataFrame:
        ingest_new_responses(workspace, responses)
        return follow_marks(
            workspace.feed,
            workspace.table("feed_marks", f"{FEED_DDL}, {MARK_DDL}", FEED),
            "start_ts",
        )

    store = workspace.store
    with meanwhile(workspace.spark, refresh_feed_marks) as feed_marks_future:
        plan = materialize(ranges.plan_update(store_marks(workspace), catalog, now))
        start_marks = follow_marks(
            store,
            workspace.table("store_starts", f"{SERIES_DDL}, {MARK_DDL}", SERIES),
            "start_ts",
        )
    # Skip series with no new candles. Otherwise one stale series would force a scan of the feed back to its last bar.
    pending = plan.join(feed_marks_future.result(), list(FEED)).where(
        "range_start <= mark"
    )
    # Upserts are merged on read, which costs every reader a join over the whole store. Upsert only if a stored bar
    # can be fetched again, which requires a bar with end_ts <= start_ts.
    overlapping = (
        pending.drop("mark")
        .join(start_marks, list(SERIES))
        .where("range_start <= mark")
    )
    write = store.append if overlapping.isEmpty() else store.upsert
    with workspace.rejecting(
        "update",
        plan.where("symbol_id IS NULL").selectExpr(*SERIES, "'no_id' AS reason"),
    ):
        return write(ranges.select_planned_candles(plan, read_feed(workspace, pending)))


def apply_corrections(
    workspace: Workspace, catalog: DataFrame, responses: DataFrame
) -> DataFrame:
    """Upsert new and changed feed candles into the stored series, regardless of age. Returns the change log."""
    with meanwhile(workspace.spark, lambda: ingest_new_responses(workspace, responses)):
        series = materialize(
            ranges.resolve_series_ids(stored_series(workspace), catalog)
        )
    incoming = read_feed(workspace).join(series, list(FEED))
    joined = incoming.alias("new").join(
        workspace.store.read().alias("old"), list(BAR_KEY), "left"
    )
    changes = joined.where(any_differs("new", "old", ["end_ts", *VALUES])).selectExpr(
        "new.*",
        "if(old.end_ts IS NULL, 'inserted', 'updated') AS outcome",
        "old.close_px AS old_close_px",
        "old.volume AS old_volume",
    )
    change_log = workspace.table("corrections").replace(changes)
    workspace.store.upsert(change_log)
    return change_log.select(*BAR, "outcome", "old_close_px", "old_volume")


def merge_revisions(
    workspace: Workspace, candles: DataFrame, catalog: DataFrame, responses: DataFrame
) -> DataFrame:
    """Write stored and fetched candles to ``revisions``, dropping only exact duplicates to preserve every version."""
    series = materialize(ranges.resolve_series_ids(candles, catalog))
    received = materialize(
        flatten_candles(
            with_validation_verdict(ranges.filter_responses(responses, series))
        )
    )
    with workspace.rejecting("revisions", find_rejections(received)):
        incoming = received.where(is_accepted()).join(series, list(FEED))
        merged = (
            with_finite_values(candles)
            .select(*BAR)
            .union(incoming.select(*BAR))
            .distinct()
        )
        return workspace.table("revisions").replace(merged)


@contextmanager
def _prepare_requests(
    workspace: Workspace,
    checked: DataFrame,
    responses: DataFrame,
    durations: Durations,
    bars: int,
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the valid requests in ``checked`` and the feed for their ranges. Record the rest as rejected."""
    valid_requests = checked.where(_IS_VALID).drop("reason")
    with workspace.rejecting("requests", checked.where(_IS_REJECTED)):
        ingest_new_responses(workspace, responses)
        yield valid_requests, read_feed(
            workspace, ranges.with_ranges(valid_requests, durations, bars)
        )


def fetch_ranges(
    workspace: Workspace,
    requests: DataFrame,
    responses: DataFrame,
    durations: Durations = DURATIONS,
) -> DataFrame:
    """Return the recent candles for each request without accessing the store."""
    validated = ranges.validate_requests(requests, durations)
    with _prepare_requests(
        workspace, validated, responses, durations, ranges.FETCH_BARS
    ) as (valid_requests, feed):
        return ranges.join_requests_to_feed(valid_requests, feed, durations).select(
            "request_id", *FEED, *CANDLE
        )


def download_series(
    workspace: Workspace,
    requests: DataFrame,
    responses: DataFrame,
    durations: Durations = DURATIONS,
) -> DataFrame:
    """Overwrite each requested series with a fresh download, using its latest request that returns candles."""
    validated = ranges.validate_requests(requests, durations, named=True)
    with _prepare_requests(
        workspace, validated, responses, durations, ranges.DOWNLOAD_BARS
    ) as (valid_requests, feed):
        nonempty_requests = ranges.requests_with_candles(
            valid_requests, feed, durations, ranges.DOWNLOAD_BARS
        )
        latest_requests = first_n_per_key(nonempty_requests, SERIES, "request_id DESC")
        return workspace.store.swap(
            ranges.join_requests_to_feed(
                latest_requests, feed, durations, ranges.DOWNLOAD_BARS
            )
        )
