"""Streaming hourly rollups of minute candles: upserted live hours and append-only closed hours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wickline.functions.times import SECONDS_PER_HOUR, add_seconds, floor_time
from wickline.operators.arrival import in_order_rows
from wickline.operators.bars import deduplicate_bars, has_timestamps, with_finite_values
from wickline.operators.rollups import filter_by_interval, closing_hour, roll_up_hours
from wickline.schemas import INPUT_TABLES, VALUES_DDL
from wickline.session import materialize
from wickline.sources.layout import PartitionSpec, get_time_ranges
from wickline.sources.table import Table
from wickline.sources.workspace import Workspace
from wickline.streaming.runner import start

_HOUR_DDL = f"symbol string, ts timestamp, {VALUES_DDL}, bars bigint"
_HOUR_KEY = ["symbol", "ts"]
_MINUTE_KEY = ["symbol", "start_ts"]


def _get_live_hours_table(workspace: Workspace) -> Table:
    return workspace.table(
        "live_hours", _HOUR_DDL, _HOUR_KEY, layout=PartitionSpec("ts")
    )


def read_live_hours(workspace: Workspace) -> DataFrame:
    """Return the current hourly bars, excluding empty or incomplete hours (stored with null ``bars``)."""
    return _get_live_hours_table(workspace).read().where(F.col("bars").isNotNull())


def maintain_live_hours(
    workspace: Workspace, candles: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Keep hourly bars consistent with the batch rollup by recomputing hours affected by late or revised candles.

    Revisions can arrive at any time, so the latest minute bars are stored instead of using a watermark.
    """
    minutes_table = workspace.table(
        "live_minutes",
        INPUT_TABLES["candles"],
        _MINUTE_KEY,
        layout=PartitionSpec("start_ts"),
        private=True,
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        existing = minutes_table.read(get_time_ranges(batch_df, "start_ts", "start_ts"))
        existing = existing.select(
            *_MINUTE_KEY,
            F.col("row_id").alias("old_row_id"),
            closing_hour().alias("old_ts"),
        )
        is_newer = F.col("old_row_id").isNull() | (
            F.col("row_id") > F.col("old_row_id")
        )
        updates = materialize(
            deduplicate_bars(batch_df)
            .join(existing, _MINUTE_KEY, "left")
            .where(is_newer)
        )

        # A revision that changes a bar's end time also affects the hour it previously belonged to.
        hour_col = F.explode(F.array_compact(F.array(closing_hour(), "old_ts"))).alias(
            "ts"
        )
        affected_hours = updates.select("symbol", hour_col).distinct()
        # Only key filters also reduce the merge work, so first convert the hours to a start_ts range.
        hour_ranges = get_time_ranges(
            updates.select(hour_col), "ts", add_seconds("ts", SECONDS_PER_HOUR)
        )
        versions_in_range = minutes_table.versions().where(
            F.col("end_ts").between(*hour_ranges[0].ends())
            if hour_ranges
            else F.lit(False)
        )
        stored = minutes_table.read(
            get_time_ranges(versions_in_range, "start_ts", "start_ts")
        )
        stored_with_hour = stored.withColumn("ts", closing_hour())
        unchanged = stored_with_hour.join(affected_hours, _HOUR_KEY, "left_semi").join(
            updates, _MINUTE_KEY, "left_anti"
        )
        rollup_input = unchanged.select(*stored.columns).union(
            updates.select(*stored.columns)
        )

        # Upsert hours first: a batch retried before its minutes are committed computes the same updates.
        _get_live_hours_table(workspace).upsert(
            affected_hours.join(roll_up_hours(rollup_input), _HOUR_KEY, "left")
        )
        minutes_table.upsert(updates)

    return start(
        workspace, "live_hours", filter_by_interval(candles), process_batch, every
    )


def get_closed_hours_table(workspace: Workspace) -> Table:
    return workspace.table(
        "closed_hours", _HOUR_DDL, _HOUR_KEY, layout=PartitionSpec("ts")
    )


def emit_closed_hours(
    workspace: Workspace, candles: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append each hour once, when its symbol has a candle in a later hour. Duplicate and late candles are dropped.

    Symbols stop trading at different times, so progress is tracked per symbol rather than with a global watermark.
    The state table holds the candles of each symbol's open hour, with their latest ``end_ts`` as ``mark``.
    """
    schema = f"{INPUT_TABLES['candles']}, mark timestamp"
    open_hours_table = workspace.table(
        "open_hours", schema, group=["symbol"], private=True
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if open_hours_table.has_batch(batch_id):
            return
        buffered = materialize(
            open_hours_table.read().join(
                batch_df.select("symbol").distinct(), "symbol", "left_semi"
            )
        )
        watermarks = buffered.where("end_ts = mark").select("symbol", "mark")
        after_watermark = (
            batch_df.join(watermarks, "symbol", "left")
            .where("mark IS NULL OR end_ts > mark")
            .drop("mark")
        )
        accepted = with_finite_values(
            in_order_rows(after_watermark, ["symbol"], "end_ts")
        )
        minutes = materialize(accepted.unionByName(buffered.drop("mark")))

        minutes_with_watermark = minutes.join(
            materialize(minutes.groupBy("symbol").agg(F.max("end_ts").alias("mark"))),
            "symbol",
        )
        is_closed = F.col("end_ts") < floor_time("mark", SECONDS_PER_HOUR)
        get_closed_hours_table(workspace).append(
            roll_up_hours(minutes_with_watermark.where(is_closed)), batch=batch_id
        )
        open_hours_table.swap(minutes_with_watermark.where(~is_closed), batch=batch_id)

    return start(
        workspace,
        "closed_hours",
        filter_by_interval(candles).where(has_timestamps()),
        process_batch,
        every,
    )
