"""A persisted feature table, refreshed incrementally from the candle store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.rows import row_hash
from wickline.functions.times import DAY, floor_time
from wickline.operators.bars import with_start_as_ts
from wickline.operators.incremental import Continuation, feature_ddl, state_ddl
from wickline.plans.marks import changed_series, rows_of
from wickline.schemas import SERIES, SERIES_DDL, VALUES
from wickline.session import materialize, meanwhile
from wickline.settings import IndicatorSettings
from wickline.sources.table import Table
from wickline.sources.workspace import Workspace, build_bar_partition_spec

_KEY = [*SERIES, "ts"]


def _feature_table(workspace: Workspace, settings: IndicatorSettings) -> Table:
    label_ddl = "target_ts timestamp, next_high double, next_low double"
    schema = f"{SERIES_DDL}, {feature_ddl(settings)}, {label_ddl}, outcome string"
    return workspace.table(
        "features", schema, _KEY, layout=build_bar_partition_spec("ts")
    )


def read_features(
    workspace: Workspace, settings: IndicatorSettings = IndicatorSettings()
) -> DataFrame:
    return (
        _feature_table(workspace, settings)
        .read()
        .where(F.col("outcome") != "removed")
        .drop("outcome")
    )


def refresh_features(
    workspace: Workspace, settings: IndicatorSettings = IndicatorSettings()
) -> DataFrame:
    """Sync the feature table with the store, creating it if needed, and return the changed rows.

    Only series written to since the last refresh are read. Those with only appended bars resume from their saved
    state. Those whose earlier bars changed, as detected by a checksum, are rebuilt. ``outcome`` is ``inserted``,
    ``relabelled`` (a new next row), ``revised`` (other values changed) or ``removed``.
    """
    keys = list(SERIES)
    table = _feature_table(workspace, settings)
    store = workspace.store
    state_table = workspace.table(
        "feature_state", f"{state_ddl(settings)}, checksum bigint", SERIES
    )
    metadata = {"source": store.version(), "settings": repr(settings)}
    changed = changed_series(store, state_table, metadata["settings"])
    saved_states = rows_of(state_table.read(), changed)
    bars = with_start_as_ts(rows_of(store.read(), changed))
    checkpoints = materialize(_series_checkpoints(bars, saved_states, settings))
    resumable = checkpoints.where("last_ts IS NOT NULL").drop("checksum")

    new_bars = (
        bars.join(resumable, keys, "left")
        .where("last_ts IS NULL OR ts > last_ts")
        .drop("last_ts")
    )
    # Materialize the new bars: they are read several times and are usually a small part of the store.
    new_bars = materialize(new_bars) if state_table.exists() else bars
    start_states = saved_states.drop("checksum").join(resumable, keys, "left_semi")
    is_initial_load = not (table.exists() or state_table.exists())

    def load_features(df: DataFrame) -> DataFrame:
        return table.load(df.withColumn("outcome", F.lit("inserted")))

    def upsert_features(continuation: Continuation) -> DataFrame:
        rebuilt_series = (
            None if changed is None else changed.join(resumable, keys, "left_anti")
        )
        stale_features = rows_of(
            read_features(workspace, settings), rebuilt_series
        ).join(resumable, keys, "left_anti")
        relabelled = continuation.relabelled().withColumn(
            "outcome", F.lit("relabelled")
        )
        return table.upsert(
            _diff_features(stale_features, continuation.added()).unionByName(relabelled)
        )

    continuation = Continuation.of(
        new_bars, start_states, settings, load_features if is_initial_load else None
    )
    # Write the state last: if the job fails between the two writes, a rerun just rewrites the same rows.
    with meanwhile(
        workspace.spark, lambda: materialize(continuation.state())
    ) as state_future:
        changes = (
            continuation.added() if is_initial_load else upsert_features(continuation)
        )
    updated_states = state_future.result().join(checkpoints.drop("last_ts"), keys)
    if changed is None:
        unchanged_states = saved_states.join(resumable, keys, "left_semi").join(
            updated_states, keys, "left_anti"
        )
        state_table.replace(updated_states.unionByName(unchanged_states), **metadata)
    else:
        state_table.upsert(updated_states, **metadata)
    return changes


def _series_checkpoints(
    bars: DataFrame, saved_states: DataFrame, settings: IndicatorSettings
) -> DataFrame:
    """Return each series' ``checksum`` over all bars, and its saved ``last_ts`` if the bars up to it are unchanged.

    Bars are joined and pre-aggregated by day to limit skew: a hot series sends only one row per day to the final step.
    """
    day_keys = [*SERIES, "day"]
    digest = F.xxhash64(row_hash(["ts", *VALUES]), F.lit(repr(settings)))
    digests = bars.select(
        *SERIES, floor_time("ts", DAY).alias("day"), "ts", digest.alias("digest")
    )
    watermarks = saved_states.select(
        *SERIES, floor_time("last_ts", DAY).alias("day"), "last_ts"
    )
    per_day = digests.join(watermarks, day_keys, "left").groupBy(*day_keys)
    per_day = per_day.agg(
        F.expr("bit_xor(digest) AS whole"),
        F.expr("bit_xor(if(ts > last_ts, 0, digest)) AS known"),
    )
    joined = per_day.join(
        saved_states.selectExpr(*SERIES, "last_ts", "checksum AS expected"),
        list(SERIES),
        "left",
    )
    return joined.groupBy(*SERIES).agg(
        F.expr(
            "if(bit_xor(known) FILTER (WHERE day <= last_ts) = max(expected), max(last_ts), NULL) AS last_ts"
        ),
        F.expr("bit_xor(whole) AS checksum"),
    )


def _diff_features(old: DataFrame, new: DataFrame) -> DataFrame:
    value_cols = [column for column in new.columns if column not in _KEY]
    sides = [
        df.select(*_KEY, F.struct(*value_cols).alias(name))
        for name, df in (("old", old), ("new", new))
    ]
    outcome = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("new").isNull(), "removed")
        .when(~F.col("old.target_ts").eqNullSafe(F.col("new.target_ts")), "relabelled")
        .when(F.col("old") != F.col("new"), "revised")
    )
    joined = sides[0].join(sides[1], _KEY, "full")
    return joined.select(*_KEY, "new.*", outcome.alias("outcome")).where(
        "outcome IS NOT NULL"
    )
