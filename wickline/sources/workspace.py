"""Storage locations for job tables, files and streaming checkpoints."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from wickline.functions.intervals import DURATIONS
from wickline.functions.times import DAY
from wickline.schemas import (
    BAR_DDL,
    BAR_KEY,
    CANDLE_DDL,
    FEED,
    FEED_DDL,
    INPUT_TABLES,
    SERIES,
)
from wickline.session import meanwhile, create_scratch_folder
from wickline.sources.layout import PartitionSpec
from wickline.sources.table import Table

# The store also records each bar's lineage: imported history, a response or a download request.
STORE_DDL = f"{BAR_DDL}, row_id bigint, payload_id bigint, fetched_at timestamp, request_id bigint"


def _build_interval_predicate(seconds: range) -> str:
    return f"bar_interval IN {tuple(name for name, duration in DURATIONS.items() if duration in seconds)}"


def build_bar_partition_spec(time_col: str) -> PartitionSpec:
    """Partition by month for bars of up to five minutes, by year for other intraday bars, and otherwise by decade."""
    months = f"CASE WHEN {_build_interval_predicate(range(301))} THEN 1 WHEN {_build_interval_predicate(range(301, DAY))} THEN 12 ELSE 120 END"
    return PartitionSpec(time_col, ("bar_interval",), months)


@dataclass(frozen=True)
class Workspace:
    """Resolves dataset names to paths under ``root``, with per-name overrides in ``locations``."""

    spark: SparkSession
    root: str
    locations: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def temporary(cls, spark: SparkSession) -> Workspace:
        """Create an empty workspace in shared scratch space for the lifetime of the application."""
        return cls(spark, create_scratch_folder(spark, "workspace"))

    def path(self, name: str) -> str:
        return self.locations.get(name, f"{self.root}/{name}")

    def table(
        self,
        name: str,
        schema: str | None = None,
        key: Sequence[str] = (),
        **options: object,
    ) -> Table:
        return Table(self.spark, self.path(name), schema, key, **options)

    @property
    def store(self) -> Table:
        """The candle store: one row per bar."""
        return self.table(
            "store",
            STORE_DDL,
            BAR_KEY,
            group=SERIES,
            layout=build_bar_partition_spec("start_ts"),
        )

    @property
    def feed(self) -> Table:
        """The candles from all responses parsed so far. May contain duplicates from different runs."""
        schema = f"{FEED_DDL}, {CANDLE_DDL}, payload_id bigint, fetched_at timestamp"
        return self.table(
            "feed",
            schema,
            [*FEED, "start_ts", "payload_id"],
            layout=build_bar_partition_spec("start_ts"),
        )

    @property
    def catalog(self) -> Table:
        """The symbol catalog: one instrument record per user-entered search term."""
        return self.table("catalog", INPUT_TABLES["symbol_catalog"], key=["requested"])

    def rejected(self, name: str, schema: str | None = None) -> Table:
        """Return a job's table of rejected rows, each with its ``reason``."""
        return self.table(f"rejected/{name}", schema)

    def reject(self, name: str, df: DataFrame) -> None:
        """Write this run's rejected rows, overwriting those of the previous run."""
        self.rejected(name).replace(df)

    def rejecting(self, name: str, df: DataFrame) -> AbstractContextManager:
        """Run :meth:`reject` concurrently with the body of the ``with`` block."""
        return meanwhile(self.spark, lambda: self.reject(name, df))
