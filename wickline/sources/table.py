"""A merge-on-read Parquet table with atomic commits: each write adds a folder, visible once a manifest lists it.

An interrupted job leaves the table unchanged, and each change writes only its own rows. Readers merge the changes
until there are enough to trigger compaction of the affected partitions. Only one writer at a time is supported.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wickline.session import get_max_changes, write_parquet
from wickline.sources import folders
from wickline.sources.layout import PartitionSpec, TimeRange
from wickline.sources.manifests import Manifest, ManifestStore, Segment

_DIGITS = 10
_BASE_SEGMENT_KINDS = ("replace", "compact")


@dataclass
class Table:
    """A table whose ``key`` identifies a row for :meth:`upsert`, and ``group`` the rows that :meth:`swap` replaces.

    If a ``schema`` is set (``layout`` requires one), writes drop extra columns and fill missing ones with null.
    Every write returns the written rows and accepts ``notes`` as commit metadata. A stream passes its ``batch``
    ID there, and the write is skipped if that batch is already committed.

    Superseded folders are left for the owner to delete, as they may still have active readers. Only a ``private``
    table, which has no other readers, cleans them up, and only those written by this instance.
    """

    spark: SparkSession
    path: str
    schema: str | None = None
    key: Sequence[str] = ()
    group: Sequence[str] = ()
    layout: PartitionSpec | None = None
    private: bool = False
    _own: list[Manifest] = field(default_factory=list, init=False, repr=False)

    def replace(self, rows: DataFrame, **notes: object) -> DataFrame:
        """Overwrite the table with ``rows``."""
        return self._change(rows, "replace", notes)

    def load(self, rows: DataFrame, **notes: object) -> DataFrame:
        """Like :meth:`replace`, but without a shuffle, for input that is already clustered by key."""
        return self._change(rows, "replace", notes, shuffle=False)

    def append(self, rows: DataFrame, **notes: object) -> DataFrame:
        """Append rows. Their keys must not already exist in the table."""
        return self._change(rows, "append", notes)

    def append_missing(self, rows: DataFrame) -> DataFrame:
        """Append only the rows whose keys are not in the table, so that reruns are idempotent."""
        if self.exists():
            rows = rows.join(self.read(), list(self.key), "left_anti").select(
                *rows.columns
            )
        return self.append(rows)

    def upsert(self, rows: DataFrame, **notes: object) -> DataFrame:
        """Insert rows, replacing existing rows with the same key. ``rows`` must be unique by key."""
        return self._change(rows, "upsert", notes)

    def swap(self, rows: DataFrame, **notes: object) -> DataFrame:
        """Overwrite every group that appears in ``rows``."""
        return self._change(rows, "swap", notes)

    def compact(self) -> DataFrame:
        """Rewrite changed partitions so that readers need not merge them. A swap may affect any partition."""
        segments = self._manifests.latest().segments
        has_swap = any(segment.kind == "swap" for segment in segments)
        affected = {
            name
            for segment in segments
            if has_swap or segment.kind not in _BASE_SEGMENT_KINDS
            for name in segment.partitions
        }
        unaffected = {
            name for segment in segments for name in segment.partitions
        } - affected
        self._write(
            self._merged(_narrowed(segments, affected)),
            "compact",
            {},
            _narrowed(segments, unaffected),
        )
        return self.read()

    def read(self, spans: Sequence[TimeRange] | None = None) -> DataFrame:
        """Read a snapshot unaffected by later writes, optionally filtered to ``spans`` on the layout's time column."""
        return self._merged(self._manifests.latest().segments, spans)

    def versions(self) -> DataFrame:
        """Return the current rows and those superseded since the last compaction, without merging."""
        return self._visible(self._numbered(self._manifests.latest().segments))

    def version(self) -> str | None:
        """Return the current version identifier, for later use with :meth:`changes_since`."""
        last_segment = self._manifests.latest().written
        return last_segment and last_segment.folder

    def changes_since(self, version: str | None) -> DataFrame | None:
        """Return current rows appended or upserted after ``version``, or None if an incremental read is impossible."""
        manifest, changes = version and self._manifests.read(int(version[:_DIGITS])), []
        if not manifest or manifest.written.folder != version:
            return None
        while manifest := self._manifests.read(manifest.number + 1):
            changes += [] if manifest.written.kind == "compact" else [manifest.written]
        any_deleted = any(
            not folders.exists(self.spark, f"{self.path}/{change.folder}")
            for change in changes
        )
        return (
            None
            if any_deleted or {"replace", "swap"} & {change.kind for change in changes}
            else self._merged(changes)
        )

    def exists(self) -> bool:
        return self.version() is not None

    def noted(self, name: str) -> object:
        return self._manifests.latest().notes.get(name)

    def has_batch(self, batch: int) -> bool:
        """Return whether ``batch`` is the last committed micro-batch, the only one that Spark may replay."""
        return self.noted("batch") == batch

    def superseded(self) -> list[str]:
        """List the folders that the current snapshot no longer uses, for the owner's retention policy to delete."""
        latest = self._manifests.latest()
        segment_paths = folders.glob_paths(
            self.spark, self.path, "[0-9]" * _DIGITS + "-*"
        )
        paths_by_name = {path.rpartition("/")[2]: path for path in segment_paths}
        unreferenced = paths_by_name.keys() - {
            segment.folder for segment in latest.segments
        }
        return sorted(
            paths_by_name[name]
            for name in unreferenced
            if int(name[:_DIGITS]) <= latest.number
        )

    @property
    def _manifests(self) -> ManifestStore:
        return ManifestStore(self.spark, f"{self.path}/_manifests")

    @property
    def _partitioning(self) -> tuple[str, ...]:
        return (*self.layout.by, "month") if self.layout else ()

    def _change(
        self, rows: DataFrame, kind: str, notes: dict, shuffle: bool = True
    ) -> DataFrame:
        self.schema = self.schema or rows.schema.toNullable().toDDL()
        latest = self._manifests.latest()
        if "batch" in notes and latest.notes.get("batch") == notes["batch"]:
            return self._visible(self._scan([Segment(*latest.notes["batch_rows"])]))
        kept = () if kind == "replace" else latest.segments
        committed = self._write(
            rows.to(StructType.fromDDL(self.schema)),
            kind if kept else "replace",
            notes,
            kept,
            shuffle,
        )
        if sum(
            segment.kind not in _BASE_SEGMENT_KINDS for segment in committed.segments
        ) > get_max_changes(self.spark):
            self._expire(committed)
            self.compact()
        return self._visible(self._scan([committed.written]))

    def _write(
        self,
        rows: DataFrame,
        kind: str,
        notes: dict,
        kept: Sequence[Segment],
        shuffle: bool = True,
    ) -> Manifest:
        previous = self._manifests.latest()
        partition_cols = self._partitioning
        folder = f"{previous.number + 1:0{_DIGITS}d}-{kind}-{uuid.uuid4().hex[:8]}"
        sort_cols = list(dict.fromkeys([*partition_cols, *self.key]))
        if self.layout:
            rows = rows.withColumn("month", self.layout.month(F.col(self.layout.time)))
        if self.layout and shuffle:
            # Cluster long-lived base files by key range. Changes only need a rebalance to limit the file count.
            rows = (
                rows.repartitionByRange(*sort_cols)
                if kind in _BASE_SEGMENT_KINDS
                else rows.hint("rebalance", *partition_cols)
            )
        write_parquet(
            rows.sortWithinPartitions(*sort_cols) if sort_cols else rows,
            f"{self.path}/{folder}",
            partition_cols,
        )

        partition_paths = folders.glob_paths(
            self.spark, self.path, folder + "/*=*" * len(partition_cols)
        )
        new_segment = Segment(
            folder, kind, [path.rpartition(folder)[2] for path in partition_paths]
        )
        notes = (
            previous.notes
            | notes
            | ({"batch_rows": new_segment} if "batch" in notes else {})
        )
        self._manifests.commit(
            manifest := Manifest(
                previous.number + 1, (*kept, new_segment), new_segment, notes
            )
        )
        self._own += [manifest] if self.private else []
        return manifest

    def _expire(self, latest: Manifest) -> None:
        active_folders = {segment.folder for segment in latest.segments}
        for manifest in [
            commit
            for commit in self._own
            if commit.written.folder not in active_folders
        ]:
            folders.remove(self.spark, self._manifests.path(manifest.number))
            folders.remove(self.spark, f"{self.path}/{manifest.written.folder}")
            self._own.remove(manifest)

    def _merged(
        self, segments: Sequence[Segment], spans: Sequence[TimeRange] | None = None
    ) -> DataFrame:
        time_filter = F.lit(True) if spans is None else self.layout.covers(spans)
        rows = self._numbered(segments).where(time_filter)
        for kind, merge_keys, change_filter in (
            ("upsert", self.key, time_filter),
            ("swap", self.group, F.lit(True)),
        ):
            changes = [segment for segment in segments[1:] if segment.kind == kind]
            if changes and not merge_keys:
                raise ValueError(
                    f"{self.path} has changes to merge; open it with the columns that it was written by"
                )
            if changes:
                changed_rows = self._numbered(changes).where(change_filter)
                latest_commits = changed_rows.groupBy(*merge_keys).agg(
                    F.max("_commit").alias("_latest")
                )
                keys_match = [
                    F.col(f"old.{column}") == F.col(f"new.{column}")
                    for column in merge_keys
                ]
                is_superseded = [*keys_match, F.col("_commit") < F.col("_latest")]
                rows = rows.alias("old").join(
                    latest_commits.alias("new"), is_superseded, "left_anti"
                )
        return self._visible(rows)

    def _numbered(self, segments: Sequence[Segment]) -> DataFrame:
        """Read rows with their ``_commit`` number. Base rows, the majority, get 0 as they precede all changes."""
        base_segments = [
            segment for segment in segments if segment.kind in _BASE_SEGMENT_KINDS
        ]
        changes = [
            segment for segment in segments if segment.kind not in _BASE_SEGMENT_KINDS
        ]
        commit_expr = f"bigint(left(substring_index(_metadata.file_path, '/', {-2 - len(self._partitioning)}), {_DIGITS}))"
        scans = [
            (subset, expr)
            for subset, expr in ((base_segments, "0L"), (changes, commit_expr))
            if subset
        ] or [([], "0L")]
        return reduce(
            DataFrame.union,
            (
                self._scan(subset).selectExpr("*", f"{expr} AS _commit")
                for subset, expr in scans
            ),
        )

    def _scan(self, segments: Sequence[Segment]) -> DataFrame:
        if not segments and self.schema is None:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        reader = self.spark.read.option("ignoreInvalidPartitionPaths", True)
        reader = (
            reader.option("basePath", self.path) if segments and self.layout else reader
        )
        reader = (
            reader.schema(self.schema + ", month int" * bool(self.layout))
            if self.schema
            else reader
        )
        subpaths = (
            segment.folder + name
            for segment in segments
            for name in ([""] if segment.whole else segment.partitions)
        )
        rows = reader.parquet(
            *(folders.escape_glob(f"{self.path}/{subpath}") for subpath in subpaths)
        )
        if self.layout:
            # Partition paths do not distinguish an empty string from null.
            string_cols = {
                name: F.coalesce(name, F.lit("")).alias(name) for name in self.layout.by
            }
            rows = rows.select(
                *(
                    string_cols.get(name, name)
                    for name in StructType.fromDDL(self.schema).names
                ),
                "month",
            )
        return rows if segments else rows.limit(0)

    def _visible(self, rows: DataFrame) -> DataFrame:
        return rows.drop("_commit", *self._partitioning[-1:])


def _narrowed(segments: Sequence[Segment], partitions: set[str]) -> list[Segment]:
    """Restrict ``segments`` to the given partitions, dropping segments that contain none of them."""
    matches = (
        (segment, [name for name in segment.partitions if name in partitions])
        for segment in segments
    )
    return [
        segment._replace(
            partitions=names, whole=segment.whole and names == segment.partitions
        )
        for segment, names in matches
        if names
    ]
