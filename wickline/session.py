"""Spark session setup, configurable size limits, and scratch storage that survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor, as_completed
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from wickline.sources import folders

CHECKPOINT_DIR = "spark.checkpoint.dir"
BLOCK_ROWS = "spark.wickline.blockRows"
FIT_ROWS = "spark.wickline.fitRows"
MAX_CHANGES = "spark.wickline.maxChanges"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split join partitions skewed by a hot symbol, even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike Spark's default INT96, this type has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Reduce per-plan overhead: jobs chain many small plans, and streams rebuild theirs for every micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_FIT_BYTES_PER_ROW = 500

_current_scratch_scope: ContextVar[str | None] = ContextVar(
    "scratch_scope", default=None
)


def build_session(options: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings. The library also works with any other session."""
    return (
        SparkSession.builder.appName("wickline")
        .config(map=SESSION_DEFAULTS | (options or {}))
        .getOrCreate()
    )


def block_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows of one series per task. Longer series are split into blocks."""
    return int(spark.conf.get(BLOCK_ROWS, "250000"))


def get_max_fit_rows(spark: SparkSession) -> int:
    """Return the row limit for fitting a model in a single task. Larger datasets use distributed training.

    The default is derived from the per-task share of PySpark memory, falling back to executor memory.
    """
    memory = spark.conf.get("spark.executor.pyspark.memory", None) or spark.conf.get(
        "spark.executor.memory", "1g"
    )
    task_slots = int(spark.conf.get("spark.executor.cores", "1")) // int(
        spark.conf.get("spark.task.cpus", "1")
    )
    task_memory_mb = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsMb(
        memory
    ) // max(task_slots, 1)
    return int(
        spark.conf.get(FIT_ROWS, str((task_memory_mb << 20) // _FIT_BYTES_PER_ROW))
    )


def get_max_changes(spark: SparkSession) -> int:
    """Return the maximum number of changes a table merges on read. Exceeding it triggers compaction."""
    return int(spark.conf.get(MAX_CHANGES, "300"))


def task_count(spark: SparkSession, work: int, least: int, usual: int) -> int:
    """Return the task count for work that is more expensive than Spark would estimate from its size in bytes.

    Use up to one task per core, provided each gets ``least`` units of work. Beyond that, target ``usual`` units
    per task, capped at 32 tasks per core or the session's shuffle partition count, whichever is greater.
    """
    cores = spark.sparkContext.defaultParallelism
    max_tasks = max(32 * cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return max(
        1, min(cores, work // least), min(max_tasks, work // (usual * cores) * cores)
    )


def bounded_task_count(spark: SparkSession, rows: int) -> int:
    """Return the task count for processing ``rows`` in memory, limiting each task to roughly one block."""
    return max(
        min(spark.sparkContext.defaultParallelism, rows // 4_000),
        rows // block_rows(spark) + 1,
    )


@contextmanager
def meanwhile(spark: SparkSession, job: Callable[[], object]) -> Iterator[Future]:
    """Run an independent Spark job in the background and wait for it on exit. Raise if the job or the block fails."""
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
        yield future
        future.result()


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], object]], at_once: int
) -> None:
    """Run independent Spark jobs, up to ``at_once`` at a time. Cancel pending jobs on the first failure."""
    with ThreadPoolExecutor(max_workers=at_once) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        try:
            for job in as_completed(futures):
                job.result()
        finally:
            pool.shutdown(cancel_futures=True)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a scratch folder under the cluster's shared checkpoint directory.

    It is removed when the enclosing :func:`scratch_scope` exits, or at application exit if there is no scope.
    """
    return folders.create(
        spark,
        _current_scratch_scope.get() or _get_checkpoint_dir(spark),
        label,
        remove_at_exit=_current_scratch_scope.get() is None,
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Remove this scope's scratch data on exit so it does not accumulate in a long-running application."""
    with folders.temporary(spark, _get_checkpoint_dir(spark), "scope") as path:
        token = _current_scratch_scope.set(path)
        try:
            yield
        finally:
            _current_scratch_scope.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared scratch storage and read them back, so they can be reused even after executor loss.

    This also gives Spark accurate size statistics for the small side of a join. It can then broadcast that side
    if it is small enough, or split skewed partitions, which it cannot do when joining directly to an aggregate.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, 'stage')}/rows"
    write_parquet(rows, path)
    return spark.read.schema(rows.schema).parquet(folders.escape_glob(path))


def write_parquet(rows: DataFrame, path: str, partitioning: Iterable[str] = ()) -> None:
    """Write Parquet to a new folder. Dictionary encoding is limited to strings; on prices it only adds overhead."""
    options = {
        f"parquet.enable.dictionary#{name}": True
        for name, dtype in rows.dtypes
        if dtype == "string"
    }
    rows.write.options(**options).option(
        "parquet.enable.dictionary", False
    ).partitionBy(*partitioning).parquet(path)


@contextmanager
def configured(spark: SparkSession, option: str, value: str) -> Iterator[None]:
    """Temporarily override a session option, restoring its previous value on exit."""
    previous_value = spark.conf.get(option)
    spark.conf.set(option, value)
    try:
        yield
    finally:
        spark.conf.set(option, previous_value)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="wickline-")
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()
