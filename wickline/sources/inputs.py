"""Readers for the input tables. Each is a ``NAME.parquet`` file or folder, read with an explicit schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from wickline.schemas import INPUT_TABLES
from wickline.sources import folders

MAX_INTERVALS = 1000

# These tables take far longer to parse than to read, so even a few files are worth repartitioning across all cores.
_PARSED_TABLES = ("candle_payloads", "candle_files", "history_files")
_PARSED_TASK_BYTES = 32 << 10
_SPLIT_BYTES = 128 << 20


def read_with_parallelism(
    reader: DataFrameReader, path: str, bytes_per_task: int = 512 << 10
) -> DataFrame:
    """Read Parquet that is expensive to process, targeting one task per ``bytes_per_task``, up to the core count.

    The table is repartitioned only if it is too small for the scan to use all cores.
    """
    df = reader.parquet(folders.escape_glob(path))
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    num_files = len(df.inputFiles())
    if (
        num_files >= num_cores
        or (size_bytes := folders.size(spark, path)) > num_cores * _SPLIT_BYTES
    ):
        return df
    num_partitions = min(num_cores, size_bytes // bytes_per_task)
    return df.repartition(num_partitions) if num_partitions > num_files else df


@dataclass(frozen=True)
class Inputs:
    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        reader = self.spark.read.schema(INPUT_TABLES[name])
        path = f"{self.folder}/{name}.parquet"
        if name in _PARSED_TABLES:
            return read_with_parallelism(reader, path, _PARSED_TASK_BYTES)
        return reader.parquet(folders.escape_glob(path))

    def distinct_responses(self) -> DataFrame:
        """Read deduplicated candle responses. The deduplication shuffle also distributes them for parsing."""
        reader = self.spark.read.schema(INPUT_TABLES["candle_payloads"])
        return reader.parquet(
            f"{folders.escape_glob(self.folder)}/candle_payloads.parquet"
        ).dropDuplicates(["payload_id"])

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a file stream, oldest files first."""
        reader = self.spark.readStream.schema(INPUT_TABLES[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # Use a glob pattern, because a file stream rejects a plain path to a single file.
        df = reader.parquet(f"{folders.escape_glob(self.folder)}/{{{name}.parquet}}")
        num_cores = self.spark.sparkContext.defaultParallelism
        num_partitions = max(
            num_cores, int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        )
        return df.repartition(num_partitions) if name in _PARSED_TABLES else df

    def durations(self) -> dict[str, int]:
        """Map each of the broker's interval names to its duration in seconds."""
        intervals = self["bar_intervals"].take(MAX_INTERVALS + 1)
        if len(intervals) > MAX_INTERVALS:
            raise ValueError(
                f"bar_intervals lists over {MAX_INTERVALS} names; is it the right table?"
            )
        return dict(intervals)
