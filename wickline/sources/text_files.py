"""Read and write folders of text files, preserving file names and line order."""

from __future__ import annotations

import shutil
import uuid
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wickline.batches import group_sorted_batches
from wickline.functions.text import escape_file_name, unescape_file_name
from wickline.session import materialize, create_scratch_folder
from wickline.sources import folders


def read_whole_files(
    spark: SparkSession, folder: str, name_col: str, text_col: str
) -> DataFrame:
    """Read a folder of small files as one row per file, with the columns ``name_col`` and ``text_col``."""
    scan = spark.read.text(folders.escape_glob(folder), wholetext=True).where(
        "_metadata.file_size > 0"
    )
    files = scan.select(_decode_file_name("_metadata.file_name"), "value")
    return files.union(_read_skipped_files(spark, folder)).toDF(name_col, text_col)


def split_files_into_lines(
    files: DataFrame, add_file_metadata: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Like :func:`read_lines`, but for a two-column DataFrame of file names and contents."""
    lines = F.coalesce(
        F.split(F.nullif("text", F.lit("")), r"\r?\n"), F.array(F.lit(None))
    )
    file_lines = files.toDF("file_name", "text").select(
        "file_name", lines.alias("lines")
    )
    with_metadata = add_file_metadata(file_lines.selectExpr("*", "lines[0] AS header"))
    exploded = with_metadata.selectExpr("*", "posexplode(lines)")
    return exploded.selectExpr(
        "* EXCEPT (lines, pos, col)", "pos + 1 AS line_no", "col AS line"
    )


def read_lines(
    spark: SparkSession,
    folder: str,
    add_file_metadata: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Read each ``line`` with its 1-based ``line_no`` and file metadata. An empty file produces one null line.

    ``add_file_metadata`` derives the metadata from ``file_name`` and the first line, ``header``, and must preserve
    any other columns. Spark splits large files across tasks, so lines are numbered within each split, then offset
    by the line counts of the preceding splits.
    """
    lines = materialize(
        spark.read.text(folders.escape_glob(folder), lineSep="\n").selectExpr(
            "_metadata.file_name AS file",
            "_metadata.file_block_start AS first_byte",
            "monotonically_increasing_id() AS serial",
            r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line",
        )
    )
    split_key = ["file", "first_byte"]
    file_window = Window.partitionBy("file").orderBy("first_byte")
    splits = materialize(
        lines.groupBy(*split_key).agg(
            F.count("*").alias("lines"), F.min("serial").alias("serial")
        )
    )
    splits = splits.join(lines.select("serial", "line"), "serial").select(
        *split_key,
        _decode_file_name("file").alias("file_name"),
        F.first("line").over(file_window).alias("header"),
        (F.sum("lines").over(file_window) - F.col("lines") - F.col("serial") + 1).alias(
            "shift"
        ),
    )
    scanned_lines = lines.join(
        materialize(add_file_metadata(splits)), split_key
    ).withColumn("line_no", F.col("serial") + F.col("shift"))
    skipped_file_lines = split_files_into_lines(
        _read_skipped_files(spark, folder), add_file_metadata
    )
    return scanned_lines.select(*skipped_file_lines.columns).union(skipped_file_lines)


def _decode_file_name(column: str) -> Column:
    """Unescape a file name twice: once for Spark's URI encoding and once for any escaping by :func:`write_files`."""
    return unescape_file_name(unescape_file_name(F.col(column)))


def _read_skipped_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files Spark skips: empty ones and those whose names start with a dot or underscore, as a ticker may."""
    location = folders.qualify_path(spark, folder)
    file_system, root = folders.resolve_arrow_path(location)
    listing = (
        file for file in file_system.get_file_info(FileSelector(root)) if file.is_file
    )
    skipped_names = (
        file.base_name for file in listing if not file.size or file.base_name[0] in "._"
    )
    names = [
        name for name in skipped_names if not name.endswith(folders.IN_PROGRESS_MARKER)
    ]

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (name for batch in batches for name in batch["name"].to_pylist()):
            with folders.resolve_arrow_path(location)[0].open_input_file(
                f"{root}/{name}"
            ) as file:
                yield pa.record_batch(
                    {"name": [name], "text": [file.read().decode(errors="replace")]}
                )

    files = spark.createDataFrame(zip(names), "name string").mapInArrow(
        read_files, "name string, text string"
    )
    return files.withColumn("name", unescape_file_name(F.col("name"))).where(
        F.lit(bool(names))
    )


def write_files(
    df: DataFrame,
    text: Column,
    folder: str,
    sort_cols: Sequence[str],
    header: str = "",
    separator: str = "\n",
) -> DataFrame:
    """Write ``text`` to one file per ``file_name``, ordered by ``sort_cols``, overwriting any file of that name.

    Spark's writers cannot set output file names. Instead, rows are sorted across the cluster and each task
    stages its part of each file; only the final concatenation runs as one task per file.
    Returns the names of the written files.
    """
    spark = df.sparkSession
    staging, target = (
        folders.qualify_path(spark, path)
        for path in (create_scratch_folder(spark, "pieces"), folder)
    )
    target_file_system, target_path = folders.resolve_arrow_path(target)
    target_file_system.create_dir(target_path)
    ordered = df.repartitionByRange("file_name", *sort_cols).sortWithinPartitions(
        "file_name", *sort_cols
    )

    def write_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = folders.resolve_arrow_path(staging)
        for file_batches in group_sorted_batches(batches, ["file_name"]):
            path = f"{root}/{uuid.uuid4().hex}"
            with file_system.open_output_stream(path) as part_file:
                for index, batch in enumerate(file_batches):
                    part_file.write(
                        (
                            (separator if index else "")
                            + separator.join(batch["text"].to_pylist())
                        ).encode()
                    )
            yield batch.select(["file_name", "order"]).slice(0, 1).append_column(
                "piece", pa.array([path])
            )

    def merge_parts(parts: pa.Table) -> pa.Table:
        part_paths = parts.sort_by("order")["piece"].to_pylist()
        _concat_part_files(
            staging,
            part_paths,
            target,
            parts["stored_name"][0].as_py(),
            header,
            separator,
        )
        return parts.select(["file_name"]).slice(0, 1)

    keyed = ordered.select(
        "file_name", F.struct(*sort_cols).alias("order"), text.alias("text")
    )
    parts = keyed.mapInArrow(
        write_parts, keyed.drop("text").withColumn("piece", F.lit("")).schema
    )
    files = parts.withColumn("stored_name", escape_file_name(F.col("file_name")))
    # Each small row represents a whole part file. Repartition so Spark does not coalesce them all into one task.
    repartitioned = files.repartition(
        spark.sparkContext.defaultParallelism, "file_name"
    )
    return materialize(
        repartitioned.groupBy("file_name").applyInArrow(merge_parts, "file_name string")
    )


def _concat_part_files(
    staging: str,
    part_paths: list[str],
    target: str,
    name: str,
    header: str,
    separator: str,
) -> None:
    staging_file_system, _ = folders.resolve_arrow_path(staging)
    with folders.whole_file(target, name) as file:
        for index, path in enumerate(part_paths):
            file.write((separator if index else header).encode())
            with staging_file_system.open_input_stream(path) as part_file:
                shutil.copyfileobj(part_file, file)
        file.write(b"\n")
