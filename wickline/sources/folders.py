"""File system operations that Spark's readers and writers lack, for any file system Spark supports."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import SparkSession

# Suffix of a file whose write is in progress or was interrupted. Readers skip such files.
IN_PROGRESS_MARKER = ".wickline-unfinished"


def _open(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` fully qualified with Spark's default scheme and working directory."""
    file_system, hadoop_path = _open(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape the glob metacharacters in ``path``."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> Iterator[str]:
    """Return the paths under ``folder`` that match a glob pattern, in reverse order; empty if the folder is missing."""
    file_system, hadoop_path = _open(spark, f"{escape_glob(folder)}/{pattern}")
    return (
        status.getPath().toString()
        for status in reversed(file_system.globStatus(hadoop_path) or ())
    )


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    file_system, hadoop_path = _open(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def create(
    spark: SparkSession, parent: str, label: str, remove_at_exit: bool = False
) -> str:
    """Create a uniquely named folder in ``parent`` and return its path."""
    path = f"{parent}/{label}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _open(spark, path)
    file_system.mkdirs(hadoop_path)
    if remove_at_exit:
        file_system.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Create a temporary folder with :func:`create` and delete it when the context exits."""
    path = create(spark, parent, label)
    try:
        yield path
    finally:
        remove(spark, path)


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a file or folder. Only use this on paths that the caller created."""
    file_system, hadoop_path = _open(spark, path)
    file_system.delete(hadoop_path, True)


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _open(spark, path)
    return file_system.exists(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small file, or None if it does not exist."""
    file_system, hadoop_path = _open(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    with closing(file_system.open(hadoop_path)) as file:
        return bytes(file.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    file_system, hadoop_path = _open(spark, path)
    with closing(file_system.create(hadoop_path, True)) as file:
        file.write(text.encode())


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file by renaming a temporary one, so readers never see a partial write."""
    temp_path = f"{path}.{uuid.uuid4().hex}{IN_PROGRESS_MARKER}"
    write_text(spark, temp_path, text)
    file_system, hadoop_path = _open(spark, path)
    if file_system.exists(hadoop_path) or not file_system.rename(
        _open(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(f"{path} was written by someone else meanwhile")


def resolve_arrow_path(location: str) -> tuple[pafs.FileSystem, str]:
    """Resolve a :func:`qualify_path` result to a PyArrow file system and path, as tasks cannot use Hadoop's API."""
    if location.startswith("file:"):
        return pafs.LocalFileSystem(), os.path.normpath(location.removeprefix("file:"))
    return pafs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))


@contextmanager
def whole_file(location: str, name: str) -> Iterator[pa.NativeFile]:
    """Open a temporary output file in a folder from :func:`qualify_path`, and rename it to ``name`` on success."""
    file_system, folder = resolve_arrow_path(location)
    temp_path = f"{folder}/.{uuid.uuid4().hex}{IN_PROGRESS_MARKER}"
    with file_system.open_output_stream(temp_path) as file:
        yield file
    file_system.move(temp_path, f"{folder}/{name}")
