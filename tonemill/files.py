"""File operations using the Hadoop FileSystem API, so they work on any storage Spark supports."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import closing
from typing import NamedTuple

from pyarrow import fs
from pyspark.sql import SparkSession

_COMMIT_MARKER = "_COMMITTED"
_HIDDEN = re.compile("/[_.]")


class DataFile(NamedTuple):
    """A file's full path and its size in bytes."""

    path: str
    size: int


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return hadoop_fs.exists(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's entries, or an empty list if the folder does not exist."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not hadoop_fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in hadoop_fs.listStatus(hadoop_path)]


def iter_data_files(spark: SparkSession, path: str) -> Iterator[DataFile]:
    """Lazily yield the non-hidden files at the path, recursing into subfolders."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    root = hadoop_fs.makeQualified(hadoop_path).toString()
    statuses = hadoop_fs.listFiles(hadoop_path, True)
    while statuses.hasNext():
        status = statuses.next()
        file = DataFile(status.getPath().toString(), status.getLen())
        if not _HIDDEN.search(file.path.removeprefix(root)):
            yield file


def count_row_groups(spark: SparkSession, path: str) -> int:
    """Return a Parquet file's row group count, which limits its read parallelism."""
    parquet = spark._jvm.org.apache.parquet.hadoop
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    input_file = parquet.util.HadoopInputFile.fromPath(hadoop_path, hadoop_fs.getConf())
    with closing(parquet.ParquetFileReader.open(input_file)) as reader:
        return reader.getRowGroups().size()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path as Spark resolves it, including the filesystem scheme."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return hadoop_fs.makeQualified(hadoop_path).toString()


def resolve_executor_path(qualified_path: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow filesystem and path for executor-side Python, which has no JVM access."""
    if qualified_path.startswith("file:"):
        return fs.LocalFileSystem(), qualified_path.removeprefix("file:")
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", qualified_path))


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(hadoop_fs.open(hadoop_path)) as file:
        return bytes(file.readAllBytes())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(hadoop_fs.create(hadoop_path, False)) as file:
        file.write(bytearray(content))


def commit(spark: SparkSession, folder: str) -> None:
    """Create a commit marker to indicate that the folder is fully written."""
    hadoop_fs, marker_path = _resolve_hadoop_path(spark, f"{folder}/{_COMMIT_MARKER}")
    hadoop_fs.create(marker_path, False).close()


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder contains a commit marker."""
    return exists(spark, f"{folder}/{_COMMIT_MARKER}")


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder recursively. Use only on folders the caller created in the current run."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    hadoop_fs.delete(hadoop_path, True)
