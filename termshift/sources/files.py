"""Utilities for small control files on any file system Spark is configured to use."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import accumulate
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def _get_fs_and_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the location as a fully qualified URI that is stable across sessions."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at the location."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def get_modification_time(spark: SparkSession, location: str) -> int | None:
    """Return a path's modification time in epoch milliseconds, or None if it does not exist."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.getFileStatus(path).getModificationTime() if fs.exists(path) else None


def children(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, path = _get_fs_and_path(spark, directory)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def size(spark: SparkSession, location: str) -> int:
    """Return the size of a file or directory tree in bytes, or 0 if it does not exist."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.getContentSummary(path).getLength() if fs.exists(path) else 0


def input_size_within(df: DataFrame, max_bytes: int) -> bool:
    """Check that ``df`` has input files totaling at most ``max_bytes``, stopping once exceeded."""
    uris = df.inputFiles()
    cumulative_sizes = accumulate(size(df.sparkSession, unquote(uri)) for uri in uris)
    return bool(uris) and all(total <= max_bytes for total in cumulative_sizes)


def read_json(spark: SparkSession, location: str) -> Any | None:
    """Read and parse a JSON file, or return None if it does not exist."""
    fs, path = _get_fs_and_path(spark, location)
    if not fs.exists(path):
        return None
    stream = fs.open(path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def create_json_if_absent(spark: SparkSession, location: str, content: Any) -> Any:
    """Create a JSON file if it does not exist, and return the stored content.

    The write is atomic: the content goes to a temporary file that is then renamed. With concurrent
    writers, exactly one wins on file systems where renaming to an existing target fails, such as
    HDFS. On other file systems, writes must be serialized.
    """
    fs, path = _get_fs_and_path(spark, location)
    if not fs.exists(path):
        temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = fs.create(temp_path, False)
        try:
            stream.write(json.dumps(content, indent=1, default=str).encode())
        finally:
            stream.close()
        if not (fs.exists(path) or fs.rename(temp_path, path) or fs.exists(path)):
            raise OSError(f"could not create {location}")
    return read_json(spark, location)


def rename(spark: SparkSession, location: str, new_location: str) -> None:
    """Rename a file within the same file system."""
    fs, path = _get_fs_and_path(spark, location)
    if not fs.rename(path, _get_fs_and_path(spark, new_location)[1]):
        raise OSError(f"could not rename {location} to {new_location}")


def make_folder(spark: SparkSession, directory: str) -> None:
    """Create a directory if it does not exist."""
    fs, path = _get_fs_and_path(spark, directory)
    fs.mkdirs(path)


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named directory that is deleted when the application exits."""
    temp_dir = f"{parent}/{uuid.uuid4().hex}"
    fs, path = _get_fs_and_path(spark, temp_dir)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return temp_dir


@contextmanager
def short_lived_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named directory that is deleted when the ``with`` block exits."""
    temp_dir = make_temporary_folder(spark, parent)
    try:
        yield temp_dir
    finally:
        fs, path = _get_fs_and_path(spark, temp_dir)
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)
