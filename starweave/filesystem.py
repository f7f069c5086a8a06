"""File utilities for any Hadoop-compatible file system that Spark can access."""

import json
import uuid
from collections.abc import Iterable
from typing import Any

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, resolved with Spark's Hadoop configuration."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def count_names(spark: SparkSession, path: str) -> int:
    """Count a directory's entries. Much faster than fetching the names with ``list_names``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return len(fs.listStatus(hadoop_path)) if fs.exists(hadoop_path) else 0


def get_total_size_bytes(spark: SparkSession, folders: Iterable[str]) -> int:
    """Return the total size in bytes of the files in the given directories."""
    fs_paths = (_get_fs_and_path(spark, folder) for folder in folders)
    return sum(
        fs.getContentSummary(hadoop_path).getLength() for fs, hadoop_path in fs_paths
    )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    write_bytes(spark, path, text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small JSON document, such as a model's parameters."""
    write_text(spark, path, json.dumps(value, indent=2))


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a document written by ``write_json``."""
    return json.loads(read_text(spark, path))


class TemporaryFolder:
    """A randomly named temporary directory, deleted on Spark shutdown unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent.rstrip('/')}/starweave-{uuid.uuid4().hex}"
        self._system, self._location = _get_fs_and_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
