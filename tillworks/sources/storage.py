"""File system helpers for operations other than reading and writing tables.

They use the session's Hadoop configuration, so they work on every file system that Spark can read.
"""

import re
from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def find_first_existing_path(spark: SparkSession, paths: Sequence[str]) -> str:
    """Return the first path that exists, or raise ``FileNotFoundError`` listing all of them."""
    for path in paths:
        if exists(spark, path):
            return path
    raise FileNotFoundError(f"No input at any of: {', '.join(paths)}")


def _glob_entries(spark: SparkSession, folder: str, pattern: str) -> Sequence:
    """Return the directory entries that match a glob pattern, sorted by name."""
    escaped_folder = re.sub(r"([*?\[\]{}\\])", r"\\\1", folder)
    fs, hadoop_path = _get_fs_and_path(spark, f"{escaped_folder}/{pattern}")
    return fs.globStatus(hadoop_path) or []


def list_entry_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's entries, or an empty list if it does not exist."""
    return [entry.getPath().getName() for entry in _glob_entries(spark, folder, "*")]


def validate_overwrite_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` if it is unused or contains only Spark output; otherwise raise to protect unrelated files."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    output_entries = _glob_entries(spark, path, "{part-*,_*,.*}")
    if fs.isFile(hadoop_path) or len(output_entries) < len(
        _glob_entries(spark, path, "*")
    ):
        raise FileExistsError(
            f"{path} was not written by a Spark job and will not be replaced"
        )
    return path


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and its parent directories. Fails if the file already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def get_absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, without scheme or host."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, with scheme and host, so that it resolves the same way on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, creating its parent directories. Fails if the file already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(bytearray(content))
