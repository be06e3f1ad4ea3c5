"""Intermediate results that outlive any executor, kept in the shared folder ``spark.checkpoint.dir``."""

import contextlib
import functools
import re
import tempfile
import threading
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

_SETUP_LOCK = threading.Lock()
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@functools.cache
def _local_folder() -> tempfile.TemporaryDirectory:
    """Return the fallback checkpoint directory for local mode. It is removed when the process exits."""
    return tempfile.TemporaryDirectory(prefix="tillworks-", ignore_cleanup_errors=True)


def _checkpoint_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, setting it on the SparkContext if none is set yet."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _SETUP_LOCK:
        if sc.getCheckpointDir() is None:
            if not configured_dir and not re.fullmatch(r"local(\[.*])?", sc.master):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that every executor can reach"
                )
            sc.setCheckpointDir(configured_dir or _local_folder().name)
    return configured_dir or sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame and return the result, with its lineage truncated."""
    _checkpoint_folder(df.sparkSession)
    return df.checkpoint()


@contextlib.contextmanager
def _releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def checkpoint_to_parquet(df: DataFrame, release_shuffles: bool = False) -> DataFrame:
    """Checkpoint to Parquet: slower to write than ``checkpoint``, but compressed, prunable and with real size stats.

    With ``release_shuffles``, Spark deletes the query's shuffle files as soon as the write finishes instead of waiting
    for garbage collection. This frees executor disk space for the next step of a job.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, "table")
    with _releasing_shuffles(spark) if release_shuffles else contextlib.nullcontext():
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint_iteration(df: DataFrame, iteration: int) -> DataFrame:
    """Checkpoint the state of a loop after the given 1-based ``iteration``.

    A checkpoint inherits the planner's size estimate, which multiplies with every join until planning takes
    longer than execution. Writing to Parquet every fourth iteration resets the estimate.
    """
    return checkpoint(df) if iteration % 4 else checkpoint_to_parquet(df)
