"""Shuffle partition sizing based on row counts."""

import math

from pyspark.sql import SparkSession

# A sort or a hash table of this many rows takes a few hundred megabytes at most.
ROWS_PER_TASK = 1_000_000


def choose_partition_count(spark: SparkSession, rows: float) -> int:
    """Return the number of partitions for sorting or grouping this many rows, with at least one per core.

    By default, Spark sizes partitions by compressed bytes and does not account for the number of rows a task
    produces from them.
    """
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_TASK))
