"""Sorting, row numbering and running totals."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from tillworks.functions import ColumnOrName
from tillworks.operators.partitions import choose_partition_count
from tillworks.sources.scratch import checkpoint

# Up to this row count, numbering in a single task is faster than range partitioning.
SINGLE_TASK_ROWS = 200_000

# The lower 33 bits of ``monotonically_increasing_id`` are a row's number within its partition.
_IDS_PER_PARTITION = 2**33


def top_n_rows(df: DataFrame, order_by: Sequence[ColumnOrName], n: int) -> DataFrame:
    """Return the top ``n`` rows by ``order_by``, numbered in ``sort_no``. Each task keeps only its local top ``n``."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.withColumn(
        "sort_no", F.row_number().over(Window.orderBy(*order_by))
    ).orderBy("sort_no")


def sort_by_measure(df: DataFrame, measure_col: str, label_col: str) -> DataFrame:
    """Sort chart rows by descending measure, breaking ties by label, and number them in ``sort_no``.

    Intended for aggregates with one row per store or category. Use ``with_running_totals`` to rank large tables.
    """
    row_number = F.row_number().over(Window.orderBy(desc(measure_col), label_col))
    return df.withColumn("sort_no", row_number).orderBy("sort_no")


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    amounts: Mapping[str, Column | int],
    row_count: int | None = None,
) -> DataFrame:
    """Add each amount's inclusive running total as ``<name>`` and its grand total as ``<name>_overall``.

    The table is range partitioned and summed in parallel, with each partition offset by the total of the preceding
    ones. ``order_by`` must be a total order and the amounts must not be null. Pass ``row_count`` to bound the
    partition size.

    An integer amount is a constant for every row. Its running total is derived from the row position, so reading it
    needs no shuffle or sort.
    """
    partition_args = (
        []
        if row_count is None
        else [choose_partition_count(df.sparkSession, row_count)]
    )
    partitioned = df.repartitionByRange(*partition_args, *order_by)
    if any(isinstance(amount, int) for amount in amounts.values()):
        row_number = monotonically_increasing_id() % _IDS_PER_PARTITION + 1
        partitioned = partitioned.sortWithinPartitions(*order_by).withColumn(
            "_place", row_number
        )
    # Range boundaries are sampled, so checkpoint to ensure both reads see the same partitions.
    partitioned = checkpoint(partitioned.withColumn("_range", spark_partition_id()))
    sums = partitioned.groupBy("_range").agg(
        *[F.sum(lit(amount)).alias(name) for name, amount in amounts.items()]
    )
    offset_window = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(
        "_range",
        *[
            coalesce(F.sum(name).over(offset_window), lit(0)).alias(f"_{name}_offset")
            for name in amounts
        ],
        *[
            F.sum(name).over(Window.partitionBy()).alias(f"{name}_overall")
            for name in amounts
        ],
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def local_cumsum(amount: Column | int) -> Column:
        return (
            col("_place") * amount
            if isinstance(amount, int)
            else F.sum(amount).over(running_window)
        )

    running = [
        (col(f"_{name}_offset") + local_cumsum(amount)).alias(name)
        for name, amount in amounts.items()
    ]
    # The offsets have one row per shuffle partition, so they are safe to broadcast.
    return partitioned.join(broadcast(offsets), "_range").select(
        *df.columns, *running, *[f"{name}_overall" for name in amounts]
    )


def number_rows(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    output_col: str,
    row_count: int | None = None,
) -> tuple[DataFrame, int]:
    """Add consecutive row numbers from 1 to a table of any size, and return it with its row count.

    Pass ``row_count`` if it is already known to avoid counting again.
    """
    row_count = df.count() if row_count is None else row_count
    if row_count <= SINGLE_TASK_ROWS:
        return (
            df.withColumn(
                output_col, F.row_number().over(Window.orderBy(*order_by)).cast("long")
            ),
            row_count,
        )
    return (
        with_running_totals(df, order_by, {output_col: 1}, row_count).drop(
            f"{output_col}_overall"
        ),
        row_count,
    )
