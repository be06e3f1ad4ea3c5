"""Load jobs that run on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillworks.loads import restatements
from tillworks.loads.sales_by_day import (
    aggregate_daily_totals,
    overwrite_day_partitions,
    split_by_date_validity,
)
from tillworks.operators.frames import cast_decimals_to_double
from tillworks.sources.concurrency import run_concurrently
from tillworks.sources.scratch import scratch_folder
from tillworks.sources.tables import read_table, write_table


def store_sales_by_day(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write dated sale lines partitioned by day and the rest to ``undated_sales``, then return daily totals.

    POS sales for the latest day keep arriving during a full load, so that partition is reloaded at the end.
    """
    out_dir = out_dir or scratch_folder(spark, "sales-by-day")
    dated_sales, undated_sales = split_by_date_validity(
        read_table(spark, data_dir, "report_sales")
    )
    stored_sales, _ = run_concurrently(
        spark,
        lambda: overwrite_day_partitions(dated_sales, out_dir),
        lambda: write_table(undated_sales, out_dir, "undated_sales"),
    )
    latest_day = stored_sales.agg(F.max("sale_day")).first()[0]
    current_sales, _ = split_by_date_validity(
        read_table(spark, data_dir, "report_sales")
    )
    return cast_decimals_to_double(
        aggregate_daily_totals(
            overwrite_day_partitions(
                current_sales.filter(col("sale_day") == lit(latest_day)), out_dir
            )
        )
    )


def restate_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late-arriving and superseded order rows changed daily orders and revenue between loads."""
    return cast_decimals_to_double(
        restatements.restate_daily_revenue(read_table(spark, data_dir, "sales_raw"))
    )
