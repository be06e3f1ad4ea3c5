"""Store sale lines in a typed table partitioned by day, so that each day can be read or reloaded independently."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillworks.dashboard.kpis import total_revenue
from tillworks.dashboard.prepare import drop_undated, prepare_sales
from tillworks.functions.times import ISO_DATE, ISO_TIME, parse_time, to_day
from tillworks.sources.tables import get_table_path

# Timestamp formats written by the point-of-sale (POS) systems.
POS_TIMESTAMP_FORMATS = (ISO_TIME, ISO_DATE, "dd/MM/yyyy HH:mm")


def split_by_date_validity(sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split sales into lines with a valid POS timestamp (typed, with ``sale_day`` added) and the rest (unchanged)."""
    dated_sales = drop_undated(prepare_sales(sales, POS_TIMESTAMP_FORMATS)).withColumn(
        "sale_day", to_day("sale_date")
    )
    return dated_sales, sales.filter(
        parse_time("sale_date", POS_TIMESTAMP_FORMATS).isNull()
    )


def overwrite_day_partitions(dated_sales: DataFrame, folder: str) -> DataFrame:
    """Overwrite only the day partitions present in ``dated_sales`` and return the full table.

    Rebalancing writes a small partition as a single file and spreads a large one across as many tasks as it needs.
    """
    path = get_table_path(folder, "sales_by_day")
    writer = dated_sales.hint("rebalance", "sale_day").write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, mode="overwrite", partitionBy="sale_day")
    return dated_sales.sparkSession.read.schema(dated_sales.schema).parquet(path)


def aggregate_daily_totals(sales: DataFrame) -> DataFrame:
    """Return the line count, first and last sale time, and revenue for each day."""
    return sales.groupBy("sale_day").agg(
        count("*").alias("line_count"),
        F.min("sale_date").alias("first_sale"),
        F.max("sale_date").alias("last_sale"),
        total_revenue(sales),
    )
