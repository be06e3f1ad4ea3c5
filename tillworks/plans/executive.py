"""Checkpointed pipeline from raw orders to executive KPIs. Completed stages are skipped on restart."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tillworks.cleaning.orders import clean_orders, with_product
from tillworks.cleaning.products import repair_unit_cost
from tillworks.cleaning.publishing import report_sales
from tillworks.functions.amounts import ratio, total
from tillworks.functions.labels import ALL
from tillworks.functions.times import to_day
from tillworks.operators.frames import union_by_name
from tillworks.sources.storage import exists, touch
from tillworks.sources.tables import read_table, write_table

_log = logging.getLogger(__name__)


def _load_or_build_stage(
    spark: SparkSession, run_dir: str, name: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Return a stage's output table, building it unless an earlier attempt of this run completed the stage."""
    marker_path = f"{run_dir}/_finished/{name}"
    if exists(spark, marker_path):
        _log.info("Stage %s is already finished in %s", name, run_dir)
        return read_table(spark, run_dir, name)
    stage_df = write_table(build(), run_dir, name)
    touch(spark, marker_path)
    return stage_df


def build_executive_view(sales: DataFrame) -> DataFrame:
    """Compute the four KPIs per day and overall (``period`` All) from published sales with one row per order."""
    sums = [
        total(name).alias(name)
        for name in ("revenue_aed", "gross_profit_aed", "discount_pct")
    ]
    daily = sales.groupBy(to_day("sale_date").alias("period")).agg(
        count("*").alias("orders"), *sums
    )
    overall = daily.agg(
        lit(ALL).alias("period"),
        *[total(name).alias(name) for name in daily.columns[1:]],
    )
    periods = union_by_name(
        daily.withColumn("period", col("period").cast("string")), overall
    )
    return periods.withColumn(
        "avg_discount_pct", ratio(col("discount_pct") * 100, "orders")
    ).drop("discount_pct")


def run_to_executive_view(
    sales: DataFrame, products: DataFrame, run_dir: str
) -> DataFrame:
    """Write cleaned orders and published sales to ``run_dir``, and return the KPIs for the published sales.

    Use one directory per run and input snapshot: completed stages are reused without checking for input changes.
    """
    spark = sales.sparkSession
    orders = _load_or_build_stage(
        spark, run_dir, "clean_sales", lambda: clean_orders(sales, products)
    )

    def build_published_sales() -> DataFrame:
        return report_sales(
            with_product(orders, repair_unit_cost(products), "unit_cost_aed")
        )

    return build_executive_view(
        _load_or_build_stage(spark, run_dir, "published_sales", build_published_sales)
    )
