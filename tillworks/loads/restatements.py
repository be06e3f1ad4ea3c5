"""Compute restatements of daily metrics for all loads at once, without replaying the loads."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, isnull, lit, struct, when

from tillworks.cleaning.orders import is_sale, quarantine_bad_timestamps
from tillworks.functions.times import to_day


def build_sales_changelog(sales: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build a changelog of paid orders with ``load_date``, ``order_day``, ``sign`` and the given ``columns``.

    When a load delivers an order's earliest row so far, that row is added (+1) and the previous one is retracted (-1).
    Summing the changes up to any load therefore gives the orders as of that load. Each order is deduplicated to one
    row per load before its loads are compared.
    """

    def to_change_record(struct_column: str, sign: int) -> Column:
        return when(
            col(struct_column)["is_sale"],
            col(struct_column).withField("sign", lit(sign)),
        )

    valid_sales, _ = quarantine_bad_timestamps(sales)
    prior_loads_window = (
        Window.partitionBy("order_id")
        .orderBy("load_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        valid_sales.groupBy("order_id", "load_date")
        .agg(
            F.min(
                struct("order_time", "row_id", is_sale().alias("is_sale"), *columns)
            ).alias("arrived")
        )
        .withColumn("standing", F.min("arrived").over(prior_loads_window))
        .filter(isnull("standing") | (col("arrived") < col("standing")))
        .select(
            "load_date",
            inline(
                array(to_change_record("arrived", 1), to_change_record("standing", -1))
            ),
        )
        .filter("is_sale")
        .select("load_date", to_day("order_time").alias("order_day"), "sign", *columns)
    )


def restate_daily_revenue(sales: DataFrame) -> DataFrame:
    """Return new totals and deltas for each load and order day where paid orders or uncleaned revenue changed."""
    revenue = col("qty") * col("selling_price_aed")
    cumulative_window = Window.partitionBy("order_day").orderBy("load_date")
    return (
        build_sales_changelog(sales, ["qty", "selling_price_aed"])
        .groupBy("load_date", "order_day")
        .agg(
            F.sum("sign").alias("orders_change"),
            F.sum(revenue * col("sign")).alias("revenue_change_aed"),
        )
        .filter((col("orders_change") != 0) | (col("revenue_change_aed") != 0))
        .select(
            "load_date",
            "order_day",
            F.sum("orders_change").over(cumulative_window).alias("orders"),
            F.sum("revenue_change_aed").over(cumulative_window).alias("revenue_aed"),
            "orders_change",
            "revenue_change_aed",
        )
    )
