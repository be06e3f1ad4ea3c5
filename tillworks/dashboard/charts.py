"""Datasets for the dashboard's charts and tables. Chart aggregations exclude rows with a null grouping key."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, when

from tillworks.dashboard.prepare import weighted
from tillworks.functions.amounts import ratio, total
from tillworks.functions.times import to_day
from tillworks.operators.frames import require_columns
from tillworks.operators.ranking import top_n_rows, sort_by_measure

TOP_PRODUCTS = 10
INVENTORY_PREVIEW_ROWS = 30
CATALOG_PREVIEW_ROWS = 50


def totals_by(df: DataFrame, dimension: str, measure: str) -> DataFrame:
    """Sum ``measure`` for each non-null value of ``dimension``. The result is unordered."""
    require_columns(df, [dimension, measure], f"{measure} by {dimension}")
    non_null_rows = df.filter(col(dimension).isNotNull())
    return non_null_rows.groupBy(dimension).agg(
        total(weighted(df, col(measure))).alias(measure)
    )


def daily_revenue(sales: DataFrame) -> DataFrame:
    """Return revenue for each day with sales, ordered by date."""
    require_columns(sales, ["sale_date"], "daily revenue")
    return totals_by(
        sales.withColumn("sale_day", to_day("sale_date")), "sale_day", "revenue_aed"
    ).orderBy("sale_day")


def revenue_by_category(sales: DataFrame) -> DataFrame:
    """Rank categories by revenue."""
    return sort_by_measure(
        totals_by(sales, "category", "revenue_aed"), "revenue_aed", "category"
    )


def top_products(sales: DataFrame, k: int = TOP_PRODUCTS) -> DataFrame:
    """Return the top ``k`` product names by revenue. Product IDs that share a name are aggregated together."""
    return top_n_rows(
        totals_by(sales, "product", "revenue_aed"), [desc("revenue_aed"), "product"], k
    )


def stock_by_store(inventory: DataFrame) -> DataFrame:
    """Rank stores by total units on hand."""
    return sort_by_measure(
        totals_by(inventory, "store_name", "on_hand_units"),
        "on_hand_units",
        "store_name",
    )


def stock_by_category(inventory: DataFrame) -> DataFrame:
    """Rank categories by units on hand, using the inventory table's ``category`` column."""
    return sort_by_measure(
        totals_by(inventory, "category", "on_hand_units"), "on_hand_units", "category"
    )


def stock_share_by_category(inventory: DataFrame) -> DataFrame:
    """Return ``stock_by_category`` with each category's share of units. Negative totals get a null share."""
    units = when(col("on_hand_units") >= 0, col("on_hand_units"))
    share = ratio(units, F.sum(units).over(Window.partitionBy())).alias("unit_share")
    return (
        stock_by_category(inventory)
        .select("category", "on_hand_units", share, "sort_no")
        .orderBy("sort_no")
    )


def preview(df: DataFrame, sort_col: str, n: int) -> DataFrame:
    """Return the first ``n`` rows by ``sort_col``, breaking ties on all other columns for a deterministic result."""
    order_by = sorted(df.columns, key=lambda name: name != sort_col)
    return top_n_rows(df, [asc_nulls_last(name) for name in order_by], n).select(
        "sort_no", *df.columns
    )


def inventory_preview(
    inventory: DataFrame, n: int = INVENTORY_PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``n`` inventory rows, ordered by store name."""
    return preview(inventory, "store_name", n)


def catalog_preview(products: DataFrame, n: int = CATALOG_PREVIEW_ROWS) -> DataFrame:
    """Return the first ``n`` catalog rows, ordered by product ID."""
    return preview(products, "product_id", n)
