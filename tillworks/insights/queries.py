"""Sales analysis queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.cleaning.orders import dedup_orders, paid_orders
from tillworks.dashboard.prepare import derive_revenue, prepare_sales
from tillworks.insights import baskets, order_mix, revenue, sketches
from tillworks.operators.frames import cast_decimals_to_double
from tillworks.sources.scratch import scratch_folder
from tillworks.sources.tables import read_table, read_tables, write_table


def store_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled daily revenue series per store, with seven-day totals and week-on-week growth."""
    return cast_decimals_to_double(
        revenue.store_revenue_trend(
            prepare_sales(read_table(spark, data_dir, "report_sales"))
        )
    )


def unusual_store_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a store's sale line count is unusually low or high for that day of the week."""
    return revenue.unusual_store_days(
        prepare_sales(read_table(spark, data_dir, "report_sales"))
    )


def top_products_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten product names by revenue per store and month."""
    sales, products = read_tables(spark, data_dir, "report_sales", "report_products")
    return cast_decimals_to_double(
        revenue.top_products_per_store(prepare_sales(sales), products)
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue: class A covers the first 80% of cumulative revenue, B the next 15%, C the rest."""
    return cast_decimals_to_double(
        revenue.abc_classes(derive_revenue(read_table(spark, data_dir, "report_sales")))
    )


def basket_pairs(
    spark: SparkSession, data_dir: str, min_baskets: int = baskets.MIN_BASKETS
) -> DataFrame:
    """Find products frequently bought together, as candidates for bundles."""
    return baskets.basket_pairs(
        read_table(spark, data_dir, "report_sales"), min_baskets
    )


def discount_band_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volume, revenue and gross margin of paid orders per category and discount."""
    sales, products = read_tables(spark, data_dir, "sales_raw", "products_raw")
    return cast_decimals_to_double(
        order_mix.discount_band_margins(paid_orders(sales), products)
    )


def payment_and_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute payment failure and return rates by city, channel and fulfillment type, with subtotals."""
    sales, stores = read_tables(spark, data_dir, "sales_raw", "stores")
    return order_mix.payment_and_return_rates(dedup_orders(sales), stores)


def approx_weekly_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write sketches per store and day, and use them to estimate weekly distinct orders and products."""
    summaries = sketches.daily_summaries(
        prepare_sales(read_table(spark, data_dir, "report_sales"))
    )
    stored = write_table(
        summaries, out_dir or scratch_folder(spark, "sketches"), "daily_summaries"
    )
    return sketches.weekly_estimates(stored)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 99th percentile of the prices paid in each category."""
    return sketches.price_quantiles(
        *read_tables(spark, data_dir, "sales_raw", "products_raw")
    )


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the products that account for more than 0.5% of a store's order feed."""
    return sketches.best_sellers(read_table(spark, data_dir, "sales_raw"))
