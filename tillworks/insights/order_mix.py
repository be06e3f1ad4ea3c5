"""Order breakdowns by discount and outcome. ``orders`` must have one row per order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    grouping_id,
    isnotnull,
    lit,
    when,
)

from tillworks.cleaning.orders import is_price_outlier, is_qty_outlier, with_product
from tillworks.functions.amounts import ratio
from tillworks.functions.labels import ALL, payment_status

STORE_HIERARCHY = ["city", "channel", "fulfillment_type"]


def with_stated_discount(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Add category, base price and cost, keeping orders with a non-null discount and category and a non-outlier
    quantity. Other orders are dropped because imputed values would distort the response to discounts.
    """
    enriched = with_product(
        orders, products, "category", "base_price_aed", "unit_cost_aed"
    )
    return enriched.filter(
        isnotnull("discount_pct") & isnotnull("category") & ~is_qty_outlier()
    )


def discount_band_margins(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Compute orders, units, revenue and gross margin per category and discount. Margin uses valid costs only."""
    qty = col("qty")
    price = col("selling_price_aed")
    cost = col("unit_cost_aed")
    valid_cost = cost <= col("base_price_aed")
    return (
        with_stated_discount(orders, products)
        .filter(~is_price_outlier())
        .groupBy("category", "discount_pct")
        .agg(
            count("*").alias("orders"),
            F.sum(qty).alias("units"),
            F.sum(qty * price).alias("revenue_aed"),
            ratio(
                F.sum(when(valid_cost, qty * (price - cost))),
                F.sum(when(valid_cost, qty * price)),
            ).alias("margin"),
        )
    )


def payment_and_return_rates(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Roll up failed, refunded and returned orders by store hierarchy. ``depth`` counts the levels not rolled up."""
    status = payment_status("payment_status")
    per_store = orders.groupBy("store_id").agg(
        count("*").alias("orders"),
        count_if(status == "Failed").alias("failed"),
        count_if(status == "Refunded").alias("refunded"),
        count_if(col("return_flag") != 0).alias("returned"),
    )
    count_columns = per_store.columns[1:]
    depth = len(STORE_HIERARCHY) - bit_count(grouping_id())
    return (
        per_store.join(stores, "store_id")
        .rollup(*STORE_HIERARCHY)
        .agg(depth.alias("depth"), *[F.sum(name).alias(name) for name in count_columns])
        .select(
            "depth",
            *[coalesce(level, lit(ALL)).alias(level) for level in STORE_HIERARCHY],
            *count_columns,
            ratio("failed", "orders").alias("failure_rate"),
            ratio("returned", "orders").alias("return_rate"),
        )
    )
