"""Transformations from clean tables to the dashboard's reporting schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws

from tillworks.cleaning.orders import with_product
from tillworks.cleaning.rules import DEFAULT_RULES, CleaningRules
from tillworks.cleaning.stock import latest_stock
from tillworks.functions.amounts import PERCENT, exact


def _with_store(df: DataFrame, stores: DataFrame) -> DataFrame:
    store_name = concat_ws(" ", "city", "channel", "fulfillment_type").alias(
        "store_name"
    )
    return df.join(stores.select("store_id", store_name, "channel"), "store_id", "left")


def report_sales(
    orders: DataFrame,
    stores: DataFrame | None = None,
    statuses: Sequence[str] = ("Paid",),
) -> DataFrame:
    """Build sales lines from clean, unreturned orders with the given payment statuses. Requires ``unit_cost_aed``.

    This is the only place where discounts are converted from percentage points to fractions. Store name and channel
    are added if ``stores`` is given.
    """
    sales = orders.filter(
        col("payment_status").isin(*statuses) & (col("return_flag") == 0)
    )
    qty = col("qty")
    price = col("selling_price_aed")
    return (sales if stores is None else _with_store(sales, stores)).select(
        col("order_id").alias("sale_id"),
        col("order_time").alias("sale_date"),
        "product_id",
        *([] if stores is None else ["store_name", "channel"]),
        qty.alias("quantity"),
        price.alias("unit_price"),
        (col("discount_pct") * exact(PERCENT)).alias("discount_pct"),
        (qty * price).alias("revenue_aed"),
        (qty * (price - col("unit_cost_aed"))).alias("gross_profit_aed"),
    )


def report_inventory(
    snapshots: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Return only the latest known stock per product and store, because the dashboard sums all rows."""
    return _with_store(
        with_product(latest_stock(snapshots, rules), products, "category"), stores
    ).select(
        "product_id",
        "store_id",
        "store_name",
        "category",
        col("stock_on_hand").alias("on_hand_units"),
        "counted_on",
    )


def report_products(products: DataFrame) -> DataFrame:
    """Build the product catalog. Raw products have no display name, so the product id is used instead."""
    return products.select(
        "product_id",
        col("product_id").alias("product"),
        "brand",
        "category",
        col("base_price_aed").alias("price_aed"),
        "unit_cost_aed",
        "tax_rate",
        "launch_flag",
    )
