"""Replenishment analysis: sales lost to stockouts, and the reorder points needed to prevent them."""

from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count_if, sqrt, when

from tillworks.cleaning.orders import capped_qty, with_product
from tillworks.cleaning.stock import valid_stock
from tillworks.functions.amounts import clamp, or_zero, ratio, total
from tillworks.functions.times import days_spanned
from tillworks.schemas import PRODUCT_STORE_KEY, SNAPSHOT_KEY
from tillworks.sources.scratch import checkpoint

# Target probability that stock at the reorder point covers demand over the lead time.
SERVICE_LEVEL = 0.95


def estimate_lost_sales(
    snapshots: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Estimate lost units and list-price revenue for each product-store pair with a stockout: expected sales on its
    stockout days at the in-stock daily rate, minus actual sales. Both are null if the pair was never in stock.
    """
    stock_counts = snapshots.select(*SNAPSHOT_KEY, valid_stock().alias("stock"))
    sales = orders.select(
        col("order_day").alias("snapshot_date"),
        *PRODUCT_STORE_KEY,
        capped_qty().alias("units"),
    )
    out_of_stock = col("stock") == 0
    in_stock = col("stock") > 0
    stockout_stats = (
        stock_counts.unionByName(sales, allowMissingColumns=True)
        .groupBy(*SNAPSHOT_KEY)
        .agg(F.max("stock").alias("stock"), total("units").alias("units"))
        .groupBy(*PRODUCT_STORE_KEY)
        .agg(
            count_if(out_of_stock).alias("empty_days"),
            total(when(out_of_stock, col("units"))).alias("units_while_empty"),
            ratio(F.sum(when(in_stock, col("units"))), count_if(in_stock)).alias(
                "daily_units_in_stock"
            ),
        )
        .filter(col("empty_days") > 0)
    )
    lost_units = clamp(
        col("daily_units_in_stock") * col("empty_days") - col("units_while_empty"),
        low=0,
    )
    return with_product(stockout_stats, products, "base_price_aed").select(
        *stockout_stats.columns,
        lost_units.alias("lost_units"),
        (lost_units * col("base_price_aed")).alias("lost_revenue_aed"),
    )


def review_reorder_points(
    stock: DataFrame, orders: DataFrame, service_level: float = SERVICE_LEVEL
) -> DataFrame:
    """Return the daily demand mean, standard deviation and ``needed_reorder_point`` for each pair in ``stock``.

    The needed reorder point is lead time demand plus a safety stock of ``z * stddev * sqrt(lead time)``. Days without
    orders count as zero demand. ``order_now`` flags stock that is at or below the needed reorder point.
    """
    units = col("units")
    demand_stats = checkpoint(
        orders.groupBy(*PRODUCT_STORE_KEY, "order_day")
        .agg(F.sum(capped_qty()).cast("double").alias("units"))
        .groupBy(*PRODUCT_STORE_KEY)
        .agg(
            F.sum(units).alias("sold"),
            F.sum(units * units).alias("squares"),
            F.min("order_day").alias("first_day"),
            F.max("order_day").alias("last_day"),
        )
    )
    num_days = max(
        demand_stats.agg(days_spanned(F.min("first_day"), F.max("last_day"))).first()[
            0
        ],
        1,
    )
    sold_units = or_zero("sold")
    lead_time = clamp("lead_time_days", low=0)
    stddev = (
        sqrt(clamp(or_zero("squares") * num_days - sold_units * sold_units, low=0))
        / num_days
    )
    safety_stock = NormalDist().inv_cdf(service_level) * stddev * sqrt(lead_time)
    needed_reorder_point = clamp(
        ceil(sold_units * lead_time / num_days + safety_stock), low=0
    )
    return stock.join(demand_stats, PRODUCT_STORE_KEY, "left").select(
        *PRODUCT_STORE_KEY,
        (sold_units / num_days).alias("daily_demand"),
        stddev.alias("daily_deviation"),
        "reorder_point",
        needed_reorder_point.alias("needed_reorder_point"),
        (
            (needed_reorder_point > 0) & (col("stock_on_hand") <= needed_reorder_point)
        ).alias("order_now"),
    )
