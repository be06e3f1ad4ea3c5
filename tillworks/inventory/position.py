"""Reports on current stock. ``stock`` has one row per product-store pair, as returned by ``current_stock``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    isnotnull,
    isnull,
    last,
    lead,
    lit,
    when,
)

from tillworks.cleaning.orders import with_product
from tillworks.functions.amounts import or_zero, ratio, total
from tillworks.inventory.demand import Demand
from tillworks.schemas import PRODUCT_STORE_KEY


def _with_risk_drivers(stock: DataFrame, demand: Demand) -> DataFrame:
    """Add the two risk driver flags to each product-store pair. ``shortfall`` is lead time demand minus stock on
    hand, multiplied by the days of history so that it stays an exact integer."""
    sold_units = or_zero("sold_units")
    scaled_stock = col("stock_on_hand").cast("long") * demand.days
    shortfall = sold_units * col("lead_time_days") - scaled_stock
    return stock.join(demand.pairs, PRODUCT_STORE_KEY, "left").select(
        *PRODUCT_STORE_KEY,
        "stock_on_hand",
        "reorder_point",
        "lead_time_days",
        (sold_units / demand.days).alias("daily_demand"),
        when(sold_units > 0, ratio(scaled_stock, sold_units)).alias("days_of_cover"),
        (col("stock_on_hand") <= col("reorder_point")).alias("at_reorder_point"),
        ((sold_units > 0) & (shortfall > 0)).alias("cover_below_lead"),
        shortfall.alias("shortfall"),
    )


def stock_risk(stock: DataFrame, demand: Demand) -> DataFrame:
    """Return days of cover per product-store pair, with two risk flags: stock at or below the reorder point, and
    cover shorter than the lead time."""
    at_risk = col("at_reorder_point") | col("cover_below_lead")
    return (
        _with_risk_drivers(stock, demand)
        .drop("shortfall")
        .withColumn("at_risk", at_risk)
    )


def risk_drivers(stock: DataFrame, demand: Demand, products: DataFrame) -> DataFrame:
    """Aggregate ``stock_risk`` by store and category: the number of at-risk pairs per driver, and the demand, in
    units and at list price, that would go unmet if everything were reordered today."""
    at_reorder_point = col("at_reorder_point")
    cover_below_lead = col("cover_below_lead")
    shortfall = when(cover_below_lead, col("shortfall"))
    num_days = lit(demand.days)
    return (
        with_product(
            _with_risk_drivers(stock, demand), products, "category", "base_price_aed"
        )
        .groupBy("store_id", "category")
        .agg(
            count("*").alias("pairs"),
            count_if(at_reorder_point & ~cover_below_lead).alias(
                "only_at_reorder_point"
            ),
            count_if(cover_below_lead & ~at_reorder_point).alias(
                "only_cover_below_lead"
            ),
            count_if(at_reorder_point & cover_below_lead).alias("both_drivers"),
            ratio(total(shortfall), num_days).alias("units_at_risk"),
            ratio(total(shortfall * col("base_price_aed")), num_days).alias(
                "revenue_at_risk_aed"
            ),
        )
    )


def stock_valuation(
    stock: DataFrame, products: DataFrame, sales: DataFrame
) -> DataFrame:
    """Value stock at list price and cost per store and category, and count units of products never ordered there."""
    ordered_pairs = (
        sales.select(*PRODUCT_STORE_KEY).distinct().withColumn("ordered", lit(True))
    )
    units = col("stock_on_hand")
    return (
        stock.join(ordered_pairs, PRODUCT_STORE_KEY, "left")
        .join(products.filter(col("category").isNotNull()), "product_id")
        .groupBy("store_id", "category")
        .agg(
            count("*").alias("products"),
            total(units).alias("units"),
            total(units * col("base_price_aed")).alias("list_value_aed"),
            total(units * col("unit_cost_aed")).alias("cost_value_aed"),
            total(when(isnull("unit_cost_aed"), units)).alias("uncosted_units"),
            total(when(isnull("ordered"), units)).alias("idle_units"),
        )
    )


def stock_transfers(stock: DataFrame, stores: DataFrame) -> DataFrame:
    """Plan transfers within a city from stores above their reorder point to those below it, largest imbalance first.

    The running totals of a product's surpluses and of its deficits form breakpoints on one axis. Each interval between
    adjacent breakpoints maps to one surplus and one deficit, and becomes a transfer. This avoids a self-join.
    """
    product_city_window = Window.partitionBy("product_id", "city")
    balance = col("stock_on_hand").cast("long") - col("reorder_point")
    has_surplus = col("balance") > 0
    by_imbalance_desc = product_city_window.orderBy(F.abs("balance").desc(), "store_id")
    cumulative_surplus = F.sum(when(has_surplus, col("balance"))).over(
        by_imbalance_desc
    )
    cumulative_deficit = F.sum(when(~has_surplus, -col("balance"))).over(
        by_imbalance_desc
    )
    by_end_desc = product_city_window.orderBy(desc("end"))
    return (
        stock.join(stores.select("store_id", "city"), "store_id")
        .withColumn("balance", balance)
        .filter(col("balance") != 0)
        .withColumn(
            "end", when(has_surplus, cumulative_surplus).otherwise(cumulative_deficit)
        )
        .select(
            "product_id",
            last(when(has_surplus, col("store_id")), ignorenulls=True)
            .over(by_end_desc)
            .alias("from_store_id"),
            last(when(~has_surplus, col("store_id")), ignorenulls=True)
            .over(by_end_desc)
            .alias("to_store_id"),
            (col("end") - lead("end", default=0).over(by_end_desc)).alias("units"),
        )
        .filter(
            (col("units") > 0) & isnotnull("from_store_id") & isnotnull("to_store_id")
        )
    )
