"""Inventory reports that read their input tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.cleaning.orders import dedup_orders, paid_orders
from tillworks.cleaning.stock import current_stock
from tillworks.inventory import history, position, replenishment
from tillworks.inventory.demand import measure_demand
from tillworks.operators.frames import cast_decimals_to_double
from tillworks.sources.tables import read_table, read_tables


def stock_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days of cover and stockout risk flags per product and store, for the manager view."""
    snapshots, sales = read_tables(spark, data_dir, "inventory_snapshot", "sales_raw")
    return position.stock_risk(
        current_stock(snapshots), measure_demand(paid_orders(sales))
    )


def stock_risk_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stockout risk drivers and revenue at risk per store and category."""
    snapshots, sales, products = read_tables(
        spark, data_dir, "inventory_snapshot", "sales_raw", "products_raw"
    )
    return position.risk_drivers(
        current_stock(snapshots), measure_demand(paid_orders(sales)), products
    )


def review_reorder_points(
    spark: SparkSession,
    data_dir: str,
    service_level: float = replenishment.SERVICE_LEVEL,
) -> DataFrame:
    """Compare each product-store pair's current reorder point with the one its demand and lead time require."""
    snapshots, sales = read_tables(spark, data_dir, "inventory_snapshot", "sales_raw")
    return replenishment.review_reorder_points(
        current_stock(snapshots), paid_orders(sales), service_level
    )


def stockout_lost_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the units and revenue lost to stockouts per product and store."""
    snapshots, sales, products = read_tables(
        spark, data_dir, "inventory_snapshot", "sales_raw", "products_raw"
    )
    return replenishment.estimate_lost_sales(snapshots, paid_orders(sales), products)


def stock_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value of current stock per store and category, and the units of products never ordered there."""
    snapshots, products, sales = read_tables(
        spark, data_dir, "inventory_snapshot", "products_raw", "sales_raw"
    )
    return cast_decimals_to_double(
        position.stock_valuation(current_stock(snapshots), products, sales)
    )


def stock_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan transfers of surplus stock to stores in the same city that are below their reorder point."""
    snapshots, stores = read_tables(spark, data_dir, "inventory_snapshot", "stores")
    return position.stock_transfers(current_stock(snapshots), stores)


def fill_stock_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-free daily stock series, forward-filled with the last known count."""
    return history.fill_stock_days(read_table(spark, data_dir, "inventory_snapshot"))


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each period of consecutive out-of-stock days per product and store."""
    return history.stockout_periods(read_table(spark, data_dir, "inventory_snapshot"))


def stock_policy_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity periods of each product-store pair's reorder point and lead time."""
    return history.policy_history(read_table(spark, data_dir, "inventory_snapshot"))


def orders_with_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to the last known stock as of its date, to identify oversold orders."""
    sales, snapshots = read_tables(spark, data_dir, "sales_raw", "inventory_snapshot")
    return history.orders_with_stock(dedup_orders(sales), snapshots)
