"""Dashboard queries that run on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.dashboard import charts
from tillworks.dashboard.filters import Filters
from tillworks.dashboard.view import Dashboard
from tillworks.operators.frames import select_existing, cast_decimals_to_double
from tillworks.sources.tables import read_table, read_tables

NO_FILTERS = Filters()

LINE_COLUMNS = [
    "sale_id",
    "sale_date",
    "product_id",
    "store_name",
    "channel",
    "quantity",
    "category",
    "product",
    "revenue_aed",
]


def _load_dashboard(spark: SparkSession, data_dir: str, filters: Filters) -> Dashboard:
    return Dashboard(
        *read_tables(spark, data_dir, "report_sales", "report_products"), filters
    )


def dashboard_refresh(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Compute the KPIs and all sales and inventory panels for the given filters."""
    return _load_dashboard(spark, data_dir, filters).panels(
        read_table(spark, data_dir, "report_inventory")
    )


def kpi_summary(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return revenue, gross profit, order count and average discount as numbers and formatted strings."""
    return cast_decimals_to_double(_load_dashboard(spark, data_dir, filters).kpis())


def kpi_cube(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Precompute the four KPIs for every store, category and channel combination, so a filter change is a lookup."""
    return cast_decimals_to_double(_load_dashboard(spark, data_dir, filters).kpi_cube())


def filter_sales(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return the sales rows that match the filters, with category and product name."""
    return cast_decimals_to_double(
        select_existing(_load_dashboard(spark, data_dir, filters).lines(), LINE_COLUMNS)
    )


def filter_options(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return the store, category and channel filter options, each narrowed by the preceding filters."""
    return _load_dashboard(spark, data_dir, filters).options()


def daily_revenue(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return revenue per calendar day."""
    return cast_decimals_to_double(
        _load_dashboard(spark, data_dir, filters).daily_revenue()
    )


def revenue_by_category(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Rank catalog categories by revenue."""
    return cast_decimals_to_double(
        _load_dashboard(spark, data_dir, filters).revenue_by_category()
    )


def top_products(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return the top ten product names by revenue."""
    return cast_decimals_to_double(
        _load_dashboard(spark, data_dir, filters).top_products()
    )


def stock_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stores by units on hand."""
    return charts.stock_by_store(read_table(spark, data_dir, "report_inventory"))


def stock_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by units on hand."""
    return charts.stock_by_category(read_table(spark, data_dir, "report_inventory"))


def stock_share_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by units on hand and include their share of total stock."""
    return charts.stock_share_by_category(
        read_table(spark, data_dir, "report_inventory")
    )


def inventory_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 30 inventory rows in a deterministic order."""
    return charts.inventory_preview(read_table(spark, data_dir, "report_inventory"))
