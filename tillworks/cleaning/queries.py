"""Cleaning jobs and data quality audits that run on a directory of tables.

Jobs that write tables accept an ``out_dir``, which defaults to a new directory in the shared scratch space.
"""

from pyspark.sql import DataFrame, SparkSession

from tillworks.cleaning import audits, issues, orders, publishing
from tillworks.cleaning.price_limits import price_limits
from tillworks.cleaning.stock import kept_snapshots, repair_stock
from tillworks.operators.frames import cast_decimals_to_double
from tillworks.sources.concurrency import run_concurrently
from tillworks.sources.csv_tables import VERBATIM_FORMAT, read_csv, write_csv
from tillworks.sources.published import publish_input
from tillworks.sources.scratch import scratch_folder
from tillworks.sources.tables import read_table, read_tables, write_table


def clean_sales(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one typed, cleaned row per order to ``sales`` and the rejected rows to ``quarantine``."""
    sales, products, aliases = read_tables(
        spark, data_dir, "sales_raw", "products_raw", "city_aliases"
    )
    out_dir = out_dir or scratch_folder(spark, "clean")
    flagged = orders.mark_dropped(sales, reusable=True)
    cleaned_sales, _ = run_concurrently(
        spark,
        lambda: write_table(
            orders.repair_without_audit(orders.kept_rows(flagged), products, aliases),
            out_dir,
            "sales",
        ),
        lambda: write_table(orders.dropped_orders(flagged), out_dir, "quarantine"),
    )
    return cast_decimals_to_double(cleaned_sales)


def quarantine_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine rejected raw rows and return each with its rejection reason and the retained row's ID."""
    rejected = orders.dropped_orders(
        orders.mark_dropped(read_table(spark, data_dir, "sales_raw"))
    )
    quarantined = write_table(
        rejected, out_dir or scratch_folder(spark, "clean"), "quarantine"
    )
    return quarantined.select(
        "row_id", "order_id", "order_time", "reason", "kept_row_id"
    )


def clean_inventory(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate snapshots, fix negative and sentinel stock values, and write the result to ``inventory``."""
    snapshots = kept_snapshots(
        repair_stock(read_table(spark, data_dir, "inventory_snapshot"))
    )
    return write_table(
        snapshots, out_dir or scratch_folder(spark, "clean"), "inventory"
    )


def dirty_vs_clean_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw and clean revenue per store, showing the amount removed by each cleaning rule."""
    return cast_decimals_to_double(
        audits.revenue_bridge(
            *read_tables(spark, data_dir, "sales_raw", "products_raw")
        )
    )


def duplicate_order_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each duplicated order's row count, how far apart its rows are, and which fields conflict."""
    return audits.find_duplicate_conflicts(read_table(spark, data_dir, "sales_raw"))


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all city and payment status spellings; a city with no normalized value still needs an alias."""
    return audits.label_variants(
        *read_tables(spark, data_dir, "sales_raw", "city_aliases")
    )


def suggest_city_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an alias for each unrecognized city spelling, inferring the city from its orders."""
    return audits.suggest_city_aliases(
        *read_tables(spark, data_dir, "sales_raw", "stores", "city_aliases")
    )


def audit_order_prices(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return order rows that are mispriced or have no matching product. If ``strict``, fail on unknown products."""
    sales, products = read_tables(spark, data_dir, "sales_raw", "products_raw")
    return cast_decimals_to_double(
        audits.find_price_discrepancies(sales, products, strict)
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product, store and scope keys in orders, snapshots or campaigns that have no matching dimension row."""
    table_names = {
        name for key in audits.FOREIGN_KEYS for name in (key.table, key.dimension)
    }
    return audits.find_orphan_keys(
        {name: read_table(spark, data_dir, name) for name in table_names}
    )


def profile_sales_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw order column for nulls, blanks, distinct values and the most frequent value."""
    return audits.profile_columns(read_table(spark, data_dir, "sales_raw"))


def iterated_price_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's price range by removing outliers beyond three standard deviations until convergence."""
    return cast_decimals_to_double(
        price_limits(read_table(spark, data_dir, "sales_raw"))
    )
