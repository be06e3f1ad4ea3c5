"""Jobs that clean a directory of raw CSV tables and publish the results for the dashboard."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tillworks.cleaning import orders, publishing
from tillworks.cleaning.issues import (
    DROP_REASON,
    build_malformed_line_log,
    build_issue_log,
    record_drop,
    reconcile_row_counts,
)
from tillworks.cleaning.products import kept_products, repair_unit_cost
from tillworks.cleaning.rules import DEFAULT_RULES, CleaningRules
from tillworks.cleaning.stock import kept_snapshots, repair_stock
from tillworks.functions.amounts import or_zero, total
from tillworks.operators.groups import split_by_keys
from tillworks.sources.concurrency import run_concurrently
from tillworks.sources.csv_tables import CsvFormat, csv_path, write_csv
from tillworks.sources.published import publish_input
from tillworks.sources.raw_feed import read_raw, receive, scan_raw
from tillworks.sources.scratch import checkpoint
from tillworks.sources.storage import exists
from tillworks.sources.tables import read_tables, write_table

# Maps each raw table to its clean table name and the function that builds it from the validated rows.
_CLEAN_TABLES = {
    "products_raw": ("products", kept_products),
    "sales_raw": ("sales", orders.kept_orders),
    "inventory_snapshot": ("inventory", kept_snapshots),
}


def clean_folder(data_dir: str) -> str:
    """Return the directory that holds the clean tables for ``data_dir``."""
    return f"{data_dir}/clean"


def _read_city_aliases(
    spark: SparkSession, data_dir: str, form: CsvFormat
) -> DataFrame:
    if exists(spark, csv_path(data_dir, "city_aliases")):
        return read_raw(spark, data_dir, "city_aliases", form)
    return orders.store_city_aliases(read_raw(spark, data_dir, "stores", form))


def clean_dataset(
    spark: SparkSession,
    data_dir: str,
    rules: CleaningRules = DEFAULT_RULES,
    form: CsvFormat = CsvFormat(),
) -> DataFrame:
    """Clean the products, orders and snapshots in ``data_dir``, and return a row count reconciliation per table.

    Cities are matched against ``city_aliases.csv`` if it exists, falling back to ``stores.csv``. Each table is parsed
    once. Lines with an unclosed quote and orders without an ID are dropped and logged like any other rejected row.

    Writes the typed tables ``products``, ``sales``, ``inventory`` and ``quarantine``, plus the ``issues.csv`` log, to
    the ``clean`` subdirectory. All inputs are validated before anything is written and every output is fully
    overwritten, so an interrupted job can be recovered by rerunning it.
    """
    parse_tasks = [
        partial(receive, scan_raw(spark, data_dir, name, form), name)
        for name in _CLEAN_TABLES
    ]
    *parsed_tables, aliases = run_concurrently(
        spark, *parse_tasks, partial(_read_city_aliases, spark, data_dir, form)
    )
    products, sales, snapshots = (table.rows for table in parsed_tables)
    malformed = build_malformed_line_log(
        {name: table.broken_lines for name, table in zip(_CLEAN_TABLES, parsed_tables)}
    )

    def validate_sales() -> DataFrame:
        df = orders.validate_and_repair_orders(sales, products, aliases, rules)
        return record_drop(
            df,
            orders.MISSING_ORDER_ID,
            "order_id",
            col(DROP_REASON) == orders.MISSING_ORDER_ID,
        )

    checkpointed = run_concurrently(
        spark,
        lambda: checkpoint(repair_unit_cost(products)),
        lambda: checkpoint(validate_sales()),
        lambda: checkpoint(repair_stock(snapshots, rules)),
    )
    validated = dict(zip(_CLEAN_TABLES, checkpointed))
    out_dir = clean_folder(data_dir)

    def write_clean_table(table_name: str) -> DataFrame:
        clean_name, select_valid_rows = _CLEAN_TABLES[table_name]
        written = write_table(
            select_valid_rows(validated[table_name]), out_dir, clean_name
        )
        return written.agg(
            lit(table_name).alias("table_name"), count("*").alias("rows_out")
        )

    *output_counts, _, _ = run_concurrently(
        spark,
        *[partial(write_clean_table, table_name) for table_name in validated],
        lambda: write_table(
            orders.dropped_orders(validated["sales_raw"]), out_dir, "quarantine"
        ),
        lambda: write_csv(
            build_issue_log(validated).unionByName(malformed, allowMissingColumns=True),
            out_dir,
            "issues",
        ),
    )
    reconciliation = reconcile_row_counts(validated)
    for counts in (
        malformed.selectExpr("table_name", "1 AS rows_in", "1 AS rows_dropped"),
        *output_counts,
    ):
        reconciliation = reconciliation.unionByName(counts, allowMissingColumns=True)
    sums = [
        total(name).alias(name)
        for name in ("rows_in", "rows_dropped", "rows_out", "rows_fixed")
    ]
    return reconciliation.groupBy("table_name").agg(*sums)


def read_clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the orders written by ``clean_dataset``, adding each order's quarantined row count as ``dropped_rows``."""
    sales, quarantine = read_tables(
        spark, clean_folder(data_dir), "sales", "quarantine"
    )
    dropped_counts = quarantine.groupBy("order_id").agg(
        count("*").alias("dropped_rows")
    )
    candidates, unmatched = split_by_keys(sales, quarantine.select("order_id"))
    enriched = candidates.join(dropped_counts, "order_id", "left").unionByName(
        unmatched, allowMissingColumns=True
    )
    return enriched.select(*sales.columns, or_zero("dropped_rows"))


def publish_dataset(
    spark: SparkSession, data_dir: str, root: str, form: CsvFormat = CsvFormat()
) -> list[str]:
    """Write the dashboard's three inputs under ``root`` from a cleaned data directory, and return their paths."""
    sales, products, snapshots = read_tables(
        spark, clean_folder(data_dir), "sales", "products", "inventory"
    )
    stores = read_raw(spark, data_dir, "stores", form)
    inputs = {
        "products": publishing.report_products(products),
        "inventory": publishing.report_inventory(snapshots, products, stores),
        "sales": publishing.report_sales(
            orders.with_product(sales, products, "unit_cost_aed"), stores
        ),
    }
    return run_concurrently(
        spark,
        *[partial(publish_input, table, root, name) for name, table in inputs.items()],
    )
