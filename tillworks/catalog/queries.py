"""Catalog reports over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.catalog import listings, prices
from tillworks.dashboard import charts
from tillworks.operators.frames import cast_decimals_to_double
from tillworks.sources.csv_tables import CsvFormat, read_csv, write_csv
from tillworks.sources.scratch import scratch_folder
from tillworks.sources.tables import read_table


def catalog_preview(
    spark: SparkSession, data_dir: str, n: int = charts.CATALOG_PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``n`` catalog rows by product id, in a deterministic order."""
    return cast_decimals_to_double(
        charts.catalog_preview(read_table(spark, data_dir, "report_products"), n)
    )


def price_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact box plot statistics for prices per category."""
    return cast_decimals_to_double(
        prices.price_distribution(read_table(spark, data_dir, "report_products"))
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products priced beyond their category's box plot whiskers."""
    outliers = prices.price_outliers(read_table(spark, data_dir, "report_products"))
    return cast_decimals_to_double(
        outliers.select(
            "product_id", "product", "category", "price_aed", "side", "fence"
        )
    )


def validate_barcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore leading zeros in each catalog row's barcode and validate its check digit."""
    validated = listings.check_barcodes(read_table(spark, data_dir, "report_products"))
    return validated.select("product_id", "barcode", "barcode13", "status")


def catalog_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate product ids that are transitively linked by shared names or barcodes."""
    return listings.find_duplicate_groups(
        read_table(spark, data_dir, "report_products")
    )


def export_catalog_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``catalog.csv`` to ``out_dir`` or a scratch directory, then read it back and return the result."""
    catalog = read_table(spark, data_dir, "report_products")
    path = write_csv(catalog, out_dir or scratch_folder(spark, "export"), "catalog")
    return cast_decimals_to_double(
        read_csv(spark, path, catalog.schema, CsvFormat(multiline=True))
    )
