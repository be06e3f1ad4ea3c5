"""Locate, read and write the dashboard's three CSV inputs."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType, NumericType, StructType

from tillworks.schemas import REPORT_TABLES, schema_of
from tillworks.sources.csv_tables import CsvFormat, read_first_existing, write_csv

# Candidate paths for each input, in priority order.
INPUT_PATHS = {
    "products": (
        "data/clean/products_clean.csv",
        "products_clean.csv",
        "clean_product.csv",
        "products.csv",
    ),
    "inventory": (
        "data/clean/inventory_clean.csv",
        "inventory_clean.csv",
        "clean_inventory.csv",
        "inventory.csv",
    ),
    "sales": (
        "data/clean/sales_clean.csv",
        "sales_clean.csv",
        "clean_sales.csv",
        "sales.csv",
    ),
}

# Product names can contain line breaks. The large tables are read in single-line mode to keep their files splittable.
MULTILINE_INPUTS = ("products",)

# Wide enough for goods sold by weight and sub-cent prices, yet narrow enough that multiplying two values stays exact.
NUMBER = DecimalType(18, 6)


def input_types(name: str) -> StructType:
    """Return an input's declared schema with every numeric type replaced by ``NUMBER``."""
    declared_types = {
        field.name: field.dataType for field in REPORT_TABLES[f"report_{name}"]
    }
    return schema_of(
        **{
            column: NUMBER if isinstance(data_type, NumericType) else data_type
            for column, data_type in declared_types.items()
        }
    )


def input_paths(root: str, name: str) -> list[str]:
    """Return the candidate paths for an input under ``root``."""
    return [f"{root}/{path}" for path in INPUT_PATHS[name]]


def read_input(
    spark: SparkSession,
    root: str,
    name: str,
    multiline_inputs: Collection[str] = MULTILINE_INPUTS,
    schema: StructType | None = None,
) -> DataFrame:
    """Read an input from its first existing candidate path. If none exists, the error lists all of them."""
    csv_format = CsvFormat(multiline=name in multiline_inputs)
    return read_first_existing(
        spark, input_paths(root, name), schema or input_types(name), csv_format
    )


def publish_input(table: DataFrame, root: str, name: str) -> str:
    """Write an input to its preferred path, overwriting any previous version, and return that path."""
    return write_csv(table, root, INPUT_PATHS[name][0].removesuffix(".csv"))
