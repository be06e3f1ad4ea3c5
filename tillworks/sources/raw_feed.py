"""Ingest the raw feed from CSV tables delivered by source systems."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    isnull,
    raise_error,
    when,
)

from tillworks.operators.frames import require_columns, select_existing
from tillworks.operators.ranking import with_running_totals
from tillworks.schemas import LOADER_COLUMNS, OPTIONAL_VALUE_COLUMNS, RAW_TABLES, TEXT
from tillworks.sources.csv_tables import (
    CORRUPT_RECORD_COLUMN,
    CsvFormat,
    csv_path,
    scan_csv,
)
from tillworks.sources.scratch import checkpoint_to_parquet
from tillworks.sources.storage import find_first_existing_path

# Alternative file names under which a table may be delivered.
_TABLE_ALIASES = {"products_raw": ["products"]}


class RawTableScan(NamedTuple):
    """A parsed raw table: typed ``rows``, and corrupt records in the ``line_text`` column of ``broken_lines``."""

    rows: DataFrame
    broken_lines: DataFrame


def raw_paths(folder: str, name: str) -> list[str]:
    """Return the candidate paths for a raw CSV table, in priority order."""
    return [
        csv_path(folder, file_name)
        for file_name in (name, *_TABLE_ALIASES.get(name, []))
    ]


def _with_row_ids(sales: DataFrame) -> DataFrame:
    """Assign 1-based row IDs by sorting on all columns, so they do not depend on file layout or line order."""
    sort_order = [asc_nulls_last(name) for name in sales.columns]
    return with_running_totals(sales, sort_order, {"row_id": 1}, sales.count())


def scan_raw(
    spark: SparkSession, folder: str, name: str, csv_format: CsvFormat = CsvFormat()
) -> DataFrame:
    """Read a raw table with ``scan_csv``, raising an error that names any missing table or column.

    Required numeric and date values are validated lazily: a missing or unparseable one fails the job that reads it.
    """
    schema = RAW_TABLES[name]
    df = scan_csv(
        spark,
        find_first_existing_path(spark, raw_paths(folder, name)),
        schema,
        csv_format,
    )
    require_columns(
        df, [column for column in schema.names if column not in LOADER_COLUMNS], name
    )
    if "load_date" in schema.names and "load_date" not in df.columns:
        df = df.withColumn(
            "load_date", col("_metadata.file_modification_time").cast("date")
        )
    non_null_columns = {field.name for field in schema if field.dataType != TEXT} - set(
        OPTIONAL_VALUE_COLUMNS.get(name, [])
    )
    for column in non_null_columns & set(df.columns):
        error_expr = raise_error(f"A value of {name}.{column} is missing or unreadable")
        df = df.withColumn(
            column, coalesce(column, when(isnull(CORRUPT_RECORD_COLUMN), error_expr))
        )
    return select_existing(df, [*schema.names, CORRUPT_RECORD_COLUMN])


def receive(scanned: DataFrame, name: str) -> RawTableScan:
    """Materialize a ``scan_raw`` result as Parquet so that it is parsed once, and separate out corrupt records.

    Adds ``row_id`` to order rows if it is missing, since source systems do not send it.
    """
    checkpointed_df = checkpoint_to_parquet(scanned)
    columns = RAW_TABLES[name].names
    valid_df = checkpointed_df.filter(isnull(CORRUPT_RECORD_COLUMN)).drop(
        CORRUPT_RECORD_COLUMN
    )
    if "row_id" in columns and "row_id" not in valid_df.columns:
        valid_df = _with_row_ids(valid_df)
    return RawTableScan(
        valid_df.select(*columns),
        checkpointed_df.select(col(CORRUPT_RECORD_COLUMN).alias("line_text")).dropna(),
    )


def read_raw(
    spark: SparkSession, folder: str, name: str, csv_format: CsvFormat = CsvFormat()
) -> DataFrame:
    """Read a raw CSV table with its declared schema, matching columns by name. Fails on any corrupt record."""
    valid_df, corrupt_df = receive(scan_raw(spark, folder, name, csv_format), name)
    if corrupt_record := corrupt_df.first():
        raise ValueError(
            f"A line of {name} has an unclosed quote: {corrupt_record.line_text[:200]}"
        )
    return valid_df
