"""Read and write tables by name. A table is stored as ``<name>.parquet`` or delivered by a source as ``<name>.csv``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace

from tillworks.schemas import RAW_TABLES, REPORT_TABLES
from tillworks.sources.csv_tables import CsvFormat, csv_path, read_csv
from tillworks.sources.published import MULTILINE_INPUTS, input_paths, input_types
from tillworks.sources.raw_feed import raw_paths, read_raw
from tillworks.sources.storage import find_first_existing_path, validate_overwrite_path


def get_table_path(folder: str, name: str) -> str:
    """Return the path of the named Parquet table."""
    return f"{folder}/{name}.parquet"


def _read_report(spark: SparkSession, folder: str, name: str) -> DataFrame:
    parquet_path = get_table_path(folder, name)
    input_name = name.removeprefix("report_")
    path = find_first_existing_path(
        spark, [parquet_path, csv_path(folder, name), *input_paths(folder, input_name)]
    )
    if path == parquet_path:
        return spark.read.parquet(path)
    df = read_csv(
        spark,
        path,
        input_types(input_name),
        CsvFormat(multiline=input_name in MULTILINE_INPUTS),
    )
    if "sale_date" not in df.columns:
        return df
    return df.withColumn(
        "sale_date", regexp_replace("sale_date", r"\A\d{4}-\d\d-\d\d\z", "$0 00:00:00")
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table by name. Raw tables use their declared schema; other tables take their columns from the files.

    Dashboard tables fall back to their published paths, and a date-only ``sale_date`` in CSV is read as midnight.
    """
    parquet_path = get_table_path(folder, name)
    if name in REPORT_TABLES:
        return _read_report(spark, folder, name)
    if name in RAW_TABLES:
        if (
            find_first_existing_path(spark, [parquet_path, *raw_paths(folder, name)])
            == parquet_path
        ):
            return spark.read.schema(RAW_TABLES[name]).parquet(parquet_path)
        return read_raw(spark, folder, name)
    path = find_first_existing_path(spark, [parquet_path, csv_path(folder, name)])
    return spark.read.parquet(path) if path == parquet_path else read_csv(spark, path)


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several tables from the same directory."""
    return [read_table(spark, folder, name) for name in names]


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a table as Parquet, overwriting any previous version, and return a DataFrame that reads it back."""
    df.write.mode("overwrite").parquet(
        validate_overwrite_path(df.sparkSession, get_table_path(folder, name))
    )
    return df.sparkSession.read.schema(df.schema).parquet(get_table_path(folder, name))
