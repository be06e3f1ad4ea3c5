"""Read and write CSV tables with a header. A table is one file or a directory of part files with the same header."""

import csv
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    isnotnull,
    isnull,
    lit,
    raise_error,
    regexp_replace,
    when,
)
from pyspark.sql.types import DataType, DoubleType, IntegralType, StructType

from tillworks.functions import evaluate_once
from tillworks.functions.fields import (
    null_if_missing,
    parse_integer,
    split_fields,
    unquote,
)
from tillworks.functions.times import ISO_TIME
from tillworks.schemas import LONG, TEXT, schema_of
from tillworks.sources.concurrency import run_concurrently
from tillworks.sources.storage import find_first_existing_path, validate_overwrite_path

# Multiline CSV files are not splittable, so limit each file to what a single task can handle.
ROWS_PER_FILE = 2_000_000

# The column where ``scan_csv`` stores lines that it could not parse.
CORRUPT_RECORD_COLUMN = "_broken_line"

_DIALECT = {"header": True, "escape": '"', "encoding": "UTF-8"}

# Setting ``nullValue`` to a string that cannot occur lets the reader distinguish an empty field from a quoted "".
_SENTINEL = chr(0xFFFF) * 4

# Read each line as a single column, while still validating and dropping each file's header.
_WHOLE_LINE_OPTIONS = {
    "header": True,
    "sep": chr(0xFFFF),
    "quote": "",
    "mode": "FAILFAST",
}


@dataclass(frozen=True)
class CsvFormat:
    """Caller-supplied CSV read options. Parsing depends only on these, never on file size.

    By default each record is one line, which keeps files splittable, and blank lines are skipped. With
    ``multiline``, quoted values may contain line breaks, and each file is read by one task. Empty strings, NA, N/A,
    null and NaN are read as null unless ``verbatim`` is set.
    """

    multiline: bool = False
    verbatim: bool = False


# Reads back exactly what ``write_csv`` wrote.
VERBATIM_FORMAT = CsvFormat(multiline=True, verbatim=True)


def csv_path(folder: str, name: str) -> str:
    """Return the path of the named CSV table."""
    return f"{folder}/{name}.csv"


def _quoted_col(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots and backticks."""
    return col("`" + name.replace("`", "``") + "`")


def _convert(column: Column, data_type: DataType) -> Column:
    if isinstance(data_type, IntegralType):
        # Spreadsheet tools write integers as 3.0 when their column has missing values.
        return coalesce(
            column.try_cast(data_type),
            regexp_replace(column, r"\.0+\z", "").try_cast(data_type),
        )
    return column.try_cast(data_type)


def infer_types(df: DataFrame) -> StructType:
    """Infer the narrowest type (bigint, double or string) that fits all values of each string column."""
    candidate_types = [LONG, DoubleType(), TEXT]

    def get_type_index(value: Column) -> Column:
        return (
            when(parse_integer(value, "bigint").isNotNull(), 0)
            .when(value.try_cast("double").isNotNull(), 1)
            .when(value.isNotNull(), 2)
        )

    type_indices = df.agg(
        *[
            coalesce(F.max(get_type_index(_quoted_col(name))), lit(2))
            for name in df.columns
        ]
    ).first()
    return schema_of(
        **{
            name: candidate_types[index]
            for name, index in zip(df.columns, type_indices)
        }
    )


def _parse_header(header: str) -> list[str]:
    """Parse column names from a header. Empty or duplicate names get an index suffix, as in Spark's CSV reader."""
    names = next(csv.reader([header]))
    lowercase_names = [name.lower() for name in names]
    unique_names = {
        name for name in names if name and lowercase_names.count(name.lower()) == 1
    }
    return [
        name if name in unique_names else f"{name or '_c'}{index}"
        for index, name in enumerate(names)
    ]


def _read_text(spark: SparkSession, path: str, multiline: bool) -> DataFrame:
    if multiline:
        raw_df = spark.read.csv(
            path, multiLine=True, nullValue=_SENTINEL, enforceSchema=False, **_DIALECT
        )
        return raw_df.withColumn(CORRUPT_RECORD_COLUMN, lit(None).cast(TEXT))
    lines = spark.read.csv(path, enforceSchema=False, **_WHOLE_LINE_OPTIONS)
    if not lines.columns:
        raise ValueError(f"{path} has no header")
    fields = [
        (get("fields", index), name)
        for index, name in enumerate(_parse_header(*lines.columns))
    ]
    parsed_df = lines.select(_quoted_col(*lines.columns).alias("line")).withColumn(
        "fields", evaluate_once(split_fields("line"))
    )
    return parsed_df.select(
        *[when(field != "", unquote(field)).alias(name) for field, name in fields],
        when(isnull("fields"), col("line")).alias(CORRUPT_RECORD_COLUMN),
    )


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    csv_format: CsvFormat = CsvFormat(),
) -> DataFrame:
    """Read a CSV table like ``read_csv``, but keep corrupt records so that the caller can quarantine them.

    A line with an unclosed quote is stored in ``CORRUPT_RECORD_COLUMN``, with all other columns null.
    """
    raw_df = _read_text(spark, path, csv_format.multiline)
    if not csv_format.verbatim:
        raw_df = raw_df.select(
            *[null_if_missing(_quoted_col(name)).alias(name) for name in raw_df.columns]
        )
    target_types = {
        field.name: field.dataType
        for field in (infer_types(raw_df) if schema is None else schema)
    }
    return raw_df.select(
        *[
            _convert(_quoted_col(name), target_types.get(name, TEXT)).alias(name)
            for name in raw_df.columns
        ]
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    csv_format: CsvFormat = CsvFormat(),
) -> DataFrame:
    """Read a CSV table and cast its columns to ``schema``, matching by name rather than position.

    Columns not in ``schema`` remain strings, and values that cannot be cast become null. Without ``schema``, types are
    inferred in an extra pass. A quote inside an unquoted value, as in ``12" pan``, is treated as a literal. A quoted
    value that is not closed on its line fails the job, unless the format is ``multiline``.
    """
    message = concat(
        lit(f"Unclosed quote in {path}; read it as multiline if values span lines: "),
        CORRUPT_RECORD_COLUMN,
    )
    is_well_formed = when(
        isnotnull(CORRUPT_RECORD_COLUMN), raise_error(message)
    ).otherwise(True)
    return (
        scan_csv(spark, path, schema, csv_format)
        .filter(is_well_formed)
        .drop(CORRUPT_RECORD_COLUMN)
    )


def read_first_existing(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType | None = None,
    csv_format: CsvFormat = CsvFormat(),
) -> DataFrame:
    """Read only the first existing path in ``paths``, using ``read_csv``."""
    return read_csv(spark, find_first_existing_path(spark, paths), schema, csv_format)


def write_csv(frame: DataFrame, folder: str, name: str) -> str:
    """Write a table as CSV, overwriting any previous version, and return its path.

    Embedded quotes are doubled, and leading and trailing whitespace is preserved. Null is written as an empty field
    and an empty string as ``""``. All strings round-trip, except that Spark's CSV reader can drop NUL characters.
    """
    frame.write.option("maxRecordsPerFile", ROWS_PER_FILE).option(
        "timestampNTZFormat", ISO_TIME
    ).csv(
        validate_overwrite_path(frame.sparkSession, csv_path(folder, name)),
        mode="overwrite",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **_DIALECT,
    )
    return csv_path(folder, name)


def write_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> dict[str, str]:
    """Write CSV tables concurrently to ``folder``, creating it if needed, and return their paths by table name."""
    writes = [partial(write_csv, df, folder, name) for name, df in tables.items()]
    return dict(zip(tables, run_concurrently(spark, *writes)))
