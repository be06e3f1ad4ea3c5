"""General-purpose DataFrame helpers."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, when
from pyspark.sql.types import DecimalType

from tillworks.functions.labels import matching_choices


def select_existing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` in the given order, skipping any that do not exist."""
    return df.select(*[name for name in columns if name in df.columns])


def require_columns(df: DataFrame, columns: Sequence[str], context: str) -> None:
    """Raise ``ValueError`` listing any missing ``columns``. ``context`` names what requires them."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"Missing columns for {context}: {', '.join(missing)}")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def overwrite_where(
    df: DataFrame, col_name: str, condition: Column, value: Column
) -> DataFrame:
    """Replace a column's value in rows that match ``condition``, preserving its data type."""
    replacement = value.try_cast(df.schema[col_name].dataType)
    return df.withColumn(
        col_name, when(condition, replacement).otherwise(col(col_name))
    )


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double for charts and spreadsheets. Apply only after all exact arithmetic is done."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_cols})


def expand_filter_combinations(df: DataFrame, filter_cols: Sequence[str]) -> DataFrame:
    """Explode each row into every filter combination it matches: each column's value (unless null) and All."""
    for name in filter_cols:
        df = df.withColumn(name, explode(matching_choices(name)))
    return df
