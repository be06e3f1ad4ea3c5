"""Test helpers for building small DataFrames and comparing results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from tillworks.schemas import (
    INT,
    LONG,
    MONEY,
    RAW_TABLES,
    REPORT_INVENTORY,
    REPORT_PRODUCTS,
    TEXT,
    schema_of,
)

SCHEMAS = {
    **RAW_TABLES,
    "report_products": REPORT_PRODUCTS,
    "report_inventory": REPORT_INVENTORY,
    "report_sales": schema_of(
        sale_id=LONG,
        sale_date=TEXT,
        product_id=TEXT,
        store_name=TEXT,
        channel=TEXT,
        quantity=INT,
        unit_price=MONEY,
        gross_profit_aed=MONEY,
        discount_pct=DecimalType(5, 4),
    ),
}


def make_order_row(row_id: int, **overrides) -> dict:
    """Build a raw order row from valid defaults and the given overrides."""
    return {
        "row_id": row_id,
        "order_id": f"O{row_id}",
        "order_time": "2025-12-01 10:00:00",
        "product_id": "P1",
        "store_id": "S1",
        "qty": 1,
        "selling_price_aed": 10,
        "discount_pct": 0,
        "payment_status": "Paid",
        "return_flag": 0,
        "city_raw": "Arden",
        "load_date": "2025-12-01",
        **overrides,
    }


def make_arrow_table(schema: StructType, rows: list) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Numbers, dates and times may be strings; missing keys become null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    arrow_schema = to_arrow_schema(schema)

    def build_column(field: pa.Field) -> pa.Array:
        values = [record.get(field.name) for record in records]
        return pa.array(
            [None if value is None else str(value) for value in values], pa.string()
        ).cast(field.type)

    return pa.table(
        [build_column(field) for field in arrow_schema], schema=arrow_schema
    )


def make_df(spark: SparkSession, schema: StructType | str, rows: list) -> DataFrame:
    """Build a Spark DataFrame from rows in any format that ``make_arrow_table`` accepts."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_dataset(folder: Path, **rows: list) -> str:
    """Write all ten tables as Parquet. Tables with no rows provided are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, casting decimals to floats and dates and timestamps to strings."""
    df = df.select(*columns) if columns else df
    cast_types = {"decimal": "double", "date": "string", "timestamp_ntz": "string"}
    casts = [
        df[field.name].cast(cast_types.get(field.dataType.typeName(), field.dataType))
        for field in df.schema
    ]
    return _sort_rows(map(tuple, df.select(*casts).collect()))


def run_sql(statement: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    """Run a SQL statement in DuckDB, with each Parquet table in ``data_dir`` registered as a view."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            f"{path}/*.parquet" if path.is_dir() else str(path)
        ).create_view(path.stem)
    return connection.sql(statement)


def _sort_rows(rows) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        return tuple(
            (value is None, round(value, 5) if isinstance(value, float) else value)
            for value in row
        )

    return sorted(rows, key=sort_key)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs have the same rows, ignoring order and within floating-point tolerance."""
    actual = _sort_rows(map(tuple, actual))
    expected = _sort_rows(map(tuple, expected))
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"got {row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_near_expectation(count: int, trials: int, probability: float) -> None:
    """Assert that a binomial count is within five standard deviations of its mean, plus a margin of three."""
    assert (
        abs(count - trials * probability)
        <= 5 * math.sqrt(trials * probability * (1 - probability)) + 3
    )


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the SQL statement returns in DuckDB."""
    expected = run_sql(statement, data_dir)
    assert df.columns == expected.columns
    assert_same_rows(df.collect(), expected.fetchall())
