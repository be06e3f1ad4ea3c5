"""Sales parsing, KPIs and schema inference for exports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    posexplode,
    when,
)

from tillworks.dashboard.prepare import PRICE_COLUMNS
from tillworks.exports.files import EXPORT_KEY, Exports
from tillworks.functions.amounts import or_zero
from tillworks.functions.fields import (
    is_decimal,
    is_integer,
    null_if_missing,
    parse_integer,
    parse_number,
    unquote,
)
from tillworks.functions.times import parse_time
from tillworks.operators.groups import first_per_key
from tillworks.sources.published import INPUT_PATHS

SALES_FILE_NAMES = INPUT_PATHS["sales"]

# Ordered from narrowest to widest; a column takes the widest type required by any of its values.
COLUMN_TYPES = ["empty", "integer", "decimal", "text"]


def parse_sales(exports: Exports) -> DataFrame:
    """Parse the sale lines of all exports into a common schema. Values that fail strict parsing become null."""
    columns = {
        "sale_id": parse_integer("sale_id", "bigint"),
        "sale_date": parse_time("sale_date"),
        **{name: col(name) for name in ("product_id", "store_name", "channel")},
        "quantity": parse_integer("quantity", "int"),
        **{name: parse_number(name) for name in (*PRICE_COLUMNS, "revenue_aed")},
    }
    return exports.select(*columns).select(
        *EXPORT_KEY, *[expr.alias(name) for name, expr in columns.items()]
    )


def _revenue_source_column() -> Column:
    """Return the name of the column an export's revenue is derived from, using the dashboard's precedence."""
    basis = when(array_contains("columns", "revenue_aed"), "revenue_aed")
    for price in PRICE_COLUMNS:
        basis = basis.when(
            array_contains("columns", price) & array_contains("columns", "quantity"),
            price,
        )
    return basis.otherwise("none")


def select_preferred_exports(exports: Exports) -> DataFrame:
    """Select the export that each folder's dashboard loads: the first of ``SALES_FILE_NAMES`` that exists."""
    preference = array_position(lit(list(SALES_FILE_NAMES)), col("file_name"))
    preferred = first_per_key(
        exports.headers.filter(preference > 0), ["folder"], [preference]
    )
    return preferred.select(
        *EXPORT_KEY, _revenue_source_column().alias("revenue_basis")
    )


def folders_without_sales(exports: Exports) -> DataFrame:
    """Return the folders that have no sales file, along with the expected file names."""
    found = exports.headers.groupBy("folder").agg(
        bool_or(col("file_name").isin(*SALES_FILE_NAMES)).alias("found")
    )
    return found.filter(~col("found")).select(
        "folder", lit(", ".join(SALES_FILE_NAMES)).alias("looked_for")
    )


def branch_kpis(exports: Exports) -> DataFrame:
    """Compute line count, orders, revenue and gross profit of each folder's preferred export; null if it has none."""
    preferred = select_preferred_exports(exports)
    lines = exports.only(preferred).select(
        "sale_id", "quantity", *PRICE_COLUMNS, "revenue_aed", "gross_profit_aed"
    )
    basis = col("revenue_basis")
    revenue = when(basis == "revenue_aed", parse_number("revenue_aed"))
    for price in PRICE_COLUMNS:
        revenue = revenue.when(
            basis == price, parse_number(price) * parse_number("quantity")
        )

    def sum_as_decimal(amount: Column) -> Column:
        return F.sum(amount.try_cast("decimal(38,8)"))

    has_sale_id = array_contains("columns", "sale_id")
    metrics = {
        "line_count": count("*"),
        "orders": count_distinct("sale_id") + count_if(~has_sale_id),
        "revenue_aed": sum_as_decimal(revenue),
        "gross_profit_aed": sum_as_decimal(parse_number("gross_profit_aed")),
    }
    totals = (
        lines.withColumn("revenue_basis", _revenue_source_column())
        .groupBy("folder")
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
    )
    return (
        exports.headers.select("folder")
        .distinct()
        .join(preferred, "folder", "left")
        .join(totals, "folder", "left")
        .select(
            *preferred.columns,
            *[
                when(isnotnull("file_name"), or_zero(name)).alias(name)
                for name in metrics
            ],
        )
    )


def infer_schemas(exports: Exports) -> DataFrame:
    """Return non-null and null counts per export and column, and the narrowest type that fits all values."""
    value = col("value")
    type_rank = (
        when(value.isNull(), 0)
        .when(is_integer(value), 1)
        .when(is_decimal(value), 2)
        .otherwise(3)
    )
    column_stats = (
        exports.records()
        .select(*EXPORT_KEY, posexplode("fields").alias("place", "field"))
        .withColumn("text", unquote(col("field")))
        .withColumn("value", null_if_missing("text"))
        .groupBy(*EXPORT_KEY, "place")
        .agg(
            count(value).alias("value_count"),
            count_if(value.isNull()).alias("null_count"),
            F.max(type_rank).alias("width"),
        )
    )
    headers = exports.headers.select(*EXPORT_KEY, "columns").distinct()
    return (
        headers.select(*EXPORT_KEY, posexplode("columns").alias("place", "column_name"))
        .join(column_stats, [*EXPORT_KEY, "place"], "left")
        .select(
            *EXPORT_KEY,
            (col("place") + 1).alias("column_no"),
            "column_name",
            or_zero("value_count"),
            or_zero("null_count"),
            lit(COLUMN_TYPES)[or_zero("width")].alias("inferred_type"),
        )
    )
