"""Prepare sales data for the dashboard. All columns are optional; each step adapts to the input schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, when

from tillworks.functions import evaluate_once
from tillworks.functions.times import ISO_TIME, parse_time
from tillworks.schemas import MONEY, TEXT

CATALOG_ATTRIBUTES = ("category", "item", "brand", "product")

# Price columns that can be multiplied by quantity to derive revenue, in order of preference.
PRICE_COLUMNS = ("unit_price", "price")

_WEIGHT = "_catalog_rows"


def parse_sale_date(
    sales: DataFrame, formats: Sequence[str] = (ISO_TIME,)
) -> DataFrame:
    """Parse a string ``sale_date`` into a timestamp. Values that match none of the formats become null."""
    if "sale_date" not in sales.columns or sales.schema["sale_date"].dataType != TEXT:
        return sales
    return sales.withColumn(
        "sale_date", evaluate_once(parse_time("sale_date", formats))
    )


def derive_revenue(sales: DataFrame) -> DataFrame:
    """Add ``revenue_aed`` if it is missing, as price times quantity, or 0 if either column is unavailable.

    The fallback depends on the schema, not on row values, so revenue is calculated the same way for all rows.
    """
    if "revenue_aed" in sales.columns:
        return sales
    price_cols = [
        name for name in PRICE_COLUMNS if {name, "quantity"} <= set(sales.columns)
    ]
    return sales.withColumn(
        "revenue_aed",
        col(price_cols[0]) * col("quantity") if price_cols else lit(0).cast(MONEY),
    )


def prepare_sales(sales: DataFrame, formats: Sequence[str] = (ISO_TIME,)) -> DataFrame:
    """Parse ``sale_date`` and derive ``revenue_aed`` if it is missing."""
    return derive_revenue(parse_sale_date(sales, formats))


def drop_undated(sales: DataFrame) -> DataFrame:
    """Drop rows whose parsed ``sale_date`` is null."""
    return sales.filter(col("sale_date").isNotNull())


def _catalog_for(
    sales: DataFrame, products: DataFrame, attributes: Sequence[str]
) -> DataFrame | None:
    """Select the catalog's join key and attributes missing from ``sales``; return None if either side lacks the key."""
    if "product_id" not in sales.columns or "product_id" not in products.columns:
        return None
    cols_to_add = [
        name
        for name in attributes
        if name in products.columns and name not in sales.columns
    ]
    return products.select(col("product_id").alias("_catalog_id"), *cols_to_add)


def _join_catalog(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    return sales.join(
        catalog, col("product_id").eqNullSafe(col("_catalog_id")), "left"
    ).drop("_catalog_id")


def enrich_sales(
    sales: DataFrame,
    products: DataFrame,
    attributes: Sequence[str] = CATALOG_ATTRIBUTES,
) -> DataFrame:
    """Left join catalog attributes on ``product_id``. Duplicate catalog IDs fan out the matching sales rows.

    The join is null-safe, so null IDs match each other. Columns already in ``sales`` are left unchanged.
    """
    catalog = _catalog_for(sales, products, attributes)
    return sales if catalog is None else _join_catalog(sales, catalog)


def enrich_sales_weighted(
    sales: DataFrame, products: DataFrame, attributes: Sequence[str] = ()
) -> DataFrame:
    """Enrich sales for aggregation, adding a weight where ``enrich_sales`` would produce duplicate rows.

    This avoids join fan-out when a product ID is frequent in both sales and the catalog. If there are no
    attributes to add, only the catalog's few duplicate IDs are joined.
    """
    catalog = _catalog_for(sales, products, attributes)
    if catalog is None:
        return sales
    weights = catalog.groupBy(*catalog.columns).agg(count("*").alias(_WEIGHT))
    return _join_catalog(
        sales, weights if len(catalog.columns) > 1 else weights.filter(col(_WEIGHT) > 1)
    )


def weighted(sales: DataFrame, amount: Column) -> Column:
    """Multiply ``amount`` by the row's weight (the number of enriched rows it represents), if present."""
    if _WEIGHT not in sales.columns:
        return amount
    return when(col(_WEIGHT) > 1, amount * col(_WEIGHT)).otherwise(amount)
