"""Exact box plot statistics for catalog prices per category."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, when

from tillworks.functions.amounts import exact
from tillworks.operators.frames import require_columns
from tillworks.operators.groups import materialize_lookup
from tillworks.operators.quantiles import exact_quantiles

QUARTILES = {"q1": 0.25, "median_price": 0.5, "q3": 0.75}

# Tukey's fences lie this many interquartile ranges below Q1 and above Q3.
IQR_MULTIPLIER = 1.5


def _with_fences(products: DataFrame) -> DataFrame:
    """Add each category's quartiles and Tukey fences, dropping rows with a null price or category."""
    require_columns(products, ["category", "price_aed"], "the price distribution")
    fence_offset = (col("q3") - col("q1")) * exact(IQR_MULTIPLIER)
    category_stats = exact_quantiles(
        products, ["category"], "price_aed", QUARTILES
    ).withColumns(
        {"low_fence": col("q1") - fence_offset, "high_fence": col("q3") + fence_offset}
    )
    return products.filter(col("price_aed").isNotNull()).join(
        materialize_lookup(category_stats), "category"
    )


def price_distribution(products: DataFrame) -> DataFrame:
    """Return each category's price range, quartiles and whiskers (the most extreme prices within the fences)."""
    price = col("price_aed")
    inlier_price = when(price.between(col("low_fence"), col("high_fence")), price)
    return (
        _with_fences(products)
        .groupBy("category")
        .agg(
            count("*").alias("price_count"),
            F.min(price).alias("min_price"),
            *[first(name).alias(name) for name in QUARTILES],
            F.max(price).alias("max_price"),
            F.min(inlier_price).alias("lower_whisker"),
            F.max(inlier_price).alias("upper_whisker"),
        )
    )


def price_outliers(products: DataFrame) -> DataFrame:
    """Return catalog rows priced strictly outside their category's fences, with the ``side`` and ``fence``."""
    price = col("price_aed")
    is_low = price < col("low_fence")
    is_high = price > col("high_fence")
    return (
        _with_fences(products)
        .filter(is_low | is_high)
        .select(
            *products.columns,
            when(is_low, "low").otherwise("high").alias("side"),
            when(is_low, col("low_fence")).otherwise(col("high_fence")).alias("fence"),
        )
    )
