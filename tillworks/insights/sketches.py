"""Approximate aggregations using bounded-size, mergeable sketches that each task builds independently."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    trunc,
    when,
    xxhash64,
)

from tillworks.cleaning.orders import with_product
from tillworks.dashboard.prepare import drop_undated
from tillworks.functions.labels import matching_choices
from tillworks.functions.times import to_day

# 2 ** 13 registers: at most 8 kB per sketch, with a standard error of about 1.2%.
HLL_BITS = 13

PRICE_PERCENTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# The relative rank error of an approximate percentile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 5000

BEST_SELLER_SHARE = 0.005


def daily_summaries(sales: DataFrame) -> DataFrame:
    """Count prepared sale lines and build HLL sketches of sale and product ids per store (including null) and day."""

    def build_hll_sketch(col_name: str) -> Column:
        # Hash the values first, because the sketch would otherwise ignore empty strings.
        return hll_sketch_agg(when(isnotnull(col_name), xxhash64(col_name)), HLL_BITS)

    return (
        drop_undated(sales)
        .groupBy("store_name", to_day("sale_date").alias("sale_day"))
        .agg(
            count("*").alias("line_count"),
            build_hll_sketch("sale_id").alias("orders"),
            build_hll_sketch("product_id").alias("products"),
        )
    )


def weekly_estimates(summaries: DataFrame) -> DataFrame:
    """Count lines and estimate distinct orders and products per week (starting Monday), for each store and All."""
    return (
        summaries.withColumn("store_name", explode(matching_choices("store_name")))
        .groupBy("store_name", trunc("sale_day", "week").alias("week_start"))
        .agg(
            F.sum("line_count").alias("line_count"),
            *[
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in ("orders", "products")
            ],
        )
    )


def price_quantiles(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return the raw order row count and approximate selling price percentiles per category."""
    estimates = percentile_approx(
        col("selling_price_aed").cast("double"),
        list(PRICE_PERCENTILES.values()),
        RANK_ACCURACY,
    )
    return (
        with_product(sales, products, "category")
        .filter(col("category").isNotNull())
        .groupBy("category")
        .agg(
            count("*").alias("row_count"),
            *[estimates[i].alias(name) for i, name in enumerate(PRICE_PERCENTILES)],
        )
    )


def best_sellers(sales: DataFrame, share: float = BEST_SELLER_SHARE) -> DataFrame:
    """Return each store's heavy hitters: every product above ``share`` of its rows, and none below ``share / 2``.

    A frequent-items sketch with ``m`` counters has an error of at most ``3.5 / m`` of the rows. With ``16 / share``
    counters the error is below ``share / 4``, so a threshold of ``0.75 * share`` satisfies both guarantees.
    """
    num_counters = math.ceil(16 / share)
    num_candidates = math.ceil(2 / share)
    frequent_items = call_function(
        "approx_top_k", col("product_id"), lit(num_candidates), lit(num_counters)
    )
    return (
        sales.groupBy("store_id")
        .agg(frequent_items.alias("frequent"), count("*").alias("store_rows"))
        .select(
            "store_id",
            inline("frequent").alias("product_id", "row_estimate"),
            "store_rows",
        )
        .filter(col("row_estimate") >= col("store_rows") * share * 0.75)
    )
