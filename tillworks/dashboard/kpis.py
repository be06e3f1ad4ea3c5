"""The four headline KPIs. Each is an aggregate expression, so any combination can be computed in a single pass."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, when

from tillworks.dashboard.filters import FACETS
from tillworks.dashboard.prepare import weighted
from tillworks.functions.amounts import divide_to_cents, format_amount, ratio, total
from tillworks.functions.times import to_day
from tillworks.operators.frames import require_columns, expand_filter_combinations
from tillworks.operators.partitions import choose_partition_count
from tillworks.schemas import DATE, MONEY
from tillworks.sources.scratch import checkpoint


def _weighted_sum(sales: DataFrame, column: str) -> Column:
    return (
        total(weighted(sales, col(column)))
        if column in sales.columns
        else lit(0).cast(MONEY)
    )


def total_revenue(sales: DataFrame) -> Column:
    """Sum ``revenue_aed``, returning 0 if the column is missing or has no values."""
    return _weighted_sum(sales, "revenue_aed").alias("revenue_aed")


def total_gross_profit(sales: DataFrame) -> Column:
    """Sum ``gross_profit_aed``, returning 0 if the column is missing or has no values."""
    return _weighted_sum(sales, "gross_profit_aed").alias("gross_profit_aed")


def order_count(sales: DataFrame) -> Column:
    """Return the exact distinct count of ``sale_id``, or the weighted row count if the column is missing."""
    if "sale_id" in sales.columns:
        return count_distinct("sale_id").alias("orders")
    return total(weighted(sales, lit(1))).alias("orders")


def discount_sum_and_count(sales: DataFrame) -> tuple[Column, Column]:
    """Return the sum of discounts in percent and the count of rows with a non-null discount."""
    if "discount_pct" not in sales.columns:
        return lit(0), lit(1)
    non_null_flag = when(col("discount_pct").isNotNull(), 1)
    return F.sum(weighted(sales, col("discount_pct"))) * 100, F.sum(
        weighted(sales, non_null_flag)
    )


def avg_discount(sales: DataFrame) -> Column:
    """Return the mean discount per row in percent: null if there are no values, or 0 if the column is missing."""
    return ratio(*discount_sum_and_count(sales)).alias("avg_discount_pct")


def headline_kpis(sales: DataFrame) -> list[Column]:
    """Return aggregate expressions for revenue, gross profit, order count and average discount."""
    return [
        kpi(sales)
        for kpi in (total_revenue, total_gross_profit, order_count, avg_discount)
    ]


def date_bounds(sales: DataFrame) -> list[Column]:
    """Return the earliest and latest sale dates, or nulls if there are no valid dates."""
    day = to_day("sale_date") if "sale_date" in sales.columns else lit(None).cast(DATE)
    return [F.min(day).alias("first_day"), F.max(day).alias("last_day")]


def format_kpis(sales: DataFrame) -> list[Column]:
    """Format the headline KPIs for display, rounding from their exact values."""
    discount_sum, discount_count = discount_sum_and_count(sales)
    return [
        format_amount(total_revenue(sales)).alias("revenue_text"),
        format_amount(total_gross_profit(sales)).alias("profit_text"),
        format_amount(order_count(sales), 0).alias("orders_text"),
        format_amount(
            divide_to_cents(discount_sum.cast("decimal(30,6)"), discount_count)
        ).alias("discount_text"),
    ]


def kpi_summary(sales: DataFrame) -> DataFrame:
    """Return a single row with the headline KPIs, their date range and their formatted values."""
    return sales.agg(*headline_kpis(sales), *date_bounds(sales), *format_kpis(sales))


def kpi_cube(sales: DataFrame) -> DataFrame:
    """Compute the headline KPIs for every store, category and channel filter combination with matching rows.

    A plain ``cube`` would shuffle eight copies of every row to compute the distinct count. Instead, sums are
    rolled up from the finest grain, and filter combinations for the count are expanded only after repartitioning
    by ``sale_id``. The partition count is chosen so that the expanded rows fit in memory.
    """
    facets = list(FACETS.values())
    require_columns(sales, [*facets, "sale_id"], "the KPI cube")
    discount_sum, discount_count = discount_sum_and_count(sales)
    agg_exprs = [
        total_revenue(sales),
        total_gross_profit(sales),
        discount_sum.alias("percent"),
        discount_count.alias("lines"),
    ]
    base_totals = checkpoint(
        sales.groupBy(*facets).agg(*agg_exprs, count("sale_id").alias("identified"))
    )
    rollups = (
        expand_filter_combinations(base_totals, facets)
        .groupBy(*facets)
        .agg(
            total_revenue(base_totals),
            total_gross_profit(base_totals),
            ratio(F.sum("percent"), F.sum("lines")).alias("avg_discount_pct"),
        )
    )
    sale_facets = (
        sales.filter(col("sale_id").isNotNull()).select("sale_id", *facets).distinct()
    )
    num_partitions = choose_partition_count(
        sales.sparkSession,
        base_totals.agg(total("identified")).first()[0] * 2 ** len(facets),
    )
    order_counts = (
        expand_filter_combinations(
            sale_facets.repartition(num_partitions, "sale_id"), facets
        )
        .distinct()
        .groupBy(*facets)
        .count()
    )
    return rollups.join(order_counts, facets, "left").select(
        *facets,
        "revenue_aed",
        "gross_profit_aed",
        coalesce("count", lit(0)).alias("orders"),
        "avg_discount_pct"
    )
