"""Revenue reports by time and product. ``sales`` holds the sale lines returned by ``prepare_sales``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    desc,
    greatest,
    lag,
    lead,
    lit,
    median,
    row_number,
    sqrt,
    trunc,
    weekday,
    when,
)

from tillworks.dashboard.charts import TOP_PRODUCTS, totals_by
from tillworks.dashboard.kpis import total_revenue
from tillworks.dashboard.prepare import drop_undated, enrich_sales_weighted
from tillworks.functions.amounts import exact, or_zero, ratio
from tillworks.functions.times import date_spine, day_literal, to_day
from tillworks.operators.groups import top_per_key
from tillworks.operators.ranking import with_running_totals
from tillworks.sources.scratch import checkpoint

DAYS_PER_WEEK = 7
CLOSED_AFTER_DAYS = 2 * DAYS_PER_WEEK

# Standard outlier threshold for median absolute deviation (MAD) scores, and the MAD scale factor for normal data.
ANOMALY_THRESHOLD = 3.5
_MAD_SCALE_FACTOR = 1.4826

# A product is in class A or B if the cumulative revenue share of higher-ranked products is below this cutoff.
CLASS_A_SHARE = 0.80
CLASS_B_SHARE = 0.95


def _filter_dated_store_sales(sales: DataFrame) -> DataFrame:
    return drop_undated(sales).filter(col("store_name").isNotNull())


def _aggregate_daily_sales(sales: DataFrame) -> DataFrame:
    by_day = _filter_dated_store_sales(sales).groupBy(
        "store_name", to_day("sale_date").alias("sale_day")
    )
    return checkpoint(by_day.agg(count("*").alias("line_count"), total_revenue(sales)))


def _trading_day_line_counts(sales: DataFrame, max_gap_days: int) -> DataFrame:
    """Return the daily ``line_count`` per store, zero-filling gaps of up to ``max_gap_days`` days without sales."""
    daily = _aggregate_daily_sales(sales).withColumnRenamed("sale_day", "sold_on")
    sold_on = col("sold_on")
    last_day = day_literal(daily.agg(F.max("sold_on")).first()[0])
    next_sale_day = lead(sold_on).over(
        Window.partitionBy("store_name").orderBy(sold_on)
    )
    open_until = when(
        datediff("silent_until", sold_on) <= max_gap_days, col("silent_until")
    ).otherwise(sold_on)
    line_count = when(col("sale_day") == sold_on, col("line_count")).otherwise(0)
    return (
        daily.withColumn("silent_until", coalesce(date_sub(next_sale_day, 1), last_day))
        .withColumn("sale_day", date_spine(sold_on, open_until))
        .select("store_name", "sale_day", line_count.alias("line_count"))
    )


def _gap_filled_daily_revenue(sales: DataFrame) -> DataFrame:
    """Return daily revenue per store, zero-filled from the first to the last sale date across all stores."""
    daily = _aggregate_daily_sales(sales)
    first_day, last_day = map(
        day_literal, daily.agg(F.min("sale_day"), F.max("sale_day")).first()
    )
    calendar = (
        daily.select("store_name")
        .distinct()
        .withColumn("sale_day", date_spine(first_day, last_day))
    )
    return calendar.join(daily, calendar.columns, "left").select(
        *calendar.columns, or_zero("revenue_aed")
    )


def store_revenue_trend(sales: DataFrame) -> DataFrame:
    """Return gap-filled daily revenue per store, with a rolling seven-day total and its week-over-week growth."""
    window = Window.partitionBy("store_name").orderBy("sale_day")
    week_revenue = when(
        row_number().over(window) >= DAYS_PER_WEEK,
        F.sum("revenue_aed").over(window.rowsBetween(1 - DAYS_PER_WEEK, 0)),
    )
    prev_week_revenue = lag("week_revenue_aed", DAYS_PER_WEEK).over(window)
    return (
        _gap_filled_daily_revenue(sales)
        .select(
            "store_name",
            "sale_day",
            "revenue_aed",
            week_revenue.alias("week_revenue_aed"),
        )
        .withColumn(
            "week_growth",
            ratio(col("week_revenue_aed") - prev_week_revenue, prev_week_revenue),
        )
    )


def unusual_store_days(
    sales: DataFrame,
    threshold: float = ANOMALY_THRESHOLD,
    max_gap_days: int = CLOSED_AFTER_DAYS,
) -> DataFrame:
    """Detect days on which a store's line count is anomalous, e.g. because of a missing or duplicated load.

    The baseline is the store's median for the weekday. ``score`` is a robust z-score on square-root-transformed
    counts, where Poisson noise has a standard deviation of about 0.5 regardless of volume. The standard deviation is
    estimated from the store's median absolute residual, so outliers cannot mask themselves by inflating it.

    A store is scored from its first sale onward, and is treated as closed during gaps longer than ``max_gap_days``.
    This keeps a late opening or a misdated line from adding zero-count days to the baseline.
    """
    residual = sqrt("line_count") - sqrt("usual_lines")
    scaled_mad = (
        median(F.abs(residual)).over(Window.partitionBy("store_name"))
        * _MAD_SCALE_FACTOR
    )
    return (
        _trading_day_line_counts(sales, max_gap_days)
        .withColumn(
            "usual_lines",
            median("line_count").over(
                Window.partitionBy("store_name", weekday("sale_day"))
            ),
        )
        .withColumn("score", residual / greatest(scaled_mad, lit(0.5)))
        .filter(F.abs("score") >= threshold)
    )


def top_products_per_store(
    sales: DataFrame, products: DataFrame, k: int = TOP_PRODUCTS
) -> DataFrame:
    """Return the top ``k`` product names by revenue for each store and month."""
    group_cols = ["store_name", "sale_month"]
    revenue_by_id = (
        _filter_dated_store_sales(sales)
        .withColumn("sale_month", trunc(to_day("sale_date"), "month"))
        .groupBy(*group_cols, "product_id")
        .agg(total_revenue(sales))
    )
    enriched = enrich_sales_weighted(revenue_by_id, products, ["product"]).filter(
        col("product").isNotNull()
    )
    revenue_by_name = enriched.groupBy(*group_cols, "product").agg(
        total_revenue(enriched)
    )
    top_products = top_per_key(
        revenue_by_name, group_cols, [desc("revenue_aed"), "product"], k
    )
    return top_products.select(*group_cols, "sort_no", "product", "revenue_aed")


def abc_classes(sales: DataFrame) -> DataFrame:
    """Rank the products with positive revenue and add their cumulative revenue share and ABC class."""
    product_revenue = totals_by(sales, "product_id", "revenue_aed").filter(
        col("revenue_aed") > 0
    )
    ranked = with_running_totals(
        product_revenue,
        [desc("revenue_aed"), "product_id"],
        {"sort_no": lit(1), "earned": col("revenue_aed")},
    )
    preceding_revenue = col("earned") - col("revenue_aed")
    grand_total = col("earned_overall")
    abc_class = (
        when(preceding_revenue < grand_total * exact(CLASS_A_SHARE), "A")
        .when(preceding_revenue < grand_total * exact(CLASS_B_SHARE), "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_id",
        "revenue_aed",
        "sort_no",
        ratio("earned", grand_total).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )
