"""Read-only reports on data quality issues in the raw feed and their revenue impact."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    isnull,
    length,
    levenshtein,
    lit,
    min_by,
    raise_error,
    struct,
    trim,
    when,
)

from tillworks.cleaning.orders import (
    capped_qty,
    dedup_orders,
    is_price_outlier,
    is_sale,
    duplicate_order_ids,
    with_city,
    with_product,
)
from tillworks.cleaning.rules import DEFAULT_RULES, CleaningRules
from tillworks.functions.amounts import discounted_price, or_zero, ratio, total
from tillworks.functions.labels import ALL, normalize_label, payment_status
from tillworks.functions.times import minutes_between, parse_time
from tillworks.operators.frames import union_by_name
from tillworks.operators.groups import with_group_totals

# Fields that should match across duplicate rows of an order.
ORDER_FIELDS = [
    "product_id",
    "store_id",
    "qty",
    "selling_price_aed",
    "discount_pct",
    "payment_status",
    "return_flag",
]


class ForeignKey(NamedTuple):
    """Values of ``table.column``, other than the wildcard, must exist in ``dimension.column``."""

    table: str
    column: str
    dimension: str
    wildcard: str | None = None


FOREIGN_KEYS = [
    ForeignKey("sales_raw", "product_id", "products_raw"),
    ForeignKey("sales_raw", "store_id", "stores"),
    ForeignKey("inventory_snapshot", "product_id", "products_raw"),
    ForeignKey("inventory_snapshot", "store_id", "stores"),
    ForeignKey("campaign_plan", "city", "stores", ALL),
    ForeignKey("campaign_plan", "channel", "stores", ALL),
    ForeignKey("campaign_plan", "category", "products_raw", ALL),
]


def revenue_bridge(
    sales: DataFrame, products: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Reconcile raw revenue to clean revenue per store, showing the amount each cleaning rule removes in turn.

    Revenue is summed after each step, and a rule's impact is the difference between consecutive totals. This
    avoids having to identify the dropped rows.
    """
    price = col("selling_price_aed")
    revenue = col("qty") * price
    expected_price = discounted_price(
        "base_price_aed", coalesce("discount_pct", lit(0))
    )
    repaired_price = when(is_price_outlier(rules), expected_price).otherwise(price)
    raw_totals = sales.groupBy("store_id").agg(
        total(revenue).alias("raw_aed"),
        total(when(parse_time("order_time").isNotNull(), revenue)).alias("timed"),
    )
    orders = with_product(dedup_orders(sales), products, "base_price_aed").withColumn(
        "sold", is_sale()
    )
    deduped_totals = orders.groupBy("store_id").agg(
        F.sum(revenue).alias("distinct"),
        F.sum(when(col("sold"), revenue)).alias("paid"),
        F.sum(when(col("sold"), capped_qty(rules) * price)).alias("capped"),
        F.sum(when(col("sold"), capped_qty(rules) * repaired_price)).alias("clean"),
    )
    return raw_totals.join(deduped_totals, "store_id", "left").select(
        "store_id",
        "raw_aed",
        (col("raw_aed") - or_zero("timed")).alias("bad_time_aed"),
        (or_zero("timed") - or_zero("distinct")).alias("duplicate_aed"),
        (or_zero("distinct") - or_zero("paid")).alias("unpaid_aed"),
        (or_zero("paid") - or_zero("capped")).alias("qty_cap_aed"),
        (or_zero("capped") - or_zero("clean")).alias("price_fix_aed"),
        or_zero("clean").alias("clean_aed"),
    )


def find_duplicate_conflicts(sales: DataFrame) -> DataFrame:
    """Return each duplicated order's row counts, span of valid timestamps in minutes, and conflicting fields."""

    def has_conflict(column: str) -> Column:
        return (F.min(column) != F.max(column)) | count(column).between(
            1, count("*") - 1
        )

    is_duplicated = col("copies") > 1
    valid_count = count("placed_at")
    span_minutes = minutes_between(F.min("placed_at"), F.max("placed_at"))
    sales_with_counts = with_group_totals(
        sales,
        ["order_id"],
        {"copies": count("*")},
        is_duplicated,
        spread_by=["row_id"],
        among=duplicate_order_ids(sales),
    )
    return (
        sales_with_counts.filter(is_duplicated)
        .withColumn("placed_at", parse_time("order_time"))
        .groupBy("order_id", "copies")
        .agg(
            valid_count.alias("valid_copies"),
            when(valid_count > 1, span_minutes).alias("minutes_apart"),
            concat_ws(
                ",", *[when(has_conflict(column), column) for column in ORDER_FIELDS]
            ).alias("conflicts"),
        )
    )


def label_variants(sales: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return every raw city and payment label with its normalized value and row count."""

    def count_labels(column: str) -> DataFrame:
        return sales.filter(col(column).isNotNull()).groupBy(column).count()

    def format_report(
        label_counts: DataFrame, column: str, clean_value: Column
    ) -> DataFrame:
        return label_counts.select(lit(column), column, clean_value, "count").toDF(
            "column_name", "raw_value", "clean_value", "row_count"
        )

    return union_by_name(
        format_report(
            with_city(count_labels("city_raw"), aliases), "city_raw", col("city")
        ),
        format_report(
            count_labels("payment_status"),
            "payment_status",
            payment_status("payment_status"),
        ),
    )


def suggest_city_aliases(
    sales: DataFrame, stores: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Suggest the most frequent store city for each spelling without an alias, breaking ties by city name.

    Customers mostly order in their own city. A high ``city_share`` together with a low ``edit_distance`` to the city's
    name indicates a misspelling worth adding as an alias.
    """
    spelling_counts = (
        sales.groupBy("city_raw", "store_id")
        .count()
        .withColumn("spelling", normalize_label("city_raw"))
    )
    city_counts = (
        spelling_counts.filter(col("spelling") != "")
        .join(aliases, "spelling", "left_anti")
        .join(stores, "store_id")
        .groupBy("spelling", "city")
        .agg(F.sum("count").alias("votes"))
    )
    return (
        city_counts.groupBy("spelling")
        .agg(
            min_by("city", struct(-col("votes"), "city")).alias("city"),
            F.sum("votes").alias("row_count"),
            ratio(F.max("votes"), F.sum("votes")).alias("city_share"),
        )
        .withColumn("edit_distance", levenshtein("spelling", normalize_label("city")))
    )


def lookup_base_price(
    sales: DataFrame, products: DataFrame, strict: bool = False
) -> DataFrame:
    """Add each row's ``base_price_aed``. Raise ``ValueError`` on duplicate product ids, which would fan out the join.

    An unknown product gets a null price, or, if ``strict``, fails the job with its id in the error message.
    """
    duplicate = products.groupBy("product_id").count().filter(col("count") > 1).first()
    if duplicate:
        raise ValueError(
            f"Product {duplicate['product_id']} is listed {duplicate['count']} times"
        )
    priced_sales = with_product(sales, products, "base_price_aed")
    if not strict:
        return priced_sales
    missing_price_error = raise_error(
        concat_ws(" ", lit("No base price for product"), "product_id")
    )
    return priced_sales.withColumn(
        "base_price_aed", coalesce("base_price_aed", missing_price_error)
    )


def find_price_discrepancies(
    sales: DataFrame, products: DataFrame, strict: bool = False
) -> DataFrame:
    """Return rows whose product is unknown or whose price differs from the base price minus the stated discount."""
    price_diff = col("selling_price_aed") - col("expected_price_aed")
    finding = (
        when(isnull("base_price_aed"), "unknown_product")
        .when(price_diff > 0, "overpriced")
        .when(price_diff < 0, "underpriced")
    )
    return (
        lookup_base_price(sales, products, strict)
        .withColumn(
            "expected_price_aed", discounted_price("base_price_aed", "discount_pct")
        )
        .filter(isnull("base_price_aed") | (price_diff != 0))
        .select(
            "row_id",
            "product_id",
            finding.alias("finding"),
            "base_price_aed",
            "selling_price_aed",
            "expected_price_aed",
            (col("qty") * price_diff).alias("difference_aed"),
        )
    )


def find_orphan_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the values that violate ``FOREIGN_KEYS``, with their row counts.

    Values are aggregated before the anti join, so a hot key is looked up only once.
    """

    def check_foreign_key(key: ForeignKey) -> DataFrame:
        df = tables[key.table]
        if key.wildcard is not None:
            df = df.filter(col(key.column) != key.wildcard)
        orphan_keys = (
            df.groupBy(key.column)
            .count()
            .join(tables[key.dimension], key.column, "left_anti")
        )
        return orphan_keys.select(
            lit(key.table), lit(key.column), key.column, "count"
        ).toDF("table_name", "column_name", "missing_value", "row_count")

    return union_by_name(*[check_foreign_key(key) for key in FOREIGN_KEYS])


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's null, blank and exact distinct counts, maximum string length and most frequent value.

    Each column is scanned separately and grouped in its native type; only its distinct values are cast to string.
    """
    value = col("value").cast("string")
    row_count = col("count")
    metrics = [
        total(when(value.isNull(), row_count)).alias("null_count"),
        total(when(trim(value) == "", row_count)).alias("blank_count"),
        count(value).alias("distinct_count"),
        F.max(length(value)).alias("max_length"),
        min_by(value, when(value.isNotNull(), struct(-row_count, value))).alias(
            "top_value"
        ),
        coalesce(F.max(when(value.isNotNull(), row_count)), lit(0)).alias("top_count"),
    ]

    def profile_column(column: str) -> DataFrame:
        return (
            df.groupBy(col(column).alias("value"))
            .count()
            .agg(lit(column).alias("column_name"), *metrics)
        )

    return union_by_name(*map(profile_column, df.columns))
