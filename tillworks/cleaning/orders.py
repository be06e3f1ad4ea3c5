"""Deduplication, validation and repair of raw orders.

The feed can deliver an order more than once, and duplicates can conflict. Deduplication keeps the row with the
earliest valid timestamp, breaking ties by the lowest ``row_id``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from tillworks.cleaning.issues import (
    DROP_REASON,
    apply_fix,
    is_kept,
    record_drop,
    record_fix,
)
from tillworks.cleaning.rules import DEFAULT_RULES, CleaningRules
from tillworks.functions import evaluate_once
from tillworks.functions.amounts import clamp, discounted_price, exact
from tillworks.functions.labels import PAYMENT_STATUSES, normalize_label, payment_status
from tillworks.functions.times import parse_time, to_day
from tillworks.operators.frames import select_existing
from tillworks.operators.groups import first_per_key, with_group_totals
from tillworks.schemas import SALES_RAW

MISSING_ORDER_ID = "missing_order_id"

CLEAN_ORDER_COLUMNS = [
    "order_id",
    "row_id",
    "order_time",
    "product_id",
    "store_id",
    "qty",
    "selling_price_aed",
    "discount_pct",
    "payment_status",
    "return_flag",
    "city",
]


def is_sale() -> Column:
    """Return whether an order counts as a sale: paid and not returned."""
    return (payment_status("payment_status") == "Paid") & (col("return_flag") == 0)


def capped_qty(rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Return the order quantity capped at ``rules.max_qty``."""
    return clamp("qty", high=rules.max_qty)


def is_qty_outlier(rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Return whether the order quantity exceeds ``rules.max_qty``."""
    return col("qty") > rules.max_qty


def is_price_outlier(rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Return whether the selling price exceeds ``base_price_aed * rules.price_factor``; false for unknown products."""
    max_price = col("base_price_aed") * exact(rules.price_factor)
    return coalesce(col("selling_price_aed") > max_price, lit(False))


def with_product(df: DataFrame, products: DataFrame, *columns: str) -> DataFrame:
    """Left join the given product columns, which are null for unknown products.

    There is no broadcast hint because the catalog grows with the business. Spark broadcasts it when it is small
    enough, and otherwise splits shuffle partitions skewed by best-selling products.
    """
    return df.join(products.select("product_id", *columns), "product_id", "left")


def count_orders(sales: DataFrame) -> int:
    """Count the distinct order ids in a raw feed, valid or not."""
    return sales.select("order_id").distinct().count()


def duplicate_order_ids(sales: DataFrame) -> DataFrame:
    """Return each non-null ``order_id`` that appears in more than one raw row."""
    order_counts = sales.filter(isnotnull("order_id")).groupBy("order_id").count()
    return order_counts.filter(col("count") > 1).select("order_id")


def _timestamp_issue_type() -> Column:
    return when(col("order_time") != "", "bad_timestamp").otherwise("missing_timestamp")


def quarantine_bad_timestamps(sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into valid rows with parsed timestamps and quarantined rows with raw values and a reason."""
    parsed_time = parse_time("order_time")
    valid_sales = sales.withColumn("order_time", evaluate_once(parsed_time)).filter(
        col("order_time").isNotNull()
    )
    return valid_sales, sales.filter(parsed_time.isNull()).withColumn(
        DROP_REASON, _timestamp_issue_type()
    )


def dedup_orders(sales: DataFrame) -> DataFrame:
    """Return one unrepaired row per order that has a valid timestamp, parsing ``order_time`` and adding ``order_day``.

    Requires one shuffle, of only the columns used downstream. Duplicates are dropped map-side before the shuffle.
    """
    parsed_sales = sales.withColumn("order_time", parse_time("order_time"))
    deduped = first_per_key(
        parsed_sales, ["order_id"], [asc_nulls_last("order_time"), "row_id"]
    )
    return deduped.filter(col("order_time").isNotNull()).withColumn(
        "order_day", to_day("order_time")
    )


def paid_orders(sales: DataFrame) -> DataFrame:
    """Return the deduplicated orders that were paid and not returned."""
    return dedup_orders(sales).filter(is_sale())


def mark_dropped(sales: DataFrame, reusable: bool = False) -> DataFrame:
    """Annotate each raw row with its parsed timestamp ``placed_at``, its order's ``kept_row_id``, and a ``reason``
    if ``dedup_orders`` drops it. Duplicated orders, a small fraction of the feed, are identified eagerly using only
    their ids, so very few other rows are shuffled.

    Set ``reusable`` if multiple tables are derived from the result.
    """
    has_valid_time = col("placed_at").isNotNull()
    earliest_row_id = min_by(
        "row_id", when(has_valid_time, struct("placed_at", "row_id"))
    )
    annotated = with_group_totals(
        sales.withColumn("placed_at", parse_time("order_time")),
        ["order_id"],
        {"copies": count("*"), "kept_row_id": earliest_row_id},
        having=col("copies") > 1,
        spread_by=["row_id"],
        reusable=reusable,
        among=duplicate_order_ids(sales),
    )
    drop_reason = (
        when(~has_valid_time, _timestamp_issue_type())
        .when(isnull("order_id"), MISSING_ORDER_ID)
        .when(col("row_id") != col("kept_row_id"), "duplicate_order")
    )
    kept_row_id = coalesce(
        "kept_row_id", when(has_valid_time & isnotnull("order_id"), col("row_id"))
    )
    return annotated.withColumns(
        {DROP_REASON: drop_reason, "kept_row_id": kept_row_id}
    ).drop("copies")


def store_city_aliases(stores: DataFrame) -> DataFrame:
    """Build a fallback alias table from the stores' cities, ignoring case and surrounding spaces."""
    return stores.groupBy(normalize_label("city").alias("spelling")).agg(
        F.min("city").alias("city")
    )


def with_city(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add the canonical ``city`` for ``city_raw``, or null if no alias matches."""
    city_lookup = aliases.select("spelling", "city")
    return (
        df.withColumn("spelling", normalize_label("city_raw"))
        .join(city_lookup, "spelling", "left")
        .drop("spelling")
    )


def normalize_city(orders: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add ``city`` and record an issue for every ``city_raw`` that is not a canonical city name."""
    canonical_names = aliases.select(
        col("city").alias("city_raw"), lit(True).alias("_proper")
    ).distinct()
    enriched = with_city(orders, aliases).join(canonical_names, "city_raw", "left")
    return record_fix(
        enriched, "city_variant", "city_raw", isnull("_proper"), col("city")
    ).drop("_proper")


def normalize_payment_status(orders: DataFrame) -> DataFrame:
    """Normalize each payment status to Paid, Failed, Refunded or Unknown."""
    is_invalid = isnull("payment_status") | ~col("payment_status").isin(
        *PAYMENT_STATUSES
    )
    return apply_fix(
        orders,
        "payment_variant",
        "payment_status",
        is_invalid,
        payment_status("payment_status"),
    )


def impute_discount(orders: DataFrame) -> DataFrame:
    """Impute missing discounts from the selling price, in whole percentage points; use 0 if the result is invalid."""
    base_price = col("base_price_aed")
    implied_discount = F.round(
        try_divide((base_price - col("selling_price_aed")) * 100, base_price)
    )
    discount_pct = when(implied_discount.between(0, 100), implied_discount).otherwise(0)
    return apply_fix(
        orders, "missing_discount", "discount_pct", isnull("discount_pct"), discount_pct
    )


def cap_qty_outliers(
    orders: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Cap outlier quantities at ``rules.max_qty``."""
    return apply_fix(
        orders, "qty_outlier", "qty", is_qty_outlier(rules), lit(rules.max_qty)
    )


def repair_price_outliers(
    orders: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Replace outlier prices with the base price minus the order's discount."""
    expected_price = discounted_price("base_price_aed", "discount_pct")
    return apply_fix(
        orders,
        "price_outlier",
        "selling_price_aed",
        is_price_outlier(rules),
        expected_price,
    )


def repair_orders(orders: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Repair payment status, discount, quantity and price. Requires a ``base_price_aed`` column.

    The discount is imputed before the price is repaired, because the repaired price depends on it.
    """
    return (
        orders.transform(normalize_payment_status)
        .transform(impute_discount)
        .transform(cap_qty_outliers, rules)
        .transform(repair_price_outliers, rules)
    )


def validate_and_repair_orders(
    sales: DataFrame,
    products: DataFrame,
    aliases: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Annotate every raw row with its issues. Retained rows are repaired, and dropped rows keep their raw values."""
    df = with_product(mark_dropped(sales), products, "base_price_aed")
    df = record_drop(df, "bad_timestamp", "order_time", isnull("placed_at"))
    df = record_drop(
        df, "duplicate_order", "order_id", col(DROP_REASON) == "duplicate_order"
    )
    return repair_orders(normalize_city(df, aliases), rules)


def kept_rows(annotated: DataFrame) -> DataFrame:
    """Return the rows retained by ``mark_dropped`` or ``validate_and_repair_orders``, with ``order_time`` parsed."""
    return annotated.filter(is_kept(annotated)).withColumn(
        "order_time", col("placed_at")
    )


def kept_orders(examined: DataFrame) -> DataFrame:
    """Select the clean orders from the output of ``validate_and_repair_orders``."""
    return kept_rows(examined).select(*CLEAN_ORDER_COLUMNS)


def dropped_orders(annotated: DataFrame) -> DataFrame:
    """Return the rows rejected by ``mark_dropped`` or ``validate_and_repair_orders``, with raw columns and a reason."""
    return select_existing(
        annotated.filter(~is_kept(annotated)),
        [*SALES_RAW.names, DROP_REASON, "kept_row_id"],
    )


def repair_without_audit(
    orders: DataFrame,
    products: DataFrame,
    aliases: DataFrame | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Repair deduplicated orders without an audit trail. ``city`` is added if aliases are given."""
    repaired = repair_orders(with_product(orders, products, "base_price_aed"), rules)
    return select_existing(
        repaired if aliases is None else with_city(repaired, aliases),
        CLEAN_ORDER_COLUMNS,
    )


def clean_orders(
    sales: DataFrame,
    products: DataFrame,
    aliases: DataFrame | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Produce the same rows as ``kept_orders`` from raw sales, for jobs that need no audit trail or quarantine."""
    return repair_without_audit(dedup_orders(sales), products, aliases, rules)
