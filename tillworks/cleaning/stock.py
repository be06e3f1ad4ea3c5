"""Inventory snapshot cleaning. Negative counts mean out of stock; extreme counts are sentinels for "not counted"."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, lit, max_by, when

from tillworks.cleaning.issues import RAW_ROWS, first_issue, apply_fix
from tillworks.cleaning.rules import DEFAULT_RULES, CleaningRules
from tillworks.functions.amounts import clamp
from tillworks.schemas import INVENTORY_SNAPSHOT, PRODUCT_STORE_KEY, SNAPSHOT_KEY


def valid_stock(rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Return stock on hand clamped to a minimum of 0, or null for missing and sentinel values."""
    return when(
        col("stock_on_hand") < rules.extreme_stock, clamp("stock_on_hand", low=0)
    )


def dedup_snapshots(
    snapshots: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Apply ``valid_stock`` and deduplicate snapshots by date, product and store.

    Partial aggregation removes duplicates before the shuffle. Each product-store pair ends up with at most one
    row per day, so its window partition stays small no matter how many duplicates the source contains.
    """
    return snapshots.withColumn("stock_on_hand", valid_stock(rules)).dropDuplicates(
        SNAPSHOT_KEY
    )


def latest_stock(
    snapshots: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the latest valid stock per product and store, with its date (``counted_on``) and reorder policy.

    These columns are all null for a product-store pair with no valid stock count.
    """
    counted_on = when(valid_stock(rules).isNotNull(), col("snapshot_date"))
    return snapshots.groupBy(*PRODUCT_STORE_KEY).agg(
        F.max(counted_on).alias("counted_on"),
        max_by(valid_stock(rules), counted_on).alias("stock_on_hand"),
        max_by("reorder_point", counted_on).alias("reorder_point"),
        max_by("lead_time_days", counted_on).alias("lead_time_days"),
    )


def current_stock(
    snapshots: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return ``latest_stock``, excluding product-store pairs with no valid stock count."""
    return latest_stock(snapshots, rules).filter(col("counted_on").isNotNull())


def repair_counts(
    snapshots: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Replace negative stock with 0 and sentinel values with null, recording each issue."""
    stock = col("stock_on_hand")
    clamped = apply_fix(snapshots, "negative_stock", "stock_on_hand", stock < 0, lit(0))
    return apply_fix(
        clamped,
        "extreme_stock",
        "stock_on_hand",
        stock >= rules.extreme_stock,
        lit(None),
    )


def repair_stock(
    snapshots: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Deduplicate snapshots, recording the raw row count per key, then apply ``repair_counts``."""
    agg_exprs = [
        first(name).alias(name)
        for name in snapshots.columns
        if name not in SNAPSHOT_KEY
    ]
    return repair_counts(
        snapshots.groupBy(*SNAPSHOT_KEY).agg(*agg_exprs, count("*").alias(RAW_ROWS)),
        rules,
    )


def kept_snapshots(examined: DataFrame) -> DataFrame:
    """Select the clean snapshot columns and each row's ``issue_type`` from the output of ``repair_stock``."""
    return examined.select(
        *INVENTORY_SNAPSHOT.names, first_issue(examined).alias("issue_type")
    )
