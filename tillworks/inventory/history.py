"""Stock history built from raw daily snapshots, which may contain gaps, duplicates and unknown counts."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from tillworks.cleaning.stock import dedup_snapshots, valid_stock
from tillworks.functions.times import date_spine
from tillworks.operators.as_of import as_of_join
from tillworks.schemas import PRODUCT_STORE_KEY
from tillworks.sources.scratch import checkpoint


def snapshot_window() -> WindowSpec:
    """Return a window partitioned by product and store and ordered by snapshot date."""
    return Window.partitionBy(*PRODUCT_STORE_KEY).orderBy("snapshot_date")


def fill_stock_days(snapshots: DataFrame) -> DataFrame:
    """Forward-fill daily stock, with its age, from each product-store pair's first snapshot to the table's last
    date. Each snapshot is exploded into one row per day until the next snapshot, after the shuffle.
    """
    day = col("snapshot_date")
    last_day = snapshots.agg(F.max(day)).scalar()
    counted_on = when(isnotnull("stock_on_hand"), day)
    forward_filled = dedup_snapshots(snapshots).withColumns(
        {
            "counted_on": F.max(counted_on).over(snapshot_window()),
            "carried_stock": last("stock_on_hand", ignorenulls=True).over(
                snapshot_window()
            ),
            "next_snapshot": lead(day).over(snapshot_window()),
        }
    )
    return (
        forward_filled.withColumn(
            "until", coalesce(date_sub("next_snapshot", 1), last_day)
        )
        .withColumn("stock_day", date_spine(day, "until"))
        .select(
            *PRODUCT_STORE_KEY,
            "stock_day",
            col("carried_stock").alias("stock_on_hand"),
            datediff("stock_day", "counted_on").alias("age_days"),
            (col("stock_day") == day).alias("has_snapshot"),
        )
    )


def stockout_periods(snapshots: DataFrame) -> DataFrame:
    """Return each period of consecutive out-of-stock days, flagging whether it exceeded the lead time and whether
    the product was restocked the next day. A day without a known stock count ends the period.
    """
    day = col("snapshot_date")
    is_restocked = (lead(day).over(snapshot_window()) == date_add(day, 1)) & (
        lead("stock_on_hand").over(snapshot_window()) > 0
    )
    return (
        dedup_snapshots(snapshots)
        .withColumn("refilled", coalesce(is_restocked, lit(False)))
        .filter(col("stock_on_hand") == 0)
        # Gaps and islands: date minus row number is constant within a run of consecutive days.
        .withColumn("spell", date_sub(day, row_number().over(snapshot_window())))
        .groupBy(*PRODUCT_STORE_KEY, "spell")
        .agg(
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
            count("*").cast("int").alias("spell_days"),
            (count("*") > min_by("lead_time_days", day)).alias("over_lead_time"),
            bool_or("refilled").alias("restocked"),
        )
        .drop("spell")
    )


def policy_history(snapshots: DataFrame) -> DataFrame:
    """Build a type 2 slowly changing dimension of reorder point and lead time per product-store pair. Each version
    is valid from its first snapshot (inclusive) to the next version's first snapshot (exclusive).
    """
    policy = struct("reorder_point", "lead_time_days")
    versions = (
        dedup_snapshots(snapshots)
        .withColumn("changed", ~policy.eqNullSafe(lag(policy).over(snapshot_window())))
        .withColumn("version", count_if("changed").over(snapshot_window()))
        .groupBy(*PRODUCT_STORE_KEY, "version", "reorder_point", "lead_time_days")
        .agg(
            F.min("snapshot_date").alias("snapshot_date"), count("*").alias("snapshots")
        )
    )
    return versions.select(
        *PRODUCT_STORE_KEY,
        col("snapshot_date").alias("valid_from"),
        lead("snapshot_date").over(snapshot_window()).alias("valid_to"),
        "reorder_point",
        "lead_time_days",
        "snapshots",
    )


def orders_with_stock(orders: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Join each order to the last known stock as of its date, and flag orders that individually exceed it."""
    stock_counts = snapshots.select(
        *PRODUCT_STORE_KEY,
        col("snapshot_date").alias("counted_on"),
        valid_stock().alias("stock_on_hand"),
    ).filter(col("stock_on_hand").isNotNull())
    order_quantities = checkpoint(
        orders.select("order_id", "order_day", *PRODUCT_STORE_KEY, "qty")
    )
    joined = as_of_join(
        order_quantities,
        stock_counts,
        PRODUCT_STORE_KEY,
        at="order_day",
        since="counted_on",
    )
    return joined.withColumn("oversold", col("qty") > col("stock_on_hand"))
