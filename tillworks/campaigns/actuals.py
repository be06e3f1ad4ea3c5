"""Actual campaign performance, measured on orders enriched with scope columns (see ``with_scope``).

Campaign matching depends only on an order's scope and day. Unless order-level output is needed, orders are
pre-aggregated to that grain, so campaigns join to a table whose size does not depend on the number of orders.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    date_sub,
    explode,
    expr,
    lit,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
    trunc,
    when,
)

from tillworks.campaigns.scopes import SCOPE, match_campaigns
from tillworks.cleaning.orders import capped_qty
from tillworks.functions.amounts import clamp, or_zero, ratio, sum_columns
from tillworks.functions.labels import ALL
from tillworks.functions.times import date_spine, days_spanned
from tillworks.operators.frames import expand_filter_combinations
from tillworks.sources.scratch import checkpoint

_SCOPE_DAY_KEY = [*SCOPE, "order_day"]


def attribute_orders(
    campaigns: DataFrame, orders: DataFrame, stores: DataFrame
) -> DataFrame:
    """Return one row per campaign and matching order. ``is_best`` flags the order's highest-discount campaign.

    Campaigns are pre-ranked into a small array per city, channel and month. Each order joins to that array and
    filters it by day and category, which avoids a shuffle to rank the matches.
    """
    location_cols = ["city", "channel"]
    order_day = col("order_day")
    locations = expand_filter_combinations(
        stores.select(*location_cols, struct(*location_cols).alias("place")).distinct(),
        location_cols,
    )
    offer = struct(
        -col("discount_pct"), "campaign_id", "start_date", "end_date", "category"
    )
    months = sequence(
        trunc("start_date", "month"), "end_date", expr("INTERVAL 1 MONTH")
    )
    ranked_offers = (
        locations.join(
            campaigns.filter(col("start_date") <= col("end_date")), location_cols
        )
        .withColumn("month", explode(months))
        .groupBy("place.city", "place.channel", "month")
        .agg(sort_array(collect_list(offer)).alias("offers"))
    )

    def matches_order(offer: Column) -> Column:
        return order_day.between(offer["start_date"], offer["end_date"]) & offer[
            "category"
        ].isin(ALL, col("category"))

    order_cols = ["order_id", "order_time", "product_id", "store_id"]
    return (
        orders.withColumn("month", trunc(order_day, "month"))
        .join(ranked_offers, [*location_cols, "month"])
        .select(
            *order_cols,
            posexplode_outer(F.filter("offers", matches_order)["campaign_id"]).alias(
                "rank", "campaign_id"
            )
        )
        .filter(col("rank").isNotNull())
        .select("campaign_id", *order_cols, (col("rank") == 0).alias("is_best"))
    )


def daily_spend(campaigns: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the order count and discount spend for each campaign and ``order_day`` with matching orders.

    An order counts in full toward every campaign that it matches.
    """
    spend = clamp(
        col("qty") * (col("base_price_aed") - col("selling_price_aed")), low=0
    )
    daily_totals = orders.groupBy(*_SCOPE_DAY_KEY).agg(
        count("*").alias("orders"), F.sum(spend).alias("spend_aed")
    )
    return (
        match_campaigns(campaigns, daily_totals, "order_day")
        .groupBy("campaign_id", "order_day")
        .agg(F.sum("orders").alias("orders"), F.sum("spend_aed").alias("spend_aed"))
    )


def budget_burn(campaigns: DataFrame, orders: DataFrame) -> DataFrame:
    """Return daily spend, cumulative spend and an over-budget flag for every day of every campaign."""
    cumulative_spend = coalesce(
        F.sum("spend_aed").over(Window.partitionBy("campaign_id").orderBy("order_day")),
        lit(0),
    )
    return (
        campaigns.withColumn("order_day", date_spine("start_date", "end_date"))
        .join(daily_spend(campaigns, orders), ["campaign_id", "order_day"], "left")
        .select(
            "campaign_id",
            col("order_day").alias("campaign_day"),
            or_zero("orders"),
            or_zero("spend_aed"),
            cumulative_spend.alias("cumulative_aed"),
            (cumulative_spend > col("promo_budget_aed")).alias("over_budget"),
        )
    )


def lift(campaigns: DataFrame, orders: DataFrame) -> DataFrame:
    """Compare in-scope units and revenue during each campaign with the preceding period of equal length.

    The comparison is unadjusted; ``models.uplift`` controls for weekdays, trend and other campaigns.
    """
    daily_totals = orders.groupBy(*_SCOPE_DAY_KEY).agg(
        F.sum(capped_qty()).alias("units"),
        F.sum(capped_qty() * col("selling_price_aed")).alias("revenue"),
    )
    extended_campaigns = campaigns.withColumns(
        {
            "launch": col("start_date"),
            "start_date": date_sub(
                "start_date", days_spanned("start_date", "end_date")
            ),
        }
    )
    in_campaign = col("order_day") >= col("launch")
    metrics = {
        "units_before": when(~in_campaign, col("units")),
        "units_during": when(in_campaign, col("units")),
        "revenue_before_aed": when(~in_campaign, col("revenue")),
        "revenue_during_aed": when(in_campaign, col("revenue")),
    }
    campaign_totals = (
        match_campaigns(extended_campaigns, daily_totals, "order_day")
        .groupBy("campaign_id")
        .agg(*sum_columns(metrics))
    )
    return (
        campaigns.join(campaign_totals, "campaign_id", "left")
        .select("campaign_id", *map(or_zero, metrics))
        .withColumn(
            "unit_lift",
            ratio(col("units_during") - col("units_before"), "units_before"),
        )
    )


def overlaps(campaigns: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the shared order count, shared revenue and Jaccard similarity for each pair of campaigns
    with orders in common."""
    daily_totals = orders.groupBy(*_SCOPE_DAY_KEY).agg(
        count("*").alias("orders"),
        F.sum(col("qty") * col("selling_price_aed")).alias("revenue"),
    )
    matched = checkpoint(
        match_campaigns(campaigns, daily_totals, "order_day").select(
            col("campaign_id").alias("campaign_a"), *daily_totals.columns
        )
    )
    order_counts = matched.groupBy("campaign_a").agg(F.sum("orders"))
    union_count = col("reach_a") + col("reach_b") - col("shared_orders")
    return (
        match_campaigns(campaigns, matched, "order_day")
        .filter(col("campaign_a") < col("campaign_id"))
        .groupBy("campaign_a", col("campaign_id").alias("campaign_b"))
        .agg(
            F.sum("orders").alias("shared_orders"),
            F.sum("revenue").alias("shared_revenue_aed"),
        )
        .join(order_counts.toDF("campaign_a", "reach_a"), "campaign_a")
        .join(order_counts.toDF("campaign_b", "reach_b"), "campaign_b")
        .select(
            "campaign_a",
            "campaign_b",
            "shared_orders",
            "shared_revenue_aed",
            ratio("shared_orders", union_count).alias("overlap_share"),
        )
    )
