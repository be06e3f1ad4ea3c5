"""Point-in-time backtest of campaign projections, using only the data loaded before each campaign started."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lead, when

from tillworks.campaigns.projection import ELASTICITY, campaign_days
from tillworks.campaigns.scopes import SCOPE, match_campaigns, with_scope_if_known
from tillworks.cleaning.orders import capped_qty
from tillworks.functions.amounts import or_zero, ratio, sum_columns
from tillworks.functions.times import day_literal, days_spanned
from tillworks.loads.restatements import build_sales_changelog
from tillworks.operators.grids import cross_join_dimension
from tillworks.schemas import PRODUCT_STORE_KEY
from tillworks.sources.scratch import checkpoint


def _sales_day_validity_intervals(daily_deltas: DataFrame) -> DataFrame:
    """Return the ``[load_date, next_load)`` intervals during which each ``order_day`` had at least one sale."""
    load_window = Window.partitionBy("order_day").orderBy("load_date")
    return (
        daily_deltas.groupBy("order_day", "load_date")
        .agg(F.sum("orders").alias("change"))
        .withColumns(
            {
                "orders": F.sum("change").over(load_window),
                "next_load": lead("load_date").over(load_window),
            }
        )
        .filter(col("orders") > 0)
    )


def backtest_projections(
    campaigns: DataFrame,
    sales: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    elasticity: float = ELASTICITY,
) -> DataFrame:
    """Compare each finished campaign's actual units with those projected from raw rows loaded before it started.

    A late-arriving duplicate can move or cancel an order, so each campaign needs its own point-in-time history.
    All histories are aggregated from one changelog, so the feed is read once. Campaigns that started before any
    sale was loaded are excluded.
    """
    changelog = with_scope_if_known(
        build_sales_changelog(sales, [*PRODUCT_STORE_KEY, "qty"]), products, stores
    )
    daily_deltas = checkpoint(
        changelog.groupBy("known", *SCOPE, "load_date", "order_day").agg(
            F.sum("sign").alias("orders"),
            F.sum(col("sign").cast("long") * capped_qty()).alias("units"),
        )
    )
    start = col("start_date")
    end = col("end_date")
    validity_intervals = _sales_day_validity_intervals(daily_deltas)
    last_sale_day = (
        validity_intervals.filter(isnull("next_load"))
        .agg(F.max("order_day"))
        .first()[0]
    )
    finished_campaigns = campaigns.filter(
        end.between(start, day_literal(last_sale_day))
    )
    history_spans = (
        cross_join_dimension(
            validity_intervals, finished_campaigns.select(start).distinct()
        )
        .filter((col("load_date") < start) & (coalesce("next_load", start) >= start))
        .groupBy(start)
        .agg(days_spanned(F.min("order_day"), F.max("order_day")).alias("history_days"))
    )
    unit_metrics = {
        "history_units": when(col("load_date") < start, col("units")),
        "actual_units": when(col("order_day").between(start, end), col("units")),
    }
    campaign_totals = (
        match_campaigns(finished_campaigns, daily_deltas.filter("known"))
        .groupBy("campaign_id")
        .agg(*sum_columns(unit_metrics))
    )
    history_units, actual_units = map(or_zero, unit_metrics)
    projected_units = (
        history_units
        / col("history_days")
        * campaign_days()
        * (1 + col("discount_pct") * elasticity / 100)
    )
    return (
        finished_campaigns.join(history_spans, "start_date")
        .join(campaign_totals, "campaign_id", "left")
        .select(
            "campaign_id",
            "history_days",
            history_units,
            projected_units.alias("projected_units"),
            actual_units,
            ratio(projected_units - actual_units, actual_units).alias("relative_error"),
        )
    )
