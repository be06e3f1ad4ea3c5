"""Incremental units from past campaigns, controlling for weekday, trend and overlapping campaigns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_distinct,
    expm1,
    isnotnull,
    least,
    lit,
    when,
)

from tillworks.campaigns.scopes import SCOPE, match_campaigns
from tillworks.cleaning.orders import capped_qty
from tillworks.functions.amounts import or_zero
from tillworks.models.panel import (
    CALENDAR_FEATURES,
    build_dense_panel,
    fit_poisson,
    find_trading_periods,
)
from tillworks.operators.ranking import number_rows
from tillworks.sources.scratch import checkpoint

# Half-width of a 95% confidence interval, in standard errors.
_Z_95 = 1.96


def estimate_uplift(campaigns: DataFrame, orders: DataFrame) -> DataFrame:
    """Estimate the relative ``uplift`` and ``extra_units`` of each campaign that started by the last order date.

    A single regression models daily units per city, channel and category, with an indicator for each campaign
    active in that scope on that day. Overlapping campaigns are identified from the days and scopes they do not
    share; if there are few, the 95% confidence interval (``extra_units_low`` to ``extra_units_high``) is wide.
    A campaign whose scope was not trading while it ran has zero ``observed_days`` and null estimates.
    ``orders`` must include the scope columns (see ``with_scope``).
    """
    daily = checkpoint(
        orders.groupBy(*SCOPE, "order_day").agg(F.sum(capped_qty()).alias("units"))
    )
    periods = find_trading_periods(daily)
    panel = checkpoint(build_dense_panel(daily, SCOPE, periods))
    past_campaigns = campaigns.filter(
        col("start_date") <= least("end_date", lit(periods[-1][1]))
    )
    indexed_campaigns, event_count = number_rows(
        past_campaigns, ["start_date", "campaign_id"], "event"
    )
    indexed_campaigns = checkpoint(
        indexed_campaigns.withColumn("event", (col("event") - 1).cast("int"))
    )
    campaign_days = match_campaigns(indexed_campaigns, panel, "order_day").select(
        *panel.columns, "event"
    )
    grouped_panel = panel.unionByName(campaign_days, allowMissingColumns=True).groupBy(
        *panel.columns
    )
    fit = fit_poisson(
        grouped_panel.agg(collect_list("event").alias("events")),
        SCOPE,
        CALENDAR_FEATURES,
        event_count,
    )
    effect, standard_error = fit.of_feature(
        when(isnotnull("observed_days"), col("event") + CALENDAR_FEATURES)
    )

    def estimate_extra_units(log_factor: Column) -> Column:
        return col("actual_units") * -expm1(-log_factor)

    actuals = campaign_days.groupBy("event").agg(
        count_distinct("order_day").alias("observed_days"),
        F.sum("units").alias("actual_units"),
    )
    return indexed_campaigns.join(actuals, "event", "left").select(
        "campaign_id",
        or_zero("observed_days"),
        or_zero("actual_units"),
        expm1(effect).alias("uplift"),
        estimate_extra_units(effect).alias("extra_units"),
        estimate_extra_units(effect - _Z_95 * standard_error).alias("extra_units_low"),
        estimate_extra_units(effect + _Z_95 * standard_error).alias("extra_units_high"),
        coalesce(F.abs(effect) > _Z_95 * standard_error, lit(False)).alias(
            "significant"
        ),
    )
