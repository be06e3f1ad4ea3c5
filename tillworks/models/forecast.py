"""Forecast daily demand per store and category from a per-series level and shared weekday, trend and discount effects."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_append, col, when

from tillworks.campaigns.scopes import SCOPE, match_campaigns
from tillworks.cleaning.orders import capped_qty
from tillworks.functions.amounts import clamp, or_zero, ratio
from tillworks.models.panel import (
    CALENDAR_FEATURES,
    build_dense_panel,
    fit_poisson,
    find_trading_periods,
)
from tillworks.sources.scratch import checkpoint

HORIZON_DAYS = 7

_SERIES_KEY = ["store_id", *SCOPE]
_SCOPE_DAY_KEY = [*SCOPE, "order_day"]


def _with_features(panel: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Append the maximum campaign discount for each scope and day to the calendar features."""
    active_campaigns = match_campaigns(
        campaigns, panel.select(*_SCOPE_DAY_KEY).distinct(), "order_day"
    )
    max_discounts = active_campaigns.groupBy(*_SCOPE_DAY_KEY).agg(
        F.max("points").cast("double").alias("points")
    )
    shared_features = array_append("shared", clamp(or_zero("points"), 0, 100) / 100)
    return panel.join(max_discounts, _SCOPE_DAY_KEY, "left").withColumns(
        {"shared": shared_features, "events": array().cast("array<int>")}
    )


def backtest_demand(
    orders: DataFrame, campaigns: DataFrame, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Hold out the last ``horizon`` days, fit on the earlier days, and return forecast and actual units.

    ``orders`` must include the scope columns (see ``with_scope``). Only series with training orders are forecast.
    """
    daily_units = checkpoint(
        orders.filter(col("category").isNotNull())
        .groupBy(*_SERIES_KEY, "order_day")
        .agg(F.sum(capped_qty()).alias("units"))
        .withColumn(
            "first_sale", F.min("order_day").over(Window.partitionBy(*_SERIES_KEY))
        )
    )
    periods = find_trading_periods(daily_units)
    last_day = periods[-1][1]
    cutoff = last_day - timedelta(days=horizon)
    periods = [
        (start, min(end, cutoff)) for start, end in periods if start <= cutoff
    ] + [(cutoff + timedelta(1), last_day)]
    is_training = col("order_day") <= cutoff
    series_with_history = daily_units.filter(col("first_sale") <= cutoff)
    panel = checkpoint(
        _with_features(
            build_dense_panel(series_with_history, _SERIES_KEY, periods), campaigns
        )
    )
    model = fit_poisson(panel.filter(is_training), _SERIES_KEY, CALENDAR_FEATURES + 1)

    series_window = Window.partitionBy(*_SERIES_KEY)
    level = ratio(
        *[
            F.sum(when(is_training, col(name))).over(series_window)
            for name in ("units", "multiplier")
        ]
    )
    return (
        panel.withColumn("multiplier", model.multiplier())
        .withColumn(
            "forecast_units", F.round(clamp(level * col("multiplier"), low=0), 6)
        )
        .filter(~is_training)
        .select(
            "store_id",
            "category",
            col("order_day").alias("forecast_day"),
            col("units").alias("actual_units"),
            "forecast_units",
        )
    )
