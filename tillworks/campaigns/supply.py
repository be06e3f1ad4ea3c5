"""Replenishment quantities and order deadlines for each store to cover demand through the planned campaigns.

All product-store pairs in a scope share the same discounts, so the calendar is computed per scope and split into
*phases* at campaign start and end dates. Each pair then joins only to the phase containing its stockout. Amounts are
scaled as in ``projection``, so every comparison is exact.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    lead,
    lit,
    struct,
)

from tillworks.campaigns.projection import Scenario
from tillworks.campaigns.scopes import SCOPE, match_campaigns, with_scope_if_known
from tillworks.functions.amounts import ratio
from tillworks.functions.times import day_literal
from tillworks.operators.groups import materialize_lookup
from tillworks.schemas import PRODUCT_STORE_KEY
from tillworks.sources.scratch import checkpoint


def _build_demand_phases(
    scenario: Scenario, scopes: DataFrame, first_day: Column, last_day: Column
) -> DataFrame:
    """Return one row per ``scope`` and phase start ``day``: the daily ``rate`` as a percentage of baseline demand, its
    cumulative sum ``before`` and ``after`` the phase and in ``total``, and ``peak``, the running maximum of ``before``.
    """
    known_scopes = scopes.filter("scope.known").select("scope", "scope.*")
    boundary_day = explode(array("start_date", date_add("end_date", 1))).alias("day")
    phase_starts = (
        match_campaigns(scenario.campaigns, known_scopes)
        .select("scope", boundary_day)
        .union(scopes.select("scope", first_day))
        .filter(col("day").between(first_day, last_day))
        .distinct()
    )
    active_campaigns = match_campaigns(
        scenario.campaigns,
        phase_starts.filter("scope.known").select("*", "scope.*"),
        "day",
    )
    scope_window = Window.partitionBy("scope")
    running_window = scope_window.orderBy("day")
    amount = col("rate") * datediff(
        coalesce(lead("day").over(running_window), date_add(last_day, 1)), "day"
    )
    return (
        phase_starts.unionByName(
            active_campaigns.select("scope", "day", "points"), allowMissingColumns=True
        )
        .groupBy("scope", "day")
        .agg(scenario.response(coalesce(F.max("points"), lit(0))).alias("rate"))
        .withColumn("amount", amount)
        .withColumns(
            {
                "after": F.sum("amount").over(running_window),
                "total": F.sum("amount").over(scope_window),
            }
        )
        .withColumn("before", col("after") - col("amount"))
        .withColumn("peak", F.max("before").over(running_window))
    )


def plan_replenishment(
    scenario: Scenario, stock: DataFrame, planning_day: date
) -> DataFrame:
    """Return the product-store pairs whose known stock runs out between ``planning_day`` and the last campaign's end.

    Daily demand is the pair's baseline plus the uplift from its largest active discount. ``order_units`` is the
    shortfall, rounded up, ``short_on`` is the stockout date, and ``order_by`` is that date minus the lead time.
    ``too_late`` flags orders that were due before the planning day.
    """
    stock_pairs = with_scope_if_known(
        scenario.demand.pairs.join(stock, PRODUCT_STORE_KEY),
        scenario.products,
        scenario.stores,
    )
    pairs = checkpoint(
        stock_pairs.withColumn("scope", struct("known", *SCOPE)).drop("known", *SCOPE)
    )
    first_day = day_literal(planning_day)
    last_day = day_literal(scenario.campaigns.agg(F.max("end_date")).first()[0])
    phases = materialize_lookup(
        _build_demand_phases(
            scenario, checkpoint(pairs.select("scope").distinct()), first_day, last_day
        )
    )

    sold_units = col("sold_units")
    on_hand = scenario.scaled_stock()
    scale = lit(scenario.scale)
    shortfall = sold_units * col("total") - on_hand
    is_stockout_phase = (sold_units * col("peak") <= on_hand) & (
        sold_units * col("after") > on_hand
    )
    days_of_cover = call_function(
        "div", on_hand - sold_units * col("before"), sold_units * col("rate")
    )
    stockout_date = date_add("day", days_of_cover.cast("int"))
    order_deadline = date_sub(stockout_date, "lead_time_days")
    return (
        pairs.join(phases, "scope")
        .filter((shortfall > 0) & is_stockout_phase)
        .select(
            *PRODUCT_STORE_KEY,
            "stock_on_hand",
            ratio(sold_units * col("total"), scale).alias("needed_units"),
            (
                call_function("div", shortfall, scale)
                + (shortfall % scale > 0).cast("long")
            ).alias("order_units"),
            stockout_date.alias("short_on"),
            order_deadline.alias("order_by"),
            (order_deadline < first_day).alias("too_late"),
        )
    )
