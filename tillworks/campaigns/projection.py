"""Campaign projections based on demand over the full sales history.

A product-store pair sells ``daily demand * campaign days * (1 + elasticity * points / 100)`` units at the
discounted price. Daily demand can be a repeating decimal, so amounts stay multiplied by ``Scenario.scale``
and are divided only for output. This keeps constraint checks exact, even when spend equals the budget.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, explode, isnotnull, lit, when

from tillworks.campaigns.scopes import SCOPE, match_campaigns, with_scope
from tillworks.functions.amounts import (
    PERCENT,
    cents,
    discounted_price,
    exact,
    or_zero,
    ratio,
    is_ratio_at_least,
    sum_columns,
)
from tillworks.functions.times import days_spanned
from tillworks.inventory.demand import Demand
from tillworks.schemas import PRODUCT_STORE_KEY

# A planning assumption; ``models.elasticity`` estimates it from orders.
ELASTICITY = 1.5
MARGIN_FLOOR = 0.10
DISCOUNT_LEVELS = (5, 10, 15, 20, 25, 30)


def campaign_days() -> Column:
    """Return the campaign duration in days."""
    return days_spanned("start_date", "end_date")


@dataclass(frozen=True, eq=False)
class Scenario:
    """Campaigns and the demand, dimension tables and elasticity used to project them."""

    campaigns: DataFrame
    demand: Demand
    products: DataFrame
    stores: DataFrame
    elasticity: float = ELASTICITY

    @property
    def scale(self) -> int:
        """The divisor that converts scaled units and amounts to actual values."""
        return self.demand.days * 100

    def pairs(self, stock: DataFrame | None = None) -> DataFrame:
        """Return sold product-store pairs with scope and prices, plus ``stock_on_hand`` if ``stock`` is given."""
        pairs = with_scope(self.demand.pairs, self.products, self.stores)
        return (
            pairs
            if stock is None
            else pairs.join(
                stock.select(*PRODUCT_STORE_KEY, "stock_on_hand"),
                PRODUCT_STORE_KEY,
                "left",
            )
        )

    def response(self, discount_pct: Column) -> Column:
        """Return demand at the given discount as a percentage of baseline demand."""
        return 100 + discount_pct * exact(self.elasticity)

    def scaled_amounts(self, days: Column) -> dict[str, Column]:
        """Return a pair's scaled metrics over ``days`` at the ``points`` discount. Profit requires a known cost."""
        units = col("sold_units") * days * self.response(col("points"))
        price = discounted_price("base_price_aed", "points")
        return {
            "units": units,
            "revenue_aed": units * price,
            "spend_aed": units * (col("base_price_aed") - price),
            "profit_aed": units * (price - col("unit_cost_aed")),
            "costed_revenue": when(isnotnull("unit_cost_aed"), units * price),
        }

    def scaled_stock(self) -> Column:
        """Return a pair's stock on hand, scaled for comparison with scaled units."""
        return col("stock_on_hand").cast("long") * self.scale

    def unscaled(self, col_name: str) -> Column:
        """Divide a scaled column by the scale factor, treating null as 0."""
        return ratio(or_zero(col_name), lit(self.scale)).alias(col_name)

    def within_budget(self) -> Column:
        """Return whether a campaign's scaled spend is at most its scaled budget."""
        return or_zero("spend_aed") <= col("promo_budget_aed") * self.scale


def project_campaigns(scenario: Scenario) -> DataFrame:
    """Project units, price, revenue, discount spend and profit per campaign, product and store."""
    metrics = {
        name: ratio(amount, lit(scenario.scale))
        for name, amount in scenario.scaled_amounts(campaign_days()).items()
    }
    return (
        match_campaigns(scenario.campaigns, scenario.pairs())
        .withColumns(
            {**metrics, "price_aed": discounted_price("base_price_aed", "points")}
        )
        .select(
            "campaign_id",
            *PRODUCT_STORE_KEY,
            "units",
            "price_aed",
            "revenue_aed",
            "spend_aed",
            "profit_aed",
        )
    )


def check_campaign_constraints(
    scenario: Scenario, stock: DataFrame, margin_floor: float = MARGIN_FLOOR
) -> DataFrame:
    """Check each campaign's projected totals independently against its budget, the margin floor and current stock.

    Pairs with unknown stock never count as shortages; they are counted in ``unknown_stock_pairs``.
    """
    # High-precision decimals are slow, so use integer cents per pair and apply the other factors after aggregation.
    sold_units = col("sold_units")
    stock_on_hand = col("stock_on_hand")
    demand_factor = col("factor")
    campaign_factors = scenario.campaigns.withColumns(
        {
            "factor": campaign_days() * scenario.response(col("discount_pct")),
            "kept": 10_000 - cents("discount_pct"),
        }
    )
    pairs = scenario.pairs(stock).withColumns(
        {"base": cents("base_price_aed"), "cost": cents("unit_cost_aed")}
    )
    unrounded_price = col("base") * col("kept")
    price_cents = call_function(
        "div",
        unrounded_price + when(unrounded_price < 0, -5000).otherwise(5000),
        lit(10_000),
    )
    has_shortage = stock_on_hand.isNotNull() & (
        sold_units * demand_factor > scenario.scaled_stock()
    )
    monetary_metrics = {
        "revenue_aed": sold_units * price_cents,
        "spend_aed": sold_units * (col("base") - price_cents),
        "profit_aed": sold_units * (price_cents - col("cost")),
        "costed_revenue": when(isnotnull("cost"), sold_units * price_cents),
    }
    count_metrics = {
        "units": sold_units,
        "short_sold": when(col("short"), sold_units),
        "short_stock": when(col("short"), scenario.scaled_stock()),
        "unknown_stock_pairs": stock_on_hand.isNull().cast("int"),
    }
    matched = match_campaigns(campaign_factors, pairs).withColumn("short", has_shortage)
    campaign_totals = campaign_factors.join(
        matched.groupBy("campaign_id").agg(
            *sum_columns(monetary_metrics | count_metrics)
        ),
        "campaign_id",
        "left",
    )
    scaled_metrics = {
        "units": col("units") * demand_factor,
        "short_units": col("short_sold") * demand_factor - col("short_stock"),
        **{
            name: col(name) * demand_factor * exact(PERCENT)
            for name in monetary_metrics
        },
    }
    return campaign_totals.withColumns(scaled_metrics).select(
        "campaign_id",
        *map(scenario.unscaled, ["units", "revenue_aed", "spend_aed"]),
        ratio("profit_aed", "costed_revenue").alias("margin"),
        scenario.unscaled("short_units"),
        or_zero("unknown_stock_pairs"),
        scenario.within_budget().alias("budget_ok"),
        is_ratio_at_least("profit_aed", "costed_revenue", margin_floor).alias(
            "margin_ok"
        ),
        (or_zero("short_units") == 0).alias("stock_ok"),
    )


def discount_sweep(
    scenario: Scenario,
    levels: Sequence[int] = DISCOUNT_LEVELS,
    margin_floor: float = MARGIN_FLOOR,
) -> DataFrame:
    """Project each campaign at each discount level, flagging the highest that meets the budget and margin floor.

    Daily metrics are pre-aggregated by scope and level to avoid join fan-out between pairs and campaigns.
    """
    exploded_levels = explode(lit(list(levels)))
    daily_metrics = scenario.scaled_amounts(lit(1))
    scope_totals = (
        scenario.pairs()
        .withColumn("points", exploded_levels)
        .groupBy(*SCOPE, "points")
        .agg(*sum_columns(daily_metrics))
    )
    campaign_totals = (
        match_campaigns(scenario.campaigns.drop("discount_pct"), scope_totals)
        .groupBy("campaign_id", "points")
        .agg(
            *sum_columns({name: col(name) * campaign_days() for name in daily_metrics})
        )
    )
    is_feasible = scenario.within_budget() & is_ratio_at_least(
        "profit_aed", "costed_revenue", margin_floor
    )
    max_feasible_discount = F.max(when(col("feasible"), col("points"))).over(
        Window.partitionBy("campaign_id")
    )
    return (
        scenario.campaigns.withColumn("points", exploded_levels)
        .join(campaign_totals, ["campaign_id", "points"], "left")
        .select(
            "campaign_id",
            "points",
            *map(scenario.unscaled, ["revenue_aed", "spend_aed"]),
            ratio("profit_aed", "costed_revenue").alias("margin"),
            is_feasible.alias("feasible"),
        )
        .withColumn("is_deepest", col("points").eqNullSafe(max_feasible_discount))
    )
