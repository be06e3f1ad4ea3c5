"""What-if simulation of a proposed promotion, computed for all scopes at once so that selecting one is a lookup."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tillworks.campaigns.projection import MARGIN_FLOOR, Scenario
from tillworks.campaigns.scopes import SCOPE
from tillworks.functions.amounts import (
    clamp,
    exact,
    ratio,
    is_ratio_at_least,
    sum_columns,
)
from tillworks.operators.frames import expand_filter_combinations


@dataclass(frozen=True)
class Promotion:
    """Promotion parameters: discount in percentage points, duration in days, and budget."""

    points: float = 15
    days: int = 7
    budget_aed: float = 50_000


def simulate_promotion(
    scenario: Scenario,
    stock: DataFrame,
    promotion: Promotion,
    margin_floor: float = MARGIN_FLOOR,
) -> DataFrame:
    """Project metrics and constraint violation amounts per city, channel and category with sales, including All rollups.

    ``extra_profit_aed`` is relative to selling at the base price over the same period, and is negative where the
    added volume does not offset the discount. The scenario's own campaigns are ignored.
    """
    amounts = scenario.scaled_amounts(lit(promotion.days))
    baseline_profit = (
        col("sold_units")
        * promotion.days
        * 100
        * (col("base_price_aed") - col("unit_cost_aed"))
    )
    amounts["extra_profit_aed"] = amounts["profit_aed"] - baseline_profit
    amounts["short_units"] = clamp(amounts["units"] - scenario.scaled_stock(), low=0)
    scope_totals = (
        scenario.pairs(stock)
        .withColumn("points", exact(promotion.points))
        .groupBy(*SCOPE)
        .agg(*sum_columns(amounts))
    )
    rollups = (
        expand_filter_combinations(scope_totals, SCOPE)
        .groupBy(*SCOPE)
        .agg(*[F.sum(name).alias(name) for name in amounts])
    )
    violations = {
        "over_budget_aed": clamp(
            col("spend_aed") - exact(promotion.budget_aed) * scenario.scale, low=0
        ),
        "profit_below_floor_aed": clamp(
            col("costed_revenue") * exact(margin_floor) - col("profit_aed"), low=0
        ),
        "short_units": coalesce("short_units", lit(0)),
    }
    meets_margin_floor = is_ratio_at_least("profit_aed", "costed_revenue", margin_floor)
    return rollups.withColumns(violations).select(
        *SCOPE,
        *map(
            scenario.unscaled, ["units", "revenue_aed", "spend_aed", "extra_profit_aed"]
        ),
        ratio("profit_aed", "costed_revenue").alias("margin"),
        *map(scenario.unscaled, violations),
        (
            meets_margin_floor
            & (col("over_budget_aed") == 0)
            & (col("short_units") == 0)
        ).alias("feasible"),
    )
