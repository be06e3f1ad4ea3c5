"""Optimize the discount per campaign, product and store for projected profit.

A *line* is a campaign and a product-store pair in its scope. Without a promotion it sells its baseline units at list
price, so a 0% discount is always an option, and a discount is applied only where it increases profit. Three constraints
apply: each campaign's spend stays within its budget, its margin stays at or above the floor, and total units across
campaigns stay within each pair's stock.

This is a knapsack problem with one variable per line, so it is solved greedily. A *step* raises a line's discount by
one level. In each iteration, campaigns fund steps in order of marginal profit per unit of spend. A pair's spare stock
goes first to the least budget-constrained campaigns, since the others can spend their budget on other pairs. Budget
reserved for steps that received no stock is released for the next iteration. A campaign drops out once none of its
steps is feasible, regardless of the other campaigns. The resulting plan is feasible and cannot be extended by any step,
but is not guaranteed to be optimal.
"""

from collections.abc import Sequence
from itertools import count, pairwise

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    floor,
    greatest,
    least,
    lit,
    log,
    posexplode,
    row_number,
    struct,
)

from tillworks.campaigns.projection import (
    DISCOUNT_LEVELS,
    MARGIN_FLOOR,
    Scenario,
    campaign_days,
)
from tillworks.campaigns.scopes import match_campaigns
from tillworks.functions.amounts import (
    clamp,
    discounted_price,
    or_zero,
    ratio,
    is_ratio_at_least,
)
from tillworks.operators.frames import union_by_name
from tillworks.operators.groups import materialize_lookup
from tillworks.schemas import PRODUCT_STORE_KEY
from tillworks.sources.scratch import (
    checkpoint,
    checkpoint_iteration,
    checkpoint_to_parquet,
)

_LINE_KEY = ["campaign_id", *PRODUCT_STORE_KEY]

# Maps each step's usage column to the column holding the campaign's remaining capacity.
_CONSTRAINT_COLUMNS = {"spend": "budget_left", "deficit": "surplus_left"}

# Steps are bucketed into tiers about 1% wide by marginal profit per unit of spend. Tiers are sorted in parallel and
# only their totals are combined, because a chain-wide campaign has too many lines for one task.
_TIERS_PER_LOG_UNIT = 100

# Prevents floating-point error from pushing a sum over its limit.
_SAFETY_FACTOR = 1 - 1e-9

# Amounts below this tolerance are treated as rounding error.
_EPSILON = 1e-9


def _discount_level_window() -> WindowSpec:
    return Window.partitionBy(*_LINE_KEY).orderBy("points")


def _build_baseline_lines(
    scenario: Scenario, stock: DataFrame, margin_floor: float
) -> DataFrame:
    """Return each line's stock-capped baseline units (``usual``) and the stock left after all baselines (``spare``)."""
    list_price = col("base_price_aed")
    is_eligible = is_ratio_at_least(
        list_price - col("unit_cost_aed"), list_price, margin_floor
    ) & (list_price > 0)
    pairs = scenario.pairs(stock).filter(is_eligible & (col("sold_units") > 0))
    baseline_demand = col("sold_units") * campaign_days() / scenario.demand.days
    on_hand = coalesce("stock_on_hand", lit(float("inf")))
    pair_window = Window.partitionBy(*PRODUCT_STORE_KEY)
    remaining_stock = on_hand - (
        F.sum(baseline_demand).over(pair_window.orderBy("start_date", "campaign_id"))
        - baseline_demand
    )
    return match_campaigns(
        scenario.campaigns.filter(campaign_days() > 0), pairs
    ).select(
        *_LINE_KEY,
        "promo_budget_aed",
        list_price,
        col("unit_cost_aed").cast("double").alias("cost"),
        clamp(least(baseline_demand, remaining_stock), low=0).alias("usual"),
        (on_hand - F.sum(baseline_demand).over(pair_window)).alias("spare"),
    )


def _project_line_metrics(
    scenario: Scenario, discount_pct: Column
) -> dict[str, Column]:
    """Return expressions for a line's price, units, revenue, spend and profit at the given discount."""
    units = col("usual") * scenario.response(discount_pct).cast("double") / 100
    price = discounted_price("base_price_aed", discount_pct).cast("double")
    return {
        "price_aed": price,
        "units": units,
        "revenue_aed": units * price,
        "spend_aed": units * (col("base_price_aed") - price),
        "profit_aed": units * (price - col("cost")),
    }


def _build_candidate_steps(
    scenario: Scenario, lines: DataFrame, levels: Sequence[int], margin_floor: float
) -> DataFrame:
    """Return each line's steps before its first unprofitable one, with their resource usage and campaign limits."""
    baseline, before, after = (
        _project_line_metrics(scenario, discount_pct)
        for discount_pct in (lit(0), col("below"), col("points"))
    )
    campaign_limits = lines.groupBy("campaign_id").agg(
        (F.max("promo_budget_aed") * _SAFETY_FACTOR).alias("budget_left"),
        clamp(
            F.sum(baseline["profit_aed"] - baseline["revenue_aed"] * margin_floor)
            * _SAFETY_FACTOR,
            low=0,
        ).alias("surplus_left"),
    )
    step_bounds = [
        struct(lit(lower).alias("below"), lit(upper).alias("points"))
        for lower, upper in pairwise(sorted({0, *levels}))
    ]
    deltas = {name: after[name] - before[name] for name in after}
    efficiency = (deltas["profit_aed"] - _EPSILON) / greatest(
        deltas["spend_aed"], lit(_EPSILON)
    )
    return (
        lines.filter(col("spare") > 0)
        .select("*", posexplode(array(*step_bounds)).alias("rung", "ends"))
        .select("*", "ends.*")
        .select(
            *_LINE_KEY,
            "rung",
            "points",
            "spare",
            deltas["units"].alias("units"),
            deltas["spend_aed"].alias("spend"),
            clamp(
                deltas["revenue_aed"] * margin_floor - deltas["profit_aed"], low=0
            ).alias("deficit"),
            efficiency.alias("efficiency"),
        )
        .filter(col("efficiency") > 0)
        .withColumn("lower_steps", row_number().over(_discount_level_window()) - 1)
        .withColumn("efficiency", F.min("efficiency").over(_discount_level_window()))
        .filter(col("lower_steps") == col("rung"))
        .join(campaign_limits, "campaign_id")
        .drop("rung", "lower_steps")
    )


def _filter_feasible_steps(steps: DataFrame) -> DataFrame:
    """Keep steps that are feasible for their line in isolation. ``ahead`` numbers them from the line's next step."""
    is_feasible = least(
        *[
            F.sum(usage_col).over(_discount_level_window()) <= col(remaining_col)
            for usage_col, remaining_col in _CONSTRAINT_COLUMNS.items()
        ]
    )
    is_feasible &= F.sum("units").over(_discount_level_window()) <= col("spare")
    return steps.withColumns(
        {"fits": is_feasible, "ahead": row_number().over(_discount_level_window())}
    ).filter("fits")


def _allocate_budget(steps: DataFrame) -> DataFrame:
    """Select each campaign's most efficient steps within its budget and margin limits.

    ``pressure`` is the ratio of the campaign's total candidate spend to its remaining budget.
    """
    tiered_steps = steps.withColumn(
        "tier", floor(log("efficiency") * _TIERS_PER_LOG_UNIT)
    )
    campaign_window = Window.partitionBy("campaign_id")
    tier_desc_window = campaign_window.orderBy(desc("tier"))
    tier_totals = tiered_steps.groupBy("campaign_id", "tier").agg(
        *[F.sum(usage_col).alias(usage_col) for usage_col in _CONSTRAINT_COLUMNS]
    )
    tier_offsets = tier_totals.select(
        "campaign_id",
        "tier",
        F.sum("spend").over(campaign_window).alias("all_spend"),
        *[
            (F.sum(usage_col).over(tier_desc_window) - col(usage_col)).alias(
                f"better_{usage_col}"
            )
            for usage_col in _CONSTRAINT_COLUMNS
        ],
    )
    within_tier_window = Window.partitionBy("campaign_id", "tier").orderBy(
        desc("efficiency"), "points", *PRODUCT_STORE_KEY
    )
    limit_checks = [
        col(f"better_{usage_col}") + F.sum(usage_col).over(within_tier_window)
        <= col(remaining_col)
        for usage_col, remaining_col in _CONSTRAINT_COLUMNS.items()
    ]
    steps_with_offsets = tiered_steps.join(
        materialize_lookup(tier_offsets), ["campaign_id", "tier"]
    )
    budget_pressure = F.round(ratio("all_spend", "budget_left"), 6)
    return steps_with_offsets.withColumns(
        {"fits": least(*limit_checks), "pressure": budget_pressure}
    ).filter("fits")


def _allocate_stock(funded_steps: DataFrame) -> DataFrame:
    """Keep funded steps with enough stock. Each pair's first step always fits, so every iteration makes progress."""
    priority_window = Window.partitionBy(*PRODUCT_STORE_KEY).orderBy(
        "ahead", asc_nulls_last("pressure"), "campaign_id"
    )
    accepted_steps = funded_steps.withColumn(
        "fits", F.sum("units").over(priority_window) <= col("spare")
    ).filter("fits")
    return accepted_steps.select(*_LINE_KEY, "points", "units", *_CONSTRAINT_COLUMNS)


def _update_remaining_steps(steps: DataFrame, accepted_steps: DataFrame) -> DataFrame:
    """Remove the accepted steps and deduct their usage from the remaining campaign limits and spare stock."""
    campaign_usage = accepted_steps.groupBy("campaign_id").agg(
        *[
            F.sum(usage_col).alias(f"used_{usage_col}")
            for usage_col in _CONSTRAINT_COLUMNS
        ]
    )
    return (
        steps.join(accepted_steps, [*_LINE_KEY, "points"], "left_anti")
        .join(
            accepted_steps.groupBy(*PRODUCT_STORE_KEY).agg(
                F.sum("units").alias("used_units")
            ),
            PRODUCT_STORE_KEY,
            "left",
        )
        .join(campaign_usage, "campaign_id", "left")
        .withColumns(
            {
                remaining_col: col(remaining_col) - or_zero(f"used_{usage_col}")
                for usage_col, remaining_col in _CONSTRAINT_COLUMNS.items()
            }
        )
        .withColumn("spare", col("spare") - or_zero("used_units"))
        .select(*steps.columns)
    )


def plan_discounts(
    scenario: Scenario,
    stock: DataFrame,
    levels: Sequence[int] = DISCOUNT_LEVELS,
    margin_floor: float = MARGIN_FLOOR,
) -> DataFrame:
    """Return one row per line with its discount (possibly 0), price, units, revenue, spend, profit and
    ``gain_aed``, the incremental profit over the no-promotion baseline.

    Products with no cost, or below the margin floor at list price, are excluded. Stock for baseline sales is allocated
    to earlier campaigns first. Unknown stock is treated as unlimited.
    """
    lines = checkpoint_to_parquet(_build_baseline_lines(scenario, stock, margin_floor))
    steps = checkpoint_to_parquet(
        _filter_feasible_steps(
            _build_candidate_steps(scenario, lines, levels, margin_floor)
        )
    )
    accepted_batches = [steps.select(*_LINE_KEY, "points").limit(0)]
    for iteration in count(1):
        if steps.isEmpty():
            break
        accepted_steps = checkpoint(_allocate_stock(_allocate_budget(steps)))
        accepted_batches.append(accepted_steps.select(*_LINE_KEY, "points"))
        steps = checkpoint_iteration(
            _filter_feasible_steps(_update_remaining_steps(steps, accepted_steps)),
            iteration,
        )
    max_discounts = (
        union_by_name(*accepted_batches)
        .groupBy(*_LINE_KEY)
        .agg(F.max("points").alias("points"))
    )
    discount_pct = coalesce("points", lit(0))
    metrics = _project_line_metrics(scenario, discount_pct)
    metrics["gain_aed"] = (
        metrics["profit_aed"] - _project_line_metrics(scenario, lit(0))["profit_aed"]
    )
    return lines.join(max_discounts, _LINE_KEY, "left").select(
        *_LINE_KEY,
        discount_pct.cast("double").alias("discount_pct"),
        *[value.alias(name) for name, value in metrics.items()],
    )
