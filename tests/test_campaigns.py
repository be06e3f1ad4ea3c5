"""Tests for campaign constraints against hand-computed cases, and for approval and planning against brute force."""

import itertools
import random
from collections import Counter, defaultdict
from datetime import date

import pytest

from tests.support import (
    assert_same_rows,
    make_df,
    make_order_row,
    collect_rows,
    run_sql,
    write_dataset,
)
from tillworks.campaigns import queries
from tillworks.campaigns.approval import approve_sequentially
from tillworks.campaigns.optimization import plan_discounts
from tillworks.campaigns.projection import Scenario, check_campaign_constraints
from tillworks.inventory.demand import Demand
from tillworks.schemas import CAMPAIGN_PLAN, STORES
from tillworks.sql_statements import load_statement


def make_scenario_and_stock(
    spark,
    campaigns: list[tuple],
    products: list[tuple],
    elasticity: float = 1.5,
    history_days: int = 1,
):
    """Build a single-store scenario and its stock DataFrame.

    Campaigns last one day and are given as (id, category, discount percent, budget). Products are given as
    (id, category, price, cost, units sold, stock).
    """
    plan_rows = [
        (campaign_id, "2026-01-05", "2026-01-05", "All", "All", *fields)
        for campaign_id, *fields in campaigns
    ]
    products_df = make_df(
        spark,
        "store_id string, product_id string, category string, base_price_aed decimal(12,2), "
        "unit_cost_aed decimal(12,2), sold_units long, stock_on_hand int",
        [("S1", *product) for product in products],
    )
    demand = Demand(
        products_df.select("product_id", "store_id", "sold_units"), history_days
    )
    stores_df = make_df(spark, STORES, [("S1", "Arden", "App", "Own")])
    scenario = Scenario(
        make_df(spark, CAMPAIGN_PLAN, plan_rows),
        demand,
        products_df,
        stores_df,
        elasticity,
    )
    return scenario, products_df.dropna(subset="stock_on_hand")


def test_constraints_pass_at_the_boundary_and_fail_beyond_it(spark):
    # 10 units over 3 days, with a 20% discount and elasticity 1, project to 4 units at 10.00 (2.50 off each).
    campaigns = [
        ("exact", "a", 20, "10.00"),
        ("beyond", "b", 20, "9.99"),
        ("empty", "c", 20, 0),
    ]
    products = [
        ("P1", "a", "12.50", "9.00", 10, 4),
        ("P2", "b", "12.50", "9.01", 10, 3),
    ]
    checks_df = check_campaign_constraints(
        *make_scenario_and_stock(
            spark, campaigns, products, elasticity=1, history_days=3
        )
    )
    assert collect_rows(
        checks_df,
        "campaign_id",
        "units",
        "short_units",
        "budget_ok",
        "margin_ok",
        "stock_ok",
    ) == [
        ("beyond", 4, 1, False, False, False),
        ("empty", 0, 0, True, False, True),
        ("exact", 4, 0, True, True, True),
    ]


def test_rejected_campaign_does_not_consume_stock(spark):
    campaigns = [
        ("1", "All", 0, 0),
        ("2", "a", 0, 0),
        ("3", "a", 0, 0),
        ("4", "a", 0, 0),
    ]
    products = [("P1", "a", 1, 1, 10, 18), ("P2", "b", 1, 1, 10, 0)]
    assert collect_rows(
        approve_sequentially(*make_scenario_and_stock(spark, campaigns, products))
    ) == [
        ("1", 20, 10, False),
        ("2", 10, 10, True),
        ("3", 10, 8, True),
        ("4", 10, 0, False),
    ]


def stock_by_pair(data_dir: str) -> dict:
    rows = (
        run_sql(load_statement("current_stock"), data_dir)
        .select("product_id, store_id, stock_on_hand")
        .fetchall()
    )
    return {(product, store): stock for product, store, stock in rows}


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_approval_matches_sequential_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    stock, demand, expected = stock_by_pair(data_dir), defaultdict(dict), []
    for campaign, product, store, units, *_ in run_sql(
        load_statement("project_campaigns"), data_dir
    ).fetchall():
        if (product, store) in stock:
            demand[campaign][product, store] = max(units, 0)
    for (campaign,) in run_sql(
        "SELECT campaign_id FROM campaign_plan ORDER BY start_date, 1", data_dir
    ).fetchall():
        allocated = {
            pair: min(qty, stock[pair]) for pair, qty in demand[campaign].items()
        }
        requested = float(sum(demand[campaign].values()))
        fulfillable = float(sum(allocated.values()))
        approved = requested > 0 and fulfillable >= 0.8 * requested
        if approved:
            stock |= {pair: stock[pair] - units for pair, units in allocated.items()}
        expected.append((campaign, requested, fulfillable, approved))
    approvals_df = queries.approve_campaigns_on_shared_stock(
        spark, data_dir, planning_day=date(2025, 1, 1)
    )
    assert {row[-1] for row in expected} == {True, False}
    assert_same_rows(approvals_df.collect(), expected)


@pytest.mark.parametrize(
    ("folder", "elasticity", "floor"),
    [("small_dir", 6, 0.25), ("awkward_dir", 1.5, 0.1)],
)
def test_plan_satisfies_all_constraints(spark, request, folder, elasticity, floor):
    data_dir = request.getfixturevalue(folder)
    plan = queries.optimize_discount_plan(
        spark, data_dir, elasticity, floor, date(2025, 12, 20)
    ).toPandas()
    budgets = dict(
        run_sql(
            "SELECT campaign_id, promo_budget_aed FROM campaign_plan", data_dir
        ).fetchall()
    )
    stock = stock_by_pair(data_dir)
    assert (
        len(plan) > 0
        and not plan.duplicated(["campaign_id", "product_id", "store_id"]).any()
    )
    for campaign, line_items in plan.groupby("campaign_id"):
        assert line_items.spend_aed.sum() <= budgets[campaign]
        assert (
            line_items.profit_aed.sum() >= floor * line_items.revenue_aed.sum() - 1e-9
        )
    for pair, line_items in plan.groupby(["product_id", "store_id"]):
        assert line_items.units.sum() <= stock.get(pair, float("inf")) + 1e-6


def brute_force_max_gain(
    campaigns: list[tuple], products: list[tuple], levels: list[int], elasticity: float
) -> float:
    """Return the maximum feasible profit gain over list prices by trying every combination of discount levels."""
    line_items = list(itertools.product(campaigns, products))
    max_gain = 0.0
    for discounts in itertools.product([0, *levels], repeat=len(line_items)):
        spend, margin_slack, allocated, gain = Counter(), Counter(), Counter(), 0.0
        for (
            (campaign, *_),
            (product, _, base_price, cost, sold_units, _),
        ), discount_pct in zip(line_items, discounts):
            units = sold_units * (1 + elasticity * discount_pct / 100)
            price = base_price * (1 - discount_pct / 100)
            spend[campaign] += units * (base_price - price)
            margin_slack[campaign] += units * (price * 0.9 - cost)
            allocated[product] += units
            gain += units * (price - cost) - sold_units * (base_price - cost)
        budget_and_margin_ok = all(
            spend[name] <= budget and margin_slack[name] >= 0
            for name, *_, budget in campaigns
        )
        if budget_and_margin_ok and all(
            stock is None or allocated[name] <= stock for name, *_, stock in products
        ):
            max_gain = max(max_gain, gain)
    return max_gain


@pytest.mark.parametrize("seed", range(3))
def test_plan_is_near_optimal(spark, seed):
    rng = random.Random(seed)
    campaigns = [("tight", "All", 5, 150), ("ample", "All", 5, 3000)]
    products = [
        (
            f"P{i}",
            "a",
            100,
            rng.randrange(20, 92),
            rng.randrange(5, 15),
            rng.choice([None, 30, 40]),
        )
        for i in range(4)
    ]
    plan = plan_discounts(
        *make_scenario_and_stock(spark, campaigns, products, elasticity=5),
        levels=[5, 15, 25],
    )
    gain = sum(row.gain_aed for row in plan.collect())
    assert (
        gain
        >= 0.95 * brute_force_max_gain(campaigns, products, [5, 15, 25], elasticity=5)
        > 0
    )


def test_unconstrained_plan_picks_most_profitable_discount_including_zero(spark):
    products = [
        ("rich", "a", 100, 20, 10, None),
        ("lean", "a", 100, 70, 10, None),
        ("loss", "a", 100, 99, 10, None),
    ]
    plan = plan_discounts(
        *make_scenario_and_stock(
            spark, [("C", "All", 5, 10**6)], products, elasticity=2.5
        )
    )
    assert_same_rows(
        collect_rows(
            plan, "product_id", "discount_pct", "units", "profit_aed", "gain_aed"
        ),
        [("lean", 0, 10.0, 300.0, 0.0), ("rich", 20, 15.0, 900.0, 100.0)],
    )


def test_large_unrelated_campaign_does_not_affect_other_plans(spark):
    campaigns = [(f"small {i}", "a", 5, 40 + 25 * i) for i in range(6)]
    products = [(f"P{i}", "a", 100, 20 + 5 * i, 2, 14 + i) for i in range(5)]
    baseline_plan = plan_discounts(
        *make_scenario_and_stock(spark, campaigns, products, elasticity=5)
    )
    combined_plan = plan_discounts(
        *make_scenario_and_stock(
            spark,
            [*campaigns, ("huge", "b", 5, 10**9)],
            [*products, ("Q", "b", 100, 20, 10**6, None)],
            5,
        )
    )
    assert_same_rows(
        baseline_plan.collect(), combined_plan.where("campaign_id != 'huge'").collect()
    )
    assert (
        baseline_plan.where("gain_aed > 0").select("campaign_id").distinct().count()
        == 6
    )


def test_stock_is_allocated_only_for_remaining_campaign_days(spark, tmp_path):
    end_dates = {"ended": "2025-12-31", "running": "2026-01-02"}
    data_dir = write_dataset(
        tmp_path,
        stores=[("S1", "Arden", "App", "Own")],
        products_raw=[("P1", "Toys", "Acme", 10, 5, 0, "New")],
        sales_raw=[make_order_row(1, qty=3)],
        inventory_snapshot=[("2025-12-30", "P1", "S1", 8, 2, 3)],
        campaign_plan=[
            (name, "2025-12-01", end_date, "All", "All", "All", 10, 100)
            for name, end_date in end_dates.items()
        ],
    )
    assert collect_rows(
        queries.optimize_discount_plan(spark, data_dir), "campaign_id", "units"
    ) == [("running", 6)]
