"""Inventory report tests with hand-computed expected values."""

import pytest

from tests.support import assert_same_rows, make_order_row, collect_rows, write_dataset
from tillworks.inventory import queries


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    """Write a four-day dataset for one product, with three stores in one city and a fourth in another.

    S1 sells 3, 0, 0 and 5 units and is out of stock on days 2 and 3. S2 sells 8 units on day 4; S3 and S4 sell none.
    """
    snapshots = {
        "S1": [(1, 7, 5, 1), (2, 0, 5, 1), (3, -2, 6, 3), (4, 6, 5, 3)],
        "S2": [(1, 5, 9, 3), (3, 9999, 9, 3)],
        "S3": [(4, 12, 10, 2), (4, 12, 10, 2)],
        "S4": [(4, 4, 4, 2)],
    }
    sales = [(1, "S1", 3), (4, "S1", 5), (4, "S2", 8)]
    return write_dataset(
        tmp_path_factory.mktemp("shop"),
        stores=[
            (store, "Brill" if store == "S4" else "Arden", "App", "Own")
            for store in snapshots
        ],
        products_raw=[("P1", "Toys", "Acme", 10, 6, 0, "New")],
        inventory_snapshot=[
            (f"2025-12-0{day}", "P1", store, *rest)
            for store in snapshots
            for day, *rest in snapshots[store]
        ],
        sales_raw=[
            make_order_row(
                i, order_time=f"2025-12-0{day} 10:00:00", store_id=store, qty=qty
            )
            for i, (day, store, qty) in enumerate(sales)
        ],
    )


def test_stock_risk_threshold_is_exclusive_for_lead_time_and_inclusive_for_reorder_point(
    spark, shop
):
    risk = queries.stock_risk(spark, shop)
    assert collect_rows(
        risk,
        "store_id",
        "days_of_cover",
        "at_reorder_point",
        "cover_below_lead",
        "at_risk",
    ) == [
        ("S1", 3.0, False, False, False),
        ("S2", 2.5, True, True, True),
        ("S3", None, False, False, False),
        ("S4", None, True, False, True),
    ]


def test_risk_drivers_count_unmet_demand_during_lead_time(spark, shop):
    assert collect_rows(queries.stock_risk_drivers(spark, shop).drop("category")) == [
        ("S1", 1, 0, 0, 0, 0, 0),
        ("S2", 1, 0, 0, 1, 1, 10),
        ("S3", 1, 0, 0, 0, 0, 0),
        ("S4", 1, 1, 0, 0, 0, 0),
    ]


def test_transfers_use_largest_surplus_first_within_the_same_city(spark, shop):
    assert collect_rows(queries.stock_transfers(spark, shop)) == [
        ("P1", "S1", "S2", 1),
        ("P1", "S3", "S2", 2),
    ]


def test_surplus_is_allocated_to_largest_shortfalls_first(spark, tmp_path):
    stock = {"A": 17, "B": 5, "C": 7, "D": 7}
    data_dir = write_dataset(
        tmp_path,
        stores=[(store, "Arden", "App", "Own") for store in stock],
        inventory_snapshot=[
            ("2025-12-01", "P1", store, units, 10, 1) for store, units in stock.items()
        ],
    )
    assert collect_rows(queries.stock_transfers(spark, data_dir)) == [
        ("P1", "A", "B", 5),
        ("P1", "A", "C", 2),
    ]


def test_reorder_points_cover_lead_time_demand_plus_safety_stock(spark, shop):
    # S1 needs 6 + 1.645 * sqrt(4.5 * 3) = 12.04 units, and S2 needs 6 + 1.645 * sqrt(12 * 3) = 15.87.
    assert_same_rows(
        queries.review_reorder_points(spark, shop)
        .drop("product_id", "reorder_point")
        .collect(),
        [
            ("S1", 2, 4.5**0.5, 13, True),
            ("S2", 2, 12**0.5, 16, True),
            ("S3", 0, 0, 0, False),
            ("S4", 0, 0, 0, False),
        ],
    )


def test_lost_sales_are_estimated_from_in_stock_daily_demand(spark, shop):
    assert collect_rows(queries.stockout_lost_sales(spark, shop)) == [
        ("P1", "S1", 2, 0, 4, 8, 80)
    ]


def test_stock_is_valued_at_list_price_and_at_cost(spark, shop):
    valuation = queries.stock_valuation(spark, shop)
    assert collect_rows(
        valuation, "store_id", "list_value_aed", "cost_value_aed", "idle_units"
    ) == [
        ("S1", 60, 36, 0),
        ("S2", 50, 30, 0),
        ("S3", 120, 72, 12),
        ("S4", 40, 24, 4),
    ]


def test_stock_is_forward_filled_over_gaps_and_sentinel_values(spark, shop):
    daily_stock = queries.fill_stock_days(spark, shop).filter("store_id = 'S2'")
    assert collect_rows(
        daily_stock, "stock_day", "stock_on_hand", "age_days", "has_snapshot"
    ) == [
        ("2025-12-01", 5, 0, True),
        ("2025-12-02", 5, 1, False),
        ("2025-12-03", 5, 2, True),
        ("2025-12-04", 5, 3, False),
    ]


def test_stockout_period_uses_the_lead_time_at_its_start(spark, shop):
    assert collect_rows(queries.stockout_spells(spark, shop)) == [
        ("P1", "S1", "2025-12-02", "2025-12-03", 2, True, True)
    ]


def test_policy_version_is_valid_until_the_next_begins(spark, shop):
    policies = queries.stock_policy_history(spark, shop).filter("store_id = 'S1'")
    assert collect_rows(policies.drop("product_id", "store_id")) == [
        ("2025-12-01", "2025-12-03", 5, 1, 2),
        ("2025-12-03", "2025-12-04", 6, 3, 1),
        ("2025-12-04", None, 5, 3, 1),
    ]


def test_orders_join_to_last_known_stock_as_of_order_date(spark, shop):
    assert collect_rows(
        queries.orders_with_stock(spark, shop),
        "order_id",
        "counted_on",
        "stock_on_hand",
        "oversold",
    ) == [
        ("O0", "2025-12-01", 7, False),
        ("O1", "2025-12-04", 6, False),
        ("O2", "2025-12-01", 5, True),
    ]
