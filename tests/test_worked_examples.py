"""Test reports on two small datasets against hand-calculated values rather than a reference query."""

from datetime import date

import pytest

from tests.support import assert_same_rows, make_order_row, collect_rows, write_dataset
from tillworks.campaigns.what_if import Promotion
from tillworks.cli import all_queries

QUERIES = all_queries()


@pytest.fixture(scope="module")
def reported(spark, tmp_path_factory):
    """Return a function that runs a query on the dashboard tables and collects its rows, preserving their order."""
    catalog = [
        ("K3", "4006381333931", "Pet"),
        ("K1", "12345678905", "Home"),
        ("K2", "4006381333932", "Bath"),
        ("K4", "12-34", "Home"),
        (None, None, None),
    ]
    sales = [
        ("2025-12-03", "K1", 80),
        ("2025-12-01", "K2", 8),
        ("2025-12-01", "K3", 8),
        ("2025-12-03", "K9", 4),
    ]
    stock = [("Y", "Home", 30), ("X", "Pet", 10), ("X", "Bath", 10), ("Z", "Lost", -5)]
    stock += [(None, None, 99), ("X", None, 10)]
    data_dir = write_dataset(
        tmp_path_factory.mktemp("reported"),
        report_products=[
            dict(zip(("product_id", "barcode", "category"), row)) for row in catalog
        ],
        report_sales=[
            {
                "sale_date": f"{day} 09:00:00",
                "product_id": product_id,
                "quantity": 2,
                "unit_price": revenue // 2,
            }
            for day, product_id, revenue in sales
        ],
        report_inventory=[("K1", *row) for row in stock],
    )
    return lambda name, *columns: list(
        map(tuple, QUERIES[name](spark, data_dir).select(*columns or "*").collect())
    )


def test_kpi_date_range_and_daily_revenue(reported):
    assert reported("kpi_summary", "first_day", "last_day") == [
        (date(2025, 12, 1), date(2025, 12, 3))
    ]
    assert reported("daily_revenue") == [
        (date(2025, 12, 1), 16),
        (date(2025, 12, 3), 84),
    ]


def test_bar_charts_sort_by_value_desc_then_label_and_exclude_null_labels(reported):
    assert reported("revenue_by_category") == [
        ("Home", 80, 1),
        ("Bath", 8, 2),
        ("Pet", 8, 3),
    ]
    assert reported("stock_by_store") == [("X", 30, 1), ("Y", 30, 2), ("Z", -5, 3)]
    assert reported("stock_by_category") == [
        ("Home", 30, 1),
        ("Bath", 10, 2),
        ("Pet", 10, 3),
        ("Lost", -5, 4),
    ]
    assert reported("stock_share_by_category", "unit_share") == [
        (0.6,),
        (0.2,),
        (0.2,),
        (None,),
    ]


def test_previews_are_sorted_with_nulls_last(reported):
    assert reported("catalog_preview", "sort_no", "product_id") == list(
        enumerate(["K1", "K2", "K3", "K4", None], 1)
    )
    assert reported("inventory_preview", "store_name", "category") == [
        ("X", "Bath"),
        ("X", "Pet"),
        ("X", None),
        ("Y", "Home"),
        ("Z", "Lost"),
        (None, None),
    ]


def test_abc_class_b_starts_after_exactly_80_percent_of_revenue(reported):
    assert sorted(reported("product_abc_classes")) == [
        ("K1", 80, 1, 0.8, "A"),
        ("K2", 8, 2, 0.88, "B"),
        ("K3", 8, 3, 0.96, "B"),
        ("K9", 4, 4, 1.0, "C"),
    ]


def test_barcodes_are_padded_and_validated(reported):
    assert set(reported("validate_barcodes", "product_id", "barcode13", "status")) == {
        ("K1", "0012345678905", "padded"),
        ("K2", "4006381333932", "bad_check_digit"),
        ("K3", "4006381333931", "valid"),
        ("K4", None, "malformed"),
        (None, None, "missing"),
    }


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    """Return a function that runs a query on the raw feed for one store and one product (price 10, cost 5).

    After deduplication, sales are 2, 2, 3 and 1 units over four days. Order O2 is first loaded with 6 units on day 2;
    its earlier-timestamped duplicate arrives in the last load. One campaign ran on days 3-4, and one is planned for
    January.
    """

    def make_order(order_number: int, day: int, qty: int, **overrides) -> dict:
        time_fields = {
            "order_time": f"2025-12-0{day} 10:00:00",
            "load_date": f"2025-12-0{day}",
        }
        return make_order_row(order_number, qty=qty, **time_fields | overrides)

    data_dir = write_dataset(
        tmp_path_factory.mktemp("raw"),
        stores=[("S1", "Arden", "App", "Own")],
        city_aliases=[("arden", "Arden")],
        products_raw=[("P1", "Toys", "Acme", 10, 5, 0, "New")],
        inventory_snapshot=[("2025-12-04", "P1", "S1", 7, 2, 3)],
        campaign_plan=[
            ("past", "2025-12-03", "2025-12-04", "All", "App", "All", 20, 6),
            ("next", "2026-01-03", "2026-01-05", "Arden", "All", "Toys", 25, 100),
        ],
        sales_raw=[
            make_order(1, 1, 2, city_raw="Ardenn"),
            make_order(2, 2, 6),
            make_order(3, 3, 3, selling_price_aed=8),
            make_order(4, 4, 1, selling_price_aed=8),
            make_order(5, 4, 2, order_id="O2", order_time="2025-12-02 09:00:00"),
        ],
    )
    return lambda name, *columns, **options: collect_rows(
        QUERIES[name](spark, data_dir, **options), *columns
    )


def test_over_budget_only_when_spend_strictly_exceeds_budget(raw):
    assert raw("campaign_budget_burn")[-2:] == [
        ("past", "2025-12-03", 1, 6, 6, False),
        ("past", "2025-12-04", 1, 2, 8, True),
    ]


def test_lift_uses_prior_period_of_equal_length(raw):
    assert raw("campaign_lift") == [
        ("next", 0, 0, 0, 0, None),
        ("past", 4, 4, 40, 32, 0),
    ]


def test_late_arriving_duplicate_restates_daily_revenue(raw):
    assert [row for row in raw("restate_daily_revenue") if row[1] == "2025-12-02"] == [
        ("2025-12-02", "2025-12-02", 1, 60, 1, 60),
        ("2025-12-04", "2025-12-02", 1, 20, 0, -40),
    ]


def test_backtest_projects_only_from_rows_loaded_before_campaign_start(raw):
    assert_same_rows(
        raw("backtest_campaign_projections"), [("past", 2, 8, 10.4, 4, 1.6)]
    )


def test_shortage_starts_the_day_after_stock_is_exactly_depleted(raw):
    # At elasticity 2, daily demand is 2, 2, 3, 3 and 3 units, so the 7 in stock last through the third day.
    assert raw("plan_campaign_replenishment", elasticity=2) == [
        ("P1", "S1", 7, 13, 6, "2026-01-04", "2026-01-01", False)
    ]
    assert raw("plan_campaign_replenishment", planning_day=date(2026, 1, 3)) == [
        ("P1", "S1", 7, 8.25, 2, "2026-01-05", "2026-01-02", True)
    ]
    assert raw("plan_campaign_replenishment", planning_day=date(2026, 1, 6)) == []


def test_projections_reflect_demand_duration_and_discount(raw):
    assert_same_rows(
        raw("project_campaigns"),
        [
            ("next", "P1", "S1", 8.25, 7.5, 61.875, 20.625, 20.625),
            ("past", "P1", "S1", 5.2, 8.0, 41.6, 10.4, 15.6),
        ],
    )


def test_what_if_reports_size_of_each_constraint_violation(raw):
    results = raw(
        "promotion_what_if",
        promotion=Promotion(points=20, days=5, budget_aed=20),
        margin_floor=0.5,
    )
    assert len(results) == 8
    assert_same_rows(
        {row[3:] for row in results},
        [(13.0, 104.0, 26.0, -11.0, 0.375, 6.0, 13.0, 6.0, False)],
    )


def test_unknown_city_spelling_maps_to_store_city(raw):
    assert raw("suggest_city_aliases") == [("ardenn", "Arden", 1, 1, 1)]
