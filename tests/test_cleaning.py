"""Tests for cleaning rules against hand-computed cases, and for audit trail invariants."""

import random
from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.errors import SparkRuntimeException

from tests.support import assert_same_rows, make_df, make_order_row, collect_rows
from tillworks.cleaning import audits, issues, orders, queries
from tillworks.cleaning.price_limits import price_limits
from tillworks.cleaning.rules import CleaningRules
from tillworks.functions.times import format_time
from tillworks.schemas import CITY_ALIASES, SALES_RAW
from tillworks.sources.tables import read_table, read_tables

COSTS_SCHEMA = "product_id string, category string, base_price_aed decimal(12,2), unit_cost_aed decimal(12,2)"


@pytest.fixture
def products(spark):
    return make_df(spark, COSTS_SCHEMA, [("P1", "Toys", 10, 6)])


@pytest.fixture
def aliases(spark):
    return make_df(spark, CITY_ALIASES, [("arden", "Arden")])


def test_issue_log_records_raw_and_clean_values_for_every_change(
    spark, products, aliases
):
    rows = [
        make_order_row(1, order_id="A", order_time="junk", qty=99),
        make_order_row(2, order_id="A", order_time="2025-12-01 11:00:00"),
        make_order_row(
            3,
            order_id="A",
            discount_pct=None,
            selling_price_aed="8.75",
            qty=20,
            city_raw=" ARDEN",
        ),
        make_order_row(
            4, selling_price_aed="20.01", discount_pct=15, payment_status="PAID"
        ),
        make_order_row(5, selling_price_aed="20.00", qty=12),
    ]
    validated_df = orders.validate_and_repair_orders(
        make_df(spark, SALES_RAW, rows), products, aliases
    )
    assert collect_rows(
        issues.build_issue_log({"sales_raw": validated_df}),
        "row_id",
        "issue_type",
        "raw_value",
        "clean_value",
    ) == [
        (1, "bad_timestamp", "junk", None),
        (2, "duplicate_order", "A", None),
        (3, "city_variant", " ARDEN", "Arden"),
        (3, "missing_discount", None, "13.00"),
        (3, "qty_outlier", "20", "12"),
        (4, "payment_variant", "PAID", "Paid"),
        (4, "price_outlier", "20.01", "8.50"),
    ]
    assert collect_rows(
        orders.dropped_orders(validated_df), "row_id", "qty", "kept_row_id"
    ) == [(1, 99, 3), (2, 1, 3)]


def test_outlier_thresholds_are_configurable(spark, products):
    sales_df = make_df(
        spark, SALES_RAW, [make_order_row(1, qty=6, selling_price_aed=16)]
    )
    cleaned_df = orders.clean_orders(
        sales_df, products, rules=CleaningRules(max_qty=5, price_factor=1.5)
    )
    assert collect_rows(cleaned_df, "qty", "selling_price_aed") == [(5, 10)]


def test_cleaning_results_match_with_and_without_audit_trail(spark, awkward_dir):
    tables = read_tables(
        spark, awkward_dir, "sales_raw", "products_raw", "city_aliases"
    )
    assert collect_rows(
        orders.kept_orders(orders.validate_and_repair_orders(*tables))
    ) == collect_rows(orders.clean_orders(*tables))


def test_every_raw_row_is_either_stored_or_quarantined(spark, awkward_dir, tmp_path):
    queries.clean_sales(spark, awkward_dir, str(tmp_path))
    raw_df = read_table(spark, awkward_dir, "sales_raw")
    valid_df, quarantined_df = read_tables(spark, str(tmp_path), "sales", "quarantine")
    assert sorted(
        collect_rows(valid_df, "row_id") + collect_rows(quarantined_df, "row_id")
    ) == collect_rows(raw_df, "row_id")
    assert quarantined_df.select(*raw_df.columns).exceptAll(raw_df).isEmpty()


def test_price_lookup_errors_identify_duplicate_and_unknown_products(spark, products):
    sales_df = make_df(spark, SALES_RAW, [make_order_row(1, product_id="ghost")])
    with pytest.raises(ValueError, match="P1 is listed 2 times"):
        audits.find_price_discrepancies(sales_df, products.union(products))
    with pytest.raises(SparkRuntimeException, match="ghost"):
        audits.find_price_discrepancies(sales_df, products, strict=True).collect()


def reference_price_limits(prices: list[Fraction]) -> tuple:
    remaining, num_passes = prices, 0
    while len(remaining) > 1:
        mean = sum(remaining) / len(remaining)
        variance = sum((price - mean) ** 2 for price in remaining) / (
            len(remaining) - 1
        )
        inliers = [price for price in remaining if (price - mean) ** 2 <= 9 * variance]
        if inliers == remaining:
            break
        remaining, num_passes = inliers, num_passes + 1
    return (
        len(remaining),
        len(prices) - len(remaining),
        num_passes,
        float(min(remaining)),
        float(max(remaining)),
        float(sum(remaining) / len(remaining)),
    )


def test_price_limits_match_exact_sigma_clipping_reference(spark, small_dir):
    rng = random.Random(6)
    prices = defaultdict(list)
    for row in read_table(spark, small_dir, "sales_raw").collect():
        prices[row.product_id].append(str(row.selling_price_aed))
    prices |= {
        "single": ["5.00"],
        "exactly three deviations": ["0.30"] * 17 + ["0.20", "0.40"],
        "one outlier per pass": ["1.00"] * 30
        + [f"{4**power}.00" for power in range(1, 8)],
        "too large for exact decimals": [
            f"{rng.choice([1, -1]) * 1_000_000_000}.00" for _ in range(200_000)
        ]
        + ["9999999999.99"],
    }
    rows = [(product, price) for product, values in prices.items() for price in values]
    limits_df = price_limits(
        make_df(spark, "product_id string, selling_price_aed decimal(12,2)", rows)
    )
    assert_same_rows(
        collect_rows(limits_df),
        [
            (product, *reference_price_limits(list(map(Fraction, values))))
            for product, values in prices.items()
        ],
    )
