"""Tests for the shape, distributions and determinism of synthetic tables and injected faults."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import rand

from tests.support import assert_near_expectation, collect_rows
from tillworks.sources.tables import read_table, write_table
from tillworks.synthetic import queries, tables


def read_as_pandas(spark, data_dir: str, name: str) -> pd.DataFrame:
    return read_table(spark, data_dir, name).toPandas()


def assert_shares(values: pd.Series, expected_shares: dict) -> None:
    counts = Counter(values)
    assert set(counts) <= set(expected_shares)
    for value, share in expected_shares.items():
        assert_near_expectation(counts[value], len(values), share)


def uniform_shares(values) -> dict:
    return dict.fromkeys(values, 1 / len(values))


def test_default_store_grid_assigns_ids_in_list_order(spark):
    stores = collect_rows(tables.build_store_grid(spark))
    assert len({store[1:] for store in stores}) == 18
    assert stores[:3] == [
        ("S001", "Dubai", "App", "Own"),
        ("S002", "Dubai", "App", "3PL"),
        ("S003", "Dubai", "Web", "Own"),
    ]
    assert stores[-1] == ("S018", "Sharjah", "Marketplace", "3PL")


def test_generate_products(spark):
    products = tables.generate_products(spark, 20_000).toPandas()
    price = products.base_price_aed.astype(float)
    cost = products.unit_cost_aed.astype(float)
    assert set(products.product_id) == {f"P{i:04d}" for i in range(1, 20_001)}
    category_shares = {
        "Electronics": 0.22,
        "Grocery": 0.28,
        "Fashion": 0.18,
        "Home": 0.18,
        "Beauty": 0.14,
    }
    assert_shares(products.category, category_shares)
    assert_shares(products.launch_flag, {"New": 0.18, "Regular": 0.82})
    assert products.brand.nunique() == 23
    assert cost.between(price * 0.5 - 0.005, price * 0.82 + 0.005).all()
    assert price[products.category == "Electronics"].min() == 49
    for category, mu in {"Electronics": 4.2, "Fashion": 3.3, "Home": 2.6}.items():
        assert np.log(price[products.category == category]).median() == pytest.approx(
            mu, abs=0.04
        )
    assert np.log(price[products.category == "Grocery"]).std() == pytest.approx(
        0.45, abs=0.02
    )


def test_generate_orders(spark, medium_dir):
    orders = queries.generate_orders(spark, medium_dir).toPandas()
    products = read_as_pandas(spark, medium_dir, "products_raw").set_index("product_id")
    assert (
        len(orders)
        == orders.order_id.nunique()
        == read_as_pandas(spark, medium_dir, "sales_raw").order_id.nunique()
    )
    assert_shares(orders.product_id, uniform_shares(products.index))
    assert_shares(
        orders.store_id,
        uniform_shares(read_as_pandas(spark, medium_dir, "stores").store_id),
    )
    assert_shares(
        orders.order_time.str[:10],
        uniform_shares([f"2025-12-{day:02d}" for day in range(1, 31)]),
    )
    assert_shares(
        orders.discount_pct,
        {0: 0.35, 5: 0.10, 10: 0.15, 15: 0.15, 20: 0.12, 25: 0.08, 30: 0.05},
    )
    assert_shares(
        orders.payment_status, {"Paid": 0.90, "Failed": 0.06, "Refunded": 0.04}
    )
    assert_shares(
        orders.qty,
        {1 + k: math.exp(-2.2) * 2.2**k / math.factorial(k) for k in range(12)},
    )
    assert_shares(orders.return_flag[orders.payment_status == "Refunded"], {1: 1})
    assert_shares(
        orders.return_flag[orders.payment_status != "Refunded"], {0: 0.97, 1: 0.03}
    )
    base_cents = orders.product_id.map(products.base_price_aed * 100).astype(int)
    assert (
        (orders.selling_price_aed * 100).round()
        == (base_cents * (100 - orders.discount_pct) + 50) // 100
    ).all()


def test_generate_stock_snapshots(spark, medium_dir):
    stock = queries.generate_stock_snapshots(spark, medium_dir).toPandas()
    n_stocked_products = len(read_as_pandas(spark, medium_dir, "products_raw")) // 2
    assert stock.product_id.nunique() == n_stocked_products
    assert (
        len(stock)
        == n_stocked_products * len(read_as_pandas(spark, medium_dir, "stores")) * 30
    )
    assert not stock.duplicated(["snapshot_date", "product_id", "store_id"]).any()
    assert_shares(
        stock.lead_time_days, {2: 0.10, 3: 0.20, 4: 0.25, 5: 0.20, 7: 0.15, 10: 0.10}
    )
    assert (stock.stock_on_hand.min(), stock.reorder_point.min()) == (0, 5)
    assert_near_expectation((stock.stock_on_hand >= 35).sum(), len(stock), 0.5)
    assert_near_expectation((stock.stock_on_hand >= 55).sum(), len(stock), 0.1587)
    assert_near_expectation((stock.reorder_point >= 21).sum(), len(stock), 0.1587)


def test_generate_campaigns(spark, awkward_dir):
    campaigns = queries.generate_campaigns(spark, awkward_dir, n=3000).toPandas()
    assert_shares(campaigns.city, uniform_shares(["All", "Arden", "Brémont"]))
    assert_shares(campaigns.channel, uniform_shares(["All", "App", "Web"]))
    assert_shares(
        campaigns.category, uniform_shares(["All", "Toys", "Tools", "tools", "overall"])
    )
    assert_shares(
        campaigns.start_date.map(str),
        uniform_shares(["2026-01-02", "2026-01-04", "2026-01-06"]),
    )
    assert_shares(
        (campaigns.end_date - campaigns.start_date).map(lambda delta: delta.days),
        uniform_shares([7, 14]),
    )
    assert_shares(campaigns.discount_pct, uniform_shares(range(5, 31, 5)))
    assert_shares(
        campaigns.promo_budget_aed, uniform_shares(range(20_000, 100_001, 20_000))
    )


def test_inject_cost_faults(spark, tmp_path):
    before = write_table(
        tables.generate_products(spark, 20_000), str(tmp_path), "products_raw"
    ).toPandas()
    after = queries.inject_cost_faults(spark, str(tmp_path)).toPandas()
    unchanged = after[after.fault.isna()]
    inflated = after[after.fault == "cost_above_price"]
    original_costs = before.set_index("product_id").unit_cost_aed.map(float)
    assert (unchanged.unit_cost_aed == unchanged.product_id.map(original_costs)).all()
    assert (
        (inflated.unit_cost_aed / inflated.base_price_aed).between(1.045, 1.255).all()
    )
    assert_near_expectation(len(inflated), len(after), 0.01)
    assert (after.unit_cost_aed.isna() == (after.fault == "missing_cost")).all()
    assert 0.007 < after.unit_cost_aed.isna().mean() < 0.024


def test_inject_order_faults(spark, medium_dir):
    before = (
        read_as_pandas(spark, medium_dir, "sales_raw").set_index("row_id").sort_index()
    )
    before = before.astype({"selling_price_aed": float, "discount_pct": float})
    after = (
        queries.inject_order_faults(spark, medium_dir)
        .toPandas()
        .set_index("row_id")
        .sort_index()
    )
    price_ratio = after.selling_price_aed / before.selling_price_aed
    expectations = {
        "missing_discount": ("discount_pct", after.discount_pct.isna(), 0.016, 0.045),
        "bad_timestamp": ("order_time", after.order_time.str.len() < 19, 0.003, 0.013),
        "qty_outlier": ("qty", after.qty.between(20, 30), 0.0025, 0.0055),
        "price_outlier": (
            "selling_price_aed",
            price_ratio.between(2.99, 5.01),
            0.0025,
            0.0055,
        ),
        "payment_variant": (
            "payment_status",
            after.payment_status.isin(["paid", "PAID", "unknown"]),
            0.0017,
            0.0043,
        ),
    }
    for fault, (column, has_faulty_value, min_rate, max_rate) in expectations.items():
        is_injected = after.faults.str.contains(fault)
        assert min_rate < is_injected.mean() < max_rate
        assert has_faulty_value[is_injected].all()
        assert after[column][~is_injected].equals(before[column][~is_injected])
    assert_shares(
        after.city_raw,
        uniform_shares(read_as_pandas(spark, medium_dir, "city_aliases").spelling),
    )


def test_inject_duplicate_orders(spark, medium_dir):
    orders = (
        queries.inject_duplicate_orders(spark, medium_dir)
        .toPandas()
        .set_index("source_row_id")
    )
    orders["order_time"] = pd.to_datetime(
        orders.order_time, format="%Y-%m-%d %H:%M:%S", errors="coerce"
    )
    originals = orders[~orders.is_copy]
    duplicates = orders[orders.is_copy]
    sources = originals.loc[duplicates.index]
    assert len(originals) == len(read_as_pandas(spark, medium_dir, "sales_raw"))
    assert duplicates.index.is_unique
    assert (
        int(originals.order_time.count() * 0.005)
        <= len(duplicates)
        <= originals.order_time.count() * 0.01
    )
    assert (
        ((duplicates.order_time - sources.order_time).dt.total_seconds() / 60)
        .isin(range(1, 240))
        .all()
    )
    assert duplicates.drop(columns=["is_copy", "order_time"]).equals(
        sources.drop(columns=["is_copy", "order_time"])
    )


def test_inject_stock_faults(spark, medium_dir):
    key_columns = ["snapshot_date", "product_id", "store_id"]
    before = (
        read_as_pandas(spark, medium_dir, "inventory_snapshot")
        .drop_duplicates()
        .set_index(key_columns)
        .sort_index()
    )
    after = (
        queries.inject_stock_faults(spark, medium_dir)
        .toPandas()
        .set_index(key_columns)
        .sort_index()
    )
    assert_shares(
        after.fault, {None: 0.996, "negative_stock": 0.002, "extreme_stock": 0.002}
    )
    assert after.stock_on_hand[after.fault == "negative_stock"].between(-59, -1).all()
    assert (after.stock_on_hand[after.fault == "extreme_stock"] == 9999).all()
    assert (
        after[after.fault.isna()]
        .drop(columns="fault")
        .equals(before[after.fault.isna()])
    )


def test_sample_takes_about_half_of_each_group_and_depends_on_seed(spark, medium_dir):
    population = read_as_pandas(spark, medium_dir, "sales_raw")
    sample = queries.sample_orders_exact(spark, medium_dir).toPandas()
    assert len(sample) == sample.row_id.nunique() == len(population) // 2
    for column in ("store_id", "load_date", "product_id"):
        sample_counts = Counter(sample[column])
        for value, n in Counter(population[column]).items():
            assert abs(sample_counts[value] - n / 2) <= 3 * math.sqrt(n) + 3
    assert set(
        queries.sample_orders_exact(spark, medium_dir, seed=7).toPandas().row_id
    ) != set(sample.row_id)


@pytest.fixture(scope="module")
def reshuffled_dir(spark, small_dir, tmp_path_factory):
    """Return a directory with the small_dir input tables reordered and repartitioned into several files."""
    output_dir = str(tmp_path_factory.mktemp("reshuffled"))
    for name in (
        "stores",
        "city_aliases",
        "products_raw",
        "sales_raw",
        "inventory_snapshot",
    ):
        write_table(
            read_table(spark, small_dir, name)
            .repartition(3)
            .sortWithinPartitions(rand(1)),
            output_dir,
            name,
        )
    return output_dir


@pytest.mark.parametrize(
    "query",
    [
        queries.generate_orders,
        queries.generate_stock_snapshots,
        queries.generate_campaigns,
        queries.inject_order_faults,
        queries.inject_duplicate_orders,
        queries.inject_stock_faults,
        queries.sample_orders_exact,
    ],
)
def test_output_is_independent_of_input_order_and_partitioning(
    spark, small_dir, reshuffled_dir, query
):
    assert collect_rows(query(spark, reshuffled_dir)) == collect_rows(
        query(spark, small_dir)
    )


def test_cleaning_detects_injected_faults_without_false_positives(spark, medium_dir):
    scores = {
        row.fault: row
        for row in queries.score_cleaner_on_injected_faults(spark, medium_dir).collect()
    }
    assert len(scores) == 11
    assert all(
        row.injected > 0 and row.found + row.missed == row.injected
        for row in scores.values()
    )
    assert all(
        row.found_rate > 0.95 and row.false_alarms == 0 for row in scores.values()
    )
    assert scores["missing_discount"].restored_rate > 0.95
    assert scores["bad_timestamp"].restored == scores["extreme_stock"].restored == 0
