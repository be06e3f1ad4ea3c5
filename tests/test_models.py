"""Model tests against simple baselines on held-out data and against known effects in synthetic data."""

import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.support import assert_same_rows, make_df, collect_rows, run_sql
from tillworks.campaigns.scopes import with_scope
from tillworks.cleaning.orders import dedup_orders, paid_orders
from tillworks.models import panel, queries
from tillworks.models.curvature import Hessian, SparseEntries
from tillworks.models.elasticity import fit_elasticity
from tillworks.models.forecast import backtest_demand
from tillworks.models.returns import score_returns
from tillworks.models.segments import segment_products
from tillworks.models.uplift import estimate_uplift
from tillworks.operators.frames import overwrite_where
from tillworks.schemas import CAMPAIGN_PLAN, PRODUCTS_RAW
from tillworks.sources.tables import read_tables
from tillworks.sql_statements import load_statement


def is_in_last_week(orders):
    return col("order_day") > orders.agg(F.max("order_day")).first()[0] - timedelta(
        days=7
    )


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir"])
def test_forecast_beats_seasonal_naive_baseline(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    statement = f"""
        SELECT store_id, category, order_day, sum(least(qty, 12))
        FROM ({load_statement("paid_orders")}) JOIN products_raw USING (product_id) JOIN stores USING (store_id)
        WHERE category IS NOT NULL GROUP BY ALL"""
    actuals = {row[:3]: row[3] for row in run_sql(statement, data_dir).fetchall()}
    holdout_days = [
        max(day for *_, day in actuals) - timedelta(days=offset) for offset in range(7)
    ]
    forecast = queries.forecast_daily_demand(spark, data_dir).collect()
    expected_keys = {
        (*key[:2], day)
        for key in actuals
        if key[2] < holdout_days[-1]
        for day in holdout_days
    }
    assert {row[:3]: row.actual_units for row in forecast} == {
        key: actuals.get(key, 0) for key in expected_keys
    }
    assert all(row.forecast_units >= 0 for row in forecast)
    baseline = {
        (store, category, day + timedelta(days=7)): units
        for (store, category, day), units in actuals.items()
    }
    baseline_error = sum(
        abs(row.actual_units - baseline.get(row[:3], 0)) for row in forecast
    )
    assert (
        sum(abs(row.actual_units - row.forecast_units) for row in forecast)
        < 0.9 * baseline_error
    )


def test_forecast_does_not_leak_holdout_data(spark, awkward_dir):
    sales, products, stores, campaigns = read_tables(
        spark, awkward_dir, "sales_raw", "products_raw", "stores", "campaign_plan"
    )
    orders = with_scope(paid_orders(sales), products, stores)
    altered = overwrite_where(orders, "qty", is_in_last_week(orders), lit(12))
    before, after = (
        collect_rows(backtest_demand(df, campaigns).drop("actual_units"))
        for df in (orders, altered)
    )
    assert before == after and all(row[-1] >= 0 for row in before)


def test_forecast_is_robust_to_an_outlier_date(spark):
    days = [date(1999, 1, 1)] + [
        date(2025, 11, 3) + timedelta(days=day) for day in range(42)
    ]
    rows = [
        (f"S{store}", "A", "App", "Toys", day, 10)
        for day in days
        for store in range(1 if day.year < 2025 else 5)
    ]
    schema = "store_id string, city string, channel string, category string, order_day date, qty int"
    forecast = backtest_demand(
        make_df(spark, schema, rows), make_df(spark, CAMPAIGN_PLAN, [])
    )
    assert [row.forecast_units for row in forecast.collect()] == pytest.approx(
        [10] * 35
    )


def test_dense_panel_keeps_outlier_date_without_filling_the_gap_after_it(spark):
    sales_rows = [
        ("old", "1999-01-01", 1),
        ("old", "2025-12-01", 2),
        ("new", "2025-12-02", 3),
        ("old", "2025-12-04", 4),
    ]
    daily = make_df(spark, "store string, order_day date, units long", sales_rows)
    zero_rows = [
        ("old", "2025-12-02", 0),
        ("old", "2025-12-03", 0),
        ("new", "2025-12-03", 0),
        ("new", "2025-12-04", 0),
    ]
    dense = panel.build_dense_panel(daily, ["store"], panel.find_trading_periods(daily))
    assert collect_rows(dense.drop("shared")) == sorted(sales_rows + zero_rows)


def make_constant_orders(
    spark, num_cities: int, num_days: int, uplift_condition: str = "false"
):
    """Build one order per city and day from 2024-01-01, with 10 units where `uplift_condition` holds, otherwise 5."""
    return (
        spark.range(num_cities * num_days)
        .selectExpr(f"id DIV {num_days} AS city", f"int(id % {num_days}) AS day")
        .selectExpr(
            "string(city)",
            "'App' AS channel",
            "'Toys' AS category",
            "DATE '2024-01-01' + day AS order_day",
            f"if({uplift_condition}, 10, 5) AS qty",
        )
    )


def make_campaign_plan(spark, campaigns: list[tuple]):
    """Build a campaign plan from (id, city, start day offset, duration in days) tuples."""
    dates = [date(2024, 1, 1) + timedelta(offset) for offset in range(730)]
    rows = [
        (name, dates[start], dates[start + days - 1], city, "All", "All", 10, 0)
        for name, city, start, days in campaigns
    ]
    return make_df(spark, CAMPAIGN_PLAN, rows)


def test_earliest_campaigns_keep_all_observed_days_in_two_year_history(spark):
    campaigns = make_campaign_plan(
        spark, [("first week", 0, 0, 7), ("fortnight", 1, 0, 14), ("no store", 9, 3, 5)]
    )
    estimates = estimate_uplift(campaigns, make_constant_orders(spark, 2, 730))
    assert collect_rows(
        estimates, "campaign_id", "observed_days", "actual_units", "uplift"
    ) == [
        ("first week", 7, 35, 0),
        ("fortnight", 14, 70, 0),
        ("no store", 0, 0, None),
    ]


def test_uplift_fits_3000_campaigns_without_inverting_the_full_hessian(
    spark, monkeypatch
):
    sizes, original_inv = [], np.linalg.inv
    monkeypatch.setattr(
        np.linalg,
        "inv",
        lambda matrix: sizes.append(len(matrix)) or original_inv(matrix),
    )
    campaigns = make_campaign_plan(
        spark,
        [(f"{city}-{i}", city, 9 * i, 3) for city in range(100) for i in range(30)],
    )
    estimates = estimate_uplift(
        campaigns, make_constant_orders(spark, 100, 270, "city % 2 = 0 AND day % 9 < 3")
    ).collect()
    assert len(estimates) == 3000 and max(sizes) < 800
    # With only 30 observed units, regularization shrinks a 2x lift slightly towards no effect.
    assert all(
        row.uplift == pytest.approx(row.actual_units / 15 - 1, abs=0.1)
        for row in estimates
    )


def test_fit_raises_when_it_does_not_converge(spark, monkeypatch):
    monkeypatch.setattr(panel, "MAX_STEPS", 1)
    with pytest.raises(ArithmeticError, match="converge"):
        estimate_uplift(
            make_campaign_plan(spark, [("C", 0, 0, 7)]),
            make_constant_orders(spark, 2, 28, "city = 0 AND day < 7"),
        )


def test_sparse_hessian_matches_dense_matrix():
    rng = np.random.default_rng(3)
    design = rng.random((40, 12))
    levels = rng.random((5, 12)) * (rng.random((5, 12)) < 0.4)
    gram_matrix = design.T @ design + levels.T @ levels
    rhs = rng.random(12)
    hessian = Hessian(
        *[
            SparseEntries(*matrix.nonzero(), matrix[matrix != 0])
            for matrix in (gram_matrix, levels)
        ],
        1.0,
        12,
    )
    inverse = np.linalg.inv(design.T @ design + np.eye(12))
    assert hessian.solve(rhs) == pytest.approx(inverse @ rhs, abs=1e-6)
    assert hessian.inverse_diagonal(3) == pytest.approx(inverse.diagonal())


def test_uplift_recovers_true_effects_despite_weekly_seasonality_trend_and_overlap(
    spark,
):
    rng = np.random.default_rng(1)
    base_date = date(2025, 11, 3)
    true_effects = {
        "strong": ("A", 10, 19, 1.5),
        "overlapping": ("All", 15, 24, 1.2),
        "useless": ("B", 33, 41, 1.0),
    }
    orders = []
    for city, base_demand in {"A": 400, "B": 250, "C": 300}.items():
        for day in range(42):
            active_lifts = [
                lift
                for scope, start, end, lift in true_effects.values()
                if scope in (city, "All") and start <= day <= end
            ]
            mean = (
                base_demand
                * (1.4 if day % 7 >= 5 else 1)
                * 1.01**day
                * np.prod(active_lifts)
            )
            orders += [
                (city, "App", None, base_date + timedelta(days=day), 1)
            ] * rng.poisson(mean)
    campaigns = [
        (
            name,
            base_date + timedelta(days=start),
            base_date + timedelta(days=end),
            scope,
            "All",
            "All",
            10,
            0,
        )
        for name, (scope, start, end, _) in {
            **true_effects,
            "upcoming": ("All", 50, 55, 1),
        }.items()
    ]
    estimates = estimate_uplift(
        make_df(spark, CAMPAIGN_PLAN, campaigns),
        make_df(
            spark,
            "city string, channel string, category string, order_day date, qty int",
            orders,
        ),
    ).collect()
    significant = {row.campaign_id: row.significant for row in estimates}
    assert significant == {"strong": True, "overlapping": True, "useless": False}
    for row in estimates:
        lift = true_effects[row.campaign_id][-1]
        assert row.uplift == pytest.approx(lift - 1, abs=0.06)
        assert (
            row.extra_units_low
            < row.actual_units * (1 - 1 / lift)
            < row.extra_units_high
        )


def test_elasticity_matches_least_squares_fit(spark):
    discounts = [0, 0, 10, 25, 25, 12.5]
    qty = [1, 2, 2, 5, 3, 12]
    rows = [("fitted", *order) for order in zip(discounts, qty)] + [
        ("fitted", None, 9),
        ("fitted", 5, 13),
    ]
    rows += [
        ("one discount", 10, 1),
        ("one discount", 10, 2),
        ("through zero", 10, 1),
        ("through zero", 30, 3),
    ]
    orders = make_df(
        spark, "product_id string, discount_pct decimal(5,2), qty int", rows
    )
    products = make_df(
        spark,
        PRODUCTS_RAW,
        [{"product_id": name, "category": name} for name in {row[0] for row in rows}],
    )
    slope, intercept = map(float, np.polyfit(np.array(discounts) / 100, qty, 1))
    assert_same_rows(
        fit_elasticity(orders, products).collect(),
        [
            ("fitted", 6, intercept, slope, slope / intercept),
            ("one discount", 2, None, None, None),
            ("through zero", 2, 0.0, 10.0, None),
        ],
    )


def log_loss(y_true, y_prob) -> float:
    return -np.log(np.where(y_true, y_prob, 1 - y_prob)).mean()


def test_return_scores_beat_category_rate_baseline(spark, medium_dir):
    statement = f"""
        SELECT order_id, coalesce(category, '') AS category, return_flag <> 0 AS returned,
               order_day > max(order_day) OVER () - 7 AS scored
        FROM ({load_statement("earliest_orders")}) LEFT JOIN products_raw USING (product_id)"""
    orders = run_sql(statement, medium_dir).df().set_index("order_id").sort_index()
    training = orders[~orders.scored].groupby("category").returned
    holdout = orders[orders.scored]
    baseline = holdout.category.map((training.sum() + 1) / (training.count() + 2))
    scores = (
        queries.predict_returns(spark, medium_dir)
        .toPandas()
        .set_index("order_id")
        .sort_index()
    )
    assert scores.returned.to_dict() == holdout.returned.to_dict()
    assert log_loss(holdout.returned, scores.return_probability) < log_loss(
        holdout.returned, baseline
    )


def test_return_scores_do_not_use_holdout_labels_or_payment_status(spark, awkward_dir):
    sales, products, stores = read_tables(
        spark, awkward_dir, "sales_raw", "products_raw", "stores"
    )
    orders = dedup_orders(sales)
    altered = overwrite_where(orders, "return_flag", is_in_last_week(orders), lit(1))
    altered = altered.drop("payment_status").repartition(5)
    before, after = (
        collect_rows(score_returns(df, products, stores).drop("returned"))
        for df in (orders, altered)
    )
    assert before == after and all(0 < probability < 1 for _, probability in before)


def test_return_probability_is_one_half_without_training_data(spark, awkward_dir):
    sales, products, stores = read_tables(
        spark, awkward_dir, "sales_raw", "products_raw", "stores"
    )
    scores = score_returns(dedup_orders(sales), products, stores, days=1000)
    assert set(collect_rows(scores, "return_probability")) == {(0.5,)}


def test_segments_converge_with_lower_inertia_than_popularity_quartiles(
    spark, medium_dir
):
    products = (
        queries.segment_products(spark, medium_dir)
        .toPandas()
        .sort_values(["orders", "product_id"])
    )
    features = np.column_stack(
        [np.log(products.orders), products.mean_qty, products.mean_discount]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    indices = np.arange(len(features))

    def squared_distances(labels: np.ndarray) -> np.ndarray:
        centroids = [features[labels == label].mean(axis=0) for label in range(4)]
        return np.column_stack(
            [((features - centroid) ** 2).sum(axis=1) for centroid in centroids]
        )

    segments = products.segment.to_numpy()
    quartiles = indices * 4 // len(features)
    assert set(segments) == {0, 1, 2, 3}
    assert (squared_distances(segments).argmin(axis=1) == segments).mean() >= 0.98
    assert (
        squared_distances(segments)[indices, segments].sum()
        < squared_distances(quartiles)[indices, quartiles].sum()
    )


@pytest.mark.parametrize("kinds", [1, 3, 4])
def test_each_group_of_identical_products_gets_its_own_segment(spark, kinds):
    quantities = [1] * 200 + list(range(2, kinds + 1))
    random.Random(1).shuffle(quantities)
    rows = [(f"P{i}", qty, None) for i, qty in enumerate(quantities)]
    segments = segment_products(
        make_df(spark, "product_id string, qty int, discount_pct decimal(5,2)", rows)
    )
    pairs = set(collect_rows(segments, "mean_qty", "segment"))
    assert len(pairs) == kinds and {segment for _, segment in pairs} == set(
        range(kinds)
    )
