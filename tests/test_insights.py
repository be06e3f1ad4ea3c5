"""Tests for daily anomaly detection, pair counts with oversized baskets, and sketch error bounds."""

import random
from bisect import bisect_left, bisect_right
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from tests.support import (
    assert_matches_sql,
    make_df,
    collect_rows,
    run_sql,
    write_dataset,
)
from tillworks.insights import baskets, queries, sketches
from tillworks.operators import partitions
from tillworks.sql_statements import load_statement


def test_missing_and_doubled_days_are_flagged_despite_outlier_date_and_new_store(
    spark, tmp_path
):
    counts = {("old", day): 25 for day in range(70)} | {
        ("new", day): 25 for day in range(49, 70)
    }
    counts |= {("old", -365): 1, ("old", 10): 0, ("old", 20): 50, ("new", 69): 0}
    lines = [
        {
            "store_name": store,
            "sale_date": f"{date(2025, 10, 1) + timedelta(day)} 09:00:00",
        }
        for (store, day), count in counts.items()
        for _ in range(count)
    ]
    assert collect_rows(
        queries.unusual_store_days(
            spark, write_dataset(tmp_path, report_sales=lines)
        ).drop("score")
    ) == [
        ("new", "2025-12-09", 0, 25),
        ("old", "2024-10-01", 1, 25),
        ("old", "2025-10-11", 0, 25),
        ("old", "2025-10-21", 50, 25),
    ]


def test_pair_counts_are_exact_with_many_large_baskets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(baskets, "BLOCK_SIZE", 4)
    rng = random.Random(8)
    sizes = [40, 33, 33, 20, 9, 5, *[rng.randint(1, 4) for _ in range(150)]]
    lines = [
        {"sale_id": sale, "product_id": f"K{product}", "quantity": 1}
        for sale, size in enumerate(sizes)
        for product in rng.sample(range(45), size)
    ]
    data_dir = write_dataset(tmp_path, report_sales=lines)
    assert_matches_sql(
        queries.basket_pairs(spark, data_dir), load_statement("basket_pairs"), data_dir
    )


def test_oversized_baskets_are_counted_without_generating_all_pairs(spark):
    # Generating all pairs for these two baskets would produce ten billion rows.
    oversized_baskets = spark.range(200_000).selectExpr(
        "id % 2", "CAST(id DIV 2 AS STRING)", "1"
    )
    lines = make_df(
        spark,
        "sale_id long, product_id string, quantity int",
        [(2, "7", 1), (2, "8", 1)],
    ).union(oversized_baskets)
    assert collect_rows(baskets.basket_pairs(lines)) == [("7", "8", 3, 1.0, 1.0)]


@pytest.mark.parametrize("sales", [500, 2_000])
def test_pair_count_per_task_is_bounded(spark, monkeypatch, settings, sales):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 4_000)
    items = spark.range(sales * 10).selectExpr(
        "id DIV 10 AS sale_id", "id % 10 AS product_id", "BIGINT(NULL) AS size"
    )
    partition_sizes = [
        row["count"]
        for row in baskets._generate_item_pairs(items)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == sales * 45 and max(partition_sizes) <= 2 * 4_000
    pairs = baskets.basket_pairs(
        items.selectExpr("sale_id", "product_id", "1 AS quantity")
    )
    assert collect_rows(pairs) == [
        (a, b, sales, 1.0, 1.0) for a in range(10) for b in range(a + 1, 10)
    ]


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_weekly_estimates_are_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    statement = f"""
        SELECT store, date_trunc('week', sold_at)::DATE, count(*), count(DISTINCT sale_id), count(DISTINCT product_id)
        FROM (SELECT *, unnest(list_distinct([store_name, 'All'])) AS store FROM ({load_statement("sale_lines")}))
        WHERE sold_at IS NOT NULL GROUP BY ALL"""
    exact = {row[:2]: row[2:] for row in run_sql(statement, data_dir).fetchall()}
    estimates = {
        row[:2]: row[2:]
        for row in queries.approx_weekly_orders(spark, data_dir).collect()
    }
    assert estimates.keys() == exact.keys()
    for store_week, (line_count, *distinct_counts) in exact.items():
        assert estimates[store_week][0] == line_count
        assert estimates[store_week][1:] == pytest.approx(
            distinct_counts, rel=0.05, abs=1
        )


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_approx_percentiles_are_observed_prices_within_rank_error(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    statement = """
        SELECT category, list(selling_price_aed::DOUBLE ORDER BY selling_price_aed)
        FROM sales_raw JOIN products_raw USING (product_id) WHERE category IS NOT NULL GROUP BY ALL"""
    prices = dict(run_sql(statement, data_dir).fetchall())
    estimates = queries.approx_price_quantiles(spark, data_dir).collect()
    assert {row.category: row.row_count for row in estimates} == {
        name: len(values) for name, values in prices.items()
    }
    for row in estimates:
        for name, fraction in sketches.PRICE_PERCENTILES.items():
            sorted_prices = prices[row.category]
            min_rank = bisect_left(sorted_prices, row[name]) + 1
            max_rank = bisect_right(sorted_prices, row[name])
            tolerance = 0.001 * row.row_count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= fraction * row.row_count
                <= max_rank + tolerance
            )


def test_best_sellers_are_found_when_cardinality_far_exceeds_sketch_size(spark):
    n = 300_000
    bucket = col("id") % 10_000
    product = (
        when(bucket < 3300, "third")
        .when(bucket < 3351, "just in")
        .when(bucket < 3375, "just out")
    )
    sales = spark.range(n).select(
        lit("S1").alias("store_id"), product.otherwise(F.hex("id")).alias("product_id")
    )
    estimates = {
        row.product_id: row.row_estimate
        for row in sketches.best_sellers(sales).collect()
    }
    assert estimates == pytest.approx(
        {"third": 0.33 * n, "just in": 0.0051 * n}, abs=0.0025 * n
    )
