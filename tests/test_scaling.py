"""Tests for the physical plan properties that let jobs scale to large and skewed tables."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, md5, nullif, spark_partition_id, when

from tillworks.cleaning import queries as cleaning
from tillworks.cleaning.orders import mark_dropped, with_product
from tillworks.cli import all_queries
from tillworks.dashboard import kpis, saved_views
from tillworks.operators import groups, partitions
from tillworks.operators.groups import with_group_totals
from tillworks.schemas import LOADER_COLUMNS, LONG, SALES_RAW, TEXT, schema_of
from tillworks.sources.batch_tables import ROWS_PER_PAGE, BatchTable
from tillworks.sources.raw_feed import read_raw
from tillworks.sources.tables import read_table

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

QUERIES = all_queries()


@pytest.fixture
def plan_of(capsys, settings):
    """Provide a function that returns a DataFrame's physical plan as a string."""
    settings({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def largest_task_share(df) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows share one product_id."""
    product_id = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5000)
    return spark.range(120_000, numPartitions=12).withColumn("product_id", product_id)


def test_orders_are_column_pruned_and_deduplicated_before_and_after_single_shuffle(
    spark, small_dir, plan_of
):
    plan = plan_of(QUERIES["payment_and_return_rates"](spark, small_dir))
    assert plan.count("hashpartitioning(order_id") == 1
    assert re.search(r"hashpartitioning\(order_id.*\n.*WindowGroupLimit.*Partial", plan)
    assert "city_raw" not in plan and "selling_price_aed" not in plan


def test_dashboard_filters_are_pushed_down_to_scans(spark, small_dir, plan_of):
    plan = plan_of(saved_views.flagship_larder_lines(spark, small_dir))
    for pushed_filter in (
        "EqualTo(store_name,Lantern Quay)",
        "EqualTo(channel,App)",
        "EqualTo(category,Larder)",
    ):
        assert pushed_filter in plan
    assert plan.count("RLIKE") == 1


def test_dashboard_scans_sales_twice_with_date_filter_pushdown(
    spark, small_dir, plan_of
):
    scans = re.findall(
        r"FileScan.*report_sales.*",
        plan_of(saved_views.peak_season_panels(spark, small_dir)),
    )
    assert len(scans) == 2 and sum("unit_price" in scan for scan in scans) == 1
    assert all(
        "GreaterThanOrEqual(sale_date,2025-11-15), LessThan(sale_date,2025-12-16)"
        in scan
        for scan in scans
    )


def test_campaign_attribution_shuffles_by_order_id_once(
    spark, small_dir, settings, plan_of
):
    settings(NO_BROADCAST_CONF)
    plan = plan_of(QUERIES["match_campaign_orders"](spark, small_dir))
    assert (
        plan.count("hashpartitioning(order_id") == 1
        and plan.count("sales_raw.parquet") == 1
    )


@pytest.mark.parametrize("broadcast_rows", [0, groups.BROADCAST_ROWS])
def test_clean_orders_and_quarantine_share_one_dedup_pass(
    spark, small_dir, monkeypatch, plan_of, broadcast_rows
):
    monkeypatch.setattr(groups, "BROADCAST_ROWS", broadcast_rows)
    written_dfs = []
    monkeypatch.setattr(
        cleaning, "write_table", lambda df, *_: written_dfs.append(df) or df
    )
    cleaning.clean_sales(spark, small_dir)
    assert (
        sum(df.count() for df in written_dfs)
        == read_table(spark, small_dir, "sales_raw").count()
    )
    for plan in map(plan_of, written_dfs):
        assert "hashpartitioning(order_id" not in plan and plan.count(
            "sales_raw.parquet"
        ) == (broadcast_rows > 0)


@pytest.mark.parametrize(
    "name",
    [
        "match_campaign_orders",
        "campaign_overlaps",
        "campaign_discount_sweep",
        "generate_stock_snapshots",
        "orders_with_stock",
        "stock_transfers",
        "fill_stock_days",
        "kpi_cube",
    ],
)
def test_wildcard_grid_and_range_queries_avoid_nested_loops_and_python_udfs(
    spark, small_dir, settings, plan_of, name
):
    settings(NO_BROADCAST_CONF)
    assert not re.search(
        "Cartesian|NestedLoop|Python", plan_of(QUERIES[name](spark, small_dir))
    )


def test_generate_orders_prunes_unused_dimension_joins(spark, small_dir, plan_of):
    orders = QUERIES["generate_orders"](spark, small_dir)
    assert "Join" not in plan_of(orders.select("order_id", "order_time"))
    assert plan_of(orders).count("BroadcastHashJoin") == 2


def test_product_shuffle_join_splits_skewed_partition(spark, skewed, settings):
    settings(
        {
            **NO_BROADCAST_CONF,
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "30k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "30k",
        }
    )
    products = spark.range(5000).select(
        col("id").alias("product_id"), F.hex("id").alias("category")
    )
    assert (
        largest_task_share(with_product(skewed, products, "category").checkpoint())
        < 0.1
    )


def test_group_totals_distribute_hot_key_without_aqe(skewed, settings):
    settings(
        {
            **NO_BROADCAST_CONF,
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    result = with_group_totals(
        skewed, ["product_id"], {"n": count("*")}, col("n") > 1, spread_by=["id"]
    )
    assert largest_task_share(result) < 0.1


@pytest.mark.parametrize("lines", [2_000, 8_000])
def test_kpi_cube_bounds_expanded_rows_per_task(spark, monkeypatch, plan_of, lines):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 1_000)
    dimensions = [
        f"CAST(id % {n_values} AS STRING) AS {name}"
        for name, n_values in (("store_name", 2), ("category", 5))
    ]
    cube = kpis.kpi_cube(
        spark.range(lines).selectExpr(
            "id DIV 2 AS sale_id", *dimensions, "'App' AS channel"
        )
    )
    n_partitions = int(
        re.search(r"hashpartitioning\(sale_id#\w+, (\d+)\)", plan_of(cube))[1]
    )
    assert 8 * lines / n_partitions <= 1_000
    order_counts = {tuple(row[:3]): row.orders for row in cube.collect()}
    assert (
        order_counts["All", "All", "All"]
        == order_counts["1", "All", "App"]
        == lines // 2
    )
    assert (order_counts["All", "3", "All"], order_counts["1", "3", "App"]) == (
        lines // 5,
        lines // 10,
    )


def test_row_ids_are_assigned_in_bounded_range_partitions_without_reshuffle(
    spark, tmp_path, monkeypatch, plan_of
):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 100)
    header = ",".join(name for name in SALES_RAW.names if name not in LOADER_COLUMNS)
    # Unsorted test orders, each appearing twice.
    lines = [
        f"O{i * 7 % 1500:04},2025-12-01 10:00:00,P1,S1,1,10,0,Paid,0,Arden"
        for i in range(3000)
    ]
    (tmp_path / "sales_raw.csv").write_text("\n".join([header, *lines]))
    sales = read_raw(spark, str(tmp_path), "sales_raw")
    assert largest_task_share(sales) < 0.07
    assert not re.search("Sort .*order_id", plan_of(sales))
    assert sorted(sales.select("row_id", "order_id").collect()) == [
        (i + 1, f"O{i // 2:04}") for i in range(3000)
    ]


def count_scanned_rows(df) -> int:
    """Execute a DataFrame and return the number of rows its Parquet scans decode."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )


def test_lookup_read_amplification_is_bounded_after_many_unsorted_batches(
    spark, tmp_path
):
    def make_hashed_keys(ids):
        return ids.select(
            md5(col("id").cast("string")).alias("key"), col("id").alias("n")
        )

    table = BatchTable(
        spark, str(tmp_path), schema_of(key=TEXT, n=LONG), ["key"], fan_in=3
    )
    batch_size = 10_000
    for batch_id in range(21):
        table.write(
            str(batch_id),
            make_hashed_keys(
                spark.range(
                    batch_id * batch_size, (batch_id + 1) * batch_size, numPartitions=1
                )
            ),
        )
        assert len({path.rsplit("/", 1)[0] for path in table.read().inputFiles()}) <= 5
    incoming = make_hashed_keys(spark.range(-3, 1))
    assert count_scanned_rows(table.read_near(incoming)) <= 4 * 3 * ROWS_PER_PAGE
    assert sorted(
        row.n for row in table.write_unseen("late", incoming, incoming).collect()
    ) == [-3, -2, -1]


def count_shuffled_rows(plan) -> int:
    """Return the total shuffle records written by a plan, which must already have run with AQE disabled."""
    node_rows = (
        plan.metrics().apply("shuffleRecordsWritten").value()
        if plan.nodeName() == "Exchange"
        else 0
    )
    return node_rows + sum(
        count_shuffled_rows(plan.children().apply(i))
        for i in range(plan.children().size())
    )


def test_mark_dropped_shuffles_only_duplicate_orders(spark, settings):
    settings({**NO_BROADCAST_CONF, "spark.sql.adaptive.enabled": "false"})
    columns = [
        "id AS row_id",
        "concat('O', id % 9900) AS order_id",
        "'2025-12-01 10:00:00' AS order_time",
    ]
    marked = mark_dropped(spark.range(10_000).selectExpr(*columns)).select(
        "row_id", "kept_row_id", "reason"
    )
    expected = [
        (i, i % 9900, "duplicate_order" if i >= 9900 else None) for i in range(10_000)
    ]
    assert sorted(marked.collect()) == expected
    # The 200 rows with duplicate order IDs are shuffled once for the aggregation and once per side of the join.
    assert (
        0 < count_shuffled_rows(marked._jdf.queryExecution().executedPlan()) <= 3 * 200
    )


@pytest.mark.parametrize("words", [1, 16, groups.FILTER_WORDS])
def test_group_totals_for_candidate_keys_are_exact_despite_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(groups, "FILTER_WORDS", words)
    df = spark.range(1_000).withColumn("key", nullif(col("id") % 800, lit(0)))
    candidate_keys = spark.range(200).toDF("key")
    result = with_group_totals(
        df,
        ["key"],
        {"n": count("*")},
        col("n") > 1,
        spread_by=["id"],
        among=candidate_keys,
    )
    expected = [
        (i, i % 800 or None, 2 if 0 < i % 800 < 200 else None) for i in range(1_000)
    ]
    assert sorted(result.collect()) == expected
