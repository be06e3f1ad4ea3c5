"""Tests for the end-to-end pipelines and the CLI."""

import csv
from itertools import chain

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr

from tests.support import SCHEMAS, assert_matches_sql, collect_rows
from tillworks import cli
from tillworks.plans import executive
from tillworks.plans.clean import clean_dataset, read_clean_orders
from tillworks.plans.queries import generate_retail_dataset, raw_to_executive_view
from tillworks.sources.csv_tables import read_csv
from tillworks.sources.raw_feed import read_raw
from tillworks.sources.tables import read_table
from tillworks.sql_statements import load_statement

RAW_TABLES = ("products_raw", "sales_raw", "inventory_snapshot", "city_aliases")


def test_generated_dataset_matches_source_shape_and_has_valid_foreign_keys(
    spark, small_dir, tmp_path
):
    output_dir = str(tmp_path / "data")
    table_stats = {
        row.table_name: row
        for row in generate_retail_dataset(spark, small_dir, output_dir).collect()
    }
    sales = read_table(spark, small_dir, "sales_raw")
    n_products = read_table(spark, small_dir, "products_raw").count()
    n_orders = sales.select("order_id").distinct().count()
    assert {name: row.key_count for name, row in table_stats.items()} == {
        "products": n_products,
        "stores": 18,
        "sales_raw": n_orders,
        "inventory_snapshot": n_products // 2 * 18 * 30,
        "campaign_plan": 10,
    }
    assert (
        int(n_orders * 1.005) <= table_stats["sales_raw"].row_count <= n_orders * 1.01
    )
    assert table_stats["sales_raw"].header == ",".join(
        sales.drop("row_id", "load_date").columns
    )
    for fact_table in ("sales_raw", "inventory_snapshot"):
        for dim_table, join_key in (
            ("products_raw", "product_id"),
            ("stores", "store_id"),
        ):
            assert (
                read_raw(spark, output_dir, fact_table)
                .join(read_raw(spark, output_dir, dim_table), join_key, "left_anti")
                .isEmpty()
            )


def test_clean_dataset_reports_missing_files_and_columns_before_writing(
    spark, tmp_path
):
    with pytest.raises(FileNotFoundError, match="products_raw.csv"):
        clean_dataset(spark, str(tmp_path))
    (tmp_path / "products.csv").write_text(
        "product_id,category,brand,tax_rate,launch_flag\n"
    )
    with pytest.raises(ValueError, match="products_raw: base_price_aed, unit_cost_aed"):
        clean_dataset(spark, str(tmp_path))
    assert not (tmp_path / "clean").exists()


def test_unparseable_value_raises_only_in_non_nullable_columns(spark, tmp_path):
    header = (
        "snapshot_date,product_id,store_id,stock_on_hand,reorder_point,lead_time_days\n"
    )
    (tmp_path / "inventory_snapshot.csv").write_text(
        header + "2025-12-01,P1,S1,many,5,2\n"
    )
    snapshots = read_raw(spark, str(tmp_path), "inventory_snapshot")
    assert collect_rows(snapshots, "stock_on_hand", "lead_time_days") == [(None, 2)]
    (tmp_path / "inventory_snapshot.csv").write_text(
        header + "2025-12-01,P1,S1,many,few,2\n"
    )
    with pytest.raises(SparkRuntimeException, match="inventory_snapshot.reorder_point"):
        read_raw(spark, str(tmp_path), "inventory_snapshot")


def test_clean_dataset_runs_without_row_ids_or_aliases_and_logs_dropped_rows(
    spark, tmp_path
):
    # Test rows: a timestamp tie, an exact duplicate, an invalid timestamp, a missing ID and an unclosed quote.
    sales = [
        f"A,2025-12-01 10:00:00,P1,S1,{qty},10,0,paid,0, ARDEN" for qty in (10, 9, 9)
    ]
    sales += [
        "A,junk,P1,S1,1,10,0,Paid,0,Arden",
        "NA,2025-12-01 10:00:00,P1,S1,1,10,0,Paid,0,Arden",
    ]
    sales += [
        "B,2025-12-02 10:00:00,N/A,S1,30,10,0,Paid,0,Ardenn",
        'C,"2025-12-02 10:00:00,P1,S1,1,10,0,Paid,0,Arden',
    ]
    files = {
        "sales_raw": sales,
        "stores": ["S1,Arden,App,Own"],
        "products_raw": [],
        "inventory_snapshot": [],
    }
    for name, lines in files.items():
        header = ",".join(
            column
            for column in SCHEMAS[name].names
            if column not in ("row_id", "load_date")
        )
        (tmp_path / f"{name}.csv").write_text("\n".join([header, *lines]))
    assert collect_rows(clean_dataset(spark, str(tmp_path)))[-1] == (
        "sales_raw",
        7,
        5,
        2,
        2,
    )
    assert collect_rows(
        read_clean_orders(spark, str(tmp_path)),
        "order_id",
        "product_id",
        "qty",
        "city",
        "dropped_rows",
    ) == [
        ("A", "P1", 9, "Arden", 3),
        ("B", None, 12, None, 0),
    ]
    dropped_issues = read_csv(spark, str(tmp_path / "clean" / "issues.csv")).filter(
        "action = 'dropped'"
    )
    assert [issue for (issue,) in collect_rows(dropped_issues, "issue_type")] == [
        "bad_timestamp",
        "duplicate_order",
        "duplicate_order",
        "missing_order_id",
        "unclosed_quote",
    ]


def test_resumed_run_skips_completed_cleaning_step(spark, awkward_dir, tmp_path):
    def simulate_failure(*_):
        raise RuntimeError("made-up stop")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="made-up stop"
    ):
        patch.setattr(executive, "report_sales", simulate_failure)
        raw_to_executive_view(spark, awkward_dir, str(tmp_path))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(executive, "clean_orders", simulate_failure)
        resumed = raw_to_executive_view(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(resumed, load_statement("raw_to_executive_view"), awkward_dir)


def csv_rows(path) -> list[dict]:
    return list(csv.DictReader(path.read_text().splitlines()))


def test_cli_runs_end_to_end_from_generate_to_dashboard(spark, tmp_path):
    root_dir = str(tmp_path)
    data_dir = str(tmp_path / "data")
    cli.main(
        ["generate", data_dir, "--products", "20", "--orders", "2000", "--days", "3"]
    )
    cli.main(["clean", data_dir])
    cli.main(["publish", data_dir, root_dir])
    cli.main(
        [
            "dashboard",
            root_dir,
            "--channel",
            "All",
            "--end",
            "2025-12-03",
            "--save-to",
            root_dir,
        ]
    )
    cli.main(
        ["query", "kpi_summary", root_dir, "--end", "2025-12-03", "--save-to", root_dir]
    )
    outputs = {
        path.stem: list(chain(*map(csv_rows, path.glob("part-*"))))
        for path in tmp_path.glob("*.csv")
    }
    kpis = {row["label"]: float(row["amount"]) for row in outputs["kpi"]}

    orders, quarantine = (
        read_table(spark, f"{data_dir}/clean", name) for name in ("sales", "quarantine")
    )
    row_ids = sorted(
        collect_rows(orders, "row_id") + collect_rows(quarantine, "row_id")
    )
    assert row_ids == [
        (row_id,)
        for row_id in range(1, read_raw(spark, data_dir, "sales_raw").count() + 1)
    ]
    net_sales = orders.filter("payment_status = 'Paid' AND return_flag = 0")
    expected = net_sales.agg(
        count("*"), F.sum(expr("qty * selling_price_aed")), avg("discount_pct")
    ).first()
    assert [
        kpis[name] for name in ("orders", "revenue", "avg_discount")
    ] == pytest.approx(list(map(float, expected)))
    assert float(outputs["result"][0]["revenue_aed"]) == kpis["revenue"]
    expected_counts = {
        "daily": 3,
        "top_product": 10,
        "stock_store": 18,
        "inventory_preview": 30,
        "catalog_preview": 20,
    }
    assert {name: len(outputs[name]) for name in expected_counts} == expected_counts
    assert all(
        outputs[name] for name in ("category", "stock_category", "options", "box_plot")
    )
    assert "price_outliers" in outputs


def test_cli_runs_queries_by_name(spark, small_dir, capsys, tmp_path):
    cli.main(["query", "stock_by_store", small_dir])
    assert "on_hand_units" in capsys.readouterr().out
    cli.main(
        [
            "query",
            "daily_revenue",
            small_dir,
            "--start",
            "2025-12-01",
            "--end",
            "2025-12-02",
        ]
    )
    assert capsys.readouterr().out.count("|2025-") == 2
    cli.main(["query", "clean_inventory", small_dir, "--save-to", str(tmp_path)])
    assert {path.name for path in tmp_path.iterdir()} == {
        "inventory.parquet",
        "result.csv",
    }
    with pytest.raises(SystemExit):
        cli.main(["query", "read_table", small_dir])
