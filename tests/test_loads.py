"""Tests for incremental loads with late-arriving, replayed and out-of-order batches."""

import pytest
from pyspark.sql import functions as F

from tests.support import SCHEMAS, make_df, make_order_row, collect_rows
from tillworks.cleaning.orders import dedup_orders
from tillworks.loads import queries
from tillworks.loads.batches import split_into_date_batches
from tillworks.loads.sales_by_day import (
    aggregate_daily_totals,
    overwrite_day_partitions,
    split_by_date_validity,
)
from tillworks.loads.upserts import OrdersTable, StockPositionTable
from tillworks.schemas import INVENTORY_SNAPSHOT, SALES_RAW
from tillworks.sources.tables import read_table, read_tables


@pytest.mark.parametrize(
    ("days", "sizes"), [([], []), ([1, 1, 9], [2, 1]), ([1, 2, 3, 3, 28], [1, 1, 3])]
)
def test_batches_are_split_by_distinct_dates(spark, days, sizes):
    df = make_df(spark, "day date", [(f"2025-12-{day:02d}",) for day in days])
    assert [
        batch.count() for batch in split_into_date_batches(df, "day", 3).values()
    ] == sizes


def test_upsert_keeps_late_arriving_earlier_record_and_replay_is_idempotent(
    spark, tmp_path
):
    batches = {
        "monday": [
            make_order_row(1, order_id="A"),
            make_order_row(2, order_id="B"),
            make_order_row(3, order_time="junk"),
        ],
        "tuesday": [
            make_order_row(
                4,
                order_id="A",
                order_time="2025-12-01 09:00:00",
                load_date="2025-12-02",
            ),
            make_order_row(5, order_id="B", load_date="2025-12-02"),
        ],
    }
    for batch_id in ("monday", "tuesday", "monday"):
        orders = OrdersTable(spark, str(tmp_path))
        orders.apply(batch_id, make_df(spark, SALES_RAW, batches[batch_id]))
    assert collect_rows(
        orders.table.read(),
        "order_id",
        "row_id",
        "copies",
        "first_load_date",
        "last_load_date",
    ) == [
        ("A", 4, 2, "2025-12-01", "2025-12-02"),
        ("B", 2, 2, "2025-12-01", "2025-12-02"),
    ]
    assert collect_rows(orders.quarantine.read(), "row_id", "reason") == [
        (3, "bad_timestamp")
    ]
    assert [orders.table.version_of(batch_id) for batch_id in batches] == [0, 1]


def test_batches_applied_in_reverse_match_full_deduplication(
    spark, awkward_dir, tmp_path
):
    sales = read_table(spark, awkward_dir, "sales_raw")
    orders = OrdersTable(spark, str(tmp_path))
    for batch_id, batch in reversed(
        split_into_date_batches(sales, "load_date", 4).items()
    ):
        orders.apply(batch_id, batch)
    assert collect_rows(orders.table.read(), "order_id", "row_id") == collect_rows(
        dedup_orders(sales), "order_id", "row_id"
    )
    assert (
        orders.table.read().agg(F.sum("copies")).first()[0]
        + orders.quarantine.read().count()
        == sales.count()
    )


def test_stale_snapshots_and_unknown_counts_do_not_overwrite_stock_position(
    spark, tmp_path
):
    position = StockPositionTable(spark, str(tmp_path))
    for day, stock in ((2, -5), (3, 9999), (1, 40)):
        position.apply(
            str(day),
            make_df(
                spark,
                INVENTORY_SNAPSHOT,
                [(f"2025-12-0{day}", "P1", "S1", stock, day, 7)],
            ),
        )
    assert collect_rows(position.table.read()) == [
        ("P1", "S1", "2025-12-03", 3, 7, "2025-12-02", 0)
    ]


def test_reloading_a_day_does_not_rewrite_other_partitions(spark, tmp_path):
    def load_sales(*dates: str):
        lines = [
            {"sale_date": sale_date, "quantity": 1, "unit_price": 2}
            for sale_date in dates
        ]
        return overwrite_day_partitions(
            split_by_date_validity(make_df(spark, SCHEMAS["report_sales"], lines))[0],
            str(tmp_path),
        )

    load_sales("2025-12-01", "02/12/2025 09:30", "2025-12-02 10:00:00")
    first_day_files = set(tmp_path.glob("*/sale_day=2025-12-01/*"))
    stored = load_sales("2025-12-02 11:00:00")
    assert collect_rows(aggregate_daily_totals(stored), "first_sale", "line_count") == [
        ("2025-12-01 00:00:00", 1),
        ("2025-12-02 11:00:00", 1),
    ]
    assert first_day_files and first_day_files == set(
        tmp_path.glob("*/sale_day=2025-12-01/*")
    )


def test_stored_and_undated_row_counts_reconcile_with_input(
    spark, awkward_dir, tmp_path
):
    queries.store_sales_by_day(spark, awkward_dir, str(tmp_path))
    stored, undated = read_tables(spark, str(tmp_path), "sales_by_day", "undated_sales")
    assert (
        stored.count() + undated.count()
        == read_table(spark, awkward_dir, "report_sales").count()
    )
