"""Tests for streaming jobs across micro-batches, with a crash between the table writes and the checkpoint commit."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import make_df, make_order_row, collect_rows
from tillworks.schemas import CAMPAIGN_PLAN, PRODUCTS_RAW, STORES
from tillworks.streaming.inbox import FileStreamJob
from tillworks.streaming.orders import CampaignSpend, CleanOrders, IssueRates
from tillworks.streaming.sales import HourlyRevenue
from tillworks.streaming.stock import LowStockAlerts


@pytest.fixture
def places(spark, tmp_path):
    return spark, str(tmp_path / "inbox"), str(tmp_path / "job")


@pytest.fixture
def products(spark):
    return make_df(
        spark,
        PRODUCTS_RAW,
        [{"product_id": "P1", "category": "Toys", "base_price_aed": 10}],
    )


@pytest.fixture
def stores(spark):
    return make_df(spark, STORES, [("S1", "Arden", "App", "Own")])


def write_input_batch(job: FileStreamJob, rows: list) -> None:
    make_df(job.spark, job.schema, rows).write.mode("append").parquet(job.inbox)


def run_with_crash(job: FileStreamJob, first_batch: list, second_batch: list) -> None:
    """Process two batches, crashing after the second is applied so that it is replayed on restart."""
    write_input_batch(job, first_batch)
    job.catch_up()
    write_input_batch(job, second_batch)
    original_apply = job.apply

    def apply_and_crash(batch_id, batch_df):
        original_apply(batch_id, batch_df)
        raise RuntimeError("made-up crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(job, "apply", apply_and_crash)
        job.catch_up()
    job.catch_up()


def test_clean_orders_appends_first_valid_record_per_order_exactly_once(
    places, products, stores
):
    job = CleanOrders(*places, products, stores)
    run_with_crash(
        job,
        [
            make_order_row(2, order_id="A"),
            make_order_row(1, order_id="A", qty=30),
            make_order_row(3, order_id="B", order_time=""),
        ],
        [
            make_order_row(4, order_id="A", order_time="2020-01-01 00:00:00"),
            make_order_row(5, order_id="B", store_id="nowhere", payment_status=" paid"),
            make_order_row(6, order_time="junk"),
        ],
    )
    assert collect_rows(
        job.result(), "order_id", "row_id", "qty", "payment_status", "city", "category"
    ) == [
        ("A", 1, 12, "Paid", "Arden", "Toys"),
        ("B", 5, 1, "Paid", None, "Toys"),
    ]
    assert collect_rows(job.quarantine.read(), "row_id", "reason") == [
        (3, "missing_timestamp"),
        (6, "bad_timestamp"),
    ]


def test_campaign_spend_counts_every_order_once(spark, places, products, stores):
    campaign_terms = ("2025-12-01", "2025-12-01", "All", "App", "All", 10)
    campaigns = [("A", *campaign_terms, 5), ("B", *campaign_terms, 4)]
    job = CampaignSpend(
        *places, make_df(spark, CAMPAIGN_PLAN, campaigns), products, stores
    )
    run_with_crash(
        job,
        [
            make_order_row(1, selling_price_aed=8),
            make_order_row(2, payment_status="Failed"),
        ],
        [
            make_order_row(3, order_id="O2", selling_price_aed=1),
            make_order_row(4, selling_price_aed=7),
            make_order_row(5, order_id="O1"),
        ],
    )
    assert collect_rows(job.result()) == [("A", 2, 5, False), ("B", 2, 5, True)]


def test_issue_rate_above_ten_percent_triggers_alert(places, products):
    job = IssueRates(*places, products)
    run_with_crash(
        job,
        [make_order_row(row_id) for row_id in range(9)],
        [
            make_order_row(9, qty=13, discount_pct=None),
            make_order_row(10, selling_price_aed=21, load_date="2025-12-02"),
        ],
    )
    assert collect_rows(job.result()) == [
        ("2025-12-01", "S1", 10, 0, 1, 1, 0, 1, 0, False),
        ("2025-12-02", "S1", 1, 0, 0, 0, 1, 1, 1, True),
    ]


def test_sale_spanning_micro_batches_counts_as_one_order(places):
    job = HourlyRevenue(*places)
    run_with_crash(
        job,
        [
            (1, "2025-03-09 02:10:00", "App", 2, 5, 1),
            (2, "2025-12-01 09:00:00", "App", None, 5, None),
        ],
        [
            (1, "2025-03-09 02:59:59", "App", 1, 5, 1),
            (3, "2025-03-09 02:00:00", "App", 1, 5, 1),
            (None, "2025-03-09 02:00:00", "App", 1, 5, 1),
            (4, "2025-03-09 02:00:00", None, 1, 5, 1),
        ],
    )
    assert collect_rows(job.result()) == [
        ("2025-03-09 02:00:00", "App", 4, 2, 25, 4),
        ("2025-12-01 09:00:00", "App", 1, 1, 0, 0),
    ]


def snapshots(stock_by_day: dict) -> list[tuple]:
    return [
        (f"2025-12-{day:02d}", "P1", "S1", stock, 5, 2)
        for day, stock in stock_by_day.items()
    ]


def test_alerts_fire_only_on_state_change_despite_gaps_duplicates_and_unknown_stock(
    places,
):
    job = LowStockAlerts(*places)
    run_with_crash(
        job,
        snapshots({1: 9, 2: 5, 3: 1}),
        snapshots({1: 9, 3: 1, 4: 9999, 7: 2, 8: 6, 9: None, 10: -3}),
    )
    assert collect_rows(job.result(), "snapshot_date", "alert", "stock_on_hand") == [
        ("2025-12-02", "low", 5),
        ("2025-12-08", "recovered", 6),
        ("2025-12-10", "low", 0),
    ]


def test_running_stream_picks_up_new_files(places):
    job = LowStockAlerts(*places)
    write_input_batch(job, snapshots({1: 0}))
    query = job.start(interval="100 milliseconds")
    try:
        query.processAllAvailable()
        write_input_batch(job, snapshots({2: 50}))
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_rows(job.result(), "alert") == [("low",), ("recovered",)]


def test_backlog_is_processed_in_bounded_micro_batches(places):
    job = LowStockAlerts(*places)
    write_input_batch(job, snapshots({1: 0}))
    write_input_batch(job, snapshots({2: 50}))
    job.catch_up(batch_bytes=1)
    assert job.alerts.version_of("1") is not None and collect_rows(
        job.result(), "alert"
    ) == [("low",), ("recovered",)]
