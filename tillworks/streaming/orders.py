"""Streaming jobs for raw order rows.

Output is append-only, so deduplication keeps the first valid row to arrive per order, not the earliest by event time.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, greatest, isnull, lit

from tillworks.campaigns.actuals import daily_spend
from tillworks.campaigns.scopes import with_scope
from tillworks.cleaning.orders import (
    capped_qty,
    is_price_outlier,
    is_qty_outlier,
    is_sale,
    quarantine_bad_timestamps,
    with_product,
)
from tillworks.functions.amounts import exact
from tillworks.functions.labels import payment_status
from tillworks.functions.times import parse_time, to_day
from tillworks.loads.upserts import QUARANTINED_ORDERS_SCHEMA
from tillworks.operators.groups import first_per_key
from tillworks.schemas import (
    DATE,
    INT,
    LONG,
    MONEY,
    MONEY_TOTAL,
    SALES_RAW,
    TEXT,
    TIME,
    schema_of,
)
from tillworks.sources.batch_tables import BatchTable, KeyedTable
from tillworks.sources.concurrency import run_concurrently
from tillworks.streaming.inbox import FileStreamJob

# A store's feed triggers an alert when its daily fraction of faulty rows exceeds this threshold.
FAULT_RATE_THRESHOLD = 0.1

_ORDER_FIELDS = dict(
    order_id=TEXT,
    row_id=LONG,
    order_time=TIME,
    product_id=TEXT,
    store_id=TEXT,
    qty=INT,
    selling_price_aed=MONEY,
    payment_status=TEXT,
)


def _deduplicate_orders(valid_df: DataFrame) -> DataFrame:
    return first_per_key(valid_df, ["order_id"], ["row_id"])


class CleanOrders(FileStreamJob):
    """Appends deduplicated, normalized and enriched orders, and quarantines rows with invalid timestamps."""

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        folder: str,
        products: DataFrame,
        stores: DataFrame,
    ):
        super().__init__(spark, input_dir, folder, SALES_RAW)
        self.products = products
        self.stores = stores
        enriched_schema = schema_of(
            **_ORDER_FIELDS, city=TEXT, channel=TEXT, category=TEXT
        )
        self.orders = BatchTable(
            spark, f"{folder}/orders", enriched_schema, ["order_id"]
        )
        self.quarantine = BatchTable(
            spark, f"{folder}/quarantine", QUARANTINED_ORDERS_SCHEMA
        )

    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        valid_df, invalid_df = quarantine_bad_timestamps(batch_df)
        orders = (
            with_product(_deduplicate_orders(valid_df), self.products, "category")
            .join(self.stores, "store_id", "left")
            .withColumns(
                {
                    "qty": capped_qty(),
                    "payment_status": payment_status("payment_status"),
                }
            )
        )
        run_concurrently(
            self.spark,
            lambda: self.orders.write_unseen(batch_id, orders, source=batch_df),
            lambda: self.quarantine.write(batch_id, invalid_df),
        )

    def result(self) -> DataFrame:
        return self.orders.read()


class CampaignSpend(FileStreamJob):
    """Maintains paid order counts and discount spend per campaign, deduplicating orders across micro-batches."""

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        folder: str,
        campaigns: DataFrame,
        products: DataFrame,
        stores: DataFrame,
    ):
        super().__init__(spark, input_dir, folder, SALES_RAW)
        self.campaigns = campaigns
        self.products = products
        self.stores = stores
        self.seen = BatchTable(
            spark,
            f"{folder}/seen_orders",
            schema_of(**_ORDER_FIELDS, return_flag=INT),
            ["order_id"],
        )
        totals_schema = schema_of(campaign_id=TEXT, orders=LONG, spend_aed=MONEY_TOTAL)
        self.totals = KeyedTable(
            spark, f"{folder}/spend", totals_schema, ["campaign_id"]
        )

    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        valid_df, _ = quarantine_bad_timestamps(batch_df)
        new_orders = self.seen.write_unseen(
            batch_id, _deduplicate_orders(valid_df), source=batch_df
        )
        sales = new_orders.filter(is_sale()).withColumn(
            "order_day", to_day("order_time")
        )
        self.totals.add(
            batch_id,
            daily_spend(self.campaigns, with_scope(sales, self.products, self.stores)),
        )

    def result(self) -> DataFrame:
        over_budget = (col("spend_aed") > col("promo_budget_aed")).alias("over_budget")
        return (
            self.totals.read()
            .join(self.campaigns, "campaign_id")
            .select(*self.totals.schema.names, over_budget)
        )


class IssueRates(FileStreamJob):
    """Counts faulty and late-arriving rows per load date and store to flag feeds with data quality issues."""

    def __init__(
        self, spark: SparkSession, input_dir: str, folder: str, products: DataFrame
    ):
        super().__init__(spark, input_dir, folder, SALES_RAW)
        self.products = products
        fault_conditions = {
            "bad_timestamps": isnull("placed_at"),
            "missing_discounts": isnull("discount_pct"),
            "qty_outliers": is_qty_outlier(),
            "price_outliers": is_price_outlier(),
        }
        self.counted = {
            "row_count": lit(True),
            **fault_conditions,
            "faulty_rows": greatest(*fault_conditions.values()),
            "late_rows": col("load_date") > to_day("placed_at"),
        }
        counts_schema = schema_of(
            load_date=DATE, store_id=TEXT, **dict.fromkeys(self.counted, LONG)
        )
        self.counts = KeyedTable(
            spark, f"{folder}/issue_counts", counts_schema, ["load_date", "store_id"]
        )

    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        enriched_df = with_product(
            batch_df, self.products, "base_price_aed"
        ).withColumn("placed_at", parse_time("order_time"))
        count_exprs = [
            count_if(condition).alias(name) for name, condition in self.counted.items()
        ]
        self.counts.add(
            batch_id, enriched_df.groupBy(*self.counts.key).agg(*count_exprs)
        )

    def result(self) -> DataFrame:
        return self.counts.read().withColumn(
            "alert", col("faulty_rows") > col("row_count") * exact(FAULT_RATE_THRESHOLD)
        )
