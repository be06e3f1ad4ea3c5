"""Tables maintained by batch upserts. The result is independent of batch order and batch boundaries, and
reapplying a batch under the same id is idempotent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when
from pyspark.sql.types import StructField, StructType

from tillworks.cleaning.issues import DROP_REASON
from tillworks.cleaning.orders import quarantine_bad_timestamps
from tillworks.cleaning.stock import valid_stock
from tillworks.schemas import (
    DATE,
    INT,
    LONG,
    MONEY,
    PRODUCT_STORE_KEY,
    SALES_RAW,
    TEXT,
    TIME,
    schema_of,
)
from tillworks.sources.batch_tables import BatchTable, KeyedTable
from tillworks.sources.concurrency import run_concurrently

QUARANTINED_ORDERS_SCHEMA = StructType([*SALES_RAW, StructField(DROP_REASON, TEXT)])

STORED_ORDERS_SCHEMA = schema_of(
    order_id=TEXT,
    row_id=LONG,
    order_time=TIME,
    product_id=TEXT,
    store_id=TEXT,
    qty=INT,
    selling_price_aed=MONEY,
    copies=LONG,
    first_load_date=DATE,
    last_load_date=DATE,
)

STOCK_POSITION_SCHEMA = schema_of(
    product_id=TEXT,
    store_id=TEXT,
    last_seen=DATE,
    reorder_point=INT,
    lead_time_days=INT,
    counted_on=DATE,
    stock_on_hand=INT,
)


class OrdersTable:
    """One row per order, with its earliest valid record, the number of copies, and the first and last load dates."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(
            spark, f"{folder}/orders", STORED_ORDERS_SCHEMA, ["order_id"]
        )
        self.quarantine = BatchTable(
            spark, f"{folder}/quarantine", QUARANTINED_ORDERS_SCHEMA
        )

    def apply(self, batch_id: str, sales: DataFrame) -> None:
        """Upsert a batch of raw order rows, quarantining those without a valid timestamp."""
        valid_sales, invalid_sales = quarantine_bad_timestamps(sales)
        load_date = col("load_date")
        updates = valid_sales.withColumns(
            {
                "copies": lit(1),
                "first_load_date": load_date,
                "last_load_date": load_date,
            }
        )
        row_columns = [
            "order_time",
            "row_id",
            *PRODUCT_STORE_KEY,
            "qty",
            "selling_price_aed",
        ]
        earliest = F.min(struct(*row_columns))
        aggregations = {
            **{name: earliest[name] for name in row_columns},
            "copies": F.sum("copies"),
            "first_load_date": F.min("first_load_date"),
            "last_load_date": F.max("last_load_date"),
        }
        run_concurrently(
            sales.sparkSession,
            lambda: self.table.merge(batch_id, updates, aggregations),
            lambda: self.quarantine.write(batch_id, invalid_sales),
        )


class StockPositionTable:
    """One row per product and store, with its latest reorder policy and latest known stock count."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(
            spark, f"{folder}/stock_position", STOCK_POSITION_SCHEMA, PRODUCT_STORE_KEY
        )

    def apply(self, batch_id: str, snapshots: DataFrame) -> None:
        """Upsert raw snapshots. Older data never overwrites newer data, and unknown counts never replace known ones."""
        snapshot_date = col("snapshot_date")
        updates = snapshots.withColumns(
            {
                "last_seen": snapshot_date,
                "counted_on": when(valid_stock().isNotNull(), snapshot_date),
                "stock_on_hand": valid_stock(),
            }
        )
        aggregations = {
            "last_seen": F.max("last_seen"),
            "reorder_point": max_by("reorder_point", "last_seen"),
            "lead_time_days": max_by("lead_time_days", "last_seen"),
            "counted_on": F.max("counted_on"),
            "stock_on_hand": max_by("stock_on_hand", "counted_on"),
        }
        self.table.merge(batch_id, updates, aggregations)
