"""Streaming low-stock alerts from inventory snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lag, lit, max_by, when

from tillworks.cleaning.stock import dedup_snapshots
from tillworks.inventory.history import snapshot_window
from tillworks.schemas import (
    DATE,
    INT,
    INVENTORY_SNAPSHOT,
    PRODUCT_STORE_KEY,
    TEXT,
    schema_of,
)
from tillworks.sources.batch_tables import BatchTable, KeyedTable
from tillworks.streaming.inbox import FileStreamJob

ALERTS_SCHEMA = schema_of(
    product_id=TEXT,
    store_id=TEXT,
    snapshot_date=DATE,
    alert=TEXT,
    stock_on_hand=INT,
    reorder_point=INT,
)

_ALERT_STATE_SCHEMA = schema_of(
    product_id=TEXT, store_id=TEXT, alerted_on=DATE, last_alert=TEXT
)


class LowStockAlerts(FileStreamJob):
    """Appends ``low`` when non-null stock falls to or below the reorder point, and ``recovered`` when it rises above it.

    Snapshots are expected in date order. The state for each product-store pair is its latest alert; snapshots
    dated on or before that alert are ignored.
    """

    def __init__(self, spark: SparkSession, input_dir: str, folder: str):
        super().__init__(spark, input_dir, folder, INVENTORY_SNAPSHOT)
        self.alerts = BatchTable(spark, f"{folder}/alerts", ALERTS_SCHEMA)
        self.states = KeyedTable(
            spark, f"{folder}/states", _ALERT_STATE_SCHEMA, PRODUCT_STORE_KEY
        )

    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        snapshot_date = col("snapshot_date")
        transitions = (
            dedup_snapshots(batch_df)
            .filter(col("stock_on_hand").isNotNull())
            .join(self.states.read(), PRODUCT_STORE_KEY, "left")
            .filter(isnull("alerted_on") | (snapshot_date > col("alerted_on")))
            .withColumn(
                "alert",
                when(col("stock_on_hand") <= col("reorder_point"), "low").otherwise(
                    "recovered"
                ),
            )
            .withColumn(
                "before",
                coalesce(
                    lag("alert").over(snapshot_window()), "last_alert", lit("recovered")
                ),
            )
            .filter(col("alert") != col("before"))
        )
        self.alerts.write(batch_id, transitions)
        grouped_alerts = self.alerts.read_batch(batch_id).groupBy(*PRODUCT_STORE_KEY)
        self.states.write(
            batch_id,
            grouped_alerts.agg(
                F.max(snapshot_date).alias("alerted_on"),
                max_by("alert", snapshot_date).alias("last_alert"),
            ),
        )

    def result(self) -> DataFrame:
        return self.alerts.read()
