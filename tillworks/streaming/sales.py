"""Streaming aggregation of dashboard KPIs from sale lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tillworks.dashboard.kpis import total_gross_profit, total_revenue
from tillworks.dashboard.prepare import drop_undated, prepare_sales
from tillworks.functions.times import to_hour
from tillworks.schemas import INT, LONG, MONEY, MONEY_TOTAL, TEXT, TIME, schema_of
from tillworks.sources.batch_tables import BatchTable, KeyedTable
from tillworks.streaming.inbox import FileStreamJob

SALE_LINES_SCHEMA = schema_of(
    sale_id=LONG,
    sale_date=TEXT,
    channel=TEXT,
    quantity=INT,
    unit_price=MONEY,
    gross_profit_aed=MONEY,
)

_HOURLY_KEY_FIELDS = dict(hour_start=TIME, channel=TEXT)


class HourlyRevenue(FileStreamJob):
    """Maintains line counts, order counts, revenue and gross profit per clock hour and channel.

    A sale's lines can span micro-batches, so the order count increases only the first time a ``sale_id``
    appears for a given hour and channel.
    """

    def __init__(self, spark: SparkSession, input_dir: str, folder: str):
        super().__init__(spark, input_dir, folder, SALE_LINES_SCHEMA)
        self.seen = BatchTable(
            spark,
            f"{folder}/seen_sales",
            schema_of(**_HOURLY_KEY_FIELDS, sale_id=LONG),
            ["sale_id", *_HOURLY_KEY_FIELDS],
        )
        totals_schema = schema_of(
            **_HOURLY_KEY_FIELDS,
            line_count=LONG,
            orders=LONG,
            revenue_aed=MONEY_TOTAL,
            gross_profit_aed=MONEY_TOTAL,
        )
        self.totals = KeyedTable(
            spark, f"{folder}/hourly", totals_schema, list(_HOURLY_KEY_FIELDS)
        )

    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        sale_lines = drop_undated(prepare_sales(batch_df)).filter(
            col("channel").isNotNull()
        )
        sale_lines = sale_lines.withColumn("hour_start", to_hour("sale_date"))
        sale_keys = (
            sale_lines.filter(col("sale_id").isNotNull())
            .select(*_HOURLY_KEY_FIELDS, "sale_id")
            .distinct()
        )
        new_sale_keys = self.seen.write_unseen(batch_id, sale_keys, source=batch_df)
        order_counts = new_sale_keys.groupBy(*_HOURLY_KEY_FIELDS).agg(
            count("*").alias("orders")
        )
        line_totals = sale_lines.groupBy(*_HOURLY_KEY_FIELDS).agg(
            count("*").alias("line_count"),
            total_revenue(sale_lines),
            total_gross_profit(sale_lines),
        )
        self.totals.add(
            batch_id, line_totals.unionByName(order_counts, allowMissingColumns=True)
        )

    def result(self) -> DataFrame:
        return self.totals.read()
