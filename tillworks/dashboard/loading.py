"""Load the dashboard's three CSV inputs."""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillworks.dashboard.prepare import enrich_sales, prepare_sales
from tillworks.functions.times import ISO_DATE, ISO_TIME
from tillworks.sources.published import MULTILINE_INPUTS, read_input

DATE_FORMATS = (ISO_TIME, ISO_DATE)


class DashboardInputs(NamedTuple):
    """The product catalog, current inventory, and sales with parsed dates and a revenue column."""

    products: DataFrame
    inventory: DataFrame
    sales: DataFrame

    def enriched_sales(self) -> DataFrame:
        """Return all sales with their catalog attributes, including rows without a valid date."""
        return enrich_sales(self.sales, self.products)


def load_retail(
    spark: SparkSession,
    root: str,
    date_formats: Sequence[str] = DATE_FORMATS,
    sales_schema: StructType | None = None,
    multiline: Collection[str] = MULTILINE_INPUTS,
) -> DashboardInputs:
    """Read each input from its first existing path under ``root``. If none exists, the error lists all candidates.

    Numeric columns use six decimal places unless overridden by ``sales_schema``. ``multiline`` lists the inputs whose
    values may contain line breaks.
    """
    return DashboardInputs(
        products=read_input(spark, root, "products", multiline),
        inventory=read_input(spark, root, "inventory", multiline),
        sales=prepare_sales(
            read_input(spark, root, "sales", multiline, sales_schema), date_formats
        ),
    )
