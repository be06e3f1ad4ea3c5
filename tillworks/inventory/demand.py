"""Demand per product and store, derived from sales history."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.cleaning.orders import capped_qty
from tillworks.functions.times import days_spanned
from tillworks.schemas import PRODUCT_STORE_KEY
from tillworks.sources.scratch import checkpoint


class Demand(NamedTuple):
    """Total ``sold_units`` per product-store pair, and the number of ``days`` of sales history.

    Daily demand is ``sold_units / days``. The two are stored separately so that comparisons can be exact.
    """

    pairs: DataFrame
    days: int


def measure_demand(orders: DataFrame) -> Demand:
    """Sum capped order quantities per product-store pair. The history spans the first to the last order date."""
    pair_totals = checkpoint(
        orders.groupBy(*PRODUCT_STORE_KEY).agg(
            F.sum(capped_qty()).alias("sold_units"),
            F.min("order_day").alias("first_day"),
            F.max("order_day").alias("last_day"),
        )
    )
    num_days = pair_totals.agg(
        days_spanned(F.min("first_day"), F.max("last_day"))
    ).first()[0]
    return Demand(
        pair_totals.select(*PRODUCT_STORE_KEY, "sold_units"), max(num_days, 1)
    )
