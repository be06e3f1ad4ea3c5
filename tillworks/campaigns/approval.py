"""Sequential approval of campaigns that share stock.

Each decision depends on all earlier ones, but evaluating campaigns one at a time would take one Spark job per
campaign. Instead, a fixed-point iteration evaluates all campaigns at once using the previous iteration's decisions.
Each iteration corrects the earliest wrong assumption, so the decisions converge to the sequential result, usually
within a few iterations and at worst after one per campaign.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from tillworks.campaigns.projection import Scenario, campaign_days
from tillworks.campaigns.scopes import match_campaigns
from tillworks.functions.amounts import clamp, is_ratio_at_least
from tillworks.operators.groups import materialize_lookup
from tillworks.schemas import PRODUCT_STORE_KEY
from tillworks.sources.scratch import checkpoint

MIN_FILL_RATE = 0.8


def _build_stock_requests(scenario: Scenario, stock: DataFrame) -> DataFrame:
    """Return requested units and stock, both scaled, per campaign and product-store pair with known stock."""
    requested_units = (
        clamp("sold_units", low=0)
        * campaign_days()
        * clamp(scenario.response(col("points")), low=0)
    )
    known_stock_pairs = scenario.pairs(stock).filter(col("stock_on_hand").isNotNull())
    return match_campaigns(scenario.campaigns, known_stock_pairs).select(
        "campaign_id",
        "start_date",
        *PRODUCT_STORE_KEY,
        requested_units.alias("want"),
        scenario.scaled_stock().alias("stock"),
    )


def _evaluate_approvals(stock_requests: DataFrame, min_fill_rate: float) -> DataFrame:
    """Evaluate each campaign's approval after allocating stock to earlier campaigns flagged as ``assumed``."""
    preceding_window = (
        Window.partitionBy(*PRODUCT_STORE_KEY)
        .orderBy("start_date", "campaign_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    allocated_units = coalesce(
        F.sum(when(col("assumed"), col("want"))).over(preceding_window), lit(0)
    )
    return (
        stock_requests.withColumn(
            "servable", least("want", greatest(col("stock") - allocated_units, lit(0)))
        )
        .groupBy("campaign_id", "assumed")
        .agg(
            F.sum("want").alias("wanted_units"),
            F.sum("servable").alias("servable_units"),
        )
        .withColumn(
            "approved",
            is_ratio_at_least("servable_units", "wanted_units", min_fill_rate),
        )
    )


def approve_sequentially(
    scenario: Scenario, stock: DataFrame, min_fill_rate: float = MIN_FILL_RATE
) -> DataFrame:
    """Approve campaigns in order of start date and ID if the remaining stock covers at least ``min_fill_rate``
    of their demand. Units allocated to an approved campaign are unavailable to later ones.
    """
    stock_requests = checkpoint(_build_stock_requests(scenario, stock))
    decisions = materialize_lookup(
        _evaluate_approvals(
            stock_requests.withColumn("assumed", lit(True)), min_fill_rate
        )
    )
    while not decisions.filter(col("approved") != col("assumed")).isEmpty():
        assumptions = decisions.select("campaign_id", col("approved").alias("assumed"))
        decisions = materialize_lookup(
            _evaluate_approvals(
                stock_requests.join(assumptions, "campaign_id"), min_fill_rate
            )
        )
    return scenario.campaigns.join(decisions, "campaign_id", "left").select(
        "campaign_id",
        *map(scenario.unscaled, ["wanted_units", "servable_units"]),
        coalesce("approved", lit(False)).alias("approved"),
    )
