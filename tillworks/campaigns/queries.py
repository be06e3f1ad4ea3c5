"""Campaign reporting and planning queries over the tables in a data directory."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit

from tillworks.campaigns import actuals, projection
from tillworks.campaigns.approval import approve_sequentially
from tillworks.campaigns.backtest import backtest_projections
from tillworks.campaigns.optimization import plan_discounts
from tillworks.campaigns.projection import ELASTICITY, MARGIN_FLOOR, Scenario
from tillworks.campaigns.scopes import with_scope
from tillworks.campaigns.supply import plan_replenishment
from tillworks.campaigns.what_if import Promotion, simulate_promotion
from tillworks.cleaning.orders import dedup_orders, is_sale, paid_orders
from tillworks.cleaning.stock import current_stock
from tillworks.inventory.demand import measure_demand
from tillworks.operators.frames import cast_decimals_to_double
from tillworks.sources.tables import read_table, read_tables

# Campaigns that start on or after this date are pending approval.
PLANNING_DAY = date(2026, 1, 1)


def _load_campaigns_and_orders(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the campaigns and the deduplicated orders of any status, enriched with scope columns."""
    campaigns, sales, products, stores = read_tables(
        spark, data_dir, "campaign_plan", "sales_raw", "products_raw", "stores"
    )
    return campaigns, with_scope(dedup_orders(sales), products, stores)


def _load_scenario(spark: SparkSession, data_dir: str, elasticity: float) -> Scenario:
    campaigns, sales, products, stores = read_tables(
        spark, data_dir, "campaign_plan", "sales_raw", "products_raw", "stores"
    )
    return Scenario(
        campaigns, measure_demand(paid_orders(sales)), products, stores, elasticity
    )


def _load_current_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_stock(read_table(spark, data_dir, "inventory_snapshot"))


def match_campaign_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match orders to campaigns by scope and date, flagging the campaign that each order is attributed to."""
    return actuals.attribute_orders(
        *_load_campaigns_and_orders(spark, data_dir),
        read_table(spark, data_dir, "stores")
    )


def campaign_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of campaigns that match the same orders, with their shared revenue."""
    return cast_decimals_to_double(
        actuals.overlaps(*_load_campaigns_and_orders(spark, data_dir))
    )


def campaign_budget_burn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's daily discount spend on paid orders, flagging when the running total exceeds budget."""
    campaigns, orders = _load_campaigns_and_orders(spark, data_dir)
    return cast_decimals_to_double(
        actuals.budget_burn(campaigns, orders.filter(is_sale()))
    )


def campaign_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare in-scope paid sales during each campaign with the preceding period of equal length."""
    campaigns, orders = _load_campaigns_and_orders(spark, data_dir)
    return cast_decimals_to_double(actuals.lift(campaigns, orders.filter(is_sale())))


def project_campaigns(
    spark: SparkSession, data_dir: str, elasticity: float = ELASTICITY
) -> DataFrame:
    """Project units, revenue, discount spend and profit for every campaign, product and store."""
    return cast_decimals_to_double(
        projection.project_campaigns(_load_scenario(spark, data_dir, elasticity))
    )


def evaluate_campaigns(
    spark: SparkSession,
    data_dir: str,
    elasticity: float = ELASTICITY,
    margin_floor: float = MARGIN_FLOOR,
) -> DataFrame:
    """Check each campaign independently against its budget, the margin floor and current stock."""
    scenario = _load_scenario(spark, data_dir, elasticity)
    return projection.check_campaign_constraints(
        scenario, _load_current_stock(spark, data_dir), margin_floor
    )


def promotion_what_if(
    spark: SparkSession,
    data_dir: str,
    promotion: Promotion = Promotion(),
    elasticity: float = ELASTICITY,
    margin_floor: float = MARGIN_FLOOR,
) -> DataFrame:
    """Simulate a promotion in every possible scope, reporting earnings and the size of each constraint violation."""
    return simulate_promotion(
        _load_scenario(spark, data_dir, elasticity),
        _load_current_stock(spark, data_dir),
        promotion,
        margin_floor,
    )


def campaign_discount_sweep(
    spark: SparkSession,
    data_dir: str,
    elasticity: float = ELASTICITY,
    margin_floor: float = MARGIN_FLOOR,
) -> DataFrame:
    """Project every campaign at every discount level, flagging its highest feasible level."""
    return projection.discount_sweep(
        _load_scenario(spark, data_dir, elasticity), margin_floor=margin_floor
    )


def approve_campaigns_on_shared_stock(
    spark: SparkSession,
    data_dir: str,
    planning_day: date = PLANNING_DAY,
    elasticity: float = ELASTICITY,
) -> DataFrame:
    """Evaluate upcoming campaigns sequentially, allocating stock to each approved campaign before the next."""
    scenario = _load_scenario(spark, data_dir, elasticity)
    upcoming_campaigns = scenario.campaigns.filter(col("start_date") >= planning_day)
    return approve_sequentially(
        replace(scenario, campaigns=upcoming_campaigns),
        _load_current_stock(spark, data_dir),
    )


def optimize_discount_plan(
    spark: SparkSession,
    data_dir: str,
    elasticity: float = ELASTICITY,
    margin_floor: float = MARGIN_FLOOR,
    planning_day: date = PLANNING_DAY,
) -> DataFrame:
    """Optimize discounts per campaign, product and store for profit, subject to budget, margin and stock constraints.

    Only days on or after ``planning_day`` are planned, so campaigns that have ended consume no stock.
    """
    scenario = _load_scenario(spark, data_dir, elasticity)
    clipped_campaigns = scenario.campaigns.withColumn(
        "start_date", greatest("start_date", lit(planning_day))
    )
    return plan_discounts(
        replace(scenario, campaigns=clipped_campaigns),
        _load_current_stock(spark, data_dir),
        margin_floor=margin_floor,
    )


def plan_campaign_replenishment(
    spark: SparkSession,
    data_dir: str,
    planning_day: date = PLANNING_DAY,
    elasticity: float = ELASTICITY,
) -> DataFrame:
    """Return the reorder quantities and deadlines each store needs to stay in stock through all planned campaigns."""
    return plan_replenishment(
        _load_scenario(spark, data_dir, elasticity),
        _load_current_stock(spark, data_dir),
        planning_day,
    )


def backtest_campaign_projections(
    spark: SparkSession, data_dir: str, elasticity: float = ELASTICITY
) -> DataFrame:
    """Compare each finished campaign's projection as of its start date with its actual units sold."""
    tables = read_tables(
        spark, data_dir, "campaign_plan", "sales_raw", "products_raw", "stores"
    )
    return backtest_projections(*tables, elasticity)
