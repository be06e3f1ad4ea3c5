"""Entry points that fit models on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.campaigns.scopes import with_scope
from tillworks.cleaning.orders import dedup_orders, paid_orders
from tillworks.models import segments
from tillworks.models.elasticity import fit_elasticity
from tillworks.models.forecast import backtest_demand
from tillworks.models.returns import score_returns
from tillworks.models.uplift import estimate_uplift
from tillworks.sources.tables import read_table, read_tables


def _load_scoped_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    sales, products, stores = read_tables(
        spark, data_dir, "sales_raw", "products_raw", "stores"
    )
    return with_scope(paid_orders(sales), products, stores)


def fit_discount_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how paid order quantity responds to discount in each category, to support campaign projections."""
    sales, products = read_tables(spark, data_dir, "sales_raw", "products_raw")
    return fit_elasticity(paid_orders(sales), products)


def forecast_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual units per store, category and day for the last week, training on earlier weeks."""
    return backtest_demand(
        _load_scoped_sales(spark, data_dir),
        read_table(spark, data_dir, "campaign_plan"),
    )


def estimate_campaign_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the incremental units of each past campaign, with a 95% confidence interval."""
    return estimate_uplift(
        read_table(spark, data_dir, "campaign_plan"),
        _load_scoped_sales(spark, data_dir),
    )


def predict_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the return probability of the last week's orders, training on earlier weeks."""
    sales, products, stores = read_tables(
        spark, data_dir, "sales_raw", "products_raw", "stores"
    )
    return score_returns(dedup_orders(sales), products, stores)


def segment_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products into four segments with similar sales patterns, for promotion targeting."""
    return segments.segment_products(
        dedup_orders(read_table(spark, data_dir, "sales_raw"))
    )
