"""Estimate the discount elasticity of order quantity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillworks.functions.amounts import ratio
from tillworks.insights.order_mix import with_stated_discount


def fit_elasticity(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Fit ``qty = intercept + slope * discount`` per category by least squares; elasticity is ``slope / intercept``.

    The fit uses five exact decimal sums, which avoids floating-point cancellation. The coefficients are null
    when all orders in a category have the same discount.
    """
    discount_pct = col("discount_pct")
    qty = col("qty")
    n = count("*")
    sum_x = F.sum(discount_pct)
    sum_y = F.sum(qty)
    sum_xx = F.sum(discount_pct * discount_pct)
    sum_xy = F.sum(discount_pct * qty)
    denominator = n * sum_xx - sum_x * sum_x
    intercept_numerator = sum_y * sum_xx - sum_x * sum_xy
    slope_numerator = (n * sum_xy - sum_x * sum_y) * 100
    return (
        with_stated_discount(orders, products)
        .groupBy("category")
        .agg(
            n.alias("orders"),
            ratio(intercept_numerator, denominator).alias("intercept"),
            ratio(slope_numerator, denominator).alias("slope"),
            ratio(slope_numerator, intercept_numerator).alias("elasticity"),
        )
    )
