"""Predict an order's return probability from its category, discount and store.

Each factor has an additive effect on the log odds. The effects are fitted sequentially on counts per factor
combination, each to the residual of the previous ones. Fitting is non-iterative and the scores are
deterministic.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_sub, exp, floor, lit, log

from tillworks.cleaning.orders import with_product
from tillworks.functions.amounts import or_zero, total
from tillworks.operators.groups import materialize_lookup
from tillworks.sources.scratch import checkpoint

SCORED_DAYS = 7
DISCOUNT_BAND_POINTS = 5

# Smoothing pseudo-counts per factor: orders added to each level at the expected rate, which shrinks rare levels
# towards that rate. Stores have high cardinality and vary least, so they are fitted last.
PRIOR_ORDERS = {"category": 20, "discount_band": 500, "store": 500}


def _log_odds(rate: Column) -> Column:
    return log(rate / (1 - rate))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _build_examples(
    orders: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Return each order's label and factors. Unknown factor values are null, which is treated as its own level."""
    known_stores = stores.select("store_id", col("store_id").alias("store"))
    return (
        with_product(orders, products, "category")
        .join(known_stores, "store_id", "left")
        .withColumn("discount_band", floor(col("discount_pct") / DISCOUNT_BAND_POINTS))
        .select(
            "order_id",
            "order_day",
            (col("return_flag") != 0).alias("returned"),
            *PRIOR_ORDERS,
        )
    )


def _fit(training: DataFrame) -> tuple[Column, DataFrame]:
    """Return the intercept and a table of level combinations with one ``<factor>_effect`` column per factor."""
    cells = checkpoint(
        training.groupBy(*PRIOR_ORDERS).agg(
            count("*").alias("orders"), count_if("returned").alias("returns")
        )
    )
    intercept = cells.agg(
        _log_odds((total("returns") + 1) / (total("orders") + 2))
    ).scalar()
    cells = cells.withColumn("log_odds", intercept)
    for factor, prior_count in PRIOR_ORDERS.items():
        level_window = Window.partitionBy(factor)
        order_count = F.sum("orders").over(level_window)
        expected = (
            F.sum(col("orders") * _sigmoid(col("log_odds"))).over(level_window)
            / order_count
        )
        observed = (F.sum("returns").over(level_window) + prior_count * expected) / (
            order_count + prior_count
        )
        cells = cells.withColumn(
            f"{factor}_effect", F.round(_log_odds(observed) - _log_odds(expected), 6)
        )
        cells = cells.withColumn("log_odds", col("log_odds") + col(f"{factor}_effect"))
    return intercept, materialize_lookup(cells)


def score_returns(
    orders: DataFrame, products: DataFrame, stores: DataFrame, days: int = SCORED_DAYS
) -> DataFrame:
    """Predict ``return_probability`` for orders in the last ``days`` days, training on all earlier orders.

    Payment status is excluded because refunds would leak the label.
    """
    examples = checkpoint(_build_examples(orders, products, stores))
    is_holdout = col("order_day") > lit(
        examples.agg(date_sub(F.max("order_day"), days)).first()[0]
    )
    log_odds, effects = _fit(examples.filter(~is_holdout))
    scored = examples.filter(is_holdout)
    for factor in PRIOR_ORDERS:
        level_effects = effects.select(
            col(factor).alias("level"), f"{factor}_effect"
        ).distinct()
        scored = scored.join(
            level_effects, col(factor).eqNullSafe(col("level")), "left"
        ).drop("level")
        log_odds += or_zero(f"{factor}_effect")
    return scored.select(
        "order_id", "returned", _sigmoid(log_odds).alias("return_probability")
    )
