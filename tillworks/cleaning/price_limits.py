"""Each product's normal selling price range, estimated by iterative sigma clipping without a list price."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, try_multiply

from tillworks.functions.amounts import exact, ratio
from tillworks.operators.frames import union_by_name
from tillworks.operators.groups import first_per_key
from tillworks.sources.scratch import checkpoint, checkpoint_iteration


def _aggregate_price_stats(price_counts: DataFrame) -> DataFrame:
    """Compute the count, sum, sum of squares and range of prices per product."""
    weighted_price = col("price") * col("count")
    return price_counts.groupBy("product_id").agg(
        F.sum("count").alias("n"),
        F.sum(weighted_price).alias("sum"),
        F.sum(weighted_price * col("price")).alias("squares"),
        F.min("price").alias("low_price"),
        F.max("price").alias("high_price"),
    )


def _is_outlier(price_column: str, z_threshold: float) -> Column:
    """Return whether a price is strictly more than ``z_threshold`` sample standard deviations from its product's mean.

    Both sides are squared and cross-multiplied, so a price on the threshold is compared in exact decimal
    arithmetic. Falls back to floating point only on decimal overflow.
    """

    def exceeds_threshold(
        n: Column, price: Column, total: Column, sum_squares: Column
    ) -> Column:
        mul = try_multiply
        scaled_deviation = mul(n, price) - total
        scaled_variance = mul(n, sum_squares) - mul(total, total)
        return mul(mul(scaled_deviation, scaled_deviation), n - 1) > mul(
            mul(scaled_variance, n), exact(z_threshold**2)
        )

    operands = [col(name) for name in ("n", price_column, "sum", "squares")]
    has_variance = col("low_price") < col("high_price")
    return has_variance & coalesce(
        exceeds_threshold(*operands),
        exceeds_threshold(*[value.cast("double") for value in operands]),
    )


def price_limits(sales: DataFrame, z_threshold: float = 3) -> DataFrame:
    """Return each product's price range and mean after trimming outliers until convergence.

    Rows are pre-aggregated to counts per distinct price. Each iteration then aggregates and filters only the
    products that still have outliers, so the workload shrinks quickly and no product has to fit in a single task.
    """
    price_counts = checkpoint(
        sales.groupBy("product_id", col("selling_price_aed").alias("price")).count()
    )
    history = []
    for iteration in count():
        stats = checkpoint(_aggregate_price_stats(price_counts))
        history.append(stats.withColumn("rounds", lit(iteration)))
        unconverged = stats.filter(
            _is_outlier("low_price", z_threshold)
            | _is_outlier("high_price", z_threshold)
        )
        if unconverged.isEmpty():
            break
        trimmed = price_counts.join(unconverged, "product_id").filter(
            ~_is_outlier("price", z_threshold)
        )
        price_counts = checkpoint_iteration(
            trimmed.select(*price_counts.columns), iteration + 1
        )

    final_stats = first_per_key(
        union_by_name(*history), ["product_id"], [desc("rounds")]
    )
    return final_stats.join(
        history[0].select("product_id", col("n").alias("all_rows")), "product_id"
    ).select(
        "product_id",
        col("n").alias("kept_rows"),
        (col("all_rows") - col("n")).alias("removed_rows"),
        "rounds",
        "low_price",
        "high_price",
        ratio("sum", "n").alias("mean_price"),
    )
