"""Market basket analysis with exact co-occurrence counts for baskets of any size.

Pair generation is quadratic in basket size, and one sale id can account for much of a table. Two techniques
handle this skew without dropping any pairs:

* Prefix filtering (Bayardo, Ma and Srikant, WWW 2007). Two products that share ``k`` baskets still share one
  after each product's ``k - 1`` largest baskets are pruned. The largest baskets therefore generate no candidate
  pairs; they are only probed for candidates generated by other baskets.
* A large basket that still requires pair generation is split into blocks, which are joined in separate tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillworks.functions.amounts import total
from tillworks.operators import partitions
from tillworks.operators.frames import union_by_name
from tillworks.operators.groups import (
    materialize_lookup,
    top_per_key,
    with_group_totals,
)
from tillworks.sources.scratch import checkpoint

MIN_BASKETS = 3

# Baskets with more products than this are treated as large.
BLOCK_SIZE = 256

_ITEM_KEY = ["sale_id", "product_id"]
_PAIR_KEY = ["product_a", "product_b"]
_BLOCK_JOIN_KEY = ["sale_id", "block_a", "block_b"]


def _generate_item_pairs(items: DataFrame) -> DataFrame:
    """Generate one row per basket and item pair. Each join key covers about one block from each side.

    A task sorts its items and then counts the far more numerous pairs, so the partition count depends on both.
    """
    num_blocks = coalesce(ceil(col("size") / BLOCK_SIZE), lit(1))
    replicated = items.select(
        *_ITEM_KEY,
        pmod(xxhash64("product_id"), num_blocks),
        explode(sequence(lit(0), num_blocks - 1)),
    )
    left = replicated.toDF("sale_id", "product_a", "block_a", "block_b")
    right = replicated.toDF("sale_id", "product_b", "block_b", "block_a")
    size = col("count").cast("double")
    estimated_rows = (
        items.groupBy("sale_id")
        .count()
        .agg(total(2 * size + size * (size - 1) / 2))
        .first()[0]
    )
    if estimated_rows > partitions.ROWS_PER_TASK:
        num_tasks = partitions.choose_partition_count(
            items.sparkSession, estimated_rows
        )
        left = left.repartition(num_tasks, *_BLOCK_JOIN_KEY)
        right = right.repartition(num_tasks, *_BLOCK_JOIN_KEY)
    pairs = left.join(right, _BLOCK_JOIN_KEY)
    return pairs.filter(col("product_a") < col("product_b")).select(*_PAIR_KEY)


def _count_cooccurrences(items: DataFrame, min_baskets: int) -> DataFrame:
    """Return the exact basket ``count`` for a superset of the pairs that occur in at least ``min_baskets``."""
    large = items.filter(col("size").isNotNull())
    if large.isEmpty():
        return _generate_item_pairs(items).groupBy(*_PAIR_KEY).count()

    pruned = top_per_key(
        large, ["product_id"], [desc("size"), "sale_id"], min_baskets - 1
    )
    pruned = checkpoint(pruned.select(*_ITEM_KEY))
    prefix_items = union_by_name(
        items.filter(col("size").isNull()), large.join(pruned, _ITEM_KEY, "left_anti")
    )
    candidates = checkpoint(
        _generate_item_pairs(prefix_items).groupBy(*_PAIR_KEY).count()
    )
    pruned_matches = [
        candidates.join(pruned.toDF("sale_id", pruned_col), pruned_col)
        .join(
            large.withColumnRenamed("product_id", other_col),
            ["sale_id", other_col],
            "left_semi",
        )
        .select(*_PAIR_KEY, "sale_id")
        for pruned_col, other_col in (_PAIR_KEY, _PAIR_KEY[::-1])
    ]
    pruned_counts = (
        union_by_name(*pruned_matches)
        .distinct()
        .select(*_PAIR_KEY, lit(1).alias("count"))
    )
    return (
        union_by_name(candidates, pruned_counts)
        .groupBy(*_PAIR_KEY)
        .agg(F.sum("count").alias("count"))
    )


def basket_pairs(sales: DataFrame, min_baskets: int = MIN_BASKETS) -> DataFrame:
    """Compute basket count, confidence and lift for product pairs that share at least ``min_baskets`` baskets."""
    purchases = sales.filter(
        isnotnull("sale_id") & isnotnull("product_id") & (col("quantity") > 0)
    )
    items = checkpoint(
        with_group_totals(
            purchases.select(*_ITEM_KEY).distinct(),
            ["sale_id"],
            {"size": count("*")},
            having=col("size") > BLOCK_SIZE,
            spread_by=["product_id"],
        )
    )
    total_baskets = items.agg(count_distinct("sale_id")).scalar()
    product_counts = materialize_lookup(
        items.groupBy("product_id").count().filter(col("count") >= min_baskets)
    )
    pair_count = col("count").cast("double")
    count_a = col("baskets_a").cast("double")
    return (
        _count_cooccurrences(items, min_baskets)
        .filter(col("count") >= min_baskets)
        .join(product_counts.toDF("product_a", "baskets_a"), "product_a")
        .join(product_counts.toDF("product_b", "baskets_b"), "product_b")
        .select(
            *_PAIR_KEY,
            col("count").alias("baskets"),
            (pair_count / count_a).alias("confidence"),
            (pair_count * total_baskets / (count_a * col("baskets_b"))).alias("lift"),
        )
    )
