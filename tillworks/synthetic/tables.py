"""Generators for fault-free tables of any size. Output is deterministic per seed, regardless of cluster or partitioning."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    date_add,
    explode,
    floor,
    lit,
    lower,
    sort_array,
    upper,
    when,
)

from tillworks.functions import ColumnOrName, as_column, evaluate_once
from tillworks.functions.amounts import clamp, discounted_price, exact, round_money
from tillworks.functions.draws import DEFAULT_SEED, RandomColumns
from tillworks.functions.labels import ALL, normalize_label, format_id
from tillworks.functions.times import date_spine, format_time, shift_time
from tillworks.operators.grids import cross_join_dimension, with_random_member
from tillworks.operators.sampling import sample_fraction
from tillworks.schemas import (
    CAMPAIGN_PLAN,
    MONEY,
    PERCENT_POINTS,
    PRODUCTS_RAW,
    SNAPSHOT_KEY,
    STORES,
    TIME,
)
from tillworks.synthetic import market

ROWS_PER_TASK = 2_000_000

_STORE_DIMENSIONS = ["city", "channel", "fulfillment_type"]


def _generate_id_range(spark: SparkSession, n: int) -> DataFrame:
    """Generate ``id`` values from 1 to ``n``, with enough partitions to keep task retries cheap."""
    return spark.range(
        1,
        n + 1,
        numPartitions=max(spark.sparkContext.defaultParallelism, n // ROWS_PER_TASK),
    )


def build_store_grid(
    spark: SparkSession,
    cities: Sequence[str] = market.CITIES,
    channels: Sequence[str] = market.CHANNELS,
    fulfillment_types: Sequence[str] = market.FULFILLMENT_TYPES,
) -> DataFrame:
    """Build one store per dimension combination, assigning IDs in input order with fulfillment type varying fastest."""
    dimension_exprs, stride = {}, 1
    for column, values in zip(
        reversed(_STORE_DIMENSIONS), (fulfillment_types, channels, cities)
    ):
        dimension_exprs[column] = lit(list(values))[
            floor((col("id") - 1) / stride) % len(values)
        ]
        stride *= len(values)
    ids_df = spark.range(1, stride + 1, numPartitions=1)
    return ids_df.withColumns(
        {"store_id": format_id("S", 3, "id"), **dimension_exprs}
    ).to(STORES)


def build_store_grid_from_stores(stores: DataFrame) -> DataFrame:
    """Call ``build_store_grid`` with the sorted distinct cities, channels and fulfillment types in ``stores``."""
    dimension_values = stores.agg(
        *[sort_array(collect_set(column)) for column in _STORE_DIMENSIONS]
    ).first()
    return build_store_grid(stores.sparkSession, *dimension_values)


def generate_city_spellings(stores: DataFrame) -> DataFrame:
    """Generate ``city_raw`` spelling variants for each store ``city``. Unconfigured cities get only case variants."""
    variants = array("city", upper("city"), lower("city"))
    for city, spellings in market.CITY_SPELLINGS.items():
        variants = when(col("city") == city, lit(list(spellings))).otherwise(variants)
    return stores.select(explode(variants).alias("city_raw"), "city").distinct()


def city_aliases(stores: DataFrame) -> DataFrame:
    """Build the lookup table that cleaning uses to map ``generate_city_spellings`` variants to canonical cities."""
    return (
        generate_city_spellings(stores)
        .groupBy(normalize_label("city_raw").alias("spelling"))
        .agg(F.min("city").alias("city"))
    )


def generate_products(
    spark: SparkSession, n: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate ``n`` products with category-specific price distributions and unit costs derived from price."""
    rng = RandomColumns(["id"], seed)

    def build_price_expr(distribution: market.PriceDistribution) -> Column:
        return clamp(
            col("relative_price") * math.exp(distribution.mu),
            distribution.lowest,
            distribution.highest,
        )

    price = build_price_expr(market.DEFAULT_PRICE_DISTRIBUTION)
    for category, distribution in market.PRICE_DISTRIBUTIONS.items():
        price = when(
            col("category") == category, build_price_expr(distribution)
        ).otherwise(price)
    return (
        _generate_id_range(spark, n)
        .withColumn(
            "category", evaluate_once(rng.weighted("category", market.CATEGORY_SHARES))
        )
        .withColumn(
            "relative_price",
            evaluate_once(rng.log_normal("price", 0, market.PRICE_SIGMA)),
        )
        .withColumn("base_price_aed", price.cast(MONEY))
        .withColumns(
            {
                "product_id": format_id("P", 4, "id"),
                "brand": rng.choice("brand", market.BRANDS),
                "unit_cost_aed": round_money(
                    col("base_price_aed")
                    * rng.uniform("cost", *market.COST_RATIO_RANGE)
                ),
                "tax_rate": exact(market.TAX_RATE),
                "launch_flag": rng.weighted("launch", market.LAUNCH_SHARES),
            }
        )
        .to(PRODUCTS_RAW)
    )


def derive_return_flag(status: ColumnOrName, is_returned: Column) -> Column:
    """Return 1 if the order was refunded or returned, otherwise 0."""
    return ((as_column(status) == "Refunded") | is_returned).cast("int")


def generate_orders(
    products: DataFrame,
    stores: DataFrame,
    n: int,
    seed: int = DEFAULT_SEED,
    days: int = market.HISTORY_DAYS,
) -> DataFrame:
    """Generate ``n`` orders distributed uniformly across products, stores and minutes over ``days`` days."""
    rng = RandomColumns(["id"], seed)
    orders = _generate_id_range(products.sparkSession, n)
    orders = with_random_member(orders, stores.select("store_id"), rng, "store")
    orders = with_random_member(
        orders, products.select("product_id", "base_price_aed"), rng, "product"
    )
    placed_at = shift_time(
        lit(market.HISTORY_START_DATE).cast(TIME),
        rng.integer("minute", 0, days * 24 * 60 - 1),
        "MINUTE",
    )
    payment_columns = {
        "discount_pct": rng.weighted("discount", market.DISCOUNT_SHARES).cast(
            PERCENT_POINTS
        ),
        "payment_status": rng.weighted("payment", market.PAYMENT_SHARES),
    }
    return orders.withColumns(payment_columns).select(
        col("id").alias("row_id"),
        format_id("O", 7, "id").alias("order_id"),
        format_time(placed_at).alias("order_time"),
        "product_id",
        "store_id",
        (1 + rng.poisson("qty", market.MEAN_EXTRA_UNITS, market.MAX_QTY - 1)).alias(
            "qty"
        ),
        discounted_price("base_price_aed", "discount_pct")
        .cast(MONEY)
        .alias("selling_price_aed"),
        *payment_columns,
        derive_return_flag(
            "payment_status", rng.chance("return", market.RETURN_RATE)
        ).alias("return_flag"),
    )


def build_inventory_grid(
    products: DataFrame, stores: DataFrame, days: int = market.HISTORY_DAYS
) -> DataFrame:
    """Build one row per date, product and store. Products are repartitioned first because each one fans out
    to hundreds of rows."""
    spark = products.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    product_store_pairs = cross_join_dimension(
        products.select("product_id").repartition(num_partitions, "product_id"),
        stores.select("store_id"),
    )
    start_date = lit(market.HISTORY_START_DATE)
    return product_store_pairs.withColumn(
        "snapshot_date", date_spine(start_date, date_add(start_date, days - 1))
    ).select(*SNAPSHOT_KEY)


def generate_stock_snapshots(
    products: DataFrame,
    stores: DataFrame,
    seed: int = DEFAULT_SEED,
    days: int = market.HISTORY_DAYS,
) -> DataFrame:
    """Generate daily stock snapshots for half of the products in every store, sampling each day independently."""
    rng = RandomColumns(SNAPSHOT_KEY, seed)

    def sample_level(column: str, mean: float, stddev: float, min_value: int) -> Column:
        return clamp(
            rng.normal(column, mean, stddev), low=min_value, truncate=True
        ).alias(column)

    tracked_products = sample_fraction(
        products.select("product_id"), market.TRACKED_SHARE, ["product_id"], seed
    )
    return build_inventory_grid(tracked_products, stores, days).select(
        *SNAPSHOT_KEY,
        sample_level("stock_on_hand", *market.STOCK_LEVEL_PARAMS),
        sample_level("reorder_point", *market.REORDER_POINT_PARAMS),
        rng.weighted("lead_time", market.LEAD_TIME_SHARES).alias("lead_time_days"),
    )


def generate_campaigns(
    stores: DataFrame, products: DataFrame, n: int = 10, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate ``n`` upcoming campaigns whose city, channel and category are each an input value or the ``ALL`` wildcard."""
    spark = stores.sparkSession
    rng = RandomColumns(["id"], seed)
    campaigns = _generate_id_range(spark, n)
    for column, dimension_df in (
        ("city", stores),
        ("channel", stores),
        ("category", products),
    ):
        wildcard = spark.range(1, numPartitions=1).select(lit(ALL).alias(column))
        scopes = dimension_df.select(column).dropna().union(wildcard).distinct()
        campaigns = with_random_member(campaigns, scopes, rng, f"campaign/{column}")
    start_date = date_add(
        lit(market.PLANNING_DATE), rng.choice("campaign/start", market.DAYS_UNTIL_START)
    )
    return campaigns.withColumns(
        {
            "campaign_id": format_id("C", 2, "id"),
            "start_date": start_date,
            "end_date": date_add(
                start_date, rng.choice("campaign/end", market.DAYS_UNTIL_END)
            ),
            "discount_pct": rng.choice("campaign/discount", market.CAMPAIGN_DISCOUNTS),
            "promo_budget_aed": rng.choice("campaign/budget", market.CAMPAIGN_BUDGETS),
        }
    ).to(CAMPAIGN_PLAN)
