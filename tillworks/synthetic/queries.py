"""Test data derived from a directory of source tables: same-size synthetic tables, corrupted copies and samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from tillworks.cleaning.orders import count_orders
from tillworks.functions.draws import DEFAULT_SEED
from tillworks.operators.frames import cast_decimals_to_double
from tillworks.operators.sampling import sample_fraction
from tillworks.schemas import INVENTORY_SNAPSHOT, SNAPSHOT_KEY
from tillworks.sources.tables import read_table, read_tables
from tillworks.synthetic import tables
from tillworks.synthetic.faults import FAULTS_COLUMN, FaultInjector, last_fault
from tillworks.synthetic.scoring import score_cleaner


def generate_products(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate a fault-free product catalog with the same row count as the source catalog."""
    return cast_decimals_to_double(
        tables.generate_products(
            spark, read_table(spark, data_dir, "products_raw").count(), seed
        )
    )


def generate_orders(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate fault-free orders for the source products and stores, matching the source order count."""
    sales, products, stores = read_tables(
        spark, data_dir, "sales_raw", "products_raw", "stores"
    )
    return cast_decimals_to_double(
        tables.generate_orders(products, stores, count_orders(sales), seed).drop(
            "row_id"
        )
    )


def generate_stock_snapshots(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate 30 days of fault-free stock snapshots for half of the source products in every store."""
    return tables.generate_stock_snapshots(
        *read_tables(spark, data_dir, "products_raw", "stores"), seed
    )


def generate_campaigns(
    spark: SparkSession, data_dir: str, n: int = 10, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate campaign scenarios for the source cities, channels and categories."""
    return cast_decimals_to_double(
        tables.generate_campaigns(
            *read_tables(spark, data_dir, "stores", "products_raw"), n, seed
        )
    )


def inject_cost_faults(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Inject null costs and costs above the base price into products, labeling affected rows in ``fault``."""
    corrupted_products = FaultInjector(["product_id"], seed).corrupt_costs(
        read_table(spark, data_dir, "products_raw")
    )
    return cast_decimals_to_double(
        corrupted_products.select(
            "product_id", "base_price_aed", "unit_cost_aed", last_fault().alias("fault")
        )
    )


def inject_order_faults(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomize city spellings in orders and inject five types of invalid value, listed per row in ``faults``."""
    sales, aliases = read_tables(spark, data_dir, "sales_raw", "city_aliases")
    injector = FaultInjector(["row_id"], seed)
    orders_with_entry_faults = injector.corrupt_entry(
        sales, aliases.select(col("spelling").alias("city_raw"))
    )
    return cast_decimals_to_double(
        injector.corrupt_delivery(orders_with_entry_faults).select(
            "row_id",
            "order_id",
            "order_time",
            "qty",
            "selling_price_aed",
            "discount_pct",
            "payment_status",
            "city_raw",
            array_join(FAULTS_COLUMN, ",").alias(FAULTS_COLUMN),
        )
    )


def inject_duplicate_orders(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the order rows with delayed duplicates of an exact-size sample appended."""
    orders = FaultInjector(["row_id"], seed).inject_duplicate_orders(
        read_table(spark, data_dir, "sales_raw")
    )
    order_columns = [
        "order_id",
        "order_time",
        "product_id",
        "store_id",
        "qty",
        "selling_price_aed",
    ]
    return cast_decimals_to_double(
        orders.select(col("row_id").alias("source_row_id"), "is_copy", *order_columns)
    )


def inject_stock_faults(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Inject negative and sentinel stock counts into distinct snapshots, labeling affected rows in ``fault``."""
    snapshots = read_table(spark, data_dir, "inventory_snapshot").distinct()
    corrupted_snapshots = FaultInjector(SNAPSHOT_KEY, seed).corrupt_stock(snapshots)
    return corrupted_snapshots.select(
        *INVENTORY_SNAPSHOT.names, last_fault().alias("fault")
    )


def sample_orders_exact(
    spark: SparkSession, data_dir: str, share: float = 0.5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample an exact fraction (``share``) of the raw order rows without replacement."""
    orders = read_table(spark, data_dir, "sales_raw").select(
        "row_id", "order_id", "product_id", "store_id", "load_date"
    )
    return sample_fraction(orders, share, ["row_id"], seed)


def score_cleaner_on_injected_faults(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute detection and restoration metrics per fault type on synthetic data sized to the source tables."""
    source_products, sales, stores, aliases = read_tables(
        spark, data_dir, "products_raw", "sales_raw", "stores", "city_aliases"
    )
    products = tables.generate_products(spark, source_products.count(), seed)
    orders = tables.generate_orders(products, stores, count_orders(sales), seed)
    snapshots = tables.generate_stock_snapshots(products, stores, seed)
    return score_cleaner(products, orders, snapshots, aliases, seed=seed)
