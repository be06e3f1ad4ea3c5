"""Generate a deliberately dirty retail dataset for testing the cleaning jobs and the dashboard at any scale."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit
from pyspark.sql.types import StructType

from tillworks import schemas
from tillworks.functions.draws import DEFAULT_SEED
from tillworks.operators.frames import union_by_name
from tillworks.sources.concurrency import run_concurrently
from tillworks.sources.csv_tables import VERBATIM_FORMAT, read_csv, write_tables
from tillworks.synthetic import market, tables
from tillworks.synthetic.faults import FaultInjector, corrupt_orders


@dataclass(frozen=True)
class DatasetSize:
    """Size of the generated dataset. ``orders`` does not include injected duplicates."""

    products: int = 300
    orders: int = 30_000
    days: int = market.HISTORY_DAYS
    campaigns: int = 10


def _select_source_columns(df: DataFrame, schema: StructType) -> DataFrame:
    return df.select(
        *[name for name in schema.names if name not in schemas.LOADER_COLUMNS]
    )


def generate_dirty_tables(
    stores: DataFrame, size: DatasetSize, seed: int = DEFAULT_SEED
) -> dict[str, DataFrame]:
    """Generate the five tables with all eleven fault types injected, keeping only source-system columns."""
    spark = stores.sparkSession
    products = tables.generate_products(spark, size.products, seed)

    def generate_dirty_orders() -> DataFrame:
        clean_df = tables.generate_orders(
            products, stores, size.orders, seed, size.days
        )
        return corrupt_orders(clean_df, tables.generate_city_spellings(stores), seed)

    def generate_dirty_snapshots() -> DataFrame:
        clean_df = tables.generate_stock_snapshots(products, stores, seed, size.days)
        return FaultInjector(schemas.SNAPSHOT_KEY, seed).corrupt_stock(clean_df)

    sales, stock, campaigns = run_concurrently(
        spark,
        generate_dirty_orders,
        generate_dirty_snapshots,
        lambda: tables.generate_campaigns(stores, products, size.campaigns, seed),
    )
    return {
        "products": _select_source_columns(
            FaultInjector(["product_id"], seed).corrupt_costs(products),
            schemas.PRODUCTS_RAW,
        ),
        "stores": stores,
        "sales_raw": _select_source_columns(sales, schemas.SALES_RAW),
        "inventory_snapshot": _select_source_columns(stock, schemas.INVENTORY_SNAPSHOT),
        "campaign_plan": campaigns,
    }


def _describe(spark: SparkSession, name: str, path: str) -> DataFrame:
    df = read_csv(spark, path, StructType(), VERBATIM_FORMAT)
    key_columns = (
        schemas.SNAPSHOT_KEY if name == "inventory_snapshot" else df.columns[:1]
    )
    return df.agg(
        lit(name).alias("table_name"),
        lit(",".join(df.columns)).alias("header"),
        count("*").alias("row_count"),
        count_distinct(*key_columns).alias("key_count"),
    )


def generate_dataset(
    spark: SparkSession,
    out_dir: str,
    seed: int = DEFAULT_SEED,
    size: DatasetSize = DatasetSize(),
    stores: DataFrame | None = None,
) -> DataFrame:
    """Write the five tables as CSV for the given stores or the default store grid, overwriting existing output.

    Returns each table's header, row count and distinct key count, as read back from the files.
    """
    stores = tables.build_store_grid(spark) if stores is None else stores
    paths = write_tables(spark, generate_dirty_tables(stores, size, seed), out_dir)
    return union_by_name(
        *[_describe(spark, name, path) for name, path in paths.items()]
    )
