"""End-to-end jobs that read their input tables from a directory.

Output goes to the given directory, or by default to a new one in the shared scratch space.
"""

from pyspark.sql import DataFrame, SparkSession

from tillworks.cleaning.orders import count_orders
from tillworks.functions.draws import DEFAULT_SEED
from tillworks.operators.frames import cast_decimals_to_double
from tillworks.plans.executive import run_to_executive_view
from tillworks.plans.generate import DatasetSize, generate_dataset
from tillworks.sources.scratch import scratch_folder
from tillworks.sources.tables import read_tables
from tillworks.synthetic.tables import build_store_grid_from_stores


def generate_retail_dataset(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write a dirty synthetic dataset with the same product count, order count and store labels as the real data."""
    products, sales, stores = read_tables(
        spark, data_dir, "products_raw", "sales_raw", "stores"
    )
    size = DatasetSize(products=products.count(), orders=count_orders(sales))
    return generate_dataset(
        spark,
        out_dir or scratch_folder(spark, "dataset"),
        seed,
        size,
        build_store_grid_from_stores(stores),
    )


def raw_to_executive_view(
    spark: SparkSession, data_dir: str, run_dir: str | None = None
) -> DataFrame:
    """Compute daily and overall executive KPIs from raw orders. Reuse ``run_dir`` to resume an interrupted run."""
    sales, products = read_tables(spark, data_dir, "sales_raw", "products_raw")
    return cast_decimals_to_double(
        run_to_executive_view(
            sales, products, run_dir or scratch_folder(spark, "executive")
        )
    )
