"""Jobs over ``sales_csv_lines``, the table of archived branch exports in a data directory.

Exports are restored to files in the shared scratch space. Reports are also written there unless ``out_dir`` is given.
"""

from pyspark.sql import DataFrame, SparkSession

from tillworks.exports import sales
from tillworks.exports.files import Exports, read_archive, read_files, unpack_archive
from tillworks.operators.frames import cast_decimals_to_double
from tillworks.sources.csv_tables import write_csv
from tillworks.sources.scratch import scratch_folder
from tillworks.sources.tables import read_table


def _unpack_and_read_exports(spark: SparkSession, data_dir: str) -> Exports:
    root = scratch_folder(spark, "exports")
    unpack_archive(read_table(spark, data_dir, "sales_csv_lines"), root)
    return read_files(spark, root)


def read_sales_exports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Restore the exports and read them into one typed table. Malformed lines go to ``malformed_lines.csv``."""
    exports = _unpack_and_read_exports(spark, data_dir)
    write_csv(
        exports.malformed(),
        out_dir or scratch_folder(spark, "reports"),
        "malformed_lines",
    )
    return sales.parse_sales(exports)


def revenue_from_first_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """The KPIs that each branch's dashboard shows. Branches without a sales file go to ``missing_exports.csv``."""
    exports = _unpack_and_read_exports(spark, data_dir)
    write_csv(
        sales.folders_without_sales(exports),
        out_dir or scratch_folder(spark, "reports"),
        "missing_exports",
    )
    return cast_decimals_to_double(sales.branch_kpis(exports))


def infer_export_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each export's columns and types to detect schema drift before loading."""
    return sales.infer_schemas(
        read_archive(read_table(spark, data_dir, "sales_csv_lines"))
    )
