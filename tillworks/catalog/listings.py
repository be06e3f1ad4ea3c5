"""Barcode validation and duplicate detection for product listings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    isnull,
    lit,
    nullif,
    when,
)

from tillworks.functions.labels import normalize_label, full_barcode, passes_check_digit
from tillworks.operators.components import connected_components
from tillworks.operators.groups import with_group_totals
from tillworks.sources.scratch import checkpoint


def check_barcodes(products: DataFrame) -> DataFrame:
    """Add ``barcode13``, the barcode with leading zeros restored, and a validation ``status``."""
    status = (
        when(isnull("barcode") | (col("barcode") == ""), "missing")
        .when(isnull("barcode13"), "malformed")
        .when(~passes_check_digit("barcode13"), "bad_check_digit")
        .when(col("barcode13") != col("barcode"), "padded")
        .otherwise("valid")
    )
    return products.withColumn("barcode13", full_barcode("barcode")).withColumn(
        "status", status
    )


def _build_duplicate_edges(products: DataFrame) -> DataFrame:
    """Link ids that share a name or barcode to the lowest such id, producing n - 1 edges for n ids."""
    name_key = concat(lit("name:"), nullif(normalize_label("product"), lit("")))
    barcode_key = concat(lit("barcode:"), full_barcode("barcode"))
    match_keys = products.select(
        "product_id", explode(array(name_key, barcode_key)).alias("mark")
    )
    matches = with_group_totals(
        match_keys.filter(col("mark").isNotNull()).distinct(),
        ["mark"],
        {"first_id": F.min("product_id"), "ids": count("*")},
        having=col("ids") > 1,
        spread_by=["product_id"],
    )
    return matches.filter(col("product_id") != col("first_id")).select(
        "first_id", "product_id"
    )


def find_duplicate_groups(products: DataFrame) -> DataFrame:
    """Return the lowest id and size of each product's duplicate group. Groups are connected components of ids
    that share a name (ignoring case and surrounding spaces) or barcode (ignoring missing leading zeros).
    """
    products_with_id = products.filter(col("product_id").isNotNull())
    duplicate_groups = with_group_totals(
        checkpoint(
            connected_components(_build_duplicate_edges(products_with_id)).toDF(
                "product_id", "component"
            )
        ),
        ["component"],
        {"group_id": F.min("product_id"), "group_size": count("*")},
        having=col("group_size") > 1,
        spread_by=["product_id"],
    )
    return (
        products_with_id.select("product_id")
        .distinct()
        .join(duplicate_groups, "product_id", "left")
        .select(
            "product_id",
            coalesce("group_id", "product_id").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )
