"""Evaluation of data cleaning on injected faults, using the pre-injection values as ground truth."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    col,
    count_if,
    explode,
    inline,
    lit,
    struct,
)

from tillworks.cleaning.issues import has_issue, is_kept
from tillworks.cleaning.orders import validate_and_repair_orders
from tillworks.cleaning.products import repair_unit_cost
from tillworks.cleaning.rules import DEFAULT_RULES, CleaningRules
from tillworks.cleaning.stock import repair_counts
from tillworks.functions.amounts import ratio
from tillworks.functions.draws import DEFAULT_SEED
from tillworks.operators.frames import union_by_name, overwrite_where
from tillworks.schemas import SNAPSHOT_KEY
from tillworks.sources.scratch import checkpoint
from tillworks.synthetic.faults import FAULTS_COLUMN, FaultInjector, corrupt_orders

# Map each fault type to the column it corrupts.
_PRODUCT_FAULT_COLUMNS = {
    "missing_cost": "unit_cost_aed",
    "cost_above_price": "unit_cost_aed",
}
_STOCK_FAULT_COLUMNS = {
    "negative_stock": "stock_on_hand",
    "extreme_stock": "stock_on_hand",
}
_ORDER_FAULT_COLUMNS = {
    "missing_discount": "discount_pct",
    "bad_timestamp": "order_time",
    "qty_outlier": "qty",
    "price_outlier": "selling_price_aed",
    "payment_variant": "payment_status",
}


def _add_ground_truth_columns(
    df: DataFrame, fault_columns: Mapping[str, str]
) -> DataFrame:
    """Copy the original values into ``true_*`` columns to avoid a join back to the source table."""
    return df.withColumns(
        {f"true_{column}": col(column) for column in fault_columns.values()}
    )


def _build_restored_conditions(
    validated_df: DataFrame, fault_columns: Mapping[str, str]
) -> dict[str, Column]:
    return {
        fault: is_kept(validated_df) & (col(column) == col(f"true_{column}"))
        for fault, column in fault_columns.items()
    }


def _aggregate_fault_metrics(
    table_name: str, validated_df: DataFrame, restored_conditions: Mapping[str, Column]
) -> DataFrame:
    outcome_structs = [
        struct(
            lit(fault).alias("fault"),
            array_contains(FAULTS_COLUMN, fault).alias("injected"),
            has_issue(fault).alias("logged"),
            is_restored.alias("restored"),
        )
        for fault, is_restored in restored_conditions.items()
    ]
    outcomes = validated_df.select(
        is_kept(validated_df).alias("kept"), inline(array(*outcome_structs))
    )
    fault_types = validated_df.sparkSession.range(1).select(
        explode(lit(list(restored_conditions))).alias("fault")
    )
    is_injected = col("injected")
    is_logged = col("logged")
    return (
        outcomes.filter(is_injected | is_logged)
        .unionByName(fault_types, allowMissingColumns=True)
        .groupBy(lit(table_name).alias("table_name"), "fault")
        .agg(
            count_if(is_injected).alias("injected"),
            count_if(is_injected & is_logged).alias("found"),
            count_if(is_injected & ~is_logged).alias("missed"),
            count_if(is_injected & ~is_logged & ~col("kept")).alias(
                "missed_on_dropped_rows"
            ),
            count_if(is_injected & col("restored")).alias("restored"),
            count_if(is_logged & ~is_injected).alias("false_alarms"),
        )
    )


def score_cleaner(
    products: DataFrame,
    orders: DataFrame,
    snapshots: DataFrame,
    aliases: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Corrupt fault-free tables, clean them, and count detected, missed and exactly restored faults by type.

    A fault is detected if it appears in the issue log. Dropped rows skip further validation, so misses on them
    are harmless and are also reported separately. A duplicate counts as restored if it is dropped.
    """
    spellings = aliases.select(
        col("spelling").alias("city_raw"), col("city").alias("true_city")
    )
    corrupted_products = FaultInjector(["product_id"], seed).corrupt_costs(
        _add_ground_truth_columns(products, _PRODUCT_FAULT_COLUMNS)
    )
    corrupted_snapshots = FaultInjector(SNAPSHOT_KEY, seed).corrupt_stock(
        _add_ground_truth_columns(snapshots, _STOCK_FAULT_COLUMNS)
    )
    corrupted_orders = overwrite_where(
        corrupt_orders(
            _add_ground_truth_columns(orders, _ORDER_FAULT_COLUMNS), spellings, seed
        ),
        FAULTS_COLUMN,
        col("city_raw") != col("true_city"),
        array_append(FAULTS_COLUMN, "city_variant"),
    )

    # Cleaning reads both DataFrames several times, so checkpoint them to avoid recomputation.
    corrupted_products = checkpoint(corrupted_products)
    corrupted_orders = checkpoint(corrupted_orders)
    repaired_products = repair_unit_cost(corrupted_products)
    repaired_snapshots = repair_counts(corrupted_snapshots, rules)
    repaired_orders = validate_and_repair_orders(
        corrupted_orders, corrupted_products, aliases, rules
    )
    order_checks = _build_restored_conditions(
        repaired_orders, {"city_variant": "city", **_ORDER_FAULT_COLUMNS}
    ) | {"duplicate_order": ~is_kept(repaired_orders)}
    return union_by_name(
        _aggregate_fault_metrics(
            "products_raw",
            repaired_products,
            _build_restored_conditions(repaired_products, _PRODUCT_FAULT_COLUMNS),
        ),
        _aggregate_fault_metrics("sales_raw", repaired_orders, order_checks),
        _aggregate_fault_metrics(
            "inventory_snapshot",
            repaired_snapshots,
            _build_restored_conditions(repaired_snapshots, _STOCK_FAULT_COLUMNS),
        ),
    ).withColumns(
        {
            "found_rate": ratio("found", "injected"),
            "restored_rate": ratio("restored", "injected"),
        }
    )
