"""Audit trail for data quality issues.

A *validated* table holds repaired rows plus one column per rule, which describes the violation on rows that fail
the rule and is null elsewhere. The clean table, the issue log and all counts are derived from it, so they stay
consistent, and jobs that do not use the log incur no overhead for it.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

from tillworks.functions.amounts import ratio, total
from tillworks.operators.frames import union_by_name, overwrite_where
from tillworks.schemas import SNAPSHOT_KEY

RECORD_KEYS = {
    "sales_raw": ["order_id"],
    "products_raw": ["product_id"],
    "inventory_snapshot": SNAPSHOT_KEY,
}

# Optional columns of a validated table: why a row is dropped, and how many raw rows it represents.
DROP_REASON = "reason"
RAW_ROWS = "raw_rows"

_ISSUE_PREFIX = "_issue_"


def is_kept(validated: DataFrame) -> Column:
    """Return whether a row is included in the clean table."""
    return col(DROP_REASON).isNull() if DROP_REASON in validated.columns else lit(True)


def issue_types(validated: DataFrame) -> list[str]:
    """Return the rules a table was validated against, in execution order."""
    return [
        name.removeprefix(_ISSUE_PREFIX)
        for name in validated.columns
        if name.startswith(_ISSUE_PREFIX)
    ]


def has_issue(issue_type: str) -> Column:
    """Return whether a row violated the rule."""
    return col(_ISSUE_PREFIX + issue_type).isNotNull()


def first_issue(validated: DataFrame) -> Column:
    """Return the first rule a row violated, or null if there is none."""
    return coalesce(
        *[
            when(has_issue(issue_type), issue_type)
            for issue_type in issue_types(validated)
        ]
    )


def _record_issue(
    df: DataFrame,
    issue_type: str,
    column: str,
    is_invalid: Column,
    value: Column,
    action: str,
) -> DataFrame:
    """Add an issue column holding only the raw and clean values. Per-rule constants are stored as column metadata."""
    values = struct(
        col(column).cast("string").alias("raw_value"),
        value.cast("string").alias("clean_value"),
    )
    metadata = {"column_name": column, "action": action}
    return df.select(
        "*",
        when(is_invalid, values).alias(_ISSUE_PREFIX + issue_type, metadata=metadata),
    )


def record_drop(
    df: DataFrame, issue_type: str, column: str, is_invalid: Column
) -> DataFrame:
    """Record that invalid rows are dropped because of their value in ``column``."""
    return _record_issue(df, issue_type, column, is_invalid, lit(None), "dropped")


def record_fix(
    df: DataFrame, issue_type: str, column: str, is_invalid: Column, value: Column
) -> DataFrame:
    """Record ``value`` as the replacement for ``column`` on invalid rows that are not dropped."""
    return _record_issue(
        df, issue_type, column, is_invalid & is_kept(df), value, "fixed"
    )


def apply_fix(
    df: DataFrame, issue_type: str, column: str, is_invalid: Column, value: Column
) -> DataFrame:
    """Replace ``column`` with ``value`` on invalid rows that are not dropped, and record both values."""
    value = value.try_cast(df.schema[column].dataType)
    annotated = record_fix(df, issue_type, column, is_invalid, value)
    return overwrite_where(annotated, column, is_invalid & is_kept(df), value)


def _build_log_entry(validated: DataFrame, issue_type: str) -> Column:
    metadata = validated.schema[_ISSUE_PREFIX + issue_type].metadata
    values = col(_ISSUE_PREFIX + issue_type)
    entry = struct(
        lit(metadata["column_name"]).alias("column_name"),
        lit(issue_type).alias("issue_type"),
        values["raw_value"].alias("raw_value"),
        values["clean_value"].alias("clean_value"),
        lit(metadata["action"]).alias("action"),
    )
    return when(has_issue(issue_type), entry)


def build_issue_log(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per record and violated rule, given validated tables keyed by raw table name."""

    def build_table_log(table_name: str, validated: DataFrame) -> DataFrame:
        entries = array(
            *[
                _build_log_entry(validated, issue_type)
                for issue_type in issue_types(validated)
            ]
        )
        return (
            validated.withColumn("entry", explode(entries))
            .filter(col("entry").isNotNull())
            .select(
                lit(table_name).alias("table_name"),
                concat_ws("|", *RECORD_KEYS[table_name]).alias("record_key"),
                (col("row_id") if "row_id" in validated.columns else lit(None))
                .cast("long")
                .alias("row_id"),
                "entry.*",
            )
        )

    return union_by_name(
        *[build_table_log(name, validated) for name, validated in tables.items()]
    )


def build_malformed_line_log(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Build issue log entries for the lines of each raw table that could not be parsed into fields."""
    return union_by_name(
        *[lines.withColumn("table_name", lit(name)) for name, lines in tables.items()]
    ).select(
        "table_name",
        lit("unclosed_quote").alias("issue_type"),
        col("line_text").alias("raw_value"),
        lit("dropped").alias("action"),
    )


def _raw_row_count(validated: DataFrame) -> Column:
    return total(RAW_ROWS) if RAW_ROWS in validated.columns else count("*")


def reconcile_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the input, dropped and repaired rows of each validated table."""

    def count_rows(table_name: str, validated: DataFrame) -> DataFrame:
        return validated.agg(
            lit(table_name).alias("table_name"),
            _raw_row_count(validated).alias("rows_in"),
            (_raw_row_count(validated) - count_if(is_kept(validated))).alias(
                "rows_dropped"
            ),
            count_if(is_kept(validated) & first_issue(validated).isNotNull()).alias(
                "rows_fixed"
            ),
        )

    return union_by_name(
        *[count_rows(name, validated) for name, validated in tables.items()]
    )


def quality_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each rule's issue count and rate, even if zero, with its table's row counts before and after cleaning."""

    def summarize(table_name: str, validated: DataFrame) -> DataFrame:
        issue_counts = [
            struct(
                lit(issue).alias("issue_type"),
                count_if(has_issue(issue)).alias("issue_count"),
            )
            for issue in issue_types(validated)
        ]
        return validated.agg(
            _raw_row_count(validated).alias("rows_before"),
            count_if(is_kept(validated)).alias("rows_after"),
            array(*issue_counts).alias("counts"),
        ).select(
            lit(table_name).alias("table_name"),
            "rows_before",
            "rows_after",
            inline("counts"),
        )

    return union_by_name(
        *[summarize(name, validated) for name, validated in tables.items()]
    ).select(
        "table_name",
        "issue_type",
        "rows_before",
        "rows_after",
        "issue_count",
        ratio("issue_count", "rows_before").alias("issue_rate"),
    )
