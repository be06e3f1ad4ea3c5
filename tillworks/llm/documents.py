"""Helpers for keying documents, hash-partitioning them into blocks and passing extra columns through an operator."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    explode,
    expr,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)

from tillworks.operators.groups import first_per_key, materialize_lookup
from tillworks.operators.ranking import with_running_totals
from tillworks.sources.scratch import checkpoint

# Composite key that identifies a document and defines its sort order in the corpus. Neither column is ever null.
DOC_KEY = ["place", "digest"]

# After ``salt_hot_keys``, at most LOT_ROWS rows share this key, however many duplicates a document has.
SALTED_DOC_KEY = [*DOC_KEY, "lot"]
LOT_ROWS = 1024

_NULL_ID_SORT_KEY = 2**63 - 1
_ROW_OVERHEAD_BYTES = 32


def sanitized_text() -> Column:
    """Return the text for character-level operators, with null as an empty string and invalid UTF-8 as U+FFFD."""
    return make_valid_utf8(coalesce("text", lit("")))


def text_bytes() -> Column:
    """Return the text as binary, treating null as empty."""
    return coalesce("text", lit("")).cast("binary")


def has_word(text: Column) -> Column:
    """Return whether a string contains any character other than ASCII whitespace."""
    return text.rlike(r"[^\x20\x09-\x0D]")


def _internal_column_names(docs: DataFrame) -> list[str]:
    return [
        name if name.lower() in ("doc_id", "text") else f"_carried_{i}"
        for i, name in enumerate(docs.columns)
    ]


def with_doc_key(docs: DataFrame) -> DataFrame:
    """Add the ``DOC_KEY`` columns, and rename passthrough columns to avoid collisions with intermediate columns."""
    sort_key = coalesce(F.col("doc_id").cast("long"), lit(_NULL_ID_SORT_KEY))
    return docs.toDF(*_internal_column_names(docs)).withColumns(
        {"place": sort_key, "digest": xxhash64("text")}
    )


def passthrough_sort_key(keyed_df: DataFrame) -> Column:
    """Return a sort key that orders rows of the same document by their non-text columns, regardless of data type."""
    return to_json(
        struct(*[name for name in keyed_df.columns if name.lower() != "text"])
    )


def select_with_results(
    docs: DataFrame, processed_df: DataFrame, **results: Column
) -> DataFrame:
    """Select the columns of ``docs`` from a DataFrame derived from ``with_doc_key(docs)``, plus the result columns.

    A result replaces the input column of the same name, or is appended if there is none.
    """
    input_cols = [
        results.get(name.lower(), F.col(internal_name)).alias(name)
        for name, internal_name in zip(docs.columns, _internal_column_names(docs))
    ]
    existing = {name.lower() for name in docs.columns}
    return processed_df.select(
        *input_cols,
        *[col.alias(name) for name, col in results.items() if name not in existing],
    )


def select_with_text(
    docs: DataFrame, processed_df: DataFrame, text: Column
) -> DataFrame:
    """Select the columns of ``docs`` from a DataFrame derived from ``with_doc_key(docs)``, using the shortened text.

    Drops documents whose words were all removed. If there is an ``n_chars`` column, recomputes it for changed texts.
    """
    new_text = F.col("new_text")
    is_unchanged = F.col("new_text").eqNullSafe(F.col("text"))
    # A generator evaluates the text once, whereas a projection would be evaluated again in the filter that follows.
    filtered_df = processed_df.withColumn("new_text", explode(array(text))).filter(
        is_unchanged | has_word(new_text)
    )
    results = {"text": new_text}
    for field, internal_name in zip(docs.schema, _internal_column_names(docs)):
        if field.name.lower() == "n_chars":
            results["n_chars"] = when(is_unchanged, F.col(internal_name)).otherwise(
                length(new_text).cast(field.dataType)
            )
    return select_with_results(docs, filtered_df, **results)


def _find_hot_keys(df: DataFrame, *key_cols: str) -> DataFrame:
    return (
        df.groupBy(*key_cols)
        .agg(count("*").alias("copies"))
        .filter(F.col("copies") > LOT_ROWS)
    )


def deduplicate_hot_keys(keyed_df: DataFrame) -> DataFrame:
    """Return the key and text columns, deduplicating documents that have more than ``LOT_ROWS`` rows.

    For operators that treat duplicate rows as one document. Each task drops its duplicates; no other rows are shuffled.
    """
    texts = keyed_df.select(*DOC_KEY, "text")
    if _find_hot_keys(texts, "place").isEmpty():
        return texts
    hot_keys = materialize_lookup(_find_hot_keys(texts, *DOC_KEY))
    return first_per_key(
        texts.join(hot_keys, DOC_KEY, "left_semi"), DOC_KEY, DOC_KEY
    ).union(texts.join(hot_keys, DOC_KEY, "left_anti"))


def salt_hot_keys(keyed_df: DataFrame) -> DataFrame:
    """Add a zero-based salt column, ``lot``, that splits each document's rows into groups of at most ``LOT_ROWS``.

    Hash partitioning cannot spread rows with the same id and text, such as those where both are null. Keys with more
    than ``LOT_ROWS`` rows are therefore range-partitioned and numbered in the order of their other columns. Other rows
    are not shuffled, and the text is only read if some id exceeds that threshold.
    """
    unsalted_df = keyed_df.withColumn("lot", lit(0).cast("long"))
    if _find_hot_keys(keyed_df, "place").isEmpty():
        return unsalted_df
    hot_keys = with_running_totals(
        _find_hot_keys(keyed_df, *DOC_KEY), DOC_KEY, {"through": F.col("copies")}
    )
    key_offsets = materialize_lookup(
        hot_keys.select(*DOC_KEY, (F.col("through") - F.col("copies")).alias("earlier"))
    )
    # Checkpoint the tiebreakers so that a retried task sends its rows to the same range partitions.
    tiebreaker = struct(
        passthrough_sort_key(keyed_df).alias("carried"),
        monotonically_increasing_id().alias("arrival"),
    )
    hot_df = checkpoint(
        keyed_df.join(key_offsets, DOC_KEY).withColumn("tie", tiebreaker)
    )
    ranked_df = with_running_totals(hot_df, [*DOC_KEY, "tie"], {"rank": lit(1)})
    salted_df = ranked_df.select(
        *keyed_df.columns, expr(f"(rank - earlier - 1) div {LOT_ROWS}").alias("lot")
    )
    return salted_df.unionByName(unsalted_df.join(key_offsets, DOC_KEY, "left_anti"))


def assign_blocks(
    df: DataFrame, block_bytes: int, key_cols: Sequence[str] = DOC_KEY
) -> tuple[DataFrame, int]:
    """Assign keyed documents to blocks of about ``block_bytes``. Return them with ``block`` added, and the block count.

    The block id is a hash of the key, so duplicate texts and documents from a large source are distributed evenly, and
    the assignment does not depend on the table's physical layout.
    """
    total_bytes = df.agg(
        F.sum(coalesce(octet_length("text"), lit(0)).cast("long") + _ROW_OVERHEAD_BYTES)
    ).first()[0]
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)
    return (
        df.withColumn("block", pmod(xxhash64(*key_cols), lit(num_blocks))),
        num_blocks,
    )
