"""Deterministically shuffle documents into equal-sized shards using only Spark built-in functions.

Documents are numbered in id order. A seeded permutation maps each row number to a position in the shuffled corpus, and
positions are assigned to shards round-robin. The permutation is a Feistel network with cycle walking (Black and
Rogaway, "Ciphers with Arbitrary Finite Domains", 2002), so a document's shard and slot are computed from its row
number, the document count and the seed, without a lookup table of random values.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from tillworks.llm.documents import (
    SALTED_DOC_KEY,
    passthrough_sort_key,
    salt_hot_keys,
    with_doc_key,
    select_with_results,
)
from tillworks.operators.ranking import with_running_totals

DEFAULT_SEED = 42
SLOTS_PER_FILE = 100_000

_FEISTEL_ROUNDS = 6


def _quotient(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))


def permute(index: Column, count: int, seed: int = DEFAULT_SEED) -> Column:
    """Apply a pseudorandom permutation of the integers 0 to ``count - 1``, determined only by the seed.

    The Feistel network permutes a nearly square grid with fewer than sqrt(count) out-of-range values. An out-of-range
    result is permuted again until it is in range, which takes at most one step per out-of-range value.
    """
    height = math.isqrt(count) + 1
    width = max(1, -(-count // height))

    def apply_round(value: Column, round_number: Column) -> Column:
        row = _quotient(value, width)
        column = value % width
        return (
            column * height
            + (row + pmod(xxhash64(lit(seed), round_number, column), lit(height)))
            % height
        )

    def apply_feistel(value: Column) -> Column:
        return aggregate(sequence(lit(1), lit(_FEISTEL_ROUNDS)), value, apply_round)

    def cycle_walk(value: Column, _: Column) -> Column:
        return when(value < count, value).otherwise(apply_feistel(value))

    permuted = apply_feistel(index.cast("long"))
    steps = sequence(permuted, permuted + (height * width - count))
    return when(permuted < count, permuted).otherwise(
        aggregate(steps, permuted, cycle_walk)
    )


def _with_row_numbers(keyed_docs: DataFrame) -> tuple[DataFrame, int]:
    """Return the rows with a zero-based ``number`` in key order, and the row count. Only keys are sorted, not text."""
    salted_docs = salt_hot_keys(keyed_docs)
    key_counts = salted_docs.groupBy(*SALTED_DOC_KEY).agg(F.count("*").alias("copies"))
    running_counts = with_running_totals(
        key_counts, SALTED_DOC_KEY, {"through": col("copies")}
    )
    key_offsets = running_counts.select(
        *SALTED_DOC_KEY, (col("through") - col("copies")).alias("first")
    )
    index_in_key = (
        row_number().over(
            Window.partitionBy(*SALTED_DOC_KEY).orderBy(
                passthrough_sort_key(keyed_docs)
            )
        )
        - 1
    )
    return (
        salted_docs.join(key_offsets, SALTED_DOC_KEY).withColumn(
            "number", col("first") + index_in_key
        ),
        keyed_docs.count(),
    )


def assign_shards(
    docs: DataFrame, n_shards: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add each row's shuffled ``position``, its ``shard`` and its contiguous ``slot`` in that shard, all zero-based.

    Shard sizes differ by at most one row, and the result does not depend on the order or partitioning of ``docs``.
    Every row gets a unique position, including duplicate rows and rows with duplicate, null, empty or very long text.
    Null ids are numbered last. Result columns overwrite existing columns of the same name, and empty input produces
    empty output.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    numbered_docs, n_rows = _with_row_numbers(with_doc_key(docs))
    shuffled_docs = numbered_docs.withColumn(
        "position", permute(col("number"), n_rows, seed)
    )
    position = col("position")
    return select_with_results(
        docs,
        shuffled_docs,
        position=position,
        shard=(position % n_shards).cast("int"),
        slot=_quotient(position, n_shards),
    )


def write_shards(
    sharded_docs: DataFrame, folder: str, slots_per_file: int = SLOTS_PER_FILE
) -> None:
    """Write the output of ``assign_shards`` to a new folder as Parquet, partitioned as ``shard=<n>/section=<m>``.

    Rows are sorted by slot. Section m holds ``slots_per_file`` slots starting at ``m * slots_per_file``, so multiple
    tasks can write a large shard in parallel.
    """
    sectioned_docs = sharded_docs.withColumn(
        "section", _quotient(col("slot"), slots_per_file)
    )
    sorted_docs = sectioned_docs.repartition("shard", "section").sortWithinPartitions(
        "shard", "section", "slot"
    )
    sorted_docs.write.partitionBy("shard", "section").parquet(folder)
