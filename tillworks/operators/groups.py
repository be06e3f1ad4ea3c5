"""Skew-resistant per-key operations and lookups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    explode,
    getbit,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

from tillworks.functions import ColumnOrName
from tillworks.functions.amounts import total
from tillworks.sources.scratch import checkpoint

BROADCAST_ROWS = 500_000
BROADCAST_BYTES = 32 * 2**20

# One salt bucket per bit of a 64-bit mask.
_SALT_BUCKETS = 64

# Bloom filter size in 64-bit words. The false positive rate is about 1% at two million keys.
FILTER_WORDS = 2**19


def top_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    rank: str = "sort_no",
) -> DataFrame:
    """Return the top ``k`` rows per key, numbered from 1 in the ``rank`` column.

    Spark plans this as a group limit on both sides of the shuffle: each map task emits at most ``k`` rows
    per key, so a hot key is never shuffled in full to a single task.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn(rank, row_number).filter(col(rank) <= k)


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key. Like ``top_per_key``, this prunes rows before the shuffle."""
    return top_per_key(df, key, order_by, 1, "_place").drop("_place")


def split_by_keys(df: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``keys`` and rows that definitely do not.

    A selective join then only needs to shuffle the candidate rows. Key columns must have the same names and types as
    in ``df``. They are broadcast as a Bloom filter of bounded size, so more keys only mean more candidates.
    """
    key_hash = xxhash64(*keys.columns)
    word_index = pmod(key_hash, lit(FILTER_WORDS))
    mask = lit(0)
    for shift in (40, 46, 52):
        bit_index = shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("long"), bit_index)
        )
    bloom = checkpoint(
        keys.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    probed = df.join(broadcast(bloom), word_index == col("_word"), "left")
    might_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed.filter(might_match).drop(*bloom.columns), probed.filter(
        ~might_match
    ).drop(*bloom.columns)


def with_group_totals(
    df: DataFrame,
    key: Sequence[str],
    aggregations: Mapping[str, Column],
    having: Column,
    spread_by: Sequence[str],
    reusable: bool = False,
    among: DataFrame | None = None,
) -> DataFrame:
    """Add per-key aggregates to each row. They are null for groups that do not satisfy ``having``.

    A window would send all rows of a key to one task. To avoid that skew, rows are salted by the ``spread_by``
    columns, a bit mask tracks the salts each key uses, and the aggregates are replicated to those salts only.
    Rows with null keys get null aggregates.

    With ``reusable``, evaluation is eager and reading the result needs no shuffle: the aggregates are checkpointed
    and broadcast if small enough; otherwise the joined result is checkpointed.

    If few keys can satisfy ``having``, pass all of them in ``among`` to avoid shuffling the rows of other keys.
    """
    salt = pmod(xxhash64(*spread_by), lit(_SALT_BUCKETS)).cast("int")
    candidates, unmatched = (df, None) if among is None else split_by_keys(df, among)
    group_totals = (
        candidates.withColumn("_salt", salt)
        .groupBy(*key)
        .agg(
            *[expr.alias(name) for name, expr in aggregations.items()],
            bit_or(F.expr("shiftleft(1L, _salt)")).alias("_salts"),
            sequence(F.min("_salt"), F.max("_salt")).alias("_salt"),
        )
        .filter(having)
        .withColumn("_salt", explode("_salt"))
        .filter(getbit("_salts", "_salt") == 1)
        .drop("_salts")
    )

    def join_totals(rows: DataFrame, totals: DataFrame) -> DataFrame:
        return (
            rows.withColumn("_salt", salt)
            .join(totals, [*key, "_salt"], "left")
            .select(*df.columns, *aggregations)
        )

    def shuffle_join(totals: DataFrame) -> DataFrame:
        joined = join_totals(candidates, totals)
        return (
            joined
            if unmatched is None
            else joined.unionByName(unmatched, allowMissingColumns=True)
        )

    if not reusable:
        return shuffle_join(group_totals)
    lookup = checkpoint(group_totals)
    return (
        join_totals(df, broadcast(lookup))
        if _is_broadcastable(lookup)
        else checkpoint(shuffle_join(lookup))
    )


def measure_size(df: DataFrame) -> tuple[int, int]:
    """Return the row count and the JSON-serialized size in bytes."""
    return tuple(df.agg(count("*"), total(octet_length(to_json(struct("*"))))).first())


def fits_broadcast(rows: int, size: int) -> bool:
    """Return whether a row count and byte size from ``measure_size`` are within the broadcast limits."""
    return rows <= BROADCAST_ROWS and size <= BROADCAST_BYTES


def _is_broadcastable(checkpointed: DataFrame) -> bool:
    return fits_broadcast(*measure_size(checkpointed.limit(BROADCAST_ROWS + 1)))


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame and add a broadcast hint if its measured size is within the limits.

    The planner estimates an aggregate to be as large as its input, and would shuffle the other side of a join
    before learning the actual size. Larger DataFrames get no hint and fall back to a shuffle join.
    """
    checkpointed = checkpoint(df)
    return broadcast(checkpointed) if _is_broadcastable(checkpointed) else checkpointed
