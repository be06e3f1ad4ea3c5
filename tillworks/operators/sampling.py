"""Deterministic, exact-size sampling without replacement or a global sort.

Each row's key is hashed, and the sample consists of the rows with the lowest hashes. Successive histograms locate
the bucket that contains the cutoff. Rows below that bucket are selected with a simple filter, and only the few
inside it are sorted.
"""

import math
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, shiftright

from tillworks.functions.draws import DEFAULT_SEED, DRAW_BITS, RandomColumns

# The cutoff bucket is subdivided until it contains at most this many rows.
RANKED_ROWS = 100_000

_HISTOGRAM_BITS = 13


def _sample_lowest_hashes(
    df: DataFrame,
    eligible: Column,
    get_sample_size: Callable[[int], int],
    key: Sequence[str],
    seed: int,
) -> DataFrame:
    key_hash = RandomColumns(key, seed).bits("sample")

    def filter_range(start: int, width: int) -> DataFrame:
        # Check the hash first, since it is cheap and filters out most rows.
        return df.filter(key_hash.between(start, start + width - 1) & eligible)

    def build_histogram(start: int, shift: int) -> list[tuple[int, int]]:
        """Count rows in 8,192 buckets of width ``2 ** shift`` from ``start``, as sorted (lower bound, count) pairs."""
        buckets = (
            filter_range(start, 1 << (shift + _HISTOGRAM_BITS))
            .groupBy(shiftright(key_hash, shift))
            .count()
        )
        return sorted(
            (bucket << shift, row_count) for bucket, row_count in buckets.collect()
        )

    shift = DRAW_BITS - _HISTOGRAM_BITS
    buckets = build_histogram(0, shift)
    population = sum(row_count for _, row_count in buckets)
    remaining = get_sample_size(population)
    if not 0 <= remaining <= population:
        raise ValueError(f"Cannot sample {remaining} of {population} rows")
    if remaining == 0:
        return df.limit(0)
    while True:
        for start, row_count in buckets:
            if row_count >= remaining:
                break
            remaining -= row_count
        if row_count <= RANKED_ROWS or shift == 0:
            return filter_range(0, start).unionByName(
                filter_range(start, 1 << shift).orderBy(key_hash, *key).limit(remaining)
            )
        shift -= _HISTOGRAM_BITS
        buckets = build_histogram(start, shift)


def sample_exact(
    df: DataFrame, n: int, key: Sequence[str], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a uniform sample of exactly ``n`` rows. ``key`` must be unique."""
    return _sample_lowest_hashes(df, lit(True), lambda population: n, key, seed)


def sample_fraction(
    df: DataFrame,
    share: float,
    key: Sequence[str],
    seed: int = DEFAULT_SEED,
    among: Column | None = None,
) -> DataFrame:
    """Sample an exact fraction (rounded down) of all rows, or of those matching ``among``. ``key`` must be unique."""
    eligible = lit(True) if among is None else among
    return _sample_lowest_hashes(
        df,
        eligible,
        lambda population: math.floor(population * Fraction(str(share))),
        key,
        seed,
    )
