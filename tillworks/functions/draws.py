"""Deterministic random columns.

``rand(seed)`` depends on partitioning and can change when a lost task is retried. Each value here is a hash
of the seed, a tag and the row's key, so a row gets the same value across partitionings and retries.
"""

import hashlib
import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    cos,
    exp,
    lit,
    log,
    shiftrightunsigned,
    sqrt,
    when,
    xxhash64,
)

from tillworks.functions import ColumnOrName

DEFAULT_SEED = 42
DRAW_BITS = 52


def _derive_stream_seed(seed: int, tag: str) -> int:
    digest = hashlib.blake2b(f"{seed}/{tag}".encode(), digest_size=8).digest()
    return int.from_bytes(digest) >> (64 - DRAW_BITS)


def draw_scalar(seed: int, tag: str, low: float, high: float) -> float:
    """Sample a single uniform value for a whole table, such as a fault rate."""
    return low + (high - low) * _derive_stream_seed(seed, tag) / 2**DRAW_BITS


class RandomColumns:
    """Random column generator for rows identified by ``key``. Samples with different tags are independent."""

    def __init__(self, key: Sequence[ColumnOrName], seed: int = DEFAULT_SEED):
        self._key = key
        self._seed = seed

    def bits(self, tag: str) -> Column:
        """Sample an integer in ``[0, 2 ** DRAW_BITS)``."""
        stream_seed = lit(_derive_stream_seed(self._seed, tag))
        return shiftrightunsigned(
            xxhash64(stream_seed, *self._key, stream_seed), 64 - DRAW_BITS
        )

    def uniform(self, tag: str, low: float = 0.0, high: float = 1.0) -> Column:
        """Sample uniformly between the bounds. With the default bounds, the result is never exactly 0 or 1."""
        return (self.bits(tag) + 0.5) * ((high - low) / 2**DRAW_BITS) + low

    def integer(self, tag: str, low: int, high: int) -> Column:
        """Sample an integer from ``low`` to ``high``, inclusive."""
        return self.bits(tag) % (high - low + 1) + low

    def chance(self, tag: str, probability: float) -> Column:
        """Sample a boolean that is true with the given probability."""
        return self.uniform(tag) < probability

    def choice(self, tag: str, values: Sequence) -> Column:
        """Sample one of ``values`` uniformly."""
        return lit(list(values))[self.integer(tag, 0, len(values) - 1)]

    def weighted(self, tag: str, weights: Mapping) -> Column:
        """Sample a key of ``weights`` with probability proportional to its weight."""
        sample = self.uniform(tag, 0.0, sum(weights.values()))
        (first, cumulative_weight), *rest = zip(weights, accumulate(weights.values()))
        selected = when(sample < cumulative_weight, first)
        for value, cumulative_weight in rest:
            selected = selected.when(sample < cumulative_weight, value)
        return selected.otherwise(list(weights)[-1])

    def normal(self, tag: str, mean: float, stddev: float) -> Column:
        """Sample from a normal distribution using the Box-Muller transform."""
        radius = sqrt(-2 * log(self.uniform(f"{tag}/radius")))
        return radius * cos(self.uniform(f"{tag}/angle", 0.0, math.tau)) * stddev + mean

    def log_normal(self, tag: str, mu: float, sigma: float) -> Column:
        """Sample from a log-normal distribution."""
        return exp(self.normal(tag, mu, sigma))

    def poisson(self, tag: str, mean: float, cap: int) -> Column:
        """Sample from a Poisson distribution, clamping the result to at most ``cap``."""
        pmf = {
            count: math.exp(-mean) * mean**count / math.factorial(count)
            for count in range(cap)
        }
        return self.weighted(tag, {**pmf, cap: 1 - sum(pmf.values())})
