"""Largest-inner-product search by multiprobe p-stable hashing (Datar et al., 2004; Lv et al., 2007).

The vectors are dealt into shards of bounded size, and every block of queries visits every shard. A task maps its shard
onto a sphere, where a larger inner product is a smaller distance (Neyshabur and Srebro, 2015), and hashes all of it
into tables of quantized Gaussian projections. A query visits its own and the adjacent buckets of all tables, the
likeliest first, and ranks what it finds by exact inner products. The best of each shard are then merged.

No number of probes is fixed. The projections of a neighbour at a given distance are normal around the query's, which
gives each bucket's chance of holding it. A query stops when those chances add up to the wanted recall at the distance
of its k-th result, and if it runs out of buckets before that, it compares the rest of the shard directly.
"""

import functools
import math
from dataclasses import dataclass, replace
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillworks.llm.arrays import run_offsets, expand_ranges
from tillworks.operators.groups import first_per_key, top_per_key
from tillworks.sources.shipping import ship_library

# The bucket width in distances to a typical k-th neighbour, and the perturbations considered in each table.
_WIDTH_IN_RADII = 4.0
_PERTURBATIONS = 128
# The first wave of probes only has to give a usable estimate of the k-th distance. Later ones widen gradually.
_FIRST_PASS_RECALL = 0.5
_RADIUS_GROWTH = 1.2
_MIN_RADIUS = 1e-6
# Candidates are scored this many at a time, to stay within the processor's cache.
_RERANK_BATCH_SIZE = 512

_NORMAL_GRID = np.linspace(-8, 8, 1601)
_NORMAL_CDF = np.array([math.erfc(-value / math.sqrt(2)) / 2 for value in _NORMAL_GRID])


@dataclass(frozen=True)
class SearchConfig:
    """How the index is built and searched.

    ``recall`` is the estimated chance of finding a query's k-th neighbour; nearer ones are found more often, and 1
    makes the search exact. There are ``tables`` of ``hashes`` projections each, whose width is fitted on ``fit_rows``
    vectors of a shard. A task holds about ``shard_rows`` vectors and ``query_rows`` queries.
    """

    recall: float = 0.93
    tables: int = 24
    hashes: int = 16
    fit_rows: int = 64
    shard_rows: int = 32_768
    query_rows: int = 8_192
    seed: int = 42


@functools.cache
def _perturbations(hashes: int) -> np.ndarray:
    """The likeliest sets of bucket walls to cross, with walls numbered from the nearest and ``2 * hashes`` for none."""
    walls = 2 * hashes
    sets = (chosen for size in range(4) for chosen in combinations(range(walls), size))
    # Walls whose numbers add up to the last one are the two sides of one projection.
    possible = [
        chosen
        for chosen in sets
        if not any(walls - 1 - wall in chosen for wall in chosen)
    ]
    likeliest = sorted(
        possible, key=lambda chosen: sum((wall + 1) * (wall + 2) for wall in chosen)
    )[:_PERTURBATIONS]
    return np.array([[*chosen, walls, walls, walls][:3] for chosen in likeliest])


class _HashTables:
    """All points in every table, sorted by bucket. A bucket's key is a random linear form of its coordinates."""

    def __init__(self, points: np.ndarray, width: float, search: SearchConfig):
        random = np.random.default_rng(search.seed)
        shape = search.tables, search.hashes
        self.width = width
        self.directions = random.standard_normal((*shape, points.shape[1])) / width
        self.shifts = random.random(shape)
        self.weights = random.integers(2**63, size=shape)
        self.origins = random.integers(2**63, size=search.tables)
        tables = zip(self.directions, self.shifts, self.weights, self.origins)
        keys = np.concatenate(
            [
                np.floor(points @ directions.T + shifts).astype(np.int64) @ weights
                + origin
                for directions, shifts, weights, origin in tables
            ]
        )
        order = np.argsort(keys)
        self._offsets = run_offsets(keys[order])
        self._keys = keys[order[self._offsets[:-1]]]
        self._members = (order % len(points)).astype(np.int32)

    def members(self, keys: np.ndarray) -> np.ndarray:
        """The points in these buckets, with repeats."""
        buckets = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        buckets = buckets[self._keys[buckets] == keys]
        return self._members[
            expand_ranges(
                self._offsets[buckets],
                self._offsets[buckets + 1] - self._offsets[buckets],
            )
        ]


class _Probes:
    """The buckets around one query: a row of ``keys`` for each table."""

    def __init__(self, tables: _HashTables, query: np.ndarray):
        self._width = tables.width
        cells, within = np.divmod(tables.directions @ query + tables.shifts, 1)
        self._gaps = np.hstack([within, 1 - within])
        self._walls = np.argsort(self._gaps, axis=1)
        homes = (cells.astype(np.int64) * tables.weights).sum(axis=1) + tables.origins
        self.keys = homes[:, None] + self._over_crossed_walls(
            np.add, np.hstack([-tables.weights, tables.weights])
        )

    def _over_crossed_walls(
        self, reduction: np.ufunc, of_walls: np.ndarray
    ) -> np.ndarray:
        nearest_first = np.take_along_axis(of_walls, self._walls, axis=1)
        padded = np.column_stack(
            [nearest_first, np.full(len(of_walls), reduction.identity)]
        )
        return functools.reduce(
            reduction,
            (padded[:, walls] for walls in _perturbations(of_walls.shape[1] // 2).T),
        )

    def likeliest(self, radius: float, recall: float) -> np.ndarray | None:
        """The flat positions of the buckets that find a point at that distance with that chance, if any suffice."""
        if recall >= 1:
            return None
        deviations = np.array([self._gaps, self._gaps + 1]) * self._width / radius
        beyond, far_beyond = np.interp(-deviations, _NORMAL_GRID, _NORMAL_CDF)
        stays = np.maximum(1 - sum(np.hsplit(beyond, 2)), 1e-12)
        odds = self._over_crossed_walls(
            np.multiply, (beyond - far_beyond) / np.tile(stays, 2)
        )
        chances = stays.prod(axis=1)[:, None] * odds
        # Buckets of one table exclude each other, and tables are independent.
        descending = -np.sort(-chances, axis=1)
        gains = np.diff(
            -np.log(np.maximum(1 - descending.cumsum(axis=1), 1e-12)), axis=1, prepend=0
        )
        order = np.argsort(-descending, axis=None)
        needed = np.searchsorted(gains.ravel()[order].cumsum(), -math.log1p(-recall))
        return (
            None
            if needed == len(order)
            else np.flatnonzero(chances >= descending.ravel()[order[needed]])
        )


class ShardIndex:
    """The hash tables of one shard's vectors, and the search in them."""

    def __init__(self, vectors: np.ndarray, k: int, search: SearchConfig):
        self._vectors = vectors
        self._k = k
        self._recall = search.recall
        self._scale = np.hypot.reduce(np.abs(vectors), axis=1).max()
        scaled = vectors / self._scale
        points = np.column_stack(
            [scaled, np.sqrt(np.maximum(0, 1 - np.einsum("ij,ij->i", scaled, scaled)))]
        )
        sample = vectors[:: math.ceil(len(vectors) / search.fit_rows)]
        rank = min(k + 1, len(vectors))
        self._usual_radius = np.median(
            [
                self._radius(row, np.partition(vectors @ row, -rank)[-rank])
                for row in sample
            ]
        )
        self._tables = _HashTables(points, _WIDTH_IN_RADII * self._usual_radius, search)

    def _radius(self, query: np.ndarray, score: float) -> float:
        """The distance on the sphere between a query and a vector that has this inner product with it."""
        return math.sqrt(
            max(_MIN_RADIUS**2, 2 - 2 * score / self._scale / math.hypot(*query))
        )

    def candidates(
        self, query: np.ndarray, own: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The ascending rows that the probes find, apart from those marked ``own``, and their inner products."""
        scores, seen = np.empty(len(own)), own.copy()

        def visit(rows: np.ndarray | slice) -> None:
            new = np.zeros(len(own), bool)
            new[rows] = True
            rows = np.flatnonzero(new & ~seen)
            seen[rows] = True
            for part in np.split(
                rows, range(_RERANK_BATCH_SIZE, len(rows), _RERANK_BATCH_SIZE)
            ):
                # Unlike a matrix product, this adds up every row in the same order, so equal vectors tie exactly.
                scores[part] = np.einsum(
                    "ij,j->i", self._vectors.take(part, axis=0), query
                )

        probes = _Probes(self._tables, np.append(query / math.hypot(*query), 0))
        radius = self._usual_radius
        recall = min(_FIRST_PASS_RECALL, self._recall)
        while (buckets := probes.likeliest(radius, recall)) is not None:
            visit(self._tables.members(probes.keys.ravel()[buckets]))
            found = scores[np.flatnonzero(seen & ~own)]
            enough = len(found) >= self._k
            reached = (
                self._radius(query, np.partition(found, -self._k)[-self._k])
                if enough
                else math.inf
            )
            if recall == self._recall and reached <= radius:
                break
            radius = min(reached, radius * _RADIUS_GROWTH)
            recall = self._recall
        else:
            visit(slice(None))
        rows = np.flatnonzero(seen & ~own)
        return rows, scores[rows]


def _ids_and_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    table = table.sort_by("vec_id")
    return table["vec_id"].to_numpy(), table[
        "vector"
    ].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def _search_shard(
    k: int, search: SearchConfig, shard: pa.Table, queries: pa.Table
) -> pa.Table:
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(shard) and len(queries):
        ids, vectors = _ids_and_vectors(shard)
        index = ShardIndex(vectors, k, search)
        for query_id, query in zip(*_ids_and_vectors(queries)):
            rows, scores = index.candidates(query, ids == query_id)
            best = (
                np.flatnonzero(scores >= np.partition(scores, -k)[-k])
                if len(rows) > k
                else np.arange(len(rows))
            )
            best = best[np.argsort(-scores[best], kind="stable")[:k]]
            results.append(
                (np.full(len(best), query_id), ids[rows[best]], scores[best])
            )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        names=["query_id", "vec_id", "score"],
    )


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    vector = col("vector")
    rows = vectors.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    # NaN compares above infinity, and a null component makes the whole test null.
    is_usable = forall(vector, lambda x: F.abs(x) < math.inf) & exists(
        vector, lambda x: x != 0
    )
    distinct = first_per_key(
        rows.filter(col("vec_id").isNotNull() & is_usable), ["vec_id"], [vector]
    )
    return distinct.withColumn("dimensions", F.size(vector))


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """For each query, the ``k`` vectors found with the largest inner product: ``query_id, rank, vec_id, score``.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored. Scores are exact, in double precision, and
    ties go to the smaller id. A query never finds its own id, and gets all candidates if there are fewer than ``k``.

    Rows with a null id, or whose vector is null, zero or has a null or non-finite component, take no part. Rows that
    share an id count once, with their smallest vector. Only vectors of the same length are compared. If either table is
    empty, so is the result.
    """
    if k < 1 or not 0 < search.recall <= 1:
        raise ValueError("k must be at least 1, and the recall above 0 and at most 1")
    ship_library(vectors.sparkSession)
    counts = {
        "shard": math.ceil(vectors.count() / search.shard_rows) or 1,
        "block": math.ceil(queries.count() / search.query_rows) or 1,
    }

    def in_cells(rows: DataFrame, own: str, other: str):
        dealt = _prepare_vectors(rows).withColumn(
            own, pmod(xxhash64("vec_id"), lit(counts[own])).cast("int")
        )
        copies = dealt.withColumn(
            other, explode(sequence(lit(0), lit(counts[other] - 1)))
        )
        # Cells are small in bytes but long in work, so adaptive execution must not merge them.
        cell = ["dimensions", "shard", "block"]
        return copies.repartition(2 * math.prod(counts.values()), *cell).groupBy(*cell)

    cells = in_cells(vectors, "shard", "block").cogroup(
        in_cells(queries, "block", "shard")
    )
    found = cells.applyInArrow(
        functools.partial(_search_shard, k, search),
        "query_id long, vec_id long, score double",
    )
    ranked = top_per_key(found, ["query_id"], [desc("score"), "vec_id"], k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")


def measure_recall(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    search: SearchConfig = SearchConfig(),
) -> float:
    """The share of the true ``k`` nearest neighbours of these queries that the search finds; 1 if there are none."""
    truth = nearest_neighbours(vectors, queries, k, replace(search, recall=1)).select(
        "query_id", "vec_id"
    )
    compared = truth.join(
        nearest_neighbours(vectors, queries, k, search), ["query_id", "vec_id"], "left"
    )
    found, wanted = compared.agg(count("rank"), count("*")).first()
    return found / wanted if wanted else 1.0
