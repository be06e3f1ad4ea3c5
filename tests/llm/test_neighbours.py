"""Tests for approximate nearest neighbour search against exact search."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import with_colliding_columns
from tillworks.llm import queries
from tillworks.llm.neighbours import (
    SearchConfig,
    ShardIndex,
    measure_recall,
    nearest_neighbours,
)


def embeddings(spark, rows):
    ids, vectors = zip(*rows)
    table = pa.table(
        {
            "vec_id": pa.array(ids, pa.int64()),
            "embedding": pa.array(vectors, pa.list_(pa.float64())),
        }
    )
    return spark.createDataFrame(table)


def check_and_compute_recall(
    results: list, vectors: np.ndarray, query_ids: range, k: int
) -> float:
    """Validate ranks and scores, then return recall@k against exact search."""
    hits = 0
    for query_id in query_ids:
        rows = sorted(row for row in results if row.query_id == query_id)
        scores = vectors @ vectors[query_id]
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        assert [row.score for row in rows] == pytest.approx(
            [scores[row.vec_id] for row in rows], rel=1e-12
        )
        scores[query_id] = -math.inf
        hits += len(
            {row.vec_id for row in rows} & set(np.argsort(-scores, kind="stable")[:k])
        )
    assert len(results) == len(query_ids) * k
    return hits / len(results)


def test_query_recall_is_at_least_90_percent(spark, medium_dir):
    vectors = np.array(
        pq.read_table(f"{medium_dir}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    results = queries.embedding_neighbours(spark, medium_dir).collect()
    assert (
        check_and_compute_recall(results, vectors, range(0, len(vectors), 20), 20)
        >= 0.9
    )


def test_recall_across_shards_with_skewed_norms_and_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((1500, 24)) * rng.lognormal(0, 0.7, (1500, 1))
    vectors[::3] = vectors[0]
    df = embeddings(spark, enumerate(vectors))
    config = SearchConfig(shard_rows=500, query_rows=40)
    query_df = df.filter("vec_id % 20 = 0")
    recall = check_and_compute_recall(
        nearest_neighbours(df, query_df, 10, config).collect(),
        vectors,
        range(0, 1500, 20),
        10,
    )
    assert recall >= 0.9
    assert measure_recall(df.repartition(5), query_df, 10, config) == pytest.approx(
        recall
    )


def test_clustered_vectors_need_few_comparisons():
    rng = np.random.default_rng(2)
    vectors = np.repeat(
        rng.standard_normal((100, 32)), 50, axis=0
    ) + 0.2 * rng.standard_normal((5000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    index = ShardIndex(vectors, 10, SearchConfig())
    exclude_mask = np.zeros(5000, bool)
    results = [
        (index.candidates(query, exclude_mask)[0], np.argsort(-vectors @ query)[:10])
        for query in vectors[::50]
    ]
    assert np.mean([len(candidates) for candidates, _ in results]) < 0.03 * len(vectors)
    assert (
        np.mean(
            [np.isin(exact_top_k, candidates) for candidates, exact_top_k in results]
        )
        >= 0.9
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (1, [1, 0]),
        (7, [2, 5]),
        (3, [2, -1]),
        (3, [2, -1]),
        (3, [9, 9]),
        (4, [-1, 0]),
        (5, [1, 1, 1]),
    ]
    invalid_vectors = [None, [], [0, 0], [1, None], [math.nan, 1], [1, -math.inf]]
    df = with_colliding_columns(
        embeddings(
            spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9, 9])]
        ),
        "shard",
        "vector",
    )
    results = nearest_neighbours(df, df.filter("vec_id NOT IN (3, 4, 7)"), 20).collect()
    assert sorted(results) == [(1, 1, 3, 2.0), (1, 2, 7, 2.0), (1, 3, 4, -1.0)]
    assert nearest_neighbours(df, df.limit(0), 20).isEmpty()
