"""Tests for the Feistel permutation and the shard assignment based on it."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql.functions import col, create_map, lit

from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    documents,
    edge_case_rows,
    load_sample_rows,
    with_colliding_columns,
)
from tillworks.llm import queries
from tillworks.llm.sharding import assign_shards, permute, write_shards
from tillworks.operators.frames import union_by_name


def permutation(spark, count: int, seed: int) -> list[int]:
    return [
        position
        for (position,) in spark.range(count)
        .select(permute(col("id"), count, seed))
        .collect()
    ]


def test_permute_is_a_bijection_for_any_count(spark):
    counts = [1, 2, 3, 4, 5, 7, 13, 31, 64, 111, 1025]
    dfs = [
        spark.range(count, numPartitions=1).select(
            lit(count), permute(col("id"), count)
        )
        for count in counts
    ]
    positions = union_by_name(*[df.toDF("count", "position") for df in dfs]).collect()
    assert sorted(positions) == [
        (count, position) for count in counts for position in range(count)
    ]


def test_permutation_is_uncorrelated_and_deterministic_per_seed(spark):
    first = permutation(spark, 10_001, 1)
    second = permutation(spark, 10_001, 2)
    assert first == permutation(spark, 10_001, 1)
    for left, right in (
        (first, range(10_001)),
        (first, second),
        (first[1:], first[:-1]),
    ):
        assert abs(np.corrcoef(left, right)[0, 1]) < 0.04


def test_permute_handles_very_large_counts(spark):
    count = 10**15 + 37
    positions = (
        spark.range(count - 500, count).select(permute(col("id"), count)).collect()
    )
    assert len(set(positions)) == 500 and all(
        0 <= position < count for (position,) in positions
    )


def test_edge_case_rows_get_unique_slots_regardless_of_order_and_partitioning(spark):
    rows = edge_case_rows() + [(7, "copy")] * 20

    def collect_assignments(rows: list[tuple], num_partitions: int) -> list:
        docs = with_colliding_columns(
            documents(spark, rows, num_partitions), "shard"
        ).withColumn("tags", create_map())
        return sorted(assign_shards(docs, 4).collect(), key=lambda row: row.position)

    results = collect_assignments(rows, 1)
    assert results == collect_assignments(rows[::-1], 5)
    assert [(row.slot, row.shard) for row in results] == [
        divmod(position, 4) for position in range(len(rows))
    ]
    assert Counter((row.doc_id, row.text) for row in results) == Counter(rows)
    assert_colliding_columns_preserved(results)


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    docs = documents(spark, [(3 * i, f"text {i}") for i in range(21)])
    write_shards(
        assign_shards(docs, 2, seed=9), str(tmp_path / "shards"), slots_per_file=4
    )
    texts = [f"text {i}" for i in np.argsort(permutation(spark, 21, 9))]
    for shard in range(2):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*/*.parquet"))
        assert len(files) == 3
        assert [
            text for file in files for text in pq.read_table(file)["text"].to_pylist()
        ] == texts[shard::2]


def test_shuffled_shards_query_returns_forty_balanced_shards(spark, small_dir):
    results = sorted(queries.shuffled_shards(spark, small_dir).collect())
    rows = load_sample_rows(small_dir)
    assert [row[:4] for row in results] == [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()), "rows")
        for doc_id, text in rows
    ]
    assert sorted((row.slot, row.shard) for row in results) == [
        divmod(position, 40) for position in range(len(rows))
    ]
