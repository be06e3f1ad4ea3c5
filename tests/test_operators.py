"""Tests comparing the distributed operators with brute-force reference results."""

import math
import random
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, collect_list, count, desc

from tests.support import assert_same_rows, make_df, collect_rows
from tillworks.functions.draws import RandomColumns
from tillworks.operators import grids, groups, ranking, sampling
from tillworks.operators.as_of import as_of_join
from tillworks.operators.components import connected_components


def test_running_totals_continue_across_range_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(2)
    rows = [(row_id, rng.choice([5, 5, 5, rng.randrange(50)])) for row_id in range(400)]
    rows.sort(key=lambda row: (-row[1], row[0]))
    result = ranking.with_running_totals(
        make_df(spark, "id int, x int", rows), [desc("x"), "id"], {"upto": col("x")}
    )
    running_totals = list(accumulate(x for _, x in rows))
    assert_same_rows(
        result.collect(),
        [(*row, total, running_totals[-1]) for row, total in zip(rows, running_totals)],
    )


def test_large_and_small_dimension_join_strategies_match(spark, settings, monkeypatch):
    members = spark.range(60).select((col("id") * 7 % 61).alias("member"))

    def run_joins() -> tuple[list, list]:
        assigned = grids.with_random_member(
            spark.range(300), members, RandomColumns(["id"]), "member"
        )
        return collect_rows(assigned), collect_rows(
            grids.cross_join_dimension(spark.range(3), members)
        )

    small_dimension_results = run_joins()
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(ranking, "SINGLE_TASK_ROWS", 10)
    monkeypatch.setattr(groups, "BROADCAST_ROWS", 10)
    assert run_joins() == small_dimension_results
    assert [len(set(rows)) for rows in small_dimension_results] == [300, 180]


def test_group_totals_are_added_to_every_row_of_a_hot_key(spark):
    rows = [
        (row_id, "hot" if row_id % 3 else f"k{row_id % 200}") for row_id in range(900)
    ] + [(900, None), (901, None)]
    sizes = Counter(key for _, key in rows if key)
    result = groups.with_group_totals(
        make_df(spark, "id int, key string", rows),
        ["key"],
        {"n": count("*")},
        col("n") > 1,
        spread_by=["id"],
    )
    assert collect_rows(result) == [
        (row_id, key, sizes[key] if sizes[key] > 1 else None) for row_id, key in rows
    ]


@pytest.mark.parametrize(
    ("limit", "value", "hinted"),
    [("ROWS", 100, True), ("ROWS", 99, False), ("BYTES", 50, False)],
)
def test_lookup_tables_are_broadcast_only_within_the_limits(
    spark, monkeypatch, capsys, limit, value, hinted
):
    monkeypatch.setattr(groups, f"BROADCAST_{limit}", value)
    table = groups.materialize_lookup(spark.range(100))
    table.explain(extended=True)
    assert ("strategy=broadcast" in capsys.readouterr().out) == hinted
    assert table.count() == 100


@pytest.mark.parametrize("n", [0, 1, 12_345, 30_000])
def test_sample_exact_selects_rows_with_lowest_random_keys(spark, monkeypatch, n):
    monkeypatch.setattr(sampling, "RANKED_ROWS", 1)
    expected = (
        spark.range(30_000).orderBy(RandomColumns(["id"], 9).bits("sample")).limit(n)
    )
    assert collect_rows(
        sampling.sample_exact(spark.range(30_000, numPartitions=5), n, ["id"], seed=9)
    ) == collect_rows(expected)


def test_sample_sizes_are_exact_and_validated(spark):
    assert sampling.sample_fraction(spark.range(100), 0.29, ["id"]).count() == 29
    with pytest.raises(ValueError, match="11 of 10"):
        sampling.sample_exact(spark.range(10), 11, ["id"])


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    nodes = random.Random(4).sample(range(10_000), 700)
    chain = nodes[:300]
    star = nodes[300:690]
    cycle = nodes[690:699]
    singleton = nodes[699]
    edges = [
        *pairwise(chain),
        *[(star[0], leaf) for leaf in star],
        *pairwise([*cycle, *cycle]),
        (singleton, singleton),
    ]
    components = (
        connected_components(make_df(spark, "a int, b int", edges))
        .groupBy("component")
        .agg(collect_list("node"))
    )
    assert sorted(sorted(members) for _, members in components.collect()) == sorted(
        map(sorted, [chain, star, cycle, [singleton]])
    )


def test_as_of_join_never_looks_ahead_or_duplicates_rows(spark):
    events = make_df(
        spark,
        "key string, at int",
        [("a", 1), ("a", 2), ("a", 4), ("a", 4), ("a", 9), ("b", 5)],
    )
    history = make_df(
        spark,
        "key string, since int, x int",
        [("a", 2, 20), ("a", 2, 20), ("a", 5, None), ("c", 1, 1)],
    )
    assert collect_rows(as_of_join(events, history, ["key"], "at", "since")) == [
        ("a", 1, None, None),
        ("a", 2, 2, 20),
        ("a", 4, 2, 20),
        ("a", 4, 2, 20),
        ("a", 9, 5, None),
        ("b", 5, None, None),
    ]
