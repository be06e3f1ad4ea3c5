"""Tests for SimHash fingerprints, near-duplicate pairs and clusters against an all-pairs reference."""

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    documents,
    edge_case_rows,
    reference_clusters,
    reference_simhash,
    random_prose,
    load_sample_rows,
    with_colliding_columns,
)
from tests.support import make_df
from tillworks.llm import queries
from tillworks.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_classes,
    find_near_pairs,
    with_fingerprints,
)


@pytest.mark.parametrize("shingle_words", [1, 3])
def test_edge_case_fingerprints_match_reference(spark, shingle_words):
    rows = edge_case_rows() + [
        (1, "two shingles always tie"),
        (2, "TWO\tshingles  Always\ntie"),
    ]
    results = with_fingerprints(documents(spark, rows), shingle_words).collect()
    assert len(results) == len(rows)
    assert all(
        row.fingerprint % 2**64 == reference_simhash(row.text, shingle_words)
        for row in results
    )


@pytest.mark.parametrize(
    ("distance", "crowded"), [(0, 1024), (1, 2), (2, 1024), (2, 3), (3, 25)]
)
def test_finds_all_near_pairs_in_small_and_oversized_buckets(spark, distance, crowded):
    rng = random.Random(distance)
    centers = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(3))]
    bits = [0, 1, 7, 30, 31, 32, 33, 50, 62, 63]
    fingerprints = {
        center ^ sum(1 << bit for bit in rng.sample(bits, rng.randrange(5)))
        for center in centers
        for _ in range(150)
    }
    df = make_df(
        spark,
        "fingerprint long",
        [((value + 2**63) % 2**64 - 2**63,) for value in fingerprints],
    )
    pairs = {
        frozenset((a % 2**64, b % 2**64))
        for a, b in find_near_pairs(df, distance, crowded).collect()
    }
    assert pairs == {
        frozenset((a, b))
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= distance
    }


def near_duplicate_chain() -> list[tuple]:
    """Build rows by editing one word at a time, so the first and last texts are only connected transitively."""
    rng = random.Random(9)
    words = random_prose(rng, 100).split(" ")
    texts = []
    for step in range(50):
        words[rng.randrange(len(words))] = f"edit{step}"
        texts.append(" ".join(words))
    return list(zip(rng.sample(range(100, 200), 50), texts))


def test_clusters_include_transitive_near_duplicates(spark):
    rows = [
        row for row in edge_case_rows() if row[0] is not None
    ] + near_duplicate_chain()
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    component_ids = reference_clusters(fingerprints)
    docs = with_colliding_columns(
        documents(spark, [*rows, (None, ""), (None, "all alone")]),
        "fingerprint",
        "component_id",
    )
    results = near_duplicate_classes(docs).collect()
    assert len(results) == len(rows) + 2
    assert all(
        row.component_id == component_ids.get(row.fingerprint % 2**64)
        for row in results
    )
    assert any(
        component_ids[a] == component_ids[b] and (a ^ b).bit_count() > 2
        for a, b in combinations(component_ids, 2)
    )


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    rows = [
        (5, "A b c"),
        (3, "a B  c"),
        (3, "a B  c"),
        (None, "a b c"),
        (8, None),
        (9, " "),
        (None, "other"),
    ]
    docs = with_colliding_columns(documents(spark, rows), "fingerprint").withColumn(
        "source", lit(None).cast("string")
    )
    deduplicated_df = drop_near_duplicates(docs)
    results = deduplicated_df.collect()
    assert deduplicated_df.dtypes == docs.dtypes and len(results) == 3
    assert {(row.doc_id, row.text) for row in results} == {
        (3, "a B  c"),
        (8, None),
        (None, "other"),
    }
    assert_colliding_columns_preserved(results)


def test_simhash_classes_query_matches_brute_force(spark, small_dir):
    fingerprints = [
        (doc_id, reference_simhash(text))
        for doc_id, text in load_sample_rows(small_dir)
    ]
    component_ids = reference_clusters(fingerprints)
    expected = [
        (doc_id, f"{value:016x}", component_ids[value])
        for doc_id, value in fingerprints
    ]
    assert sorted(queries.simhash_classes(spark, small_dir).collect()) == expected
