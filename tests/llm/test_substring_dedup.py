"""Tests for the run-length index and substring deduplication against brute-force references."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    documents,
    edge_case_rows,
    reference_substring_dedup,
    random_prose,
    load_sample_rows,
    random_sentence,
    remove_chars_in_spans,
    with_colliding_columns,
)
from tillworks.llm import queries
from tillworks.llm.arrays import flatten_bytes
from tillworks.llm.documents import with_doc_key
from tillworks.llm.passages import find_shared_passages
from tillworks.llm.run_index import (
    RunIndex,
    ConcatenatedText,
    match_earlier,
    build_suffix_array,
)
from tillworks.llm.substring_dedup import TaskSizeLimits, find_repeated_substrings


def make_text(strings: list[bytes]) -> ConcatenatedText:
    return ConcatenatedText(*flatten_bytes(pa.array(strings)))


def make_run_index(text: ConcatenatedText, num_strings: int) -> RunIndex:
    suffixes = build_suffix_array(text)
    suffixes = suffixes[text.owners[suffixes] < num_strings]
    return RunIndex(text, suffixes, np.zeros(len(suffixes)))


@pytest.mark.parametrize("seed", range(10))
def test_matching_statistics_match_brute_force(seed):
    rng = random.Random(seed)
    indexed = [
        bytes(rng.choices(b"ab\x00\xff", [9, 9, 1, 1], k=rng.randint(1, 60)))
        for _ in range(5)
    ]
    query_strings = [
        bytes(rng.choices(b"abc\x00", [9, 9, 1, 1], k=rng.randint(1, 60)))
        for _ in range(5)
    ] + indexed[:1]
    text = make_text(indexed + query_strings)
    statistics = np.zeros(len(text.letters), int)
    for positions, match_lengths in make_run_index(text, 5).matching_statistics(
        np.arange(5, 11), np.zeros(6), 9
    ):
        statistics[positions] = match_lengths
    expected = [
        max(
            n
            for n in range(min(9, len(query) - pos) + 1)
            if any(query[pos : pos + n] in other for other in indexed)
        )
        for query in query_strings
        for pos in range(len(query) + 1)
    ]
    assert statistics[-len(expected) :].tolist() == expected


def test_duplicates_do_not_increase_run_count():
    passage = random_sentence(random.Random(1), 40).encode()
    assert (
        make_run_index(make_text([passage] * 200), 200).n_runs
        == make_run_index(make_text([passage]), 1).n_runs
    )


@pytest.mark.parametrize("seed", range(5))
def test_matches_only_lower_ranks_in_the_same_group(seed):
    rng = random.Random(seed)
    doc_keys = [
        (group, rank) for group in range(4) for rank in range(rng.randint(1, 11))
    ]
    string_keys = [key for key in doc_keys for _ in range(rng.randint(1, 2))]
    strings = [bytes(rng.choices(b"ab", k=rng.randint(7, 25))) for _ in string_keys]
    expected = [
        pos + 7 <= len(string)
        and any(
            string[pos : pos + 7] in other
            for (g, r), other in zip(string_keys, strings)
            if g == group and r < rank
        )
        for (group, rank), string in zip(string_keys, strings)
        for pos in range(len(string) + 1)
    ]
    assert (
        match_earlier(make_text(strings), *np.array(string_keys).T, 7).tolist()
        == expected
    )


def repetitive_rows() -> list[tuple]:
    """Build rows with edge cases, exact and near duplicates, a frequent passage and matches at the length threshold."""
    rng = random.Random(7)
    original = random_prose(rng, 25)
    passage = random_sentence(rng, 20)
    unique = "".join(rng.choices("ABCDEFGH", k=120))
    near_duplicates = [
        original[:pos] + "É" + original[pos + 3 :]
        for pos in rng.sample(range(len(original)), 15)
    ]
    with_passage = [
        f"{random_sentence(rng, 3)} {passage} {random_sentence(rng, 3)}"
        for _ in range(40)
    ]
    boundary_cases = [
        unique,
        f"<{unique[:49]}>",
        f"<{unique[60:110]}>",
        unique[30:55],
        unique[55:80],
    ]
    multibyte_cases = [f"é{unique[::-1]}é", f"©{unique[::-1]}è"]
    texts = (
        [original] * 10
        + near_duplicates
        + with_passage
        + ["a" * 70, "\0" * 60, "\0" * 55, random_sentence(rng, 15) * 3]
    )
    rng.shuffle(texts)
    duplicate_id_rows = [
        (5, passage[::-1] + "x"),
        (5, passage[::-1] + "y"),
        (None, passage),
    ]
    return (
        edge_case_rows()
        + list(enumerate(boundary_cases + multibyte_cases + texts, start=100))
        + duplicate_id_rows
    )


@pytest.mark.parametrize(
    ("length", "sizes"),
    [
        (50, TaskSizeLimits()),
        (50, TaskSizeLimits(block_bytes=20_000, index_bytes=6000, route_docs=3)),
        (11, TaskSizeLimits(block_bytes=80_000, index_bytes=30_000, route_docs=30)),
    ],
)
def test_dedup_matches_reference_regardless_of_task_size(spark, length, sizes):
    rows = repetitive_rows()
    results = find_repeated_substrings(
        with_colliding_columns(documents(spark, rows), "n_bytes"), length, sizes
    ).collect()
    expected = reference_substring_dedup(rows, length)
    assert len(results) == len(rows)
    assert_colliding_columns_preserved(results)
    for row in results:
        kept_bytes, spans = expected[row.doc_id, row.text]
        assert (row.kept_bytes, row.removed_spans, row.n_bytes - row.n_removed) == (
            kept_bytes,
            spans,
            len(kept_bytes),
        )
        assert row.kept_text == (row.text and remove_chars_in_spans(row.text, spans))


def test_shared_passages_exclude_unique_text_and_split_hot_routes(spark):
    rng = random.Random(8)
    passage = random_sentence(rng, 20)
    rows = [
        (doc_id, (passage if doc_id % 3 == 0 else "") + rng.randbytes(100).hex())
        for doc_id in range(600)
    ]
    passages = find_shared_passages(
        with_doc_key(documents(spark, rows)), 50, block_bytes=50_000, route_docs=20
    ).toPandas()
    assert set(passages.place) == set(range(0, 600, 3))
    assert passages.groupby("route").place.nunique().max() <= 40


def test_deduplicated_substrings_query_matches_brute_force(spark, small_dir):
    expected = reference_substring_dedup(load_sample_rows(small_dir))
    assert sorted(queries.deduplicated_substrings(spark, small_dir).collect()) == [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (kept_bytes, spans) in expected.items()
    ]
