"""Tests for line deduplication against handwritten cases, a brute-force implementation and reference SQL."""

import random

import pytest

from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    documents,
    edge_case_rows,
    reference_line_dedup,
    with_colliding_columns,
)
from tests.support import assert_matches_sql
from tillworks.llm import queries
from tillworks.llm.line_dedup import find_repeated_lines, remove_repeated_lines
from tillworks.sql_statements import load_statement


def test_removes_duplicate_windows_and_keeps_shorter_repeats(spark):
    cases = [
        ("a\nb\nc\nd", "a\nb\nc\nd"),
        ("x\na\nb\nc\nd\ny", "x\ny"),
        ("a\nb\nz\nc\nd", "a\nb\nz\nc\nd"),
        ("p\n\nb\n \nc\n\nd\n", "p\n\n"),
        ("r\nr\nr\nr\nr", "r"),
        ("ab\n\nc\nd", "ab\n\nc\nd"),
        (" ", " "),
        (None, None),
    ]
    docs = documents(spark, [*enumerate(text for text, _ in cases), (99, "a\nb\nc\n")])
    assert sorted(remove_repeated_lines(docs).collect()) == list(
        enumerate(expected for _, expected in cases)
    )


@pytest.mark.parametrize("size", [2, 3])
def test_matches_brute_force_on_edge_cases(spark, size):
    rng = random.Random(size)
    lines = [*"abcdefghij", "", " ", "a\r", "é"]
    rows = edge_case_rows() + [
        (i, "\n".join(rng.choices(lines, k=rng.randrange(25)))) for i in range(100, 250)
    ]
    results = find_repeated_lines(
        with_colliding_columns(documents(spark, rows), "kept_text"), size
    ).collect()
    expected = reference_line_dedup(rows, size)
    assert len(results) == len(rows)
    assert_colliding_columns_preserved(results)
    for row in results:
        assert (row.kept_text, row.removed_spans) == expected[row.doc_id, row.text]
        assert row.n_removed_lines == sum(
            end - start for start, end in row.removed_spans
        )


def test_query_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(
        queries.deduplicated_lines(spark, medium_dir),
        load_statement("deduplicated_lines"),
        medium_dir,
    )
