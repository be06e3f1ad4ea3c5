"""Tests for hot keys: rows with the same id and text that have more duplicates than one task should hold."""

from collections import Counter
from itertools import accumulate

import pytest

from tests.llm.corpora import documents
from tillworks.llm.documents import deduplicate_hot_keys, salt_hot_keys, with_doc_key
from tillworks.llm.line_dedup import find_repeated_lines
from tillworks.llm.packing import PackingConfig, pack_documents
from tillworks.llm.sharding import assign_shards
from tillworks.llm.substring_dedup import find_repeated_substrings
from tillworks.llm.token_files import read_token_files, write_token_files
from tillworks.llm.tokenizing import vocabulary_path

BATCH_ROWS_SETTING = "tillworks.llm.documents.LOT_ROWS"
ROWS = (
    [(7, "the same row")] * 62
    + [(None, None)] * 9
    + [(i, f"text {i}") for i in range(12)]
)


@pytest.fixture
def small_lots(monkeypatch):
    monkeypatch.setattr(BATCH_ROWS_SETTING, 4)


def test_salting_fills_all_buckets_except_the_last(spark, small_lots):
    rows = (
        salt_hot_keys(with_doc_key(documents(spark, ROWS, 3)))
        .select("doc_id", "text", "lot")
        .collect()
    )
    assert Counter(map(tuple, rows)) == Counter(
        (*row, i // 4) for row, count in Counter(ROWS).items() for i in range(count)
    )


def test_frequent_id_with_distinct_texts_uses_one_salt_bucket(spark, small_lots):
    rows = salt_hot_keys(
        with_doc_key(documents(spark, [(None, f"text {i}") for i in range(9)]))
    ).collect()
    assert [row.lot for row in rows] == [0] * 9


def test_deduplicates_only_keys_exceeding_bucket_size(spark, small_lots):
    rows = deduplicate_hot_keys(
        with_doc_key(documents(spark, ROWS + [(20, "few")] * 4))
    ).collect()
    assert Counter(row.text for row in rows) == {
        **{text: 1 for _, text in ROWS},
        "few": 4,
    }


@pytest.mark.parametrize("deduplicate", [find_repeated_lines, find_repeated_substrings])
def test_duplicate_rows_get_the_same_result(spark, small_lots, deduplicate):
    text = "The first of three lines.\nThe second of them.\nAnd here is the third."
    results = deduplicate(
        documents(spark, [(1, text)] * 6 + [(2, text)] * 5 + [(3, "other")])
    ).collect()
    assert Counter((row.doc_id, row.kept_text) for row in results) == {
        (1, text): 6,
        (2, ""): 5,
        (3, "other"): 1,
    }


def test_shard_assignment_is_independent_of_bucket_size(spark, monkeypatch):
    rows = [(*row, i // 2) for i, row in enumerate(ROWS)]

    def collect_assignments(rows: list[tuple]) -> list:
        docs = spark.createDataFrame(rows, "doc_id long, text string, lot long")
        return sorted(assign_shards(docs, 3).collect(), key=lambda row: row.position)

    unsalted = collect_assignments(rows)
    monkeypatch.setattr(BATCH_ROWS_SETTING, 4)
    assert collect_assignments(rows[::-1]) == unsalted


def test_hot_key_is_written_by_multiple_tasks(spark, small_lots, settings, tmp_path):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    write_token_files(
        documents(spark, ROWS), str(tmp_path), vocabulary_path("byte_bpe_50k.json"), 2
    )
    stored = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    assert [row.doc_id for row in stored] == [
        *range(7),
        *[7] * 63,
        *range(8, 12),
        *[None] * 9,
    ]
    assert [row.start for row in stored] == list(
        accumulate((row.n_tokens for row in stored[:-1]), initial=0)
    )
    assert len(list(tmp_path.glob(f"tokens-{7:019d}-*"))) >= 4


def test_hot_key_is_packed_into_multiple_blocks(spark, small_lots):
    packed_df = pack_documents(
        documents(spark, ROWS),
        vocabulary_path("word_bpe_49k.json"),
        1,
        PackingConfig(block_bytes=400),
    )
    pieces = [
        (piece.doc_id, row.sequence_id >> 32)
        for row in packed_df.collect()
        for piece in row.pieces
    ]
    assert Counter(doc_id for doc_id, _ in pieces) == Counter(
        doc_id for doc_id, _ in ROWS
    )
    assert len({block for doc_id, block in pieces if doc_id == 7}) >= 4
