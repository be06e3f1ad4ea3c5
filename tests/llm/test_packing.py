"""Tests for bounded-space best-fit packing against a linear scan, and for packed sequences against the tokenizer."""

import random
from collections import Counter
from itertools import accumulate

import pytest

from tests.llm.corpora import (
    assert_valid_packing,
    documents,
    expected_pieces,
    edge_case_rows,
    load_sample_rows,
    with_colliding_columns,
)
from tillworks.llm import queries
from tillworks.llm.packing import PackingConfig, pack_best_fit, pack_documents
from tillworks.llm.tokenizing import vocabulary_path

VOCABULARY = "word_bpe_49k.json"


def reference_best_fit(
    sizes: list[int], capacity: int, max_open_bins: int
) -> list[int]:
    """Run best-fit packing with a linear scan and return the bin loads in closing order."""
    open_loads, closed_loads = [], []
    for size in sizes:
        load = max((load for load in open_loads if load + size <= capacity), default=0)
        if load:
            open_loads.remove(load)
        if load + size == capacity:
            closed_loads.append(capacity)
            continue
        if len(open_loads) == max_open_bins:
            closed_loads.append(open_loads.pop())
        open_loads = sorted([*open_loads, load + size])
    return closed_loads + open_loads[::-1]


@pytest.mark.parametrize("open_bins", [1, 3, 1000])
def test_bitset_bin_selection_matches_linear_scan(open_bins):
    rng = random.Random(open_bins)
    sizes = [rng.randint(1, 100) for _ in range(2000)]
    bins = pack_best_fit(map(range, sizes), 100, open_bins)
    assert [sum(map(len, items)) for items in bins] == reference_best_fit(
        sizes, 100, open_bins
    )


def test_fullest_bin_closes_first():
    bins = pack_best_fit(map(range, [6, 8, 7, 2, 4]), capacity=10, open_bins=2)
    assert [list(map(len, items)) for items in bins] == [[8], [6, 4], [7, 2]]


def test_packing_is_lossless_and_independent_of_row_order_and_partitioning(spark):
    rows = edge_case_rows() + [
        (n_words, "word " * n_words) for n_words in (62, 63, 64, 127)
    ]
    config = PackingConfig(capacity=64, open_bins=3, lookahead=5, block_bytes=50_000)

    def pack_rows(rows: list[tuple], n_partitions: int) -> list:
        docs = with_colliding_columns(documents(spark, rows, n_partitions), "tokens")
        return sorted(
            pack_documents(docs, vocabulary_path(VOCABULARY), 1, config).collect()
        )

    sequences = pack_rows(rows, 1)
    actual_pieces = Counter()
    assert sequences == pack_rows(rows[::-1], 4)
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    for _, n_tokens, tokens, pieces in sequences:
        *offsets, total = accumulate((piece.length for piece in pieces), initial=0)
        assert [
            piece.offset for piece in pieces
        ] == offsets and total == n_tokens == len(tokens) // 4 <= 64
        actual_pieces.update(
            (*piece[:3], tokens[4 * piece.offset :][: 4 * piece.length])
            for piece in pieces
        )
    assert actual_pieces == Counter(expected_pieces(rows, 64))


def test_query_packing_overhead_is_within_one_percent(spark, medium_dir):
    assert_valid_packing(
        queries.packed_pieces(spark, medium_dir).collect(), load_sample_rows(medium_dir)
    )
