"""Tests for the per-word encoder and its helpers, using the tokenizers library as a reference."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.corpora import generate_fuzz_texts, reference_token_ids, edge_case_rows
from tillworks.llm.arrays import MemoizedMapper, chunk_by_size
from tillworks.llm.tokenizing import (
    TextEncoder,
    split_at_word_boundaries,
    read_vocabulary,
    vocabulary_path,
)


def encode_texts(encoder: TextEncoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts), 7)
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("file_name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(file_name):
    encoder = TextEncoder(read_vocabulary(vocabulary_path(file_name)))
    latin_texts = [f"{char} x{char}{char} {char}Ab." for char in map(chr, range(0x400))]
    for texts in (
        [text or "" for _, text in edge_case_rows()],
        generate_fuzz_texts(4000),
        latin_texts,
        [""],
    ):
        assert encode_texts(encoder, texts) == reference_token_ids(file_name, texts, 7)


def test_unsupported_pre_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    texts = generate_fuzz_texts(200)
    expected = [[*tokenizer.encode(text).ids, 7] for text in texts]
    tokenizer.enable_truncation(3)
    assert encode_texts(TextEncoder(tokenizer.to_str().encode()), texts) == expected


def test_splits_after_words_but_not_within_whitespace():
    words, offsets = split_at_word_boundaries(
        pa.array(["skipped", "Café  au lait, 3.5\n\nx", "", "\xa0 y"])[1:]
    )
    assert words.to_pylist() == [
        "Café",
        "  au",
        " lait",
        ",",
        " 3.5",
        "\n\nx",
        "\xa0 y",
    ]
    assert offsets.tolist() == [0, 6, 6, 7]


@pytest.mark.parametrize(
    ("max_bytes", "computed"),
    [(1000, ["a", "bb", "ccc"]), (1, ["a", "bb", "ccc", "a", "a"])],
)
def test_memoized_mapper_computes_each_string_once_until_cache_is_full(
    max_bytes, computed
):
    cache_misses = []

    def compute_lengths(strings: pa.Array) -> pa.Array:
        cache_misses.extend(strings.to_pylist())
        return pc.utf8_length(strings)

    mapper = MemoizedMapper(compute_lengths, max_bytes)
    results = [
        mapper(pa.array(strings)).to_pylist()
        for strings in (["a", "bb", "a"], ["ccc", "a"], ["a"])
    ]
    assert results == [[1, 2, 1], [3, 1], [1]] and cache_misses == computed


def test_chunks_stay_within_size_limit_unless_one_row_exceeds_it():
    assert list(chunk_by_size(np.array([4, 6, 1, 50, 0, 3]), 10)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 4),
        slice(4, 6),
    ]
