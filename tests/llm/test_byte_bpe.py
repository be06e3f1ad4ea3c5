"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import base64
import hashlib
import random
import sys
from collections.abc import Iterable
from itertools import batched

import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    documents,
    generate_fuzz_texts,
    edge_case_rows,
    load_sample_rows,
    with_colliding_columns,
)
from tillworks.llm import byte_bpe, queries
from tillworks.llm.byte_bpe import SPLIT_PATTERN, BytePairEncoder
from tillworks.llm.tokenizing import read_vocabulary, vocabulary_path

RANK_FILE_PATH = vocabulary_path("byte_bpe_50k.tiktoken")


def library(rank_file: bytes, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, rank_file.splitlines())
    }
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def as_rank_file(tokens: Iterable[bytes]) -> bytes:
    return b"\n".join(
        b"%s %d" % (base64.b64encode(token), rank) for rank, token in enumerate(tokens)
    )


def assert_same_ids(
    rank_file: bytes, texts: list[str], pattern: str = SPLIT_PATTERN
) -> None:
    expected = list(map(library(rank_file, pattern).encode_ordinary, texts))
    assert (
        BytePairEncoder(rank_file, pattern).encode(pa.array(texts)).to_pylist()
        == expected
    )


@pytest.mark.parametrize(
    "file_name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_tiktoken_across_piece_lengths(file_name):
    rng = random.Random(3)
    lengths = [*range(1, 70), 128, 129, 512, 513, 20_000]
    pieces = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in ("a", "etaoin", "-=", "é你")
        for length in lengths
    ]
    assert_same_ids(
        read_vocabulary(vocabulary_path(file_name)),
        [*pieces, *generate_fuzz_texts(3000)],
    )


@pytest.mark.parametrize("seed", range(5))
def test_merge_order_matches_tiktoken_for_random_vocabularies(seed):
    # Synthetic vocabularies where a token can rank before its parts, or be reachable only by a whole-piece match.
    rng = random.Random(seed)
    multibyte_tokens = dict.fromkeys(
        "".join(rng.choices("ab", k=rng.randint(2, 6))).encode() for _ in range(40)
    )
    rank_file = as_rank_file(
        [*(bytes([byte]) for byte in range(256)), *multibyte_tokens]
    )
    texts = [
        "".join(rng.choices("ab", k=length))
        for length in [*range(40), 500, 900]
        for _ in range(5)
    ]
    assert_same_ids(rank_file, texts, r"\S+")


def test_pretokenization_matches_tiktoken_for_all_assigned_characters():
    # This synthetic vocabulary merges any byte with a following "a" or "1", so a wrong split changes the token IDs.
    tokens = dict.fromkeys(
        bytes([byte]) + suffix for suffix in (b"", b"a", b"1") for byte in range(256)
    )
    chars = regex.findall(
        r"[^\p{Cn}\p{Co}\p{Cs}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    texts = [
        "".join(f"{char}a{char}1" for char in batch) for batch in batched(chars, 16)
    ]
    assert_same_ids(as_rank_file(tokens), texts)


def test_edge_case_rows_round_trip(spark):
    rows = edge_case_rows()
    docs = with_colliding_columns(documents(spark, rows), "token_ids", "decoded")
    results = byte_bpe.decode(
        byte_bpe.encode(docs, RANK_FILE_PATH), RANK_FILE_PATH
    ).collect()
    encoding = library(read_vocabulary(RANK_FILE_PATH))
    assert len(results) == len(rows)
    assert_colliding_columns_preserved(results)
    for row in results:
        assert (row.token_ids, row.decoded) == (
            encoding.encode_ordinary(row.text or ""),
            (row.text or "").encode(),
        )


def test_invalid_utf8_becomes_replacement_character(spark):
    # Synthetic input with a deliberately invalid UTF-8 byte.
    docs = spark.range(1).select(lit(b"a\xffb").cast("string").alias("text"))
    assert (
        byte_bpe.decode(byte_bpe.encode(docs, RANK_FILE_PATH), RANK_FILE_PATH)
        .select("decoded")
        .first()[0]
        == "a�b".encode()
    )


def test_decode_treats_null_as_empty_and_raises_on_unknown_id(spark):
    assert (
        byte_bpe.decode(
            spark.sql("SELECT NULL::ARRAY<INT> AS token_ids"), RANK_FILE_PATH
        )
        .first()
        .decoded
        == b""
    )
    with pytest.raises(PythonException):
        byte_bpe.decode(
            spark.sql("SELECT array(1, 60000) AS token_ids"), RANK_FILE_PATH
        ).collect()


def test_round_trip_query_returns_token_id_and_text_hashes(spark, small_dir):
    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    encoding = library(read_vocabulary(RANK_FILE_PATH))
    encoded = [
        (doc_id, text, encoding.encode_ordinary(text))
        for doc_id, text in load_sample_rows(small_dir)
    ]
    assert sorted(queries.bpe_round_trip(spark, small_dir).collect()) == [
        (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(text))
        for doc_id, text, ids in encoded
    ]
