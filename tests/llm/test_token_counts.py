"""Tests for unigram token counts against the SentencePiece and Hugging Face tokenizers encoders."""

import random
import struct

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    documents,
    generate_fuzz_texts,
    edge_case_rows,
    load_sample_rows,
    random_sentence,
    with_colliding_columns,
)
from tillworks.llm import queries
from tillworks.llm.token_counts import UnigramCounter, count_tokens
from tillworks.llm.tokenizing import read_vocabulary, vocabulary_path

MODEL = vocabulary_path("piece_bpe_32k.model")

# Appending this protobuf field to a model file overrides its model type to unigram.
UNIGRAM_TYPE_OVERRIDE = b"\x12\x02\x18\x01"


def build_reference_model(scores: dict[str, float], byte_fallback: bool) -> Unigram:
    reserved = ["\U0010fffd unknown", *(f"<0x{byte:02X}>" for byte in range(256))]
    return Unigram(
        [*((piece, min(scores.values())) for piece in reserved), *scores.items()],
        0,
        byte_fallback,
    )


def reference_token_counts(texts: list[str | None]) -> list[int]:
    model = SentencePieceProcessor(model_file=MODEL)
    normal_ids = [
        piece_id
        for piece_id in range(3, model.get_piece_size())
        if not model.is_byte(piece_id)
    ]
    unigram = build_reference_model(
        {
            model.id_to_piece(piece_id): model.get_score(piece_id)
            for piece_id in normal_ids
        },
        True,
    )
    return [len(unigram.tokenize(model.normalize(text or ""))) for text in texts]


@pytest.mark.parametrize("byte_fallback", [True, False])
@pytest.mark.parametrize("seed", range(8))
def test_ties_and_unknown_characters_match_tokenizers_library(seed, byte_fallback):
    # Synthetic vocabularies where most segmentations tie, and c and é appear only inside longer pieces.
    rng = random.Random(seed)
    pieces = [
        "a",
        "b",
        " ",
        *("".join(rng.choices("aabbcé", k=rng.randint(2, 5))) for _ in range(30)),
    ]
    scores = {
        piece: -float(len(piece) + rng.choice([0, 0, 0, 1, 9])) for piece in pieces
    }
    texts = [
        "".join(rng.choices("aaaabbbbcé 😀", k=rng.randrange(40))) for _ in range(500)
    ]
    model = build_reference_model(scores, byte_fallback)
    counts = UnigramCounter(scores, byte_fallback).count(pa.array(texts))
    assert counts.tolist() == [len(model.tokenize(text)) for text in texts]


def test_ties_are_broken_by_longest_last_piece():
    scores = {"a": -1.0, "b": -1.0, "d": -1.0, "cd": -2.0, "abc": -3.0}
    assert UnigramCounter(scores, byte_fallback=False).count(
        pa.array(["abcd"])
    ).tolist() == [3]


def test_counts_match_sentencepiece_unigram_encoder(spark, tmp_path):
    rng = random.Random(1)
    texts = [
        *(random_sentence(rng) for _ in range(200)),
        *generate_fuzz_texts(1000),
        "<s> <unk> <0x41>",
    ]
    # SentencePiece sums in float32, so this model's -1e9 score for a single space would round away all later scores.
    patched_proto = read_vocabulary(MODEL).replace(
        struct.pack("<f", -1e9), struct.pack("<f", -4e4)
    )
    (tmp_path / "unigram.model").write_bytes(patched_proto + UNIGRAM_TYPE_OVERRIDE)
    model = SentencePieceProcessor(model_proto=patched_proto + UNIGRAM_TYPE_OVERRIDE)
    results = count_tokens(
        documents(spark, list(enumerate(texts))), str(tmp_path / "unigram.model")
    ).collect()
    assert [row.n_tokens for row in results] == [
        len(model.encode(row.text)) for row in results
    ]


def test_edge_case_counts_match_reference(spark):
    rows = [
        (doc_id, text) for doc_id, text in edge_case_rows() if "<0x" not in (text or "")
    ]
    results = count_tokens(
        with_colliding_columns(documents(spark, rows), "n_tokens"), MODEL
    ).collect()
    assert len(results) == len(rows)
    assert [row.n_tokens for row in results] == reference_token_counts(
        [row.text for row in results]
    )
    assert_colliding_columns_preserved(results)


def test_unigram_token_counts_query_matches_reference(spark, small_dir):
    doc_ids, texts = zip(*load_sample_rows(small_dir))
    expected = zip(
        doc_ids, reference_token_counts(texts), (len(text.encode()) for text in texts)
    )
    assert sorted(queries.unigram_token_counts(spark, small_dir).collect()) == list(
        expected
    )
