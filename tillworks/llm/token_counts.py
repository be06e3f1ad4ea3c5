"""Count the tokens of a unigram tokenizer without materializing them.

An Aho-Corasick automaton finds every vocabulary piece in a text. For each position, the Viterbi recursion keeps only
the best path's score and piece count, so no lattice or backtracking is needed. Texts are first split at boundaries
that no piece can span, and each distinct segment is counted once. No shuffle is required.
"""

import functools
import math
from collections.abc import Mapping
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tillworks.llm.arrays import MemoizedMapper, flatten_bytes, row_sums
from tillworks.llm.documents import sanitized_text
from tillworks.llm.tasks import apply_in_chunks
from tillworks.llm.tokenizing import split_texts, read_vocabulary

# SentencePiece's penalty for an unknown character (relative to the lowest piece score) and its whitespace marker.
_UNKNOWN_PENALTY = 10.0
_SPACE_MARK = "▁"


class UnigramCounter:
    """Counts the pieces in the best segmentation, exactly matching the ``tokenizers`` library's Unigram model.

    Ties go to the path with the longest last piece. An out-of-vocabulary character may be consumed as unknown. With
    ``byte_fallback`` it counts as one token per UTF-8 byte; otherwise, a run of unknowns counts as one token.
    SentencePiece follows the same rules but sums in single precision, so it can differ once a text's score is very large.
    """

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool):
        self._byte_fallback = byte_fallback
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._automaton = ahocorasick.Automaton()
        # Split only before known characters, so that runs of unknown characters stay intact.
        self._can_cut = np.zeros((256, 256), bool)
        self._can_cut[:, [byte for byte in range(128) if chr(byte) in scores]] = True
        byte_pairs = set()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score))
            byte_pairs.update(zip(piece.encode(), piece.encode()[1:]))
        for pair in byte_pairs:
            self._can_cut[pair] = False
        self._automaton.make_automaton()
        self._memo = MemoizedMapper(self._count_each)

    def _viterbi(self, text: str) -> int:
        # Entry i describes the best path that ends with character i. The last entry, -1, is the empty path.
        best_scores = [-math.inf] * len(text) + [0.0]
        counts = [0] * (len(text) + 1)
        cursor, last_unknown = 0, None
        # Matches are ordered by end position, longest first. The sentinel only finalizes characters after the last piece.
        for end, (length, score) in chain(
            self._automaton.iter(text), [(len(text), (1, -math.inf))]
        ):
            while cursor < end:
                if (
                    path_score := best_scores[cursor - 1] + self._unknown_score
                ) > best_scores[cursor]:
                    n_added = (
                        len(text[cursor].encode())
                        if self._byte_fallback
                        else last_unknown != cursor - 1
                    )
                    best_scores[cursor], counts[cursor], last_unknown = (
                        path_score,
                        counts[cursor - 1] + n_added,
                        cursor,
                    )
                cursor += 1
            if (path_score := best_scores[end - length] + score) > best_scores[end]:
                best_scores[end], counts[end] = path_score, counts[end - length] + 1
            if length == 1:
                cursor += 1
        return counts[len(text) - 1]

    def _count_each(self, segments: pa.Array) -> pa.Array:
        return pa.array(
            np.fromiter(
                map(self._viterbi, segments.to_numpy(zero_copy_only=False)), np.int32
            )
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        data, offsets = flatten_bytes(texts)
        segments, segment_offsets = split_texts(
            data, offsets, np.flatnonzero(self._can_cut[data[:-1], data[1:]]) + 1
        )
        return row_sums(self._memo(segments).to_numpy(), segment_offsets)


@functools.lru_cache(maxsize=1)
def _load_model(model_file: bytes) -> tuple[SentencePieceProcessor, UnigramCounter]:
    model = SentencePieceProcessor(model_proto=model_file)
    piece_ids = range(model.get_piece_size())
    reserved_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    scores = {
        model.id_to_piece(piece_id).replace(_SPACE_MARK, " "): model.get_score(piece_id)
        for piece_id in piece_ids
        if not any(check(piece_id) for check in reserved_checks)
    }
    return model, UnigramCounter(
        scores, byte_fallback=any(map(model.is_byte, piece_ids))
    )


def _count_batch_tokens(model_file: bytes, texts: pa.Array) -> pa.Array:
    model, counter = _load_model(model_file)
    normalized = [
        model.normalize(text).replace(_SPACE_MARK, " ") for text in texts.to_pylist()
    ]
    return pa.array(counter.count(pa.array(normalized, pa.string())))


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Add or replace ``n_tokens``, the token count of the full ``text`` under SentencePiece unigram segmentation.

    The model file supplies the normalizer, the pieces and their scores. A BPE model is read the same way, so its
    counts are those of a unigram tokenizer with that vocabulary and do not reflect its merges.

    A null or empty text has zero tokens. Rows are counted independently, so duplicate rows, null ids and other columns
    pass through, and empty input produces empty output.
    """
    model_file = read_vocabulary(model_path)
    counts = apply_in_chunks(
        docs.sparkSession,
        lambda texts: _count_batch_tokens(model_file, texts),
        sanitized_text(),
        "long",
    )
    return docs.withColumn("n_tokens", counts)
