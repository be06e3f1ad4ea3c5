"""Byte-level BPE encoding and decoding with a ``.tiktoken`` rank file.

Text is pre-tokenized with a regex, and each piece is merged independently. Pieces of similar length are batched as
rows of a padded matrix. Each step merges every row's leftmost lowest-rank pair, shrinks the matrix by one column and
drops finished rows. Only the two pairs next to a merge are looked up again in the pair hash table. There is no shuffle.
"""

import base64
import functools
import heapq
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillworks.llm.arrays import (
    MemoizedMapper,
    to_binary_array,
    to_list_array,
    flatten_bytes,
    concat_lists,
    list_offsets,
    lengths_to_offsets,
    expand_ranges,
)
from tillworks.llm.documents import sanitized_text
from tillworks.llm.tasks import apply_in_chunks
from tillworks.llm.tokenizing import split_at_word_boundaries, read_vocabulary

# Pre-tokenization pattern for GPT-2 style vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16. The regex module recognizes them, but tiktoken treats them as unassigned.
_RECENT_CHARACTERS = regex.compile(
    "[՘֋֌࢏౜೜₏₝-₟꟎꟏꟒꟔꟝꟢꟱꭬꭭"
    "\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    "\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    "\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    "\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    "\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    "\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4"
    "\U0001e6fe\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    "\U0003d000-\U0003fc3f]"
)
_NONCHARACTER = "￿"

# Maximum piece length per bucket. Matrix merging is quadratic in piece length, so longer pieces use a heap.
_WIDTHS = (4, 8, 12, 16, 24, 32, 64, 128, 256, 512)

# Sentinel for padding, and for the rank of a pair that is not in the vocabulary.
_NO_MERGE = np.iinfo(np.int32).max
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class _MergeTable:
    """An open-addressing hash table that maps a pair of adjacent tokens to their merged token."""

    def __init__(self, ranks: dict[bytes, int]):
        splits = (
            (ranks[token[:i]], ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        )
        left, right, merged = np.fromiter(splits, (np.int64, 3)).T
        self._bits = len(merged).bit_length() + 2
        self._keys = np.full(1 << self._bits, -1)
        self._merged = np.full(1 << self._bits, _NO_MERGE, np.int32)
        keys, slots = self._hash(left, right)
        for key, slot, rank in zip(keys.tolist(), slots.tolist(), merged.tolist()):
            while self._keys[slot] >= 0:
                slot = (slot + 1) % len(self._keys)
            self._keys[slot], self._merged[slot] = key, rank

    def _hash(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = left.astype(np.int64) << 32 | right
        return keys, (
            keys.view(np.uint64) * _GOLDEN_RATIO >> np.uint64(64 - self._bits)
        ).view(np.int64)

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or ``_NO_MERGE`` if it has none."""
        keys, slots = self._hash(left, right)
        stored_keys = self._keys[slots]
        collisions = np.flatnonzero((stored_keys != keys) & (stored_keys >= 0))
        while len(collisions):
            slots[collisions] = (slots[collisions] + 1) % len(self._keys)
            stored_keys = self._keys[slots[collisions]]
            collisions = collisions[
                (stored_keys != keys[collisions]) & (stored_keys >= 0)
            ]
        return self._merged[slots]


def _parse_ranks(rank_file: bytes) -> dict[bytes, int]:
    entries = (line.split() for line in rank_file.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in entries}


@functools.lru_cache(maxsize=1)
def _token_bytes(rank_file: bytes) -> pa.Array:
    """Return the token bytes indexed by id, with null for ids missing from the rank file."""
    tokens = {rank: token for token, rank in _parse_ranks(rank_file).items()}
    return pa.array([tokens.get(rank) for rank in range(max(tokens) + 1)], pa.binary())


class BytePairEncoder:
    """A BPE encoder that matches tiktoken's ``encode_ordinary``, including its Unicode 16 letter and digit classes."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        self._ranks = _parse_ranks(rank_file)
        self._tokens = _token_bytes(rank_file)
        self._byte_ids = np.array(
            [self._ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs = _MergeTable(self._ranks)
        self._pattern = regex.compile(pattern)
        self._memo = MemoizedMapper(self._encode_each)

    def _merge_rows(self, tokens: np.ndarray) -> np.ndarray:
        """Apply BPE merges to each matrix row until no mergeable pair remains. The last column must be padding."""
        merged = np.full_like(tokens, _NO_MERGE)
        rows = np.arange(len(tokens))
        width = tokens.shape[1]
        ranks = self._pairs.lookup(tokens.ravel(), np.roll(tokens.ravel(), -1)).reshape(
            tokens.shape
        )
        while len(rows):
            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(rows)), merge_pos]
            active = min_ranks != _NO_MERGE
            merged[rows[~active], :width] = tokens[~active]
            keep_mask = active[:, None] & (np.arange(width) != merge_pos[:, None] + 1)
            rows = rows[active]
            merge_pos = merge_pos[active]
            min_ranks = min_ranks[active]
            width = width - 1
            tokens = tokens[keep_mask].reshape(len(rows), width)
            ranks = ranks[keep_mask].reshape(len(rows), width)
            row_idx = np.arange(len(rows))
            tokens[row_idx, merge_pos] = min_ranks
            ranks[row_idx, merge_pos] = self._pairs.lookup(
                min_ranks, tokens[row_idx, merge_pos + 1]
            )
            # For a merge in the first column, index -1 wraps around to the padding column.
            ranks[row_idx, merge_pos - 1] = self._pairs.lookup(
                tokens[row_idx, merge_pos - 1], min_ranks
            )
        return merged

    def _merge_long(self, piece: bytes) -> list[int]:
        """Merge one long piece in O(n log n) using a heap, in the same merge order as ``_merge_rows``."""
        size = len(piece)
        ends = list(range(1, size + 2))
        prev_starts = list(range(-1, size))
        heap = []

        def push_candidate(start: int) -> None:
            if (
                start >= 0
                and (end := ends[ends[start]]) <= size
                and piece[start:end] in self._ranks
            ):
                heapq.heappush(heap, (self._ranks[piece[start:end]], start, end))

        for start in range(size):
            push_candidate(start)
        while heap:
            _, start, end = heapq.heappop(heap)
            if (middle := ends[start]) and ends[middle] == end:
                ends[start], ends[middle], prev_starts[end] = end, 0, start
                push_candidate(start)
                push_candidate(prev_starts[start])
        return [
            self._ranks[piece[start : ends[start]]]
            for start in range(size)
            if ends[start]
        ]

    def _merge(self, pieces: pa.Array) -> pa.ListArray:
        """Return each piece's token ids. They are buffered at its byte offsets, as tokens never outnumber bytes."""
        data, offsets = flatten_bytes(pieces)
        starts, lengths = offsets[:-1], np.diff(offsets)
        ids = np.full(len(data), _NO_MERGE, np.int32)
        whole_piece_ids = (
            pc.index_in(pieces.view(pa.binary()), value_set=self._tokens)
            .fill_null(_NO_MERGE)
            .to_numpy()
        )
        ids[starts[whole_piece_ids != _NO_MERGE]] = whole_piece_ids[
            whole_piece_ids != _NO_MERGE
        ]
        buckets = np.where(
            whole_piece_ids == _NO_MERGE, np.searchsorted(_WIDTHS, lengths), -1
        )
        for bucket, width in enumerate(_WIDTHS):
            rows = np.flatnonzero(buckets == bucket)
            mask = np.arange(width + 1) < lengths[rows, None]
            positions = expand_ranges(starts[rows], lengths[rows])
            matrix = np.full(mask.shape, _NO_MERGE, np.int32)
            matrix[mask] = self._byte_ids[data[positions]]
            ids[positions] = self._merge_rows(matrix)[mask]
        for row in np.flatnonzero(buckets == len(_WIDTHS)):
            merged = self._merge_long(data[offsets[row] : offsets[row + 1]].tobytes())
            ids[offsets[row] : offsets[row] + len(merged)] = merged
        return to_list_array(
            ids[ids != _NO_MERGE], lengths_to_offsets(ids != _NO_MERGE)[offsets]
        )

    def _split_as_unassigned(self, string: str) -> list[str]:
        """Pre-tokenize a string, treating characters added after Unicode 16 as neither letters nor digits."""
        masked = _RECENT_CHARACTERS.sub(_NONCHARACTER, string)
        return [
            string[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        ]

    def _encode_each(self, strings: pa.Array) -> pa.ListArray:
        matches = list(
            map(self._pattern.findall, strings.to_numpy(zero_copy_only=False))
        )
        for row in pc.indices_nonzero(
            pc.match_substring_regex(strings, _RECENT_CHARACTERS.pattern)
        ).to_pylist():
            matches[row] = self._split_as_unassigned(strings[row].as_py())
        pieces = pa.array(list(chain.from_iterable(matches)), pa.string())
        return concat_lists(
            self._merge(pieces), lengths_to_offsets(list(map(len, matches)))
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's token ids. The default pattern never spans words, so its results are cached per word."""
        if self._pattern.pattern != SPLIT_PATTERN:
            return self._encode_each(texts)
        words, offsets = split_at_word_boundaries(texts)
        return concat_lists(self._memo(words), offsets)


@functools.lru_cache(maxsize=1)
def _get_encoder(rank_file: bytes, pattern: str) -> BytePairEncoder:
    return BytePairEncoder(rank_file, pattern)


def _decode(tokens: pa.Array, ids: pa.ListArray) -> pa.Array:
    token_bytes = tokens.take(ids.flatten())
    if token_bytes.null_count:
        raise ValueError("Cannot decode a null id or one that the vocabulary lacks")
    data, offsets = flatten_bytes(token_bytes)
    return to_binary_array(data, offsets[list_offsets(ids)])


def encode(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add or replace ``token_ids`` by encoding the full ``text``. ``pattern`` must have no capturing groups.

    Null or empty text yields no ids, and special tokens are encoded as ordinary text. Rows are encoded independently,
    so duplicate rows, null document ids and other columns pass through, and empty input produces empty output.
    """
    rank_file = read_vocabulary(ranks_path)
    ids = apply_in_chunks(
        docs.sparkSession,
        lambda texts: _get_encoder(rank_file, pattern).encode(texts),
        sanitized_text(),
        "array<int>",
    )
    return docs.withColumn("token_ids", ids)


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add or replace ``decoded``, the bytes of ``token_ids``. A null list yields empty bytes; an unknown id raises."""
    rank_file = read_vocabulary(ranks_path)
    decoded = apply_in_chunks(
        encoded.sparkSession,
        lambda ids: _decode(_token_bytes(rank_file), ids),
        col("token_ids"),
        "binary",
    )
    return encoded.withColumn("decoded", decoded)


def round_trip(
    docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Return the result of ``encode`` followed by ``decode``, using one Python worker per task instead of two."""
    rank_file = read_vocabulary(ranks_path)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = _get_encoder(rank_file, pattern).encode(texts)
        return pa.StructArray.from_arrays(
            [ids, _decode(_token_bytes(rank_file), ids)], ["ids", "decoded"]
        )

    result = apply_in_chunks(
        docs.sparkSession,
        encode_and_decode,
        sanitized_text(),
        "ids array<int>, decoded binary",
    )
    output_cols = {
        "token_ids": col("token_ids.ids"),
        "decoded": col("token_ids.decoded"),
    }
    return docs.withColumn("token_ids", result).withColumns(output_cols)
