"""A run-length compressed Burrows-Wheeler transform (BWT) index that streams matching statistics.

The index stores one entry per run of equal symbols in the BWT and samples the suffix array only at run boundaries
(Gagie, Navarro and Prezza, 2018), so more repetitive text gives a smaller index. Queries use backward search. While the
BWT matches the next query symbol, the match grows by one; on a mismatch it restarts from the nearest preceding or
following run of that symbol, whichever has the longer common prefix (Boucher et al., "PHONI", 2021).

Many small collections share one index, and each search step is vectorized across all their queries with NumPy.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from tillworks.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    chunk_by_size,
    run_offsets,
    expand_ranges,
)

# Two ranks and a position of this bit width pack into one integer, and NumPy's sort is much faster than argsort.
_POSITION_BITS = 21
_POSITION_MASK = MAX_LETTERS = 2**_POSITION_BITS - 1

# A symbol is a byte value plus one; 0 is the string terminator.
_ALPHABET_SIZE = 257
_NEIGHBOUR_OFFSETS = np.array([[0], [1]])


class ConcatenatedText:
    """Byte strings concatenated into a single symbol array, ``letters``.

    ``owners`` maps each position to its string index, and ``ends`` holds the position of each string's terminator.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.lengths = np.diff(offsets)
        string_ids = np.arange(len(self.lengths), dtype=np.int32)
        self.letters = np.insert(data.astype(np.uint16) + 1, offsets[1:], 0)
        self.owners = np.repeat(string_ids, self.lengths + 1)
        self.ends = offsets[1:] + string_ids
        self.remaining = (self.ends[self.owners] - np.arange(len(self.owners))).astype(
            np.int32
        )

    def comparer(
        self, max_length: int
    ) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Return a function giving the longest common prefix (LCP) length of position pairs, up to ``max_length``."""
        padded = np.pad(self.letters.astype(np.uint8), (0, max_length))
        windows = np.ndarray(len(self.letters), f"V{max_length + 1}", padded, strides=1)

        def compute_lcp(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            is_mismatch = windows[left][..., None].view(np.uint8) != windows[right][
                ..., None
            ].view(np.uint8)
            is_mismatch[..., max_length] = True
            return np.minimum(
                is_mismatch.argmax(axis=-1),
                np.minimum(self.remaining[left], self.remaining[right]),
            )

        return compute_lcp


def build_suffix_array(text: ConcatenatedText) -> np.ndarray:
    """Build the suffix array by prefix doubling, starting from four symbols. Each pass sorts only tied suffixes."""
    size = len(text.letters)
    if size > MAX_LETTERS:
        raise ValueError(f"One index takes at most {MAX_LETTERS} letters")
    padded = np.pad(text.letters.astype(np.int64) + 1, (0, 3))
    keys = padded[:-3] << 27 | padded[1:-2] << 18 | padded[2:-1] << 9 | padded[3:]
    prefix_length = 4
    suffixes = np.empty(size, np.int32)
    ranks = np.zeros(size + 1, np.int32)
    rows = np.arange(size, dtype=np.int32)
    positions = np.arange(size)
    while len(rows):
        packed = keys << _POSITION_BITS | positions
        packed.sort()
        suffixes[rows] = positions = packed & _POSITION_MASK
        is_run_start = run_start_mask(packed >> _POSITION_BITS)
        ranks[positions] = np.maximum.accumulate(rows * is_run_start) + 1
        tied_indices = np.flatnonzero(
            ~(is_run_start & np.append(is_run_start[1:], True))
        )
        rows = rows[tied_indices]
        positions = positions[tied_indices]
        keys = ranks[positions].astype(np.int64) << _POSITION_BITS | ranks.take(
            positions + prefix_length, mode="clip"
        )
        prefix_length *= 2
    return suffixes


class RunIndex:
    """A run-length BWT index over string collections. Only the run-boundary samples of ``suffixes`` are stored.

    ``suffixes`` must hold all suffixes of the indexed strings, sorted by ``collection_ids`` and then lexicographically.
    """

    def __init__(
        self, text: ConcatenatedText, suffixes: np.ndarray, collection_ids: np.ndarray
    ):
        self._text = text
        self._rows = len(suffixes) + 1
        # Give each collection a disjoint alphabet so that searches never cross collections.
        bwt = (
            collection_ids.astype(np.int64) * _ALPHABET_SIZE
            + text.letters[suffixes - 1]
        )
        offsets = run_offsets(bwt)
        first_rows = offsets[:-1]
        last_rows = offsets[1:] - 1
        order = np.sort(
            bwt[first_rows] * len(first_rows) + np.arange(len(first_rows))
        ) % len(first_rows)
        first_rows = first_rows[order]
        last_rows = last_rows[order]
        # Runs are sorted by symbol and row, with an empty sentinel run at each end to keep searches in bounds.
        self._letters = np.pad(bwt[first_rows], 1, constant_values=-1)
        self._keys = np.concatenate(
            [[-1], bwt[first_rows] * self._rows + first_rows, [np.iinfo(np.int64).max]]
        )
        self._lengths = np.pad(last_rows - first_rows + 1, 1)
        self._targets = lengths_to_offsets(self._lengths)
        self._first_samples = np.pad(suffixes[first_rows] - 1, 1)
        self._last_samples = np.pad(suffixes[last_rows] - 1, 1)

    @property
    def n_runs(self) -> int:
        """The number of BWT runs. Index size is proportional to this count."""
        return len(self._keys) - 2

    def matching_statistics(
        self,
        query_ids: np.ndarray,
        collection_ids: np.ndarray,
        max_length: int,
        min_length: int = 0,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield text positions and the length of the longest match starting at each, up to ``max_length`` bytes.

        ``query_ids`` are indices of non-empty strings, and ``collection_ids`` gives the collection to search for each.
        A query stops early once none of its remaining positions can match ``min_length`` bytes.
        """
        text = self._text
        compute_lcp = self._text.comparer(max_length)
        positions = text.ends[query_ids]
        remaining = text.lengths[query_ids]
        alphabet_offsets = collection_ids.astype(np.int64) * _ALPHABET_SIZE
        rows, match_lengths = np.zeros((2, len(query_ids)), np.int64)
        while len(positions):
            positions = positions - 1
            remaining = remaining - 1
            symbols = alphabet_offsets + text.letters[positions]
            keys = symbols * self._rows + rows
            run_ids = self._keys.searchsorted(keys, "right") - 1
            offsets_in_run = keys - self._keys[run_ids]
            rows = self._targets[run_ids] + offsets_in_run
            match_lengths = np.minimum(match_lengths + 1, max_length)
            (mismatches,) = (offsets_in_run >= self._lengths[run_ids]).nonzero()
            if len(mismatches):
                neighbours = run_ids[mismatches] + _NEIGHBOUR_OFFSETS
                samples = np.array(
                    [
                        self._last_samples[neighbours[0]],
                        self._first_samples[neighbours[1]],
                    ]
                )
                prev_lcp, next_lcp = compute_lcp(samples, positions[mismatches]) * (
                    self._letters[neighbours] == symbols[mismatches]
                )
                rows[mismatches] = self._targets[neighbours[1]] - (prev_lcp > next_lcp)
                match_lengths[mismatches] = np.maximum(prev_lcp, next_lcp)
            yield positions, match_lengths
            (active,) = (
                remaining >= np.maximum(min_length - match_lengths, 1)
            ).nonzero()
            if len(active) < len(positions):
                positions = positions[active]
                remaining = remaining[active]
                alphabet_offsets = alphabet_offsets[active]
                rows = rows[active]
                match_lengths = match_lengths[active]


class _RankSplit(NamedTuple):
    """A split on one rank bit: each string's collection id, and whether the string is a query or is indexed."""

    collections: np.ndarray
    is_query: np.ndarray
    is_indexed: np.ndarray


def _split_by_rank_bit(groups: np.ndarray, ranks: np.ndarray, bit: int) -> _RankSplit:
    collection_ids = np.cumsum(run_start_mask(groups, ranks >> (bit + 1))) + bit * len(
        ranks
    )
    is_query = (ranks >> bit & 1).astype(bool)
    return _RankSplit(
        collection_ids,
        is_query,
        ~is_query & np.isin(collection_ids, collection_ids[is_query]),
    )


def match_earlier(
    text: ConcatenatedText, groups: np.ndarray, ranks: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of positions whose next ``length`` bytes also occur in a lower-ranked string of the same group.

    Input must be sorted by group and rank, with dense ranks from 0 within each group. For each rank bit, strings with
    the bit set are matched against those with the bit clear and the same higher bits. Any two ranks are compared at
    exactly one bit, so a string in a group of n ranks is processed log n times.
    """
    is_match = np.zeros(len(text.letters), bool)
    if not ranks.any():
        return is_match
    suffixes = build_suffix_array(text)
    inverse_suffix_array = np.empty_like(suffixes)
    inverse_suffix_array[suffixes] = np.arange(len(suffixes))
    starts = text.ends - text.lengths
    sizes = text.lengths + 1
    splits = [
        _split_by_rank_bit(groups, ranks, bit)
        for bit in range(int(ranks.max()).bit_length())
    ]
    for chunk in chunk_by_size(
        [sizes[split.is_indexed].sum() for split in splits], len(suffixes)
    ):
        collection_ids, is_query, is_indexed = map(np.array, zip(*splits[chunk]))
        indexed_ids = is_indexed.nonzero()[1]
        packed = np.repeat(
            collection_ids[is_indexed] << _POSITION_BITS, sizes[indexed_ids]
        )
        packed |= inverse_suffix_array[
            expand_ranges(starts[indexed_ids], sizes[indexed_ids])
        ]
        packed.sort()
        index = RunIndex(
            text, suffixes[packed & _POSITION_MASK], packed >> _POSITION_BITS
        )
        for positions, match_lengths in index.matching_statistics(
            is_query.nonzero()[1], collection_ids[is_query], length, length
        ):
            is_match[positions[match_lengths == length]] = True
    return is_match
