"""Co-locate the passages of a corpus that may share a long substring, and filter out all other text.

A window is a substring of the minimum match length. Its anchor (fingerprint) is the minimum hash over its n-grams of
half that length (Schleimer, Wilkerson and Aiken, "Winnowing", 2003). Identical windows have the same anchor, and
adjacent windows usually share one, so a corpus has about one anchor per quarter window.

1. Each block of documents shuffles its distinct anchors to hash buckets, at eight bytes per anchor.
2. Each bucket finds the anchors shared by multiple documents and assigns each a route: a partition key derived from
   the segment where the anchor first occurs.
3. Each block extracts the windows of those anchors, and merges adjacent windows with the same route into passages.

Identical windows therefore get the same route, and a duplicated text is shuffled as a few long passages. Hash
collisions can cause false positives but never false negatives. The documents of a hot anchor are salted across several
routes, which are negative to mark them as incomplete.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillworks.llm.arrays import (
    to_binary_array,
    run_start_mask,
    flatten_bytes,
    lengths_to_offsets,
    run_offsets,
    expand_ranges,
)
from tillworks.llm.documents import DOC_KEY, assign_blocks, text_bytes
from tillworks.operators.groups import first_per_key
from tillworks.sources.shipping import ship_library

# Size of a block segment that maps to one route, and the maximum number of windows per passage.
_SEGMENT_BYTES = 384
_PASSAGE_WINDOWS = 448

# Number of windows hashed per chunk, sized to fit in the CPU cache.
_HASH_CHUNK_SIZE = 2**15
# Odd multipliers with well-mixed bits, from SplitMix64.
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_MAX_COUNT = 2**16 - 1
# The low bits of a route store how many times its documents are split four ways.
_SPLIT_BITS = 5

_ANCHOR_SCHEMA = "bucket long, block long, hashes binary"
_PASSAGE_SCHEMA = (
    "route long, place long, digest long, start int, end int, passage binary"
)


class _AnchorRuns(NamedTuple):
    """Runs of windows with the same anchor (``bucket << 32 | hash``). Positions are byte offsets within the block."""

    anchors: np.ndarray
    firsts: np.ndarray
    stops: np.ndarray


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * _HASH_MULTIPLIERS[1]
    values = (values ^ values >> 27) * _HASH_MULTIPLIERS[2]
    return values ^ values >> 31


def _window_min_hashes(data: np.ndarray, window_bytes: int) -> np.ndarray:
    """Return each window's minimum hash over its n-grams of half the window length. Hashes are never 0."""
    ngram_size = max(1, (window_bytes - 1) // 2)
    num_ngrams = len(data) - ngram_size + 1
    words = np.ndarray(len(data), "<u8", np.pad(data, (0, 7)), strides=1) << 8 * max(
        0, 8 - ngram_size
    )
    words = (words ^ words >> 32) * _HASH_MULTIPLIERS[0]
    hashes = words[:num_ngrams]
    for shift in range(8, ngram_size, 8):
        hashes = (
            hashes * _HASH_MULTIPLIERS[1]
            + words[min(shift, ngram_size - 8) :][:num_ngrams]
        )
    covered = 1
    ngrams_per_window = window_bytes - ngram_size + 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes | 1


def _find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window_bytes: int, num_buckets: int
) -> _AnchorRuns:
    lengths = np.diff(offsets)
    window_counts = np.maximum(lengths - window_bytes + 1, 0)
    is_valid = np.repeat(
        np.tile([True, False], len(lengths)),
        np.column_stack([window_counts, lengths - window_counts]).ravel(),
    )
    num_windows = max(0, len(data) - window_bytes + 1)
    hashes, run_starts = [np.zeros(0, np.uint64)], []
    for start in range(0, num_windows, _HASH_CHUNK_SIZE):
        stop = min(start + _HASH_CHUNK_SIZE, num_windows)
        min_hashes = (
            _window_min_hashes(data[start : stop + window_bytes - 1], window_bytes)
            * is_valid[start:stop]
        )
        chunk_run_starts = np.flatnonzero(run_start_mask(min_hashes))
        hashes.append(min_hashes[chunk_run_starts])
        run_starts.append(start + chunk_run_starts)
    hashes = np.concatenate(hashes)
    bounds = np.concatenate([*run_starts, [num_windows]])
    valid_runs = np.flatnonzero(hashes)
    anchors = (_mix(hashes[valid_runs]) % (num_buckets << 32)).astype(np.int64)
    return _AnchorRuns(anchors, bounds[valid_runs], bounds[valid_runs + 1])


def _unpack(column: pa.ChunkedArray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(column.combine_chunks())
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def _sort_by_doc_key(block: pa.Table) -> pa.Table:
    """Sort by document key so that a retried task computes the same segments regardless of input row order."""
    return block.sort_by([(name, "ascending") for name in DOC_KEY])


def _emit_anchors(block: pa.Table, window_bytes: int, num_buckets: int) -> pa.Table:
    """Return one row per bucket with the block's anchors, and each anchor's first segment and document frequency."""
    data, offsets = _unpack(_sort_by_doc_key(block)["text"], np.uint8)
    runs = _find_anchor_runs(data, offsets, window_bytes, num_buckets)
    doc_indices = np.searchsorted(offsets, runs.firsts, "right")
    order = np.argsort(runs.anchors, kind="stable")
    anchors = runs.anchors[order]
    bounds = run_offsets(anchors)
    doc_counts = np.diff(
        lengths_to_offsets(run_start_mask(anchors, doc_indices[order]))[bounds]
    )
    anchors = anchors[bounds[:-1]]
    segments = runs.firsts[order[bounds[:-1]]] // _SEGMENT_BYTES
    row_offsets = run_offsets(anchors >> 32)
    return pa.table(
        {
            "bucket": anchors[row_offsets[:-1]] >> 32,
            "block": np.full(len(row_offsets) - 1, block["block"][0].as_py()),
            "hashes": to_binary_array(anchors.astype(np.uint32), row_offsets),
            "spots": to_binary_array(segments.astype(np.uint16), row_offsets),
            "counts": to_binary_array(
                np.minimum(doc_counts, _MAX_COUNT).astype(np.uint16), row_offsets
            ),
        }
    )


def _find_shared_anchors(bucket: pa.Table, route_docs: int) -> pa.Table:
    """Return one row per block with its anchors in this bucket that occur in multiple documents, and their routes."""
    hashes, offsets = _unpack(bucket["hashes"], np.uint32)
    block_ids = np.repeat(bucket["block"].to_numpy(), np.diff(offsets))
    order = np.argsort(hashes)
    bounds = run_offsets(hashes[order])

    def aggregate_by_anchor(reduction: np.ufunc, values: np.ndarray) -> np.ndarray:
        result = np.empty(len(order), np.int64)
        result[order] = np.repeat(
            reduction.reduceat(values[order], bounds[:-1], dtype=np.int64),
            np.diff(bounds),
        )
        return result

    doc_counts = aggregate_by_anchor(np.add, _unpack(bucket["counts"], np.uint16)[0])
    routes = aggregate_by_anchor(
        np.minimum, block_ids << 16 | _unpack(bucket["spots"], np.uint16)[0]
    )
    # Round the salt count up to a power of four, so that adjacent anchors of similar frequency keep the same route.
    split_levels = np.ceil(np.log2(np.maximum(doc_counts / route_docs, 1)) / 2).astype(
        np.int64
    )
    routes = routes << _SPLIT_BITS | split_levels
    is_shared = doc_counts > 1
    row_offsets = lengths_to_offsets(is_shared)[offsets]
    shared_anchors = bucket.select(["bucket", "block"]).append_column(
        "hashes", to_binary_array(hashes[is_shared], row_offsets)
    )
    return shared_anchors.append_column(
        "routes", to_binary_array(routes[is_shared], row_offsets)
    ).filter(np.diff(row_offsets) > 0)


def _salt_routes(routes: np.ndarray, doc_sort_keys: np.ndarray) -> np.ndarray:
    """Replace each route marked for splitting with a negative route, salted by the document's sort key."""
    num_salts = (4 ** (routes % 2**_SPLIT_BITS)).view(np.uint64)
    salted = (
        _mix(
            _mix(routes.view(np.uint64))
            + _mix(doc_sort_keys.view(np.uint64)) % num_salts
        )
        | 1 << 63
    )
    return np.where(num_salts > 1, salted.view(np.int64), routes)


def duplicate_passage_mask(passages: pa.Array, doc_sort_keys: np.ndarray) -> np.ndarray:
    """Flag exact duplicates of an earlier document's passages. Indexing them would add bytes but no runs or matches."""
    codes = passages.dictionary_encode().indices.to_numpy()
    min_sort_keys = np.full(len(codes), np.iinfo(np.int64).max)
    np.minimum.at(min_sort_keys, codes, doc_sort_keys)
    return doc_sort_keys > min_sort_keys[codes]


def _extract_passages(
    block: pa.Table, shared_anchors: pa.Table, window_bytes: int, num_buckets: int
) -> pa.Table:
    """Extract the passages of a block whose anchors are in ``shared_anchors``."""
    block = _sort_by_doc_key(block)
    data, offsets = _unpack(block["text"], np.uint8)
    runs = _find_anchor_runs(data, offsets, window_bytes, num_buckets)
    shared_anchors = shared_anchors.sort_by("bucket")
    hashes, row_offsets = _unpack(shared_anchors["hashes"], np.uint32)
    lookup_keys = np.append(
        np.repeat(shared_anchors["bucket"].to_numpy() << 32, np.diff(row_offsets))
        | hashes,
        num_buckets << 32,
    )
    lookup_indices = np.searchsorted(lookup_keys, runs.anchors)
    is_shared = lookup_keys[lookup_indices] == runs.anchors
    run_starts = runs.firsts[is_shared]
    run_stops = runs.stops[is_shared]
    routes = _unpack(shared_anchors["routes"], np.int64)[0][lookup_indices[is_shared]]

    # Gaps and islands: contiguous runs have the same number of unshared windows before them.
    bounds = run_offsets(
        routes, run_starts - lengths_to_offsets(run_stops - run_starts)[:-1]
    )
    routes = routes[bounds[:-1]]
    run_starts = run_starts[bounds[:-1]]
    run_stops = run_stops[bounds[1:] - 1]
    passage_counts = -((run_starts - run_stops) // _PASSAGE_WINDOWS)
    starts = (
        np.repeat(run_starts, passage_counts)
        + expand_ranges(0, passage_counts) * _PASSAGE_WINDOWS
    )
    ends = (
        np.minimum(starts + _PASSAGE_WINDOWS, np.repeat(run_stops, passage_counts))
        + window_bytes
        - 1
    )
    doc_indices = np.searchsorted(offsets, starts, "right") - 1
    passages = pa.array(
        map(data.tobytes().__getitem__, map(slice, starts, ends)),
        pa.binary(),
        size=len(starts),
    )
    doc_sort_keys = block["place"].to_numpy()[doc_indices]
    is_duplicate = duplicate_passage_mask(passages, doc_sort_keys)
    return pa.table(
        {
            "route": np.where(
                is_duplicate,
                doc_sort_keys,
                _salt_routes(np.repeat(routes, passage_counts), doc_sort_keys),
            ),
            **{name: block[name].take(doc_indices) for name in DOC_KEY},
            "start": (starts - offsets[doc_indices]).astype(np.int32),
            "end": (ends - offsets[doc_indices]).astype(np.int32),
            "passage": pc.if_else(is_duplicate, None, passages),
        }
    )


def find_shared_passages(
    keyed_df: DataFrame, window_bytes: int, block_bytes: int, route_docs: int
) -> DataFrame:
    """Return passages covering every window of ``window_bytes`` bytes that occurs in at least two keyed documents.

    Each row has a ``route``, the document key, ``start`` and ``end`` offsets in the document, and the ``passage`` bytes.
    All occurrences of a window share a route, unless its anchor occurs in more than ``route_docs`` documents, in which
    case they are salted across negative routes. Within a block, only the first of a set of identical passages is routed
    this way. The duplicates have a null ``passage`` and are routed by document.
    """
    ship_library(keyed_df.sparkSession)
    blocks_df, num_blocks = assign_blocks(keyed_df, block_bytes)
    partitioned_df = blocks_df.select(
        "block", *DOC_KEY, text_bytes().alias("text")
    ).repartition("block")
    texts = first_per_key(partitioned_df, ["block", *DOC_KEY], DOC_KEY)

    def emit_anchors(block: pa.Table) -> pa.Table:
        return _emit_anchors(block, window_bytes, num_blocks)

    def find_shared_anchors(bucket: pa.Table) -> pa.Table:
        return _find_shared_anchors(bucket, route_docs)

    def extract_passages(block: pa.Table, shared_anchors: pa.Table) -> pa.Table:
        return _extract_passages(block, shared_anchors, window_bytes, num_blocks)

    anchors_df = texts.groupBy("block").applyInArrow(
        emit_anchors, f"{_ANCHOR_SCHEMA}, spots binary, counts binary"
    )
    shared_df = anchors_df.groupBy("bucket").applyInArrow(
        find_shared_anchors, f"{_ANCHOR_SCHEMA}, routes binary"
    )
    return (
        texts.groupBy("block")
        .cogroup(shared_df.groupBy("block"))
        .applyInArrow(extract_passages, _PASSAGE_SCHEMA)
    )
