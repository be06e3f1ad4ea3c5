"""Exact substring deduplication across documents (Lee et al., "Deduplicating Training Data", 2022).

An index of the whole corpus would not fit in one task. Instead, ``passages`` assigns candidate duplicate text to routes.
Each task builds run-length indexes of about a megabyte over its routes, matches later documents against earlier ones,
and marks the long matches. The result is exact: hashes are only used for routing, and every match compares bytes.
"""

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    lit,
    octet_length,
    size,
    substring,
    transform,
    when,
)

from tillworks.llm.arrays import (
    to_binary_array,
    run_start_mask,
    flatten_bytes,
    lengths_to_offsets,
    run_offsets,
)
from tillworks.llm.documents import (
    DOC_KEY,
    deduplicate_hot_keys,
    with_doc_key,
    text_bytes,
    select_with_results,
    select_with_text,
)
from tillworks.llm.passages import duplicate_passage_mask, find_shared_passages
from tillworks.llm.run_index import MAX_LETTERS, ConcatenatedText, match_earlier
from tillworks.llm.spans import covered_length, gaps, with_merged_spans
from tillworks.sources.scratch import checkpoint_to_parquet

MIN_BYTES = 50

_WINDOWS_PER_BATCH = 2**14
_MATCH_SCHEMA = "place long, digest long, start int, end int, undecided binary"


@dataclass(frozen=True)
class TaskSizeLimits:
    """Limits on how much data a task holds in memory. They never affect the result.

    Texts are hashed in blocks of about ``block_bytes``, one index covers at most ``index_bytes`` of passages, and a
    passage shared by more than ``route_docs`` documents is split across several indexes.
    """

    block_bytes: int = 8 * 2**20
    index_bytes: int = 2**20
    route_docs: int = 2048


def _chunk_passages(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[tuple[pa.Table, list[int]]]:
    """Yield sorted passages in chunks that fit one index, each with its routes that are split across chunks."""
    pending, split_routes = None, []
    for batch in batches:
        pending = pa.Table.from_batches(
            [*(pending.to_batches() if pending else []), batch]
        )
        routes, start = pending["route"].to_numpy(), 0
        offsets = lengths_to_offsets(
            pc.binary_length(pending["passage"]).fill_null(0).to_numpy() + 1
        )
        while offsets[-1] - offsets[start] > max_bytes:
            stop = np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
            if routes[stop] == routes[start]:
                split_routes = [routes[start]]
            else:
                stop = np.searchsorted(routes, routes[stop])
            yield pending[start:stop], split_routes
            start = stop
        pending = pending[start:]
    if pending:
        yield pending, split_routes


def _build_match_batch(
    passages: pa.Table,
    row_indices: np.ndarray,
    starts: np.ndarray | int,
    lengths: np.ndarray | int,
    undecided: pa.Array | None = None,
) -> pa.RecordBatch:
    """Build a batch of spans for the given rows, converting passage offsets to document offsets."""
    starts = (passages["start"].to_numpy()[row_indices] + starts).astype(np.int32)
    return pa.record_batch(
        {
            **{name: passages[name].to_numpy()[row_indices] for name in DOC_KEY},
            "start": starts,
            "end": (starts + lengths).astype(np.int32),
            "undecided": (
                pa.nulls(len(row_indices), pa.binary())
                if undecided is None
                else undecided
            ),
        }
    )


def _match_passages(
    passages: pa.Table, split_routes: list[int], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the matched spans of one chunk, then the unmatched windows of its incomplete routes."""
    content = passages["passage"].combine_chunks()
    lengths = passages["end"].to_numpy() - passages["start"].to_numpy()
    is_duplicate = np.array(content.is_null()) | duplicate_passage_mask(
        content.fill_null(b""), passages["place"].to_numpy()
    )
    yield _build_match_batch(
        passages, np.flatnonzero(is_duplicate), 0, lengths[is_duplicate]
    )

    passages = passages.filter(~is_duplicate)
    routes = passages["route"].to_numpy()
    doc_order = passages["place"].to_numpy()
    text = ConcatenatedText(*flatten_bytes(passages["passage"].combine_chunks()))
    doc_ranks = np.cumsum(run_start_mask(routes, doc_order))
    route_offsets = run_offsets(routes)
    is_match = match_earlier(
        text,
        routes,
        doc_ranks - np.repeat(doc_ranks[route_offsets[:-1]], np.diff(route_offsets)),
        length,
    )
    passage_starts = text.ends - text.lengths
    run_starts, run_stops = (
        np.flatnonzero(np.diff(is_match, prepend=False)).reshape(-1, 2).T
    )
    row_indices = text.owners[run_starts]
    yield _build_match_batch(
        passages,
        row_indices,
        run_starts - passage_starts[row_indices],
        run_stops - run_starts + length - 1,
    )

    is_incomplete = (routes < 0) | np.isin(routes, split_routes)
    unmatched = np.flatnonzero(
        is_incomplete[text.owners] & ~is_match & (text.remaining >= length)
    )
    for start in range(0, len(unmatched), _WINDOWS_PER_BATCH):
        positions = unmatched[start : start + _WINDOWS_PER_BATCH]
        content = (text.letters[positions[:, None] + np.arange(length)] - 1).astype(
            np.uint8
        )
        windows = to_binary_array(
            content.ravel(), length * np.arange(len(positions) + 1)
        )
        yield _build_match_batch(
            passages,
            text.owners[positions],
            positions - passage_starts[text.owners[positions]],
            length,
            windows,
        )


def _match_routes(
    length: int, index_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for passages, split_routes in _chunk_passages(batches, index_bytes):
        yield from _match_passages(passages, split_routes, length)


def _find_repeated_spans(
    keyed_docs: DataFrame, length: int, sizes: TaskSizeLimits
) -> DataFrame:
    """Return possibly overlapping spans that cover every window also found in an earlier document."""
    passages = find_shared_passages(
        deduplicate_hot_keys(keyed_docs), length, sizes.block_bytes, sizes.route_docs
    )
    partitioned = passages.repartition("route").sortWithinPartitions("route", "place")
    match_partition = functools.partial(_match_routes, length, sizes.index_bytes)
    results = checkpoint_to_parquet(
        partitioned.mapInArrow(match_partition, _MATCH_SCHEMA), release_shuffles=True
    )
    # Each part of a split route emits its own first occurrence of a window. Compare those across the parts.
    candidates = results.filter(col("undecided").isNotNull())
    with_earliest = candidates.withColumn(
        "earliest", F.min("place").over(Window.partitionBy("undecided"))
    )
    matched = [
        results.filter(col("undecided").isNull()),
        with_earliest.filter(col("place") > col("earliest")),
    ]
    within_parts, across_parts = (
        spans.select(*DOC_KEY, "start", "end") for spans in matched
    )
    return within_parts.union(across_parts)


def _to_character_start(data: Column, position: Column, direction: int) -> Column:
    """Align a byte position to the nearest UTF-8 character boundary in ``direction`` (1 or -1)."""
    nearest = position + 3 * direction
    for distance in (2, 1, 0):
        candidate = position + distance * direction
        is_continuation = substring(data, candidate + 1, 1).between(
            lit(b"\x80"), lit(b"\xbf")
        )
        nearest = when(is_continuation, nearest).otherwise(candidate)
    return nearest


def _concat_spans(data: Column, spans: Column, whole_characters: bool) -> Column:
    def extract_span(span: Column) -> Column:
        start, end = span["start"], span["end"]
        if whole_characters:
            start = _to_character_start(data, start, 1)
            end = _to_character_start(data, end, -1)
        return substring(data, start + 1, end - start).cast("string")

    return array_join(transform(spans, extract_span), "")


def _with_deduplicated_text(
    docs: DataFrame, min_bytes: int, sizes: TaskSizeLimits
) -> DataFrame:
    if min_bytes < 2 or not 2 * min_bytes + 1024 <= sizes.index_bytes <= MAX_LETTERS:
        raise ValueError(
            f"A match needs two bytes or more, and an index from two passages to {MAX_LETTERS} bytes"
        )
    keyed_docs = with_doc_key(docs)
    docs_with_spans = with_merged_spans(
        keyed_docs, _find_repeated_spans(keyed_docs, min_bytes, sizes)
    ).withColumn("data", text_bytes())
    data, spans = col("data"), col("spans")
    kept_spans = gaps(spans, octet_length(data))
    return docs_with_spans.withColumns(
        {
            "kept_bytes": _concat_spans(data, kept_spans, whole_characters=False).cast(
                "binary"
            ),
            "kept_text": when(size(spans) == 0, col("text")).otherwise(
                _concat_spans(data, kept_spans, whole_characters=True)
            ),
        }
    )


def find_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    sizes: TaskSizeLimits = TaskSizeLimits(),
) -> DataFrame:
    """Mark for removal every substring of at least ``min_bytes`` that also occurs in a document with a smaller id.

    Matching runs on the UTF-8 bytes of the original input and never crosses document boundaries. Adds ``n_bytes``,
    ``n_removed``, ``removed_spans`` (the maximal removed ranges), ``kept_bytes`` (the exact remaining bytes) and
    ``kept_text`` (the remaining text without partially removed characters).

    A null text has zero bytes and a null ``kept_text``. Repeats within a document, or between rows that share an id, are
    kept; duplicate rows get the same result. Null ids sort last. Result columns overwrite existing columns of the same
    name, and empty input produces empty output.
    """
    return select_with_results(
        docs,
        _with_deduplicated_text(docs, min_bytes, sizes),
        n_bytes=octet_length("data").cast("long"),
        n_removed=covered_length(col("spans")),
        removed_spans=col("spans"),
        kept_bytes=col("kept_bytes"),
        kept_text=col("kept_text"),
    )


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    sizes: TaskSizeLimits = TaskSizeLimits(),
) -> DataFrame:
    """Replace ``text`` with the ``kept_text`` of ``find_repeated_substrings``, dropping documents left with no words."""
    return select_with_text(
        docs, _with_deduplicated_text(docs, min_bytes, sizes), col("kept_text")
    )
