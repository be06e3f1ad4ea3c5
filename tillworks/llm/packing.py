"""Pack tokenized documents into training sequences, splitting only documents longer than a sequence.

Documents are hash-partitioned into blocks, and each block streams through bounded-space best-fit bin packing (Csirik
and Johnson, "Bounded Space On-Line Bin Packing: Best Is Better than First", 2001). A task holds only its open sequences
and a small lookahead buffer in memory, and the same documents produce the same sequences on any cluster.
"""

import functools
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sized
from dataclasses import dataclass
from itertools import accumulate, batched, chain, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillworks.llm.arrays import to_binary_array, lengths_to_offsets
from tillworks.llm.documents import (
    DOC_KEY,
    SALTED_DOC_KEY,
    sanitized_text,
    assign_blocks,
    salt_hot_keys,
    with_doc_key,
)
from tillworks.llm.tasks import chunk_batches, prepare_tasks
from tillworks.llm.tokenizing import TextEncoder, read_vocabulary, text_encoder

_SEQUENCES_PER_BATCH = 128
_PIECE_FIELDS = ("doc_id", "piece", "start", "length", "offset")
_PIECES_TYPE = pa.list_(pa.struct([(name, pa.int64()) for name in _PIECE_FIELDS]))
_SEQUENCE_SCHEMA = (
    "sequence_id long, n_tokens long, tokens binary, "
    f"pieces array<struct<{', '.join(f'{name}: long' for name in _PIECE_FIELDS)}>>"
)


@dataclass(frozen=True)
class PackingConfig:
    """Configuration for sequence packing.

    A sequence holds up to ``capacity`` tokens, and at most ``open_bins`` sequences are open at a time. Pieces are
    buffered in groups of ``lookahead`` and packed longest first, so that short ones fill the gaps; 1 is strictly online.
    Each block of about ``block_bytes`` of text is packed independently, wasting half a sequence at its end on average.
    """

    capacity: int = 4096
    open_bins: int = 256
    lookahead: int = 512
    block_bytes: int = 8 * 2**20

    def __post_init__(self):
        if min(self.capacity, self.open_bins, self.lookahead, self.block_bytes) < 1:
            raise ValueError("Every packing setting must be at least 1")


@dataclass(frozen=True, slots=True)
class _Piece:
    block: int
    doc_id: int | None
    start: int
    ids: np.ndarray

    def __len__(self) -> int:
        return len(self.ids)


class _OpenBins:
    """Open bins indexed by free space. Bit f of the bitmask is set if any bin has exactly f free."""

    def __init__(self):
        self.count = 0
        self._bits = 0
        self._by_space = defaultdict(list)

    def put(self, free_space: int, items: list) -> None:
        self._by_space[free_space].append(items)
        self._bits |= 1 << free_space
        self.count += 1

    def has_room(self, size: int) -> bool:
        return self._bits >> size != 0

    def take_fullest(self, min_space: int = 0) -> tuple[int, list]:
        """Remove the fullest bin with at least ``min_space`` free, and return its free space and items."""
        fit_mask = self._bits >> min_space
        free_space = min_space + (fit_mask & -fit_mask).bit_length() - 1
        items = self._by_space[free_space].pop()
        if not self._by_space[free_space]:
            self._bits ^= 1 << free_space
        self.count -= 1
        return free_space, items


def pack_best_fit(
    items: Iterable[Sized], capacity: int, open_bins: int
) -> Iterator[list]:
    """Pack items no longer than ``capacity`` using online best fit, and yield each bin when it closes.

    Each item goes into the fullest open bin with enough space. If there is none, a new bin is opened, closing the
    fullest bin if ``open_bins`` are already open. A full bin closes immediately.
    """
    bins = _OpenBins()
    for item in items:
        free_space, bin_items = (
            bins.take_fullest(len(item)) if bins.has_room(len(item)) else (capacity, [])
        )
        bin_items.append(item)
        if free_space == len(item):
            yield bin_items
            continue
        if bins.count == open_bins:
            yield bins.take_fullest()[1]
        bins.put(free_space - len(item), bin_items)
    while bins.count:
        yield bins.take_fullest()[1]


def _tokenize_into_pieces(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder, end_id: int, capacity: int
) -> Iterator[_Piece]:
    for batch in chunk_batches(batches):
        token_ids, offsets = encoder.encode(batch["text"], end_id)
        documents = zip(
            batch["block"].to_pylist(),
            batch["doc_id"].to_pylist(),
            pairwise(offsets.tolist()),
        )
        for block, doc_id, (doc_start, doc_end) in documents:
            for start in range(doc_start, doc_end, capacity):
                # Copy the slice: a view would keep the whole batch in memory for as long as its bin is open.
                yield _Piece(
                    block,
                    doc_id,
                    start - doc_start,
                    token_ids[start : min(start + capacity, doc_end)].copy(),
                )


def _to_record_batch(
    indexed_sequences: Iterable[tuple[int, list[_Piece]]], capacity: int
) -> pa.RecordBatch:
    sequence_ids, sequences = zip(*indexed_sequences)
    lengths = [sum(map(len, pieces)) for pieces in sequences]
    token_ids = np.concatenate([piece.ids for piece in chain.from_iterable(sequences)])
    layouts = [
        [
            (piece.doc_id, piece.start // capacity, piece.start, len(piece), offset)
            for piece, offset in zip(pieces, accumulate(map(len, pieces), initial=0))
        ]
        for pieces in sequences
    ]
    columns = [
        list(sequence_ids),
        lengths,
        to_binary_array(token_ids, lengths_to_offsets(lengths)),
        pa.array(layouts, _PIECES_TYPE),
    ]
    return pa.record_batch(
        columns, names=["sequence_id", "n_tokens", "tokens", "pieces"]
    )


def _pack_blocks(
    definition: bytes,
    end_id: int,
    packing: PackingConfig,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    pieces = _tokenize_into_pieces(
        batches, text_encoder(definition), end_id, packing.capacity
    )
    for block, block_pieces in groupby(pieces, lambda piece: piece.block):
        buffers = (
            sorted(buffer, key=len, reverse=True)
            for buffer in batched(block_pieces, packing.lookahead)
        )
        sequences = pack_best_fit(
            chain.from_iterable(buffers), packing.capacity, packing.open_bins
        )
        for indexed_sequences in batched(
            enumerate(sequences, block << 32), _SEQUENCES_PER_BATCH
        ):
            yield _to_record_batch(indexed_sequences, packing.capacity)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    packing: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize each text without truncation, append ``end_id``, and pack the tokens into sequences using best fit.

    Only documents longer than a sequence are split, into full sequences and a remainder. Each output row is a sequence:
    ``sequence_id``, ``n_tokens``, ``tokens`` (little-endian uint32 ids, unpadded) and ``pieces``, which lists each
    piece's ``doc_id``, index (``piece``) and ``start`` in the document, ``length``, and ``offset`` in the sequence.

    A null or empty text yields only ``end_id``. Every row is packed, including duplicates and rows with a null id, and
    pieces of equal length are packed in id order. Other columns are ignored. Empty input produces no sequences.
    """
    prepare_tasks(docs.sparkSession)
    blocks_df, _ = assign_blocks(
        salt_hot_keys(with_doc_key(docs.select("doc_id", "text"))),
        packing.block_bytes,
        SALTED_DOC_KEY,
    )
    texts = blocks_df.select(
        "block", *DOC_KEY, col("doc_id").cast("long"), sanitized_text().alias("text")
    )
    pack = functools.partial(
        _pack_blocks, read_vocabulary(tokenizer_path), end_id, packing
    )
    return (
        texts.repartition("block")
        .sortWithinPartitions("block", *DOC_KEY)
        .mapInArrow(pack, _SEQUENCE_SCHEMA)
    )
