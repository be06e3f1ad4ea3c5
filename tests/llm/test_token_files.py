"""Tests for token files: round trips, the seekable format, selective reads and corruption detection."""

import io
import struct
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
import zstandard
from pyspark.errors import PythonException
from xxhash import xxh64_intdigest

from tests.llm.corpora import (
    as_bytes,
    documents,
    reference_token_ids,
    edge_case_rows,
    load_sample_rows,
    with_colliding_columns,
)
from tillworks.llm import queries
from tillworks.llm.seekable import CorruptFileError, FrameReader, FrameWriter
from tillworks.llm.token_files import read_token_files, write_token_files
from tillworks.llm.tokenizing import vocabulary_path

VOCABULARY = "byte_bpe_50k.json"
DOCUMENTS = {5: [1, 2, 3], None: [70_000], 9: [4] * 1000}


@pytest.fixture
def stored() -> bytes:
    buffer = io.BytesIO()
    writer = FrameWriter(buffer, 4)
    for doc_id, ids in DOCUMENTS.items():
        writer.add(doc_id, np.array(ids))
    writer.finish()
    return buffer.getvalue()


def test_file_is_valid_zstandard_with_standard_seek_table(stored):
    payloads = list(map(as_bytes, DOCUMENTS.values()))
    assert zstandard.ZstdDecompressor().stream_reader(
        stored, read_across_frames=True
    ).read() == b"".join(payloads)
    assert struct.unpack("<IBI", stored[-9:]) == (4, 0x80, 0x8F92EAB1)
    entries = list(struct.iter_unpack("<III", stored[-9 - 4 * 12 : -9]))
    offsets = list(accumulate((size for size, _, _ in entries), initial=0))
    assert struct.unpack_from("<II", stored, offsets[-1]) == (0x184D2A5E, 4 * 12 + 9)
    for offset, (size, decompressed_size, checksum), payload in zip(
        offsets, entries, payloads
    ):
        assert zstandard.decompress(stored[offset : offset + size]) == payload
        assert (decompressed_size, checksum) == (
            len(payload),
            xxh64_intdigest(payload) % 2**32,
        )


def test_corrupt_frame_or_index_never_returns_wrong_data(stored):
    def read_documents(data: bytes) -> dict:
        reader = FrameReader(io.BytesIO(data))
        return dict(
            zip(
                reader.doc_ids.tolist(),
                (ids.tolist() for ids in reader.documents(np.arange(3))),
            )
        )

    assert read_documents(stored) == DOCUMENTS
    # Deliberately corrupt the test file with bit flips and truncation.
    bit_flipped = [
        stored[:pos] + bytes([stored[pos] ^ 1]) + stored[pos + 1 :]
        for pos in range(len(stored))
    ]
    for corrupted in [*bit_flipped, stored[:-1], stored[:5], b""]:
        try:
            assert read_documents(corrupted) == DOCUMENTS
        except CorruptFileError:
            pass


def test_edge_case_rows_round_trip_in_id_order_across_files(spark, tmp_path):
    rows = edge_case_rows()
    output_dir = str(tmp_path / "with space")
    docs = with_colliding_columns(documents(spark, rows), "tokens")
    write_token_files(
        docs, output_dir, vocabulary_path(VOCABULARY), end_id=2, file_tokens=100
    )
    results = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )
    expected = reference_token_ids(VOCABULARY, [text for _, text in rows], 2)
    assert Counter((row.doc_id, row.tokens) for row in results) == Counter(
        (doc_id, as_bytes(ids)) for (doc_id, _), ids in zip(rows, expected)
    )
    assert [row.doc_id for row in results] == [
        *sorted(doc_id for doc_id, _ in rows if doc_id),
        None,
        None,
    ]
    assert [row.start for row in results] == list(
        accumulate((row.n_tokens for row in results[:-1]), initial=0)
    )
    assert len(list(tmp_path.glob("*/*.zst"))) > 4


def test_reads_only_requested_frames_and_ignores_orphan_files(spark, tmp_path):
    output_dir = str(tmp_path)
    tokenizer_path = vocabulary_path(VOCABULARY)
    docs = documents(
        spark, [(1, "The first text."), (2, "The second."), (3, "A third.")]
    )
    write_token_files(docs, output_dir, tokenizer_path, end_id=2**16)
    first_file = min(tmp_path.glob("*.zst"))
    (tmp_path / "tokens-of-a-lost-attempt.zst").write_bytes(first_file.read_bytes())
    # Deliberately corrupt the first frame.
    first_file.write_bytes(b"\0" * 12 + first_file.read_bytes()[12:])
    (ids,) = reference_token_ids(VOCABULARY, ["The second."], 2**16)
    assert read_token_files(spark, output_dir, [2, 99]).collect() == [
        (2, 5, 4, as_bytes(ids))
    ]
    with pytest.raises(PythonException, match="Frame 0"):
        read_token_files(spark, output_dir).collect()
    with pytest.raises(FileExistsError):
        write_token_files(docs, output_dir, tokenizer_path, end_id=2)


def test_stored_tokens_query_returns_stream_offset_for_every_document(
    spark, small_dir, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    doc_ids, texts = zip(*load_sample_rows(small_dir))
    encoded = reference_token_ids(VOCABULARY, texts, 2)
    offsets = accumulate(map(len, encoded), initial=0)
    assert sorted(queries.stored_tokens(spark, small_dir).collect()) == [
        (doc_id, offset, len(ids), zlib.crc32(as_bytes(ids)))
        for doc_id, offset, ids in zip(doc_ids, offsets, encoded)
    ]
