"""Read and write a file of tokenized documents in the Zstandard seekable format.

The file contains one independent frame per document, then a skippable frame with the token width and document ids,
then the standard seek table: each frame's compressed and decompressed sizes and the low 32 bits of its content's XXH64.
Readers locate the table from the footer and decompress only the frames they need. ``zstd -d`` outputs the raw token
stream.
"""

import os
import struct
from collections.abc import Iterator
from itertools import pairwise
from typing import BinaryIO

import numpy as np
import zstandard
from xxhash import xxh64_intdigest

from tillworks.llm.arrays import lengths_to_offsets, run_offsets

# Seekable format constants, plus the skippable-frame magic number this module uses for the document directory.
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_DIRECTORY_MAGIC = 0x184D2A50

_HEADER = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")
_FRAME_DTYPE = np.dtype([("stored", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?")])


class CorruptFileError(ValueError):
    """Raised when a token file is truncated or does not match its seek table."""


def _checksum(content: bytes) -> int:
    return xxh64_intdigest(content) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return _HEADER.pack(magic, len(content)) + content


class FrameWriter:
    """Appends documents to an open file, using ``token_bytes`` bytes per token. Call ``finish`` to make it readable."""

    def __init__(self, file: BinaryIO, token_bytes: int):
        self._file = file
        self._token_bytes = token_bytes
        self._compressor = zstandard.ZstdCompressor(level=1)
        self._frames, self._documents = [], []

    def _write(self, frame: bytes, content: bytes) -> None:
        self._file.write(frame)
        self._frames.append((len(frame), len(content), _checksum(content)))

    def add(self, doc_id: int | None, token_ids: np.ndarray) -> None:
        """Write one document as a compressed frame."""
        content = token_ids.astype(f"<u{self._token_bytes}").tobytes()
        self._write(self._compressor.compress(content), content)
        self._documents.append((doc_id or 0, doc_id is None))

    def finish(self) -> None:
        """Write the document directory with its own checksum, followed by the seek table."""
        directory = (
            bytes([self._token_bytes])
            + np.array(self._documents, _DOCUMENT_DTYPE).tobytes()
        )
        self._write(
            _build_skippable_frame(
                _DIRECTORY_MAGIC, directory + _checksum(directory).to_bytes(4, "little")
            ),
            b"",
        )
        footer = _FOOTER.pack(len(self._frames), _HAS_CHECKSUMS, _FOOTER_MAGIC)
        self._file.write(
            _build_skippable_frame(
                _SEEK_TABLE_MAGIC,
                np.array(self._frames, _FRAME_DTYPE).tobytes() + footer,
            )
        )


class FrameReader:
    """Provides random access to the documents in an open file.

    ``doc_ids`` (masked where null) and ``lengths`` hold each frame's document id and token count.
    """

    def __init__(self, file: BinaryIO):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        table_end = file.seek(0, os.SEEK_END) - _FOOTER.size
        n_frames, flags, magic = _FOOTER.unpack(
            self._read(table_end, table_end + _FOOTER.size)
        )
        if (flags, magic) != (_HAS_CHECKSUMS, _FOOTER_MAGIC) or n_frames == 0:
            raise CorruptFileError("The file does not end in a seek table")
        self._frames = np.frombuffer(
            self._read(table_end - n_frames * _FRAME_DTYPE.itemsize, table_end),
            _FRAME_DTYPE,
        )
        self._offsets = lengths_to_offsets(self._frames["stored"])
        payload = self._read(self._offsets[-2] + _HEADER.size, self._offsets[-1])
        directory = payload[:-4]
        checksum = int.from_bytes(payload[-4:], "little")
        if _checksum(directory) != checksum:
            raise CorruptFileError("The directory fails its checksum")
        self._token = np.dtype(f"<u{directory[0]}")
        documents = np.frombuffer(directory[1:], _DOCUMENT_DTYPE)
        self.doc_ids = np.ma.masked_array(documents["doc_id"], documents["is_null"])
        self.lengths = (
            self._frames["size"][:-1].astype(np.int64) // self._token.itemsize
        )

    def _read(self, start: int, end: int) -> bytes:
        if not 0 <= start <= end <= self._file.seek(0, os.SEEK_END):
            raise CorruptFileError("The seek table points outside the file")
        self._file.seek(int(start))
        return self._file.read(int(end - start))

    def _decompress(self, frame_index: int, frame: bytes) -> np.ndarray:
        try:
            content = self._decompressor.decompress(frame)
        except zstandard.ZstdError as error:
            raise CorruptFileError(
                f"Frame {frame_index} cannot be decompressed"
            ) from error
        if _checksum(content) != self._frames["checksum"][frame_index]:
            raise CorruptFileError(f"Frame {frame_index} fails its checksum")
        return np.frombuffer(content, self._token)

    def documents(self, frame_indices: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the token ids for each of the ascending ``frame_indices``. Adjacent frames are fetched in one read."""
        for run_start, run_end in pairwise(
            run_offsets(frame_indices - np.arange(len(frame_indices)))
        ):
            offsets = self._offsets[
                frame_indices[run_start] : frame_indices[run_end - 1] + 2
            ]
            buffer = self._read(offsets[0], offsets[-1])
            for frame_index, (start, end) in zip(
                frame_indices[run_start:run_end], pairwise(offsets - offsets[0])
            ):
                yield self._decompress(frame_index, buffer[start:end])
