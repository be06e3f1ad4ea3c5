"""Store a tokenized corpus as compressed files with random access to individual documents.

Documents are range-partitioned by id, and each task tokenizes its partition and streams it into ``seekable`` files.
A Parquet manifest lists the files with their id ranges and their offsets in the token stream. Every task attempt uses
unique file names and only successful attempts reach the manifest, so partial output from a lost executor is never read.
"""

import functools
import uuid
from collections.abc import Collection, Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillworks.llm.arrays import to_binary_array, lengths_to_offsets, chunk_by_size
from tillworks.llm.documents import (
    SALTED_DOC_KEY,
    sanitized_text,
    salt_hot_keys,
    with_doc_key,
)
from tillworks.llm.seekable import FrameReader, FrameWriter
from tillworks.llm.tasks import CHUNK_BYTES, chunk_batches, prepare_tasks
from tillworks.llm.tokenizing import (
    TOKEN_DTYPE,
    TextEncoder,
    read_vocabulary,
    text_encoder,
)
from tillworks.operators.ranking import with_running_totals
from tillworks.sources.scratch import checkpoint_to_parquet
from tillworks.sources.storage import exists, get_qualified_uri

TOKENS_PER_FILE = 2**26

_DOCUMENTS_PER_FILE = 250_000
_WRITE_BUFFER_BYTES = 2**20
_FILE_LISTING_SCHEMA = "file string, first_id long, digest long, lot long, number long, last_id long, n_docs long, n_tokens long"


def _manifest_path(folder: str) -> str:
    return f"{folder}/manifest.parquet"


def _encode_documents(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder, end_id: int
) -> Iterator[tuple[dict, np.ndarray]]:
    for batch in chunk_batches(batches):
        token_ids, offsets = encoder.encode(batch["text"], end_id)
        yield from zip(
            batch.drop_columns("text").to_pylist(), np.split(token_ids, offsets[1:-1])
        )


def _write_range(
    folder: str,
    definition: bytes,
    end_id: int,
    file_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write sorted documents to size-limited files and yield a metadata row for each file."""
    file_system, root = FileSystem.from_uri(folder)
    file_system.create_dir(root)
    encoder = text_encoder(definition)
    token_bytes = 2 if max(encoder.vocabulary_size - 1, end_id) < 2**16 else 4
    documents = _encode_documents(batches, encoder, end_id)
    file_numbers = count()
    for first_doc, first_token_ids in documents:
        file_name = f"tokens-{first_doc['place']:019d}-{uuid.uuid4().hex}.zst"
        n_docs = 0
        n_tokens = 0
        with file_system.open_output_stream(
            f"{root}/{file_name}", None, _WRITE_BUFFER_BYTES
        ) as file:
            writer = FrameWriter(file, token_bytes)
            for doc, token_ids in chain([(first_doc, first_token_ids)], documents):
                writer.add(doc["doc_id"], token_ids)
                n_docs, n_tokens = n_docs + 1, n_tokens + len(token_ids)
                if n_tokens >= file_tokens or n_docs == _DOCUMENTS_PER_FILE:
                    break
            writer.finish()
        sort_key = {
            "first_id": first_doc["place"],
            "digest": first_doc["digest"],
            "lot": first_doc["lot"],
            "number": next(file_numbers),
        }
        file_stats = {"last_id": doc["place"], "n_docs": n_docs, "n_tokens": n_tokens}
        yield pa.RecordBatch.from_pylist(
            [{"file": file_name, **sort_key, **file_stats}]
        )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    file_tokens: int = TOKENS_PER_FILE,
) -> None:
    """Tokenize each text in full, append ``end_id``, and write the token ids in ascending ``doc_id`` order.

    ``folder`` must not already contain a tokenized corpus, and must be accessible to both Spark and PyArrow from every
    executor. A file is closed after the document that brings its token count to at least ``file_tokens``.

    A null or empty text is stored as just ``end_id``. Null ids sort last, texts that share an id are ordered by hash, and
    duplicate rows are all stored. Other columns are ignored, and empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    if exists(spark, _manifest_path(folder)):
        raise FileExistsError(f"{folder} already holds a tokenized corpus")
    prepare_tasks(spark)
    sorted_docs = (
        salt_hot_keys(with_doc_key(docs.select("doc_id", "text")))
        .repartitionByRange(*SALTED_DOC_KEY)
        .sortWithinPartitions(*SALTED_DOC_KEY)
    )
    write_partition = functools.partial(
        _write_range,
        get_qualified_uri(spark, folder),
        read_vocabulary(tokenizer_path),
        end_id,
        file_tokens,
    )
    files = checkpoint_to_parquet(
        sorted_docs.withColumn("text", sanitized_text()).mapInArrow(
            write_partition, _FILE_LISTING_SCHEMA
        )
    )
    manifest = with_running_totals(
        files, ["first_id", "digest", "lot", "number"], {"end": col("n_tokens")}
    )
    start = (col("end") - col("n_tokens")).alias("start")
    manifest.select(
        "file", "first_id", "last_id", "n_docs", "n_tokens", start
    ).write.parquet(_manifest_path(folder))


def _read_files(
    folder: str, wanted: np.ndarray | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = FileSystem.from_uri(folder)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        if wanted is not None and not np.any(
            (wanted >= entry["first_id"]) & (wanted <= entry["last_id"])
        ):
            continue
        with file_system.open_input_file(f"{root}/{entry['file']}") as file:
            reader = FrameReader(file)
            starts = entry["start"] + lengths_to_offsets(reader.lengths)
            doc_indices = np.arange(len(reader.lengths))
            if wanted is not None:
                doc_indices = doc_indices[
                    np.isin(reader.doc_ids.data, wanted) & ~reader.doc_ids.mask
                ]
            for chunk in chunk_by_size(
                reader.lengths[doc_indices], CHUNK_BYTES // TOKEN_DTYPE.itemsize
            ):
                indices = doc_indices[chunk]
                token_ids, lengths = (
                    np.concatenate(list(reader.documents(indices)), dtype=TOKEN_DTYPE),
                    reader.lengths[indices],
                )
                columns = [
                    reader.doc_ids[indices],
                    starts[indices],
                    lengths,
                    to_binary_array(token_ids, lengths_to_offsets(lengths)),
                ]
                yield pa.record_batch(
                    columns, names=["doc_id", "start", "n_tokens", "tokens"]
                )


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read the stored documents. If ``doc_ids`` is given, return only those and read only the frames that hold them.

    Each row has ``doc_id``, ``start`` (its token offset in the corpus), ``n_tokens`` and ``tokens`` (little-endian
    unsigned 32-bit ids). A frame checksum mismatch fails the job.
    """
    prepare_tasks(spark)
    manifest = spark.read.parquet(_manifest_path(folder))
    requested_ids = None if doc_ids is None else np.fromiter(doc_ids, np.int64)
    read_partition = functools.partial(
        _read_files, get_qualified_uri(spark, folder), requested_ids
    )
    partitioned_manifest = manifest.repartitionByRange(
        max(1, manifest.count()), "start"
    )
    return partitioned_manifest.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, tokens binary"
    )
