"""Queries that run the corpus operators on a folder's ``documents`` and ``embeddings`` tables and summarize the output.

Text and tokens are reported as lengths and hashes, so that two runs over a large corpus can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    inline,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    substring,
    transform,
)

from tillworks.llm import byte_bpe
from tillworks.llm.documents import text_bytes
from tillworks.llm.line_dedup import find_repeated_lines
from tillworks.llm.neighbours import nearest_neighbours
from tillworks.llm.packing import pack_documents
from tillworks.llm.quality import METRIC_COLUMNS, assess_quality
from tillworks.llm.sharding import assign_shards
from tillworks.llm.simhash import near_duplicate_classes
from tillworks.llm.substring_dedup import find_repeated_substrings
from tillworks.llm.token_counts import count_tokens
from tillworks.llm.token_files import read_token_files, write_token_files
from tillworks.llm.tokenizing import TOKEN_DTYPE, vocabulary_path
from tillworks.sources.scratch import scratch_folder
from tillworks.sources.tables import read_table

# Storage overhead per record: an id and a length field.
_RECORD_HEADER_BYTES = 16


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def bpe_round_trip(
    spark: SparkSession, folder: str, ranks_path: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count, with hashes of the token ids and the decoded bytes."""
    ranks_path = ranks_path or vocabulary_path("byte_bpe_50k.tiktoken")
    return byte_bpe.round_trip(_documents(spark, folder), ranks_path).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, failing line counts per rule, and ``kept`` flag."""
    return assess_quality(_documents(spark, folder)).select("doc_id", *METRIC_COLUMNS)


def stored_tokens(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    tokenizer_path: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write the corpus as seekable token files, then read them back and summarize each document."""
    out = out or scratch_folder(spark, "tokens")
    write_token_files(
        _documents(spark, folder),
        out,
        tokenizer_path or vocabulary_path("byte_bpe_50k.json"),
        end_id,
    )
    return read_token_files(spark, out).select(
        "doc_id", "start", "n_tokens", crc32("tokens").alias("ids_crc32")
    )


def shuffled_shards(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Return each document's shard and slot. Shards are balanced by row count, so adding one reassigns all rows."""
    return assign_shards(_documents(spark, folder), shards).select(
        "doc_id",
        (octet_length(text_bytes()).cast("long") + _RECORD_HEADER_BYTES).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def deduplicated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents, and return removal counts and a hash of the remainder."""
    return find_repeated_substrings(_documents(spark, folder)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def simhash_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its near-duplicate cluster."""
    clusters = near_duplicate_classes(_documents(spark, folder))
    return clusters.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with previously seen three-line windows removed, along with removal counts."""
    return find_repeated_lines(_documents(spark, folder)).select(
        "doc_id",
        col("kept_text").alias("text"),
        "n_lines",
        "n_removed_lines",
        size("removed_spans").cast("long").alias("n_spans"),
    )


def embedding_neighbours(
    spark: SparkSession, folder: str, k: int = 20, every: int = 20
) -> DataFrame:
    """Return the top ``k`` neighbours by inner product for each embedding whose id is a multiple of ``every``."""
    embeddings = read_table(spark, folder, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % every == 0), k
    )


def unigram_token_counts(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's unigram token count and size in bytes."""
    token_counts = count_tokens(
        _documents(spark, folder), model_path or vocabulary_path("piece_bpe_32k.model")
    )
    return token_counts.select(
        "doc_id", "n_tokens", octet_length(text_bytes()).cast("long").alias("n_bytes")
    )


def pack_and_list_pieces(
    docs: DataFrame, tokenizer_path: str | None = None, end_id: int = 1
) -> DataFrame:
    """Pack documents into sequences, and return one row per piece with its position, token ids and checksum."""

    def with_tokens(piece: Column) -> Column:
        byte_offset, n_bytes = (
            TOKEN_DTYPE.itemsize * piece[name].cast("int")
            for name in ("offset", "length")
        )
        return piece.withField("tokens", substring("tokens", byte_offset + 1, n_bytes))

    sequences = pack_documents(
        docs, tokenizer_path or vocabulary_path("word_bpe_49k.json"), end_id
    )
    return sequences.select(
        "sequence_id", inline(transform("pieces", with_tokens))
    ).select(
        "doc_id",
        col("piece").cast("int"),
        "start",
        "length",
        crc32("tokens").alias("ids_crc32"),
        "sequence_id",
        "offset",
        "tokens",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece within the packed 4,096-token training sequences."""
    return pack_and_list_pieces(_documents(spark, folder)).drop("tokens")
