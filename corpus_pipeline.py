"""Corpus preprocessing pipeline: quality filtering, three deduplication stages, and training sequence packing.

Each stage consumes the previous stage's output, which is checkpointed as Parquet in the shared directory
``spark.checkpoint.dir`` and read back, so executor loss never triggers recomputation of an earlier stage.

All stages except the last preserve the input schema and update ``n_chars`` where the text changed. Null IDs sort last.
Duplicate rows are treated as one document, and the near-duplicate stage reduces them to one row. Every stage accepts
empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from tillworks.llm.line_dedup import remove_repeated_lines
from tillworks.llm.quality import filter_by_quality
from tillworks.llm.queries import pack_and_list_pieces
from tillworks.llm.simhash import drop_near_duplicates
from tillworks.llm.substring_dedup import remove_repeated_substrings
from tillworks.sources.scratch import checkpoint_to_parquet
from tillworks.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines and documents that fail the quality rules, including documents with null or empty text."""
    return filter_by_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen three-line windows and drop documents that lose all their words as a result."""
    return remove_repeated_lines(docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each SimHash cluster (three-word shingles, linked at Hamming distance <= 2)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def suffix_array_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and drop documents that lose all their words as a result."""
    return remove_repeated_substrings(docs)


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece with its position and token IDs."""
    return pack_and_list_pieces(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("suffix_array_dedup", suffix_array_dedup),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir), release_shuffles=True)
    return docs
