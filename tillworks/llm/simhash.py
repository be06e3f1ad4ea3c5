"""Near-duplicate detection with SimHash fingerprints and multi-index hashing.

Fingerprints are indexed by each of their two halves (Norouzi, Punjani and Fleet, 2012). Two fingerprints within a small
Hamming distance are even closer in at least one half, so it is enough to probe a small Hamming ball around each half
and verify each candidate's full distance. Only distinct fingerprints are searched, so exact duplicates add no cost.
"""

from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    explode,
    expr,
    from_json,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tillworks.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    split_words,
    expand_ranges,
)
from tillworks.llm.documents import (
    DOC_KEY,
    passthrough_sort_key,
    sanitized_text,
    with_doc_key,
    select_with_results,
)
from tillworks.llm.tasks import apply_in_chunks
from tillworks.operators.components import connected_components
from tillworks.operators.groups import first_per_key, with_group_totals
from tillworks.sources.scratch import checkpoint

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
# For buckets larger than this, enumerate and look up every possible match instead of scanning the bucket.
HOT_BUCKET_THRESHOLD = 1024

_HASH_SEED = 42
_HALF_BITS = 32
_SALT_BUCKETS = 64


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words, word_offsets = split_words(pc.ascii_lower(texts.cast(pa.string())))
    buffer, byte_offsets = flatten_bytes(pc.binary_join_element_wise(words, "", " "))
    n_words = np.diff(word_offsets)
    n_shingles = np.where(
        n_words < shingle_words, n_words > 0, n_words - shingle_words + 1
    )
    starts = expand_ranges(word_offsets[:-1], n_shingles)
    ends = starts + np.repeat(np.minimum(n_words, shingle_words), n_shingles)
    shingles = map(
        buffer.tobytes().__getitem__,
        map(
            slice, memoryview(byte_offsets[starts]), memoryview(byte_offsets[ends] - 1)
        ),
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8", len(starts)
    )

    non_empty = np.flatnonzero(n_shingles)
    shingle_offsets = lengths_to_offsets(n_shingles)[non_empty]
    fingerprints = np.zeros(len(n_shingles), np.uint64)
    for byte_index, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T.copy()):
        for bit in range(8):
            votes = np.add.reduceat(values >> bit & 1, shingle_offsets, dtype=np.int32)
            fingerprints[non_empty] |= (votes > n_shingles[non_empty] // 2).astype(
                np.uint64
            ) << (8 * byte_index + bit)
    return pa.array(fingerprints.view(np.int64))


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add or replace ``fingerprint``, the 64-bit SimHash of the full ``text``.

    ASCII letters are lowercased. A shingle is ``shingle_words`` consecutive words joined by spaces, or all words if
    there are fewer. A bit is set if it is set in the XXH64 of more than half the shingles, including duplicates; ties
    resolve to 0. Text with no words, including null or empty text, has fingerprint 0.
    """
    fingerprint_fn = partial(_compute_fingerprints, shingle_words=shingle_words)
    return docs.withColumn(
        "fingerprint",
        apply_in_chunks(docs.sparkSession, fingerprint_fn, sanitized_text(), "long"),
    )


def _hamming_ball_masks(radius: int) -> Column:
    """Return the XOR masks that flip up to ``radius`` bits of a fingerprint half; empty for a negative radius."""
    bit_combinations = (
        bits
        for n_bits in range(radius + 1)
        for bits in combinations(range(_HALF_BITS), n_bits)
    )
    return from_json(
        lit(str([sum(1 << bit for bit in bits) for bits in bit_combinations])),
        "array<long>",
    )


def find_near_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    hot_threshold: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return all pairs ``a``, ``b`` within Hamming distance ``max_distance``, given distinct fingerprints.

    A pair may appear more than once. Each probe costs at most ``hot_threshold`` comparisons or one Hamming ball
    enumeration, regardless of how many fingerprints share a half.
    """
    # Pigeonhole principle: if a matching pair's low halves exceed their radius, the high halves are within theirs.
    radii = {0: max_distance // 2, _HALF_BITS: (max_distance - 1) // 2}
    half = expr("shiftrightunsigned(fingerprint, shift)").bitwiseAND(2**_HALF_BITS - 1)
    index = fingerprints.select(
        "fingerprint", explode(lit(list(radii))).alias("shift")
    ).withColumn("half", half)
    bucket_sizes = index.groupBy("shift", "half").agg(count("*").alias("size"))

    masks = when(col("shift") == 0, _hamming_ball_masks(radii[0])).otherwise(
        _hamming_ball_masks(radii[_HALF_BITS])
    )
    probe_key = col("half").bitwiseXOR(col("mask"))
    # Probe only from the larger half to the smaller, to avoid generating pairs in both directions.
    probes = index.withColumn("mask", explode(masks)).filter(probe_key <= col("half"))
    probes = probes.select("fingerprint", "shift", probe_key, bit_count("mask")).toDF(
        "a", "shift", "half", "spent"
    )
    hits = checkpoint(
        probes.join(bucket_sizes, ["shift", "half"]).filter(
            (col("spent") > 0) | (col("size") > 1)
        )
    )

    a, b = col("a"), col("b")
    is_match = ((col("spent") > 0) | (a > b)) & (
        bit_count(a.bitwiseXOR(b)) <= max_distance
    )
    scanned_pairs = hits.filter(col("size") <= hot_threshold).join(
        index.withColumnRenamed("fingerprint", "b"), ["shift", "half"]
    )
    other_half_masks = array(
        *[
            _hamming_ball_masks(max_distance - n_flipped)
            for n_flipped in range(radii[0] + 1)
        ]
    )[col("spent")]
    other_half = expr(
        f"(shiftrightunsigned(a, {_HALF_BITS} - shift) & {2**_HALF_BITS - 1}) ^ mask"
    )
    enumerated_pairs = (
        hits.filter(col("size") > hot_threshold)
        .repartition("a")
        .withColumn("mask", explode(other_half_masks))
        .withColumn("other", other_half)
        .withColumn(
            "b",
            expr(f"shiftleft(half, shift) | shiftleft(other, {_HALF_BITS} - shift)"),
        )
        .join(fingerprints.select(col("fingerprint").alias("b")), "b", "left_semi")
    )
    return (
        scanned_pairs.filter(is_match)
        .select(a, b)
        .union(enumerated_pairs.filter(is_match).select(a, b))
    )


def _cluster_near_duplicates(
    keyed_docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key, ``doc_id``, ``fingerprint`` and ``leader`` (the key and id of its cluster's first row)."""
    if shingle_words < 1 or max_distance < 0:
        raise ValueError("A shingle needs a word, and a distance cannot be negative")
    salt = pmod(xxhash64(*DOC_KEY), lit(_SALT_BUCKETS)).alias("salt")
    fingerprints = checkpoint(
        with_fingerprints(keyed_docs, shingle_words).select(
            "doc_id", *DOC_KEY, "fingerprint", salt
        )
    )
    salted_groups = checkpoint(
        fingerprints.groupBy("fingerprint", "salt").agg(
            F.min(struct(*DOC_KEY, "doc_id")).alias("first")
        )
    )
    components = connected_components(
        find_near_pairs(salted_groups.select("fingerprint").distinct(), max_distance)
    )
    labelled_groups = salted_groups.join(
        components.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    cluster_key = struct(
        "component", when(col("component").isNull(), col("fingerprint")).alias("alone")
    )
    representatives = with_group_totals(
        checkpoint(labelled_groups.withColumn("class", cluster_key)),
        ["class"],
        {"leader": F.min("first")},
        lit(True),
        ["first"],
    )
    return fingerprints.join(representatives, ["fingerprint", "salt"]).select(
        "doc_id", *DOC_KEY, "fingerprint", "leader"
    )


def near_duplicate_classes(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in the cluster) for each input row.

    Clusters are the connected components formed by linking fingerprints within Hamming distance ``max_distance``.
    Null and empty texts have fingerprint 0 and are clustered like any other. Duplicate rows each produce an output row,
    and ``component_id`` is null only if every id in the cluster is null. Other columns are ignored, and empty input
    produces empty output.
    """
    clusters = _cluster_near_duplicates(with_doc_key(docs), shingle_words, max_distance)
    return clusters.select(
        "doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per ``near_duplicate_classes`` cluster: the one with the smallest id, with all its columns.

    Ties on id are broken by the text hash, then by the other columns.
    """
    keyed_docs = with_doc_key(docs)
    clusters = _cluster_near_duplicates(keyed_docs, shingle_words, max_distance)
    representative_keys = clusters.filter(
        struct(*DOC_KEY, "doc_id") == col("leader")
    ).select(*DOC_KEY)
    return select_with_results(
        docs,
        first_per_key(
            keyed_docs.join(representative_keys, DOC_KEY, "left_semi"),
            DOC_KEY,
            [passthrough_sort_key(keyed_docs)],
        ),
    )
