"""Small synthetic corpora and single-machine reference implementations of the corpus operators."""

import math
import random
import re
import zlib
from collections import Counter
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from tillworks.llm.tokenizing import vocabulary_path

# Synthetic edge cases for splitting, case folding and encoding.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\n",
    "one",
    "Two  WORDS ",
    "It's they're I'LL 'd, 3.14 and 1,000...\n\n\nnext\x0bline\x0c\x1c\x1f\x85\xa0end   x　 y",
    "ÉCOLE İstanbul ΟΔΟΣ straße é ́. 你好，世界。 こんにちは мир, नमस्ते 👩‍👩‍👧 � \x00 nul",
    "before <|endoftext|> after\xa0 <|startoftext|>. <s> <unk> <0x41> ▁mark",
    "a" * 3000,
    "=" * 700 + " " * 600 + "ab" * 400,
]

# Intermediate and output column names, some with different casing, plus two names that require quoting.
COLLIDING_COLUMNS = [
    "place",
    "digest",
    "block",
    "spans",
    "lines",
    "data",
    "findings",
    "number",
    "first",
    "salt",
    "_salt",
    "_place",
    "_carried_0",
    "new_text",
    "leader",
    "start",
    "END",
    "a.b",
    "back`tick",
]


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_sentence(rng: random.Random, n_words: int = 10) -> str:
    """Generate a sentence of random pseudo-words ending in a period."""
    syllables = "ka lo mi ne ru sta ver ing tho que él ün ña bre os ti".split()
    return (
        " ".join(
            "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
        ).capitalize()
        + "."
    )


def random_prose(rng: random.Random, n_lines: int) -> str:
    """Generate text with one random sentence per line."""
    return "\n".join(random_sentence(rng) for _ in range(n_lines))


def generate_fuzz_texts(count: int) -> list[str]:
    """Generate random strings from fragments that exercise tokenizer split boundaries."""
    rng = random.Random(2)
    fragments = [
        *"aZ9.,'!é你😀 \n\t\r\xa0\x85 　́Σ",
        "  ",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    return ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(count)]


def edge_case_rows() -> list[tuple]:
    """Return (ID, text) rows: edge cases, prose, a very long text, a duplicate row, and duplicate, null and extreme IDs."""
    rng = random.Random(1)
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(random_prose(rng, n_lines) for n_lines in (1, 8, 30, 2500)),
            ],
            start=10,
        )
    )
    return [
        *rows,
        rows[-2],
        (rows[-2][0], "same id"),
        (None, "no id"),
        (None, None),
        (-5, "low"),
        (2**62, "high"),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], n_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text`` columns."""
    doc_ids, texts = zip(*rows)
    table = pa.table(
        {"doc_id": pa.array(doc_ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(n_partitions)


def with_colliding_columns(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Add ``COLLIDING_COLUMNS`` and ``extra_columns``, each with its own name as a literal value."""
    return docs.select(
        "*", *[lit(name).alias(name) for name in (*COLLIDING_COLUMNS, *extra_columns)]
    )


def assert_colliding_columns_preserved(rows: list) -> None:
    """Assert that ``rows`` is non-empty and its ``COLLIDING_COLUMNS`` values are unchanged."""
    assert rows and all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)


def load_sample_rows(data_dir: str) -> list[tuple]:
    """Load (ID, text) rows from the ``documents`` table in ``data_dir``, sorted by ID."""
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return sorted(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def reference_token_ids(
    file_name: str, texts: list[str | None], eos_id: int
) -> list[list[int]]:
    """Encode each full text with the ``tokenizers`` library and append ``eos_id``."""
    tokenizer = Tokenizer.from_file(vocabulary_path(file_name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        for text in texts
    ]


def as_bytes(ids: list[int]) -> bytes:
    """Serialize token IDs as little-endian unsigned 32-bit integers."""
    return np.array(ids, "<u4").tobytes()


def _group_by_id(rows: list[tuple]) -> list[list[tuple]]:
    sorted_rows = sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0))
    return [list(group) for _, group in groupby(sorted_rows, lambda row: row[0])]


def _mask_to_spans(mask: list[bool]) -> list[tuple[int, int]]:
    return [
        tuple(span)
        for span in np.flatnonzero(np.diff([False, *mask, False]))
        .reshape(-1, 2)
        .tolist()
    ]


def reference_line_dedup(rows: list[tuple], window_size: int = 3) -> dict[tuple, tuple]:
    """Map each row to its deduplicated text and removed line spans."""
    seen, results = set(), {}
    for doc_id, text in (row for group in _group_by_id(rows) for row in group):
        lines = text.split("\n") if text else []
        nonblank_indices, removed = [
            i for i, line in enumerate(lines) if split_words(line)
        ], [False] * len(lines)
        for window in zip(
            *(nonblank_indices[offset:] for offset in range(window_size))
        ):
            content = tuple(lines[i] for i in window)
            if content in seen:
                removed[window[0] : window[-1] + 1] = [True] * (
                    window[-1] + 1 - window[0]
                )
            seen.add(content)
        kept_text = "\n".join(
            line for line, is_removed in zip(lines, removed) if not is_removed
        )
        results[doc_id, text] = text and kept_text, _mask_to_spans(removed)
    return results


def reference_substring_dedup(
    rows: list[tuple], length: int = 50
) -> dict[tuple, tuple]:
    """Map each row to its deduplicated bytes and removed byte spans."""
    seen, results = set(), {}
    for group in _group_by_id(rows):
        group_substrings = set()
        for doc_id, text in group:
            data = (text or "").encode()
            removed = [False] * len(data)
            for i in range(len(data) - length + 1):
                group_substrings.add(data[i : i + length])
                if data[i : i + length] in seen:
                    removed[i : i + length] = [True] * length
            results[doc_id, text] = bytes(
                b for b, is_removed in zip(data, removed) if not is_removed
            ), _mask_to_spans(removed)
        seen |= group_substrings
    return results


def remove_chars_in_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """Remove every character that overlaps one of the given byte spans."""
    bounds = [0, *(bound for span in spans for bound in span), None]
    return "".join(
        text.encode()[start:end].decode(errors="ignore")
        for start, end in zip(bounds[::2], bounds[1::2])
    )


def reference_simhash(text: str | None, shingle_size: int = 3) -> int:
    """Compute the unsigned SimHash fingerprint of a text."""
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    hashes = [
        xxh64_intdigest(b" ".join(words[i : i + shingle_size]), 42) for i in starts
    ]
    bit_counts = Counter(
        bit for value in hashes for bit in range(64) if value >> bit & 1
    )
    return sum(1 << bit for bit, count in bit_counts.items() if 2 * count > len(hashes))


def reference_clusters(
    fingerprints: list[tuple[int, int]], max_distance: int = 2
) -> dict[int, int]:
    """Cluster (ID, fingerprint) pairs by brute force and map each fingerprint to its connected component's minimum ID."""
    component_ids = {}
    for doc_id, start in sorted(fingerprints):
        frontier = [] if start in component_ids else [start]
        for current in frontier:
            component_ids[current] = doc_id
            neighbours = {
                other
                for _, other in fingerprints
                if (other ^ current).bit_count() <= max_distance
            }
            frontier += neighbours - set(frontier)
    return component_ids


def expected_pieces(rows: list[tuple], capacity: int) -> list[tuple]:
    """Return the document ID, piece index, start offset and serialized token IDs of each expected piece."""
    encoded = reference_token_ids("word_bpe_49k.json", [text for _, text in rows], 1)
    return [
        (doc_id, piece_index, piece_index * capacity, as_bytes(piece))
        for (doc_id, _), ids in zip(rows, encoded)
        for piece_index, piece in enumerate(batched(ids, capacity))
    ]


def assert_valid_packing(pieces: list, rows: list[tuple]) -> None:
    """Assert that the pieces match the input rows and are packed contiguously into a near-minimal number of sequences."""
    assert sorted(piece[:5] for piece in pieces) == sorted(
        (*piece_key, len(ids) // 4, zlib.crc32(ids))
        for *piece_key, ids in expected_pieces(rows, 4096)
    )
    seq_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == seq_lengths[piece.sequence_id]
        seq_lengths[piece.sequence_id] += piece.length
    assert max(seq_lengths.values()) <= 4096 and len(seq_lengths) <= math.ceil(
        1.01 * seq_lengths.total() / 4096
    )
