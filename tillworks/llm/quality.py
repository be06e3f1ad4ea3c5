"""Line-level quality filtering: check every line, remove those that fail, and reject documents that lose too much text.

Word-level rules are evaluated once per distinct word in a batch and aggregated by line. No shuffle is required.
"""

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillworks.llm.arrays import (
    to_list_array,
    list_offsets,
    lengths_to_offsets,
    row_sums,
    split_words,
)
from tillworks.llm.documents import (
    sanitized_text,
    with_doc_key,
    select_with_results,
    select_with_text,
)
from tillworks.llm.tasks import apply_in_chunks

# Patterns matched against individual words.
_SYMBOL = r"[#*$%&|<>]"
_SENTENCE_END = r"""[.!?…؟۔।]["'”’»«“)\]]*$|[。！？]"""
_NOISE = r"[#*$%&|<>]{2}|[!?]{2}"
_MENU_SEPARATOR = r"^(?:[|>›»·•/]|::)$"

_ASSESSMENT_FIELDS = {
    "n_words": "long",
    "word_chars": "long",
    "n_symbols": "long",
    "n_dup_lines": "long",
    "n_repeat_words": "long",
    "base_failed": "boolean",
    "kept": "boolean",
    "n_punctuation_lines": "long",
    "n_navigation_lines": "long",
    "n_boilerplate_lines": "long",
    "lost_chars": "long",
    "clean_text": "string",
}
METRIC_COLUMNS = [name for name in _ASSESSMENT_FIELDS if name != "clean_text"]


@dataclass(frozen=True)
class QualityRules:
    """Thresholds and phrase lists for the quality filter.

    A line fails the **punctuation** rule if it has no sentence terminator, or if more than ``max_noisy_percent`` of
    its words contain consecutive symbols or consecutive ``!``/``?`` marks. It is **navigation** if it matches one of
    the ``navigation_labels``, or is a list with two or more separators and at most ``menu_item_words`` words per item.
    It is **boilerplate** if it contains one of the ``boilerplate_phrases`` and has at most ``notice_words`` words;
    longer lines are assumed to only mention the phrase.
    """

    min_words: int = 50
    max_repeated_percent: int = 50
    max_lost_percent: int = 40
    max_noisy_percent: int = 50
    menu_item_words: int = 3
    notice_words: int = 30
    navigation_labels: tuple[str, ...] = (
        "about us",
        "back to top",
        "click here",
        "contact us",
        "home",
        "learn more",
        "log in",
        "menu",
        "next page",
        "previous page",
        "read more",
        "share this",
        "sign in",
        "sign up",
        "skip to content",
    )
    boilerplate_phrases: tuple[str, ...] = (
        "all rights reserved",
        "cookie policy",
        "copyright (c)",
        "enable javascript",
        "licensed under",
        "lorem ipsum",
        "privacy policy",
        "spdx-license-identifier",
        "subscribe to our",
        "terms of service",
        "terms of use",
        "use cookies",
        "use of cookies",
        "uses cookies",
        "©",
    )


def _matches(strings: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(strings, pattern, ignore_case=True).to_numpy(
        zero_copy_only=False
    )


def _has_phrase(
    lines: pa.Array, phrases: tuple[str, ...], template: str = "{}"
) -> np.ndarray:
    if not phrases:
        return np.zeros(len(lines), bool)
    return _matches(lines, template.format("|".join(map(re.escape, phrases))))


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Encode each distinct ``(left, right)`` pair as a dense integer code."""
    return pd.factorize(
        left.astype(np.int64) * (int(right.max(initial=0)) + 1) + right
    )[0]


def _parent_indices(offsets: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def _repeated_trigram_mask(word_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the words in trigrams that occur more than once in the same document."""
    doc_indices = _parent_indices(offsets)
    first_word_keys = doc_indices[:-2] * len(word_ids) + word_ids[:-2]
    trigram_ids = _factorize_pairs(
        _factorize_pairs(first_word_keys, word_ids[1:-1]), word_ids[2:]
    )
    starts = np.flatnonzero(doc_indices[:-2] == doc_indices[2:])
    repeated_starts = starts[np.bincount(trigram_ids[starts])[trigram_ids[starts]] > 1]
    mask = np.zeros(len(word_ids), bool)
    mask[repeated_starts] = mask[repeated_starts + 1] = mask[repeated_starts + 2] = True
    return mask


def _duplicate_line_mask(lines: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the lines that duplicate an earlier line in the same document."""
    codes = _factorize_pairs(
        _parent_indices(offsets), lines.dictionary_encode().indices.to_numpy()
    )
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[np.unique(codes, return_index=True)[1]] = False
    return is_duplicate


def _assess(texts: pa.Array, rules: QualityRules) -> pa.StructArray:
    doc_lines = pc.split_pattern(texts.cast(pa.string()), "\n")
    lines = doc_lines.flatten()
    line_offsets = list_offsets(doc_lines)
    words, word_offsets = split_words(lines)
    encoded_words = words.dictionary_encode()
    vocabulary = encoded_words.dictionary
    word_ids = encoded_words.indices.to_numpy()

    def sum_by_line(vocabulary_values: np.ndarray) -> np.ndarray:
        return row_sums(vocabulary_values[word_ids], word_offsets)

    def sum_by_doc(line_values: np.ndarray) -> np.ndarray:
        return row_sums(line_values, line_offsets)

    word_counts = np.diff(word_offsets)
    char_counts = sum_by_line(pc.utf8_length(vocabulary).to_numpy())
    is_unterminated = (word_counts > 0) & (
        sum_by_line(_matches(vocabulary, _SENTENCE_END)) == 0
    )
    fails_punctuation = is_unterminated | (
        100 * sum_by_line(_matches(vocabulary, _NOISE))
        > rules.max_noisy_percent * word_counts
    )
    n_separators = sum_by_line(_matches(vocabulary, _MENU_SEPARATOR))
    is_menu = (n_separators >= 2) & (
        word_counts - n_separators <= rules.menu_item_words * (n_separators + 1)
    )
    is_navigation = is_menu | _has_phrase(
        lines, rules.navigation_labels, r"^[^\pL\pN]*(?:{})[^\pL\pN]*$"
    )
    is_boilerplate = (word_counts <= rules.notice_words) & _has_phrase(
        lines, rules.boilerplate_phrases
    )
    passed = ~(fails_punctuation | is_navigation | is_boilerplate)

    n_words = sum_by_doc(word_counts)
    word_chars = sum_by_doc(char_counts)
    lost_chars = sum_by_doc(char_counts * ~passed)
    doc_offsets = word_offsets[line_offsets]
    n_repeat_words = row_sums(
        _repeated_trigram_mask(word_ids, doc_offsets), doc_offsets
    )
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeated_percent * n_words
    )
    assessment = {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": sum_by_doc(
            sum_by_line(pc.count_substring_regex(vocabulary, _SYMBOL).to_numpy())
        ),
        "n_dup_lines": sum_by_doc(
            _duplicate_line_mask(lines, line_offsets) & (word_counts > 0)
        ),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed
        & (100 * lost_chars <= rules.max_lost_percent * word_chars),
        "n_punctuation_lines": sum_by_doc(fails_punctuation),
        "n_navigation_lines": sum_by_doc(is_navigation),
        "n_boilerplate_lines": sum_by_doc(is_boilerplate),
        "lost_chars": lost_chars,
        "clean_text": pc.binary_join(
            to_list_array(
                lines.filter(passed), lengths_to_offsets(passed)[line_offsets]
            ),
            "\n",
        ),
    }
    return pa.StructArray.from_arrays(
        [assessment[name] for name in _ASSESSMENT_FIELDS], list(_ASSESSMENT_FIELDS)
    )


def _with_assessment(docs: DataFrame, rules: QualityRules) -> DataFrame:
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _ASSESSMENT_FIELDS.items()
    )
    assessment = apply_in_chunks(
        docs.sparkSession, lambda texts: _assess(texts, rules), sanitized_text(), schema
    )
    return with_doc_key(docs).withColumn("findings", assessment)


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add quality metrics, ``clean_text`` (the text without failing lines) and a ``kept`` flag to each document.

    Words are split on ASCII whitespace and lines on line feeds. These metrics are computed on the original text:
    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate
    an earlier line) and ``n_repeat_words`` (words in repeated trigrams). A document with too few words or too many
    repeated words is flagged ``base_failed``. Any other document is kept unless too many of its word characters are in
    failing lines (``lost_chars``). A line is counted under every rule that it fails; blank lines pass.

    Null or empty text has no words and is rejected. Each row is assessed in full and independently, so duplicate rows,
    null ids and other columns pass through. Result columns overwrite existing columns of the same name, and empty
    input produces empty output.
    """
    return select_with_results(
        docs,
        _with_assessment(docs, rules),
        **{name: col("findings")[name] for name in _ASSESSMENT_FIELDS},
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that pass ``assess_quality``, with their original columns and failing lines removed."""
    return select_with_text(
        docs,
        _with_assessment(docs, rules).where("findings.kept"),
        col("findings.clean_text"),
    )
