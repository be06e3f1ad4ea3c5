"""Corpus-wide deduplication of consecutive lines, using only built-in Spark functions.

Every sliding window of lines is hashed. A salted aggregation finds the first occurrence of each duplicate window, and
the lines covered by later occurrences are merged into spans and removed. Only hashes and line numbers are aggregated;
the texts are shuffled once, for the join with their spans.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    count,
    flatten,
    greatest,
    inline_outer,
    lit,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillworks.llm.documents import (
    DOC_KEY,
    deduplicate_hot_keys,
    has_word,
    with_doc_key,
    select_with_results,
    select_with_text,
)
from tillworks.llm.spans import covered_length, gaps, with_merged_spans
from tillworks.operators.groups import with_group_totals
from tillworks.sources.scratch import checkpoint

WINDOW_LINES = 3


def _with_lines(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "lines", when(col("text") != "", split("text", "\n")).otherwise(array())
    )


def _hash_line_windows(df: DataFrame, window_lines: int) -> DataFrame:
    """Return one row per window with its document key, line range and 128-bit hash (as two 64-bit columns)."""
    lines = col("lines")
    nonblank_indices = col("filled")

    def hash_window(start: Column, index: Column) -> Column:
        lines_in_window = [
            lines[nonblank_indices[index + offset]] for offset in range(window_lines)
        ]
        return struct(
            start.alias("start"),
            (nonblank_indices[index + window_lines - 1] + 1).alias("end"),
            xxhash64(lit(1), *lines_in_window).alias("high"),
            xxhash64(lit(2), *lines_in_window).alias("low"),
        )

    nonblank_expr = array_compact(
        transform(lines, lambda line, index: when(has_word(line), index))
    )
    starts = F.slice(
        nonblank_indices, 1, greatest(size(nonblank_indices) - window_lines + 1, lit(0))
    )
    # With a non-outer generator, the optimizer would split every text again to filter out those without windows.
    windows = (
        _with_lines(df)
        .withColumn("filled", nonblank_expr)
        .select(*DOC_KEY, inline_outer(transform(starts, hash_window)))
    )
    return windows.filter(col("start").isNotNull())


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    occurrence = struct(*DOC_KEY, "start")
    aggs = {"earliest": F.min(occurrence), "occurrences": count("*")}
    stats_df = with_group_totals(
        windows,
        ["high", "low"],
        aggs,
        col("occurrences") > 1,
        spread_by=[*DOC_KEY, "start"],
    )
    return stats_df.filter(occurrence > col("earliest")).select(
        *DOC_KEY, "start", "end"
    )


def _with_deduplicated_text(docs: DataFrame, window_lines: int) -> DataFrame:
    if window_lines < 1:
        raise ValueError("A window needs at least one line")
    keyed_df = with_doc_key(docs)
    windows = checkpoint(
        _hash_line_windows(deduplicate_hot_keys(keyed_df), window_lines)
    )
    annotated_df = _with_lines(
        with_merged_spans(keyed_df, _find_duplicate_windows(windows))
    )
    lines, spans = col("lines"), col("spans")
    retained_slices = transform(
        gaps(spans, size(lines)),
        lambda gap: F.slice(lines, gap["start"] + 1, gap["end"] - gap["start"]),
    )
    deduped_text = when(size(spans) == 0, col("text")).otherwise(
        array_join(flatten(retained_slices), "\n")
    )
    return annotated_df.withColumn("kept_text", deduped_text)


def find_repeated_lines(docs: DataFrame, window_lines: int = WINDOW_LINES) -> DataFrame:
    """Add ``kept_text``: the text after removing every window of lines that occurred earlier in the corpus.

    Lines are split on line feeds and compared exactly. A window is ``window_lines`` consecutive non-blank lines; blank
    lines inside it are removed with it. Earlier means a smaller document id, or a lower line number in the same
    document, and is evaluated on the input. Also adds ``n_lines``, ``n_removed_lines`` and ``removed_spans``.

    A null or empty text has no lines and is unchanged, as is any text shorter than a window. Null ids sort last, texts
    with the same id are ordered by hash, and duplicate rows count as one document and get the same result. Result
    columns overwrite input columns of the same name. Empty input produces empty output.
    """
    return select_with_results(
        docs,
        _with_deduplicated_text(docs, window_lines),
        kept_text=col("kept_text"),
        n_lines=size("lines").cast("long"),
        n_removed_lines=covered_length(col("spans")),
        removed_spans=col("spans"),
    )


def remove_repeated_lines(
    docs: DataFrame, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Replace each text with its ``kept_text`` from ``find_repeated_lines``, dropping documents that lose all words."""
    return select_with_text(
        docs, _with_deduplicated_text(docs, window_lines), col("kept_text")
    )
