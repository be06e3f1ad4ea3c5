"""Read any number of export files in one scan, parsing each with its own header.

Spark's CSV reader applies one schema to all files. This module instead reads files as text, which also lets a large
file be split across tasks, and joins each line to its file's header. Multiline fields are not supported.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_repeat,
    array_size,
    coalesce,
    col,
    explode,
    floor,
    get,
    least,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    sequence,
    transform,
    url_decode,
    url_encode,
    when,
)

from tillworks.functions import evaluate_once
from tillworks.functions.fields import null_if_missing, split_fields, unquote
from tillworks.operators.frames import union_by_name
from tillworks.operators.groups import first_per_key, materialize_lookup
from tillworks.sources.storage import get_absolute_path

# An export is identified by its branch folder and its path within that folder.
EXPORT_KEY = ["folder", "file_name"]

LINES_PER_PART = 500_000

# Spark's placeholder for an empty partition value.
_EMPTY_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Lines that duplicate a header are restored in batches of this size, so row size does not grow with file size.
_REPEATS_PER_ROW = 10_000


@dataclass(frozen=True, eq=False)
class Exports:
    """Non-empty ``lines`` and their ``headers``, joinable on ``key``; ``is_data`` excludes header lines after the join.

    ``headers`` has the ``EXPORT_KEY`` columns plus ``columns``, the array of column names in each header.
    """

    headers: DataFrame
    lines: DataFrame
    key: Sequence[str]
    is_data: Column

    def only(self, export_keys: DataFrame) -> "Exports":
        """Return a copy restricted to the exports in ``export_keys``."""
        return replace(
            self,
            headers=materialize_lookup(
                self.headers.join(export_keys, EXPORT_KEY, "left_semi")
            ),
        )

    def records(self) -> DataFrame:
        """Return the well-formed data lines, with values in ``fields`` and column names in ``columns``."""
        return self._split(self.headers).filter(_is_well_formed())

    def malformed(self) -> DataFrame:
        """Return the data lines with an unclosed quote or a field count that differs from the header's."""
        return (
            self._split(self.headers)
            .filter(~_is_well_formed())
            .select(*EXPORT_KEY, "line_text")
        )

    def select(self, *names: str) -> DataFrame:
        """Select the named columns as strings from well-formed data lines. Columns missing from a file are null."""
        indices = {
            name: array_position("columns", name).cast("int") - 1 for name in names
        }
        records = self._split(self.headers.withColumns(indices)).filter(
            _is_well_formed()
        )
        selected = records.select(
            *EXPORT_KEY,
            "columns",
            *[get("fields", col(name)).alias(name) for name in names],
        )
        unquoted = selected.withColumns({name: unquote(col(name)) for name in names})
        return unquoted.withColumns({name: null_if_missing(name) for name in names})

    def _split(self, headers: DataFrame) -> DataFrame:
        data_lines = self.lines.join(headers, list(self.key)).filter(self.is_data)
        return data_lines.withColumn("fields", evaluate_once(split_fields("line_text")))


def _is_well_formed() -> Column:
    return coalesce(array_size("fields") == array_size("columns"), lit(False))


def _extract_headers(lines: DataFrame, key: Sequence[str]) -> DataFrame:
    """Extract each file's first non-empty line as its header. A file with only empty lines gets null ``columns``."""
    is_empty = col("line_text") == ""
    headers = first_per_key(lines, key, [is_empty, "line_no"])
    columns = when(~is_empty, transform(split_fields("line_text"), unquote)).alias(
        "columns"
    )
    return headers.select(
        *key,
        col("line_no").alias("header_no"),
        col("line_text").alias("header_text"),
        columns,
    )


def read_archive(archive: DataFrame) -> Exports:
    """Read exports from a table of numbered lines: ``folder``, ``file_name``, ``line_no`` and ``line_text``."""
    headers = materialize_lookup(_extract_headers(archive, EXPORT_KEY))
    return Exports(
        headers,
        archive.filter(col("line_text") != ""),
        EXPORT_KEY,
        col("line_no") > col("header_no"),
    )


def unpack_archive(archive: DataFrame, root: str) -> None:
    """Restore archived exports to files in the new folder ``root``, for use with ``read_files``.

    A large export is split into part files that each start with the header, so no single task writes all of it.
    """
    part = floor(col("line_no") / LINES_PER_PART).alias("part")
    lines = archive.select(*EXPORT_KEY, part, "line_no", "line_text")
    repeated_headers = (
        lines.groupBy(*EXPORT_KEY, "part")
        .agg(F.min("line_no").alias("line_no"))
        .join(_extract_headers(archive, EXPORT_KEY), EXPORT_KEY)
        .filter(col("line_no") > col("header_no"))
        .select(*EXPORT_KEY, "part", "header_no", "header_text")
    )
    (
        lines.union(repeated_headers)
        .repartition(*EXPORT_KEY, "part")
        .withColumns({name: url_encode(name) for name in EXPORT_KEY})
        .sortWithinPartitions(*EXPORT_KEY, "part", "line_no")
        .drop("line_no")
        .write.partitionBy(*EXPORT_KEY, "part")
        .text(root)
    )


def _percent_decode(text: Column) -> Column:
    return url_decode(F.replace(text, lit("+"), lit("%2B")))


def _parse_export_path(path: Column, root: str) -> dict[str, Column]:
    """Parse the folder and file name from the URI of a file uploaded by a branch or written by ``unpack_archive``."""
    relative = regexp_extract(
        _percent_decode(path), rf"{re.escape(root.rstrip('/'))}/(.*)", 1
    )
    upload_re = r"\A(?:([^/]+)/)?(.+?)(?:/part-[^/]*)?\z"
    unpacked_re = r"\Afolder=([^/]+)/file_name=([^/]+)/part="

    def extract_component(group: int) -> Column:
        partition = F.replace(
            regexp_extract(relative, unpacked_re, group), lit(_EMPTY_PARTITION)
        )
        decoded = url_decode(_percent_decode(partition))
        return when(relative.rlike(unpacked_re), decoded).otherwise(
            regexp_extract(relative, upload_re, group)
        )

    return {
        name: extract_component(group) for group, name in enumerate(EXPORT_KEY, start=1)
    }


def read_files(spark: SparkSession, root: str) -> Exports:
    """Read exports from ``<root>/<folder>/<file_name>``, each either a single file or a folder of part files."""
    text = spark.read.text(root, recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("offset"),
        col("value").alias("line_text"),
    )
    first_blocks = text.filter(col("offset") == 0).withColumn(
        "line_no", monotonically_increasing_id()
    )
    headers = materialize_lookup(
        _extract_headers(first_blocks, ["path"]).withColumns(
            _parse_export_path(col("path"), get_absolute_path(spark, root))
        )
    )
    lines = text.filter(col("line_text") != "").select(
        "path", "line_text", lit(False).alias("repeat")
    )

    # Line numbers are not stable, so headers are matched by text. Matches after the first are restored as data.
    matches_header = col("line_text") == col("header_text")
    batch_size = least(col("count") - col("done"), lit(_REPEATS_PER_ROW))
    header_duplicates = (
        lines.join(headers, "path")
        .filter(matches_header)
        .groupBy("path", "line_text")
        .count()
        .withColumn("done", explode(sequence(lit(1), "count", lit(_REPEATS_PER_ROW))))
        .select(
            "path",
            "line_text",
            explode(array_repeat(lit(True), batch_size.cast("int"))),
        )
        .toDF(*lines.columns)
    )
    return Exports(
        headers,
        union_by_name(lines, header_duplicates),
        ["path"],
        col("repeat") | ~matches_header,
    )
