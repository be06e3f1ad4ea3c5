"""Utilities for document spans: zero-based, half-open ``[start, end)`` intervals of lines or bytes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    zip_with,
)

from tillworks.llm.documents import DOC_KEY

_SPANS_TYPE = "array<struct<start:int,end:int>>"


def with_merged_spans(keyed_docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Add a sorted ``spans`` array to each keyed document, merging overlapping or adjacent spans."""
    window = Window.partitionBy(*DOC_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged_spans = spans.withColumn(
        "opens", coalesce(col("start") > prev_max_end, lit(True)).cast("int")
    )
    numbered_spans = flagged_spans.withColumn("span", F.sum("opens").over(window))
    merged_spans = numbered_spans.groupBy(*DOC_KEY, "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    doc_spans = merged_spans.groupBy(*DOC_KEY).agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )
    return keyed_docs.join(doc_spans, DOC_KEY, "left").withColumn(
        "spans", coalesce("spans", array().cast(_SPANS_TYPE))
    )


def covered_length(spans: Column) -> Column:
    """Return the total length of merged spans."""
    return aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def gaps(spans: Column, length: Column) -> Column:
    """Return the intervals before, between and after merged spans. The first and last may be empty."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], length)
    return zip_with(
        starts, ends, lambda start, end: struct(start.alias("start"), end.alias("end"))
    )
