"""Positional joins against dimension tables.

The dimension is joined on a generated row number, so it can be of any size and the result does not depend
on its physical layout.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, explode, lit, sequence

from tillworks.functions.draws import RandomColumns
from tillworks.operators.groups import fits_broadcast, measure_size
from tillworks.operators.ranking import number_rows


def _index_dimension(dimension: DataFrame) -> tuple[DataFrame, int]:
    """Index the dimension's rows, ordered by all columns, and return them with the maximum index (at least 1)."""
    row_count, size_bytes = measure_size(dimension)
    members, _ = number_rows(dimension, dimension.columns, "_member", row_count)
    return (
        broadcast(members) if fits_broadcast(row_count, size_bytes) else members
    ), max(row_count, 1)


def with_random_member(
    df: DataFrame, dimension: DataFrame, rng: RandomColumns, tag: str
) -> DataFrame:
    """Join each row to a uniformly sampled dimension row. The added columns are null if the dimension is empty."""
    members, max_index = _index_dimension(dimension)
    # Deduplicating tells Spark the join key is unique, so it can eliminate the join when its columns are unused.
    deduplicated = members.dropDuplicates(["_member"])
    return (
        df.withColumn("_member", rng.integer(tag, 1, max_index))
        .join(deduplicated, "_member", "left")
        .drop("_member")
    )


def cross_join_dimension(df: DataFrame, dimension: DataFrame) -> DataFrame:
    """Cross join ``df`` with the dimension, adding one axis to a dense grid."""
    members, max_index = _index_dimension(dimension)
    exploded = df.withColumn(
        "_member", explode(sequence(lit(1), lit(max_index).cast("long")))
    )
    return exploded.join(members, "_member").drop("_member")
