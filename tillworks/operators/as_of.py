"""As-of join: look up the latest known value at each row's timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, last, lit, max_by, struct, when


def as_of_join(
    df: DataFrame, history: DataFrame, key: Sequence[str], at: str, since: str
) -> DataFrame:
    """Left join each row to the latest ``history`` row with the same key and ``since <= at``.

    The window runs over the distinct keys and timestamps of ``df`` and the history, never the full input. The
    matches are then attached with an equi-join, so a hot key costs only one lookup per timestamp. ``df`` is
    read twice. Duplicate history rows do not fan out the result.
    """
    value_cols = [
        since,
        *[name for name in history.columns if name not in (*key, since)],
    ]
    versions = history.withColumn(at, col(since))
    lookup_keys = df.select(*key, at, lit(True).alias("_asked"))
    latest = last(when(isnotnull(since), struct(*value_cols)), ignorenulls=True)
    matches = (
        versions.unionByName(lookup_keys, allowMissingColumns=True)
        .groupBy(*key, at)
        .agg(
            *[max_by(name, since).alias(name) for name in value_cols],
            F.max("_asked").alias("_asked")
        )
        .withColumn("_known", latest.over(Window.partitionBy(*key).orderBy(at)))
        .filter(col("_asked") & col("_known").isNotNull())
        .select(*key, at, "_known.*")
    )
    return df.join(matches, [*key, at], "left").select(*df.columns, *value_cols)
