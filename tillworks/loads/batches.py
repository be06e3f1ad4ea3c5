"""Split a backlog into batches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def split_into_date_batches(
    df: DataFrame, date_column: str, max_batches: int
) -> dict[str, DataFrame]:
    """Split into up to ``max_batches`` date ranges with similar numbers of dates, keyed by range, oldest first."""
    days = sorted(day for (day,) in df.select(date_column).distinct().collect())
    chunks = [
        days[len(days) * i // max_batches : len(days) * (i + 1) // max_batches]
        for i in range(max_batches)
    ]
    return {
        f"{chunk[0]}_{chunk[-1]}": df.filter(
            col(date_column).between(chunk[0], chunk[-1])
        )
        for chunk in chunks
        if chunk
    }
