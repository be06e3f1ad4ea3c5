"""Column expressions. All use Spark built-in functions, so they run in generated JVM code."""

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so that filters on the resulting column do not re-evaluate it.

    Predicate pushdown inlines a column's expression into every filter, so a timestamp would be parsed
    again for each comparison. Filters on a generator's output are not pushed down.
    """
    return explode(array(expr))
