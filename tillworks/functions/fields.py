"""Column expressions for parsing CSV fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)

from tillworks.functions import ColumnOrName, as_column

# Missing-value markers used by spreadsheets and point-of-sale systems.
MISSING_TOKENS = ("", "NA", "N/A", "null", "NaN")

# Matches a quoted or unquoted field. Possessive quantifiers prevent a stack overflow on long fields.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+'


def null_if_missing(text: ColumnOrName) -> Column:
    """Replace text that exactly matches one of ``MISSING_TOKENS`` with null."""
    text = as_column(text)
    return when(~text.isin(*MISSING_TOKENS), text)


def split_fields(line: ColumnOrName) -> Column:
    """Split a CSV line into fields, keeping quotes. Return null if a quoted field is not properly closed.

    ``from_csv`` is unsuitable because it requires one schema for all rows and accepts unclosed quotes.
    """
    line = as_column(line)
    terminated = concat(line, lit(","))
    return when(~line.contains('"'), split(line, ",")).when(
        terminated.rlike(rf"\A(?:(?:{_FIELD_PATTERN}),)++\z"),
        regexp_extract_all(terminated, lit(f"({_FIELD_PATTERN}),")),
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a ``split_fields`` field and unescape doubled quotes within them."""
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def is_integer(text: ColumnOrName) -> Column:
    """Check whether text consists of ASCII digits with an optional leading minus sign."""
    return as_column(text).rlike(r"\A-?\d++\z")


def is_decimal(text: ColumnOrName) -> Column:
    """Check whether text is an integer (see ``is_integer``), optionally followed by a decimal point and digits."""
    return as_column(text).rlike(r"\A-?\d++(?:\.\d++)?\z")


def parse_integer(text: ColumnOrName, data_type: str) -> Column:
    """Parse text as ``data_type``, returning null if it fails ``is_integer`` or overflows."""
    return when(is_integer(text), as_column(text).try_cast(data_type))


def parse_number(text: ColumnOrName) -> Column:
    """Parse text as a double, returning null if it fails ``is_decimal`` or overflows."""
    number = as_column(text).try_cast("double")
    return when(is_decimal(text) & (F.abs(number) < float("inf")), number)
