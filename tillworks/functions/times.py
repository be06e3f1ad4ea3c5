"""Wall-clock date and time expressions, independent of the session time zone and daylight saving time."""

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    datediff,
    explode,
    floor,
    greatest,
    hour,
    lit,
    sequence,
    timestamp_add,
    when,
)

from tillworks.functions import ColumnOrName, as_column
from tillworks.schemas import TIME

ISO_TIME = "yyyy-MM-dd HH:mm:ss"
ISO_DATE = "yyyy-MM-dd"

_FIELD_PATTERN = re.compile("(yyyy|MM|dd|HH|mm|ss)")


def _reformat(text: Column, source_format: str, target_format: str) -> Column:
    """Convert a datetime string from ``source_format`` to ``target_format``. Missing fields default to 00."""
    if source_format == target_format:
        return text
    parts = []
    for token in filter(None, _FIELD_PATTERN.split(target_format)):
        if not _FIELD_PATTERN.fullmatch(token):
            parts.append(lit(token))
        elif token in source_format:
            parts.append(text.substr(source_format.index(token) + 1, len(token)))
        else:
            parts.append(lit("00"))
    return concat(*parts)


def _parse_as(text: Column, pattern: str) -> Column:
    if not {"yyyy", "MM", "dd"} <= set(_FIELD_PATTERN.findall(pattern)):
        raise ValueError(f"A time format needs yyyy, MM and dd: {pattern!r}")
    regex = _FIELD_PATTERN.sub(
        lambda match: r"(?!0000)\d{4}" if match[0] == "yyyy" else r"\d\d",
        re.escape(pattern),
    )
    return when(
        text.rlike(rf"\A{regex}\z"), _reformat(text, pattern, ISO_TIME).try_cast(TIME)
    )


def parse_time(text: ColumnOrName, formats: Sequence[str] = (ISO_TIME,)) -> Column:
    """Parse a timestamp, returning null unless it is valid and exactly matches one of ``formats``.

    A format consists of ``yyyy``, ``MM``, ``dd``, optionally ``HH``, ``mm`` and ``ss``, and separators.
    """
    return coalesce(*[_parse_as(as_column(text), pattern) for pattern in formats])


def format_time(timestamp: ColumnOrName, pattern: str = ISO_TIME) -> Column:
    """Format a timestamp or date using a pattern supported by ``parse_time``."""
    return _reformat(
        as_column(timestamp).cast(TIME).cast("string").substr(1, len(ISO_TIME)),
        ISO_TIME,
        pattern,
    )


def to_day(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(timestamp).cast("date")


def day_literal(day: date | None) -> Column:
    """Create a date literal. Casts from a string because PySpark cannot pass dates before the year 1000."""
    return lit(day and day.isoformat()).cast("date")


def to_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return shift_time(to_day(timestamp).cast(TIME), hour(timestamp), "HOUR")


def shift_time(timestamp: ColumnOrName, amount: ColumnOrName, unit: str) -> Column:
    """Add a per-row number of ``MINUTE``, ``HOUR`` or ``DAY`` units to a timestamp."""
    return timestamp_add(unit, as_column(amount), as_column(timestamp))


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the minutes elapsed from ``start`` to ``end``, rounded down."""
    return floor((as_column(end) - as_column(start)).cast("long") / 60)


def days_spanned(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the days from ``start`` to ``end``, inclusive. Return 0 if ``end`` is earlier or either is null."""
    return greatest(datediff(end, start) + 1, lit(0))


def date_spine(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Generate one row per day from ``start`` to ``end``, inclusive, or no rows if ``end`` is earlier."""
    start, end = as_column(start), as_column(end)
    return explode(when(start <= end, sequence(start, end)))
