"""Column expressions for identifiers, labels and barcodes."""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    length,
    lit,
    lower,
    lpad,
    repeat,
    trim,
    when,
)

from tillworks.functions import ColumnOrName, as_column

# Wildcard value for both dashboard filters and campaign scopes.
ALL = "All"

PAYMENT_STATUSES = ("Paid", "Failed", "Refunded")
UNKNOWN_STATUS = "Unknown"

BARCODE_DIGITS = 13


def normalize_label(label: ColumnOrName) -> Column:
    """Trim and lowercase a label for comparison."""
    return lower(trim(label))


def payment_status(label: ColumnOrName) -> Column:
    """Normalize to Paid, Failed or Refunded, ignoring case and padding. Other values and nulls become Unknown."""
    label = as_column(label)
    status = when(label.isin(*PAYMENT_STATUSES), label)
    for canonical in PAYMENT_STATUSES:
        status = status.when(normalize_label(label) == canonical.lower(), canonical)
    return status.otherwise(UNKNOWN_STATUS)


def matching_choices(label: ColumnOrName) -> Column:
    """Return the filter values that match a label: the label itself and All, or only All if it is null.

    Exploding this array turns a wildcard comparison into an equality that Spark can hash.
    """
    label = as_column(label)
    return when(label != ALL, array(label, lit(ALL))).otherwise(array(lit(ALL)))


def format_id(prefix: str, width: int, number: ColumnOrName) -> Column:
    """Format a zero-padded id such as ``P0042``. Numbers longer than ``width`` are never truncated."""
    digits = as_column(number).cast("string")
    return concat(lit(prefix), repeat(lit("0"), width - length(digits)), digits)


def full_barcode(barcode: ColumnOrName) -> Column:
    """Restore up to two lost leading zeros to give a 13-digit barcode. Return null for any other text."""
    barcode = as_column(barcode)
    return when(barcode.rlike(r"\A\d{11,13}\z"), lpad(barcode, BARCODE_DIGITS, "0"))


def passes_check_digit(barcode: ColumnOrName) -> Column:
    """Validate the EAN-13 checksum: the digits, weighted alternately 1 and 3, must sum to a multiple of ten."""
    barcode = as_column(barcode)
    weighted = [
        barcode.substr(i + 1, 1).cast("int") * (3 if i % 2 else 1)
        for i in range(BARCODE_DIGITS)
    ]
    return reduce(add, weighted) % 10 == 0
