"""Arithmetic on money, counts and rates."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    format_number,
    lit,
    try_divide,
    when,
)

from tillworks.functions import ColumnOrName, as_column

PERCENT = Decimal("0.01")


def exact(number: float | Decimal) -> Column:
    """Create a decimal literal. A Python float would promote the surrounding arithmetic to floating point."""
    return lit(Decimal(str(number)))


def round_money(amount: ColumnOrName) -> Column:
    """Round to cents, with ties away from zero."""
    return F.round(amount, 2)


def cents(amount: ColumnOrName) -> Column:
    """Convert an amount with two decimal places to integer cents."""
    return (as_column(amount) * 100).cast("long")


def divide_to_cents(numerator: Column, denominator: Column) -> Column:
    """Divide decimals and round to two places, with ties away from zero. The denominator must be positive.

    Rounding the result of Spark's division would round twice and occasionally be off by a cent.
    """
    cents = call_function("div", F.abs(numerator) * 200 + denominator, denominator * 2)
    return when(numerator < 0, -cents).otherwise(cents) * exact(PERCENT)


def discounted_price(base_price: ColumnOrName, discount_pct: ColumnOrName) -> Column:
    """Apply a percentage discount and round to cents: 0.25 at 50% off is 0.13."""
    return round_money(
        as_column(base_price) * (100 - as_column(discount_pct)) * exact(PERCENT)
    )


def clamp(
    value: ColumnOrName,
    low: float | None = None,
    high: float | None = None,
    truncate: bool = False,
) -> Column:
    """Clamp a value to the given bounds, optionally truncating it to an integer. Nulls are preserved."""
    value = clamped = as_column(value)
    if low is not None:
        clamped = when(value < low, low).otherwise(clamped)
    if high is not None:
        clamped = when(value > high, high).otherwise(clamped)
    return clamped.cast("int") if truncate else clamped


def total(amount: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return coalesce(F.sum(amount), lit(0))


def sum_columns(amounts: Mapping[str, Column]) -> list[Column]:
    """Return a sum expression for each amount, aliased to its key."""
    return [F.sum(amount).alias(name) for name, amount in amounts.items()]


def or_zero(name: str) -> Column:
    """Replace nulls with 0 and keep the column name, e.g. after an outer join to aggregates."""
    return coalesce(name, lit(0)).alias(name)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null when the denominator is 0.

    Dividing high-precision decimals directly would keep only six decimal places.
    """
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def is_ratio_at_least(
    numerator: ColumnOrName, denominator: ColumnOrName, threshold: float
) -> Column:
    """Check whether a ratio is defined and at least ``threshold``. Avoids division so the comparison is exact."""
    denominator = as_column(denominator)
    difference = as_column(numerator) - denominator * exact(threshold)
    return coalesce(
        when(denominator > 0, difference >= 0).when(denominator < 0, difference <= 0),
        lit(False),
    )


def format_amount(amount: ColumnOrName, scale: int = 2) -> Column:
    """Format an amount for display, e.g. ``-1,234.50``. Rounds first because ``format_number`` rounds ties to even."""
    return format_number(F.round(amount, scale), scale)
