"""Validation thresholds for raw data."""

from dataclasses import dataclass


@dataclass(frozen=True)
class CleaningRules:
    """``max_qty`` is the maximum valid order quantity and ``price_factor`` is the maximum ratio of selling
    price to base price. Stock counts at or above ``extreme_stock`` are treated as sentinel values.
    """

    max_qty: int = 12
    price_factor: float = 2
    extreme_stock: int = 9999


DEFAULT_RULES = CleaningRules()
