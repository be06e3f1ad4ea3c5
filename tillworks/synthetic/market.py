"""Dimension values and distribution parameters for the synthetic retail market."""

from datetime import date
from typing import NamedTuple

# Default store grid dimensions.
CITIES = ("Dubai", "Abu Dhabi", "Sharjah")
CHANNELS = ("App", "Web", "Marketplace")
FULFILLMENT_TYPES = ("Own", "3PL")

# Customer-entered spelling variants of the default cities.
CITY_SPELLINGS = {
    "Dubai": ("Dubai", "DUBAI", "dubai", "Dubayy"),
    "Abu Dhabi": ("Abu Dhabi", "ABU DHABI"),
    "Sharjah": ("Sharjah", "sharjah"),
}


class PriceDistribution(NamedTuple):
    """Log-normal price distribution parameters: the mean log price and the bounds used to clamp prices."""

    mu: float
    lowest: float
    highest: float


# Products. Brand names are fictional.
CATEGORY_SHARES = {
    "Electronics": 0.22,
    "Grocery": 0.28,
    "Fashion": 0.18,
    "Home": 0.18,
    "Beauty": 0.14,
}
PRICE_DISTRIBUTIONS = {
    "Electronics": PriceDistribution(4.2, 49, 2999),
    "Fashion": PriceDistribution(3.3, 9, 999),
}
DEFAULT_PRICE_DISTRIBUTION = PriceDistribution(2.6, 2.5, 299)
PRICE_SIGMA = 0.45
COST_RATIO_RANGE = (0.50, 0.82)
TAX_RATE = 0.05
LAUNCH_SHARES = {"New": 0.18, "Regular": 0.82}
BRANDS = (
    "Ambrelo",
    "Bexmoor",
    "Calvessa",
    "Dunmarrow",
    "Elquist",
    "Fennoway",
    "Galdrin",
    "Hollivane",
    "Isperon",
    "Jontavi",
    "Kelmora",
    "Lurrova",
    "Mistrand",
    "Norvique",
    "Orlabee",
    "Pellucor",
    "Quindle",
    "Rosmeld",
    "Sivarro",
    "Tumbrey",
    "Ulvenna",
    "Vantelle",
    "Wexaro",
)

# Orders.
HISTORY_START_DATE = date(2025, 12, 1)
HISTORY_DAYS = 30
MEAN_EXTRA_UNITS = 2.2
MAX_QTY = 12
DISCOUNT_SHARES = {0: 0.35, 5: 0.10, 10: 0.15, 15: 0.15, 20: 0.12, 25: 0.08, 30: 0.05}
PAYMENT_SHARES = {"Paid": 0.90, "Failed": 0.06, "Refunded": 0.04}
RETURN_RATE = 0.03

# Inventory. Levels are normally distributed, with parameters (mean, standard deviation, minimum).
TRACKED_SHARE = 0.5
STOCK_LEVEL_PARAMS = (35, 20, 0)
REORDER_POINT_PARAMS = (15, 6, 5)
LEAD_TIME_SHARES = {2: 0.10, 3: 0.20, 4: 0.25, 5: 0.20, 7: 0.15, 10: 0.10}

# Campaigns.
PLANNING_DATE = date(2026, 1, 1)
DAYS_UNTIL_START = (1, 3, 5)
DAYS_UNTIL_END = (7, 14)
CAMPAIGN_DISCOUNTS = (5, 10, 15, 20, 25, 30)
CAMPAIGN_BUDGETS = (20_000, 40_000, 60_000, 80_000, 100_000)
