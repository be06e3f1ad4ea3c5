"""Deterministic injection of realistic data quality faults into any table with the required columns.

``key`` lists the columns that identify a row. Each injector selects rows independently and appends its fault
name to their ``faults`` array, giving tests the ground truth for what cleaning should detect. Fault names match
those in the issue log.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_append, col, lit, try_element_at

from tillworks.functions.draws import DEFAULT_SEED, RandomColumns, draw_scalar
from tillworks.functions.times import format_time, parse_time, shift_time
from tillworks.operators.frames import union_by_name, overwrite_where
from tillworks.operators.grids import with_random_member
from tillworks.operators.sampling import sample_fraction

FAULTS_COLUMN = "faults"

# The fraction of rows to corrupt, or a range from which that fraction is sampled once per table.
Rate = float | tuple[float, float]

# Default fault rates and injected values.
MISSING_COST_RATE = (0.01, 0.02)
COST_ABOVE_PRICE_RATE = 0.01
COST_FACTORS = (1.05, 1.25)
MISSING_DISCOUNT_RATE = (0.02, 0.04)
DUPLICATE_RATE = (0.005, 0.01)
DELAY_MINUTES = (1, 239)
BAD_TIMESTAMP_RATE = (0.005, 0.01)
BAD_TIMESTAMPS = ("not_a_time", "2024-13-45", "2023/99/99", "")
QTY_OUTLIER_RATE, OUTLIER_QTYS = 0.004, (20, 30)
PRICE_OUTLIER_RATE, PRICE_FACTORS = 0.004, (3, 5)
PAYMENT_VARIANT_RATE = 0.003
PAYMENT_VARIANTS = ("paid", "PAID", "unknown")
NEGATIVE_STOCK_RATE = 0.002
NEGATIVE_STOCKS = (-59, -1)
EXTREME_STOCK_RATE, EXTREME_STOCK = 0.002, 9999


def last_fault() -> Column:
    """Return the name of the last fault injected into a row, or null if there is none."""
    return try_element_at(FAULTS_COLUMN, lit(-1))


def _ensure_faults_column(df: DataFrame) -> DataFrame:
    return (
        df
        if FAULTS_COLUMN in df.columns
        else df.withColumn(FAULTS_COLUMN, array().cast("array<string>"))
    )


class FaultInjector:
    """Injects faults into rows identified by ``key``. Affected rows and values are deterministic for a given seed."""

    def __init__(self, key: Sequence[str], seed: int = DEFAULT_SEED):
        self.key = key
        self.seed = seed
        self._draws = RandomColumns(key, seed)

    def inject_missing_cost(
        self, products: DataFrame, rate: Rate = MISSING_COST_RATE
    ) -> DataFrame:
        """Set the unit cost to null."""
        return self._strike(products, "missing_cost", rate, "unit_cost_aed", lit(None))

    def inject_cost_above_price(
        self, products: DataFrame, rate: Rate = COST_ABOVE_PRICE_RATE
    ) -> DataFrame:
        """Set the unit cost above the base price by a random factor."""
        inflated_cost = col("base_price_aed") * self._draws.uniform(
            "cost factor", *COST_FACTORS
        )
        return self._strike(
            products, "cost_above_price", rate, "unit_cost_aed", inflated_cost
        )

    def inject_city_variants(
        self, orders: DataFrame, spellings: DataFrame
    ) -> DataFrame:
        """Assign each order a random ``city_raw`` row from ``spellings``, regardless of its store's city."""
        return with_random_member(
            orders.drop("city_raw"), spellings, self._draws, "city spelling"
        )

    def inject_missing_discount(
        self, orders: DataFrame, rate: Rate = MISSING_DISCOUNT_RATE
    ) -> DataFrame:
        """Set the discount to null, leaving the discounted selling price unchanged."""
        return self._strike(orders, "missing_discount", rate, "discount_pct", lit(None))

    def inject_duplicate_orders(
        self, orders: DataFrame, rate: Rate = DUPLICATE_RATE
    ) -> DataFrame:
        """Append delayed duplicates, flagged by ``is_copy``, for an exact fraction of rows with valid timestamps."""
        orders = _ensure_faults_column(orders)
        placed_at = parse_time("order_time")
        fraction = self._share("duplicate_order", rate)
        sampled_orders = sample_fraction(
            orders, fraction, self.key, self.seed, among=placed_at.isNotNull()
        )
        delayed_time = shift_time(
            placed_at, self._draws.integer("delay", *DELAY_MINUTES), "MINUTE"
        )
        duplicates = sampled_orders.withColumns(
            {
                "order_time": format_time(delayed_time),
                FAULTS_COLUMN: array_append(FAULTS_COLUMN, "duplicate_order"),
            }
        )
        return union_by_name(
            orders.withColumn("is_copy", lit(False)),
            duplicates.withColumn("is_copy", lit(True)),
        )

    def inject_bad_timestamps(
        self, orders: DataFrame, rate: Rate = BAD_TIMESTAMP_RATE
    ) -> DataFrame:
        """Replace the order timestamp with an unparseable string."""
        invalid_timestamp = self._draws.choice("bad time", BAD_TIMESTAMPS)
        return self._strike(
            orders, "bad_timestamp", rate, "order_time", invalid_timestamp
        )

    def inject_qty_outliers(
        self, orders: DataFrame, rate: Rate = QTY_OUTLIER_RATE
    ) -> DataFrame:
        """Replace the quantity with a high outlier."""
        return self._strike(
            orders,
            "qty_outlier",
            rate,
            "qty",
            self._draws.integer("outlier qty", *OUTLIER_QTYS),
        )

    def inject_price_outliers(
        self, orders: DataFrame, rate: Rate = PRICE_OUTLIER_RATE
    ) -> DataFrame:
        """Multiply the selling price by a random factor to create an outlier."""
        outlier_price = col("selling_price_aed") * self._draws.uniform(
            "price factor", *PRICE_FACTORS
        )
        return self._strike(
            orders, "price_outlier", rate, "selling_price_aed", outlier_price
        )

    def inject_payment_variants(
        self, orders: DataFrame, rate: Rate = PAYMENT_VARIANT_RATE
    ) -> DataFrame:
        """Replace the payment status with a non-canonical label, regardless of the original status."""
        label = self._draws.choice("payment label", PAYMENT_VARIANTS)
        return self._strike(orders, "payment_variant", rate, "payment_status", label)

    def inject_negative_stock(
        self, snapshots: DataFrame, rate: Rate = NEGATIVE_STOCK_RATE
    ) -> DataFrame:
        """Replace the stock on hand with a negative count."""
        negative_stock = self._draws.integer("negative count", *NEGATIVE_STOCKS)
        return self._strike(
            snapshots, "negative_stock", rate, "stock_on_hand", negative_stock
        )

    def inject_extreme_stock(
        self, snapshots: DataFrame, rate: Rate = EXTREME_STOCK_RATE
    ) -> DataFrame:
        """Replace the stock on hand with the sentinel value for uncounted inventory."""
        return self._strike(
            snapshots, "extreme_stock", rate, "stock_on_hand", lit(EXTREME_STOCK)
        )

    def corrupt_costs(self, products: DataFrame) -> DataFrame:
        """Inject missing costs, then costs above the base price. The second fault can overwrite the first."""
        return _apply_steps(
            products, self.inject_missing_cost, self.inject_cost_above_price
        )

    def corrupt_entry(self, orders: DataFrame, spellings: DataFrame) -> DataFrame:
        """Inject data entry faults, which are shared by all duplicates of an order."""
        return self.inject_missing_discount(
            self.inject_city_variants(orders, spellings)
        )

    def corrupt_delivery(self, orders: DataFrame) -> DataFrame:
        """Inject feed delivery faults, which can differ between duplicates of an order."""
        return _apply_steps(
            orders,
            self.inject_bad_timestamps,
            self.inject_qty_outliers,
            self.inject_price_outliers,
            self.inject_payment_variants,
        )

    def corrupt_stock(self, snapshots: DataFrame) -> DataFrame:
        """Inject negative stock counts, then sentinel values. The second fault can overwrite the first."""
        return _apply_steps(
            snapshots, self.inject_negative_stock, self.inject_extreme_stock
        )

    def _share(self, fault: str, rate: Rate) -> float:
        return (
            draw_scalar(self.seed, f"{fault}/rate", *rate)
            if isinstance(rate, tuple)
            else rate
        )

    def _strike(
        self, df: DataFrame, fault: str, rate: Rate, column: str, value: Column
    ) -> DataFrame:
        should_inject = self._draws.chance(fault, self._share(fault, rate))
        tagged_df = overwrite_where(
            _ensure_faults_column(df),
            FAULTS_COLUMN,
            should_inject,
            array_append(FAULTS_COLUMN, fault),
        )
        return overwrite_where(tagged_df, column, should_inject, value)


def _apply_steps(df: DataFrame, *steps: Callable[[DataFrame], DataFrame]) -> DataFrame:
    for step in steps:
        df = step(df)
    return df


def corrupt_orders(
    orders: DataFrame, spellings: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Inject all seven order faults, renumbering rows so that each duplicate has a unique ``row_id``."""
    injector = FaultInjector(["row_id"], seed)
    orders_with_duplicates = injector.inject_duplicate_orders(
        injector.corrupt_entry(orders, spellings)
    )
    renumbered_orders = orders_with_duplicates.withColumn(
        "row_id", col("row_id") * 2 + col("is_copy").cast("int")
    )
    return injector.corrupt_delivery(renumbered_orders.drop("is_copy"))
