"""Fixed-effects Poisson regression on daily series, with shared coefficients and one baseline level per series.

The expected units of a series on a day are ``level * exp(features . coefficients)``. The levels are profiled out
within each series (Hausman, Hall and Griliches, Econometrica 1984). Each Newton step is then a single aggregation
over all rows, and the system solved on the driver is sparse, with entries only for features that co-occur.

A *panel* has one row per series and ``order_day``, with ``units``, ``shared`` and ``events`` columns. ``shared`` holds
the values of a few dense features. ``events`` holds the zero-based indices of the row's active binary features, of
which there can be any number.
"""

import json
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    col,
    concat,
    create_map,
    datediff,
    exp,
    expr,
    from_json,
    greatest,
    inline,
    lit,
    map_concat,
    map_from_arrays,
    sqrt,
    struct,
    to_json,
    transform,
    transform_values,
    xxhash64,
)

from tillworks.functions.amounts import or_zero
from tillworks.functions.times import date_spine
from tillworks.models.curvature import Hessian, SparseEntries
from tillworks.sources.scratch import checkpoint

# Seven weekday indicators plus the trend.
CALENDAR_FEATURES = 8

# This many consecutive days without orders are treated as a closure rather than as zero demand.
CLOSED_DAYS = 7

MAX_STEPS = 100

# Weak L2 regularization keeps the fit well defined when features are collinear or a series has no sales.
_RIDGE = 1.0
_TOLERANCE = 1e-3

# Each row contributes the outer product of its features and weights. These sentinel indices identify the constant
# feature 1 and the weights that do not correspond to a feature.
_CONSTANT_INDEX = -1
_RESIDUAL = -1
_LEVEL = -2
_SQUARED_ERROR = -3
_FREE_DAYS = -4


def _array_literal(values: Sequence, data_type: str) -> Column:
    """Build an array literal of any length from a single JSON string."""
    return from_json(lit(json.dumps(list(values), default=str)), f"array<{data_type}>")


class PoissonFit(NamedTuple):
    """Fitted coefficients (shared features first, then events) and overdispersion-adjusted standard errors."""

    coefficients: list[float]
    standard_errors: list[float]

    def multiplier(self) -> Column:
        """Return ``exp(features . coefficients)``, the factor applied to the series level for a panel row."""
        weights = _array_literal(self.coefficients, "double")
        shared = transform("shared", lambda value, number: value * weights[number])
        events = transform("events", lambda number: weights[number + F.size("shared")])
        return exp(aggregate(concat(shared, events), lit(0.0), lambda acc, x: acc + x))

    def of_feature(self, number: Column) -> tuple[Column, Column]:
        """Return the coefficient and standard error of the feature at index ``number``."""
        return tuple(_array_literal(values, "double")[number] for values in self)


def find_trading_periods(daily: DataFrame) -> list[tuple[date, date]]:
    """Return the start and end date of each period between closures. The periods cover every ``order_day``.

    Skipping closures means a misdated order adds one day to the history rather than years of zeros. Empty input
    yields a placeholder period for today.
    """
    periods = []
    for day in sorted(
        day for (day,) in daily.select("order_day").distinct().collect()
    ) or [date.today()]:
        start = (
            periods.pop()[0]
            if periods and (day - periods[-1][1]).days <= CLOSED_DAYS
            else day
        )
        periods.append((start, day))
    return periods


def build_dense_panel(
    daily: DataFrame, series_keys: Sequence[str], periods: Sequence[tuple[date, date]]
) -> DataFrame:
    """Return one row per series and trading day since the series' first order, filling missing ``units`` with 0.

    ``shared`` holds the one-hot weekday and the trend: the offset in trading days from the last day, divided by 28.
    """
    ages = np.cumsum(
        [0, *((end - start).days + 1 for start, end in reversed(periods))]
    ).tolist()
    period_rows = [
        {"first": start, "last": end, "age": age}
        for (start, end), age in zip(reversed(periods), ages)
    ]
    calendar = (
        daily.groupBy(*series_keys)
        .agg(F.min("order_day").alias("opened"))
        .select(
            "*",
            inline(
                _array_literal(period_rows, "struct<first: date, last: date, age: int>")
            ),
        )
        .withColumn("order_day", date_spine(greatest("first", "opened"), "last"))
        .select(
            *series_keys,
            "order_day",
            ((datediff("order_day", "last") - col("age")) / 28).alias("trend"),
        )
    )
    combined = calendar.unionByName(
        daily.select(*series_keys, "order_day", "units"), allowMissingColumns=True
    )
    weekday_flags = [
        (F.weekday("order_day") == weekday).cast("double") for weekday in range(7)
    ]
    return combined.groupBy(*series_keys, "order_day").agg(
        F.sum(or_zero("units")).alias("units"),
        array(*weekday_flags, F.max("trend")).alias("shared"),
    )


def _outer_products(shared: int) -> list[dict[str, Column]]:
    """Return the ``withColumns`` stages that derive each row's ``features`` and ``weights`` maps from ``multiplier``."""
    series_window = Window.partitionBy("series")
    share = col("share")
    expected = share * col("total")
    residual = col("units") - expected
    # Centring the shared features within a series removes its fixed effect from every sum that involves them.
    centred = [
        col("shared")[i] - F.sum(share * col("shared")[i]).over(series_window)
        for i in range(shared)
    ]
    features = map_from_arrays(
        concat(
            lit(list(range(shared))), transform("events", lambda event: event + shared)
        ),
        concat("centred", array_repeat(lit(1.0), F.size("events"))),
    )
    extra_weights = map_from_arrays(
        lit([_RESIDUAL, _LEVEL, _SQUARED_ERROR, _FREE_DAYS]),
        array(
            residual, share * sqrt("total"), residual * residual / expected, 1 - share
        ),
    )
    return [
        {"share": col("multiplier") / F.sum("multiplier").over(series_window)},
        {"centred": array(*centred)},
        {"features": features},
        {
            "weights": map_concat(
                transform_values("features", lambda _, value: value * expected),
                extra_weights,
            ),
            "features": map_concat(
                "features", create_map(lit(_CONSTANT_INDEX), lit(1.0))
            ),
        },
    ]


def _newton_sums(
    rows: DataFrame, shared: int, size: int
) -> tuple[np.ndarray, Hessian, float]:
    """Compute the gradient and Hessian of the log likelihood, and the residual dispersion."""
    sums = (
        rows.selectExpr(
            "series", "weights", "explode_outer(features) AS (feature, value)"
        )
        .selectExpr(
            "series", "feature", "value", "explode_outer(weights) AS (against, weight)"
        )
        .filter(f"against != {_LEVEL} OR feature >= {shared}")
        .groupBy("feature", "against", expr(f"if(against = {_LEVEL}, series, 0)"))
        .agg(expr("sum(value * weight)"))
    )
    feature_ids, weight_ids, series_ids, values = (
        column.to_numpy() for column in sums.toArrow().columns
    )
    is_pair = (feature_ids >= 0) & (weight_ids >= 0)
    is_level = weight_ids == _LEVEL
    is_gradient = (feature_ids >= 0) & (weight_ids == _RESIDUAL)
    hessian = Hessian(
        SparseEntries(weight_ids[is_pair], feature_ids[is_pair], values[is_pair]),
        SparseEntries(
            np.unique(series_ids[is_level], return_inverse=True)[1],
            feature_ids[is_level],
            values[is_level],
        ),
        _RIDGE,
        size,
    )
    chi2, dof = (
        values[(feature_ids == _CONSTANT_INDEX) & (weight_ids == i)].sum()
        for i in (_SQUARED_ERROR, _FREE_DAYS)
    )
    return (
        np.bincount(feature_ids[is_gradient], values[is_gradient], size),
        hessian,
        max(chi2 / max(dof - size, 1), 1),
    )


def fit_poisson(
    panel: DataFrame, series_keys: Sequence[str], shared: int, events: int = 0
) -> PoissonFit:
    """Fit the model with ``shared`` dense features and ``events`` binary features.

    Index events chronologically, since each standard error accounts for the events with nearby indices.
    Raises ``ArithmeticError`` if the fit does not converge.
    """
    training = checkpoint(
        panel.select(
            xxhash64(to_json(struct(*series_keys))).alias("series"),
            "units",
            "shared",
            "events",
        )
        .withColumn("units", greatest("units", lit(0.0)))
        .withColumn("total", F.sum("units").over(Window.partitionBy("series")))
        .filter(col("total") > 0)
    )
    coefficients = np.zeros(shared + events)
    stages = _outer_products(shared)
    for _ in range(MAX_STEPS):
        fitted = training.withColumn(
            "multiplier", PoissonFit(coefficients.tolist(), []).multiplier()
        )
        for columns in stages:
            fitted = fitted.withColumns(columns)
        gradient, hessian, dispersion = _newton_sums(fitted, shared, len(coefficients))
        step = hessian.solve(gradient - _RIDGE * coefficients)
        step_norm = np.abs(step).max()
        coefficients = coefficients + step / max(step_norm, 1)
        if step_norm < _TOLERANCE:
            standard_errors = np.sqrt(hessian.inverse_diagonal(shared) * dispersion)
            # Round off floating-point noise, which depends on task completion order.
            return PoissonFit(
                coefficients.round(6).tolist(), standard_errors.round(6).tolist()
            )
    raise ArithmeticError(f"The fit did not converge in {MAX_STEPS} steps")
