"""The dashboard's filters: a date range, then a store, a category and a channel."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, col, inline, lit, row_number, struct, when

from tillworks.dashboard.prepare import drop_undated, parse_sale_date
from tillworks.functions.labels import ALL
from tillworks.functions.times import to_day
from tillworks.schemas import TEXT

# Each facet's column, in the order in which the choices narrow one another.
FACETS = {"store": "store_name", "category": "category", "channel": "channel"}


@dataclass(frozen=True)
class Filters:
    """One selection. ``None`` or ``"All"`` lets every line pass; other choices match exactly."""

    start: date | None = None
    end: date | None = None
    store: str | None = None
    category: str | None = None
    channel: str | None = None


def filter_date_range(
    sales: DataFrame,
    start: date | None = None,
    end: date | None = None,
    strict: bool = False,
) -> DataFrame:
    """Keep the dated lines from ``start`` through ``end``, whole days.

    If no line at all has a valid date, dates cannot filter and every line stays. Finding out runs a job that
    ends at the first valid date; ``strict`` skips it and always filters.

    Dates that are still text are parsed as ISO times. Such text sorts by time, so it is first compared with the bounds
    as it is. That reaches the Parquet scan, and lines outside the range are neither read nor parsed.
    """
    if "sale_date" not in sales.columns:
        return sales
    if not strict and drop_undated(parse_sale_date(sales)).isEmpty():
        return parse_sale_date(sales)
    if sales.schema["sale_date"].dataType == TEXT:
        if start is not None:
            sales = sales.filter(col("sale_date") >= start.isoformat())
        if end is not None and end < date.max:
            sales = sales.filter(
                col("sale_date") < (end + timedelta(days=1)).isoformat()
            )
    dated = drop_undated(parse_sale_date(sales))
    if start is not None:
        dated = dated.filter(to_day("sale_date") >= start)
    if end is not None:
        dated = dated.filter(to_day("sale_date") <= end)
    return dated


def _matches_facet(sales: DataFrame, facet: str, choice: str | None) -> Column:
    if choice in (None, ALL) or FACETS[facet] not in sales.columns:
        return lit(True)
    return col(FACETS[facet]) == choice


def filter_store(sales: DataFrame, store: str | None) -> DataFrame:
    """Keep one store's lines, if a store is chosen and the lines name theirs."""
    return sales.filter(_matches_facet(sales, "store", store))


def filter_category(sales: DataFrame, category: str | None) -> DataFrame:
    """Keep one category's lines, if a category is chosen and the lines name theirs."""
    return sales.filter(_matches_facet(sales, "category", category))


def filter_channel(sales: DataFrame, channel: str | None) -> DataFrame:
    """Keep one channel's lines, if a channel is chosen and the lines name theirs."""
    return sales.filter(_matches_facet(sales, "channel", channel))


def filter_choices(sales: DataFrame, filters: Filters) -> DataFrame:
    """Apply a selection's store, category and channel."""
    return filter_channel(
        filter_category(filter_store(sales, filters.store), filters.category),
        filters.channel,
    )


def filter_sales(sales: DataFrame, filters: Filters) -> DataFrame:
    """Apply a whole selection to lines that are already enriched."""
    return filter_choices(filter_date_range(sales, filters.start, filters.end), filters)


def explode_facet_options(sales: DataFrame, filters: Filters) -> DataFrame:
    """Repeat each line with its ``option_value`` for every ``facet`` whose earlier choices it meets."""
    offers = []
    still_selected = lit(True)
    for facet, column in FACETS.items():
        value = (
            when(still_selected, col(column)) if column in sales.columns else lit(None)
        )
        offers.append(
            struct(
                lit(facet).alias("facet"), value.cast("string").alias("option_value")
            )
        )
        still_selected &= _matches_facet(sales, facet, getattr(filters, facet))
    return sales.select("*", inline(array(*offers))).filter(
        col("option_value").isNotNull()
    )


def filter_options(sales: DataFrame, filters: Filters) -> DataFrame:
    """The values on offer per facet, sorted and numbered. Each facet sees only the choices before it.

    ``sales`` are the lines of the chosen dates. All facets come from one pass over them.
    """
    options = (
        explode_facet_options(sales, filters).select("facet", "option_value").distinct()
    )
    return options.withColumn(
        "sort_no",
        row_number().over(Window.partitionBy("facet").orderBy("option_value")),
    )
