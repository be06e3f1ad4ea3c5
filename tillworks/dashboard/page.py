"""Build the full dashboard page from a directory of published CSV tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from tillworks.catalog.prices import price_distribution, price_outliers
from tillworks.dashboard import charts
from tillworks.dashboard.filters import Filters
from tillworks.dashboard.loading import load_retail
from tillworks.dashboard.view import Dashboard, sort_for_display
from tillworks.operators.frames import union_by_name, cast_decimals_to_double

_QUARTILE_PANELS = {"price_q1": "q1", "price_median": "median_price", "price_q3": "q3"}
_PREVIEW_AMOUNTS = {
    "inventory_preview": "on_hand_units",
    "catalog_preview": "price_aed",
}


def load_page(
    spark: SparkSession, root: str, filters: Filters = Filters(), **load_options
) -> dict[str, DataFrame]:
    """Return the page's sections keyed by name, each complete and sorted for display.

    The sections are ``panels`` (including the KPIs), the cascading filter ``options``, both previews, ``box_plot``
    and ``price_outliers``. The last two are omitted if the catalog lacks a category or price column.
    ``filters`` applies only to sales. ``load_options`` is passed to ``load_retail``.
    """
    products, inventory, sales = load_retail(spark, root, **load_options)
    dashboard = Dashboard(sales, products, filters)
    sections = {
        "panels": sort_for_display(dashboard.panels(inventory)),
        "options": dashboard.option_revenue().orderBy("facet", "option_value"),
        "inventory_preview": charts.inventory_preview(inventory),
        "catalog_preview": charts.catalog_preview(products),
    }
    if {"category", "price_aed"} <= set(products.columns):
        sections["box_plot"] = price_distribution(products).orderBy("category")
        sections["price_outliers"] = price_outliers(products).orderBy(
            "category", "price_aed"
        )
    return {
        name: cast_decimals_to_double(section) for name, section in sections.items()
    }


def page_figures(page: Mapping[str, DataFrame]) -> DataFrame:
    """Union a page's daily trend, options, quartiles and previews into ``panel``, ``label`` and ``amount`` rows.

    This single long-format table can be used to compare two published versions of the same data.
    """

    def to_long_format(
        section: DataFrame, panel: Column, label_col: str, amount_col: str
    ) -> DataFrame:
        value = col(amount_col) if amount_col in section.columns else lit(None)
        return section.select(
            panel, col(label_col).cast("string"), value.cast("double")
        ).toDF("panel", "label", "amount")

    section_dfs = [
        page["panels"].filter(col("panel") == "daily"),
        to_long_format(
            page["options"],
            concat("facet", lit("_option")),
            "option_value",
            "revenue_aed",
        ),
        *[
            to_long_format(page[name], lit(name), "sort_no", column)
            for name, column in _PREVIEW_AMOUNTS.items()
        ],
    ]
    if "box_plot" in page:
        quartiles = [
            col(column).alias(panel) for panel, column in _QUARTILE_PANELS.items()
        ]
        section_dfs.append(
            page["box_plot"].unpivot(
                col("category").alias("label"), quartiles, "panel", "amount"
            )
        )
    return union_by_name(*section_dfs)
