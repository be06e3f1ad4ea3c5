"""Dashboard views for a given set of filters."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    create_map,
    desc,
    explode,
    inline,
    lit,
    map_from_arrays,
    struct,
    when,
)

from tillworks.dashboard import charts, kpis
from tillworks.dashboard.filters import (
    FACETS,
    Filters,
    filter_choices,
    filter_date_range,
    filter_options,
    explode_facet_options,
)
from tillworks.dashboard.prepare import (
    derive_revenue,
    enrich_sales,
    enrich_sales_weighted,
)
from tillworks.functions.amounts import ratio, total
from tillworks.functions.labels import ALL
from tillworks.functions.times import to_day
from tillworks.operators.frames import union_by_name, select_existing
from tillworks.operators.groups import top_per_key

PANELS = ("kpi", "daily", "category", "top_product", "stock_store", "stock_category")
KPI_LABELS = ("revenue", "gross_profit", "orders", "avg_discount")


@dataclass(frozen=True, eq=False)
class Dashboard:
    """Filtered views over raw sale lines and their product catalog.

    Each view is equivalent to applying its operator to ``lines()``, but joins only the catalog data it needs.
    """

    sales: DataFrame
    products: DataFrame
    filters: Filters = Filters()

    def lines(self) -> DataFrame:
        """Return the filtered sale lines, enriched with catalog attributes."""
        return filter_choices(
            enrich_sales(self._in_period, self.products), self.filters
        )

    def options(self) -> DataFrame:
        """Return the available store, category and channel filter options."""
        combinations = select_existing(
            self._in_period, ["product_id", *FACETS.values()]
        ).distinct()
        return filter_options(
            enrich_sales_weighted(combinations, self.products, ["category"]),
            self.filters,
        )

    def option_revenue(self) -> DataFrame:
        """Return the revenue for each filter option, with the filters of the preceding facets applied."""
        lines = self._in_period
        grouped = lines.groupBy(
            *select_existing(lines, ["product_id", *FACETS.values()]).columns
        )
        options = explode_facet_options(
            enrich_sales(grouped.agg(kpis.total_revenue(lines)), self.products),
            self.filters,
        )
        return options.groupBy("facet", "option_value").agg(kpis.total_revenue(options))

    def kpis(self) -> DataFrame:
        """Return the KPI summary."""
        return kpis.kpi_summary(self._selected)

    def kpi_cube(self) -> DataFrame:
        """Return KPIs over the selected date range for every combination of store, category and channel."""
        return kpis.kpi_cube(self._categorized)

    def daily_revenue(self) -> DataFrame:
        """Return revenue per day."""
        return charts.daily_revenue(self._selected)

    def revenue_by_category(self) -> DataFrame:
        """Return categories ranked by revenue."""
        return charts.revenue_by_category(self._product_revenue)

    def top_products(self, k: int = charts.TOP_PRODUCTS) -> DataFrame:
        """Return the top ``k`` product names by revenue."""
        return charts.top_products(self._product_revenue, k)

    def panels(self, inventory: DataFrame) -> DataFrame:
        """Return all panels as unordered rows of ``panel``, ``label`` and ``amount``.

        Inventory is never filtered. Panels with missing columns are omitted. Sale lines are scanned twice: once for
        all sums, and once, reading only ids, for the distinct order count.
        """
        orders = self._selected.agg(
            lit("orders").alias("label"), kpis.order_count(self._selected)
        )
        panels = {"kpi": orders}
        for panel, label in (
            ("stock_store", "store_name"),
            ("stock_category", "category"),
        ):
            if {label, "on_hand_units"} <= set(inventory.columns):
                panels[panel] = charts.totals_by(inventory, label, "on_hand_units")
        return union_by_name(
            self._summed_panels(), *[_as_panel(name, df) for name, df in panels.items()]
        )

    def _summed_panels(self) -> DataFrame:
        """Compute all sum-based metrics by pre-aggregating per day and product, then rolling up."""
        lines = filter_choices(self._in_period, self.filters)
        if "sale_date" in lines.columns:
            lines = lines.withColumn("sale_day", to_day("sale_date"))
        labels = {"daily": "sale_day", "category": "category", "top_product": "product"}
        agg_exprs = [
            kpis.total_revenue(lines),
            kpis.total_gross_profit(lines),
            *kpis.discount_sum_and_count(lines),
        ]
        sums = dict(zip(["revenue", "gross_profit", "percent", "stated"], agg_exprs))
        grouped = lines.groupBy(
            *select_existing(lines, ["product_id", *labels.values()]).columns
        )
        subtotals = grouped.agg(*[expr.alias(name) for name, expr in sums.items()])
        subtotals = filter_choices(enrich_sales(subtotals, self.products), self.filters)

        def build_panel_key(panel: str, label: Column) -> Column:
            return struct(
                lit(panel).alias("panel"), label.cast("string").alias("label")
            )

        keys = [
            build_panel_key(panel, col(label))
            for panel, label in labels.items()
            if label in subtotals.columns
        ]
        # Aggregating an empty DataFrame guarantees a KPI row even when the filters match nothing.
        default_kpis = lines.limit(0).agg(
            lit("kpi").alias("panel"), lit(ALL).alias("label"), *sums.values()
        )
        totals = (
            subtotals.select(
                inline(array(build_panel_key("kpi", lit(ALL)), *keys)), *sums
            )
            .filter(col("label").isNotNull())
            .union(default_kpis)
            .groupBy("panel", "label")
            .agg(*[total(name).alias(name) for name in sums])
        )
        # The top-k limit applies only to products, so every other row gets its own group.
        candidates = totals.withColumn(
            "group", when(col("panel") != "top_product", col("label"))
        )
        top_rows = top_per_key(
            candidates,
            ["panel", "group"],
            [desc("revenue"), "label"],
            charts.TOP_PRODUCTS,
        )
        revenue, profit = (
            col(name).cast("double") for name in ("revenue", "gross_profit")
        )
        kpi_map = map_from_arrays(
            lit(["revenue", "gross_profit", "avg_discount"]),
            array(revenue, profit, ratio("percent", "stated")),
        )
        amounts = when(col("panel") == "kpi", kpi_map).otherwise(
            create_map("label", revenue)
        )
        return top_rows.select("panel", explode(amounts)).toDF(
            "panel", "label", "amount"
        )

    @cached_property
    def _in_period(self) -> DataFrame:
        return derive_revenue(
            filter_date_range(self.sales, self.filters.start, self.filters.end)
        )

    @cached_property
    def _categorized(self) -> DataFrame:
        return enrich_sales_weighted(self._in_period, self.products, ["category"])

    @cached_property
    def _selected(self) -> DataFrame:
        if self.filters.category in (None, ALL):
            return filter_choices(
                enrich_sales_weighted(self._in_period, self.products), self.filters
            )
        return filter_choices(self._categorized, self.filters)

    @cached_property
    def _product_revenue(self) -> DataFrame:
        """Filtered revenue per catalog row. Aggregates before the join so that best sellers do not skew it."""
        lines = filter_choices(self._in_period, self.filters)
        product_columns = select_existing(
            lines, ["product_id", "category", "product"]
        ).columns
        revenue = lines.groupBy(*product_columns).agg(kpis.total_revenue(lines))
        return filter_choices(enrich_sales(revenue, self.products), self.filters)


def sort_for_display(panels: DataFrame) -> DataFrame:
    """Sort ``Dashboard.panels`` rows for display: KPIs, days chronologically, then the rest by descending amount."""
    panel = col("panel")
    kpi_position = when(
        panel == "kpi", array_position(lit(list(KPI_LABELS)), col("label"))
    )
    sort_amount = when(panel != "daily", col("amount"))
    return panels.orderBy(
        array_position(lit(list(PANELS)), panel),
        kpi_position,
        sort_amount.desc(),
        "label",
    )


def _as_panel(name: str, chart: DataFrame) -> DataFrame:
    label, amount = chart.columns[:2]
    return chart.select(
        lit(name).alias("panel"),
        col(label).cast("string").alias("label"),
        col(amount).cast("double").alias("amount"),
    )
