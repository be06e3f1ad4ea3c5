"""Dashboard tests with hand-computed expected values, focusing on tables with missing columns."""

from datetime import date

import pytest

from tests.support import assert_same_rows, make_df, collect_rows
from tillworks.catalog.prices import price_distribution, price_outliers
from tillworks.dashboard import charts, kpis
from tillworks.dashboard.filters import Filters, filter_sales
from tillworks.dashboard.loading import load_retail
from tillworks.dashboard.page import load_page
from tillworks.dashboard.prepare import derive_revenue, enrich_sales, prepare_sales
from tillworks.dashboard.view import Dashboard
from tillworks.sources.tables import read_tables

KPIS = ["revenue_aed", "gross_profit_aed", "orders", "avg_discount_pct"]


@pytest.fixture
def catalog(spark):
    rows = [("1", "Home", "A"), ("2", "Home", "A"), ("3", "Pet", "B")]
    return make_df(spark, "product_id string, category string, product string", rows)


@pytest.mark.parametrize(
    ("first_date", "revenue"), [("2025-12-01 10:00:00", 10), ("junk", 15)]
)
def test_undated_lines_are_included_only_if_no_line_has_a_date(
    spark, catalog, first_date, revenue
):
    sales = make_df(
        spark, "sale_date string, revenue_aed int", [(first_date, 10), ("junk", 5)]
    )
    assert collect_rows(Dashboard(sales, catalog).kpis(), "revenue_aed") == [(revenue,)]


def test_end_date_filter_includes_the_entire_day(spark, catalog):
    sales = make_df(
        spark,
        "sale_date string, revenue_aed int",
        [("2025-12-01 23:59:59", 1), ("2025-12-02 00:00:00", 2)],
    )
    assert collect_rows(
        Dashboard(sales, catalog, Filters(end=date(2025, 12, 1))).lines(), "revenue_aed"
    ) == [(1,)]


def test_kpis_fall_back_when_columns_are_missing(spark, catalog):
    sales = make_df(spark, "product_id string", [("1",), ("1",), ("9",)])
    filters = Filters(date(2030, 1, 1), None, "No such store", "All", "No such channel")
    assert collect_rows(Dashboard(sales, catalog, filters).kpis(), *KPIS) == [
        (0, 0, 3, 0)
    ]
    assert collect_rows(Dashboard(sales, catalog.union(catalog)).kpis(), "orders") == [
        (5,)
    ]


def test_kpis_use_distinct_order_count_and_unweighted_mean_discount(spark):
    rows = [("a", 0.10, 1234.5), ("a", None, None), ("b", 0.20, 0), (None, None, 0)]
    summary = kpis.kpi_summary(
        make_df(spark, "sale_id string, discount_pct double, revenue_aed double", rows)
    )
    assert collect_rows(summary, "orders", "revenue_text", "discount_text") == [
        (2, "1,234.50", "15.00")
    ]


@pytest.mark.parametrize(
    ("columns", "revenue"),
    [
        ({"revenue_aed": None, "unit_price": 4, "quantity": 2}, None),
        ({"price": 9, "unit_price": 4, "quantity": 2}, 8),
        ({"price": 9, "quantity": 2}, 18),
        ({"unit_price": 4, "price_aed": 3}, 0),
    ],
)
def test_revenue_source_depends_on_schema_not_values(spark, columns, revenue):
    sales = make_df(spark, ", ".join(f"{name} int" for name in columns), [columns])
    assert collect_rows(derive_revenue(sales), "revenue_aed") == [(revenue,)]


def test_enrich_sales_matches_null_keys_fans_out_and_preserves_sales_columns(spark):
    sales = make_df(
        spark,
        "product_id string, category string",
        [("1", "own"), (None, "own"), ("9", "own")],
    )
    products = make_df(
        spark,
        "product_id string, category string, brand string",
        [("1", "c", "x"), ("1", "c", "y"), (None, "c", "z")],
    )
    assert collect_rows(enrich_sales(sales, products)) == [
        ("1", "own", "x"),
        ("1", "own", "y"),
        ("9", "own", None),
        (None, "own", "z"),
    ]
    assert enrich_sales(sales, products.drop("product_id")) is sales


def test_filter_options_depend_only_on_preceding_filters(spark, catalog):
    sales = make_df(
        spark, "product_id string, store_name string", [("1", "X"), ("3", "Y")]
    )
    assert collect_rows(
        Dashboard(sales, catalog, Filters(store="X", category="Pet")).options()
    ) == [
        ("category", "Home", 1),
        ("store", "X", 1),
        ("store", "Y", 2),
    ]


def test_top_products_are_grouped_by_name_and_sorted(spark, catalog):
    sales = make_df(
        spark,
        "product_id string, revenue_aed int",
        [("3", 12), ("1", 6), ("2", 6), ("9", 99)],
    )
    assert list(map(tuple, Dashboard(sales, catalog).top_products().collect())) == [
        ("A", 12, 1),
        ("B", 12, 2),
    ]


def test_views_match_operators_applied_to_enriched_sales(spark, awkward_dir):
    sales, products = read_tables(spark, awkward_dir, "report_sales", "report_products")
    view = Dashboard(
        sales,
        products,
        Filters(start=date(2025, 11, 14), category="Larder", channel="App"),
    )
    assert collect_rows(view.lines()) == collect_rows(
        filter_sales(enrich_sales(prepare_sales(sales), products), view.filters)
    )
    assert_same_rows(view.kpis().collect(), kpis.kpi_summary(view.lines()).collect())
    assert (
        view.daily_revenue().collect() == charts.daily_revenue(view.lines()).collect()
    )
    assert view.top_products().collect() == charts.top_products(view.lines()).collect()


def test_chart_with_missing_columns_raises_and_is_omitted_from_page(spark, catalog):
    sales = make_df(spark, "revenue_aed int", [(5,)])
    inventory = make_df(
        spark, "store_name string, on_hand_units int", [("X", 5), ("X", 7)]
    )
    with pytest.raises(ValueError, match="category"):
        charts.stock_by_category(inventory)
    page = collect_rows(Dashboard(sales, catalog).panels(inventory))
    assert {panel for panel, _, _ in page} == {"kpi", "stock_store"}
    assert ("stock_store", "X", 12) in page


def test_box_plot_statistics_and_outliers_for_known_sample(spark):
    products = make_df(
        spark,
        "category string, price_aed decimal(12,2)",
        [("c", price) for price in [*range(1, 8), 100]],
    )
    assert collect_rows(price_distribution(products)) == [
        ("c", 8, 1, 2.5, 4.5, 6.5, 100, 1, 7)
    ]
    assert collect_rows(price_outliers(products)) == [("c", 100, "high", 12.5)]


def test_inputs_load_from_fallback_file_names(spark, tmp_path):
    (tmp_path / "clean_product.csv").write_text("category,product_id\nHome,1\n")
    (tmp_path / "products.csv").write_text("category,product_id\nOutdated,1\n")
    (tmp_path / "inventory.csv").write_text("store_name,on_hand_units\nX,5\n")
    with pytest.raises(
        FileNotFoundError,
        match="data/clean/sales_clean.csv.*clean_sales.csv.*/sales.csv",
    ):
        load_retail(spark, str(tmp_path))
    lines = [
        "product_id,quantity,price,sale_date",
        "1,2,1.25,2025-12-01 10:00:00",
        "NA,1,3,2025-12-02",
    ]
    (tmp_path / "sales.csv").write_text("\n".join(lines))
    assert collect_rows(
        load_retail(spark, str(tmp_path)).enriched_sales(),
        "sale_date",
        "revenue_aed",
        "category",
    ) == [
        ("2025-12-01 10:00:00", 2.5, "Home"),
        ("2025-12-02 00:00:00", 3, None),
    ]
    date_only_data = load_retail(spark, str(tmp_path), ["yyyy-MM-dd"])
    assert collect_rows(date_only_data.sales, "sale_date") == [
        ("2025-12-02 00:00:00",),
        (None,),
    ]


def test_load_page_parses_date_only_values_fractional_quantities_and_sub_cent_prices(
    spark, tmp_path
):
    (tmp_path / "products.csv").write_text(
        'product_id,product,category,price_aed\n1,"Two\nlines",Home,0.125\n'
    )
    (tmp_path / "inventory.csv").write_text("store_name,on_hand_units\nX,0.5\n")
    lines = [
        "2025-12-01,1,1,999,X",
        "2025-12-02,1,1000,0.125,X",
        "2025-12-03 08:00:00,9,1.5,10,Y",
    ]
    (tmp_path / "sales.csv").write_text(
        "\n".join(["sale_date,product_id,quantity,unit_price,store_name", *lines])
    )
    page = load_page(spark, str(tmp_path), Filters(start=date(2025, 12, 2)))
    assert page["panels"].collect() == [
        *[
            ("kpi", *kpi)
            for kpi in (
                ("revenue", 140),
                ("gross_profit", 0),
                ("orders", 2),
                ("avg_discount", 0),
            )
        ],
        ("daily", "2025-12-02", 125),
        ("daily", "2025-12-03", 15),
        ("category", "Home", 125),
        ("top_product", "Two\nlines", 125),
        ("stock_store", "X", 0.5),
    ]
    assert page["options"].collect() == [
        ("category", "Home", 125),
        ("store", "X", 125),
        ("store", "Y", 15),
    ]
    assert page["inventory_preview"].collect() == [(1, "X", 0.5)]
    assert page["box_plot"].collect() == [("Home", 1, *[0.125] * 7)]
