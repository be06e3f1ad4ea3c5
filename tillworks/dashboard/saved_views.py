"""Named filter presets for recurring reports, so a scheduler only needs to pass the data directory."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillworks.dashboard import queries
from tillworks.dashboard.filters import Filters

PEAK_SEASON_APP = Filters(
    start=date(2025, 11, 15), end=date(2025, 12, 15), channel="App"
)
FLAGSHIP_LARDER = replace(PEAK_SEASON_APP, store="Lantern Quay", category="Larder")


def peak_season_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs and panels for the App channel during peak season."""
    return queries.dashboard_refresh(spark, data_dir, PEAK_SEASON_APP)


def flagship_larder_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flagship store's Larder category sales for the App channel during peak season."""
    return queries.filter_sales(spark, data_dir, FLAGSHIP_LARDER)


def flagship_larder_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the filter options available for the ``FLAGSHIP_LARDER`` preset."""
    return queries.filter_options(spark, data_dir, FLAGSHIP_LARDER)
