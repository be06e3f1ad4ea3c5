"""Check each query against its reference SQL on realistic, edge-case and empty tables."""

from functools import partial

import pytest

from tests.support import assert_matches_sql
from tillworks.cli import all_queries
from tillworks.dashboard import saved_views
from tillworks.sources.concurrency import run_concurrently
from tillworks.sql_statements import has_statement, load_statement

SAVED_VIEWS = [
    saved_views.peak_season_panels,
    saved_views.flagship_larder_lines,
    saved_views.flagship_larder_options,
]
QUERIES = all_queries() | {view.__name__: view for view in SAVED_VIEWS}


@pytest.mark.parametrize("name", [name for name in QUERIES if has_statement(name)])
def test_query_matches_reference_sql(spark, small_dir, awkward_dir, empty_dir, name):
    def assert_query_matches(data_dir: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, data_dir), load_statement(name), data_dir
        )

    run_concurrently(
        spark,
        *[
            partial(assert_query_matches, data_dir)
            for data_dir in (small_dir, awkward_dir, empty_dir)
        ]
    )


@pytest.mark.parametrize("name", [name for name in QUERIES if not has_statement(name)])
def test_query_without_reference_sql_has_same_schema_on_edge_case_and_empty_tables(
    spark, awkward_dir, empty_dir, name
):
    def run_query(data_dir: str) -> tuple[list, int]:
        result = QUERIES[name](spark, data_dir)
        return result.dtypes, len(result.collect())

    (dtypes, row_count), (empty_dtypes, _) = run_concurrently(
        spark, partial(run_query, awkward_dir), partial(run_query, empty_dir)
    )
    assert row_count > 0
    assert dtypes == empty_dtypes
