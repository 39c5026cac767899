"""Tests comparing each exact named query with the DuckDB reference SQL of the same name."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from playlore.cli import NamedQuery, discover_queries
from tests.support import assert_same_rows, run_duckdb_sql, get_test_data_folder


def get_reference_sql(query: NamedQuery) -> str | None:
    module_name = query.__module__.replace(".queries", ".sql")
    return find_spec(module_name) and getattr(
        import_module(module_name), query.__name__.upper(), None
    )


QUERIES_WITH_SQL = [
    query for query in discover_queries().values() if get_reference_sql(query)
]
QUERIES_WITHOUT_SQL = [
    query for query in discover_queries().values() if not get_reference_sql(query)
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_matches_reference_on_edge_cases_with_large_scale_plans(
    spark, awkward, as_if_large, query
):
    expected = run_duckdb_sql(get_reference_sql(query), awkward)
    assert expected.num_rows > 0
    assert_same_rows(query(spark, awkward), expected)


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_matches_reference_on_exported_tables(spark, query):
    folder = get_test_data_folder("sf0.001")
    assert_same_rows(
        query(spark, folder), run_duckdb_sql(get_reference_sql(query), folder)
    )


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_matches_reference_on_empty_tables(spark, empty, query):
    assert_same_rows(
        query(spark, empty), run_duckdb_sql(get_reference_sql(query), empty)
    )


@pytest.mark.parametrize("query", QUERIES_WITHOUT_SQL)
def test_approximate_and_model_queries_return_no_rows_on_empty_tables(
    spark, empty, query
):
    assert query(spark, empty).collect() == []
