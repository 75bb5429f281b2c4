"""Compare each query that has reference SQL with the result of running that SQL in DuckDB."""

import pytest

from tardygrade.queries.catalog import all_queries
from tests.helpers import assert_matches_sql, get_reference_sql

QUERIES = [query for query in all_queries().values() if get_reference_sql(query)]


def test_every_reference_sql_has_a_query():
    assert len(QUERIES) == 53


@pytest.mark.parametrize("query", QUERIES)
def test_matches_sql_on_sample_portfolio(spark, small_folder, query):
    assert_matches_sql(
        query(spark, small_folder), small_folder, get_reference_sql(query)
    )


@pytest.mark.parametrize("query", QUERIES)
def test_matches_sql_on_edge_cases_with_tiny_slices(
    spark, awkward_folder, tiny_slices, query
):
    assert_matches_sql(
        query(spark, awkward_folder), awkward_folder, get_reference_sql(query)
    )
