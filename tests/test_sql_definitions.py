"""Tests that every query with a SQL definition matches it on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from stocktally.catalog import discover_queries
from stocktally.sql_definitions import load_definitions, statement
from tests.support import assert_same_table, run_sql_definition

QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if name in load_definitions()
}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    """Run the selected comparisons concurrently, since a single query on such small tables leaves most cores idle."""

    def assert_matches_definition(name):
        assert_same_table(
            QUERIES[name](spark, data_dir), run_sql_definition(data_dir, name)
        )

    selected_tests = (
        item
        for item in request.session.items
        if item.originalname == "test_query_matches_its_definition"
    )
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(assert_matches_definition, name)
            for name in dict.fromkeys(t.callspec.params["name"] for t in selected_tests)
        }


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_its_definition(comparisons, name):
    comparisons[name].result()
