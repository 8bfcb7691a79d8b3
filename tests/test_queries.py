"""Test that every query with a SQL equivalent returns the same rows and types as DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.queries.catalog import QUERIES
from tallyhouse.queries.statements import has_statement
from tests.support import assert_same_table, run_statement

QUERIES_WITH_SQL = [name for name in QUERIES if has_statement(name)]


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def source_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, source_dir):
    """Run the selected queries concurrently, since a single query leaves most cores idle."""
    selected_queries = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.originalname == "test_query_equals_its_statement"
    }

    def run_query(name):
        return QUERIES[name](spark, source_dir).toArrow()

    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            name: pool.submit(run_query, name)
            for name in QUERIES_WITH_SQL
            if name in selected_queries
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_equals_its_statement(results, source_dir, name):
    assert_same_table(results[name].result(), run_statement(name, source_dir))
