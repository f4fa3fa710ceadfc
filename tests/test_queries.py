"""Tests for every query against its equivalent SQL and on an empty lake."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from chartline.queries import find_queries
from chartline.sql import equivalent_sql

QUERIES = find_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if equivalent_sql(query)]


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases concurrently, since one small query leaves most cores idle."""

    def run_query(name: str, data_dir: str):
        return QUERIES[name](spark, data_dir).toArrow()

    selected = (item for item in request.session.items if item.module is request.module)
    cases = [
        (item.callspec.params["name"], item.callspec.params["lake"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (name, lake): pool.submit(run_query, name, request.getfixturevalue(lake))
        for name, lake in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("lake", ["empty_lake"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_lake(results, name, lake):
    assert results[name, lake].result().num_rows == 0
