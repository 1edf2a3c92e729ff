"""Each query with reference SQL matches the result of running that SQL in DuckDB."""

import pytest

from ordermill.registry import expected_sql, named_queries
from tests.support import assert_same_rows, duckdb_result, running_selected

QUERIES_WITH_SQL = {
    name: query for name, query in named_queries().items() if expected_sql(query)
}


@pytest.fixture(scope="module", params=["sf0.01", "awkward", "empty"])
def data_dir(request, data_dirs) -> str:
    return data_dirs[request.param]


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    with running_selected(request, spark, QUERIES_WITH_SQL, data_dir) as futures:
        yield futures


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, data_dir, name):
    assert_same_rows(
        results[name].result(),
        duckdb_result(expected_sql(QUERIES_WITH_SQL[name]), data_dir),
    )
