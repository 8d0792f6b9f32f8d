"""Every registered query with a DuckDB SQL equivalent returns the same rows as that SQL statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from marketflow.plans.registry import discover_queries
from marketflow.plans.statements import load_sql_statement
from tests.comparison import assert_same_rows, connect_duckdb, execute_sql
from tests.odd_tables import EdgeCaseTableGenerator

QUERIES_WITH_SQL = {
    name: query
    for name, query in discover_queries().items()
    if load_sql_statement(query)
}


@pytest.fixture(scope="module")
def folders(spark, data_dir, tmp_path_factory):
    return {
        "sample": data_dir,
        "odd": EdgeCaseTableGenerator(seed=1).write(tmp_path_factory.mktemp("odd")),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected queries concurrently, since a single query on small tables leaves most cores idle."""
    cases = [
        test.callspec.params
        for test in request.session.items
        if test.module is request.module
    ]

    def run_query(tables, name):
        return QUERIES_WITH_SQL[name](spark, folders[tables]).toArrow()

    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["tables"], case["name"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(folders, results, tables, name):
    expected = execute_sql(
        connect_duckdb(folders[tables]), load_sql_statement(QUERIES_WITH_SQL[name])
    )
    assert expected.num_rows > 0
    assert_same_rows(results[tables, name].result(), expected)
