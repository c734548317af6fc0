"""Test each catalog query against its reference SQL and on empty input tables."""

from collections.abc import Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from kerbflow.catalog import QUERIES, sql_statements
from tests.support import assert_same_tables, connect_duckdb, write_tables

STATEMENTS = sql_statements()


def submit_queries(
    spark, data_dir: str, query_names: Iterable[str]
) -> Iterator[dict[str, Future]]:
    """Run queries concurrently, since a single small query leaves most cores idle."""
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(lambda name=name: QUERIES[name](spark, data_dir).toArrow())
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


def get_selected_query_names(request, test_func) -> list[str]:
    items = (
        item
        for item in request.session.items
        if item.originalname == test_func.__name__
    )
    return list(dict.fromkeys(item.callspec.params["name"] for item in items))


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    yield from submit_queries(
        spark,
        data_dir,
        get_selected_query_names(request, test_query_agrees_with_its_sql),
    )


@pytest.fixture(scope="module")
def results_without_input(request, spark, tmp_path_factory):
    empty_data_dir = write_tables(tmp_path_factory.mktemp("empty"), {})
    yield from submit_queries(
        spark,
        empty_data_dir,
        get_selected_query_names(request, test_empty_tables_give_no_rows),
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_agrees_with_its_sql(results, data_dir, name):
    expected = connect_duckdb(data_dir).sql(STATEMENTS[name]).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_tables(results[name].result(), expected)


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables_give_no_rows(results_without_input, name):
    assert results_without_input[name].result().num_rows == 0
