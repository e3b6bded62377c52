"""Built-in queries checked against their DuckDB reference SQL on sample, edge-case and empty extracts."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from skyledger.queries import (
    audits_sql,
    daily_sql,
    hourly_sql,
    ingest_sql,
    places_sql,
    stored_sql,
    streams_sql,
)
from skyledger.queries.index import all_queries
from skyledger.sources import web
from tests.support.compare import assert_same_table, run_sql

QUERIES = all_queries()
SQL_STATEMENTS = {
    name: getattr(module, name.upper())
    for module in (
        audits_sql,
        daily_sql,
        hourly_sql,
        ingest_sql,
        places_sql,
        stored_sql,
        streams_sql,
    )
    for name in QUERIES
    if hasattr(module, name.upper())
}


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield a future per selected query. Queries run concurrently because each leaves most cores idle on small data."""
    selected_names = {
        item.callspec.params.get("name")
        for item in request.session.items
        if hasattr(item, "callspec")
    }
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        name: pool.submit(lambda query: query(spark, data_dir).toArrow(), QUERIES[name])
        for name in SQL_STATEMENTS
        if name in selected_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(results, data_dir, empty_dir, name):
    expected = run_sql(SQL_STATEMENTS[name], data_dir)
    assert (
        expected.num_rows or data_dir == empty_dir
    ), "the extracts do not exercise this query"
    assert_same_table(results[name].result(), expected)


@pytest.mark.parametrize("query", sorted(QUERIES.keys() - SQL_STATEMENTS.keys()))
def test_query_without_reference_sql_returns_no_rows_for_empty_input(
    spark, empty_dir, monkeypatch, query
):
    monkeypatch.delenv(web.API_KEY_ENV_VAR, raising=False)
    assert QUERIES[query](spark, empty_dir).collect() == []


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
