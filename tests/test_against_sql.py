"""Test that every query with a SQL equivalent returns the same rows in Spark and DuckDB."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from shelfline.queries import get_all_queries
from shelfline.queries.sql import build_duckdb_sql, list_sql_queries
from tests.support import to_multiset, run_sql


@pytest.fixture(scope="module")
def results(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since query planning dominates runtime on small tables."""

    def run_query(name: str, data_dir: str) -> pa.Table:
        return get_all_queries()[name](spark, data_dir).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_reference_sql(request, results, name, tables):
    columns, expected = run_sql(request.getfixturevalue(tables), build_duckdb_sql(name))
    result = results[name, tables].result()

    assert expected, "these tables give the query nothing to find"
    assert result.column_names == columns
    assert to_multiset(
        zip(*(column.to_pylist() for column in result.columns))
    ) == to_multiset(expected)
