"""Tests that every query expressible in SQL matches its DuckDB reference on the sample and edge-case datasets."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from feedwright.cli import QUERIES
from feedwright.queries import duckdb_sql
from feedwright.scale.lookup import BROADCAST_BYTES_SETTING
from tests.compare import assert_same_result

QUERY_NAMES = duckdb_sql.list_statement_names()


@pytest.fixture(scope="module")
def comparisons(spark, data_dir) -> dict[str, Future]:
    """Run all comparisons for one dataset in a thread pool, since a single query leaves most cores idle."""

    def assert_matches_sql(name: str) -> None:
        assert_same_result(
            QUERIES[name](spark, data_dir), data_dir, duckdb_sql.statement(name)
        )

    with ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(assert_matches_sql, name) for name in QUERY_NAMES}


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_query_matches_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize(
    "name", ["check_column_types", "strip_headers_and_footers", "find_resent_files"]
)
def test_query_matches_sql_with_broadcast_disabled(spark, configure, odd_dir, name):
    configure(BROADCAST_BYTES_SETTING, -1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert_same_result(
        QUERIES[name](spark, odd_dir), odd_dir, duckdb_sql.statement(name)
    )
