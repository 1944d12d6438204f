"""Helpers for asserting that Spark and DuckDB results have the same columns, types and rows, ignoring row order."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from feedwright.queries.duckdb_sql import with_shared_ctes


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        parquet_glob = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{parquet_glob}'"
        )
    return connection


def query_duckdb(data_dir: str, query: str) -> list[tuple]:
    """Run a query in DuckDB and return all rows. The query may reference the shared CTEs."""
    with connect(data_dir) as connection:
        return connection.execute(with_shared_ctes(query)).fetchall()


def assert_same_result(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    with connect(data_dir) as connection:
        assert_same_table(actual_df.toArrow(), connection.sql(sql).to_arrow_table())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows != {expected.num_rows} rows"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            column.name,
            (
                f"list of {column.type.value_type}"
                if pa.types.is_list(column.type)
                else str(column.type)
            ),
        )
        for column in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple[str, list[float]]:
        non_float_values = [
            None if isinstance(value, float) else value for value in row
        ]
        return repr((non_float_values, [value is None for value in row])), [
            value for value in row if isinstance(value, float)
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _is_close(actual: object, wanted: object) -> bool:
    if isinstance(actual, float) and isinstance(wanted, float):
        return math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return actual == wanted
