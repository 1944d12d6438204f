"""Tests that queries return the same rows when text and mainframe data is read from files instead of tables."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pytest

from feedwright import BinaryFiles, FolderZone, Site
from feedwright.cli import QUERIES
from feedwright.queries import duckdb_sql
from feedwright.scale.lookup import checkpoint_dataframe
from tests.compare import assert_same_result, query_duckdb

QUERY_NAMES = [
    name
    for name in duckdb_sql.list_statement_names()
    if QUERIES[name].__module__.endswith(("files", "columns", "mainframe", "banking"))
    or name == "load_statistics"
]


def create_file_inventory(spark, root: Path, files: list[tuple], metadata_schema: str):
    """Write each (file_id, group, ..., content) tuple to a file in its group's folder and return the inventory DataFrame."""
    groups = sorted({file[1] for file in files})
    inventory_rows = []
    for *metadata, content in files:
        path = root / str(groups.index(metadata[1])) / f"{metadata[0]}.dat"
        path.parent.mkdir(exist_ok=True)
        inventory_rows.append((*metadata, f"file:{path}", path.write_bytes(content)))
    return checkpoint_dataframe(
        spark.createDataFrame(
            inventory_rows, f"{metadata_schema}, path STRING, size_bytes BIGINT"
        ).coalesce(1)
    )


@pytest.fixture(scope="module")
def comparisons(spark, odd_dir, tmp_path_factory) -> dict[str, Future]:
    text_files = query_duckdb(
        odd_dir,
        """SELECT f.*, encode(coalesce(string_agg(line || chr(10), '' ORDER BY line_pos), ''))
        FROM landing_files f LEFT JOIN landing_lines USING (file_id) GROUP BY ALL""",
    )
    binary_files = query_duckdb(
        odd_dir, "SELECT file_id, feed, unhex(content) FROM host_files"
    )
    text_schema = (
        "file_id BIGINT, folder STRING, file_name STRING, modified_at TIMESTAMP_NTZ"
    )
    zone = FolderZone(
        create_file_inventory(
            spark, tmp_path_factory.mktemp("text"), text_files, text_schema
        )
    )
    source = BinaryFiles(
        create_file_inventory(
            spark,
            tmp_path_factory.mktemp("host"),
            binary_files,
            "file_id BIGINT, feed STRING",
        )
    )

    def assert_matches_sql(name: str) -> None:
        assert_same_result(
            QUERIES[name](spark, odd_dir), odd_dir, duckdb_sql.statement(name)
        )

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(5) as pool:
        patch.setattr(
            Site,
            "sandbox",
            partial(Site.sandbox, landing_zone=zone, mainframe_source=source),
        )
        return {name: pool.submit(assert_matches_sql, name) for name in QUERY_NAMES}


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_query_on_files_matches_sql(comparisons, name):
    comparisons[name].result()
