"""Tests for loading curated tables."""

from __future__ import annotations

from pathlib import Path

import pytest

from feedwright import Site
from feedwright.plans import loading, staging
from feedwright.plans.loader import (
    LOAD_ERRORS,
    Load,
    SchemaMismatchError,
    prune_superseded_loads,
)
from tests.installation import collect_sorted_rows


def get_file_mtimes(folder: Path, pattern: str = "*") -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for path in folder.rglob(pattern)
        if path.is_file()
    }


def test_loads_all_file_formats_from_table_definitions(shop):
    shop.define(1, "SALES", years=(2024, None))
    shop.define(
        2,
        "STOCK",
        "ID INT 1-3, NAME STRING 4-9",
        table_delimiter="no demiliter",
        load_type=None,
    )
    shop.define(3, "RETURNS", table_data_file_format=" XML ")
    shop.deliver("sales", '1|"a|b"', "x|misfit|extra", "", "2", "2")
    shop.deliver("stock", "007bolt", " 8")
    shop.deliver("returns", "<row><NAME>nut</NAME><ID>9</ID></row>", "<row><ID>1")
    for request_id, table in enumerate(["SALES", "STOCK", "RETURNS"]):
        shop.request(request_id, table, table.lower())
    landing_mtimes = get_file_mtimes(shop.landing)

    for _ in range(2):
        site = shop.site()
        assert collect_sorted_rows(
            loading.summarize_partitions(site, loading.load_all(site))
        ) == [
            ("CUR", "RETURNS", 2024, "SHOP", 2, 2),
            ("CUR", "SALES", None, "SHOP", 5, 5),
            ("CUR", "SALES", 2024, "SHOP", 5, 5),
            ("CUR", "STOCK", 2024, "SHOP", 2, 3),
        ]
    assert shop.stored("stock") == [(7, "bolt", 2024, "SHOP"), (8, None, 2024, "SHOP")]
    columns = shop.spark.catalog.listColumns(f"{shop.prefix}cur.sales")
    assert [(c.name, c.dataType, c.description, c.isPartition) for c in columns] == [
        ("id", "int", "The sender's id", False),
        ("name", "string", "The sender's name", False),
        ("data_year", "int", None, True),
        ("data_source", "string", None, True),
    ]
    assert shop.spark.catalog.databaseExists(f"{shop.prefix}stg")
    assert get_file_mtimes(shop.landing) == landing_mtimes


def test_incremental_load_overwrites_only_target_partition(shop):
    datasets = ["EAST", "WEST/2 = 100%", "007"]
    for i, dataset in enumerate(datasets):
        shop.define(i, "SALES", dataset=dataset)
        shop.deliver(f"old{i}", f"{i}|old")
        shop.request(i, "SALES", f"old{i}", dataset)
    loading.load_all(shop.site())
    initial_files = get_file_mtimes(shop.work, "*.parquet")

    shop.tables["load_requests"].clear()
    shop.deliver("new", "5|new")
    shop.deliver("nothing")
    shop.request(5, "SALES", "new", "007")
    shop.request(6, "SALES", "nothing", "EAST")
    site = shop.site()
    loading.load_all(site)
    expected = [(1, "old", 2024, "WEST/2 = 100%"), (5, "new", 2024, "007")]
    assert (
        shop.stored("sales")
        == collect_sorted_rows(site.warehouse.table("CUR", "SALES").read())
        == expected
    )
    table = site.warehouse.table("CUR", "SALES")
    assert collect_sorted_rows(shop.spark.read.parquet(table.folder), "id", "name") == [
        (1, "old"),
        (5, "new"),
    ]
    assert collect_sorted_rows(
        shop.spark.read.parquet(table.retired_folder), "id", "name"
    ) == [(0, "old"), (2, "old")]
    assert {path.name for path in initial_files} <= {
        path.name for path in get_file_mtimes(shop.work, "*.parquet")
    }

    reopened_site = Site(
        shop.spark,
        str(shop.data),
        str(shop.work),
        database_prefix=f"{shop.prefix}later_",
    )
    assert collect_sorted_rows(reopened_site.warehouse.read("CUR", "SALES")) == expected


def test_incremental_load_preserves_externally_written_partitions(shop):
    shop.define(1, "SALES")
    shop.deliver("day1", "2|new")
    shop.request(1, "SALES", "day1")
    site = shop.site()
    existing_df = shop.spark.sql(
        "VALUES (1, 'old', 2020, 'SHOP') AS old(id, name, data_year, data_source)"
    )
    site.warehouse.save("CUR", "SALES", existing_df, ("data_year", "data_source"))
    loading.load_all(site)
    assert shop.stored("sales", "id", "data_year") == [(1, 2020), (2, 2024)]


@pytest.mark.parametrize(
    ("incremental", "expected"), [(True, [(2, 2023), (3, 2024)]), (False, [(3, 2024)])]
)
def test_replayed_deliveries_overwrite_partition_or_entire_table(
    shop, incremental, expected
):
    shop.define(1, "SALES")
    shop.define(2, "SALES", dataset="PAST", years=(2023,))
    for i, dataset in enumerate(["SHOP", "PAST", "SHOP"], start=1):
        shop.deliver(f"day{i}", f"{i}|x")
        shop.request(i, "SALES", f"day{i}", dataset)
    assert (
        collect_sorted_rows(
            loading.replay_deliveries(shop.site(), "SALES", incremental),
            "id",
            "data_year",
        )
        == expected
    )


def test_new_column_requires_full_refresh(shop):
    shop.define(1, "SALES", "ID INT")
    shop.deliver("day1", "1|a")
    shop.request(1, "SALES", "day1")
    loading.load_all(shop.site())

    shop.define(1, "SALES")
    with pytest.raises(SchemaMismatchError):
        loading.load_all(shop.site())
    assert shop.stored("sales") == [(1, 2024, "SHOP")]

    site = shop.site()
    assert collect_sorted_rows(
        loading.attempt_load(site, 1, site.definitions, True)
    ) == [("SALES", "Failed", ["ID"], 1, 1)]

    shop.define(1, "SALES", load_type="truncate-load")
    loading.load_all(shop.site())
    assert shop.stored("sales") == [(1, "a", 2024, "SHOP")]


def test_full_refresh_with_missing_input_or_definitions_preserves_existing_table(shop):
    shop.define(1, "SALES", load_type="full")
    source_file = shop.deliver("day1", "1|a")
    shop.request(1, "SALES", "day1")
    loading.refresh_table(shop.site(), "SALES")

    site = shop.site()
    source_file.unlink()
    with pytest.raises(LOAD_ERRORS):
        loading.refresh_table(site, "SALES")
    shop.deliver("day1", "2|b")
    shop.define(1, "SALES", columns="", load_type="full")
    assert collect_sorted_rows(loading.refresh_table(shop.site(), "SALES"), "id") == [
        (1,)
    ]


def test_managed_table_with_same_name_is_not_dropped(shop):
    shop.define(1, "SALES", load_type="full")
    shop.deliver("day1", "1|a")
    shop.request(1, "SALES", "day1")
    shop.spark.sql(f"CREATE DATABASE {shop.prefix}cur")
    shop.spark.range(1).write.saveAsTable(f"{shop.prefix}cur.sales")
    with pytest.raises(PermissionError):
        loading.load_all(shop.site())
    assert shop.stored("sales") == [(0,)]


def test_raw_tables_are_unioned_by_column_name(shop):
    shop.define(
        1, "SALES", "ID INT, NAME STRING, NAME STRING, DATA_YEAR INT", raw="TILL"
    )
    shop.define(
        2,
        "SALES",
        "NAME STRING, ID BIGINT",
        raw="WEB",
        table_delimiter=None,
        header_count=2,
        footer_count=0,
    )
    shop.deliver("till", "01|a|again|1999")
    shop.deliver("web", "skipped", "b;2")
    shop.request(1, "TILL", "till")
    shop.request(2, "web", "web", delimiter="semicolon")
    loaded_df = loading.refresh_table(shop.site(), "SALES")
    assert loaded_df.columns == [
        "id",
        "name",
        "name_3",
        "data_year_4",
        "data_year",
        "data_source",
    ]
    assert collect_sorted_rows(loaded_df.drop("data_source")) == [
        (None, "TRAILER|2", None, None, 2024),
        ("1", "a", "again", 1999, 2024),
        ("2", "b", None, None, 2024),
    ]


def test_reconciliation_counts_source_and_target_rows_independently(shop):
    shop.define(1, "SALES")
    shop.deliver("day1", "1|a", "2|b")
    shop.deliver("day1", "3|c", name="late.txt")
    shop.request(7, "SALES", "day1")
    site = shop.site()
    incomplete_df = loading.refresh_table(site, "SALES").where("id != 2")
    counts_df = loading.reconcile_table(site, "SALES", incomplete_df).frame
    assert collect_sorted_rows(
        counts_df, "file_records", "table_records", "status"
    ) == [(3, 2, "Failure")]
    assert collect_sorted_rows(site.metrics.read(), "refid", "chk_value") == [
        (7, "2"),
        (7, "3"),
    ]
    assert collect_sorted_rows(
        site.results.read(), "source_value", "target_value", "status"
    ) == [("3", "2", "Failure")]


def test_staging_views_expose_latest_delivery_as_strings(shop):
    shop.define(1, "SALES")
    for i, records in enumerate([["9|old"], ["6|a", "571|NULL", "1000|c", "  ", ""]]):
        shop.deliver(f"day{i}", *records)
        shop.request(i, "SALES", f"day{i}")
        views = staging.stage_tables(shop.site())
    assert views == {1: f"{shop.prefix}stg_sales_1"}
    actual_df = shop.spark.sql(
        f"SELECT id, name FROM {views[1]} WHERE id > '570' OR name IS NULL"
    )
    assert collect_sorted_rows(actual_df) == [
        (None, None),
        ("  ", None),
        ("571", "NULL"),
        ("6", "a"),
    ]


def test_returns_no_rows_without_deliveries(shop):
    shop.define(1, "SALES")
    site = shop.site()
    assert loading.summarize_partitions(site, loading.load_all(site)).collect() == []
    assert (
        collect_sorted_rows(loading.refresh_table(site, "SALES"), "id", "data_year")
        == []
    )
    assert staging.read_staged_fields(site, staging.stage_tables(site)).collect() == []
    assert staging.fixed_width_to_delimited(site, site.folder("text")).collect() == []


def test_prunes_superseded_loads():
    def make_load(dataset: str, incremental: bool, request_id: int) -> Load:
        return Load("CUR", "SALES", 2024, dataset, incremental, ((1, request_id),))

    assert prune_superseded_loads(
        [make_load("A", True, 1), make_load("B", True, 2), make_load("A", True, 3)]
    ) == [
        make_load("A", True, 3),
        make_load("B", True, 2),
    ]
    assert prune_superseded_loads(
        [
            make_load("A", True, 1),
            make_load("B", False, 2),
            make_load("C", True, 3),
            make_load("B", True, 4),
        ]
    ) == [
        make_load("B", False, 4),
        make_load("C", True, 3),
    ]
