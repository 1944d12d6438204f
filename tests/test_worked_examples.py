"""Tests that compare report output on small datasets with manually calculated results."""

from __future__ import annotations

from datetime import datetime

import pytest

from feedwright.operators import file_checks
from feedwright.plans import loading
from feedwright.queries import ledgers, mainframe, operations, requests
from tests.installation import SiteBuilder, collect_sorted_rows

MONDAY = datetime(2024, 6, 3)
TUESDAY = datetime(2024, 6, 4)
FRIDAY = datetime(2024, 6, 7)


def add_rows(shop: SiteBuilder, table_name: str, columns: str, *rows: tuple) -> None:
    shop.tables[table_name] += [dict(zip(columns.split(), row)) for row in rows]


def run_query(shop: SiteBuilder, query, *columns: str) -> list[tuple]:
    return collect_sorted_rows(query(shop.spark, shop.site().data_dir), *columns)


def test_latest_metrics_breaks_timestamp_ties_by_greatest_string_value(shop):
    rows = [(1, "N", "99", MONDAY), (1, "N", "10", TUESDAY), (1, "N", "9", TUESDAY)]
    add_rows(
        shop,
        "audit_metrics",
        "refid chk_type chk_value rec_insert_date",
        *rows,
        (2, "N", "5", MONDAY),
    )
    add_rows(shop, "audit_metrics", "refid chk_type rec_insert_date", (2, "N", FRIDAY))
    assert run_query(shop, ledgers.latest_metrics) == [
        (1, "N", "9", TUESDAY),
        (2, "N", None, FRIDAY),
    ]


def test_drift_is_measured_between_successive_counts(shop):
    counts = [
        (1, "100", MONDAY),
        (2, " 110", TUESDAY),
        (3, "many", TUESDAY),
        (4, "110", FRIDAY),
    ]
    rows = ((*count, "SASRECORDCOUNT", "SALES") for count in counts)
    add_rows(
        shop,
        "audit_metrics",
        "refid chk_value rec_insert_date chk_type object_name",
        *rows,
    )
    assert run_query(
        shop,
        ledgers.refresh_drift,
        "refid",
        "previous_count",
        "pct",
        "pct_legacy",
        "status",
    ) == [
        (1, None, 0, 0, "Success"),
        (
            2,
            100,
            pytest.approx(-9.5238, abs=1e-4),
            pytest.approx(-6.4516, abs=1e-4),
            "Failure",
        ),
        (4, 110, 0, 0, "Success"),
    ]


def test_later_success_supersedes_failure_and_unchecked_load_fails(shop):
    resolved_rows = [
        (1, "A", "Failure", MONDAY),
        (1, "A", "Success", TUESDAY),
        (1, "FINALRESULT", "Failure", FRIDAY),
    ]
    tied_rows = [
        (2, "A", " failure ", MONDAY),
        (2, "A", "Success", MONDAY),
        (2, "B", "Success", MONDAY),
    ]
    add_rows(
        shop,
        "check_results",
        "refid check_name status rec_insert_date",
        *resolved_rows,
        *tied_rows,
    )
    shop.note(3, "Completed")
    assert run_query(shop, ledgers.final_verdicts) == [
        (1, 1, 0, "PASS"),
        (2, 2, 1, "FAIL"),
        (3, 0, 0, "FAIL"),
    ]


def test_latest_dataset_loads_includes_all_ties(shop):
    add_rows(shop, "dataset_catalog", "sourceid", ("A",), ("B",))
    loads = [
        ("A", MONDAY, 1),
        ("A", TUESDAY, 2),
        ("A", TUESDAY, 3),
        ("a", FRIDAY, 4),
        ("B", None, 5),
    ]
    add_rows(shop, "dataset_loads", "sourceid ingestion_ts entity_cnt", *loads)
    assert run_query(
        shop, operations.latest_dataset_loads, "sourceid", "entity_cnt"
    ) == [("A", 2), ("A", 3)]


def test_destination_path_must_use_raw_zone_and_latest_start_date(shop):
    # The bucket names are made up for this test.
    valid_path = "s3://demo-raw-zone.invalid/Raw/Open/SHOP/20240604/SALES"
    paths = [
        f"{valid_path.replace('s3:', 's3a:')}/",
        valid_path.replace("-raw-", "-landing-"),
        "s3://short",
        valid_path,
    ]
    rows = (
        (request_id, path, " shop", "sales") for request_id, path in enumerate(paths)
    )
    add_rows(
        shop, "load_requests", "unique_id destination_path dataset_id table_name", *rows
    )
    for request_id in range(3):
        shop.note(request_id, "DI Started", MONDAY)
        shop.note(request_id, "di started", TUESDAY)
    actual = run_query(shop, ledgers.check_locations, "unique_id", "expected", "status")
    assert actual == [
        (0, valid_path, "Success"),
        (1, valid_path, "Failure"),
        (2, None, "Failure"),
    ]


def test_job_run_log_reports_first_start_and_latest_outcome(shop):
    shop.define(1, "SALES", years=(2023, None, 2024))
    for request_id, raw_table in enumerate(["SALES", "UNKNOWN", "SALES"], start=1):
        shop.request(request_id, raw_table, "day")
    for row in [
        (1, "Started", MONDAY),
        (1, "Started", TUESDAY),
        (1, "Completed", TUESDAY),
        (1, "Received", FRIDAY),
    ]:
        shop.note(*row)
    shop.note(2, "Started", FRIDAY)
    counts = [
        (1, "IMPALARECCOUNT", " 12", MONDAY),
        (1, "IMPALACOLUMNCOUNT", "two", MONDAY),
    ]
    add_rows(shop, "audit_metrics", "refid chk_type chk_value rec_insert_date", *counts)
    assert [row[2:] for row in run_query(shop, operations.job_run_log)] == [
        ("SALES", "CUR", 2024, 12, None, "Completed", MONDAY, TUESDAY),
        (None, None, None, None, None, "Started", FRIDAY, None),
    ]


def test_field_count_includes_column_id_gaps_and_excludes_surrogate_key(shop):
    shop.define(1, "SALES", "id int 1-3, NAME, ORACLE_ID BIGINT")
    for column_def, column_id in zip(shop.tables["column_defs"], (1, 5, 9)):
        column_def["column_id"] = column_id
    shop.define(2, "DRAFT", columns="")
    assert run_query(shop, requests.column_layouts) == [
        (
            1,
            3,
            ["ID", "NAME", "ORACLE_ID"],
            ["INT", "STRING", "BIGINT"],
            ["1-3", "", ""],
            ["", "", ""],
            5,
            "",
        ),
        (2, 0, [], [], [], [], 0, None),
    ]


def test_validation_targets_prefer_curated_name_over_raw_name(shop):
    shop.define(1, "SALES", raw="TILL")
    shop.define(2, "TOTALS", raw="SALES")
    add_rows(shop, "dataset_catalog", "sourceid dataset", ("S1", "shop"))
    for request_id, (table_name, source_id) in enumerate(
        [("sales", "S1"), ("TILL", "S1"), ("SALES", "s1")]
    ):
        shop.request(request_id, table_name, "day", source_id)
    actual = run_query(
        shop, requests.validation_targets, "unique_id", "tableid", "matched_on"
    )
    assert actual == [(0, 1, "curated"), (1, 1, "raw")]


def test_header_check_ignores_case_but_enforces_column_order(shop):
    shop.define(1, "SALES")
    for file_index, header in enumerate(['"id"| Na me', "NAME|ID", "ID||TITLE"]):
        shop.deliver("day", name=f"{file_index}.txt", header=header)
    shop.request(1, "SALES", "day")
    assert collect_sorted_rows(
        file_checks.check_header_names(shop.site().deliveries).drop(
            "tableid", "file_id"
        )
    ) == [
        (["ID", "", "TITLE"], False, ["NAME"], ["", "TITLE"]),
        (["ID", "NAME"], True, [], []),
        (["NAME", "ID"], False, [], []),
    ]


def test_delimiter_is_suggested_and_full_refresh_leaves_one_partition(shop):
    shop.define(1, "SALES", dataset="PAST")
    shop.define(2, "SALES", load_type="full")
    shop.deliver("day", "1;a", "2;b", "3|c")
    shop.request(1, "SALES", "day", "PAST")
    shop.request(2, "SALES", "day")
    site = shop.site()
    suggestions_df = file_checks.suggest_separators(site.deliveries.of_targets([2]))
    assert collect_sorted_rows(suggestions_df.drop("folder")) == [
        (2, "|", 3, 1, ";", 2)
    ]
    assert collect_sorted_rows(loading.build_lineage(site).drop("file_id")) == [
        ("CUR", "SALES", 2024, "SHOP", 2, 2, 3)
    ]


def test_mainframe_field_errors_locates_first_invalid_field(shop):
    shop.define(1, "FEES", copybook="01 R. 03 QTY PIC 9. 03 FEE PIC 9 COMP-3.")
    add_rows(
        shop,
        "mainframe_blocks",
        "file_id block_no feed payload",
        (7, 0, "FEES", bytes.fromhex("F11F F2AF F312")),
    )
    assert run_query(shop, mainframe.mainframe_field_errors) == [
        ("FEES", 7, "fee", 2, 3, "AF")
    ]
