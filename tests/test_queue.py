"""Tests for the load queue's statuses, target tables and ledgers, including failed loads and interrupted runs."""

from __future__ import annotations

import gzip
from datetime import datetime, time
from unittest.mock import Mock

import pytest

from feedwright.operators import validation
from feedwright.operators.status import OffPeakWindow
from feedwright.plans import loading, queue, validating
from feedwright.plans.loader import Loader
from feedwright.plans.shares import TargetLoad, get_active_loads
from feedwright.schemas import INVALID_PRIORITY, NO_METADATA
from feedwright.sources import text_files
from tests.installation import NIGHT, collect_sorted_rows

SUCCESSFUL_LOAD_STATUSES = ["Received", "Started", "DI Started", "Completed"]


def get_status_history(result_df) -> dict[int, list[str]]:
    history: dict[int, list[str]] = {}
    for unique_id, _, status in collect_sorted_rows(
        result_df, "unique_id", "step", "status"
    ):
        history.setdefault(unique_id, []).append(status)
    return history


def get_final_statuses(result_df) -> dict[int, str]:
    return {
        unique_id: statuses[-1]
        for unique_id, statuses in get_status_history(result_df).items()
    }


def test_off_peak_window_spans_midnight_with_exclusive_bounds():
    times = [time(17), time(17, 0, 1), time(0), time(4, 59, 59), time(5), time(12)]
    assert [OffPeakWindow().includes(time_of_day) for time_of_day in times] == [
        False,
        True,
        True,
        True,
        False,
        False,
    ]
    assert [
        time_of_day
        for time_of_day in times
        if OffPeakWindow(time(5), time(17)).includes(time_of_day)
    ] == [time(12)]


def test_queue_run_applies_expected_status_transitions(shop):
    shop.define(1, "SALES")
    shop.define(2, "DRAFT", columns="")
    shop.deliver("damaged", "1|a", "x|b")
    shop.deliver("clean", "2|c")
    shop.deliver("nightly", "3|d")
    shop.request(1, "SALES", "damaged")
    shop.request(2, "SALES", "clean", delimiter=",")
    shop.request(3, "sales", "clean", processing_priority="immediate")
    shop.request(3, "sales", "clean", processing_priority="immediate")
    shop.request(4, "SALES", "absent")
    shop.request(5, "DRAFT", "clean")
    shop.request(6, "SALES", "clean", processing_priority="PEAK ")
    shop.request(7, "SALES", "nightly", processing_priority="off-peak")
    shop.note(3, "Received")

    site = shop.site()
    result_df = queue.run_queue(site)
    assert get_status_history(result_df) == {
        1: SUCCESSFUL_LOAD_STATUSES,
        2: SUCCESSFUL_LOAD_STATUSES,
        3: SUCCESSFUL_LOAD_STATUSES[1:],
        4: [*SUCCESSFUL_LOAD_STATUSES[:3], "Failed"],
        5: ["Received", "Started", "Failed", NO_METADATA],
        6: ["Received", INVALID_PRIORITY],
        7: ["Received"],
    }
    completed = collect_sorted_rows(
        result_df.where("records IS NOT NULL"), "unique_id", "records", "verdict"
    )
    assert completed == [(1, 2, "FAIL"), (2, 1, "FAIL"), (3, 1, "PASS")]
    assert shop.stored("sales", "id") == [(2,)]
    assert collect_sorted_rows(
        validating.close_validations(site), "refid", "verdict"
    ) == [(1, "FAIL"), (2, "FAIL"), (3, "PASS")]

    assert get_status_history(queue.run_queue(shop.reopen())) == {}
    assert get_status_history(queue.run_queue(shop.reopen(NIGHT))) == {
        7: SUCCESSFUL_LOAD_STATUSES[1:]
    }
    assert shop.stored("sales", "id") == [(3,)]
    assert (
        site.status.read().count()
        == site.status.read().select("refid", "status").distinct().count()
        == 26
    )


def test_raw_tables_sharing_a_partition_do_not_overwrite_each_other(shop):
    shop.define(1, "SALES", raw="TILL")
    shop.define(2, "SALES", raw="WEB")
    shop.deliver("till", "1|till")
    shop.request(1, "TILL", "till")
    shop.deliver("web1", "2|web")
    shop.request(2, "WEB", "web1")
    queue.run_queue(shop.site())
    assert shop.stored("sales") == [(1, "till", 2024, "SHOP"), (2, "web", 2024, "SHOP")]
    file_metadata_columns = (
        "id",
        "_metadata.file_path",
        "_metadata.file_modification_time",
    )
    till_file_metadata = shop.stored("sales", *file_metadata_columns)[0]

    shop.deliver("till", "x|nobody asked for this", name="late.txt")
    shop.deliver("web2", "3|web")
    shop.request(3, "WEB", "web2")
    queue.run_queue(site := shop.site())
    assert shop.stored("sales", *file_metadata_columns)[0] == till_file_metadata
    parquet_df = shop.spark.read.parquet(site.warehouse.table("CUR", "SALES").folder)
    assert (
        shop.stored("sales", "id", "name")
        == collect_sorted_rows(parquet_df, "id", "name")
        == [(1, "till"), (3, "web")]
    )
    assert collect_sorted_rows(
        loading.share_summary(site), "tableid", "unique_id", "row_count"
    ) == [(1, 1, 1), (2, 3, 1)]

    shop.define(2, "SALES", "ID STRING, NAME STRING", raw="WEB", load_type="full")
    shop.request(4, "WEB", "web1")
    queue.run_queue(shop.site())
    assert shop.stored("sales", "id", "name") == [("1", "till"), ("2", "web")]


def test_resumed_request_does_not_overwrite_newer_load(shop):
    shop.define(1, "SALES", load_type="full")
    shop.define(2, "SALES", dataset="PAST", load_type="full")
    for request_id, dataset in enumerate(["PAST", "SHOP", "SHOP"], start=1):
        shop.deliver(f"day{request_id}", f"{request_id}|x")
        shop.request(request_id, "SALES", f"day{request_id}", dataset)
    shop.note(1, "DI Started")
    shop.note(2, "DI Started")
    queue.run_queue(shop.site())
    assert (
        collect_sorted_rows(queue.resume_stalled(shop.reopen()), "outcome")
        == [("Completed",)] * 2
    )
    assert shop.stored("sales", "id") == [(3,)]


def test_superseded_full_refresh_still_supersedes_older_request():
    full_refreshes = [
        TargetLoad(5, 1, 2024, "EAST", incremental=False),
        TargetLoad(7, 2, 2024, "WEST", incremental=False),
    ]
    assert (
        get_active_loads([*full_refreshes, TargetLoad(4, 3, 2024, "WEST")])
        == full_refreshes[1:]
    )
    assert get_active_loads([*full_refreshes, TargetLoad(6, 3, 2024, "WEST")]) == [
        TargetLoad(6, 3, 2024, "WEST"),
        full_refreshes[1],
    ]


def test_files_and_definitions_are_never_silently_skipped(shop, caplog):
    for number, table in enumerate(
        ["VANISHED", "HIDDEN", "DATED", "DEFLATED"], start=1
    ):
        shop.define(
            number,
            table,
            "ID INT, NAME TIMESTAMP" if table == "DATED" else "ID INT, NAME STRING",
        )
        shop.tables["column_defs"][-1]["date_format"] = "YYYY/MM/DD"
        shop.deliver(table, "1|2024/01/01")
        shop.request(number, table, table)
    deleted_file = shop.landing / "VANISHED" / "b.txt.gz"
    deleted_file.write_bytes(gzip.compress(b"ID|NAME\n2|b\nTRAILER\n"))
    shop.deliver("HIDDEN", "2|b", "3|c", name="_part2.txt")
    # Synthetic test data, intentionally corrupt.
    shop.deliver("DEFLATED", "2|not really compressed", name="b.deflate")
    site = shop.site()
    deleted_file.unlink()
    assert collect_sorted_rows(
        queue.run_queue(site).where("step = 4"),
        "unique_id",
        "status",
        "records",
        "verdict",
    ) == [
        (1, "Failed", None, None),
        (2, "Completed", 3, "PASS"),
        (3, "Completed", 1, "FAIL"),
        (4, "Failed", None, None),
    ]
    assert shop.stored("hidden", "id") == [(1,), (2,), (3,)]
    assert "'YYYY/MM/DD' cannot be used" in caplog.text
    validation_df = validation.validate_column_types(site.deliveries.of_table("DATED"))
    assert collect_sorted_rows(
        validation_df, "column_name", "misfits", "least_misfit"
    ) == [("ID", 0, None), ("NAME", 1, "2024/01/01")]


def test_queue_run_counts_lines_once_per_folder(shop, monkeypatch):
    shop.define(1, "SALES", raw="TILL", years=(2023, 2024))
    shop.define(2, "SALES_BRIEF", "ID INT", raw="TILL")
    for request_id in (1, 2, 3):
        shop.deliver(f"day{request_id}", f"{request_id}|a")
        shop.request(request_id, "TILL", f"day{request_id}")
    monkeypatch.setattr(
        text_files,
        "number_lines",
        number_lines_spy := Mock(wraps=text_files.number_lines),
    )
    queue.run_queue(shop.site())
    scanned_folders = sorted(
        path.split("/")[-2]
        for call in number_lines_spy.call_args_list
        for path in call.args[0].inputFiles()
    )
    assert scanned_folders == ["day1", "day2", "day3"]


def test_unreadable_file_fails_only_its_own_request(shop):
    shop.define(1, "SALES", raw="TILL", load_type="full")
    shop.define(2, "SALES", raw="WEB", load_type="full")
    shop.deliver("good", "1|a")
    # Synthetic test data, intentionally corrupt.
    shop.deliver("bad", "2|not really compressed", name="data.txt.gz")
    shop.deliver("web", "3|c")
    for request_id, (raw_table, folder) in enumerate(
        [("TILL", "good"), ("TILL", "bad"), ("WEB", "web")], start=1
    ):
        shop.request(request_id, raw_table, folder)
    assert get_final_statuses(queue.run_queue(shop.site())) == {
        1: "Completed",
        2: "Failed",
        3: "Completed",
    }
    assert shop.stored("sales", "id") == [(1,), (3,)]


def test_schema_mismatch_in_one_target_leaves_all_targets_unchanged(shop):
    shop.define(1, "SALES", raw="TILL", load_type="full")
    shop.define(2, "SALES_BRIEF", "ID INT", raw="TILL")
    shop.deliver("day1", "1|a")
    shop.request(1, "TILL", "day1")
    assert collect_sorted_rows(
        queue.run_queue(shop.site()).where("status = 'Completed'"), "records"
    ) == [(2,)]

    shop.define(2, "SALES_BRIEF", "ID BIGINT", raw="TILL")
    shop.deliver("day2", "2|b")
    shop.request(2, "TILL", "day2")
    assert get_final_statuses(queue.run_queue(shop.site())) == {2: "Failed"}
    assert shop.stored("sales", "id") == shop.stored("sales_brief", "id") == [(1,)]


def test_resume_completes_interrupted_queue_run(shop, monkeypatch):
    shop.define(1, "SALES")
    shop.define(2, "STOCK")
    shop.deliver("day1", "1|a", "2|b")
    shop.request(1, "SALES", "day1")
    shop.request(2, "UNKNOWN", "day1")
    shop.note(2, "Started", at=datetime(2030, 1, 1))
    shop.request(3, "STOCK", "day1", processing_priority="OFF-PEAK")
    shop.note(3, "Completed")
    shop.note(3, "DI Started", at=datetime(2024, 7, 1))

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Loader, "publish", raise_interrupt)
        queue.run_queue(shop.site())

    assert collect_sorted_rows(
        queue.resume_stalled(shop.reopen()),
        "unique_id",
        "stalled_status",
        "outcome",
        "records",
    ) == [
        (1, "DI Started", "Completed", 2),
        (2, "Started", NO_METADATA, None),
        (3, "DI Started", "Completed", 2),
    ]
    assert shop.stored("sales", "id") == shop.stored("stock", "id") == [(1,), (2,)]
    assert queue.resume_stalled(shop.reopen()).collect() == []


def test_request_acknowledgement_and_rejection_are_idempotent(shop):
    shop.request(1, "SALES", "day1", processing_priority=None)
    shop.request(2, None, "day1", dataset=None, processing_priority="OFF-PEAK")
    shop.note(1, "Received", raw="ANOTHER TABLE")
    site = shop.site()
    assert collect_sorted_rows(
        queue.acknowledge_requests(site), "refid", "table_name"
    ) == [(1, "SALES"), (2, None)]
    assert queue.acknowledge_requests(shop.reopen(NIGHT)).collect() == []
    assert collect_sorted_rows(queue.reject_invalid_requests(site), "unique_id") == [
        (1,),
        (2,),
    ]
    assert collect_sorted_rows(
        queue.reject_invalid_requests(shop.reopen(NIGHT)), "unique_id"
    ) == [(2,)]
    assert collect_sorted_rows(site.status.read(), "status") == [
        (INVALID_PRIORITY,),
        *[("Received",)] * 3,
    ]
