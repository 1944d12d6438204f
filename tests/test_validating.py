"""Tests for the records that validation jobs write to the ledgers and the quarantine table."""

from __future__ import annotations

import pytest

from feedwright import schemas
from feedwright.plans import auditing, loading, reporting, validating
from feedwright.sinks.ledger import AppendOnlyTable
from feedwright.sinks.partitioned import PartitionedTable
from tests.installation import NIGHT, NOON, collect_sorted_rows


def test_each_data_error_fails_the_corresponding_check(shop, caplog):
    shop.define(1, "SALES", "ID INT, NAME STRING, ORACLE_ID BIGINT")
    shop.deliver("clean", "1|a", header="other|names").with_name("empty.txt").touch()
    shop.deliver("narrow", "1|a", header="ID")
    shop.deliver("misfit", "1|a", "1.5|b")
    for request_id, folder in enumerate(["clean", "narrow", "misfit"]):
        shop.request(request_id, "SALES", folder)
    site = shop.site()
    for _ in range(2):
        checks_df = validating.validate_deliveries(site)
    assert collect_sorted_rows(
        checks_df.where("status IN ('Failure', 'FAIL')"),
        "unique_id",
        "check_name",
        "source_value",
    ) == [
        (1, schemas.COLUMN_COUNT_CHECK, 1),
        (1, schemas.FINAL_RESULT, None),
        (2, schemas.TYPE_CHECK, None),
        (2, schemas.FINAL_RESULT, None),
    ]
    recorded_results = collect_sorted_rows(
        site.results.read(), "refid", "check_name", "status", "rec_insert_date"
    )
    assert recorded_results == [
        (*row, NOON)
        for row in collect_sorted_rows(checks_df, "unique_id", "check_name", "status")
    ]
    assert site.metrics.read().count() == 3 * 6
    header_checks_df = site.metrics.read().where(f"chk_type = '{schemas.HEADER_CHECK}'")
    assert collect_sorted_rows(header_checks_df, "refid", "chk_value") == [
        (0, "FAIL"),
        (1, "FAIL"),
        (2, "PASS"),
    ]
    assert "empty files" in caplog.text


def test_table_with_missing_rows_fails_validation(shop):
    shop.define(1, "SALES")
    shop.deliver("day1", "1|a")
    shop.request(1, "SALES", "day1")
    loading.load_all(shop.site())
    shop.deliver("day1", "2|b", "3|c", name="late.txt")
    failed_checks_df = validating.validate_deliveries(shop.reopen()).where(
        "status IN ('Failure', 'FAIL')"
    )
    assert collect_sorted_rows(
        failed_checks_df, "check_name", "source_value", "target_value"
    ) == [
        (schemas.RECORD_COUNT_CHECK, 3, 1),
        (schemas.FINAL_RESULT, None, None),
    ]


def test_audit_detects_late_rewritten_and_unreadable_files(shop):
    for index, table_name in enumerate(["KEPT", "LATE", "REWRITTEN", "EMPTY"]):
        shop.define(index, table_name)
        shop.deliver(
            table_name, *(["1|a", "1|a", "x|"] if table_name != "EMPTY" else [])
        )
        shop.request(index, table_name, table_name)
    loading.load_all(shop.site())
    shop.deliver("KEPT", "y|", "01|a", "1|a")
    shop.deliver("LATE", "1|a", name="_late.txt")
    shop.deliver("REWRITTEN", "1|a", "1|A", "2|b", "")
    # Synthetic gzip file that is deliberately corrupt.
    shop.deliver("EMPTY", "1|not really compressed", name="late.gz")
    site = shop.reopen()
    assert collect_sorted_rows(
        auditing.audit_stored_tables(site).drop("final_db", "data_year", "data_source")
    ) == [
        ("EMPTY", 0, 0, 0, 0, 1, "Failure"),
        ("KEPT", 3, 3, 0, 0, 0, "Success"),
        ("LATE", 4, 3, 1, 0, 0, "Failure"),
        ("REWRITTEN", 4, 3, 2, 1, 0, "Failure"),
    ]
    assert (site.metrics.read().count(), site.results.read().count()) == (8, 4)


def test_load_statistics_are_recorded_only_for_new_or_changed_deliveries(shop):
    shop.define(1, "SALES")
    catalog_entry = {
        "sourceid": "TILLS",
        "dataset": "shop",
        "entity_table": "sales",
        "entity_field": "id",
    }
    shop.tables["dataset_catalog"].append(catalog_entry)
    shop.deliver("day1", "1|a", "01|b", "2|c", "x|d")
    shop.request(1, "SALES", "day1")
    assert collect_sorted_rows(
        reporting.record_load_statistics(shop.site()), "ingestion_row_cnt", "entity_cnt"
    ) == [(4, 2)]
    shop.deliver("day2", "5|e")
    shop.request(2, "SALES", "day2")
    reporting.record_load_statistics(site := shop.site(NIGHT))
    assert collect_sorted_rows(
        site.load_history.read(), "ingestion_ts", "ingestion_row_cnt"
    ) == [(NOON, 4), (NIGHT, 1)]


def test_rerun_replaces_quarantined_rows_per_delivery(shop):
    shop.define(1, "SALES")

    def run_quarantine() -> list[tuple]:
        site = shop.site()
        validating.quarantine_bad_records(site)
        quarantine_df = site.warehouse.read(
            validating.AUDIT_DATABASE, validating.QUARANTINE_TABLE
        )
        return collect_sorted_rows(
            quarantine_df, "line", "line_no", "reason", "misfit_columns"
        )

    shop.deliver("day1", "1|a", "x")
    shop.request(1, "SALES", "day1")
    assert run_quarantine() == [("x", 3, "short", ["ID"])]
    shop.deliver("day2", "2|b|c")
    shop.request(2, "SALES", "day2")
    assert run_quarantine() == [("2|b|c", 2, "long", []), ("x", 3, "short", ["ID"])]
    shop.deliver("day2", "2|b")
    assert run_quarantine() == [("x", 3, "short", ["ID"])]


def test_close_validations_records_only_changes_on_rerun(shop):
    def add_metric(refid: int, chk_type: str, value: str) -> None:
        row = {
            "refid": refid,
            "chk_type": chk_type,
            "chk_value": value,
            "rec_insert_date": NOON.replace(hour=1),
        }
        shop.tables["audit_metrics"].append(row)

    for refid in (1, 2):
        for chk_type in (
            schemas.FILE_RECORDS,
            schemas.TABLE_RECORDS,
            schemas.FILE_COLUMNS,
        ):
            add_metric(refid, chk_type, "5")
    site = shop.site()
    validating.close_validations(site)
    validating.close_validations(site)
    assert site.results.read().count() == 6

    add_metric(2, schemas.TABLE_COLUMNS, "5")
    validating.close_validations(shop.site(NIGHT))
    verdicts_df = site.results.read().where(f"check_name = '{schemas.FINAL_RESULT}'")
    assert collect_sorted_rows(verdicts_df, "refid", "rec_insert_date", "status") == [
        (1, NOON, "FAIL"),
        (2, NOON, "FAIL"),
        (2, NIGHT, "PASS"),
    ]


def test_control_counts_and_source_header_checks_are_recorded_by_request_id(shop):
    shop.define(1, "SALES")
    for column_def in shop.tables["column_defs"]:
        column_def["source_column_name"] = column_def["column_name"].title()
    shop.deliver("day1", "1|a")
    shop.deliver("day1/control", header=" sales ,15000,8 cols")
    shop.deliver("day1/extract", header="' Id ','Name' and 'more")
    shop.request(4, "SALES", "day1")
    site = shop.site()
    for _ in range(2):
        validating.record_control_counts(site, index_fix=1)
        validating.check_source_headers(site)
    assert collect_sorted_rows(
        site.metrics.read().where("chk_value IS NOT NULL"),
        "refid",
        "chk_type",
        "chk_value",
    ) == [
        (4, schemas.SENDER_COLUMNS, "5"),
        (4, schemas.SENDER_RECORDS, "15000"),
        (4, schemas.SOURCE_HEADER_CHECK, "PASS"),
    ]
    assert collect_sorted_rows(site.results.read(), "check_name", "status") == [
        (schemas.SOURCE_HEADER_CHECK, "Success")
    ]


def test_append_is_idempotent_and_atomic(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path), "id BIGINT")
    table.append(spark.range(2), "first")
    table.append(spark.range(5), "first")
    with pytest.raises(Exception, match="half-way"):
        table.append(
            spark.range(100).selectExpr(
                "if(id = 99, raise_error('half-way'), id) AS id"
            )
        )
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]


def test_concurrent_write_conflict_fails_without_losing_updates(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), ("part",))
    df = spark.range(1).selectExpr("id", "'a' AS part")
    base_version = table.replace_all(df)
    table.replace_partitions(df.selectExpr("id", "'b' AS part"))
    with pytest.raises(FileExistsError):
        table.publish(df.schema, {}, after=base_version)
    assert collect_sorted_rows(table.read()) == [(0, "a"), (0, "b")]
