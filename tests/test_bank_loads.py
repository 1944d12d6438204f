"""Tests that the bank's recurring load jobs produce tables matching the source data."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from feedwright import Site
from feedwright.bank import feeds, loads
from tests.compare import query_duckdb
from tests.installation import collect_sorted_rows


@pytest.fixture(scope="module")
def site(spark, odd_dir) -> Site:
    return Site.sandbox(spark, odd_dir)


def test_deposits_are_aggregated_and_reconciled(site, odd_dir):
    report_df = loads.load_and_reconcile_deposits(site)
    assert collect_sorted_rows(
        report_df.drop("file_records", "table_records")
    ) == query_duckdb(
        odd_dir,
        """SELECT data_year, data_source, txn_code, count(*), coalesce(sum(cents), 0), 'Success'
        FROM deposit_txn GROUP BY ALL ORDER BY ALL NULLS FIRST""",
    )


def test_card_file_loads_both_target_tables(site):
    loaded_df = loads.load_card_tables(site)
    for feed in (feeds.CARD_MASTER, feeds.CARD_BRIEF):
        source_df = feed.rows(site.deliveries)
        assert (
            collect_sorted_rows(
                loaded_df.where(f"table_name = '{feed.table_name}'"), *source_df.columns
            )
            == collect_sorted_rows(source_df)
            != []
        )


def test_wide_feed_loads_all_non_null_values(site, odd_dir):
    value_count_df = loads.load_account_master(site).selectExpr(
        "sum(string_values + double_values + timestamp_values)"
    )
    expected = query_duckdb(
        odd_dir,
        "SELECT count(value) FROM loaded_cells WHERE table_name = 'ACCOUNT_MASTER'",
    )
    assert collect_sorted_rows(value_count_df) == expected


def test_branch_ids_are_compared_as_strings(site, odd_dir):
    expected = query_duckdb(
        odd_dir,
        "SELECT value FROM host_values WHERE name = 'branch_id' AND value > '570'",
    )
    assert collect_sorted_rows(
        loads.query_host_accounts_after_branch(site, "570"), "branch_id"
    ) == sorted(expected)


def test_feed_schema_applies_when_column_definitions_lack_types(shop):
    shop.define(1, "CARD_TXN", "AMOUNT, APPROVED_AT")
    shop.tables["column_defs"][1]["date_format"] = "yyyyMMdd"
    shop.deliver("day1", "10.005|20240105", "N/A|20240101", "")
    shop.request(1, "CARD_TXN", "day1")
    site = shop.site()
    totals_df = loads.follow_card_files(site).drop("file_id")
    assert collect_sorted_rows(totals_df) == [
        (1, 3, Decimal("10.01"), datetime(2024, 1, 1), datetime(2024, 1, 5))
    ]


def test_mainframe_feed_is_not_decoded_without_copybook(shop, site, caplog):
    shop.tables["mainframe_blocks"].append(
        {"file_id": 1, "block_no": 0, "feed": "HOST_ACCOUNT", "payload": bytes(74)}
    )
    site_without_copybooks = shop.site()
    for feed in (feeds.HOST_ACCOUNT, feeds.HOST_BILLING):
        assert feed.rows(site_without_copybooks).collect() == []
        assert feed.rows(site_without_copybooks).dtypes == feed.rows(site).dtypes
    assert "no copybook for HOST_ACCOUNT" in caplog.text
