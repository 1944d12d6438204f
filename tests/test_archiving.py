"""Tests that archiving does not drop rows, duplicate rows or reopen requests."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from feedwright import storage
from feedwright.plans import queue
from feedwright.plans.archiving import archive_closed_requests
from tests.installation import collect_sorted_rows, write_part

MARCH = datetime(2024, 3, 31, 23)
JULY = datetime(2024, 7, 1)


def test_closed_requests_are_archived_by_month_and_not_reopened(shop, monkeypatch):
    closed_request, *_ = [
        shop.request(request_id, "SALES", "day") for request_id in (1, 1, 2, 3, 4, 5)
    ]
    for refid, status, timestamp in [
        *[(1, "Completed", MARCH)] * 2,
        (1, "Received", datetime(2024, 5, 1)),
        (2, "Failed", JULY),
        (3, "Completed", MARCH),
        (4, "DI Started", MARCH),
        (9, "Completed", MARCH),
        (None, "Completed", MARCH),
    ]:
        shop.note(refid, status, timestamp)
    for refid, timestamp in ((1, MARCH), (3, JULY)):
        shop.tables["audit_metrics"].append(
            {"refid": refid, "chk_type": "ANY", "rec_insert_date": timestamp}
        )

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(storage, "write_text", raise_interrupt)
        archive_closed_requests(shop.site(), JULY)
    assert collect_sorted_rows(archive_closed_requests(shop.reopen(), JULY)) == [
        ("audit_metrics", None, 1, 1),
        ("audit_metrics", date(2024, 3, 1), 1, 1),
        ("load_requests", None, 4, 4),
        ("load_requests", date(2024, 3, 1), 2, 1),
        ("request_status", None, 5, 4),
        ("request_status", date(2024, 3, 1), 3, 1),
    ]

    write_part(shop.data, "load_requests", [closed_request], part="resent")
    assert set(collect_sorted_rows(queue.run_queue(shop.reopen()), "unique_id")) == {
        (5,)
    }
    summary_df = archive_closed_requests(shop.reopen(), datetime(2026, 1, 1))
    assert collect_sorted_rows(
        summary_df.where("source_table = 'request_status'").drop("source_table")
    ) == [
        (None, 3, 2),
        (date(2024, 3, 1), 4, 2),
        (date(2024, 7, 1), 1, 1),
        (date(2025, 1, 1), 4, 1),
    ]
