"""Streams lose and repeat nothing, whatever the order of arrival, the size of batches and the moment of a stop."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from feedwright import Site
from feedwright.plans.loader import Loader
from feedwright.queries import duckdb_sql
from feedwright.sinks import segments
from feedwright.sinks.ledger import AppendOnlyTable
from feedwright.sinks.segments import SegmentedTable
from feedwright.sinks.text import RolloverPolicy
from feedwright.sources.tables import SPLIT_BYTES_SETTING
from feedwright.streaming import monitors, spool
from feedwright.streaming.batches import MicroBatch
from feedwright.streaming.files import FileStreamIngestor
from feedwright.streaming.requests import (
    report_shifts,
    serve_requests,
    get_served_requests,
)
from tests.compare import assert_same_result
from tests.installation import NIGHT, NOON, collect_sorted_rows, write_part


@pytest.fixture
def stopped_after(monkeypatch):
    """Runs a stream that dies right after ``owner.name`` has done its work, before its batch counts as done."""

    def run(owner: object, name: str, start) -> None:
        original = getattr(owner, name)

        def work_then_stop(*args, **kwargs):
            original(*args, **kwargs)
            raise RuntimeError("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped by the test"
        ):
            patch.setattr(owner, name, work_then_stop)
            start().awaitTermination()

    return run


def create_collector(spark, folder: Path, **settings) -> spool.SpoolCollector:
    (folder / "spool").mkdir()
    return spool.SpoolCollector(
        spark,
        *(str(folder / name) for name in ("spool", "out", "progress")),
        **settings,
    )


@pytest.mark.parametrize(
    "last_step", [(spool, "write_rolled"), (spool.SpoolCollector, "_copy")]
)
def test_spooled_lines_are_collected_exactly_once(
    spark, tmp_path, stopped_after, last_step
):
    collector = create_collector(
        spark, tmp_path, archive=str(tmp_path / "archive"), max_files=2
    )
    files = [
        ["\ufeffa", "", " a ", "a"],
        ["é😀", "carriage\rreturn"],
        [],
        ["a", "x" * 100_000],
        ["late"],
    ]
    names = ["export.txt", "_b 100%.txt", "empty.txt", ".d.txt", "export.txt"]
    for name, lines in zip(names, files):
        (tmp_path / "spool" / name).write_bytes(
            "".join(f"{line}\n" for line in lines).encode()
        )
        if not lines:
            stopped_after(*last_step, collector.start)
    collector.start().awaitTermination()
    assert Counter(
        line for (line,) in collect_sorted_rows(collector.collected(), "line")
    ) == Counter(sum(files, []))
    assert sorted(
        path.name.partition("-")[2] for path in (tmp_path / "archive").rglob("*.txt")
    ) == sorted(names)
    assert not list((tmp_path / "spool").rglob("*.txt"))

    written = set((tmp_path / "out").rglob("*"))
    collector.start().awaitTermination()
    assert set((tmp_path / "out").rglob("*")) == written


@pytest.mark.parametrize(
    "roll", [RolloverPolicy(max_bytes=100), RolloverPolicy(max_bytes=100, max_lines=4)]
)
def test_output_rolls_as_soon_as_a_file_is_full(spark, configure, tmp_path, roll):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    collector = create_collector(spark, tmp_path, roll=roll)
    lines = [
        f"{number}{'é' * (number * 7 % 13 if number % 20 else 90)}\n".encode()
        for number in range(60)
    ]
    (tmp_path / "spool" / "lines.txt").write_bytes(b"".join(lines))
    collector.start().awaitTermination()

    expected = [b""]
    for line in lines:
        if (
            len(expected[-1]) >= roll.max_bytes
            or expected[-1].count(b"\n") == roll.max_lines
        ):
            expected.append(b"")
        expected[-1] += line
    assert sorted(
        path.read_bytes() for path in (tmp_path / "out").rglob("*.txt")
    ) == sorted(expected)


def test_a_large_spool_file_among_small_ones_is_shared_between_tasks(
    spark, configure, tmp_path
):
    configure(SPLIT_BYTES_SETTING, 400_000)
    collector = create_collector(spark, tmp_path)
    (tmp_path / "spool" / "large.txt").write_text("large\n" * 500_000)
    for number in range(20):
        (tmp_path / "spool" / f"{number}.txt").write_text("small\n")
    collector.start().awaitTermination()
    per_file = collect_sorted_rows(
        collector.collected().where("line = 'large'").groupBy("out_file").count(),
        "count",
    )
    assert sum(count for (count,) in per_file) == 500_000 and max(per_file) < (150_000,)


def test_requests_are_served_once_across_a_stop_and_a_restart_at_night(
    shop, stopped_after
):
    shop.define(1, "SALES")
    shop.deliver("day1", "1|a")
    shop.deliver("day2", "2|b", "3|c", header="ID|TITLE")
    first = shop.request(1, "SALES", "day1")
    shop.request(2, "SALES", "day2", processing_priority="OFF-PEAK")
    site = shop.site()

    stopped_after(Loader, "publish", lambda: serve_requests(shop.reopen))
    serve_requests(shop.reopen).awaitTermination()
    assert collect_sorted_rows(get_served_requests(site)) == [
        (1, 1, "Completed", 1),
        (2, 1, "Received", None),
    ]
    assert shop.stored("sales", "id") == [(1,)]

    serve_requests(lambda: shop.reopen(NIGHT)).awaitTermination()
    assert collect_sorted_rows(get_served_requests(site)) == [
        (1, 1, "Completed", 1),
        (2, 1, "Completed", 2),
    ]
    assert shop.stored("sales", "id") == [(2,), (3,)]
    assert collect_sorted_rows(
        report_shifts(site, [NOON, NIGHT]).drop(
            "dataset", "raw_table", "longest_seconds"
        )
    ) == [
        (1, 1, 0, 1, 1, 0, 0),
        (2, 1, 0, 0, 2, 0, 1),
    ]

    write_part(shop.data, "load_requests", [first], part="again")
    serve_requests(lambda: shop.reopen(NIGHT)).awaitTermination()
    assert (site.status.read().count(), site.results.read().count()) == (8, 8)
    assert (
        SegmentedTable(
            shop.spark, site.folder("streams", "requests", "inbox"), "unique_id BIGINT"
        )
        .read()
        .isEmpty()
    )


def test_a_running_collector_claims_files_that_come_while_it_is_idle(spark, tmp_path):
    collector = create_collector(spark, tmp_path)
    query = collector.start(every="1 second")
    (tmp_path / "spool" / "late.txt").write_text("late\n")
    for _ in range(120):
        if query.awaitTermination(0.5) or list(
            (tmp_path / "spool" / "completed").rglob("*.txt")
        ):
            break
    query.stop()
    assert collect_sorted_rows(collector.collected(), "line") == [("late",)]


def test_landing_files_are_appended_once_each(shop, configure, stopped_after):
    configure("spark.sql.files.maxPartitionBytes", 200)
    shop.define(1, "SALES")
    shop.deliver("day1", *(f"{number}|first" for number in range(100)))
    shop.deliver("day1/control", "SALES,100,4")
    shop.request(1, "SALES", "day1")
    follower = FileStreamIngestor(shop.site(), "SALES", max_files=1)

    stopped_after(AppendOnlyTable, "append", lambda: follower.start()[0])
    shop.deliver("day1", "100|late", "x|misfit", name="late.txt")
    follower.start()[0].awaitTermination()
    assert collect_sorted_rows(follower.table.read(), "id") == [
        (None,),
        *((number,) for number in range(101)),
    ]
    listed = shop.reopen().deliveries.files.frame
    assert set(collect_sorted_rows(follower.table.read(), "file_id")) == set(
        collect_sorted_rows(listed, "file_id")
    )


@pytest.mark.parametrize(
    ("live_table", "ledger", "statement"),
    [
        (monitors.RequestStatusTable, "request_status", "stream_request_status"),
        (monitors.HourlyFailuresTable, "request_status", "stream_hourly_failures"),
        (monitors.ReconciliationTable, "audit_metrics", "stream_reconciliation"),
    ],
)
def test_live_tables_absorb_late_and_repeated_rows(
    spark, odd_dir, tmp_path, stopped_after, live_table, ledger, statement
):
    rows = pq.read_table(f"{odd_dir}/{ledger}.parquet").to_pylist()
    write_part(tmp_path, ledger, rows[::3], part="first")
    table = live_table(Site.sandbox(spark, str(tmp_path)), max_files=1)
    stopped_after(SegmentedTable, "append", table.start)

    write_part(tmp_path, ledger, rows[1::3] + rows[:90], part="second")
    write_part(tmp_path, ledger, rows[2::3], part="third")
    write_part(tmp_path, ledger, [], part="empty")
    assert_same_result(
        table.catch_up().drop("source_at", "target_at"),
        odd_dir,
        duckdb_sql.statement(statement),
    )


def test_small_batches_cost_little_however_large_the_live_table_is(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(segments, "MAX_SEGMENTS", 3)
    table = monitors.RequestStatusTable(Site(spark, str(tmp_path), str(tmp_path)))
    rows_in: dict[Path, int] = {}
    for number, (requests, status) in enumerate(
        [(20_000, "Received"), *[(1, "Completed")] * 12]
    ):
        rows = spark.range(0, requests, numPartitions=1).withColumnRenamed(
            "id", "refid"
        )
        stamped = rows.selectExpr(
            "*", f"'{status}' AS status", f"TIMESTAMP_NTZ '{NOON}' AS rec_insert_date"
        )
        table.update(stamped, MicroBatch(number, str(number)))
        rows_in |= {
            path: pq.read_metadata(path).num_rows
            for path in tmp_path.rglob("*.parquet")
        }
        assert len({path.parent for path in rows_in if path.exists()}) <= 8
    assert sum(rows_in.values()) <= 20_000 + 2 * 12
    assert collect_sorted_rows(table.read().groupBy("status").count()) == [
        ("Completed", 1),
        ("Received", 19_999),
    ]
