"""Tests that retrying a task after a partial failure does not affect output or row counts."""

from __future__ import annotations

import pytest
from pyspark import TaskContext

from feedwright.scale.lookup import CheckpointedTable
from feedwright.sinks.binary import write_records
from feedwright.sinks.text import RolloverPolicy, write_rolled

LINES = [f"{number:04}" for number in range(400)]


@pytest.fixture
def flaky_lines(spark, configure):
    """Return ``LINES`` as a two-partition DataFrame whose tasks each fail on the first attempt after emitting some rows."""

    def fail_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 15 and TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("lost on purpose")
            yield batch

    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 10)
    lines_df = spark.range(0, len(LINES), numPartitions=2).selectExpr(
        "lpad(id, 4, '0') AS line"
    )
    return lines_df.mapInArrow(fail_first_attempt, "line STRING")


def test_binary_records_are_written_exactly_once(flaky_lines, tmp_path):
    assert write_records(
        flaky_lines.selectExpr("binary(line) AS record"), str(tmp_path / "out")
    ) == len(LINES)
    data_files = sorted((tmp_path / "out").glob("[!_.]*"))
    assert b"".join(path.read_bytes() for path in data_files) == "".join(LINES).encode()


def test_rolling_files_contain_each_line_exactly_once(flaky_lines, tmp_path):
    write_rolled(flaky_lines, str(tmp_path / "out"), RolloverPolicy(max_bytes=300))
    assert (
        sorted(
            line
            for path in tmp_path.rglob("*.txt")
            for line in path.read_text().split()
        )
        == LINES
    )


def test_checkpointed_table_counts_each_row_exactly_once(flaky_lines):
    assert CheckpointedTable.of(flaky_lines).facts["rows"] == len(LINES)
