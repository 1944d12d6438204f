"""Tests that both landing zone implementations return the same lines regardless of file splits or row order."""

from __future__ import annotations

import gzip
import random
import zlib

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from feedwright import FolderZone
from feedwright.scale.lookup import BROADCAST_BYTES_SETTING, CheckpointedTable
from feedwright.sources.line_table import LineTableZone
from feedwright.sources.listing import repartition_files
from feedwright.sources.tables import SPLIT_BYTES_SETTING
from tests.installation import collect_sorted_rows

FILES = {
    "long.txt": [f"line {i % 50}" * (i % 4) for i in range(400)],
    "ten 100%+é.txt": [f"row {i}" for i in range(10)],
    "wide.txt": ["h" * 900, "é" * 700, "", "x", "t" * 1100],
    "_hidden.txt": [f"under {i}" * (i % 3) for i in range(150)],
    ".dotted": ["d", "e"],
    "three.txt": ["a", "b", "c"],
    "blank.txt": [""],
    "empty.txt": [],
}


@pytest.fixture(params=["table", "folder", "folder in small splits"])
def zone(request, spark, configure, tmp_path):
    if request.param == "table":
        rng = random.Random(1)
        lines = [
            (file_id, position, line)
            for file_id, content in enumerate(FILES.values())
            for position, line in zip(
                sorted(rng.sample(range(-(2**22), 2**23), len(content))), content
            )
        ]
        rng.shuffle(lines)
        files_df = spark.createDataFrame(
            list(enumerate(FILES)), "file_id BIGINT, file_name STRING"
        )
        return LineTableZone(
            files_df,
            spark.createDataFrame(
                lines, "file_id BIGINT, line_pos BIGINT, line STRING"
            ),
        )
    if request.param == "folder in small splits":
        configure(SPLIT_BYTES_SETTING, 333)
        configure(BROADCAST_BYTES_SETTING, 3)
    folder = tmp_path / "in [a] {folder}"
    folder.mkdir()
    for name, content in FILES.items():
        (folder / name).write_text("".join(f"{line}\n" for line in content), "utf-8")
    return FolderZone.under(spark, str(tmp_path))


def test_lines_are_numbered_in_file_order(zone):
    expected = [
        (name, line_no, len(lines), line)
        for name, lines in FILES.items()
        for line_no, line in enumerate(lines, 1)
    ]
    numbered_df = zone.numbered_lines(CheckpointedTable.of(zone.files))
    assert collect_sorted_rows(
        numbered_df, "file_name", "line_no", "line_count", "line"
    ) == sorted(expected)
    first_lines = collect_sorted_rows(
        zone.first_lines(zone.files, 2), "file_name", "line_no", "line"
    )
    assert first_lines == sorted(
        (name, line_no, line) for name, line_no, _, line in expected if line_no <= 2
    )


def test_headers_and_footers_are_dropped_by_position_per_reader_config(zone):
    skip_counts = [(0, 0), (1, 1), (2, 1), (0, 3), (120, 150)]
    skip_counts_sql = f"stack({len(skip_counts)}, {', '.join(f'{h}, {f}' for h, f in skip_counts)}) AS (header_count, footer_count)"
    records_df = zone.records(
        CheckpointedTable.of(zone.files.selectExpr("*", skip_counts_sql))
    )
    assert collect_sorted_rows(
        records_df, "file_name", "header_count", "footer_count", "line"
    ) == sorted(
        (name, header_count, footer_count, line)
        for name, lines in FILES.items()
        for header_count, footer_count in skip_counts
        for line in lines[header_count : max(len(lines) - footer_count, 0)]
    )


def test_line_counts_and_sizes_include_empty_files(zone):
    assert dict(
        collect_sorted_rows(zone.line_counts(zone.files), "file_name", "line_count")
    ) == {name: len(lines) for name, lines in FILES.items()}
    assert dict(collect_sorted_rows(zone.sizes(), "file_name", "size_bytes")) == {
        name: sum(len(line.encode()) + 1 for line in lines)
        for name, lines in FILES.items()
    }


@pytest.mark.parametrize("prefix", ["", "_"])
def test_folder_zone_supports_compression_crlf_and_subfolders(spark, tmp_path, prefix):
    (tmp_path / "control").mkdir()
    (tmp_path / "control" / "counts.csv.deflate").write_bytes(
        zlib.compress(b"SALES,2,4\n")
    )
    (tmp_path / f"{prefix}a.txt.gz").write_bytes(
        gzip.compress(b"one\nt") + gzip.compress(b"wo")
    )
    (tmp_path / "nothing.txt.gz").write_bytes(gzip.compress(b""))
    (tmp_path / f"{prefix}b.txt").write_bytes(b"\xef\xbb\xbfthree\r\nfour\r\n")
    (tmp_path / "_SUCCESS").write_text("a marker")
    zone = FolderZone.under(spark, f"{tmp_path}/")
    assert set(collect_sorted_rows(zone.files, "folder")) == {
        (f"{tmp_path}/",),
        (f"{tmp_path}/control/",),
    }
    root_files = CheckpointedTable.of(zone.files).where(f"folder = '{tmp_path}/'")
    for lines_df in (
        zone.numbered_lines(root_files),
        zone.first_lines(root_files.frame, 5),
    ):
        assert collect_sorted_rows(lines_df, "line_no", "line") == [
            (1, "one"),
            (1, "three"),
            (2, "four"),
            (2, "two"),
        ]
    assert collect_sorted_rows(zone.first_lines(zone.files), "line") == [
        ("SALES,2,4",),
        ("one",),
        ("three",),
    ]


def test_large_file_among_small_files_is_split_into_stable_partitions(
    spark, configure, tmp_path
):
    (tmp_path / "large.txt").write_text(
        "".join(f"{i:0100}\n" for i in range(1, 50_001))
    )
    for i in range(100):
        (tmp_path / f"small{i}.txt").write_text("1\n")
    zone = FolderZone.under(spark, str(tmp_path))
    numbered_df = zone.numbered_lines(CheckpointedTable.of(zone.files))
    configure("spark.sql.files.maxPartitionBytes", 70_000)
    counts_df = numbered_df.groupBy(F.spark_partition_id()).agg(
        F.expr("count_if(line_no = bigint(line)) AS right")
    )
    rows_per_partition = [count for (count,) in collect_sorted_rows(counts_df, "right")]
    assert sum(rows_per_partition) == 50_100 and max(rows_per_partition) < 12_000


def test_small_files_are_packed_into_bounded_number_of_partitions(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    for i in range(200 * cores):
        (tmp_path / f"{i}.txt").write_text("1\n")
    zone = FolderZone.under(spark, str(tmp_path))
    files = CheckpointedTable.of(zone.files)
    for df in (zone.numbered_lines(files), repartition_files(files)):
        rows_per_partition = [
            count
            for (count,) in collect_sorted_rows(
                df.groupBy(F.spark_partition_id()).count(), "count"
            )
        ]
        assert (
            sum(rows_per_partition) == 200 * cores
            and cores <= len(rows_per_partition) <= 2 * cores + 1
        )


def test_scan_plan_omits_unreadable_files_in_other_folders(shop, capsys):
    shop.deliver("sound", "1|a")
    shop.deliver("mixed", "2|b")
    # Simulate a corrupt file by writing plain text with a .gz extension.
    shop.deliver("mixed", "3|not really compressed", name="damaged.gz")
    zone = FolderZone.under(shop.spark, str(shop.landing))
    zone, _ = zone.without_unreadable(CheckpointedTable.of(zone.files))
    zone.numbered_lines(
        CheckpointedTable.of(zone.files.where("endswith(folder, '/sound/')"))
    ).explain("extended")
    assert "damaged.gz" not in capsys.readouterr().out
    assert collect_sorted_rows(
        zone.numbered_lines(CheckpointedTable.of(zone.files)).where("line_no = 2"),
        "line",
    ) == [("1|a",), ("2|b",)]


def test_read_fails_when_file_is_modified_or_deleted(spark, tmp_path):
    (tmp_path / "a.txt").write_text("one\ntwo\n")
    (tmp_path / "b.txt.gz").write_bytes(gzip.compress(b"three\n"))
    zone = FolderZone.under(spark, str(tmp_path))
    numbered_df = zone.numbered_lines(CheckpointedTable.of(zone.files))
    (tmp_path / "a.txt").write_text("1\n2\n3\n4\n")
    with pytest.raises(PySparkException, match="changed while it was being read"):
        numbered_df.collect()
    (tmp_path / "b.txt.gz").unlink()
    with pytest.raises(FileNotFoundError, match="b.txt.gz is listed but was not found"):
        zone.numbered_lines(CheckpointedTable.of(zone.files))
    with pytest.raises(FileNotFoundError, match="b.txt.gz is listed but was not found"):
        zone.line_counts(zone.files)
