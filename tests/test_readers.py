"""Tests for reading files without feed definitions."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import feedwright
from tests.installation import collect_sorted_rows


def test_reads_delimited_files_and_casts_columns(spark, tmp_path):
    (tmp_path / "a.txt").write_text(
        'id\tday\n1\t3/7/1985\t"x\ty"\n1.5\t2/30/1985\nTRAILER 2\n'
    )
    (tmp_path / "b.txt").write_text("id\tday\nTRAILER 0\n")
    raw_df = feedwright.read_delimited(
        spark, str(tmp_path), ["id", "day", "a.note"], "tab", footer_count=1
    )
    assert collect_sorted_rows(
        feedwright.cast_columns(
            raw_df, {"id": "INT", "day": "TIMESTAMP"}, {"day": "M/d/yyyy"}
        )
    ) == [
        ("a.txt", 1, 1, datetime(1985, 3, 7), "x\ty"),
        ("a.txt", 2, None, None, None),
    ]


def test_reads_single_fixed_width_file_and_ignores_sibling_files(spark, tmp_path):
    (tmp_path / "a.txt").write_text("0042ab\n")
    (tmp_path / "b.txt").write_text("9999zz\n")
    df = feedwright.read_fixed_width(
        spark, str(tmp_path / "a.txt"), {"id": (1, 4), "code": (5, 9)}, header_count=0
    )
    assert collect_sorted_rows(df) == [("a.txt", 1, "0042", "ab")]


def test_reads_xml_lines_with_custom_row_tag(spark, tmp_path):
    (tmp_path / "a.xml").write_text(
        "<all>\n<Sale.Item><Id>7</Id></Sale.Item>\n<row><Id>8</Id></row>\n</all>\n"
    )
    df = feedwright.read_xml_lines(
        spark, str(tmp_path), ["Id"], "Sale.Item", footer_count=1
    )
    assert collect_sorted_rows(df, "record_no", "Id") == [(1, "7"), (2, None)]


def test_reads_mainframe_files_with_inline_copybook(spark, tmp_path):
    (tmp_path / "a.dat").write_bytes(bytes.fromhex("C1 150C C2 999D"))
    df = feedwright.read_mainframe(
        spark, str(tmp_path), "01 R. 05 GRADE PIC X. 05 RATE PIC S9V99 COMP-3."
    )
    assert collect_sorted_rows(df) == [
        ("a.dat", 0, "A", Decimal("1.50")),
        ("a.dat", 3, "B", Decimal("-9.99")),
    ]
