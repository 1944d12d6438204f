"""Tests for WARC round trips and capture index ordering. All pages are synthetic."""

from __future__ import annotations

import gzip
import hashlib
import random
from base64 import b32encode
from collections import Counter
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from feedwright.llm import queries, warc
from feedwright.llm.capture_index import build_capture_index, merge_sorted_runs
from feedwright.llm.urls import to_surt_key
from feedwright.sources.tables import create_inline_table
from tests.installation import collect_sorted_rows

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"


def compute_payload_length_and_digest(html: str | None) -> tuple[int, str]:
    payload = (html or "").encode()
    return len(payload), b32encode(hashlib.sha1(payload).digest()).decode()


def test_edge_case_pages_round_trip(spark, tmp_path):
    warc_like_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    large_html = random.Random(1).randbytes(2**21).hex()
    pages = [
        (1, "http://a.example/x y\r\nWARC-Type: forged", warc_like_html, "revisit", 7),
        *[(7, "http://a.example/", warc_like_html, "response", None)] * 2,
        (None, "http://b.example/", warc_like_html, "response", None),
        (-2, None, None, "revisit", 3),
        (3, "", "", "response", None),
        (4, "http://c.example/é", large_html, "response", None),
    ]
    archive_dir = str(tmp_path / "the archive")
    pages_df = (
        create_inline_table(spark, pages, PAGE_SCHEMA)
        .repartition(3)
        .selectExpr("*", "1 AS payload", "2 AS digest")
    )
    assert warc.write_archives(
        pages_df, archive_dir, F.timestamp_seconds("page_id")
    ) == len(pages)
    records = warc.resolve_revisits(warc.read_archives(spark, archive_dir)).collect()
    actual = Counter(
        (r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)
        for r in records
    )
    assert actual == Counter(
        (page_id, *compute_payload_length_and_digest(html), record_type, refers_to)
        for page_id, _, html, record_type, refers_to in pages
    )
    assert {record.payload for record in records} == {
        None,
        b"",
        warc_like_html.encode(),
        large_html.encode(),
    }
    for record in records:
        content = Path(unquote(urlparse(record.path).path)).read_bytes()
        member = gzip.decompress(content[record.offset : record.offset + record.length])
        assert member.startswith(
            f"WARC/1.1\r\nWARC-Type: {record.record_type}\r\n".encode()
        )

    # Deliberately truncate an archive mid-record.
    truncated_path = next(Path(archive_dir).glob("*.warc.gz"))
    truncated_path.write_bytes(truncated_path.read_bytes()[:-5])
    with pytest.raises(PythonException, match="ends inside the record"):
        warc.read_archives(spark, archive_dir).collect()


def test_empty_input_produces_empty_archive_and_index(spark, tmp_path):
    assert (
        warc.write_archives(
            create_inline_table(spark, [], PAGE_SCHEMA), str(tmp_path / "none"), F.now()
        )
        == 0
    )
    assert (
        build_capture_index(warc.read_archives(spark, str(tmp_path / "none"))).collect()
        == []
    )


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 20)).map(sorted), max_size=11))
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    assert list(merge_sorted_runs(runs)) == sorted(item for run in runs for item in run)


def test_converts_urls_to_surt_keys(spark):
    expected = {
        "https://me@WWW.Example.org:443/A?b=2&a=1#top": "org,example)/A?a=1&b=2",
        "http://shop.example.org:8080": "org,example,shop:8080)/",
        "not a url": "not a url",
        None: "",
    }
    assert (
        dict(
            create_inline_table(spark, [(url,) for url in expected], "url STRING")
            .select("url", to_surt_key("url"))
            .collect()
        )
        == expected
    )


def test_skewed_url_captures_are_numbered_consecutively_across_shards(spark):
    rng = random.Random(3)
    urls = ["hot"] * 8 + ["a", "b", "y", "z", None]
    rows = [
        (rng.choice(urls), rng.choice([None, *range(9)]), "file", i // 2)
        for i in range(400)
    ]
    captures_df = create_inline_table(
        spark, rows, "url STRING, time BIGINT, path STRING, offset BIGINT"
    ).repartition(5)
    index_df = build_capture_index(
        captures_df.selectExpr(
            "*", "timestamp_seconds(time) AS captured_at", "0 AS position"
        ),
        30,
    )
    capture_counts: Counter[str] = Counter()
    expected = []
    for position, row in enumerate(
        sorted(rows, key=lambda row: (row[0] or "", row[1] is not None, row[1], row[3]))
    ):
        capture_counts[row[0]] += 1
        expected.append((*row, position, capture_counts[row[0]]))
    assert (
        list(
            map(
                tuple,
                index_df.select(
                    *captures_df.columns, "position", "capture_number"
                ).collect(),
            )
        )
        == expected
    )


def test_all_sample_pages_round_trip(spark, corpus_dir):
    pages = pq.read_table(f"{corpus_dir}/pages.parquet").to_pylist()
    actual = collect_sorted_rows(
        queries.archive_pages(spark, corpus_dir),
        "page_id",
        "payload_bytes",
        "payload_digest",
    )
    assert actual == sorted(
        (page["page_id"], *compute_payload_length_and_digest(page["html"]))
        for page in pages
    )
