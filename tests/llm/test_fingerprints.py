"""Test that winnowing selects the expected fingerprints and finds every match that meets the guarantee threshold."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedwright.llm.batches import RollingHash
from feedwright.llm.fingerprints import (
    find_matches,
    jaccard_similarity,
    find_rightmost_minima,
    winnow,
)
from feedwright.sources.tables import create_inline_table
from tests.installation import collect_sorted_rows
from tests.llm.samples import documents, generate_text


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 4), min_size=1, max_size=60), st.integers(1, 20))
def test_selects_rightmost_minimum_per_window(values, window_size):
    windows = (
        range(start, min(start + window_size, len(values)))
        for start in range(max(len(values) - window_size + 1, 1))
    )
    expected = {min(indices, key=lambda i: (values[i], -i)) for indices in windows}
    assert find_rightmost_minima(
        np.array(values, np.uint64) << np.uint64(32), window_size
    ).tolist() == sorted(expected)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 3), min_size=4, max_size=40))
def test_rolling_hash_depends_only_on_content(values):
    hashes = RollingHash().windows(np.array(values, np.uint32), 4).tolist()
    ngrams = [tuple(values[start : start + 4]) for start in range(len(hashes))]
    assert len(set(ngrams)) == len(set(hashes)) == len(set(zip(ngrams, hashes)))


def test_finds_all_matches_at_guarantee_threshold(spark):
    def build_text_pair(seed: int, length: int) -> tuple:
        shared_text = f"é😀{generate_text(seed, 9)}"[:length]
        return (
            length,
            f"{'1' * seed}{shared_text}{'2' * 50}",
            f"{'3' * 70}{shared_text}{'4' * seed}",
        )

    pairs = [
        build_text_pair(seed, length)
        for seed in range(60)
        for length in (15, 16 + 24 - 1)
    ]
    matches_df = create_inline_table(
        spark, pairs, "length INT, a STRING, b STRING"
    ).select("*", find_matches(winnow("a"), winnow("b")))
    for length, a, b, matches in matches_df.collect():
        assert bool(matches) == (length > 15)
        assert all(
            a[start_a : start_a + 16] == b[start_b : start_b + 16]
            for start_a, start_b in matches
        )


def test_handles_null_short_repetitive_and_long_texts(spark):
    long_text = generate_text(1, 150_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "short"),
        (4, "a" * 100),
        (5, long_text),
        (5, long_text),
        (None, long_text[: len(long_text) // 2]),
    ]
    fingerprints_df = documents(spark, rows, "hashes").withColumns(
        {"own": winnow("text"), "long": winnow(F.lit(long_text))}
    )
    half, null, empty, short, repetitive, full, duplicate = collect_sorted_rows(
        fingerprints_df.select(
            "doc_id",
            "own.digest",
            F.size("own.hashes"),
            jaccard_similarity(F.col("own"), F.col("long")),
        )
    )
    assert null[1:] == empty[1:] != short[1:] and short[2:] == (1, 0.0)
    assert repetitive[2] == 100 - 16 - 24 + 2
    assert full == duplicate and full[3] == 1.0 and abs(half[3] - 0.5) < 0.01
    assert abs(full[2] / len(long_text) - 2 / 25) < 0.002
    assert documents(spark, []).select(winnow("text")).collect() == []


def test_matches_long_text_with_shifted_copy(spark):
    docs_df = documents(spark, [(1, generate_text(1, 200_000))]).selectExpr(
        "text", "concat('Preface. ', text) AS shifted"
    )
    fingerprints_df = docs_df.select(
        winnow("text").alias("one"), winnow("shifted").alias("other")
    )
    null_fingerprint = F.when(F.lit(False), fingerprints_df.one)
    matches, num_hashes, null_matches = fingerprints_df.select(
        find_matches(fingerprints_df.one, fingerprints_df.other),
        F.size("one.hashes"),
        find_matches(null_fingerprint, fingerprints_df.other),
    ).first()
    assert (
        len(matches) > 0.99 * num_hashes
        and matches == sorted(matches)
        and null_matches is None
    )
    assert all(
        match.other_position - match.position == len("Preface. ") for match in matches
    )
