"""Test that only copies and re-parameterised benchmark questions are flagged. The questions are synthetic."""

from __future__ import annotations

import re

import pyarrow.parquet as pq

from feedwright.llm import queries
from feedwright.llm.decontamination import drop_contaminated, find_leaks
from feedwright.scale.lookup import BROADCAST_BYTES_SETTING
from feedwright.sources.tables import create_inline_table
from tests.installation import collect_sorted_rows
from tests.llm.samples import documents, generate_text

QUESTION_TEMPLATE = (
    "{} walks {} to the market and meets {} there. On the way home {} stops after {} while {} goes on. "
    "How far apart are they in the end?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Anna", "12 km", "Ben", "Anna", "3 km", "Ben"
)
BENCHMARK_ITEMS = [
    *[(1, ORIGINAL_QUESTION)] * 2,
    (2, "12 + 7 * 3 - 40 / 8 + 1"),
    (3, None),
    (4, "Too short"),
    (None, generate_text(9, 20)),
]


def test_finds_copies_and_consistent_variants(spark):
    prefix = generate_text(1, 100_000)
    rows = [
        *[(1, f"{prefix} {ORIGINAL_QUESTION} {generate_text(2, 30)}")] * 2,
        (
            2,
            QUESTION_TEMPLATE.format(
                "Mary Ann",
                "1,250.5 miles",
                "Zoë",
                "Mary Ann",
                "twenty-five miles",
                "Zoë",
            ),
        ),
        (3, ORIGINAL_QUESTION.upper().replace(" ", "\n ").replace(".", "")),
        (
            4,
            ORIGINAL_QUESTION.replace(
                "On the way home", "Later that day, on the long way home"
            ),
        ),
        (5, "Solve: 12 + 7 * 3 - 40 / 8 + 1."),
        (6, generate_text(9, 25)),
        (10, QUESTION_TEMPLATE.format("Kim", "5 m", "Lee", "Max", "2 ft", "Kim")),
        (11, "3 + 4 * 5 - 60 / 2 + 9"),
        (12, f"{generate_text(3, 30)} How far apart are they in the end? Too short"),
        (13, None),
        (14, ""),
        (None, ORIGINAL_QUESTION),
    ]
    benchmark_df = create_inline_table(
        spark, BENCHMARK_ITEMS, "item_id BIGINT, text STRING"
    )
    leaks = sorted(
        find_leaks(
            documents(spark, rows, "item_id", "window", "start"), benchmark_df
        ).collect()
    )
    actual = [
        (leak.doc_id, leak.item_id, leak.coverage == 1, leak.changed_slots)
        for leak in leaks
    ]
    assert actual[:3] == [(1, 1, True, 0), (2, 1, True, 8), (3, 1, True, 0)]
    assert [leak[:2] for leak in actual[3:]] == [(4, 1), (5, 2), (6, None)]
    assert rows[0][1][leaks[0].start : leaks[0].end] == ORIGINAL_QUESTION.removesuffix(
        "?"
    )


def test_drop_contaminated_preserves_columns_with_broadcast_disabled(spark, configure):
    configure(BROADCAST_BYTES_SETTING, -1)
    docs_df = documents(
        spark, [(1, ORIGINAL_QUESTION), (2, "fine"), (None, None)], "coverage"
    ).select("coverage", "text", "doc_id")
    benchmark_df = create_inline_table(
        spark, BENCHMARK_ITEMS, "item_id BIGINT, text STRING"
    )
    assert collect_sorted_rows(drop_contaminated(docs_df, benchmark_df)) == [
        ("kept", None, None),
        ("kept", "fine", 2),
    ]
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == 3
    assert drop_contaminated(docs_df.limit(0), benchmark_df).collect() == []


def test_sample_contamination_flags_match_ngram_overlap(spark, corpus_dir, texts):
    def extract_ngrams(text: str) -> set[tuple]:
        words = re.findall(r"\w+", text.lower())
        return {tuple(words[start : start + 13]) for start in range(len(words) - 12)}

    benchmark_ngrams = set().union(
        *map(
            extract_ngrams,
            pq.read_table(f"{corpus_dir}/benchmark.parquet")["text"].to_pylist(),
        )
    )
    expected = sorted(
        (doc_id, not benchmark_ngrams.isdisjoint(extract_ngrams(text)))
        for doc_id, text in texts.items()
    )
    assert (
        collect_sorted_rows(
            queries.detect_benchmark_contamination(spark, corpus_dir),
            "doc_id",
            "contaminated",
        )
        == expected
    )
