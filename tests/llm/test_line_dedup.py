"""Test that duplicate blocks are removed from later documents and the first occurrence of each line is kept."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from feedwright.llm import queries
from feedwright.llm.line_dedup import (
    BlockRule,
    align_with_patience_diff,
    remove_repeated_blocks,
    find_repeated_blocks,
)
from feedwright.scale.lookup import BROADCAST_BYTES_SETTING
from tests.installation import collect_sorted_rows
from tests.llm.samples import documents, generate_text

LINES_STRATEGY = st.lists(st.integers(0, 9), max_size=25)


def test_alignment_anchors_on_unique_lines_and_finds_moved_blocks():
    assert align_with_patience_diff("0a0b0", "x0b0") == {2: 1, 3: 2, 4: 3}
    assert align_with_patience_diff("cdeab", "abcde") == {0: 2, 1: 3, 2: 4, 3: 0, 4: 1}
    assert align_with_patience_diff("xaay", "zaaw") == {1: 1, 2: 2}


@settings(deadline=None, database=None)
@given(LINES_STRATEGY, LINES_STRATEGY)
def test_aligns_only_equal_lines_and_all_shared_unique_lines(later, earlier):
    alignment = align_with_patience_diff(later, earlier)
    assert all(later[i] == earlier[j] for i, j in alignment.items())
    assert all(
        i in alignment
        for i, line in enumerate(later)
        if later.count(line) == earlier.count(line) == 1
    )
    assert align_with_patience_diff(later, later) == {i: i for i in range(len(later))}


def test_removes_duplicate_blocks_only_from_later_documents(spark):
    a, b, c, d, footer = (generate_text(seed, 9) for seed in range(5))
    passage = generate_text(5, 60)
    long_text = "\n".join(generate_text(seed, 3) for seed in range(1000, 21_000))
    passage_rows = [
        (
            100 + n,
            f"{generate_text(100 + n, 9)}\n{passage}\n{generate_text(200 + n, 9)}",
        )
        for n in range(20)
    ]
    footer_rows = [
        (200 + n, f"{generate_text(300 + n, 9)}\n{footer}") for n in range(20)
    ]
    cases = [
        (1, f"{a}\n{b}\n{c}\nOk.", None),
        *[(2, f"New.\n  {a}\r\n\n{b}\n{d}\nOk.", f"New.\n{d}\nOk.")] * 2,
        (2, f"{d}\n{c}", d),
        (3, f"{a}\n{b}\n{c}\nOk.", ""),
        (4, "Hi.", None),
        (5, "Hi.", ""),
        (6, long_text, None),
        (7, f"{long_text}\nMore.", "More."),
        *[(doc_id, text, None) for doc_id in (8, 9) for text in (None, "", "\n \n")],
        (None, f"{a}\n{b}", None),
        (*passage_rows[0], None),
        *(
            (doc_id, text, text.replace(f"{passage}\n", ""))
            for doc_id, text in passage_rows[1:]
        ),
        (*footer_rows[0], None),
        *(
            (doc_id, text, text.removesuffix(f"\n{footer}"))
            for doc_id, text in footer_rows[1:]
        ),
    ]
    extra_columns = ("lines", "sentences", "spans", "row", "version")
    result_df = remove_repeated_blocks(
        documents(spark, [case[:2] for case in cases], *extra_columns)
    )
    expected = [
        (doc_id, text if deduped_text is None else deduped_text)
        for doc_id, text, deduped_text in cases
    ]
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        documents(spark, expected, *extra_columns)
    )


def test_keeps_frequent_lines_only_in_first_document(spark):
    line, block = "a" * 40, f"{'b' * 25}\n{'c' * 25}"
    rows = [(n, f"{line}\nText {n}.\n{block}") for n in range(50)]
    repeated_line_row = (50, f"{line}\nText 50.\n{line}")
    result_df = remove_repeated_blocks(documents(spark, [*rows, repeated_line_row]))
    assert dict(collect_sorted_rows(result_df)) == dict(
        [rows[0], *((n, f"Text {n}.") for n in range(1, 51))]
    )


def test_removes_duplicate_passages_within_lines(spark):
    first_sentence = f"{generate_text(1, 30)} 😀."
    second_sentence = f"{generate_text(2, 30)}!"
    passage = f"{first_sentence} {second_sentence}"
    short_sentence = f"{generate_text(3, 12)}."
    cases = [
        (1, f"One. {passage} Two. {short_sentence} End.", None),
        (2, f"Three.\nFour? {passage} Five.\n", "Three.\nFour? Five.\n"),
        (3, f"😀 Six. {passage}\nSeven.", "😀 Six.\nSeven."),
        (4, f"{passage} Eight.", "Eight."),
        (5, f"Nine. {first_sentence}\n{second_sentence} Ten.", "Nine.\nTen."),
        (6, f"Eleven. {short_sentence} Twelve.", None),
        *((100 + n, f"Copy {n}. {passage}", f"Copy {n}.") for n in range(20)),
    ]
    docs_df = documents(spark, [case[:2] for case in cases])
    assert collect_sorted_rows(remove_repeated_blocks(docs_df)) == [
        (doc_id, deduped_text or text) for doc_id, text, deduped_text in cases
    ]
    blocks_df = find_repeated_blocks(docs_df).where("doc_id = 3")
    assert collect_sorted_rows(blocks_df, "earlier_id", "start", "end") == [
        (1, 7, 7 + len(passage))
    ]
    assert collect_sorted_rows(
        remove_repeated_blocks(docs_df, BlockRule(sentences=False))
    ) == collect_sorted_rows(docs_df)


def test_preserves_near_duplicates_when_configured(spark):
    sentences = [f"{generate_text(seed, 20)}." for seed in range(9)]
    near_duplicate = " ".join([*sentences[:4], "Changed.", *sentences[5:]])
    docs_df = documents(
        spark,
        [
            (1, " ".join(sentences)),
            (2, near_duplicate),
            (3, " ".join(["Quote.", *sentences[:3]])),
        ],
    )
    assert collect_sorted_rows(remove_repeated_blocks(docs_df))[1:] == [
        (2, "Changed."),
        (3, "Quote."),
    ]
    assert collect_sorted_rows(
        remove_repeated_blocks(docs_df, BlockRule(near_copy_share=0.8))
    )[1:] == [(2, near_duplicate), (3, "Quote.")]


def test_finds_block_whose_short_lines_first_occur_in_separate_documents(
    spark, configure
):
    configure(BROADCAST_BYTES_SETTING, -1)
    a, b = "a" * 25, "b" * 25
    rows = [
        (1, f"{a}\nOne."),
        (2, f"{b}\nTwo."),
        (3, f"{a}\n{b}\nThree."),
        (4, f"Four.\n{a}\n{b}"),
    ]
    assert collect_sorted_rows(remove_repeated_blocks(documents(spark, rows))) == [
        *rows[:3],
        (4, "Four."),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_blocks(documents(spark, [])).collect() == []


def test_sample_dedup_removes_duplicates_and_keeps_first_line_occurrences(
    spark, corpus_dir, texts
):
    seen_lines, seen_texts = set(), set()
    deduped_df = remove_repeated_blocks(
        queries.read_documents(spark, corpus_dir), BlockRule(sentences=False)
    )
    for doc_id, text in collect_sorted_rows(deduped_df, "doc_id", "text"):
        lines = texts[doc_id].split("\n")
        assert {
            line for line in lines if line.strip() and line.strip() not in seen_lines
        } <= set(text.split("\n"))
        assert not text or texts[doc_id] not in seen_texts
        seen_lines.update(line.strip() for line in lines)
        seen_texts.add(texts[doc_id])
    assert seen_texts == set(texts.values())


def test_sample_dedup_keeps_first_sentence_occurrences_and_counts_removals(
    spark, corpus_dir, texts
):
    def extract_sentences(text: str) -> set[str]:
        return {sentence.strip() for sentence in re.split(r"\n|(?<=[.!?]) ", text)} - {
            ""
        }

    seen_sentences, seen_texts = set(), set()
    for doc_id, text, lines_removed, chars_removed in collect_sorted_rows(
        queries.deduplicate_lines(spark, corpus_dir)
    ):
        assert (
            extract_sentences(texts[doc_id]) - seen_sentences
            <= extract_sentences(text)
            <= extract_sentences(texts[doc_id])
        )
        assert lines_removed == len(texts[doc_id].split("\n")) - (
            len(text.split("\n")) if text else 0
        )
        assert chars_removed == len(texts[doc_id]) - len(text)
        assert not text or texts[doc_id] not in seen_texts
        seen_sentences |= extract_sentences(texts[doc_id])
        seen_texts.add(texts[doc_id])
    assert seen_texts == set(texts.values())
