"""Test that per-word encoding and incremental tree updates exactly match full-text tokenization."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedwright.llm.token_counts import apply_edit_log, count_tokens
from feedwright.llm.tokenization import WordEncoder, broadcast_tokenizer
from feedwright.sources.tables import create_inline_table
from tests.installation import collect_sorted_rows
from tests.llm.samples import documents, generate_text, read_tokenizer_definition

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
EDGE_CASE_FRAGMENTS = [
    *"aZéÿİΣß日😀7.,!'-\x00\x1c\u0301\u00a0\u2003\u3000\u0085\n\r\t",
    " ",
    " ",
    "  ",
    "'s",
    "ll",
    "<|endoftext|>",
]
EDIT_LOG_SCHEMA = (
    "doc_id BIGINT, edit_no INT, start BIGINT, removed BIGINT, inserted STRING"
)


@pytest.fixture(scope="module", params=TOKENIZER_FILES)
def encoders(request) -> tuple[str, WordEncoder, Tokenizer]:
    definition = read_tokenizer_definition(request.param)
    return request.param, WordEncoder(definition), Tokenizer.from_str(definition)


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        max_size=4,
    )
)
def test_word_encoding_matches_full_text_encoding(encoders, batch):
    _, encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(batch, pa.string()))
    for text, start, end in zip(batch, offsets, offsets[1:]):
        assert (
            ids[start:end].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_incremental_counts_match_full_recount_after_two_random_edit_logs(
    spark, encoders
):
    tokenizer_file, _, tokenizer = encoders
    rng = random.Random(2)
    tokenizer_bc = broadcast_tokenizer(spark, tokenizer_file)

    def generate_edge_case_text(num_fragments: int) -> str:
        return "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=num_fragments))

    texts = {
        doc_id: generate_edge_case_text(rng.choice([0, 1, 30, 400]))
        for doc_id in range(60)
    }
    counts_df = documents(spark, list(texts.items())).select(
        "doc_id", count_tokens("text", tokenizer_bc).alias("c")
    )
    counts_df = counts_df.select("doc_id", "c.*")
    for _ in range(2):
        edit_log = []
        for edit_no in range(400):
            text = texts[doc_id := rng.randrange(60)]
            start = rng.randint(0, len(text))
            removed = rng.choice([0, 1, 1, 5, 90, 10**6])
            inserted = generate_edge_case_text(rng.choice([0, 0, 1, 1, 4, 900]))
            edit_log.append((doc_id, edit_no, start, removed, inserted))
            texts[doc_id] = text[:start] + inserted + text[start + removed :]
        counts_df = apply_edit_log(
            counts_df,
            create_inline_table(spark, edit_log, EDIT_LOG_SCHEMA),
            tokenizer_bc,
        )
    assert collect_sorted_rows(counts_df, "doc_id", "text", "n_tokens") == [
        (doc_id, text, len(tokenizer.encode(text, add_special_tokens=False)))
        for doc_id, text in texts.items()
    ]


def test_handles_edge_case_edits_and_limits_reencoding_of_long_text(spark):
    tokenizer_bc = broadcast_tokenizer(spark, TOKENIZER_FILES[1])
    long_text = generate_text(1, 200) * 500
    docs_df = documents(
        spark,
        [(1, None), (2, "a b"), (2, "a b"), (3, long_text), (None, "c")],
        "edits",
        "counted",
    )
    edit_log = [
        (1, 1, -5, None, "x"),
        (2, 1, None, 1, "y"),
        *[(2, None, 99, 9, " c")] * 2,
        (3, 1, 9000, 3, None),
    ]
    edit_log = create_inline_table(
        spark, [*edit_log, (None, 1, 0, 1, ""), (9, 1, 0, 1, "")], EDIT_LOG_SCHEMA
    )
    null_tree_df = docs_df.withColumn("tree", F.lit(None).cast("binary"))
    counts_df = apply_edit_log(null_tree_df, edit_log, tokenizer_bc)
    *short_text_rows, long_text_row = collect_sorted_rows(
        counts_df, "doc_id", "text", "n_tokens", "reencoded_chars"
    )
    assert short_text_rows == [
        (None, "c", 1, 0),
        (1, "x", 1, 1),
        (2, "a b c", 3, 5),
        (2, "a b c", 3, 5),
    ]
    assert (
        long_text_row[1] == long_text[:9000] + long_text[9003:]
        and long_text_row[3] < 200
    )
    assert apply_edit_log(null_tree_df.limit(0), edit_log, tokenizer_bc).collect() == []
    with pytest.raises(PythonException, match="built for another text"):
        counts_df.select(
            count_tokens(F.lit("other text"), tokenizer_bc, F.col("tree"))
        ).collect()
