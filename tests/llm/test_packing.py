"""Test that each token is packed exactly once and the sequence count is close to global best-fit decreasing."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedwright.llm import packing, queries
from feedwright.llm.tokenization import broadcast_tokenizer
from feedwright.sources.tables import create_inline_table
from tests.installation import collect_sorted_rows
from tests.llm.samples import documents, generate_text, read_tokenizer_definition


def validate_and_count_sequences(placements: list[tuple], capacity: int) -> int:
    """Count the sequences in sorted (sequence_id, offset, length) rows, asserting each is contiguous and within capacity."""
    sequence_lengths: Counter[int] = Counter()
    for sequence_id, offset, length in placements:
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(queries.PACKING_TOKENIZER))
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), min_size=1))
def test_best_fit_decreasing_matches_reference_implementation(sizes):
    bin_loads = [0] * len(sizes)
    for size in sorted(sizes, reverse=True):
        bin_loads[
            bin_loads.index(max(load for load in bin_loads if load + size <= 20))
        ] += size
    bin_ids, _ = packing.best_fit_decreasing(np.array(sizes), 20)
    assert sorted(np.bincount(bin_ids, sizes)) == sorted(filter(None, bin_loads))


@pytest.mark.parametrize(
    "lengths", [range(1, 101), [60]], ids=["mixed", "none can merge"]
)
def test_grouped_packing_is_nearly_as_efficient_as_global_packing(spark, lengths):
    sizes = random.Random(1).choices(lengths, k=4000)
    chunks_df = create_inline_table(
        spark, [(size, "old") for size in sizes], "length BIGINT, offset STRING"
    ).repartition(8)
    placements = collect_sorted_rows(
        packing.pack_sequences(chunks_df, 100, group_pieces=400, fan_in=2),
        "sequence_id",
        "offset",
        "length",
    )
    assert sorted(length for _, _, length in placements) == sorted(sizes)
    assert validate_and_count_sequences(placements, 100) <= 1.01 * (
        packing.best_fit_decreasing(np.array(sizes), 100)[0].max() + 1
    )


def test_assembled_sequences_preserve_token_ids_of_edge_case_documents(spark, ids_of):
    rows = [
        (1, None),
        (2, ""),
        (3, "a " * 15),
        (4, "a " * 16),
        (5, generate_text(1, 900)),
        (6, "x"),
        (6, "x"),
        (None, "y"),
    ]
    tokenizer_bc = broadcast_tokenizer(spark, queries.PACKING_TOKENIZER)
    chunks_df = packing.tokenize_and_chunk(
        documents(spark, rows, "length", "ids"), tokenizer_bc, capacity=16
    )
    actual = Counter(
        (doc_id, chunk.tobytes())
        for _, ids, doc_ids, offsets in packing.assemble_sequences(
            packing.pack_sequences(chunks_df, 16)
        ).collect()
        for doc_id, chunk in zip(
            doc_ids, np.split(np.frombuffer(ids, "<u4"), offsets[1:])
        )
    )
    encoded_docs = [(doc_id, ids_of(text)) for doc_id, text in rows]
    assert actual == Counter(
        (doc_id, ids[start : start + 16].tobytes())
        for doc_id, ids in encoded_docs
        for start in range(0, len(ids), 16)
    )
    assert (
        packing.pack_sequences(
            packing.tokenize_and_chunk(documents(spark, []), tokenizer_bc)
        ).collect()
        == []
    )


def test_sample_packing_is_lossless_and_near_optimal(spark, corpus_dir, texts, ids_of):
    packed_df = queries.pack_training_sequences(spark, corpus_dir)
    expected = [
        (doc_id, chunk_index, 2048 * chunk_index, len(chunk), zlib.crc32(chunk))
        for doc_id, ids in ((doc_id, ids_of(text)) for doc_id, text in texts.items())
        for chunk_index, chunk in enumerate(np.split(ids, range(2048, len(ids), 2048)))
    ]
    assert collect_sorted_rows(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sorted(expected)
    min_sequences = sum(row[3] for row in expected) / 2048
    assert (
        validate_and_count_sequences(
            collect_sorted_rows(packed_df, "sequence_id", "offset", "length"), 2048
        )
        <= 1.005 * min_sequences + 1
    )
