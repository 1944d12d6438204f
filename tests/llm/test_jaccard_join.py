"""Test the Jaccard join's similar pairs and connected components against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import pytest

from feedwright.llm import jaccard_join, queries
from feedwright.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from tests.installation import collect_sorted_rows
from tests.llm.samples import documents, generate_text


def build_shingles(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def find_similar_pairs(
    shingles_by_id: dict[int, frozenset], threshold: Fraction
) -> list[tuple[int, int]]:
    non_empty_docs = sorted(
        (doc_id, shingles) for doc_id, shingles in shingles_by_id.items() if shingles
    )
    candidate_pairs = (
        pair
        for pair in combinations(non_empty_docs, 2)
        if 0.49 < len(pair[0][1]) / len(pair[1][1]) < 2.01
    )
    return [
        (a, b)
        for (a, x), (b, y) in candidate_pairs
        if (overlap := len(x & y))
        and overlap >= threshold * (len(x) + len(y) - overlap)
    ]


def find_connected_components(
    shingles_by_id: dict[int, frozenset], threshold: Fraction
) -> list[tuple]:
    components = {doc_id: {doc_id} for doc_id in shingles_by_id}
    for a, b in find_similar_pairs(shingles_by_id, threshold):
        components.update(
            dict.fromkeys(merged := components[a] | components[b], merged)
        )
    return sorted(
        (doc_id, len(shingles), min(components[doc_id]))
        for doc_id, shingles in shingles_by_id.items()
    )


@pytest.fixture(scope="module")
def awkward() -> list[tuple]:
    """Return near-duplicate clusters, a transitive chain, small-vocabulary texts, a pair at exactly 0.6 similarity and edge cases."""
    rng = random.Random(4)
    base_words = generate_text(1, 30).split()
    chain_words = generate_text(2, 90).split()
    variants = (
        [word if rng.random() > 0.07 else rng.choice("xyz") for word in base_words]
        for _ in range(70)
    )
    texts = [
        *(" ".join(words[: rng.randint(15, 30)]) for words in variants),
        *(" ".join(chain_words[start : start + 20]) for start in range(0, 70, 3)),
        *(" ".join(rng.choices("abc", k=rng.randint(0, 6))) for _ in range(60)),
        *(f"{generate_text(3, 20)} own{i}" for i in range(8)),
        *["p q r s t", "p q r s u", "É b", "é b", "É\u00a0b", "É\x0b B"],
        *[None, " \n", generate_text(4, 50_000), generate_text(4, 45_000)],
    ]
    return list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))


def test_pairs_and_components_match_brute_force(spark, awkward, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TILE", 4)
    rows = [*awkward, *awkward[:5], (None, awkward[0][1]), (awkward[1][0], "less")]
    join = JaccardJoin.of(
        documents(spark, rows, "size", "version", "component_id"),
        width=2,
        threshold=0.6,
    )
    shingles_by_id = {doc_id: build_shingles(text, 2) for doc_id, text in awkward}
    assert collect_sorted_rows(join.components()) == find_connected_components(
        shingles_by_id, Fraction(3, 5)
    )
    representatives = {
        min(
            doc_id for doc_id in shingles_by_id if shingles_by_id[doc_id] == shingles
        ): shingles
        for shingles in shingles_by_id.values()
    }
    assert collect_sorted_rows(join.links(), "a", "b") == find_similar_pairs(
        representatives, Fraction(3, 5)
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_sample_components_match_brute_force(spark, corpus_dir, texts):
    shingles_by_id = {
        doc_id: frozenset(map(hash, build_shingles(text, 4)))
        for doc_id, text in texts.items()
    }
    assert collect_sorted_rows(
        queries.find_near_duplicate_components(spark, corpus_dir)
    ) == find_connected_components(shingles_by_id, Fraction(85, 100))
