"""Test deobfuscation and toxicity scoring. The insults and their obfuscated forms are synthetic test data."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from feedwright.llm import deobfuscation, queries
from feedwright.llm.toxicity import ToxicityModel, join_labels
from feedwright.sources.tables import create_inline_table
from tests.installation import collect_sorted_rows
from tests.llm.samples import documents

BENIGN_WORDS = "you are such a good friend and we will all see the little moon on this well known street".split()
INSULTS = ["idiot", "loser", "stupid", "worthless"]
OBFUSCATION_CASES = {
    "1d10t": "idiot",
    "L0$3R!": "loser!",
    "stuuuuupid": "stupid",
    "iiddiioott": "idiot",
    "worthlessss": "worthless",
    "you s t u p i d, l 0 s e r.": "you stupid, loser.",
    "i.d.i.o.t and l-o-s-e-r": "idiot and loser",
    "st*pid id\u200biot": "stupid idiot",
    "l\u043es\u0435r": "loser",
}
UNOBFUSCATED_TEXTS = [
    "good  little\nmoon, well-known! ",
    "in 2024, $5 or 3.50",
    "日本語 1 2 3",
    "",
]


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    rng = random.Random(1)
    word_lists = (
        rng.choices(BENIGN_WORDS, k=3 + n % 28) + rng.sample(INSULTS, n % 3 * (n < 90))
        for n in range(400)
    )
    docs_df = documents(
        spark,
        [*enumerate(map(" ".join, word_lists)), (400, None), (None, "idiot")],
        "label",
        "score",
    )
    labels = [
        *((n, int(n < 90 and n % 3 > 0)) for n in range(401)),
        (1, 1),
        (5, None),
        (None, 0),
        (999, 1),
    ]
    return ToxicityModel.fit(
        docs_df,
        join_labels(
            docs_df, create_inline_table(spark, labels, "doc_id BIGINT, toxic INT")
        ),
    )


def test_viterbi_finds_minimum_cost_path():
    rng = np.random.default_rng(1)
    surprisals = rng.integers(
        0, 60, deobfuscation.SYMBOLS**deobfuscation.ORDER, np.uint8
    )
    candidates = np.tile(np.array([0, *map(ord, "ab")], np.uint32), (7 * 5, 1))
    costs = rng.random(candidates.shape, np.float32) * 8

    def compute_path_cost(path: tuple, start: int) -> float:
        total = sum(
            costs[start + step, candidate_index]
            for step, candidate_index in enumerate(path)
        )
        ngram = 0
        for symbol in filter(None, path):
            ngram = (ngram * deobfuscation.SYMBOLS + symbol) % len(surprisals)
            total += surprisals[ngram] / 8
        return total

    decoded = deobfuscation.viterbi_decode(
        candidates, costs, np.arange(7 * 5) % 7 == 6, surprisals
    )
    for start in range(0, 7 * 5, 7):
        best_path = min(
            itertools.product(range(3), repeat=7),
            key=lambda path: compute_path_cost(path, start),
        )
        assert decoded[start : start + 7].tolist() == candidates[0, best_path].tolist()


def test_deobfuscates_insults_and_preserves_other_text(spark, model):
    expected = (
        OBFUSCATION_CASES | {text: text for text in UNOBFUSCATED_TEXTS} | {None: ""}
    )
    docs_df = documents(spark, list(enumerate(expected)))
    assert (
        dict(
            docs_df.select(
                "text", deobfuscation.deobfuscate_text("text", model.characters)
            ).collect()
        )
        == expected
    )


def test_scores_obfuscated_insults_as_toxic(spark, model):
    benign_text = " ".join(BENIGN_WORDS)
    toxic_texts = [
        f"{benign_text} {obfuscated}" for obfuscated in OBFUSCATION_CASES
    ] + [f"{benign_text} " * 20_000 + "l0ser"]
    clean_texts = [benign_text, *UNOBFUSCATED_TEXTS, None, "1a" * 50_000]
    scores = collect_sorted_rows(
        documents(spark, list(enumerate(toxic_texts + clean_texts))).select(
            "doc_id", model.score("text")
        )
    )
    assert [round(score) for _, score in scores] == [1] * len(toxic_texts) + [0] * len(
        clean_texts
    )


def test_model_trained_on_empty_data_predicts_non_toxic(spark):
    empty_df = documents(spark, []).selectExpr("*", "1 AS label")
    ((score,),) = (
        documents(spark, [(1, "1d10t")])
        .select(ToxicityModel.fit(empty_df, empty_df).score("text"))
        .collect()
    )
    assert 0 < score < 0.05


def test_holdout_predictions_have_high_recall_and_low_false_positive_rate(
    spark, data_root
):
    scores_pdf = (
        queries.score_toxicity(spark, str(data_root / "sf0.1")).toArrow().to_pandas()
    )
    holdout_pdf = scores_pdf[scores_pdf.held_out].merge(
        pq.read_table(data_root / "sf0.1" / "labels.parquet").to_pandas()
    )
    assert scores_pdf.doc_id.is_unique and scores_pdf.score.between(0, 1).all()
    assert holdout_pdf[holdout_pdf.toxic == 1].predicted.mean() > 0.85
    assert holdout_pdf[holdout_pdf.toxic == 0].predicted.mean() < 0.02
