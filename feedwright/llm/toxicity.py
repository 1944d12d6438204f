"""Score texts for toxicity after deobfuscating their words.

A lexicon is built from all labelled documents, recording the total and toxic document frequency of each deobfuscated
word and its stems. A word's evidence measures how far the lower confidence bound of its toxicity rate exceeds the
corpus base rate. Logistic regression maps a text's top three words to a probability, so a few insults are detected
in a text of any length, while thousands of weak signals do not accumulate into a high score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.llm.batches import (
    RollingHash,
    build_character_table,
    to_arrow_list,
    concat_ranges,
    release_memory,
    offsets_to_row_indices,
    mark_run_starts,
    split_batches,
    iter_text_slices,
)
from feedwright.llm.corpus import map_texts, sanitize_text
from feedwright.llm.deobfuscation import (
    DECODED_BYTES,
    fit_character_model,
    deobfuscate_words,
)
from feedwright.scale.lookup import CheckpointedTable

STEM_LENGTHS = (5, 7)
TOP_K_WORDS = 3
# The z-score of the Wilson lower bound, and the minimum number of toxic documents for a term to count as evidence.
_CERTAINTY, _MIN_TOXIC = 3.0, 2
_L2_PENALTY = 0.01


def join_labels(
    docs_df: DataFrame, labels_df: DataFrame, label_column: str = "toxic"
) -> DataFrame:
    """Inner join labels on ``doc_id`` and return ``text`` and ``label``. Duplicate labels resolve to the maximum."""
    deduped_df = (
        labels_df.groupBy("doc_id").agg(F.max(label_column).alias("label")).dropna()
    )
    return (
        CheckpointedTable.of(deduped_df)
        .attach(docs_df.select("doc_id", "text"), ["doc_id"], spread_by=["doc_id"])
        .drop("doc_id")
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A character model, a lexicon and logistic regression weights. Scores depend only on these and the text."""

    characters: Broadcast
    lexicon: Broadcast
    base_rate: float
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        labelled_df: DataFrame,
        max_terms: int = 2**20,
        calibration_rows: int = 200_000,
    ) -> ToxicityModel:
        """Fit the character model on ``docs_df`` and the classifier on ``labelled_df``.

        Both need a ``text`` column, and ``labelled_df`` also needs a 0/1 ``label``. The lexicon keeps the
        ``max_terms`` most predictive terms, at 24 bytes each. The five logistic regression weights are fitted on at
        most ``calibration_rows`` labelled rows, sampled by text hash, using leave-one-out lexicon counts.
        Unlabelled rows are ignored. With no labels at all, every score is near 0.
        """
        char_model = fit_character_model(docs_df)
        labelled_df = labelled_df.where("label IN (0, 1)").select(
            sanitize_text("text").alias("text"), "label"
        )
        n_rows, n_toxic = labelled_df.agg(
            F.count("*"), F.expr("count_if(label = 1)")
        ).first()
        base_rate = (n_toxic + 0.01) / (n_rows + 1)
        lexicon = docs_df.sparkSession.sparkContext.broadcast(
            _build_lexicon(labelled_df, char_model, base_rate, max_terms)
        )

        def extract_features(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, DECODED_BYTES):
                terms = _Terms.of(batch["text"], char_model.value)
                features = _build_features(
                    terms,
                    lexicon.value,
                    base_rate,
                    own_labels=batch["label"].to_numpy(),
                )
                offsets = features.shape[1] * np.arange(len(batch) + 1)
                yield batch.drop_columns("text").append_column(
                    "features", to_arrow_list(features.ravel(), offsets)
                )

        hashed_df = labelled_df.selectExpr(
            "text", "int(label) AS label", "xxhash64(text) AS lot"
        )
        features_df = map_texts(
            hashed_df, extract_features, "label INT, lot BIGINT, features ARRAY<DOUBLE>"
        )
        sample = features_df.orderBy("lot", "label").limit(calibration_rows).toArrow()
        features = (
            sample["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, TOP_K_WORDS + 2)
        )
        return cls(
            char_model,
            lexicon,
            base_rate,
            _fit_logistic_regression(features, sample["label"].to_numpy(), base_rate),
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that ``text`` is toxic, never null. Null text is scored as an empty string."""

        @F.arrow_udf("DOUBLE")
        def toxicity(texts: pa.Array) -> pa.Array:
            scores = np.zeros(len(texts))
            for rows in iter_text_slices(texts, DECODED_BYTES):
                features = _build_features(
                    _Terms.of(texts[rows], self.characters.value),
                    self.lexicon.value,
                    self.base_rate,
                )
                scores[rows] = _sigmoid((features * self.weights).sum(axis=1))
            release_memory()
            return pa.array(scores)

        return toxicity(sanitize_text(text))


@dataclass(frozen=True)
class _Terms:
    """The hashed terms of a batch of texts.

    ``hashes`` has one row per distinct deobfuscated word, holding the hashes of the word and its stems. ``rows`` and
    ``words`` are parallel index arrays of the distinct (text, word) pairs.
    """

    hashes: np.ndarray
    rows: np.ndarray
    words: np.ndarray
    texts: int

    @classmethod
    def of(cls, texts: pa.Array, surprisals: np.ndarray) -> _Terms:
        raw_words, code_points, offsets = deobfuscate_words(texts, surprisals)
        code_points = np.insert(code_points, offsets[1:], ord(" "))
        offsets = offsets + np.arange(len(offsets))
        is_letter = np.char.isalpha(build_character_table(code_points))[code_points]
        starts, ends = (
            np.flatnonzero(np.diff(is_letter, prepend=False)).reshape(-1, 2).T
        )
        term_ends = [
            ends,
            *(np.minimum(ends, starts + length) for length in STEM_LENGTHS),
        ]
        hashes = (
            RollingHash()
            .spans(code_points, starts[:, None], np.column_stack(term_ends))
            .view(np.int64)
        )
        word_codes, _ = pd.factorize(hashes[:, 0])
        unique_hashes = np.empty(
            (word_codes.max(initial=-1) + 1, len(term_ends)), np.int64
        )
        unique_hashes[word_codes] = hashes + np.arange(len(term_ends))

        word_offsets = np.searchsorted(starts, offsets)
        counts = np.diff(word_offsets)[raw_words.codes]
        occurrences = word_codes[concat_ranges(word_offsets[raw_words.codes], counts)]
        return cls(
            unique_hashes,
            *_deduplicate_pairs(
                np.repeat(offsets_to_row_indices(raw_words.starts), counts), occurrences
            ),
            len(texts),
        )


def _deduplicate_pairs(
    rows: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(rows << 32 | codes)
    pairs = pairs[mark_run_starts(pairs)]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _build_lexicon(
    labelled_df: DataFrame, char_model: Broadcast, base_rate: float, max_terms: int
) -> pd.DataFrame:
    """Return the ``documents`` and ``toxic`` counts of the terms most significantly above the base toxicity rate."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, 2 * DECODED_BYTES):
            terms, is_toxic = (
                _Terms.of(batch["text"], char_model.value),
                batch["label"].to_numpy() == 1,
            )
            for hashes in terms.hashes.T:
                codes, unique_hashes = pd.factorize(hashes)
                rows, term_ids = _deduplicate_pairs(terms.rows, codes[terms.words])
                n_docs, n_toxic = (
                    np.bincount(ids, minlength=len(unique_hashes))
                    for ids in (term_ids, term_ids[is_toxic[rows]])
                )
                yield pa.record_batch(
                    {"term": unique_hashes, "documents": n_docs, "toxic": n_toxic}
                )

    batch_counts_df = map_texts(
        labelled_df, count_terms, "term BIGINT, documents BIGINT, toxic BIGINT"
    )
    totals_df = batch_counts_df.groupBy("term").agg(
        F.sum("documents").alias("documents"), F.sum("toxic").alias("toxic")
    )
    excess = F.try_divide(
        F.col("toxic") - (F.col("documents") - 1) * base_rate, F.sqrt("documents")
    )
    top_terms_df = (
        totals_df.where((F.col("toxic") >= _MIN_TOXIC) & (excess > 0))
        .orderBy(excess.desc(), "term")
        .limit(max_terms)
    )
    return top_terms_df.toArrow().to_pandas().set_index("term")


def _build_features(
    terms: _Terms,
    lexicon: pd.DataFrame,
    base_rate: float,
    own_labels: np.ndarray | None = None,
) -> np.ndarray:
    """Build one feature row per text: an intercept, the log-scaled distinct word count and the top evidence scores."""
    evidence = np.zeros(len(terms.words))
    for hashes in terms.hashes.T:
        n_docs, n_toxic = (
            lexicon.reindex(hashes, fill_value=0)[["documents", "toxic"]].to_numpy().T
        )
        if own_labels is None:
            term_evidence = _compute_evidence(n_toxic, n_docs, base_rate)[terms.words]
        else:
            evidence_by_label = np.stack(
                [
                    _compute_evidence(n_toxic - label, n_docs - 1, base_rate)
                    for label in (0, 1)
                ]
            )
            term_evidence = evidence_by_label[own_labels[terms.rows], terms.words]
        evidence = np.maximum(evidence, term_evidence)

    nonzero_idx = np.flatnonzero(evidence)
    nonzero_idx = nonzero_idx[
        np.lexsort((-evidence[nonzero_idx], terms.rows[nonzero_idx]))
    ]
    rows = terms.rows[nonzero_idx]
    rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
    top_evidence = np.zeros((terms.texts, TOP_K_WORDS))
    is_top_k = rank < TOP_K_WORDS
    top_evidence[rows[is_top_k], rank[is_top_k]] = evidence[nonzero_idx[is_top_k]]
    log_word_count = np.log1p(np.bincount(terms.rows, minlength=terms.texts) / 100)
    return np.column_stack([np.ones(terms.texts), log_word_count, top_evidence])


def _compute_evidence(
    n_toxic: np.ndarray, n_docs: np.ndarray, base_rate: float
) -> np.ndarray:
    evidence = np.zeros(len(n_toxic))
    eligible_idx = np.flatnonzero(n_toxic >= _MIN_TOXIC)
    n_toxic, n_docs = n_toxic[eligible_idx], np.maximum(
        n_docs[eligible_idx], n_toxic[eligible_idx]
    )
    margin = _CERTAINTY * np.sqrt(n_toxic * (1 - n_toxic / n_docs) + _CERTAINTY**2 / 4)
    lower_bound = (n_toxic + _CERTAINTY**2 / 2 - margin) / (n_docs + _CERTAINTY**2)
    evidence[eligible_idx] = np.maximum(lower_bound - base_rate, 0) / (1 - base_rate)
    return evidence


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, base_rate: float
) -> np.ndarray:
    """Fit weights by damped Newton steps, with weak L2 regularization towards always predicting the base rate."""
    prior = np.zeros(features.shape[1])
    prior[0] = np.log(base_rate / (1 - base_rate))
    weights = prior.copy()
    for _ in range(100):
        probs = _sigmoid(features @ weights)
        hessian = (
            features.T * (probs * (1 - probs))
        ) @ features + _L2_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, features.T @ (probs - labels) + _L2_PENALTY * (weights - prior)
        )
        weights -= step / max(1, np.abs(step).max() / 4)
        if np.abs(step).max() < 1e-9:
            break
    return weights
