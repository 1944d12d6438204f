"""Detect benchmark items in documents, even when their numbers, names or units have been changed.

Texts are converted to templates in which those values become typed placeholders (slots). Document n-grams are
hash-joined with benchmark n-grams, after a fixed-size Bloom filter has discarded nearly all of them on the map side.
Matching n-grams are chained into passages. A passage leaks an item if it covers enough of the item and substitutes
its slots consistently: where the item repeats a name, so must the passage.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from feedwright.llm.batches import (
    RollingHash,
    to_arrow_list,
    concat_ranges,
    offsets_to_row_indices,
    split_batches,
    lengths_to_offsets,
)
from feedwright.llm.corpus import select_keyed_texts, map_texts
from feedwright.llm.templates import Canonicaliser
from feedwright.scale.lookup import CheckpointedTable

# The Bloom filter has 2,048 bits per benchmark n-gram, up to 32 MiB. Overfilling only sends more rows to the join.
_FILTER_WORDS_PER_WINDOW = 32
_MAX_FILTER_WORDS = 2**22
# Maximum number of tokens inserted or deleted between two n-grams of the same passage.
_MAX_ALIGNMENT_DRIFT = 8
_LEAK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "coverage": pa.float64(),
        "matched_tokens": pa.int32(),
        "changed_slots": pa.int32(),
        "slot_consistency": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)


@dataclass(frozen=True)
class LeakRule:
    """Leak detection thresholds. A passage's n-grams of ``width`` tokens must cover at least ``min_tokens`` tokens or
    the fraction ``min_coverage`` of the item, with a slot consistency of at least ``min_consistency``.
    """

    width: int = 6
    min_tokens: int = 13
    min_coverage: float = 0.8
    min_consistency: float = 0.8


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Find the best matching passage for each document and leaked item of ``benchmark`` (``item_id``, ``text``).

    Returns ``doc_id``, ``item_id``, ``coverage``, ``matched_tokens``, ``changed_slots`` (0 for a verbatim copy),
    ``slot_consistency``, and the passage's ``start`` and ``end`` in code points. Case, punctuation and whitespace
    are ignored. Null texts and texts with fewer than ``rule.width`` tokens never match. Documents without an id are
    skipped, items without one are reported with a null id, and duplicate rows do not affect the result.
    """
    item_texts = benchmark.selectExpr(
        "xxhash64(item_id, text) AS item", "CAST(item_id AS BIGINT)", "text"
    ).distinct()
    item_ngrams = _extract_ngrams(
        select_keyed_texts(item_texts, "item", "text"), rule.width
    ).withColumnRenamed("doc_id", "item")
    ngram_lookup = CheckpointedTable.of(
        item_ngrams.join(item_texts.drop("text"), "item").selectExpr(
            "window",
            "form",
            "item",
            "item_id",
            "tokens",
            "position AS item_position",
            "slots AS item_slots",
        )
    )
    candidates = _extract_ngrams(
        select_keyed_texts(docs, id_column, text_column),
        rule.width,
        _build_bloom_filter(ngram_lookup),
    )
    hit = F.struct("position", "item_position", "start", "end", "slots", "item_slots")
    matches = (
        ngram_lookup.attach(
            candidates.drop("tokens"), ["window", "form"], spread_by=["doc_id"]
        )
        .groupBy("doc_id", "version", "item", "item_id", "form", "tokens")
        .agg(F.sort_array(F.collect_set(hit)).alias("hits"))
        .where(
            F.size("hits") * rule.width
            >= F.least(F.lit(rule.min_tokens), F.col("tokens") * rule.min_coverage)
        )
    )

    def detect_leaks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matches = (batch.slice(row, 1).to_pylist()[0] for row in range(len(batch)))
            yield pa.RecordBatch.from_pylist(
                [leak for match in matches for leak in _iter_leaks(match, rule)],
                _LEAK_SCHEMA,
            )

    detail_columns = _LEAK_SCHEMA.names[2:]
    best_passage = F.max_by(
        F.struct(*detail_columns),
        F.struct("coverage", -F.col("changed_slots"), -F.col("start"), *detail_columns),
    )
    passages = matches.mapInArrow(detect_leaks, from_arrow_schema(_LEAK_SCHEMA))
    return (
        passages.groupBy("doc_id", "item_id")
        .agg(best_passage.alias("best"))
        .select("doc_id", "item_id", "best.*")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows of ``docs`` whose id has a benchmark leak. Rows with a null id and all columns are kept."""
    leaks = find_leaks(docs, benchmark, rule, id_column, text_column)
    contaminated_ids = CheckpointedTable.of(
        leaks.select(F.col("doc_id").alias(id_column)).distinct()
    )
    return contaminated_ids.attach(
        docs, [id_column], "left_anti", spread_by=[id_column]
    ).to(docs.schema)


def _extract_ngrams(
    texts: DataFrame, width: int, bloom_filter: Broadcast | None = None
) -> DataFrame:
    """Extract n-grams from both template forms of each text, filtered by ``bloom_filter`` if given.

    At least half of an n-gram's tokens must be literal words rather than slots.
    """

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        canonicaliser = Canonicaliser()
        hasher = RollingHash()
        for batch in split_batches(batches, 2**20):
            for form, template in enumerate(canonicaliser.forms(batch["text"])):
                lengths = np.diff(template.starts)
                ngram_counts = np.maximum(lengths - width + 1, 0)
                ngram_starts = concat_ranges(template.starts[:-1], ngram_counts)
                rows = offsets_to_row_indices(lengths_to_offsets(ngram_counts))
                hashes = hasher.windows(template.tokens, width)[ngram_starts].view(
                    np.int64
                )
                selected = (
                    np.arange(len(ngram_starts))
                    if bloom_filter is None
                    else np.flatnonzero(
                        _bloom_might_contain(hashes, bloom_filter.value)
                    )
                )
                slots = template.slots[
                    ngram_starts[selected, None] + np.arange(width)
                ].view(np.int64)
                has_enough_literals = 2 * np.count_nonzero(slots, axis=1) <= width
                selected = selected[has_enough_literals]
                slots = slots[has_enough_literals]
                ngram_starts = ngram_starts[selected]
                rows = rows[selected]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(rows),
                        "version": batch["version"].take(rows),
                        "form": np.full(len(rows), form),
                        "tokens": lengths[rows],
                        "window": hashes[selected],
                        "position": ngram_starts - template.starts[rows],
                        "start": template.firsts[ngram_starts],
                        "end": template.ends[ngram_starts + width - 1],
                        "slots": to_arrow_list(
                            slots.ravel(), width * np.arange(len(rows) + 1)
                        ),
                    }
                )

    bigint_columns = (
        "doc_id",
        "version",
        "form",
        "tokens",
        "window",
        "position",
        "start",
        "end",
    )
    return map_texts(
        texts,
        extract_partition,
        "".join(f"{name} BIGINT, " for name in bigint_columns) + "slots ARRAY<BIGINT>",
    )


def _build_bloom_filter(ngram_lookup: CheckpointedTable) -> Broadcast:
    """Build and broadcast a Bloom filter in which each benchmark n-gram sets two bits of one 64-bit word."""
    num_words = min(
        _MAX_FILTER_WORDS,
        2 ** (ngram_lookup.facts["rows"] * _FILTER_WORDS_PER_WINDOW).bit_length(),
    )
    bits_sql = "bit_or(shiftleft(1L, int(window & 63)) | shiftleft(1L, int(shiftright(window, 6) & 63))) AS bits"
    word_masks = (
        ngram_lookup.frame.groupBy(
            F.expr(f"shiftright(window, 12) & {num_words - 1} AS word")
        )
        .agg(F.expr(bits_sql))
        .toArrow()
    )
    words = np.zeros(num_words, np.int64)
    words[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
    return ngram_lookup.frame.sparkSession.sparkContext.broadcast(words)


def _bloom_might_contain(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    masks = (1 << (hashes & 63)) | (1 << ((hashes >> 6) & 63))
    return words[(hashes >> 12) & (len(words) - 1)] & masks == masks


@dataclass
class _MatchedPassage:
    """Matching n-grams that occur in the same order in both texts. ``tokens`` maps each covered item position to its
    (item, document) slot values, which are 0 for a literal word."""

    start: int
    last: dict
    tokens: dict[int, tuple[int, int]] = field(default_factory=dict)

    def precedes(self, hit: dict) -> bool:
        return (
            self.last["position"] < hit["position"]
            and self.last["item_position"] < hit["item_position"]
        )


def _group_hits_into_passages(hits: list[dict]) -> list[_MatchedPassage]:
    passages: list[_MatchedPassage] = []
    passage_by_offset: dict[int, _MatchedPassage] = {}
    drifts = sorted(range(-_MAX_ALIGNMENT_DRIFT, _MAX_ALIGNMENT_DRIFT + 1), key=abs)
    for hit in hits:
        offset = hit["position"] - hit["item_position"]
        candidates = (passage_by_offset.get(offset + drift) for drift in drifts)
        passage = next(
            (passage for passage in candidates if passage and passage.precedes(hit)),
            None,
        )
        if passage is None:
            passages.append(passage := _MatchedPassage(hit["start"], hit))
        passage.last, passage_by_offset[offset] = hit, passage
        passage.tokens.update(
            enumerate(zip(hit["item_slots"], hit["slots"]), hit["item_position"])
        )
    return passages


def _compute_slot_consistency(substitutions: Counter[tuple[int, int]]) -> float:
    """Return the fraction of slots consistent with a single one-to-one mapping from old values to new values."""
    old_values = set()
    new_values = set()
    num_consistent = 0
    for (old, new), count in substitutions.most_common():
        if old not in old_values and new not in new_values:
            old_values.add(old)
            new_values.add(new)
            num_consistent += count
    return num_consistent / substitutions.total() if substitutions else 1.0


def _iter_leaks(match: dict, rule: LeakRule) -> Iterator[dict]:
    for passage in _group_hits_into_passages(match["hits"]):
        coverage = len(passage.tokens) / match["tokens"]
        if len(passage.tokens) < rule.min_tokens and coverage < rule.min_coverage:
            continue
        substitutions = Counter(
            values for values in passage.tokens.values() if values[0]
        )
        if (
            consistency := _compute_slot_consistency(substitutions)
        ) >= rule.min_consistency:
            yield {
                "doc_id": match["doc_id"],
                "item_id": match["item_id"],
                "coverage": coverage,
                "matched_tokens": len(passage.tokens),
                "changed_slots": sum(
                    count for (old, new), count in substitutions.items() if old != new
                ),
                "slot_consistency": consistency,
                "start": passage.start,
                "end": passage.last["end"],
            }
