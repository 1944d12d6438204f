"""Deduplicate line blocks and longer passages across documents, keeping the earliest occurrence.

1. Each document is reduced to segment metadata: the hash and length of each line and each sentence. Sentences are
   included because a passage may have been pasted into the middle of a line. Only this metadata is shuffled.
2. A shared line pairs a document with the first document that contains it. A line shared by a million documents
   therefore yields a million candidate pairs rather than a quadratic number, and its first occurrence is always
   kept. Lines that are too short to form a block are looked up together with the lines that follow them.
3. There is no document frequency cutoff, so a footer or a licence line is kept only in the first document.
4. Patience diff aligns the segments of each pair, and the matched blocks are removed from the later document.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from feedwright.llm.batches import (
    RollingHash,
    to_arrow_binary,
    to_ragged_bytes,
    to_arrow_list,
    offsets_to_row_indices,
    split_batches,
    lengths_to_offsets,
)
from feedwright.llm.corpus import (
    select_keyed_texts,
    map_texts,
    sanitize_text,
    text_version,
)
from feedwright.scale.lookup import CheckpointedTable, checkpoint_dataframe

_KEY_COLUMNS = ["doc_id", "version"]
_SEGMENTS_SCHEMA = (
    "STRUCT<hashes: ARRAY<BIGINT>, chars: ARRAY<INT>, widths: ARRAY<INT>>"
)
_EDIT_RESULT_TYPE = pa.struct(
    {"text": pa.string(), "lines_removed": pa.int32(), "chars_removed": pa.int32()}
)


@dataclass(frozen=True)
class BlockRule:
    """Thresholds for detecting and removing repeated blocks.

    Two documents are aligned if they share ``min_chars`` characters of whole lines, a passage of ``passage_chars``
    characters, or all their lines, and the earlier one has the first occurrence of that text. Matched lines are
    removed if they span at least ``min_chars`` consecutive characters or make up both documents entirely.

    With ``sentences`` enabled, a passage may start and end at any sentence boundary, even mid-line.
    ``near_copy_share`` skips passage removal for a pair whose matched sentences span at least that fraction of the
    longer document, gaps included. This is not a similarity measure and identical lines are still removed, so
    downstream near-duplicate detection may keep such a pair.
    """

    min_chars: int = 40
    passage_chars: int = 200
    sentences: bool = True
    near_copy_share: float | None = None


def remove_repeated_blocks(
    docs: DataFrame,
    rule: BlockRule = BlockRule(),
    id_column: str = "doc_id",
    text_column: str = "text",
    count_column: str | None = None,
) -> DataFrame:
    """Remove the blocks found by ``find_repeated_blocks`` from each text, preserving all rows and other columns.

    The text around a block is joined with a newline if one was removed with it, and otherwise with a space. An exact
    duplicate of an earlier document ends up with empty text. Null or blank texts and rows without an id are unchanged.
    If given, ``count_column`` is set to a struct of ``lines_removed`` and ``chars_removed``.
    """
    blocks = find_repeated_blocks(docs, rule, id_column, text_column)
    deletions = CheckpointedTable.of(
        blocks.groupBy(*_KEY_COLUMNS).agg(
            F.collect_set(F.array("start", "end")).alias("spans")
        )
    )

    @F.arrow_udf(from_arrow_type(_EDIT_RESULT_TYPE))
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        edits = zip(texts.to_numpy(zero_copy_only=False), spans.to_pylist())
        return pa.array(
            [
                text_spans and _remove_spans(text, text_spans)
                for text, text_spans in edits
            ],
            _EDIT_RESULT_TYPE,
        )

    rows = docs.select(
        F.col(id_column).cast("bigint").alias("doc_id"),
        text_version(text_column).alias("version"),
        F.struct("*").alias("row"),
    )
    text = F.col("row")[text_column]
    # Mark the UDF as nondeterministic so that Spark does not evaluate it again for filters on the result.
    edit = remove_spans_udf.asNondeterministic()(
        F.when(F.col("spans").isNotNull(), sanitize_text(text)), "spans"
    )
    edited = deletions.attach(
        rows, _KEY_COLUMNS, "left", spread_by=["doc_id"]
    ).withColumn("edit", edit)
    row = F.col("row").withField(text_column, F.coalesce("edit.text", text))
    if count_column:
        counts = (
            F.coalesce(f"edit.{name}", F.lit(0)).alias(name)
            for name in ("lines_removed", "chars_removed")
        )
        row = row.withField(count_column, F.struct(*counts))
    return edited.select(row.alias("row")).select("row.*")


def find_repeated_blocks(
    docs: DataFrame,
    rule: BlockRule = BlockRule(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per matched block: ``doc_id``, ``version``, ``earlier_id``, ``start`` and ``end``.

    Offsets are in code points. Lines and sentences are trimmed before comparison, and blank ones are skipped. Earlier
    means a smaller id, so rows that share an id are never deduplicated against each other. Rows without an id are
    ignored.
    """
    segments = checkpoint_dataframe(
        _segment_texts(
            select_keyed_texts(docs, id_column, text_column), rule
        ).distinct()
    )
    pairs = CheckpointedTable.of(_find_candidate_pairs(segments, rule))
    earlier_segments = segments.selectExpr(
        "doc_id AS earlier_id",
        "lines AS earlier_lines",
        "sentences AS earlier_sentences",
    )
    earlier_lookup = CheckpointedTable.of(
        pairs.distinct("earlier_id").attach(
            earlier_segments, ["earlier_id"], "left_semi", ["earlier_id"]
        )
    )
    paired_segments = earlier_lookup.attach(
        pairs.attach(segments, _KEY_COLUMNS, spread_by=["doc_id"]),
        ["earlier_id"],
        spread_by=["doc_id"],
    )

    def align_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            segment_columns = map(
                _Segments.each_of,
                batch.select(
                    ["lines", "earlier_lines", "sentences", "earlier_sentences"]
                ),
            )
            matches = [
                (row, *span)
                for row, pair in enumerate(zip(*segment_columns))
                for span in _find_repeated_spans(*pair, rule)
            ]
            row_indices, starts, ends = map(
                pa.array, np.array(matches, np.int64).reshape(-1, 3).T
            )
            keys = batch.select([*_KEY_COLUMNS, "earlier_id"]).take(row_indices)
            yield keys.append_column("start", starts).append_column("end", ends)

    return map_texts(
        paired_segments,
        align_pairs,
        "doc_id BIGINT, version BIGINT, earlier_id BIGINT, start BIGINT, end BIGINT",
    )


def align_with_patience_diff(
    later: Sequence[int], earlier: Sequence[int]
) -> dict[int, int]:
    """Map line indices in ``later`` to their matching indices in ``earlier`` using patience diff.

    The common prefix and suffix are matched first. The longest common subsequence of lines that are unique on both
    sides is matched next, and the gaps between these anchors are aligned the same way. Out-of-order unique lines
    belong to moved blocks, which are matched last by extending them in both directions.
    """
    matches: dict[int, int] = {}
    gaps = [(0, len(later), 0, len(earlier))]
    while gaps:
        start, end, earlier_start, earlier_end = gaps.pop()
        while (
            start < end
            and earlier_start < earlier_end
            and later[start] == earlier[earlier_start]
        ):
            matches[start] = earlier_start
            start, earlier_start = start + 1, earlier_start + 1
        while (
            start < end
            and earlier_start < earlier_end
            and later[end - 1] == earlier[earlier_end - 1]
        ):
            end, earlier_end = end - 1, earlier_end - 1
            matches[end] = earlier_end
        if start == end or earlier_start == earlier_end:
            continue
        anchors = _longest_increasing_subsequence(
            _find_anchors(later[start:end], earlier[earlier_start:earlier_end])
        )
        for i, j in [(start + i, earlier_start + j) for i, j in anchors]:
            matches[i] = j
            if start < i and earlier_start < j:
                gaps.append((start, i, earlier_start, j))
            start, earlier_start = i + 1, j + 1
        if anchors:
            gaps.append((start, end, earlier_start, earlier_end))

    if {line for i, line in enumerate(later) if i not in matches}.isdisjoint(earlier):
        return matches
    for anchor, earlier_anchor in _find_anchors(later, earlier):
        for i, j, step in (
            (anchor, earlier_anchor, 1),
            (anchor - 1, earlier_anchor - 1, -1),
        ):
            while 0 <= i < len(later) and 0 <= j < len(earlier) and i not in matches:
                if later[i] != earlier[j]:
                    break
                matches[i] = j
                i, j = i + step, j + step
    return matches


class _Segments(NamedTuple):
    """A text's lines or sentences: ``hashes`` and ``chars`` after trimming, and ``widths`` including the separator."""

    hashes: np.ndarray
    chars: np.ndarray
    widths: np.ndarray

    @classmethod
    def each_of(cls, segments: pa.StructArray) -> Iterator[_Segments]:
        return map(
            cls, *(field.to_numpy(zero_copy_only=False) for field in segments.flatten())
        )


class _MatchedBlock(NamedTuple):
    start: int
    end: int
    chars: int


def _segment_texts(texts: DataFrame, rule: BlockRule) -> DataFrame:
    """Return each text's key columns, with ``_Segments`` structs for its ``lines`` and ``sentences``."""

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            data, offsets = to_ragged_bytes(
                pc.binary_join_element_wise(batch["text"].cast(pa.string()), "", "\n")
            )
            is_separator = data == ord("\n")
            lines = sentences = _build_segments(data, offsets, is_separator)
            if rule.sentences:
                is_terminator = (
                    (data == ord(".")) | (data == ord("!")) | (data == ord("?"))
                )
                is_separator[1:] |= is_terminator[:-1] & (data[1:] == ord(" "))
                sentences = _build_segments(data, offsets, is_separator)
            yield batch.select(_KEY_COLUMNS).append_column(
                "lines", lines
            ).append_column("sentences", sentences)

    return map_texts(
        texts,
        segment_batches,
        f"doc_id BIGINT, version BIGINT, lines {_SEGMENTS_SCHEMA}, sentences {_SEGMENTS_SCHEMA}",
    )


def _build_segments(
    data: np.ndarray, offsets: np.ndarray, is_separator: np.ndarray
) -> pa.StructArray:
    """Build segment metadata for a ragged array of UTF-8 texts. Each text must end with a separator."""
    boundaries = np.append(0, np.flatnonzero(is_separator) + 1)
    segments = to_arrow_binary(data, boundaries, pa.string())
    trimmed = pc.ascii_trim_whitespace(segments)
    contents = trimmed.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, contents), np.uint64, len(contents)
    ).view(np.int64)
    fields = (hashes, pc.utf8_length(trimmed), pc.utf8_length(segments))
    list_offsets = np.searchsorted(boundaries, offsets)
    return pa.StructArray.from_arrays(
        [to_arrow_list(values, list_offsets) for values in fields], _Segments._fields
    )


def _find_candidate_pairs(segments: DataFrame, rule: BlockRule) -> DataFrame:
    """Pair each document with the earliest document that contains each of its segment runs."""

    def explode_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RollingHash()
        run_specs = [
            ("lines", rule.min_chars),
            ("sentences", rule.passage_chars),
            ("lines", None),
        ]
        for batch in batches:
            for column, min_chars in run_specs:
                row_indices, hashes = _runs(batch[column], min_chars, hasher)
                yield batch.select(_KEY_COLUMNS).take(row_indices).append_column(
                    "run", pa.array(hashes)
                )

    runs = map_texts(
        segments, explode_runs, "doc_id BIGINT, version BIGINT, run BIGINT"
    )
    id_ranges = runs.groupBy("run").agg(
        F.min("doc_id").alias("earlier_id"), F.max("doc_id").alias("last_id")
    )
    shared_runs = id_ranges.where("earlier_id < last_id").drop("last_id")
    pairs = CheckpointedTable.of(shared_runs).attach(
        runs, ["run"], spread_by=["doc_id"]
    )
    return (
        pairs.where("earlier_id < doc_id")
        .select(*_KEY_COLUMNS, "earlier_id")
        .distinct()
    )


def _runs(
    segments: pa.StructArray, min_chars: int | None, hasher: RollingHash
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of each text's distinct segment runs of at least ``min_chars`` characters.

    If ``min_chars`` is None, all segments of a text form one run. Otherwise only minimal runs, which cannot drop a
    segment at either end, are returned, since every longer run contains one.
    """
    hashes, chars = (
        segments.field(name).flatten().to_numpy() for name in ("hashes", "chars")
    )
    is_nonblank = chars > 0
    row_offsets = lengths_to_offsets(is_nonblank)[
        lengths_to_offsets(segments.field("chars").value_lengths().to_numpy())
    ]
    if min_chars is None:
        row_indices = np.flatnonzero(np.diff(row_offsets))
        starts = row_offsets[row_indices]
        ends = row_offsets[row_indices + 1]
    else:
        row_indices = offsets_to_row_indices(row_offsets)
        char_offsets = lengths_to_offsets(chars[is_nonblank] + 1)
        ends = np.searchsorted(char_offsets, char_offsets[:-1] + min_chars + 1)
        starts = np.flatnonzero(
            (ends <= row_offsets[row_indices + 1]) & (np.diff(ends, append=-1) != 0)
        )
        row_indices = row_indices[starts]
        ends = ends[starts]
    run_hashes = hasher.spans(hashes[is_nonblank].view(np.uint64), starts, ends).view(
        np.int64
    )
    is_first = ~pd.Index(run_hashes + row_indices).duplicated()
    return row_indices[is_first], run_hashes[is_first]


def _find_repeated_spans(
    lines: _Segments,
    earlier_lines: _Segments,
    sentences: _Segments,
    earlier_sentences: _Segments,
    rule: BlockRule,
) -> list[list[int]]:
    """Return the spans to remove from a document because they duplicate an earlier one."""
    length = int(lines.widths.sum()) - 1
    if np.array_equal(lines.hashes, earlier_lines.hashes):
        return [[0, length]]
    blocks = list(_find_common_blocks(lines, earlier_lines, rule.min_chars))
    if length - sum(block.end - block.start + 1 for block in blocks) > 0:
        sentence_blocks = list(
            _find_common_blocks(sentences, earlier_sentences, rule.min_chars)
        )
        extent = (
            sentence_blocks[-1].end - sentence_blocks[0].start if sentence_blocks else 0
        )
        if rule.near_copy_share is None or extent < rule.near_copy_share * max(
            length, earlier_lines.widths.sum() - 1
        ):
            blocks += [
                block for block in sentence_blocks if block.chars >= rule.passage_chars
            ]
    return _merge_spans(block[:2] for block in blocks)


def _find_common_blocks(
    later: _Segments, earlier: _Segments, min_chars: int
) -> Iterator[_MatchedBlock]:
    """Yield contiguous matching blocks that have at least ``min_chars`` characters or cover both documents."""
    (nonblank_indices,) = later.chars.nonzero()
    later_hashes = later.hashes[nonblank_indices].tolist()
    earlier_hashes = earlier.hashes[earlier.chars > 0].tolist()
    matches = align_with_patience_diff(later_hashes, earlier_hashes)
    # The diff may match only one occurrence of a segment. If it is long enough to be a block, match the others too.
    earlier_index_by_hash = dict(zip(earlier_hashes, range(len(earlier_hashes))))
    for i in np.flatnonzero(later.chars[nonblank_indices] >= min_chars).tolist():
        if later_hashes[i] in earlier_index_by_hash:
            matches.setdefault(i, earlier_index_by_hash[later_hashes[i]])
    offsets = [0, *accumulate(later.widths.tolist())] if matches else []
    for start in sorted(i for i, j in matches.items() if matches.get(i - 1) != j - 1):
        end = start + 1
        while matches.get(end) == matches[end - 1] + 1:
            end += 1
        chars = sum(later.chars[nonblank_indices[start:end]].tolist()) + end - start - 1
        if chars >= min_chars or end - start == len(later_hashes) == len(
            earlier_hashes
        ):
            yield _MatchedBlock(
                offsets[nonblank_indices[start]],
                offsets[nonblank_indices[end - 1] + 1] - 1,
                chars,
            )


def _merge_spans(spans: Iterable[Sequence[int]]) -> list[list[int]]:
    """Sort ``spans`` and merge those that overlap or have only a separator between them."""
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1] + 1:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _remove_spans(text: str, spans: Iterable[Sequence[int]]) -> tuple[str, int, int]:
    """Remove each span and one adjacent separator. Return the new text and the removed line and character counts."""
    parts, cursor = [], 0
    for start, end in [*_merge_spans(spans), (len(text) + 1, len(text) + 1)]:
        if start > cursor:
            parts += [
                text[cursor : start - 1],
                "\n" if text.find("\n", start - 1, end + 1) >= 0 else " ",
            ]
        cursor = end + 1
    cleaned = "".join(parts[:-1])
    return (
        cleaned,
        text.count("\n") - cleaned.count("\n") + (not cleaned),
        len(text) - len(cleaned),
    )


def _find_anchors(
    later: Sequence[int], earlier: Sequence[int]
) -> list[tuple[int, int]]:
    """Return index pairs of lines that are unique on both sides, or else of each shared line's first occurrence."""
    if not (shared := set(later).intersection(earlier)):
        return []
    later_entries, earlier_entries = (
        [(line, i) for i, line in enumerate(side) if line in shared]
        for side in (later, earlier)
    )
    first_in_later = dict(reversed(later_entries))
    first_in_earlier = dict(reversed(earlier_entries))
    last_in_later = dict(later_entries)
    last_in_earlier = dict(earlier_entries)
    first_pairs = [
        (i, first_in_earlier[line])
        for line, i in later_entries
        if first_in_later[line] == i
    ]
    return [
        (i, j)
        for i, j in first_pairs
        if last_in_later[later[i]] == i and last_in_earlier[later[i]] == j
    ] or first_pairs


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence of ``pairs`` with increasing second elements, using patience sorting."""
    pile_tops: list[int] = []
    predecessors: list[int | None] = []
    for index, (_, value) in enumerate(pairs):
        pile = bisect_left(pile_tops, value, key=lambda top: pairs[top][1])
        predecessors.append(pile_tops[pile - 1] if pile else None)
        pile_tops[pile : pile + 1] = [index]
    subsequence = []
    index = pile_tops[-1] if pile_tops else None
    while index is not None:
        subsequence.append(pairs[index])
        index = predecessors[index]
    return subsequence[::-1]
