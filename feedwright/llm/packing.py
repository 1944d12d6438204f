"""Best-fit packing of documents into training sequences, splitting only those that exceed the sequence length.

Ding et al., "Fewer Truncations Improve Language Modeling" (2024), run best-fit decreasing on a single machine. This
module runs it hierarchically. Each partition packs its own chunks and emits the sequences that are nearly full. Only
underfilled sequences are shuffled: they are packed as items into progressively fewer groups, as in a tree reduction.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.llm.batches import (
    to_arrow_binary,
    concat_ranges,
    split_batches,
    lengths_to_offsets,
)
from feedwright.llm.corpus import map_texts, sanitize_text
from feedwright.llm.tokenization import WordEncoder
from feedwright.scale.lookup import checkpoint_with_metrics
from feedwright.sources.tables import union_all

_PLACEMENT_COLUMNS = ("sequence_id", "offset", "sequence_length")
# The bits of a sequence id encode the round, the partition or group, and the sequence's index within it.
_ROUND_SHIFT, _GROUP_SHIFT = 57, 30


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer: Broadcast,
    capacity: int = 2048,
    eos_token_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id``, and split it every ``capacity`` tokens, without a shuffle.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document), ``length`` and
    ``ids`` (little-endian uint32 token ids). A null or empty text yields one chunk containing only ``eos_token_id``.
    Each row is treated as a separate document, even if its id is null or duplicated.
    """

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer.value)
        for batch in split_batches(batches):
            token_ids, offsets = encoder.encode(batch["text"])
            token_counts = np.diff(offsets) + 1
            chunk_counts = -(-token_counts // capacity)
            row_indices = np.repeat(np.arange(len(batch)), chunk_counts)
            chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
            lengths = np.minimum(
                token_counts[row_indices] - chunk_indices * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": chunk_indices * capacity,
                    "length": lengths,
                    "ids": to_arrow_binary(
                        np.insert(token_ids, offsets[1:], eos_token_id),
                        lengths_to_offsets(lengths),
                    ),
                }
            )

    texts = docs.select(
        F.col(id_column).cast("bigint").alias("doc_id"),
        sanitize_text(text_column).alias("text"),
    )
    return map_texts(
        texts,
        chunk_batches,
        "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY",
    )


def pack_sequences(
    chunks: DataFrame,
    capacity: int = 2048,
    min_fill: float = 0.998,
    group_pieces: int = 100_000,
    fan_in: int = 8,
) -> DataFrame:
    """Assign each chunk a ``sequence_id``, an ``offset`` (contiguous from 0) and the ``sequence_length``.

    ``chunks`` must have a ``length`` between 1 and ``capacity``. Other columns are passed through, and existing
    placement columns are overwritten. Each task packs at most roughly ``group_pieces`` chunks at a time, so lower it
    if the chunks include their token ids. A sequence is final once its fill ratio reaches ``min_fill``. Merging stops
    at the root of the tree, or when the remaining chunks do not fit into fewer groups than in the previous round.
    """
    min_length = ceil(min_fill * capacity)
    chunks = chunks.drop(*_PLACEMENT_COLUMNS)
    schema = chunks.withColumns(
        {name: F.lit(None).cast("bigint") for name in _PLACEMENT_COLUMNS}
    ).schema

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_id = TaskContext.get().partitionId() << _GROUP_SHIFT
        for table in _rebatch(batches, group_pieces):
            yield from _add_placement_columns(
                table,
                *best_fit_decreasing(table["length"].to_numpy(), capacity),
                base_id,
            ).to_batches()
            base_id += len(table)

    def merge_underfilled(
        underfilled: DataFrame, num_groups: int, round_number: int
    ) -> DataFrame:
        def merge_group(key: tuple, table: pa.Table) -> pa.Table:
            base_id = round_number << _ROUND_SHIFT | key[0].as_py() << _GROUP_SHIFT
            return _add_placement_columns(
                table.drop_columns(_PLACEMENT_COLUMNS),
                *_merge_sequences(table, capacity),
                base_id,
            )

        return underfilled.groupBy(
            F.pmod(F.xxhash64("sequence_id"), F.lit(num_groups))
        ).applyInArrow(merge_group, schema)

    finished: list[DataFrame] = []
    is_full = F.col("sequence_length") >= min_length
    remaining_count_sql = f"count_if(sequence_length < {min_length})"
    packed, metrics = checkpoint_with_metrics(
        chunks.mapInArrow(pack_partition, schema), left_over=remaining_count_sql
    )
    num_groups = max(
        packed.rdd.getNumPartitions(),
        fan_in * ceil(metrics["left_over"] / group_pieces),
    )
    while (
        metrics["left_over"]
        and (
            next_num_groups := ceil(
                max(num_groups / fan_in, metrics["left_over"] / group_pieces)
            )
        )
        < num_groups
    ):
        finished.append(packed.where(is_full))
        num_groups = next_num_groups
        next_round = merge_underfilled(
            packed.where(~is_full), num_groups, len(finished)
        )
        packed, metrics = checkpoint_with_metrics(
            next_round, left_over=remaining_count_sql
        )
    return union_all(packed, *finished)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed chunks, which must still have ``ids``, into one row per ``sequence_id``: the concatenated
    ``ids``, plus the chunks' ``doc_ids`` and ``offsets``, from which a trainer builds its attention mask.
    """
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin and offset, placing items largest first into the fullest bin that fits them."""
    if not ((sizes >= 1) & (sizes <= capacity)).all():
        raise ValueError(f"Every piece needs a length from 1 to {capacity}")
    bins, offsets = np.empty((2, len(sizes)), np.int64)
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    free_spaces: list[int] = []
    num_bins = 0
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        if (best_fit_index := bisect_left(free_spaces, size)) < len(free_spaces):
            free_space = free_spaces[best_fit_index]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[best_fit_index]
        else:
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        bins[item], offsets[item] = bin_id, capacity - free_space
        if not bins_by_free_space[free_space - size]:
            insort(free_spaces, free_space - size)
        bins_by_free_space[free_space - size].append(bin_id)
    return bins, offsets


def _merge_sequences(table: pa.Table, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack underfilled sequences as whole items. Two sequences that are over half full can never merge, so their
    chunks are repacked individually if that produces fewer sequences."""
    _, first_rows, sequence_indices = np.unique(
        table["sequence_id"].to_numpy(), return_index=True, return_inverse=True
    )
    bins, offsets = best_fit_decreasing(
        table["sequence_length"].to_numpy()[first_rows], capacity
    )
    merged_placement = (
        bins[sequence_indices],
        offsets[sequence_indices] + table["offset"].to_numpy(),
    )
    return min(
        merged_placement,
        best_fit_decreasing(table["length"].to_numpy(), capacity),
        key=lambda placement: placement[0].max(),
    )


def _add_placement_columns(
    table: pa.Table, bins: np.ndarray, offsets: np.ndarray, base_id: int
) -> pa.Table:
    sequence_lengths = np.bincount(bins, table["length"].to_numpy()).astype(np.int64)
    for name, values in zip(
        _PLACEMENT_COLUMNS, (base_id + bins, offsets, sequence_lengths[bins])
    ):
        table = table.append_column(name, pa.array(values))
    return table


def _rebatch(batches: Iterable[pa.RecordBatch], batch_size: int) -> Iterator[pa.Table]:
    buffer = None
    for batch in batches:
        buffer = pa.Table.from_batches(
            [*(buffer.to_batches() if buffer else ()), batch]
        )
        while len(buffer) >= batch_size:
            yield buffer[:batch_size]
            buffer = buffer[batch_size:]
    if buffer:
        yield buffer
