"""Represent documents as sets of word shingles, ordered by ascending document frequency.

The corpus has about as many distinct shingles as words, so their counts are never broadcast or joined row by row.
Shingles are hash-partitioned into buckets in packed form and counted there, and only those shared by at least two
documents are returned. The most common shingles would skew their buckets, so they are counted map-side in an earlier
pass and partitioned by document id instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.llm.batches import (
    RollingHash,
    EncodedWords,
    pack_by_bucket,
    unpack_column,
    to_arrow_list,
    splitmix64,
    concat_ranges,
    mark_run_starts,
    split_batches,
    lengths_to_offsets,
)
from feedwright.llm.corpus import map_texts
from feedwright.scale.lookup import CheckpointedTable, checkpoint_with_metrics

# Minimum document frequency within a batch slice for a shingle to be common, and the cap on those broadcast (8 MiB).
COMMON_IN_SLICE, MAX_COMMON = 4, 2**20
SHINGLES_PER_BUCKET = 1_000_000
_COMMON_RANK = 2**30


@dataclass(frozen=True)
class ShingleSets:
    """Deduplicated shingle sets, prepared for prefix filtering.

    ``documents`` has one row per id: ``doc_id``, the ``size`` of its set, and its ``representative``, the smallest
    id with the same non-empty set. ``profiles`` has one row per representative that could be similar to another:
    ``doc_id``, ``size``, the shingles ``shared`` with other documents (rarest first), and the subset of those in
    its ``prefix``.
    """

    documents: DataFrame
    profiles: CheckpointedTable

    @classmethod
    def of(cls, texts: DataFrame, width: int, threshold: Fraction) -> ShingleSets:
        """Build shingle sets from the output of ``select_keyed_texts`` in two passes.

        The first pass finds identical sets and common shingles, and the second counts the remaining shingles.
        """
        stats, metrics = checkpoint_with_metrics(
            _compute_shingle_stats(texts, width), shingles="coalesce(sum(size), 0)"
        )
        doc_stats = stats.where("doc_id IS NOT NULL")
        stats_by_id = doc_stats.groupBy("doc_id").agg(
            F.max(F.struct("size", "digest", "version")).alias("chosen")
        )
        stats_by_id = stats_by_id.select("doc_id", "chosen.*")
        digest_groups = (
            stats_by_id.where("size > 0")
            .groupBy("digest")
            .agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
        )
        documents = CheckpointedTable.of(
            CheckpointedTable.of(digest_groups.where("n > 1").drop("n"))
            .attach(stats_by_id, ["digest"], "left", spread_by=["doc_id"])
            .selectExpr(
                "doc_id", "version", "size", "coalesce(first, doc_id) AS representative"
            )
        ).frame
        representatives = documents.where("doc_id = representative")
        join_keys = ["doc_id", "version"]
        duplicates = CheckpointedTable.of(
            doc_stats.select(*join_keys)
            .distinct()
            .join(representatives, join_keys, "left_anti")
        )
        distinct_texts = duplicates.attach(
            texts, join_keys, "left_anti", spread_by=["doc_id"]
        )

        num_buckets = max(
            metrics["shingles"] // SHINGLES_PER_BUCKET, _get_shuffle_partitions(texts)
        )
        shared_shingles = _find_shared_shingles(
            distinct_texts, width, _broadcast_common_shingles(stats), num_buckets
        )
        return cls(
            documents.drop("version"),
            CheckpointedTable.of(
                _build_prefix_profiles(
                    shared_shingles, representatives, threshold, num_buckets
                )
            ),
        )


def compute_shingle_sets(
    texts: pa.Array, width: int, hasher: RollingHash
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's shingles as a ragged array.

    Texts are ASCII-lowercased and split on ASCII whitespace. A non-blank text with fewer than ``width`` words
    yields one shingle.
    """
    words = EncodedWords.split(pc.ascii_lower(texts))
    vocabulary = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )[words.codes]
    lengths = np.diff(words.starts)
    counts = np.where(lengths > 0, np.maximum(lengths - width + 1, 1), 0)
    starts = concat_ranges(words.starts[:-1], counts)
    shingles = hasher.spans(
        hashes, starts, starts + np.repeat(np.minimum(lengths, width), counts)
    ).view(np.int64)

    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = mark_run_starts(shingles)
    is_first[offsets[:-1][counts > 0]] = True
    return shingles[is_first], lengths_to_offsets(is_first)[offsets]


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _compute_shingle_stats(texts: DataFrame, width: int) -> DataFrame:
    """Return a row per document with its set's ``size`` and ``digest``, and one per common ``shingle`` in a slice."""
    column_types = dict.fromkeys(
        ["doc_id", "version", "size", "shingle", "holders"], pa.int64()
    ) | {"digest": pa.binary()}

    def build_batch(num_rows: int, **columns: object) -> pa.RecordBatch:
        return pa.record_batch(
            [columns.get(name, pa.nulls(num_rows)) for name in column_types],
            schema=pa.schema(column_types),
        )

    def compute_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RollingHash()
        for batch in split_batches(batches):
            shingles, offsets = compute_shingle_sets(batch["text"], width, hasher)
            digests = [
                xxhash.xxh3_128_digest(shingles[start:end])
                for start, end in pairwise(offsets.tolist())
            ]
            keys = {"doc_id": batch["doc_id"], "version": batch["version"]}
            yield build_batch(len(batch), **keys, size=np.diff(offsets), digest=digests)
            distinct_shingles, doc_counts = np.unique(shingles, return_counts=True)
            is_common = doc_counts >= COMMON_IN_SLICE
            yield build_batch(
                is_common.sum(),
                shingle=distinct_shingles[is_common],
                holders=doc_counts[is_common],
            )

    schema = "doc_id BIGINT, version BIGINT, size BIGINT, shingle BIGINT, holders BIGINT, digest BINARY"
    return map_texts(texts, compute_stats, schema)


def _broadcast_common_shingles(stats: DataFrame) -> Broadcast:
    """Broadcast the top ``MAX_COMMON`` common shingles by ascending frequency. All others are counted in buckets."""
    totals = (
        stats.where("shingle IS NOT NULL")
        .groupBy("shingle")
        .agg(F.sum("holders").alias("holders"))
    )
    most_common = (
        totals.orderBy(F.desc("holders"), "shingle").limit(MAX_COMMON).toArrow()
    )
    sorted_shingles = most_common.sort_by(
        [("holders", "ascending"), ("shingle", "ascending")]
    )
    return stats.sparkSession.sparkContext.broadcast(
        sorted_shingles["shingle"].to_numpy()
    )


def _assign_buckets(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    return splitmix64(keys.view(np.uint64)) % np.uint64(num_buckets)


def _find_shared_shingles(
    texts: DataFrame, width: int, common_shingles: Broadcast, num_buckets: int
) -> DataFrame:
    """Return packed ``doc_ids``, ``shingles`` and frequency ``ranks`` of shared shingles, bucketed by document id."""

    def bucket_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RollingHash()
        common_index = pd.Index(common_shingles.value)
        for batch in split_batches(batches):
            batch = batch.take(np.unique(batch["doc_id"], return_index=True)[1])
            shingles, offsets = compute_shingle_sets(batch["text"], width, hasher)
            doc_ids = np.repeat(batch["doc_id"].to_numpy(), np.diff(offsets))
            bucket_keys = np.where(
                common_index.get_indexer(shingles) >= 0, doc_ids, shingles
            )
            yield pack_by_bucket(
                _assign_buckets(bucket_keys, num_buckets),
                doc_ids=doc_ids,
                shingles=shingles,
            )

    def rank_shingles(table: pa.Table) -> pa.Table:
        doc_ids = unpack_column(table, "doc_ids", np.int64)
        shingles = unpack_column(table, "shingles", np.int64)
        codes, distinct_shingles = pd.factorize(shingles)
        common_positions = pd.Index(common_shingles.value).get_indexer(
            distinct_shingles
        )
        ranks = np.where(
            common_positions >= 0, _COMMON_RANK + common_positions, np.bincount(codes)
        ).astype(np.int32)[codes]
        is_shared = ranks > 1
        columns = {
            "doc_ids": doc_ids[is_shared],
            "shingles": shingles[is_shared],
            "ranks": ranks[is_shared],
        }
        return pa.Table.from_batches(
            [
                pack_by_bucket(
                    _assign_buckets(doc_ids[is_shared], num_buckets), **columns
                )
            ]
        )

    packed_schema = "bucket BIGINT, doc_ids BINARY, shingles BINARY"
    return (
        map_texts(texts, bucket_shingles, packed_schema)
        .groupBy("bucket")
        .applyInArrow(rank_shingles, f"{packed_schema}, ranks BINARY")
    )


def _build_prefix_profiles(
    shared_shingles: DataFrame,
    documents: DataFrame,
    threshold: Fraction,
    num_buckets: int,
) -> DataFrame:
    """Build each document's profile for prefix filtering.

    Under any global ordering, similar sets share one of their first ``size - ceil(threshold * size) + 1`` shingles.
    Unique shingles sort first, so a document with at least that many cannot match any other and is pruned here.
    """

    def bucket_set_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy()
            yield pack_by_bucket(
                _assign_buckets(doc_ids, num_buckets),
                doc_ids=doc_ids,
                sizes=batch["size"].to_numpy(),
            )

    def build_profiles(shingle_table: pa.Table, size_table: pa.Table) -> pa.Table:
        doc_ids = unpack_column(shingle_table, "doc_ids", np.int64)
        shingles = unpack_column(shingle_table, "shingles", np.int64)
        order = np.lexsort(
            (shingles, unpack_column(shingle_table, "ranks", np.int32), doc_ids)
        )
        order = order[
            mark_run_starts(doc_ids[order]) | mark_run_starts(shingles[order])
        ]
        shingles = shingles[order]
        doc_ids, starts, counts = np.unique(
            doc_ids[order], return_index=True, return_counts=True
        )
        sizes = unpack_column(size_table, "sizes", np.int64)[
            pd.Index(unpack_column(size_table, "doc_ids", np.int64)).get_indexer(
                doc_ids
            )
        ]
        min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
        is_candidate = counts >= min_overlap
        starts, counts, prefix_lengths = (
            starts[is_candidate],
            counts[is_candidate],
            (counts - min_overlap + 1)[is_candidate],
        )
        return pa.table(
            {
                "doc_id": doc_ids[is_candidate],
                "size": sizes[is_candidate],
                "shared": to_arrow_list(
                    shingles[concat_ranges(starts, counts)], lengths_to_offsets(counts)
                ),
                "prefix": to_arrow_list(
                    shingles[concat_ranges(starts, prefix_lengths)],
                    lengths_to_offsets(prefix_lengths),
                ),
            }
        )

    sizes = documents.select("doc_id", "size").mapInArrow(
        bucket_set_sizes, "bucket BIGINT, doc_ids BINARY, sizes BINARY"
    )
    schema = "doc_id BIGINT, size BIGINT, shared ARRAY<BIGINT>, prefix ARRAY<BIGINT>"
    return (
        shared_shingles.groupBy("bucket")
        .cogroup(sizes.groupBy("bucket"))
        .applyInArrow(build_profiles, schema)
    )
