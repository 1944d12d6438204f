"""Build a global index of a crawl's captures, ordered by URL key and time, using an external merge sort.

Each task sorts its captures into a run, which is checkpointed. The runs are then range-partitioned into shards of
bounded size, and each shard merges its segment of every run with a loser tree (Knuth, TAOCP 5.4.1). Partitioning
uses the full sort key, so the history of a frequently captured URL can span multiple shards.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from math import ceil
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwright.llm.batches import mark_run_starts
from feedwright.llm.urls import to_surt_key
from feedwright.scale.lookup import (
    CheckpointedTable,
    checkpoint_dataframe,
    checkpoint_with_metrics,
)

Item = TypeVar("Item")


def build_capture_index(
    captures: DataFrame, captures_per_shard: int = 200_000
) -> DataFrame:
    """Return every row of ``captures`` with its ``url_key``, its global ``position`` (consecutive from 0), and its
    ``capture_number`` within that key (from 1). Existing columns with these names are replaced.

    ``captures`` needs ``url``, ``captured_at``, ``path`` and ``offset``, as returned by ``read_archives``; drop the
    payloads first. Ties on time are broken by path and offset, nulls sort first, and duplicate rows are kept. The
    output partitions are in index order, so writing the result produces sorted files.
    """
    captures = captures.drop("url_key", "position", "capture_number")
    min_bigint = F.lit(-(2**63))
    sort_key = {
        "url_key": to_surt_key("url"),
        "time": F.coalesce(
            F.unix_micros(F.col("captured_at").cast("timestamp")), min_bigint
        ),
        "path": F.coalesce("path", F.lit("")),
        "offset": F.coalesce("offset", min_bigint),
    }
    sort_columns = list(sort_key)
    keyed_df = captures.select(
        *(value.alias(name) for name, value in sort_key.items()),
        F.struct("*").alias("capture"),
    )
    runs_df, metrics = checkpoint_with_metrics(
        keyed_df.sortWithinPartitions(sort_columns), rows="count(*)"
    )
    num_shards = max(
        ceil(metrics["rows"] / captures_per_shard),
        captures.sparkSession.sparkContext.defaultParallelism,
    )

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (input_batches := list(batches)):
            return
        table = pa.Table.from_batches(input_batches)
        keys = list(
            zip(*(table[name].to_pylist() for name in sort_columns), range(len(table)))
        )
        # Sorted segments arrive intact but in any order, so a new run starts wherever the key decreases.
        boundaries = [
            0,
            *(row for row in range(1, len(keys)) if keys[row] < keys[row - 1]),
            len(keys),
        ]
        merged = table.take(
            [
                key[-1]
                for key in merge_sorted_runs(
                    [keys[start:end] for start, end in pairwise(boundaries)]
                )
            ]
        )
        rank = np.arange(len(merged))
        url_key_starts = np.maximum.accumulate(
            rank * mark_run_starts(merged["url_key"].to_numpy())
        )
        shard = np.full(len(merged), TaskContext.get().partitionId())
        columns = {
            "url_key": merged["url_key"],
            "capture": merged["capture"],
            "shard": shard,
            "rank": rank,
        }
        yield from pa.table(columns | {"earlier": rank - url_key_starts}).to_batches(
            10_000
        )

    bigint_columns = (
        F.lit(None).cast("bigint").alias(name) for name in ("shard", "rank", "earlier")
    )
    schema = runs_df.select("url_key", "capture", *bigint_columns).schema
    index_df = checkpoint_dataframe(
        runs_df.repartitionByRange(num_shards, *sort_columns).mapInArrow(
            merge_partition, schema
        )
    )
    return (
        _compute_shard_offsets(index_df)
        .attach(index_df, ["shard"], spread_by=["rank"])
        .selectExpr(
            "capture.*",
            "url_key",
            "captures_before + rank AS position",
            "earlier + 1 + if(earlier = rank, history_before, 0) AS capture_number",
        )
    )


def merge_sorted_runs(runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """K-way merge sorted ``runs`` with a loser tree, using one comparison per tree level for each item.

    Each internal node stores the run that lost the comparison there. When the winning run advances, only the
    comparisons on its path to the root are replayed. Items must not be None.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]
    num_runs = len(iterators)

    def sorts_before(run: int, other: int) -> bool:
        return heads[other] is None or (
            heads[run] is not None and heads[run] < heads[other]
        )

    winners = [0] * num_runs + list(range(num_runs))
    losers = [0] * num_runs
    for node in range(num_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if sorts_before(right, left) else (left, right)
        )
    winner = winners[1] if num_runs else None
    while winner is not None and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = (winner + num_runs) // 2
        while node:
            if sorts_before(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2


def _compute_shard_offsets(index_df: DataFrame) -> CheckpointedTable:
    """For each shard, count the captures in preceding shards, both in total and for the shard's first URL key."""
    shard_stats_df = index_df.groupBy("shard").agg(
        F.count("*").alias("captures"),
        F.min("url_key").alias("first_key"),
        F.max("url_key").alias("last_key"),
        F.expr("max_by(earlier, rank) + 1 AS of_last_key"),
    )
    shard_window = Window.orderBy("shard")
    running_key_count = F.sum("of_last_key").over(
        Window.partitionBy("last_key").orderBy("shard")
    )
    continues_previous_key = F.lag("last_key").over(shard_window) == F.col("first_key")
    return CheckpointedTable.of(
        shard_stats_df.withColumn("history", running_key_count).select(
            "shard",
            (F.sum("captures").over(shard_window) - F.col("captures")).alias(
                "captures_before"
            ),
            F.when(continues_previous_key, F.lag("history").over(shard_window))
            .otherwise(0)
            .alias("history_before"),
        )
    )
