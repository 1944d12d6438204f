"""Shared helpers for starting streaming queries."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

MAX_FILES_PER_BATCH = 1000


class MicroBatch(NamedTuple):
    """A micro-batch's ID within its query (``number``) and globally unique ``name``. Both are stable across replays."""

    number: int
    name: str


def start_foreach_batch(
    stream: DataFrame,
    checkpoint_path: str,
    process_batch: Callable[[DataFrame, MicroBatch], object],
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls ``process_batch`` on each micro-batch.

    The query stops after processing all available data, unless ``every`` sets a trigger interval, e.g. ``"1 minute"``.
    """

    def dispatch_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(batch_df, MicroBatch(batch_id, f"{query_id}-{batch_id:010}"))

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.option("checkpointLocation", checkpoint_path)
        .foreachBatch(dispatch_batch)
        .trigger(**trigger)
        .start()
    )


def with_heartbeat(stream: DataFrame) -> DataFrame:
    """Force a micro-batch on every start and trigger interval, even without new data. No rows are added."""
    heartbeat_stream = stream.sparkSession.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    return stream.unionByName(
        heartbeat_stream.where("value < 0").select(), allowMissingColumns=True
    )
