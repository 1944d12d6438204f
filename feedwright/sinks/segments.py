"""A table that stores one small segment per micro-batch and compacts segments as they accumulate."""

from __future__ import annotations

import posixpath
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedwright import storage
from feedwright.sources.tables import create_empty_dataframe

MAX_SEGMENTS = 8


class Segment(NamedTuple):
    """A segment covering batch IDs ``first`` through ``last``. It supersedes any segment within that range."""

    first: int
    last: int


@dataclass
class SegmentedTable:
    """A table whose segments are written atomically to ``<first>-<last>`` subfolders.

    Superseded segments are deleted only if this instance wrote them, and not until the next compaction, so that
    in-flight reads can finish. A run therefore leaves at most a few stale segments, regardless of its batch count.
    """

    spark: SparkSession
    folder: str
    schema: StructType | str
    _written: set[Segment] = field(default_factory=set)

    def read(self) -> DataFrame:
        """Read all active segments."""
        return self._read(self._segments())

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has already been committed."""
        return any(segment.last >= batch_id for segment in self._segments())

    def append(
        self, rows: DataFrame, batch_id: int, merge: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Append a batch, then compact the newest segments with ``merge`` if there are more than ``MAX_SEGMENTS``.

        Compaction extends to an older segment only if it is no larger than the newer ones combined, which avoids
        rewriting a large table for small batches.
        """
        self._write(rows, Segment(batch_id, batch_id))
        if len(segments := self._segments()) > MAX_SEGMENTS:
            sizes = [
                storage.get_size_bytes(self.spark, self._path(segment))
                for segment in segments
            ]
            merge_start = len(segments) - 2
            while merge_start and sizes[merge_start - 1] <= sum(sizes[merge_start:]):
                merge_start -= 1
            self._supersede(
                merge(self._read(segments[merge_start:])),
                Segment(segments[merge_start].first, batch_id),
            )

    def replace(self, rows: DataFrame, batch_id: int) -> None:
        """Overwrite the entire table with ``rows`` as of a new batch."""
        self._supersede(rows, Segment(0, batch_id))

    def _supersede(self, rows: DataFrame, segment: Segment) -> None:
        stale_segments = self._written.difference(self._segments())
        self._write(rows, segment)
        for stale_segment in stale_segments:
            storage.remove_owned_folder(self.spark, self._path(stale_segment))
        self._written -= stale_segments

    def _write(self, rows: DataFrame, segment: Segment) -> None:
        with storage.created_atomically(self.spark, self._path(segment)) as staging_dir:
            rows.write.parquet(staging_dir)
        self._written.add(segment)

    def _segments(self) -> list[Segment]:
        names = map(
            posixpath.basename, storage.find(self.spark, self.folder, "[0-9]*-[0-9]*")
        )
        all_segments = (Segment(*map(int, name.split("-"))) for name in names)
        active_segments: list[Segment] = []
        for segment in sorted(
            all_segments, key=lambda segment: (segment.first, -segment.last)
        ):
            if not active_segments or segment.first > active_segments[-1].last:
                active_segments.append(segment)
        return active_segments

    def _path(self, segment: Segment) -> str:
        return f"{self.folder}/{segment.first:010}-{segment.last:010}"

    def _read(self, segments: list[Segment]) -> DataFrame:
        paths = [storage.escape_glob(self._path(segment)) for segment in segments]
        return (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else create_empty_dataframe(self.spark, self.schema)
        )
