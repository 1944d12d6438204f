"""Streaming tables updated incrementally from the ledgers: request status, reconciliation and hourly failures.

Late ledger rows must not be dropped, so a watermark cannot be used. Instead, each micro-batch stores only its own
partial aggregates, one row per key. These are merged on read with order-independent functions (min, max or sum), and
small segments are compacted on disk as they accumulate. The cost of a micro-batch therefore depends on its own size,
not on the size of the table.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from functools import cached_property
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedwright import schemas
from feedwright.functions.text import normalize_name, check_status
from feedwright.functions.times import truncate_to_hour
from feedwright.operators.audit import values_match
from feedwright.operators.status import is_terminal_status, status_sort_key
from feedwright.sinks.ledger import Ledger
from feedwright.sinks.segments import SegmentedTable
from feedwright.site import Site
from feedwright.streaming.batches import (
    MAX_FILES_PER_BATCH,
    MicroBatch,
    start_foreach_batch,
)


@dataclass(frozen=True)
class LiveTable(ABC):
    """A materialized table updated incrementally from a stream of ledger rows."""

    site: Site
    max_files: int = MAX_FILES_PER_BATCH

    name: ClassVar[str]

    @property
    @abstractmethod
    def ledger(self) -> Ledger:
        """The source ledger."""

    @abstractmethod
    def contribution(self, df: DataFrame) -> DataFrame:
        """Transform ledger rows into input for ``merge``."""

    @abstractmethod
    def merge(self, df: DataFrame) -> DataFrame:
        """Aggregate ``contribution`` output and stored rows into one row per key."""

    def events(self) -> DataFrame:
        """Return the ledger rows as a streaming DataFrame."""
        return self.ledger.stream(self.max_files)

    def start(self, every: str | None = None) -> StreamingQuery:
        return start_foreach_batch(
            self.events(), self._folder("checkpoint"), self.update, every
        )

    def catch_up(self) -> DataFrame:
        """Process all new ledger rows and return the updated table."""
        self.start().awaitTermination()
        return self.read()

    def read(self) -> DataFrame:
        return self.merge(self._table.read())

    def update(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        """Apply a micro-batch to the table. A replayed batch goes to the noop sink, only to restore streaming state."""
        if self._table.has(batch.number):
            batch_df.write.format("noop").mode("append").save()
        else:
            self._table.append(
                self.merge(self.contribution(batch_df)), batch.number, self.merge
            )

    @cached_property
    def _table(self) -> SegmentedTable:
        schema = self.merge(self.contribution(self.ledger.read())).schema
        return SegmentedTable(self.site.spark, self._folder("table"), schema)

    def _folder(self, subfolder: str) -> str:
        return self.site.folder("streams", self.name, subfolder)


class RequestStatusTable(LiveTable):
    """Tracks each request's current ``status`` and its timestamp, when it was first seen, and whether it finished."""

    name = "request_status"

    @property
    def ledger(self) -> Ledger:
        return self.site.status

    def contribution(self, df: DataFrame) -> DataFrame:
        timestamp_exprs = (
            "rec_insert_date AS status_at",
            "rec_insert_date AS first_seen_at",
        )
        return df.where("refid IS NOT NULL").selectExpr(
            "refid", "status", *timestamp_exprs
        )

    def merge(self, df: DataFrame) -> DataFrame:
        return (
            df.groupBy("refid")
            .agg(
                F.max(status_sort_key("status_at")).alias("last"),
                F.expr("min(first_seen_at) AS first_seen_at"),
            )
            .selectExpr("refid", "last.status", "last.at AS status_at", "first_seen_at")
            .withColumn("finished", is_terminal_status("status"))
        )


class ReconciliationTable(LiveTable):
    """Tracks each request's latest file and table record counts, their timestamps, and whether the counts match."""

    name = "reconciliation"
    sides: ClassVar[dict[str, str]] = {
        "source": schemas.FILE_RECORDS,
        "target": schemas.TABLE_RECORDS,
    }

    @property
    def ledger(self) -> Ledger:
        return self.site.metrics

    def contribution(self, df: DataFrame) -> DataFrame:
        columns = (
            f"CASE WHEN chk_type = '{chk_type}' THEN {column} END AS {side}_{suffix}"
            for side, chk_type in self.sides.items()
            for column, suffix in (("chk_value", "value"), ("rec_insert_date", "at"))
        )
        return df.where(F.col("chk_type").isin(*self.sides.values())).selectExpr(
            "refid", *columns
        )

    def merge(self, df: DataFrame) -> DataFrame:
        latest_exprs = (
            F.expr(f"max(struct({side}_at, {side}_value)) AS {side}")
            for side in self.sides
        )
        is_waiting = F.expr("source_at IS NULL OR target_at IS NULL")
        status = F.when(is_waiting, "Waiting").otherwise(
            check_status(values_match("source_value", "target_value"))
        )
        merged_df = (
            df.groupBy("refid")
            .agg(*latest_exprs)
            .select("refid", "source.*", "target.*")
        )
        return merged_df.withColumns(
            {"status": status, "measured_at": F.greatest("source_at", "target_at")}
        )


class HourlyFailuresTable(LiveTable):
    """Counts started, completed and failed loads per dataset and hour. Duplicate ledger rows are counted once.

    Stateful deduplication makes the counts additive across micro-batches. The state holds one small entry per
    event; for a large ledger, use the RocksDB state store, which keeps it on disk.
    """

    name = "hourly_failures"
    counted: ClassVar[dict[str, tuple[str, ...]]] = {
        "started": (schemas.LOAD_STARTED,),
        "completed": (schemas.COMPLETED,),
        "failed": (schemas.FAILED, schemas.INVALID_PRIORITY),
    }

    @property
    def ledger(self) -> Ledger:
        return self.site.status

    def events(self) -> DataFrame:
        normalized_df = (
            super()
            .events()
            .where("refid IS NOT NULL")
            .withColumn("dataset_id", normalize_name("dataset_id"))
        )
        return normalized_df.drop("table_name").dropDuplicates()

    def contribution(self, df: DataFrame) -> DataFrame:
        count_exprs = (
            F.count_if(F.col("status").isin(*statuses)).alias(name)
            for name, statuses in self.counted.items()
        )
        hour = truncate_to_hour("rec_insert_date").alias("hour_start")
        return df.groupBy(F.col("dataset_id").alias("dataset"), hour).agg(*count_exprs)

    def merge(self, df: DataFrame) -> DataFrame:
        return df.groupBy("dataset", "hour_start").agg(
            *(F.sum(name).alias(name) for name in self.counted)
        )
