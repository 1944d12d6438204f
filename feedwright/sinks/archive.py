"""Monthly archive of closed requests, with a snapshot of the remaining live rows for each archive run."""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from feedwright import schemas, storage
from feedwright.scale.concurrent import run_concurrently
from feedwright.sinks.ledger import Snapshot
from feedwright.sources.tables import create_empty_dataframe, union_all


@dataclass(frozen=True)
class Archive:
    """An archive of ``run=<number>`` folders, each with ``closed/<table>/month=<month>`` and ``live/<table>``.

    A run commits all tables with one atomic rename, so even after an interruption every row is either live or
    archived, and a request is never visible without its statuses. ``history`` is the path of another archive
    whose runs are included read-only.
    """

    spark: SparkSession
    folder: str
    history: str | None = None

    def snapshot(self, table: str) -> Snapshot | None:
        """Return the latest run's snapshot of a table's live rows, or None if the table was never archived."""
        compacted_parts = self._absorbed.get(table)
        return (
            None
            if compacted_parts is None
            else Snapshot(f"{self._runs[-1]}/live/{table}", frozenset(compacted_parts))
        )

    def read(self, table: str) -> DataFrame:
        """Read the archived rows of a table, including the ``month`` partition column."""
        schema = f"{schemas.TABLES[table]}, month DATE"
        folders = (storage.escape_glob(f"{run}/closed/{table}") for run in self._runs)
        return union_all(
            create_empty_dataframe(self.spark, schema),
            *map(self.spark.read.schema(schema).parquet, folders),
        )

    def unknown(self, requests: DataFrame) -> DataFrame:
        """Filter out archived requests, so that a resubmitted request is not treated as new."""
        return (
            requests.join(self.read("load_requests"), "unique_id", "left_anti")
            if self._runs
            else requests
        )

    def add_run(
        self,
        tables: Mapping[str, DataFrame],
        compacted_parts: Mapping[str, Collection[str]],
    ) -> None:
        """Archive rows with a non-null ``month``. The rest form the live snapshot that replaces ``compacted_parts``."""
        with storage.created_atomically(
            self.spark, f"{self.folder}/run={len(self._runs):06}"
        ) as staging_dir:

            def write_table(table: str, df: DataFrame) -> None:
                closed_df = df.where("month IS NOT NULL").hint("rebalance", "month")
                closed_df.write.partitionBy("month").parquet(
                    f"{staging_dir}/closed/{table}"
                )
                df.where("month IS NULL").drop("month").write.parquet(
                    f"{staging_dir}/live/{table}"
                )

            run_concurrently(
                self.spark,
                (partial(write_table, table, df) for table, df in tables.items()),
            )
            manifest = {
                table: sorted(parts) for table, parts in compacted_parts.items()
            }
            storage.write_text(
                self.spark, f"{staging_dir}/absorbed.json", json.dumps(manifest)
            )

    @cached_property
    def _runs(self) -> list[str]:
        folders = filter(None, (self.history, self.folder))
        return [
            run
            for folder in folders
            for run in storage.find(self.spark, folder, "run=*")
        ]

    @cached_property
    def _absorbed(self) -> dict[str, list[str]]:
        return (
            json.loads(storage.read_text(self.spark, f"{self._runs[-1]}/absorbed.json"))
            if self._runs
            else {}
        )
