"""Streaming ingestion of a feed's files into typed rows."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedwright.functions.sql import identifier, literal
from feedwright.operators.deliveries import Deliveries
from feedwright.plans.loader import build_curated_schema, get_data_column_types
from feedwright.scale.concurrent import run_concurrently
from feedwright.sinks.ledger import AppendOnlyTable
from feedwright.sinks.warehouse import escape_name
from feedwright.site import Site
from feedwright.sources.landing import IS_RECORD_SQL
from feedwright.sources.text_files import (
    FolderZone,
    find_hidden_files,
    number_lines,
    stream_text,
)
from feedwright.streaming.batches import (
    MAX_FILES_PER_BATCH,
    MicroBatch,
    start_foreach_batch,
)

log = logging.getLogger(__name__)

_READ_SETTING_COLUMNS = (
    "tableid",
    "file_kind",
    "separator_pattern",
    "header_count",
    "footer_count",
)


@dataclass(frozen=True)
class FileStreamIngestor:
    """Watches the folders of a curated table's current deliveries and appends each file's records exactly once.

    Rows keep their ``tableid`` and ``file_id``. Each folder has its own query and checkpoint, so deliveries
    can be added or removed between restarts. ``types`` overrides the declared column types.
    """

    site: Site
    table_name: str
    types: Mapping[str, str] = field(default_factory=dict)
    max_files: int = MAX_FILES_PER_BATCH

    def start(self, every: str | None = None) -> list[StreamingQuery]:
        if not isinstance(self.site.landing, FolderZone):
            raise TypeError("Only a landing zone of real folders can be followed.")
        current_deliveries = self._deliveries.current()
        start_tasks = (
            partial(
                self._follow,
                current_deliveries.of_targets([tableid]),
                self.table,
                every,
            )
            for tableid in current_deliveries.specs
        )
        return run_concurrently(self.site.spark, start_tasks)

    @cached_property
    def table(self) -> AppendOnlyTable:
        columns = {"tableid": "BIGINT", "file_id": "BIGINT", **self._column_types}
        schema = ", ".join(
            f"{identifier(name)} {sql_type}" for name, sql_type in columns.items()
        )
        return AppendOnlyTable(self.site.spark, self._folder("rows"), schema)

    @cached_property
    def _deliveries(self) -> Deliveries:
        return self.site.deliveries.with_types(self.table_name, self.types).of_table(
            self.table_name
        )

    @cached_property
    def _column_types(self) -> dict[str, str]:
        return get_data_column_types(
            build_curated_schema(
                self._deliveries.definitions.specs_named([self.table_name]).values()
            )
        )

    def _folder(self, *parts: str) -> str:
        return self.site.folder(
            "streams", "files", escape_name(self.table_name), *parts
        )

    def _follow(
        self, delivery: Deliveries, table: AppendOnlyTable, every: str | None
    ) -> StreamingQuery:
        zone = self.site.landing
        *settings, folder_hash = delivery.files.frame.select(
            *_READ_SETTING_COLUMNS, F.md5("folder")
        ).first()
        setting_exprs = [
            f"{literal(value)} AS {name}"
            for name, value in zip(_READ_SETTING_COLUMNS, settings)
        ]

        def append_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
            records = (
                number_lines(batch_df, zone.identify)
                .selectExpr("*", *setting_exprs)
                .where(IS_RECORD_SQL)
            )
            table.append(
                delivery.values(self._column_types, ["tableid", "file_id"], records),
                batch.name,
            )

        if hidden_file := find_hidden_files(delivery.files.frame).first():
            log.error(
                "A stream cannot see files named like %s; rename them or load their folder.",
                hidden_file.path,
            )
        (folder,) = zone.folder_paths(delivery.files.frame)
        lines = stream_text(self.site.spark, folder, self.max_files)
        (tableid,) = delivery.specs
        return start_foreach_batch(
            lines,
            self._folder("checkpoints", f"{tableid}-{folder_hash}"),
            append_batch,
            every,
        )
