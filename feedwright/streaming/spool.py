"""Collects files from a spool folder into rolling text files."""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedwright import storage
from feedwright.scale.lookup import CheckpointedTable
from feedwright.sinks.text import RolloverPolicy, write_rolled
from feedwright.sources.listing import list_files
from feedwright.sources.tables import UNLIMITED_FILE_AGE, create_inline_table
from feedwright.sources.text_files import read_lines
from feedwright.streaming.batches import (
    MAX_FILES_PER_BATCH,
    MicroBatch,
    start_foreach_batch,
    with_heartbeat,
)
from feedwright.task_files import iter_files, resolve_filesystem

LARGE_ROLLOVER_POLICY = RolloverPolicy(max_bytes=256 * 2**20, max_lines=50_000_000)
SMALL_ROLLOVER_POLICY = RolloverPolicy(max_bytes=512 * 2**10)

_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)


@dataclass(frozen=True)
class SpoolCollector:
    """Copies every line of every file in ``spool`` to ``output``, byte for byte and exactly once.

    Each file is first moved to the ``claimed`` subfolder with a unique prefix, so file names can start with any
    character and can be reused. Each micro-batch of claimed files is written atomically to one subfolder of ``output``.
    The source files, including empty ones, are then moved to ``archive`` (by default the ``completed`` subfolder).
    """

    spark: SparkSession
    spool: str
    output: str
    checkpoint: str
    roll: RolloverPolicy = LARGE_ROLLOVER_POLICY
    archive: str | None = None
    max_files: int = MAX_FILES_PER_BATCH

    def start(self, every: str | None = None) -> StreamingQuery:
        def process_batch(files: DataFrame, batch: MicroBatch) -> None:
            self._copy(files, batch)
            if every:
                self._claim()

        self._claim()
        reader = self.spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
        reader = reader.options(
            maxFilesPerTrigger=self.max_files, maxFileAge=UNLIMITED_FILE_AGE
        )
        files = reader.load(storage.escape_glob(self._claimed)).select(
            "_metadata.file_path", "length"
        )
        return start_foreach_batch(
            with_heartbeat(files), self.checkpoint, process_batch, every
        )

    def collected(self) -> DataFrame:
        """Return every ``line`` written so far, with its ``out_file`` path relative to ``output``."""
        storage.make_folder(self.spark, self.output)
        files = CheckpointedTable.of(
            list_files(self.spark, self.output), total="coalesce(sum(size_bytes), 0)"
        )
        lines = read_lines(files.frame, files.facts["total"], verbatim=True)
        return lines.selectExpr("substring_index(path, '/', -2) AS out_file", "line")

    @property
    def _claimed(self) -> str:
        return f"{self.spool}/claimed"

    def _claim(self) -> None:
        """Claim new files. Empty files are archived immediately because Spark's stream emits no rows for them."""
        storage.make_folder(self.spark, self._claimed)
        new_files = [
            file
            for _, file in iter_files(
                storage.as_uri(self.spark, self.spool), at_any_depth=False
            )
        ]
        prefix = f"{storage.generate_unique_name()}-"
        self._move(
            [file.path for file in new_files if file.size], self._claimed, prefix
        )
        self._move(
            [file.path for file in new_files if not file.size],
            self._archived("empty"),
            prefix,
        )

    def _copy(self, files: DataFrame, batch: MicroBatch) -> None:
        """Copy and archive a micro-batch of at most ``max_files`` files. A replay omits files already archived."""
        claimed_files = files.coalesce(1).collect()
        folder = f"{self.output}/batch={batch.name}"
        if claimed_files and not storage.exists(self.spark, folder):
            claimed_df = create_inline_table(
                self.spark, claimed_files, "path STRING, size_bytes BIGINT"
            )
            write_rolled(
                read_lines(
                    claimed_df, sum(size for _, size in claimed_files), verbatim=True
                ),
                folder,
                self.roll,
            )
        self._move(
            [resolve_filesystem(uri)[1] for uri, _ in claimed_files],
            self._archived(f"batch={batch.name}"),
        )

    def _archived(self, subfolder: str) -> str:
        return f"{self.archive or self.spool + '/completed'}/{subfolder}"

    def _move(self, paths: list[str], folder: str, prefix: str = "") -> None:
        if paths:
            filesystem, target = resolve_filesystem(storage.as_uri(self.spark, folder))
            filesystem.create_dir(target)
            for path in paths:
                filesystem.move(path, f"{target}/{prefix}{posixpath.basename(path)}")
