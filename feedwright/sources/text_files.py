"""A folder-based landing zone for text files, on any file system and with any compression codec Spark supports."""

from __future__ import annotations

import codecs
import io
from collections.abc import Callable, Collection, Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import islice
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from feedwright.functions.sql import literal, in_list_sql
from feedwright.scale.concurrent import run_concurrently
from feedwright.scale.lookup import CheckpointedTable
from feedwright.session import scan_with_settings
from feedwright.sources.landing import IS_RECORD_SQL, LandingZone
from feedwright.sources.listing import (
    FILES_PER_TASK,
    find_unreadable_files,
    repartition_files,
    list_files,
)
from feedwright.sources.tables import (
    UNLIMITED_FILE_AGE,
    create_empty_dataframe,
    prevent_auto_broadcast,
    compute_split_size,
    union_all,
)
from feedwright.storage import escape_glob, exists
from feedwright.task_files import (
    COMPRESSED_FILE_PATTERN,
    HADOOP_COMPRESSED_FILE_PATTERN,
    read_line_blocks,
    resolve_filesystem,
)

_SCAN_COLUMNS = (
    "_metadata.file_path AS path",
    "_metadata.file_block_start AS split",
    "value AS line",
)
_PATH_HASH_SQL = "xxhash64(path) AS path_hash"
_OPEN_COST_BYTES = 16 * 2**10
_STREAM_OPEN_COST_BYTES = 64 * 2**10
_PARENT_FOLDER_SQL = "regexp_replace(path, '/[^/]*$', '')"
# Spark's scans skip names that start with a dot, or with an underscore unless they contain an equals sign.
_IS_HIDDEN_FILE_SQL = r"(path RLIKE r'/(\.[^/]*|_[^/=]*)$')"


@dataclass(frozen=True)
class FolderZone(LandingZone):
    """A landing zone backed by folders of text files.

    ``files`` comes from ``list_files`` or an inventory table, and includes ``path`` and ``size_bytes``.
    Paths in ``avoided`` are never opened. ``counted_scans`` maps previously counted folders to their numbered lines.
    """

    files: DataFrame
    avoided: frozenset[str] = frozenset()
    counted_scans: Mapping[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def under(cls, spark: SparkSession, root: str) -> FolderZone:
        return cls(CheckpointedTable.of(list_files(spark, root)).frame)

    def sizes(self) -> DataFrame:
        return self.files

    def line_counts(self, selected_files: DataFrame) -> DataFrame:
        resolved_files = self._located(selected_files)
        counts = (
            self._scan(resolved_files, _plan_folder_scans(resolved_files))
            .groupBy("path")
            .agg(F.expr("count(*) AS line_count"))
        )
        return resolved_files.join(
            _checkpoint_and_verify_counts(counts, resolved_files).frame, "path", "left"
        ).fillna({"line_count": 0})

    def first_lines(self, selected_files: DataFrame, num_lines: int = 1) -> DataFrame:
        """Read the first ``num_lines`` lines of each file, falling back to a full scan if any needs a Hadoop codec."""
        files = CheckpointedTable.of(
            self._located(selected_files),
            need_scan=f"bool_or(path RLIKE {literal(HADOOP_COMPRESSED_FILE_PATTERN)})",
        )
        if files.facts["need_scan"]:
            return self.numbered_lines(files).where(f"line_no <= {num_lines}")
        return files.attach(
            _read_first_lines(files, num_lines), ["path"], spread_by=["path"]
        )

    def lines(self, selected_files: CheckpointedTable) -> DataFrame:
        return self.numbered_lines(selected_files).drop("line_no", "line_count")

    def numbered_lines(self, selected_files: CheckpointedTable) -> DataFrame:
        resolved_files = self._measured(selected_files)
        scan_plans = _plan_folder_scans(resolved_files.frame)
        if scan_plans and all(plan.folder in self.counted_scans for plan in scan_plans):
            scans = (self.counted_scans[plan.folder] for plan in scan_plans)
            lines = union_all(*{id(scan): scan for scan in scans}.values())
        else:
            lines = self._numbered(resolved_files.frame, scan_plans)
        settings = resolved_files.narrow("* EXCEPT (path, size_bytes)", _PATH_HASH_SQL)
        return settings.attach(lines, ["path_hash"], spread_by=["line_no"]).drop(
            "path_hash"
        )

    def records(self, selected_files: CheckpointedTable) -> DataFrame:
        return (
            self.numbered_lines(selected_files)
            .where(IS_RECORD_SQL)
            .drop("line_no", "line_count")
        )

    def with_line_numbers(
        self, lines: DataFrame, selected_files: CheckpointedTable
    ) -> DataFrame:
        return lines.withColumn("line_no", F.col("line_pos"))

    def counted(
        self, selected_files: DataFrame, individually_read_files: DataFrame
    ) -> FolderZone:
        resolved_files = self._located(selected_files)
        individual_folders = {
            plan.folder
            for plan in _plan_folder_scans(self._located(individually_read_files))
        }
        scan_plans = _plan_folder_scans(resolved_files)
        groups = [[plan] for plan in scan_plans if plan.folder in individual_folders]
        groups += filter(
            None,
            [[plan for plan in scan_plans if plan.folder not in individual_folders]],
        )
        scans = run_concurrently(
            selected_files.sparkSession,
            (partial(self._numbered, resolved_files, group) for group in groups),
        )
        scans_by_folder = {
            plan.folder: scan for group, scan in zip(groups, scans) for plan in group
        }
        return replace(self, counted_scans=scans_by_folder)

    def without_unreadable(
        self, selected_files: CheckpointedTable
    ) -> tuple[FolderZone, DataFrame]:
        resolved_files = self._measured(selected_files)
        read_errors = CheckpointedTable.of(
            find_unreadable_files(resolved_files), paths="collect_set(path)"
        )
        unreadable_files = read_errors.attach(
            resolved_files.frame, ["path"], spread_by=["path"]
        )
        zone = replace(self, avoided=self.avoided.union(read_errors.facts["paths"]))
        return zone, (
            unreadable_files if read_errors.facts["rows"] else unreadable_files.limit(0)
        )

    def folder_paths(self, selected_files: DataFrame) -> list[str]:
        """Return the distinct parent folders of the selected files."""
        return [
            unquote(plan.folder)
            for plan in _plan_folder_scans(self._located(selected_files))
        ]

    def identify(self, rows: DataFrame) -> CheckpointedTable:
        """Add the ``file_id`` for each row's ``path``, including files that arrived after the listing was taken."""
        joined_df = rows.join(self.files.select("path", "file_id"), "path", "left")
        return CheckpointedTable.of(
            joined_df.withColumn("file_id", F.coalesce("file_id", F.xxhash64("path")))
        )

    def _located(self, selected_files: DataFrame) -> DataFrame:
        if {"path", "size_bytes"} <= set(selected_files.columns):
            return selected_files
        return selected_files.drop("path", "size_bytes").join(
            self.files.select("file_id", "path", "size_bytes"), "file_id"
        )

    def _measured(self, selected_files: CheckpointedTable) -> CheckpointedTable:
        resolved_files = self._located(selected_files.frame)
        return (
            selected_files
            if resolved_files is selected_files.frame
            else CheckpointedTable.of(resolved_files)
        )

    def _numbered(self, files: DataFrame, scan_plans: Collection[Row]) -> DataFrame:
        listed_files = files.where(
            in_list_sql(_PARENT_FOLDER_SQL, (plan.folder for plan in scan_plans))
        )
        return number_lines(
            self._scan(listed_files, scan_plans),
            lambda split_counts: _checkpoint_and_verify_counts(
                split_counts, listed_files
            ),
        )

    def _scan(self, files: DataFrame, scan_plans: Collection[Row]) -> DataFrame:
        """Scan ``files`` into ``path``, ``split`` and ``line`` rows. May include other files in the same folders.

        The split size is set explicitly. The default depends on the number of live executors, so it could differ
        between passes, and many small files would inflate it until a single task reads an entire large file.
        Small files are bin-packed by size, so additional files fill existing partitions before creating new ones.
        """
        spark = files.sparkSession
        split_bytes = compute_split_size(
            spark,
            sum(plan.bytes + plan.files * _OPEN_COST_BYTES for plan in scan_plans),
        )
        split_conf = {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.openCostInBytes": min(
                _OPEN_COST_BYTES, split_bytes // FILES_PER_TASK
            ),
            "spark.sql.files.minPartitionNum": 1,
        }
        if paths := [
            escape_glob(unquote(plan.opened)) for plan in scan_plans if plan.opened
        ]:
            lines = scan_with_settings(
                spark,
                split_conf,
                lambda session: session.read.text(paths).selectExpr(*_SCAN_COLUMNS),
            )
            folders = {plan.folder for plan in scan_plans}
            excluded_paths = sorted(
                path for path in self.avoided if path.rpartition("/")[0] in folders
            )
            lines = lines.where(f"NOT {in_list_sql('path', excluded_paths)}")
        else:
            lines = create_empty_dataframe(
                spark, "path STRING, split BIGINT, line STRING"
            )
        if hidden_bytes := sum(plan.hidden_bytes for plan in scan_plans):
            hidden_files = (
                find_hidden_files(files).select("path", "size_bytes").distinct()
            )
            lines = lines.where(f"NOT {_IS_HIDDEN_FILE_SQL}").union(
                read_lines(hidden_files, hidden_bytes)
            )
        return lines


def read_lines(files: DataFrame, total_bytes: int, verbatim: bool = False) -> DataFrame:
    """Read files (``path``, ``size_bytes``) by byte range in Python tasks, returning ``path``, ``split`` and ``line``.

    Covers the cases Spark's text scan does not support: hidden files, and ``verbatim`` reads, which split only on LF
    and preserve the byte order mark. The same files always produce the same rows in the same partitions.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, start, stop in (
            split.values() for batch in batches for split in batch.to_pylist()
        ):
            for block_index, block in enumerate(read_line_blocks(path, start, stop)):
                if not verbatim:
                    block = (
                        block.removeprefix(codecs.BOM_UTF8)
                        if start == block_index == 0
                        else block
                    )
                    block = block.replace(b"\r\n", b"\n").replace(b"\r", b"\n")
                if block:
                    lines = pc.split_pattern(
                        pa.array([block.removesuffix(b"\n")]), "\n"
                    ).flatten()
                    metadata_columns = {
                        "path": pa.repeat(path, len(lines)),
                        "split": pa.repeat(start, len(lines)),
                    }
                    yield pa.record_batch({**metadata_columns, "line": lines})

    split_bytes = compute_split_size(files.sparkSession, total_bytes)
    split_size_sql = (
        f"if(path RLIKE {literal(COMPRESSED_FILE_PATTERN)}, size_bytes, {split_bytes})"
    )
    splits = (
        prevent_auto_broadcast(files.where("size_bytes > 0"))
        .selectExpr(
            "*", f"explode(sequence(0L, size_bytes - 1, {split_size_sql})) AS split"
        )
        .selectExpr(
            "path", "split", f"least(split + {split_size_sql}, size_bytes) AS stop"
        )
        .repartition(total_bytes // split_bytes + 1)
        .sortWithinPartitions("path", "split")
    )
    return splits.mapInArrow(
        read_partition, "path STRING, split BIGINT, line BINARY"
    ).withColumn("line", F.expr("string(line)"))


def stream_text(spark: SparkSession, folder: str, max_files: int) -> DataFrame:
    """Stream ``path``, ``split`` and ``line`` rows from ``folder``, up to ``max_files`` files per micro-batch."""

    def read_stream(session: SparkSession) -> DataFrame:
        reader = session.readStream.options(
            maxFilesPerTrigger=max_files, maxFileAge=UNLIMITED_FILE_AGE
        )
        return reader.text(escape_glob(folder)).selectExpr(*_SCAN_COLUMNS)

    return scan_with_settings(
        spark, {"spark.sql.files.openCostInBytes": _STREAM_OPEN_COST_BYTES}, read_stream
    )


def find_hidden_files(files: DataFrame) -> DataFrame:
    """Return the non-empty files that Spark's batch and streaming readers skip because of their names."""
    return files.where(f"size_bytes > 0 AND {_IS_HIDDEN_FILE_SQL}")


def number_lines(
    scan: DataFrame, checkpoint_counts: Callable[[DataFrame], CheckpointedTable]
) -> DataFrame:
    """Add ``line_no``, ``line_pos``, ``line_count`` and ``path_hash`` columns to a text scan.

    ``checkpoint_counts`` checkpoints the per-split line counts, and may join extra columns on ``path``.

    A task reads a split in order, so row ids are consecutive within it. The first pass counts the lines per split;
    later passes use cumulative sums of those counts to convert row ids to line numbers. The lines themselves are never
    shuffled or sorted. The job fails if two passes are inconsistent, e.g. because a file was rewritten between them.
    """
    lines = scan.selectExpr("*", "monotonically_increasing_id() AS row_id")
    split_counts = (
        lines.groupBy("path", "split")
        .agg(F.expr("min(row_id) AS first_id"), F.expr("count(*) AS split_lines"))
        .selectExpr(
            "*",
            _PATH_HASH_SQL,
            "sum(split_lines) OVER (PARTITION BY path ORDER BY split) - split_lines AS lines_before",
            "sum(split_lines) OVER (PARTITION BY path) AS line_count",
        )
    )
    bounds_sql = """CASE WHEN row_id >= first_id AND row_id < first_id + split_lines THEN true
                         ELSE raise_error(concat(path, ' changed while it was being read')) END"""
    line_no_sql = "lines_before + row_id - first_id + 1"
    return (
        checkpoint_counts(split_counts)
        .narrow("* EXCEPT (path)")
        .attach(
            lines.selectExpr("*", _PATH_HASH_SQL),
            ["path_hash", "split"],
            "left",
            spread_by=["split"],
        )
        .where(bounds_sql)
        .selectExpr(
            "* EXCEPT (path, split, row_id, first_id, split_lines, lines_before)",
            f"{line_no_sql} AS line_no",
            f"{line_no_sql} AS line_pos",
        )
    )


def _read_first_lines(files: CheckpointedTable, num_lines: int) -> DataFrame:
    """Read the first ``num_lines`` lines of each file, handling line endings and the byte order mark as Spark does."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
            filesystem, path = resolve_filesystem(uri)
            with io.TextIOWrapper(
                filesystem.open_input_stream(path), "utf-8-sig", errors="replace"
            ) as file:
                lines = enumerate(islice(file, num_lines), start=1)
                rows = [
                    {"path": uri, "line_no": line_no, "line": line.removesuffix("\n")}
                    for line_no, line in lines
                ]
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    first_lines = repartition_files(files.where("size_bytes > 0")).mapInArrow(
        read_partition, "path STRING, line_no BIGINT, line STRING"
    )
    return first_lines.selectExpr("path", "int(line_no) AS line_no", "line")


def _checkpoint_and_verify_counts(
    counts: DataFrame, listed_files: DataFrame
) -> CheckpointedTable:
    """Checkpoint line counts by ``path``, and raise if a listed file produced no lines because it no longer exists.

    Non-empty files rarely produce no lines, so their existence is checked one at a time.
    """
    expected_paths = listed_files.where("size_bytes > 0").select("path").distinct()
    checkpointed = CheckpointedTable.of(
        counts.join(expected_paths, "path", "full"),
        silent="count_if(line_count IS NULL)",
    )
    if checkpointed.facts["silent"]:
        for (path,) in (
            checkpointed.frame.where("line_count IS NULL")
            .select("path")
            .toLocalIterator()
        ):
            if not exists(counts.sparkSession, unquote(path)):
                raise FileNotFoundError(f"{path} is listed but was not found")
    return checkpointed


def _plan_folder_scans(files: DataFrame) -> list[Row]:
    """Return one row per ``folder`` with its selected ``files`` and ``bytes`` totals, the ``hidden_bytes`` Spark would
    skip, and the path to scan for visible files (``opened``), which is the file itself if there is only one.
    """
    visible_path_sql = f"if({_IS_HIDDEN_FILE_SQL}, NULL, path)"
    files_by_folder = files.selectExpr(
        "path", "size_bytes", f"{_PARENT_FOLDER_SQL} AS folder"
    ).groupBy("folder")
    return sorted(
        files_by_folder.agg(
            F.expr("count(*) AS files"),
            F.expr("sum(size_bytes) AS bytes"),
            F.expr(f"sum(if({_IS_HIDDEN_FILE_SQL}, size_bytes, 0)) AS hidden_bytes"),
            F.expr(
                f"if(min({visible_path_sql}) != max({visible_path_sql}), folder, min({visible_path_sql})) AS opened"
            ),
        ).collect()
    )
