"""Distributed file listing. Avoids Spark's file index, which skips names starting with an underscore or a dot."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.functions.sql import literal
from feedwright.scale.lookup import CheckpointedTable
from feedwright.storage import as_uri
from feedwright.task_files import iter_entries, fault_of, iter_files

FILES_PER_TASK = 64
_MAX_FILES_PER_TASK = 4096
_FOLDERS_PER_CORE = 8


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list the files under ``root``, including hidden files but not markers such as ``_SUCCESS``.

    ``folder`` is ``root`` as given, followed by any subfolders and a trailing slash; requests must use this form.
    ``file_id`` is a hash of ``path``, the file's URI. The driver traverses the tree breadth-first until there are
    enough folders for all cores, and executors list the rest.
    """
    root_uri = as_uri(spark, root).rstrip("/")
    num_cores = spark.sparkContext.defaultParallelism
    visited, pending = [], deque([root_uri])
    while 0 < len(pending) < _FOLDERS_PER_CORE * num_cores:
        visited.append(pending.popleft())
        pending.extend(
            uri for uri, entry in iter_entries(visited[-1]) if not entry.is_file
        )

    def list_partition_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        file_rows = (
            {
                "path": path,
                "size_bytes": file_info.size,
                "modified": file_info.mtime_ns // 10**6,
            }
            for batch in batches
            for folder in batch.to_pylist()
            for path, file_info in iter_files(folder["uri"], folder["deep"])
        )
        return map(pa.RecordBatch.from_pylist, map(list, batched(file_rows, 10_000)))

    folders = pa.table(
        {
            "uri": [*visited, *pending],
            "deep": [False] * len(visited) + [True] * len(pending),
        }
    )
    rel_path = f"substr(path, {len(root_uri) + 1})"
    return (
        spark.createDataFrame(folders)
        .repartition(len(folders) // _FOLDERS_PER_CORE + 1)
        .mapInArrow(
            list_partition_files, "path STRING, size_bytes BIGINT, modified BIGINT"
        )
        .selectExpr(
            "xxhash64(path) AS file_id",
            f"concat({literal(root.rstrip('/'))}, regexp_replace({_decode_uri_sql(rel_path)}, '[^/]*$', '')) AS folder",
            f"substring_index({_decode_uri_sql('path')}, '/', -1) AS file_name",
            "CAST(timestamp_millis(modified) AS TIMESTAMP_NTZ) AS modified_at",
            "path",
            "size_bytes",
        )
    )


def find_unreadable_files(files: CheckpointedTable) -> DataFrame:
    """Return the ``path`` and ``fault`` of each listed file that is missing, inaccessible or a corrupt gzip file."""

    @F.arrow_udf("STRING")
    def get_read_errors(paths: pa.Array, sizes: pa.Array) -> pa.Array:
        return pa.array(
            map(fault_of, paths.to_pylist(), sizes.to_pylist()), pa.string()
        )

    error_column = get_read_errors.asNondeterministic()("path", "size_bytes").alias(
        "fault"
    )
    return (
        repartition_files(files, "size_bytes")
        .select("path", error_column)
        .where("fault IS NOT NULL")
    )


def repartition_files(files: CheckpointedTable, *columns: str) -> DataFrame:
    """Select distinct ``path`` and ``columns``, and repartition to a few dozen files per task.

    Partitions get larger once there are enough tasks to use all cores.
    """
    num_files = files.facts["rows"]
    num_cores = files.frame.sparkSession.sparkContext.defaultParallelism
    files_per_task = min(
        _MAX_FILES_PER_TASK, max(FILES_PER_TASK, num_files // (2 * num_cores) + 1)
    )
    return files.distinct("path", *columns).frame.repartition(
        num_files // files_per_task + 1
    )


def _decode_uri_sql(uri: str) -> str:
    return f"url_decode(replace({uri}, '+', '%2B'))"
