"""Writers for uncompressed UTF-8 text files."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedwright import storage
from feedwright.task_files import write_task_files


@dataclass(frozen=True)
class RolloverPolicy:
    """Limits for output files: a file rolls over once it reaches ``max_bytes`` bytes or ``max_lines`` lines."""

    max_bytes: int
    max_lines: int | None = None


def write_lines(df: DataFrame, folder: str) -> DataFrame:
    """Write the ``line`` column to a new ``folder``, partitioned by the remaining columns.

    Returns the rows as read back from the files.
    """
    spark = df.sparkSession
    partition_columns = [column for column in df.columns if column != "line"]
    with storage.created_atomically(spark, folder) as staging_dir:
        df.write.partitionBy(*partition_columns).text(staging_dir, compression="none")
    if not storage.find(spark, folder, "[^_.]*"):
        return df.limit(0)
    return (
        spark.read.schema(df.schema)
        .text(storage.escape_glob(folder), lineSep="\n")
        .select(*df.columns)
    )


def write_rolled(lines: DataFrame, folder: str, policy: RolloverPolicy) -> None:
    """Write the ``line`` column to a new ``folder`` as ``.txt`` files that roll over by size and line count.

    Spark only supports rollover by line count. Here each task streams its lines to its own files, with no sort or
    shuffle. Files get their final names only after the task has written them all, so retries do not duplicate lines.
    """
    spark = lines.sparkSession
    max_bytes = policy.max_bytes
    max_lines = policy.max_lines or policy.max_bytes

    def iter_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, pa.Buffer]]:
        """Split each batch at rollover boundaries and yield ``(file_index, buffer)`` pairs."""
        file_index = file_bytes = file_lines = 0
        for batch in batches:
            column = batch.column(0).cast(pa.large_binary())
            _, offsets, data = column.buffers()
            bounds = np.frombuffer(offsets, np.int64)[
                column.offset : column.offset + len(column) + 1
            ]
            start = 0
            while start < len(column):
                size_limit_index = np.searchsorted(
                    bounds, bounds[start] + max_bytes - file_bytes
                )
                stop = min(
                    size_limit_index, start + max_lines - file_lines, len(column)
                )
                yield file_index, data[bounds[start] : bounds[stop]]
                file_bytes = file_bytes + bounds[stop] - bounds[start]
                file_lines = file_lines + stop - start
                if file_bytes >= max_bytes or file_lines >= max_lines:
                    file_index = file_index + 1
                    file_bytes = 0
                    file_lines = 0
                start = stop

    with storage.created_atomically(spark, folder) as staging_dir:
        storage.make_folder(spark, staging_dir)
        uri = storage.as_uri(spark, staging_dir)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunks_by_file = groupby(iter_chunks(batches), key=lambda chunk: chunk[0])
            write_task_files(
                uri,
                ((data for _, data in chunks) for _, chunks in chunks_by_file),
                ".txt",
            )
            yield from ()

        terminated_lines = lines.selectExpr("concat(binary(line), X'0A') AS line")
        terminated_lines.mapInArrow(write_partition, "nothing INT").write.format(
            "noop"
        ).mode("append").save()
