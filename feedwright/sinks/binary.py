"""Writer for mainframe-style binary files, in which records are concatenated without delimiters."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright import storage
from feedwright.task_files import write_task_files


def write_records(records: DataFrame, folder: str) -> int:
    """Write the non-null binary column ``record`` to a new ``folder`` and return the record count.

    Spark has no built-in writer for undelimited records. Each task writes one file, named after the task,
    preserving row order.
    """
    spark = records.sparkSession
    with storage.created_atomically(spark, folder) as staging_dir:
        storage.make_folder(spark, staging_dir)
        uri = storage.as_uri(spark, staging_dir)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            record_counts = [0]

            def iter_buffers() -> Iterator[pa.Buffer]:
                for batch in batches:
                    column = batch.column(0).cast(pa.large_binary())
                    _, offsets, data = column.buffers()
                    bounds = np.frombuffer(offsets, np.int64)[
                        column.offset : column.offset + len(column) + 1
                    ]
                    record_counts.append(len(column))
                    yield data[bounds[0] : bounds[-1]]

            write_task_files(uri, [iter_buffers()], ".dat")
            yield pa.record_batch({"records": [sum(record_counts)]})

        counts_df = records.select("record").mapInArrow(
            write_partition, "records BIGINT"
        )
        return counts_df.agg(F.sum("records")).first()[0] or 0
