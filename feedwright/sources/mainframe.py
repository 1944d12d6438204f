"""Read fixed-length mainframe records from binary files or from a table of file blocks.

Both sources only split the bytes into records. Decoding is handled by ``operators.mainframe``.
"""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.functions.sql import case_when_sql, literal
from feedwright.functions.text import normalize_name
from feedwright.scale.lookup import CheckpointedTable
from feedwright.scale.ordered import with_preceding_aggregates
from feedwright.sources.copybook import CopybookError, Layout
from feedwright.sources.listing import list_files
from feedwright.sources.tables import prevent_auto_broadcast, compute_split_size
from feedwright.task_files import resolve_filesystem

log = logging.getLogger(__name__)

READ_BYTES = 4 * 2**20
# Byte offsets are computed as cumulative sums over buckets of 2 ** 10 consecutive blocks.
BLOCK_RUN_BITS = (10,)


def get_feed_copybooks(table_defs: DataFrame) -> dict[str, str]:
    """Return each mainframe feed's copybook text, using the non-blank one with the lowest table ID per table name."""
    copybooks_df = (
        table_defs.where("trim(copybook) != ''")
        .coalesce(1)
        .groupBy(normalize_name("table_name"))
        .agg(F.min_by("copybook", "tableid"))
    )
    return dict(sorted(copybooks_df.collect()))


def parse_feed_layouts(copybooks: Mapping[str, str]) -> dict[str, Layout]:
    """Parse each feed's layout. If a copybook cannot be parsed, log an error and skip only that feed."""
    layouts = {}
    for feed, copybook in copybooks.items():
        try:
            layouts[feed] = Layout.from_copybook(copybook)
        except CopybookError as error:
            log.error(
                "The files of %s are passed over, as its copybook cannot be used: %s",
                feed,
                error,
            )
    return layouts


class MainframeSource(ABC):
    """Base class for sources of mainframe files, each identified by ``feed`` and ``file_id``.

    ``record_lengths`` maps each feed to read to its record length; files from other feeds are skipped.
    """

    @abstractmethod
    def sizes(self, record_lengths: Mapping[str, int]) -> DataFrame:
        """Return ``size_bytes`` and ``record_length`` for each file."""

    @abstractmethod
    def records(
        self, record_lengths: Mapping[str, int], first: int | None = None
    ) -> DataFrame:
        """Return each complete ``record`` with its ``record_offset``, limited to ``first`` records per file if set."""


@dataclass(frozen=True)
class BinaryFiles(MainframeSource):
    """A source that reads binary files of any size in parallel by byte range.

    ``files`` has ``feed``, ``file_id``, ``path`` and ``size_bytes``. Spark's built-in ``binaryFile`` source is not
    used because it reads each file as a single value in a single task and is limited to 2 GB.
    """

    files: DataFrame

    @classmethod
    def under(
        cls, spark: SparkSession, root: str, feed: str | None = None
    ) -> BinaryFiles:
        """Create a source from the files under ``root``. ``feed`` defaults to each file's top-level subfolder name."""
        subfolder_sql = (
            f"split_part(substr(folder, {len(root.rstrip('/')) + 2}), '/', 1)"
        )
        files_df = list_files(spark, root).selectExpr(
            "*", f"{literal(feed) if feed else subfolder_sql} AS feed"
        )
        return cls(CheckpointedTable.of(files_df).frame)

    def sizes(self, record_lengths: Mapping[str, int]) -> DataFrame:
        return _with_record_length(self.files, record_lengths).select(
            "feed", "file_id", "size_bytes", "record_length"
        )

    def records(
        self, record_lengths: Mapping[str, int], first: int | None = None
    ) -> DataFrame:
        files_df = _with_record_length(self.files, record_lengths).selectExpr(
            "feed",
            "file_id",
            "record_length",
            "path",
            f"least(size_bytes DIV record_length, {literal(first)}) * record_length AS wanted_bytes",
        )
        total_bytes = files_df.agg(F.sum("wanted_bytes")).first()[0] or 0
        spark = files_df.sparkSession
        split_bytes = compute_split_size(spark, total_bytes)
        step_sql = f"greatest({split_bytes} DIV record_length, 1) * record_length"
        splits_df = (
            files_df.where("wanted_bytes > 0")
            .selectExpr(
                "*", f"explode(sequence(0L, wanted_bytes - 1, {step_sql})) AS start"
            )
            .selectExpr("*", f"least(start + {step_sql}, wanted_bytes) AS stop")
            .repartition(total_bytes // split_bytes + 1)
        )
        return _read_splits(prevent_auto_broadcast(splits_df))


@dataclass(frozen=True)
class BlockTable(MainframeSource):
    """A source for files stored as blocks, which need not align with record boundaries.

    ``blocks`` has ``feed``, ``file_id``, ``block_no`` and ``payload``.
    """

    blocks: DataFrame

    def sizes(self, record_lengths: Mapping[str, int]) -> DataFrame:
        blocks_df = _with_record_length(self.blocks, record_lengths)
        return blocks_df.groupBy("feed", "file_id", "record_length").agg(
            F.expr("sum(length(payload)) AS size_bytes")
        )

    def records(
        self, record_lengths: Mapping[str, int], first: int | None = None
    ) -> DataFrame:
        """Extract records directly from each block, regrouping only those that span a block boundary.

        Block offsets are computed once as a cumulative sum of block sizes, then joined back to the payloads.
        """
        blocks_df = _with_record_length(self.blocks, record_lengths).where(
            "length(payload) > 0"
        )
        sizes_df = CheckpointedTable.of(
            blocks_df.selectExpr("* EXCEPT (payload)", "length(payload) AS size")
        ).frame
        offsets_df = with_preceding_aggregates(
            sizes_df,
            ["feed", "file_id"],
            "block_no",
            BLOCK_RUN_BITS,
            sums={"start": F.col("size")},
        )
        remaining_bytes_sql = f"{first}L * record_length - start"
        if first is not None:
            offsets_df = offsets_df.where(f"{remaining_bytes_sql} > 0")
        join_keys = ["feed", "file_id", "block_no"]
        df = CheckpointedTable.of(offsets_df.select(*join_keys, "start")).attach(
            blocks_df, join_keys, spread_by=["block_no"]
        )
        if first is not None:
            df = df.withColumn(
                "payload",
                F.expr(
                    f"substr(payload, 1, least({remaining_bytes_sql}, length(payload)))"
                ),
            )
        return _extract_complete_records(df).unionByName(
            _reassemble_boundary_records(df)
        )


def _with_record_length(df: DataFrame, record_lengths: Mapping[str, int]) -> DataFrame:
    length_sql = case_when_sql(
        (
            (f"feed = {literal(feed)}", str(size))
            for feed, size in record_lengths.items()
        ),
        "INT",
    )
    normalized_df = df.withColumn("feed", normalize_name("feed"))
    return normalized_df.withColumn("record_length", F.expr(length_sql)).where(
        "record_length IS NOT NULL"
    )


def _read_splits(splits_df: DataFrame) -> DataFrame:
    """Read the records in each byte range, in chunks of a few megabytes."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (split for batch in batches for split in batch.to_pylist()):
            record_length = split["record_length"]
            chunk_bytes = max(READ_BYTES // record_length, 1) * record_length
            filesystem, path = resolve_filesystem(split["path"])
            with filesystem.open_input_file(path) as file:
                for start in range(split["start"], split["stop"], chunk_bytes):
                    offsets = np.arange(
                        start, min(start + chunk_bytes, split["stop"]), record_length
                    )
                    buffer = pa.py_buffer(
                        file.read_at(len(offsets) * record_length, start)
                    )
                    if buffer.size != len(offsets) * record_length:
                        raise OSError(
                            f"{split['path']} is shorter than its listed size"
                        )
                    records = pa.Array.from_buffers(
                        pa.binary(record_length), len(offsets), [None, buffer]
                    )
                    file_keys = {
                        name: pa.repeat(split[name], len(offsets))
                        for name in ("feed", "file_id")
                    }
                    yield pa.record_batch(
                        {
                            **file_keys,
                            "record_offset": offsets,
                            "record": records.cast(pa.binary()),
                        }
                    )

    return splits_df.mapInArrow(
        read_partition,
        "feed STRING, file_id BIGINT, record_offset BIGINT, record BINARY",
    )


def _extract_complete_records(df: DataFrame) -> DataFrame:
    """Extract the records fully contained in each payload, where ``start`` is the payload's byte offset in its file.

    The payload is decoded as Latin-1 and split in a single pass, since a substring per record may copy it each time.
    """
    skip_bytes = "pmod(-start, record_length)"
    text_sql = f"decode(substr(payload, {skip_bytes} + 1), 'ISO-8859-1')"
    split_sql = f"posexplode(regexp_extract_all({text_sql}, concat('(?s).{{', record_length, '}}'), 0)) AS (place, record)"
    return df.selectExpr(
        "feed",
        "file_id",
        "record_length",
        f"start + {skip_bytes} AS first_offset",
        split_sql,
    ).selectExpr(
        "feed",
        "file_id",
        "first_offset + place * record_length AS record_offset",
        "encode(record, 'ISO-8859-1') AS record",
    )


def _reassemble_boundary_records(df: DataFrame) -> DataFrame:
    """Reassemble records that span multiple blocks.

    The fragments are the bytes before each payload's first record boundary and after its last.
    """
    blocks_df = df.selectExpr(
        "*", "CAST(least(pmod(-start, record_length), length(payload)) AS INT) AS lead"
    )
    tail_offset = "length(payload) - (length(payload) - lead) % record_length"
    fragments_sql = f"stack(2, start, substr(payload, 1, lead), start + {tail_offset}, substr(payload, {tail_offset} + 1)) AS (place, part)"
    concat_sql = "aggregate(sort_array(collect_list(struct(place, part))).part, X'', (whole, part) -> concat(whole, part))"
    return (
        blocks_df.selectExpr("feed", "file_id", "record_length", fragments_sql)
        .where("length(part) > 0")
        .groupBy(
            "feed",
            "file_id",
            "record_length",
            F.expr("place - place % record_length AS record_offset"),
        )
        .agg(F.expr(f"{concat_sql} AS record"))
        .where("length(record) = record_length")
        .drop("record_length")
    )
