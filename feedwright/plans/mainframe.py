"""Jobs that load, convert and export mainframe files, and expose them as SQL views."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright import storage
from feedwright.functions.sql import evaluate_once_sql
from feedwright.operators import mainframe
from feedwright.scale.concurrent import run_concurrently
from feedwright.scale.lookup import CheckpointedTable, checkpoint_dataframe
from feedwright.sinks.binary import write_records
from feedwright.sinks.text import write_lines
from feedwright.sinks.warehouse import escape_name
from feedwright.site import Site
from feedwright.sources.copybook import Layout
from feedwright.sources.mainframe import BinaryFiles, MainframeSource
from feedwright.sources.tables import create_empty_dataframe, union_all

log = logging.getLogger(__name__)

MAINFRAME_DATABASE = "MAINFRAME"
EXPORT_SEPARATORS = {"pipe": "|", "tab": "\t"}
_DIFFERENCES_SCHEMA = "file_id BIGINT, rejected BIGINT, changed BIGINT, changed_leaves ARRAY<STRING>, checksum BIGINT"


def load_feed(
    site: Site, feed: str, layout: Layout, database: str = MAINFRAME_DATABASE
) -> DataFrame:
    """Save a feed's complete records to a typed table named after the feed, and return the stored rows.

    Truncated files, which end mid-record, are listed in the table ``<feed>_ERRORS``, and their count is logged.
    """
    source, warehouse = site.mainframe, site.warehouse

    def store_records() -> DataFrame:
        records_df = mainframe.read_feed(source, feed, layout).withColumn(
            "data_source", F.lit(feed)
        )
        return warehouse.save(database, feed, records_df, ("data_source",)).drop(
            "data_source"
        )

    def report_truncated_files() -> None:
        truncated = CheckpointedTable.of(
            mainframe.count_trailing_bytes(source, {feed: layout}).where(
                "leftover_bytes > 0"
            )
        )
        warehouse.save(database, f"{feed}_ERRORS", truncated.frame, ("feed",))
        if truncated.facts["rows"]:
            error_table = warehouse.catalog_name(database, f"{feed}_ERRORS")
            log.error(
                "%d files of %s end in mid-record; each is listed in %s",
                truncated.facts["rows"],
                feed,
                error_table,
            )

    return run_concurrently(site.spark, [store_records, report_truncated_files])[0]


def register_text_table(site: Site, feed: str, layout: Layout) -> str:
    """Register a view that decodes a feed's files to string columns at query time, and return its name."""
    records_df = mainframe.read_feed(site.mainframe, feed, layout, as_text=True)
    view_name = site.database_prefix + escape_name(feed)
    records_df.drop("file_id", "record_offset").createOrReplaceTempView(view_name)
    return view_name


def export_delimited(site: Site, folder: str, delimiter: str = "pipe") -> DataFrame:
    """Write each feed as ``pipe``- or ``tab``-delimited text in ``<folder>/feed=<name>``, and read the lines back."""
    return write_lines(
        mainframe.to_delimited_lines(
            site.mainframe, site.layouts, EXPORT_SEPARATORS[delimiter]
        ),
        folder,
    )


def convert_folder(
    spark: SparkSession,
    copybook_path: str,
    input_folder: str,
    output_folder: str,
    delimiter: str = "pipe",
) -> DataFrame:
    """Convert the mainframe files in one folder to delimited text in another. No definitions are needed."""
    layouts = {"INPUT": Layout.from_copybook(storage.read_text(spark, copybook_path))}
    source = BinaryFiles.under(spark, input_folder, "INPUT")
    lines_df = mainframe.to_delimited_lines(
        source, layouts, EXPORT_SEPARATORS[delimiter]
    )
    return write_lines(lines_df.select("line"), output_folder)


def export_records(df: DataFrame, layout: Layout, folder: str) -> DataFrame:
    """Write ``df`` to a new ``folder`` as mainframe records, and return the rows that do not fit the layout."""
    record_sql = mainframe.encode_record_sql(layout, df.columns)
    write_records(
        df.selectExpr(f"{evaluate_once_sql(record_sql)} AS record").where(
            "record IS NOT NULL"
        ),
        folder,
    )
    return df.where(f"{record_sql} IS NULL")


def verify_round_trip(
    source: MainframeSource, layouts: Mapping[str, Layout], folder: str
) -> DataFrame:
    """Decode and re-encode every record into a new ``folder``, then read it back and compare it with the original.

    This shows where an export would differ from the source files, for example on unusual signs or negative zeros.
    Returns, per file, the counts of ``records``, those ``rejected`` for an invalid number and those ``changed``,
    along with the ``changed_leaves`` and the ``checksum`` of the copies.
    """
    files_df = mainframe.count_trailing_bytes(source, layouts).select(
        "feed", "file_id", "records"
    )
    spark = files_df.sparkSession

    def compare_feed(feed: str, layout: Layout) -> DataFrame:
        record_lengths = {feed: layout.record_length}
        output_folder = f"{folder}/{escape_name(feed)}"
        records_df = checkpoint_dataframe(
            mainframe.reencode_records(source.records(record_lengths), layout)
        )
        encoded_df = records_df.where("rewritten IS NOT NULL")
        write_records(encoded_df.selectExpr("rewritten AS record"), output_folder)
        # Rebuild monotonically_increasing_id as the join key: (task partition ID << 33) + row index in the task's file.
        output_files_df = BinaryFiles.under(spark, output_folder, feed).files
        task_files = BinaryFiles(
            output_files_df.withColumn(
                "file_id", F.expr("bigint(split_part(file_name, '-', 2))")
            )
        )
        row_id_sql = f"shiftleft(file_id, 33) + record_offset DIV {layout.record_length} AS place"
        read_back_df = task_files.records(record_lengths).selectExpr(
            row_id_sql, "record AS copy"
        )
        pairs_df = encoded_df.withColumn("place", F.monotonically_increasing_id()).join(
            read_back_df, "place", "left"
        )
        pairs_df = pairs_df.unionByName(
            records_df.where("rewritten IS NULL"), allowMissingColumns=True
        )
        return mainframe.summarize_record_differences(pairs_df, layout).withColumn(
            "feed", F.lit(feed)
        )

    diff_dfs = run_concurrently(
        spark, (partial(compare_feed, feed, layout) for feed, layout in layouts.items())
    )
    return (
        files_df.join(
            union_all(
                create_empty_dataframe(spark, f"{_DIFFERENCES_SCHEMA}, feed STRING"),
                *diff_dfs,
            ),
            ["feed", "file_id"],
            "left",
        )
        .fillna(0, ["rejected", "changed", "checksum"])
        .withColumn("changed_leaves", F.expr("coalesce(changed_leaves, array())"))
    )
