"""Archive old closed requests to keep the queue's ledgers small."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.functions.sql import literal
from feedwright.functions.times import truncate_to_month, timestamp_ntz_literal
from feedwright.operators import status
from feedwright.scale.lookup import CheckpointedTable
from feedwright.site import Site
from feedwright.sources.tables import union_all

# Tables to archive, mapped to their request id columns.
ID_COLUMNS = {
    "load_requests": "unique_id",
    "request_status": "refid",
    "audit_metrics": "refid",
    "check_results": "refid",
}


def archive_closed_requests(site: Site, cutoff: datetime) -> DataFrame:
    """Move requests closed before ``cutoff``, along with all their ledger rows, to the monthly archive.

    The remaining rows become the live tables for sites opened afterwards, which also compacts their small batches
    into one. Rows are not modified or deduplicated. Reads the tables back and returns the ``row_count`` and distinct
    ``request_ids`` per ``source_table`` and ``month`` (null for live rows).
    """
    ledger_parts = {name: site.ledger(name).parts() for name in ID_COLUMNS}
    live_tables = {
        name: site.ledger(name).read_parts(ledger_parts[name]) for name in ID_COLUMNS
    }
    closed_requests = CheckpointedTable.of(
        find_closed_requests(*live_tables.values(), cutoff=cutoff)
    )
    tables_with_month = {
        name: closed_requests.select(F.col("unique_id").alias(id_col), "month").attach(
            live_tables[name], [id_col], "left"
        )
        for name, id_col in ID_COLUMNS.items()
    }
    site.archive.add_run(tables_with_month, ledger_parts)

    reopened_site = replace(site)
    id_dfs = (
        df.selectExpr(
            f"{literal(name)} AS source_table",
            f"{month_sql} AS month",
            f"{id_col} AS id",
        )
        for name, id_col in ID_COLUMNS.items()
        for df, month_sql in (
            (reopened_site.archive.read(name), "month"),
            (reopened_site.ledger(name).read(), "date(NULL)"),
        )
    )
    counts = (
        F.count("*").alias("row_count"),
        F.count_distinct("id").alias("request_ids"),
    )
    return union_all(*id_dfs).groupBy("source_table", "month").agg(*counts)


def find_closed_requests(
    requests: DataFrame,
    statuses: DataFrame,
    *audit_ledgers: DataFrame,
    cutoff: datetime,
) -> DataFrame:
    """Return the ``unique_id`` and closing ``month`` of ended requests with no ledger row at or after ``cutoff``."""
    ended = status.summarize_request_progress(statuses).where(
        status.is_terminal_status("outcome.status")
    )
    events = union_all(
        *(
            ledger.selectExpr("refid AS unique_id", "rec_insert_date")
            for ledger in (statuses, *audit_ledgers)
        )
    )
    recent_ids = (
        events.where(F.col("rec_insert_date") >= timestamp_ntz_literal(cutoff))
        .select("unique_id")
        .distinct()
    )
    return (
        ended.join(requests.select("unique_id").distinct(), "unique_id", "left_semi")
        .join(recent_ids, "unique_id", "left_anti")
        .select("unique_id", truncate_to_month("outcome.at").alias("month"))
    )
