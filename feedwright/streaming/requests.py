"""Processes load requests as they arrive."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedwright import schemas
from feedwright.operators.audit import latest_measurement
from feedwright.operators.shifts import build_shift_report
from feedwright.operators.status import DEFERRED, open_requests, status_sort_key
from feedwright.plans.queue import run_queue, is_batch_started
from feedwright.scale.lookup import checkpoint_with_metrics
from feedwright.sinks.segments import SegmentedTable
from feedwright.site import Site
from feedwright.sources.tables import stream_parquet, table_path
from feedwright.streaming.batches import (
    MAX_FILES_PER_BATCH,
    MicroBatch,
    start_foreach_batch,
    with_heartbeat,
)


def serve_requests(
    site_factory: Callable[[], Site],
    every: str | None = None,
    max_files: int = MAX_FILES_PER_BATCH,
) -> StreamingQuery:
    """Run the load queue whenever new requests arrive or deferred requests become due.

    ``site_factory`` is called at startup and on each trigger to pick up the current time, definitions and
    landing files. An inbox table holds only the open requests. A micro-batch with no new or due requests
    reads only that table.
    """
    initial_site = site_factory()
    schema = schemas.TABLES["load_requests"]
    inbox = SegmentedTable(
        initial_site.spark, initial_site.folder("streams", "requests", "inbox"), schema
    )

    def process_batch(new_requests: DataFrame, batch: MicroBatch) -> None:
        if inbox.has(batch.number):
            return
        site = site_factory()
        pending_requests = inbox.read().withColumn(
            "due", site.off_peak.decision(site.now().time()) != DEFERRED
        )
        all_requests, metrics = checkpoint_with_metrics(
            pending_requests.union(new_requests.withColumn("due", F.lit(True))),
            due="any(due)",
        )
        if metrics["due"] or is_batch_started(site, batch.name):
            requests = all_requests.drop("due")
            run_queue(site, requests, batch.name)
            inbox.replace(
                site.open_requests(requests).select(*requests.columns), batch.number
            )

    request_stream = stream_parquet(
        initial_site.spark,
        table_path(initial_site.data_dir, "load_requests"),
        schema,
        max_files,
    )
    return start_foreach_batch(
        with_heartbeat(request_stream),
        initial_site.folder("streams", "requests", "checkpoint"),
        process_batch,
        every,
    )


def get_served_requests(site: Site) -> DataFrame:
    """Return ``received_added``, ``outcome`` and ``records`` from the ledgers for each request this site processed."""
    statuses = (
        site.status.appended()
        .groupBy("refid")
        .agg(
            F.expr(f"int(count_if(status = '{schemas.RECEIVED}')) AS received_added"),
            F.max(status_sort_key())["status"].alias("outcome"),
        )
    )
    record_count = (
        latest_measurement(schemas.FILE_RECORDS)["value"]
        .cast("bigint")
        .alias("records")
    )
    counts = site.metrics.appended().groupBy("refid").agg(record_count)
    return statuses.join(counts, "refid", "left").withColumnRenamed(
        "refid", "unique_id"
    )


def report_shifts(site: Site, start_times: Sequence[datetime]) -> DataFrame:
    """Report how each shift handled the requests open at its start. Shifts are numbered from 1 by start time.

    Reads only the requests and the ledgers. The ledger history determines which requests were initially open.
    """
    requests = open_requests(site.table("load_requests"), site.status.earlier())
    return build_shift_report(
        requests,
        site.status.appended(),
        site.metrics.appended(),
        site.results.appended(),
        start_times,
    )
