"""Per-shift reporting on load service activity."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright import schemas
from feedwright.functions.times import epoch_micros, timestamp_ntz_literal
from feedwright.operators.audit import latest_measurement
from feedwright.operators.requests import FEED_KEY_COLUMNS, with_feed
from feedwright.operators.status import is_terminal_status, status_sort_key


def build_shift_report(
    requests: DataFrame,
    statuses: DataFrame,
    metrics: DataFrame,
    results: DataFrame,
    shift_starts: Sequence[datetime],
) -> DataFrame:
    """Count the ``completed``, ``failed`` and ``deferred`` requests per ``shift`` and feed.

    ``requests`` must be deduplicated. A request is counted in every shift up to and including the one it ended in.
    For completed requests, the report also aggregates ``records``, ``failed_verdicts``, ``bad_headers`` and the
    maximum load duration, ``longest_seconds``.
    """
    runs = statuses.groupBy("refid").agg(
        F.max(F.when(is_terminal_status("status"), status_sort_key())).alias("ended"),
        F.max(
            F.when(F.col("status") == schemas.LOAD_STARTED, F.col("rec_insert_date"))
        ).alias("started_at"),
    )
    latest_metrics = metrics.groupBy("refid").agg(
        latest_measurement(schemas.FILE_RECORDS)["value"]
        .try_cast("bigint")
        .alias("records"),
        latest_measurement(schemas.HEADER_CHECK)["value"].alias("headers"),
    )
    latest_verdicts = (
        results.where(F.col("check_name") == schemas.FINAL_RESULT)
        .groupBy("refid")
        .agg(F.max_by("status", "rec_insert_date").alias("verdict"))
    )
    open_flags = (
        F.coalesce(F.col("ended.at") >= timestamp_ntz_literal(start), F.lit(True)).cast(
            "int"
        )
        for start in shift_starts
    )
    completed_filter = f"FILTER (WHERE outcome = '{schemas.COMPLETED}')"
    return (
        with_feed(requests)
        .select(F.col("unique_id").alias("refid"), *FEED_KEY_COLUMNS)
        .join(runs, "refid", "left")
        .join(latest_metrics, "refid", "left")
        .join(latest_verdicts, "refid", "left")
        .withColumn("last_shift", sum(open_flags, F.lit(0)))
        .where("last_shift > 0")
        .withColumn(
            "seconds", (epoch_micros("ended.at") - epoch_micros("started_at")) / 1e6
        )
        .selectExpr("*", "explode(sequence(1, last_shift)) AS shift")
        .selectExpr(
            "*", "CASE WHEN shift = last_shift THEN ended.status END AS outcome"
        )
        .groupBy("shift", *FEED_KEY_COLUMNS)
        .agg(
            F.expr(f"count(*) {completed_filter} AS completed"),
            F.expr(f"count_if(outcome != '{schemas.COMPLETED}') AS failed"),
            F.expr("count_if(outcome IS NULL) AS deferred"),
            F.expr(f"coalesce(sum(records) {completed_filter}, 0) AS records"),
            F.expr(
                f"count(nullif(verdict, 'PASS')) {completed_filter} AS failed_verdicts"
            ),
            F.expr(f"count(nullif(headers, 'PASS')) {completed_filter} AS bad_headers"),
            F.expr(f"max(seconds) {completed_filter} AS longest_seconds"),
        )
    )
