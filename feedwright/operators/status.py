"""Status ledger queries for new, pending and stalled requests and their load run times."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.functions.times import truncate_to_hour
from feedwright.scale.ordered import with_preceding_aggregates, with_previous_row
from feedwright.schemas import COMPLETED, FAILED, LOAD_STARTED, RECEIVED, STARTED

ELIGIBLE = "eligible"
DEFERRED = "deferred"
INVALID = "invalid"

_STATUS_STEP_SQL = f"CASE status WHEN '{RECEIVED}' THEN 0 WHEN '{STARTED}' THEN 1 WHEN '{LOAD_STARTED}' THEN 2 ELSE 3 END"


@dataclass(frozen=True)
class OffPeakWindow:
    """Time window in which OFF-PEAK requests may run. Both bounds are exclusive, and it may span midnight."""

    opens: time = time(17)
    closes: time = time(5)

    def includes(self, time_of_day: time) -> bool:
        if self.opens <= self.closes:
            return self.opens < time_of_day < self.closes
        return time_of_day > self.opens or time_of_day < self.closes

    def decision(self, time_of_day: time) -> Column:
        """Classify a request as eligible, deferred or invalid at ``time_of_day`` by its ``processing_priority``."""
        priority = F.upper("processing_priority")
        return (
            F.when(priority.isin("PEAK", "IMMEDIATE"), ELIGIBLE)
            .when(
                priority == "OFF-PEAK",
                ELIGIBLE if self.includes(time_of_day) else DEFERRED,
            )
            .otherwise(INVALID)
        )


def status_sort_key(timestamp_col: str = "rec_insert_date") -> Column:
    """Return a struct of ``at``, ``step`` and ``status`` that sorts by timestamp, breaking ties by lifecycle step."""
    return F.expr(f"struct({timestamp_col} AS at, {_STATUS_STEP_SQL} AS step, status)")


def is_terminal_status(status_col: str) -> Column:
    """Return whether the column named ``status_col`` holds a completed status or any failure status."""
    return F.expr(_is_terminal_status_sql(status_col))


def build_status_rows(
    requests: DataFrame, status: Column, *extra_cols: Column
) -> DataFrame:
    """Build status ledger rows. The timestamp is added on write unless ``extra_cols`` provides it."""
    table_name = F.upper("table_name").alias("table_name")
    return requests.select(
        F.col("unique_id").alias("refid"),
        status.alias("status"),
        "dataset_id",
        table_name,
        *extra_cols,
    )


def with_acknowledged(requests: DataFrame, statuses: DataFrame) -> DataFrame:
    """Deduplicate requests and add ``acknowledged``, true if a 'Received' row matches on id, dataset and table."""
    feed_name_sql = "struct(dataset_id, upper(table_name) AS table_name) AS feed_name"
    received = statuses.where(F.col("status") == RECEIVED).selectExpr(
        "refid AS unique_id", feed_name_sql, "true AS acknowledged"
    )
    return (
        requests.distinct()
        .selectExpr("*", feed_name_sql)
        .join(received.distinct(), ["unique_id", "feed_name"], "left")
        .drop("feed_name")
        .fillna({"acknowledged": False})
    )


def open_requests(requests: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return the distinct requests that have no status other than 'Received', with an ``acknowledged`` flag."""
    processed_ids = (
        statuses.where(F.col("status") != RECEIVED)
        .selectExpr("refid AS unique_id")
        .distinct()
    )
    return with_acknowledged(
        requests.join(processed_ids, "unique_id", "left_anti"), statuses
    )


def summarize_request_progress(statuses: DataFrame) -> DataFrame:
    """Return each request's first-seen time, first and last start times, and latest non-'Received' ``outcome``."""
    started_at = F.when(F.col("status") == STARTED, F.col("rec_insert_date"))
    return statuses.groupBy(F.col("refid").alias("unique_id")).agg(
        F.min("rec_insert_date").alias("first_seen_at"),
        F.min(started_at).alias("first_started_at"),
        F.max(started_at).alias("last_started_at"),
        F.max(F.when(F.col("status") != RECEIVED, status_sort_key())).alias("outcome"),
    )


def find_stalled_requests(requests: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return the distinct requests that started but never ended, with ``stalled_status`` and ``stalled_since``."""
    stalled = summarize_request_progress(statuses).where(
        F.col("outcome.status").isin(STARTED, LOAD_STARTED)
    )
    stall_details = stalled.selectExpr(
        "unique_id", "outcome.status AS stalled_status", "outcome.at AS stalled_since"
    )
    return requests.distinct().join(stall_details, "unique_id")


def get_load_runs(statuses: DataFrame) -> DataFrame:
    """Return one row per 'DI Started' event that is immediately followed by a terminal status.

    The output columns are ``unique_id``, ``started_at``, ``ended_at`` and ``outcome``.
    """
    events = (
        statuses.where("refid IS NOT NULL")
        .selectExpr("refid", "rec_insert_date AS at", "status")
        .distinct()
    )
    events = events.selectExpr("*", f"{_STATUS_STEP_SQL} AS step")
    terminal_events = with_previous_row(
        events,
        ["refid"],
        truncate_to_hour("at"),
        ["at", "step", "status"],
        wanted=_is_terminal_status_sql("status"),
    )
    return terminal_events.where(f"previous.status = '{LOAD_STARTED}'").selectExpr(
        "refid AS unique_id",
        "previous.at AS started_at",
        "at AS ended_at",
        "status AS outcome",
    )


def decide_dispatch(
    pending: DataFrame, dispatch_times: Sequence[time], window: OffPeakWindow
) -> DataFrame:
    """Return the ``decision`` per request and ``clock``, with a ``queue_position`` ranking eligible requests by id."""
    decision_structs = (
        F.struct(
            F.lit(f"{time_of_day:%H:%M:%S}").alias("clock"),
            window.decision(time_of_day).alias("decision"),
        )
        for time_of_day in dispatch_times
    )
    decisions = pending.select("unique_id", F.inline(F.array(*decision_structs)))
    is_eligible = F.col("decision") == ELIGIBLE
    # Three levels of 21 bits cover any 64-bit ids, however sparse, with at most a few million rows in a window.
    running_counts = with_preceding_aggregates(
        decisions,
        ["clock"],
        "unique_id",
        (21, 21),
        sums={"ahead": is_eligible.cast("int")},
    )
    queue_position = F.when(is_eligible, F.col("ahead") + 1).alias("queue_position")
    return running_counts.select("unique_id", "clock", "decision", queue_position)


def _is_terminal_status_sql(status_col: str) -> str:
    return f"{status_col} = '{COMPLETED}' OR startswith({status_col}, '{FAILED}')"
