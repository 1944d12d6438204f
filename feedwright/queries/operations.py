"""Operational queries: the run log, load durations, concurrency, streaming monitors and the dataset catalog."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedwright.operators import catalog, failure_risk, monitoring
from feedwright.plans import archiving, reporting
from feedwright.queries import REPORTING_CLOCK, sandbox
from feedwright.streaming.monitors import HourlyFailuresTable, RequestStatusTable

TRAINING_CUTOFF = datetime(2024, 7, 1)
ARCHIVE_CUTOFF = datetime(2024, 7, 1)


def job_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the audit log: one row per started request, with its target, counts, status, and start and end times."""
    return reporting.write_job_log(sandbox(spark, data_dir))


def feed_outcomes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count completed, failed, stalled and pending requests per feed and month."""
    return monitoring.count_outcomes_by_month(
        *_read_requests_and_status(spark, data_dir)
    )


def load_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median, 95th percentile and maximum duration of each feed's successful loads."""
    return monitoring.compute_duration_percentiles(
        *_read_requests_and_status(spark, data_dir)
    )


def daily_load_concurrency(
    spark: SparkSession, data_dir: str, concurrency_limit: int = 10
) -> DataFrame:
    """Compare each day's number of concurrent loads with ``concurrency_limit``."""
    return monitoring.compute_daily_concurrency(
        sandbox(spark, data_dir).status.read(), concurrency_limit
    )


def overlapping_table_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loads that started while another request was still loading the same curated table."""
    return monitoring.find_overlapping_loads(
        *_read_requests_and_status(spark, data_dir),
        sandbox(spark, data_dir).definitions,
    )


def predict_load_failure(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict failure risk from historical runs so that operators can prioritize high-risk requests."""
    return failure_risk.predict_failure_risk(
        *_read_requests_and_status(spark, data_dir), cutoff
    )


def stream_request_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the status ledger to maintain a table of each request's current status."""
    return RequestStatusTable(sandbox(spark, data_dir)).catch_up()


def stream_hourly_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the status ledger to count started, completed and failed loads per dataset and hour."""
    return HourlyFailuresTable(sandbox(spark, data_dir)).catch_up()


def latest_dataset_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the catalog view that joins each dataset's description to its latest load."""
    return reporting.register_latest_loads(sandbox(spark, data_dir))


def dataset_freshness(
    spark: SparkSession, data_dir: str, clock: datetime = REPORTING_CLOCK
) -> DataFrame:
    """Flag stale datasets, whose latest load is older than their update frequency allows."""
    site = sandbox(spark, data_dir)
    return catalog.check_freshness(
        site.table("dataset_catalog"), site.load_history.read(), clock.date()
    )


def load_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each delivery's catalog statistics: row count and distinct entity count."""
    return reporting.record_load_statistics(sandbox(spark, data_dir))


def archive_closed_requests(
    spark: SparkSession, data_dir: str, cutoff: datetime = ARCHIVE_CUTOFF
) -> DataFrame:
    """Move old closed requests, with their status and audit rows, from copies of the ledgers to an archive."""
    return archiving.archive_closed_requests(sandbox(spark, data_dir), cutoff)


def _read_requests_and_status(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    site = sandbox(spark, data_dir)
    return site.requests, site.status.read()
