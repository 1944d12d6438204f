"""Queries on the metric and result ledgers: latest metrics, reconciliation, verdicts and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedwright.operators import audit
from feedwright.plans import validating
from feedwright.queries import sandbox
from feedwright.streaming.monitors import ReconciliationTable


def latest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value of each metric for each request."""
    return audit.get_latest_metrics(sandbox(spark, data_dir).metrics.read())


def reconcile_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each request's latest file counts with its latest table counts."""
    return validating.reconcile_metrics(sandbox(spark, data_dir))


def stream_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the metric ledger to maintain a table of each request's record count reconciliation status."""
    return (
        ReconciliationTable(sandbox(spark, data_dir))
        .catch_up()
        .drop("source_at", "target_at")
    )


def final_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one verdict per request from the latest result of each of its checks."""
    return validating.record_final_verdicts(sandbox(spark, data_dir))


def close_validations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finalize validation from the ledgers: reconcile counts, include earlier results and report failed checks."""
    return validating.close_validations(sandbox(spark, data_dir))


def check_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each started request was staged at the expected location in the raw zone."""
    return validating.check_locations(sandbox(spark, data_dir))


def refresh_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sender-reported record count with the previous count for the same table."""
    return audit.compute_refresh_drift(sandbox(spark, data_dir).metrics.read())


def record_count_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a trend to each table's record counts over time and flag outlier deliveries."""
    return audit.fit_record_count_trend(sandbox(spark, data_dir).metrics.read())
