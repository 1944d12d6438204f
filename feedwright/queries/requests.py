"""Queries on load requests and the table definitions they depend on."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession

from feedwright.operators import definition_checks, requests, status
from feedwright.plans import queue
from feedwright.queries import REPORTING_CLOCK, sandbox

# The end and start of the off-peak window, plus a time well inside it.
DISPATCH_CLOCKS = (time(5), time(17), time(23, 30))


def acknowledge_requests(
    spark: SparkSession, data_dir: str, clock: datetime = REPORTING_CLOCK
) -> DataFrame:
    """Mark unacknowledged requests as received and return the new ledger rows."""
    return queue.acknowledge_requests(sandbox(spark, data_dir, clock))


def dispatch_requests(
    spark: SparkSession, data_dir: str, dispatch_times: Sequence[time] = DISPATCH_CLOCKS
) -> DataFrame:
    """Fail invalid requests and report which pending requests would run at each dispatch time, and in what order."""
    site = sandbox(spark, data_dir)
    return status.decide_dispatch(
        queue.reject_invalid_requests(site), dispatch_times, site.off_peak
    )


def metadata_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each request has the table and column definitions required to load it."""
    site = sandbox(spark, data_dir)
    request_feeds_df = (
        requests.with_feed(site.requests)
        .select("unique_id", *requests.FEED_KEY_COLUMNS)
        .distinct()
    )
    return requests.with_readiness(request_feeds_df, site.definitions).drop(
        *requests.FEED_KEY_COLUMNS
    )


def load_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request's target tables, with their databases, year and file settings."""
    site = sandbox(spark, data_dir)
    return requests.resolve_load_targets(site.requests, site.definitions)


def validation_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use the dataset catalog to resolve the tables that each request is validated against."""
    site = sandbox(spark, data_dir)
    return requests.resolve_validation_targets(
        site.requests, site.definitions, site.table("dataset_catalog")
    )


def column_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each defined table's columns in order, with their types, positions and formats."""
    return definition_checks.get_column_layouts(sandbox(spark, data_dir).definitions)


def definition_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid table definitions and count the requests affected by each error."""
    site = sandbox(spark, data_dir)
    return definition_checks.validate_definitions(site.definitions, site.requests)
