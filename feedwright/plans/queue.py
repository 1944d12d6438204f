"""The load queue: every open request is acknowledged, triaged, loaded and validated, and each step is recorded.

Requests are always processed as a batch. Many of them reference the same files, so each folder is read once per
set of read options, and only loads that no later request would overwrite are written. The number of Spark jobs
therefore scales with the number of tables rather than the number of requests.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwright import schemas
from feedwright.functions.sql import literal
from feedwright.functions.times import timestamp_ntz_literal
from feedwright.operators import status, validation
from feedwright.operators.deliveries import Deliveries
from feedwright.operators.requests import (
    FEED_KEY_COLUMNS,
    with_feed,
    with_readiness,
    with_targets,
)
from feedwright.plans.loader import LOAD_ERRORS, Load, Loader
from feedwright.plans.loading import plan_registered_loads
from feedwright.plans.validating import (
    with_curated_row_counts,
    materialize_delivery_metrics,
)
from feedwright.scale.concurrent import run_concurrently
from feedwright.scale.lookup import CheckpointedTable, checkpoint_dataframe
from feedwright.site import Site
from feedwright.storage import generate_unique_name

log = logging.getLogger(__name__)

# (dataset, raw table, folder). Requests that share this key fail together.
FeedFolderKey = tuple[str, str, str]
_FEED_FOLDER_COLUMNS = [*FEED_KEY_COLUMNS, "folder"]


def acknowledge_requests(site: Site) -> DataFrame:
    """Record 'Received' for every unacknowledged request, and return the new ledger rows."""
    unacknowledged_df = site.archive.unknown(
        status.with_acknowledged(site.requests, site.status.read()).where(
            "NOT acknowledged"
        )
    )
    return site.status.record(
        status.build_status_rows(unacknowledged_df, F.lit(schemas.RECEIVED)), site.now()
    )


def reject_invalid_requests(site: Site) -> DataFrame:
    """Fail pending requests with an unknown priority, and return all requests that were pending."""
    pending_df = checkpoint_dataframe(
        site.open_requests(site.requests).where("acknowledged")
    )
    invalid_df = pending_df.where(
        site.off_peak.decision(site.now().time()) == status.INVALID
    )
    site.status.record(
        status.build_status_rows(invalid_df, F.lit(schemas.INVALID_PRIORITY)),
        site.now(),
    )
    return pending_df


def run_queue(
    site: Site, requests: DataFrame | None = None, batch_id: str | None = None
) -> DataFrame:
    """Process the open ``requests`` (default: all) as one batch, using the site's clock.

    Returns each appended status with its ``step``; 'Completed' rows also have ``records`` and ``verdict``.
    Start statuses are recorded before any file is read, so an interrupted run leaves stalled requests for
    ``resume_stalled``. A run that was given a ``batch_id`` can instead be retried with the same ID.
    """
    requests = site.requests if requests is None else requests
    batch_id = batch_id or generate_unique_name()
    pending_df = with_readiness(
        with_feed(site.open_requests(requests)), site.definitions
    )
    statuses = F.explode(_initial_statuses(site.off_peak.decision(site.now().time())))
    initial_status_df = site.status.record(
        status.build_status_rows(pending_df, statuses), site.now(), f"{batch_id}-opened"
    )

    started_df = initial_status_df.where(
        F.col("status") == schemas.LOAD_STARTED
    ).selectExpr("refid AS unique_id")
    outcomes_df = load_and_validate_requests(
        site,
        checkpoint_dataframe(
            requests.join(started_df, "unique_id", "left_semi").distinct()
        ),
        batch_id,
    )
    final_status_df = site.status.record(
        status.build_status_rows(outcomes_df, F.col("outcome")),
        site.now(),
        f"{batch_id}-ended",
    )

    step = F.row_number().over(
        Window.partitionBy("refid").orderBy(status.status_sort_key())
    )
    results_df = outcomes_df.selectExpr(
        "unique_id", "outcome AS status", "records", "verdict"
    )
    return (
        initial_status_df.union(final_status_df)
        .select(F.col("refid").alias("unique_id"), step.alias("step"), "status")
        .join(results_df, ["unique_id", "status"], "left")
        .select("unique_id", "step", "status", "records", "verdict")
    )


def is_batch_started(site: Site, batch_id: str) -> bool:
    """Return whether the batch has recorded its initial statuses and must therefore run to completion."""
    return site.status.has_batch(f"{batch_id}-opened")


def resume_stalled(site: Site) -> DataFrame:
    """Retry requests that started but never finished, regardless of priority.

    Output from the interrupted loads was never published, so it is not part of any table.
    """
    stalled_df = status.find_stalled_requests(site.requests, site.status.read())
    stalled_df = checkpoint_dataframe(
        with_readiness(with_feed(stalled_df), site.definitions)
    )
    retried_df = load_and_validate_requests(
        site, stalled_df.where("ready").select(*site.requests.columns)
    )
    outcomes_df = stalled_df.join(
        retried_df.select("unique_id", "outcome", "records"), "unique_id", "left"
    )
    outcomes_df = outcomes_df.fillna({"outcome": schemas.NO_METADATA})
    statuses = F.expr(
        f"explode(if(ready, array(outcome), array('{schemas.FAILED}', outcome)))"
    )
    # A final status must not sort before its start status, even if the start time is ahead of this run's clock.
    ended_at = F.greatest("stalled_since", timestamp_ntz_literal(site.now())).alias(
        "rec_insert_date"
    )
    site.status.append(status.build_status_rows(outcomes_df, statuses, ended_at))
    return outcomes_df.select(
        "unique_id", "stalled_status", "stalled_since", "outcome", "records"
    )


def load_and_validate_requests(
    site: Site, requests: DataFrame, batch_id: str | None = None
) -> DataFrame:
    """Load and validate distinct, ready ``requests``, and record their metrics and check results.

    Returns the requests with their ``outcome`` and, if completed, ``records`` and ``verdict``. A request fails if its
    folder has no files, a file is unreadable or a table rejects the load. Failed validation does not roll back a load.
    """
    deliveries = Deliveries.find(
        requests, site.definitions, site.landing, apart_by=["file_kind", "separator"]
    )
    metrics = _load_and_measure(site, deliveries)

    join_keys = ["tableid", "folder", "file_kind", "separator"]
    targets = site.definitions.targets.select(
        *FEED_KEY_COLUMNS, "tableid", "table_delimiter", "file_format"
    )
    request_keys_df = with_feed(requests).selectExpr(
        "unique_id", "destination_path AS folder", "delimiter", *FEED_KEY_COLUMNS
    )
    request_keys_df = (
        with_targets(request_keys_df, targets)
        .fillna({"separator": ""})
        .select("unique_id", *join_keys)
    )
    metrics_lookup = metrics.derive(
        metrics.frame.drop("unique_id").fillna({"separator": ""})
    )
    totals_df = validation.with_check_results(
        validation.aggregate_metrics_by_request(
            metrics_lookup.attach(request_keys_df, join_keys)
        )
    )
    outcomes_df = checkpoint_dataframe(requests.join(totals_df, "unique_id", "left"))

    loaded_df = outcomes_df.where("verdict IS NOT NULL")
    site.record_audit(
        validation.build_metric_rows(loaded_df),
        validation.build_check_result_rows(loaded_df),
        batch_id,
    )
    outcome_sql = (
        f"if(verdict IS NULL, '{schemas.FAILED}', '{schemas.COMPLETED}') AS outcome"
    )
    return outcomes_df.selectExpr(
        *requests.columns, outcome_sql, "file_records AS records", "verdict"
    )


def _initial_statuses(decision: Column) -> Column:
    """Return the array of statuses to record for a request before any file is read."""
    eligible = decision == status.ELIGIBLE
    ready = F.col("ready")
    statuses = F.array(
        F.when(~F.col("acknowledged"), schemas.RECEIVED),
        F.when(decision == status.INVALID, schemas.INVALID_PRIORITY),
        F.when(eligible, schemas.STARTED),
        F.when(eligible & ready, schemas.LOAD_STARTED),
        F.when(eligible & ~ready, schemas.FAILED),
        F.when(eligible & ~ready, schemas.NO_METADATA),
    )
    return F.array_compact(statuses)


def _load_and_measure(site: Site, deliveries: Deliveries) -> CheckpointedTable:
    """Load the deliveries into their tables, and return metrics for those that did not fail.

    When a load fails, its requests are excluded and the plan is rebuilt, since an earlier request's load may no longer
    be superseded. Nothing is published until a plan has been fully staged. For a written delivery, ``table_records``
    is counted from the table; for a superseded delivery, it is the number of rows that would have been written.
    """
    zone, unreadable_df = deliveries.zone.without_unreadable(deliveries.files)
    deliveries = replace(deliveries, zone=zone)
    failed_keys: set[FeedFolderKey] = set()
    for *folder_key, error_message in (
        unreadable_df.groupBy(*_FEED_FOLDER_COLUMNS).agg(F.min("fault")).collect()
    ):
        log.error("Could not read %s: %s", folder_key[-1], error_message)
        failed_keys.add(tuple(folder_key))
    try:
        loader, plan, metrics = _stage_and_measure(
            site, _exclude_feed_folders(deliveries, failed_keys)
        )
    except LOAD_ERRORS:
        candidate_keys = (
            _exclude_feed_folders(deliveries, failed_keys)
            .files.distinct(*_FEED_FOLDER_COLUMNS)
            .frame.collect()
        )
        failed_keys |= _find_unreadable_feed_folders(
            deliveries, [tuple(folder_key) for folder_key in candidate_keys]
        )
        loader, plan, metrics = _stage_and_measure(
            site, _exclude_feed_folders(deliveries, failed_keys)
        )

    while errors := loader.stage(list(plan)):
        for load, error in errors.items():
            log.error(
                "Could not load %s.%s for %s: %s",
                load.database,
                load.table_name,
                load.dataset,
                error,
            )
            failed_keys.add(plan[load])
        plan = _plan_loads(_exclude_feed_folders(deliveries, failed_keys))
    loader.publish(list(plan))
    return with_curated_row_counts(
        site,
        metrics.where(f"NOT {_feed_folder_filter_sql(failed_keys)}"),
        {load.table for load in plan},
    )


def _stage_and_measure(
    site: Site, deliveries: Deliveries
) -> tuple[Loader, dict[Load, FeedFolderKey], CheckpointedTable]:
    """Count the lines of every file once, then stage the loads and compute delivery metrics concurrently."""
    plan = _plan_loads(deliveries)
    loader = Loader(site.warehouse, deliveries, by_request=True)
    deliveries_to_write = deliveries.only(
        [
            delivery
            for load in loader.effective(list(plan))
            for delivery in load.deliveries
        ]
    )
    loader.deliveries = replace(
        deliveries,
        zone=deliveries.zone.counted(
            deliveries.files.frame, deliveries_to_write.files.frame
        ),
    )
    metrics, _ = run_concurrently(
        site.spark,
        [
            lambda: materialize_delivery_metrics(loader.deliveries),
            lambda: loader.stage(list(plan)),
        ],
    )
    return loader, plan, metrics


def _plan_loads(deliveries: Deliveries) -> dict[Load, FeedFolderKey]:
    """Plan loads for each target's latest request, which supersedes earlier ones, and map each to its feed folder."""
    latest_delivery = F.expr(
        "max(struct(unique_id, dataset, raw_table, folder)) AS last"
    )
    latest_by_target = dict(
        deliveries.files.frame.groupBy("tableid").agg(latest_delivery).collect()
    )
    latest_requests = {
        tableid: delivery.unique_id for tableid, delivery in latest_by_target.items()
    }
    loads = plan_registered_loads(deliveries.specs, latest_requests, singly=True)
    return {
        load: tuple(latest_by_target[tableid][1:])
        for load in loads
        for tableid, _ in load.deliveries
    }


def _find_unreadable_feed_folders(
    deliveries: Deliveries, folder_keys: Sequence[FeedFolderKey]
) -> set[FeedFolderKey]:
    """Bisect ``folder_keys`` to find feed folders with errors that only surface when Spark reads their files."""
    try:
        deliveries.where(_feed_folder_filter_sql(folder_keys)).record_counts().count()
    except LOAD_ERRORS as error:
        if len(folder_keys) > 1:
            return _find_unreadable_feed_folders(
                deliveries, folder_keys[::2]
            ) | _find_unreadable_feed_folders(deliveries, folder_keys[1::2])
        log.error("Could not read %s: %s", folder_keys, error)
        return set(folder_keys)
    return set()


def _exclude_feed_folders(
    deliveries: Deliveries, folder_keys: Collection[FeedFolderKey]
) -> Deliveries:
    return deliveries.where(f"NOT {_feed_folder_filter_sql(folder_keys)}")


def _feed_folder_filter_sql(folder_keys: Collection[FeedFolderKey]) -> str:
    keys_sql = ", ".join(
        f"array({', '.join(map(literal, folder_key))})" for folder_key in folder_keys
    )
    return (
        f"(array({', '.join(_FEED_FOLDER_COLUMNS)}) IN ({keys_sql}))"
        if folder_keys
        else "false"
    )
