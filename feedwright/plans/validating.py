"""Validation jobs that check deliveries or recorded metrics and write audit results. None modifies loaded data."""

from __future__ import annotations

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright import schemas
from feedwright.operators import audit, file_checks, validation
from feedwright.operators.deliveries import Deliveries
from feedwright.plans.loader import TableName
from feedwright.plans.shares import list_curated_tables, count_stored_rows
from feedwright.scale.lookup import CheckpointedTable, checkpoint_dataframe
from feedwright.sinks.partitioned import make_partition_key
from feedwright.site import Site

log = logging.getLogger(__name__)

AUDIT_DATABASE = "AUDIT"
QUARANTINE_TABLE = "QUARANTINE"
QUARANTINE_PARTITIONS = ("tableid", "folder_hash")
# Sentinel request ID used in the ledger for metrics of a folder with no matching request.
NO_REQUEST = -1


def materialize_delivery_metrics(deliveries: Deliveries) -> CheckpointedTable:
    """Compute and checkpoint delivery metrics, logging a warning if any files are empty."""
    metrics = CheckpointedTable.of(
        validation.compute_delivery_metrics(deliveries),
        with_empty_files="count_if(empty_files > 0)",
        example="min(CASE WHEN empty_files > 0 THEN folder END)",
    )
    if affected_count := metrics.facts["with_empty_files"]:
        log.warning(
            "%d deliveries hold empty files, for example %s",
            affected_count,
            metrics.facts["example"],
        )
    return metrics


def with_curated_row_counts(
    site: Site,
    metrics: CheckpointedTable,
    table_names: Collection[TableName] | None = None,
) -> CheckpointedTable:
    """Populate ``table_records`` from curated table row counts, optionally restricted to ``table_names``."""
    tables = [
        table
        for table in list_curated_tables(site.warehouse)
        if table_names is None or (table.database, table.name) in table_names
    ]
    if not tables:
        return metrics
    stored_counts = count_stored_rows(site.warehouse, tables)
    return metrics.derive(
        validation.with_stored_row_counts(metrics.frame, stored_counts)
    )


def validate_deliveries(site: Site) -> DataFrame:
    """Validate each delivery's record count, column count and data types, and assign a verdict.

    Record counts are reconciled against the delivery's rows in the curated tables. A delivery that is in no table,
    because it was never loaded or has been superseded, is compared with the rows a load would produce.
    """
    metrics_df = with_curated_row_counts(
        site, materialize_delivery_metrics(site.deliveries)
    ).frame
    request_totals_df = validation.with_check_results(
        validation.aggregate_metrics_by_request(metrics_df)
    )
    site.record_audit(
        validation.build_metric_rows(request_totals_df),
        validation.build_check_result_rows(request_totals_df),
    )
    results_df = validation.build_check_result_rows(
        validation.with_check_results(metrics_df)
    )
    return results_df.select(
        "tableid",
        "folder",
        "check_name",
        "unique_id",
        "source_value",
        "target_value",
        "status",
    )


def quarantine_bad_records(site: Site) -> DataFrame:
    """Copy bad records from the current deliveries to the quarantine table, overwriting their partitions."""
    folder_hash_expr = "md5(folder) AS folder_hash"
    current_deliveries_df = (
        site.deliveries.current()
        .listing()
        .frame.selectExpr("tableid", folder_hash_expr)
    )
    partitions = [
        make_partition_key(*delivery) for delivery in current_deliveries_df.collect()
    ]
    bad_records_df = validation.find_bad_records(site.deliveries).selectExpr(
        "*", folder_hash_expr
    )
    table = site.warehouse.table(
        AUDIT_DATABASE, QUARANTINE_TABLE, QUARANTINE_PARTITIONS
    )
    version = table.replace_partitions(
        bad_records_df.hint("rebalance", *QUARANTINE_PARTITIONS), emptied=partitions
    )
    site.warehouse.switch_to(AUDIT_DATABASE, QUARANTINE_TABLE, version)
    return table.read(partitions).select(
        "tableid", "file_id", "line_no", "reason", "misfit_columns", "line"
    )


def check_source_headers(site: Site) -> DataFrame:
    """Validate the column names in the source extracts and record the results."""
    results_df = checkpoint_dataframe(file_checks.source_headers(site.deliveries))
    audit_df = results_df.selectExpr(
        "*",
        "dataset AS dataset_id",
        "folder AS data_location",
        "file_name AS object_name",
    )
    _record_outcomes(site, audit_df, schemas.SOURCE_HEADER_CHECK)
    return results_df.select("tableid", "file_id", "found", "status")


def check_locations(site: Site) -> DataFrame:
    """Validate the staging location of each started request and record the results."""
    results_df = checkpoint_dataframe(
        audit.check_staging_locations(site.requests, site.status.read())
    )
    audit_df = results_df.selectExpr(
        "*", "expected AS data_location", "table_name AS object_name"
    )
    _record_outcomes(site, audit_df, schemas.LOCATION_CHECK)
    return results_df.select("unique_id", "actual", "expected", "status")


def record_control_counts(site: Site, index_fix: int = 0) -> DataFrame:
    """Read all control files and record their counts under the latest request for the folder they describe."""
    counts_df = checkpoint_dataframe(
        file_checks.read_control_counts(site.landing, index_fix)
    )
    control_folder = F.concat(
        "destination_path", F.lit(file_checks.CONTROL_FOLDER)
    ).alias("folder")
    latest_requests_df = (
        site.requests.groupBy(control_folder)
        .agg(
            F.expr("max(unique_id) AS refid"),
            F.expr("max_by(dataset_id, unique_id) AS dataset_id"),
        )
        .join(counts_df.select("folder").distinct(), "folder")
    )
    metrics_df = (
        CheckpointedTable.of(latest_requests_df)
        .attach(counts_df, ["folder"], "left")
        .fillna({"refid": NO_REQUEST})
        .withColumnsRenamed({"folder": "data_location", "table_name": "object_name"})
    )
    site.metrics.record(metrics_df, site.now())
    return counts_df.select("file_id", "line_no", "chk_type", "table_name", "chk_value")


def reconcile_metrics(site: Site) -> DataFrame:
    """Reconcile each request's latest file and table counts and record the results."""
    reconciliation_df = checkpoint_dataframe(audit.reconcile(site.metrics.read()))
    site.results.record(reconciliation_df, site.now())
    return reconciliation_df


def record_final_verdicts(site: Site) -> DataFrame:
    """Compute and record each request's final verdict from its latest check results."""
    verdicts_df = checkpoint_dataframe(
        audit.compute_final_verdicts(site.results.read(), site.status.read())
    )
    site.results.record(
        _build_result_rows(verdicts_df, schemas.FINAL_RESULT, "verdict"), site.now()
    )
    return verdicts_df


def close_validations(site: Site) -> DataFrame:
    """Rerun count reconciliation, combine it with the other stored checks, and record its results and the verdicts.

    A request that was already closed with the same results is not recorded again.
    """
    reconciliation_df = checkpoint_dataframe(audit.reconcile(site.metrics.read()))
    verdicts_df = checkpoint_dataframe(
        audit.compute_closing_verdicts(reconciliation_df, site.results.read())
    )
    results_df = reconciliation_df.unionByName(
        _build_result_rows(verdicts_df, schemas.FINAL_RESULT, "verdict")
    )
    if site.results.has_batch():
        results_df = audit.get_changed_findings(results_df, site.results.appended())
    site.results.record(results_df, site.now())
    return verdicts_df


def record_row_counts(site: Site, counts_df: DataFrame, check_name: str) -> None:
    """Record each row's ``file_records`` and ``table_records`` as metrics, and its ``status`` as a check result."""
    unpivot_expr = f"stack(2, '{schemas.FILE_RECORDS}', file_records, '{schemas.TABLE_RECORDS}', table_records)"
    result_exprs = (
        f"'{check_name}' AS check_name",
        "file_records AS source_value",
        "table_records AS target_value",
    )
    site.record_audit(
        counts_df.selectExpr("*", f"{unpivot_expr} AS (chk_type, chk_value)"),
        counts_df.selectExpr("*", *result_exprs),
    )


def _record_outcomes(site: Site, results_df: DataFrame, check_name: str) -> None:
    audit_df = results_df.withColumnRenamed("unique_id", "refid")
    metric_exprs = (
        f"'{check_name}' AS chk_type",
        "if(status = 'Success', 'PASS', 'FAIL') AS chk_value",
    )
    site.record_audit(
        audit_df.selectExpr("*", *metric_exprs),
        _build_result_rows(audit_df, check_name, "status"),
    )


def _build_result_rows(df: DataFrame, check_name: str, status_col: str) -> DataFrame:
    null_value_exprs = ("string(NULL) AS source_value", "string(NULL) AS target_value")
    return df.selectExpr(
        "refid",
        f"'{check_name}' AS check_name",
        *null_value_exprs,
        f"{status_col} AS status",
    )
