"""Audit checks that read only the ledgers: count reconciliation, verdicts, drift and staging locations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright import schemas
from feedwright.functions.text import (
    parse_count,
    normalize_name,
    check_status,
    is_blank,
    verdict,
)
from feedwright.functions.times import epoch_micros, truncate_to_hour
from feedwright.scale.lookup import CheckpointedTable
from feedwright.scale.ordered import with_previous_row

# Pairs of (source file count, target table count) metrics that must match.
COUNT_METRIC_PAIRS = (
    (schemas.FILE_RECORDS, schemas.TABLE_RECORDS),
    (schemas.FILE_COLUMNS, schemas.TABLE_COLUMNS),
)


def latest_measurement(chk_type: str | None = None) -> Column:
    """Aggregate to the latest (``at``, ``value``), optionally for one ``chk_type``. Break ties by greatest value."""
    measurement = F.expr("struct(rec_insert_date AS at, chk_value AS value)")
    return F.max(
        measurement
        if chk_type is None
        else F.when(F.col("chk_type") == chk_type, measurement)
    )


def values_match(source_col: str, target_col: str) -> Column:
    """Check whether two metric values are equal as strings. Missing values never match."""
    return ~is_blank(source_col) & F.col(source_col).eqNullSafe(F.col(target_col))


def get_latest_metrics(metrics: DataFrame) -> DataFrame:
    """Return the latest value of each metric for each request."""
    latest = metrics.groupBy("refid", "chk_type").agg(
        latest_measurement().alias("latest")
    )
    return latest.selectExpr(
        "refid", "chk_type", "latest.value AS chk_value", "latest.at AS measured_at"
    )


def reconcile(
    metrics: DataFrame, metric_pairs: Sequence[tuple[str, str]] = COUNT_METRIC_PAIRS
) -> DataFrame:
    """Compare the latest source and target values of each pair, for every request with a metric in ``metric_pairs``."""
    comparisons = [
        F.struct(
            F.lit(f"{source}-{target}").alias("check_name"),
            latest_measurement(source)["value"].alias("source_value"),
            latest_measurement(target)["value"].alias("target_value"),
        )
        for source, target in metric_pairs
    ]
    return (
        metrics.where(
            F.col("chk_type").isin(
                [chk_type for pair in metric_pairs for chk_type in pair]
            )
        )
        .groupBy("refid")
        .agg(F.array(*comparisons).alias("comparisons"))
        .select("refid", F.inline("comparisons"))
        .withColumn(
            "status", check_status(values_match("source_value", "target_value"))
        )
    )


def get_latest_results(results: DataFrame) -> DataFrame:
    """Return whether the latest run of each check ``failed``, per request. Final verdict rows are excluded."""
    outcome = F.struct(
        "rec_insert_date", (normalize_name("status") == "FAILURE").alias("failed")
    )
    checks = results.where(F.col("check_name") != schemas.FINAL_RESULT)
    return checks.groupBy("refid", "check_name").agg(
        F.max(outcome)["failed"].alias("failed")
    )


def compute_final_verdicts(results: DataFrame, status: DataFrame) -> DataFrame:
    """Return one verdict per checked or completed request. A load that was never checked does not pass."""
    ids_with_verdict = results.where(
        F.col("check_name") == schemas.FINAL_RESULT
    ).select("refid")
    completed_ids = status.where(F.col("status") == schemas.COMPLETED).select("refid")
    return (
        get_latest_results(results)
        .unionByName(ids_with_verdict.union(completed_ids), allowMissingColumns=True)
        .where("refid IS NOT NULL")
        .groupBy("refid")
        .agg(
            F.expr("count(check_name) AS checks"),
            F.expr("count_if(failed) AS failed_checks"),
        )
        .withColumn("verdict", verdict(F.expr("checks > 0 AND failed_checks = 0")))
    )


def compute_closing_verdicts(comparisons: DataFrame, results: DataFrame) -> DataFrame:
    """Return a verdict per request in ``comparisons`` (from ``reconcile``), which supersede stored count checks."""
    new_results = comparisons.selectExpr(
        "refid", "check_name", "status = 'Failure' AS failed", "true AS fresh"
    )
    is_superseded = F.col("check_name").isin(
        schemas.RECORD_COUNT_CHECK, schemas.COLUMN_COUNT_CHECK
    )
    stored_results = get_latest_results(results.where(~is_superseded)).withColumn(
        "fresh", F.lit(False)
    )
    return (
        new_results.unionByName(stored_results)
        .groupBy("refid")
        .agg(
            F.expr("count(*) AS checks"),
            F.expr(
                "sort_array(collect_list(check_name) FILTER (WHERE failed)) AS failed_checks"
            ),
            F.expr("bool_or(fresh) AS measured"),
        )
        .where("measured")
        .select(
            "refid",
            "checks",
            "failed_checks",
            verdict(F.size("failed_checks") == 0).alias("verdict"),
        )
    )


def get_changed_findings(findings: DataFrame, results: DataFrame) -> DataFrame:
    """Return all ``findings`` for requests where at least one differs from that check's latest stored result."""
    struct_sql = "struct(source_value, target_value, status)"
    latest = results.groupBy("refid", "check_name").agg(
        F.expr(f"max_by({struct_sql}, rec_insert_date) AS finding")
    )
    changed = findings.withColumn("finding", F.expr(struct_sql)).join(
        latest, ["refid", "check_name", "finding"], "left_anti"
    )
    return findings.join(changed, "refid", "left_semi")


def check_staging_locations(requests: DataFrame, status: DataFrame) -> DataFrame:
    """Compare the ``actual`` and ``expected`` staging paths of each request whose load has started.

    The expected path is ``scheme://bucket/Raw/class/DATASET/yyyyMMdd/TABLE`` in the raw bucket, using the date of
    the latest load start.
    """
    start_dates = (
        status.where(F.upper("status") == schemas.LOAD_STARTED.upper())
        .groupBy(F.col("refid").alias("unique_id"))
        .agg(
            F.expr(
                "replace(CAST(CAST(max(rec_insert_date) AS DATE) AS STRING), '-', '') AS day"
            )
        )
    )
    actual_sql = r"regexp_replace(regexp_replace(destination_path, '^s3a:', 's3:'), r'/\z', '') AS actual"
    scheme, bucket, security_class = (
        f"get(split(actual, '/', -1), {index})" for index in (0, 2, 4)
    )
    expected_sql = f"""concat({scheme}, '//', replace({bucket}, '-landing-', '-raw-'), '/Raw/', {security_class}, '/',
        upper(trim(dataset_id)), '/', day, '/', upper(trim(table_name))) AS expected"""
    return (
        requests.selectExpr("unique_id", "dataset_id", "table_name", actual_sql)
        .distinct()
        .join(start_dates, "unique_id")
        .selectExpr("* EXCEPT (day)", expected_sql)
        .withColumn("status", check_status(F.expr("expected = actual")))
    )


def get_control_counts(metrics: DataFrame) -> DataFrame:
    """Return the distinct control counts (sender-reported record counts) per table (``object_name``) and timestamp."""
    return (
        metrics.where(F.col("chk_type") == schemas.SENDER_RECORDS)
        .select(
            "object_name",
            F.col("rec_insert_date").alias("measured_at"),
            "refid",
            parse_count("chk_value").alias("record_count"),
        )
        .where("object_name IS NOT NULL AND record_count IS NOT NULL")
        .distinct()
    )


def compute_refresh_drift(metrics: DataFrame) -> DataFrame:
    """Compare each control count with the previous one for the same table.

    ``pct`` is the percentage decrease relative to the mean of the two. ``pct_legacy`` divides by
    ``previous + current / 2`` instead, as older reports did, and is kept for comparison with them.
    """
    order_by = ["measured_at", "refid", "record_count"]
    lagged = with_previous_row(
        get_control_counts(metrics),
        ["object_name"],
        truncate_to_hour("measured_at"),
        order_by,
    )
    changed_sql = "previous_count != record_count"
    decrease_sql = "100D * (previous_count - record_count)"
    return lagged.selectExpr(
        "* EXCEPT (previous)", "previous.record_count AS previous_count"
    ).selectExpr(
        "*",
        f"if({changed_sql}, {decrease_sql} / ((previous_count + record_count) / 2), 0D) AS pct",
        f"if({changed_sql}, {decrease_sql} / (previous_count + record_count / 2), 0D) AS pct_legacy",
        f"if({changed_sql}, 'Failure', 'Success') AS status",
    )


def fit_record_count_trend(metrics: DataFrame, tolerance: float = 0.25) -> DataFrame:
    """Fit a least-squares line to each table's control counts and flag outliers beyond the relative ``tolerance``.

    A table needs at least three distinct timestamps. The fit is a plain aggregation, so no time series is collected.
    """
    counts = get_control_counts(metrics)
    points = counts.withColumn("micros", epoch_micros("measured_at"))
    trends = (
        points.groupBy("object_name")
        .agg(
            F.expr("count(DISTINCT micros) AS times"),
            F.expr("regr_slope(record_count, micros) AS slope"),
            F.expr("avg(CAST(micros AS DECIMAL(19, 0))) AS mean_micros"),
            F.expr(
                "CAST(sum(CAST(record_count AS DECIMAL(19, 0))) AS DOUBLE) / count(*) AS mean_count"
            ),
        )
        .where("times >= 3")
    )
    return (
        CheckpointedTable.of(trends)
        .attach(points, ["object_name"])
        .selectExpr(
            *counts.columns,
            "mean_count + slope * CAST(micros - mean_micros AS DOUBLE) AS expected_count",
        )
        .selectExpr(
            "*",
            f"abs(record_count - expected_count) > greatest({tolerance} * abs(expected_count), 1) AS unusual",
        )
    )
