"""Record-level delivery validation: type checks, bad record detection and the metrics behind a load's verdict."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright import schemas
from feedwright.functions.fields import DELIMITED
from feedwright.functions.text import check_status, verdict
from feedwright.operators.deliveries import COLUMN_KEY, DELIVERY_KEY, Deliveries
from feedwright.operators.file_checks import infer_column_count
from feedwright.scale.lookup import CheckpointedTable


def validate_column_types(deliveries: Deliveries) -> DataFrame:
    """Count records, blanks and type mismatches per delivery and column, with the minimum invalid value as a sample.

    ``min`` over strings forces a sort-based aggregation, so mismatches are aggregated separately from the counts
    over all fields. In both aggregations, each task shuffles one row per column.
    """
    records = deliveries.records()
    field_counts = (
        deliveries.cells(records=records)
        .groupBy(*COLUMN_KEY)
        .agg(
            F.expr("count(*) AS records"),
            F.expr("count_if(coalesce(trim(field), '') = '') AS blanks"),
        )
    )
    type_mismatches = (
        deliveries.judged_fields(deliveries.pieces(records), *DELIVERY_KEY)
        .where("is_misfit")
        .groupBy(*COLUMN_KEY)
        .agg(F.expr("count(*) AS misfits"), F.expr("min(field) AS least_misfit"))
    )
    return (
        deliveries.declared_columns()
        .join(field_counts, COLUMN_KEY, "left")
        .join(type_mismatches, COLUMN_KEY, "left")
        .fillna(0, ["records", "blanks", "misfits"])
        .select(
            "tableid",
            "folder",
            "column_id",
            "column_name",
            "records",
            "blanks",
            "misfits",
            "least_misfit",
        )
        .withColumn("status", check_status(F.col("misfits") == 0))
    )


def compute_delivery_metrics(deliveries: Deliveries) -> DataFrame:
    """Compute one row of metrics per delivery in a single pass over its lines.

    ``file_records`` is derived from the files' line counts. ``table_records`` is the number of rows read, which
    ``with_stored_row_counts`` overrides for stored deliveries. ``file_width`` is the column count of the first file
    that differs from ``declared_width``, if any. ``misfits`` counts type mismatches, ``empty_files`` counts files
    with no lines, and ``bad_headers`` counts delimited files whose first line does not match the declared columns.

    All lines are counted and pre-screened. Only first lines and lines with a possible mismatch are split into fields.
    """
    first_line_metrics = {
        "first_pieces": "size(pieces)",
        "first_length": "length(line)",
        "header": _names_hash_sql("pieces"),
    }
    first_line_exprs = (
        f"CASE WHEN line_no = 1 THEN {expr} END AS {name}"
        for name, expr in first_line_metrics.items()
    )
    lines = deliveries.pieces(
        deliveries.screened_lines(), unless="is_clean AND line_no > 1"
    )
    file_metrics = (
        deliveries.judged_fields(
            lines,
            *DELIVERY_KEY,
            "file_id",
            "line_count",
            "is_record",
            *first_line_exprs,
        )
        .groupBy(*DELIVERY_KEY, "file_id")
        .agg(
            F.expr("max(line_count) AS line_count"),
            F.expr("count_if(is_record AND is_first) AS rows_read"),
            F.expr("count_if(is_record AND is_misfit) AS misfits"),
            *(F.max(name).alias(name) for name in first_line_metrics),
        )
    )
    definition_exprs = (
        "declared_width",
        "last_start",
        f"{_names_hash_sql('file_columns')} AS names",
    )
    mismatched_width_sql = (
        "min_by(width, file_id) FILTER (WHERE width != declared_width)"
    )
    return (
        deliveries.with_definition(deliveries.files.frame, *definition_exprs)
        .join(file_metrics, [*DELIVERY_KEY, "file_id"], "left")
        .withColumn("width", infer_column_count("first_pieces", "first_length"))
        .groupBy(
            *DELIVERY_KEY,
            "dataset",
            "raw_table",
            "folder",
            "file_kind",
            "separator",
            "declared_width",
        )
        .agg(
            F.expr(
                "sum(greatest(line_count - header_count - footer_count, 0)) AS file_records"
            ),
            F.expr("coalesce(sum(rows_read), 0) AS table_records"),
            F.expr(f"coalesce({mismatched_width_sql}, declared_width) AS file_width"),
            F.expr("coalesce(sum(misfits), 0) AS misfits"),
            F.expr("count_if(line_count IS NULL) AS empty_files"),
            F.expr(
                f"count_if(file_kind = '{DELIMITED}' AND header != names) AS bad_headers"
            ),
        )
    )


def with_stored_row_counts(
    metrics: DataFrame, stored_counts: CheckpointedTable
) -> DataFrame:
    """Override ``table_records`` with the stored row count for deliveries that have ``stored_rows``. If a delivery
    populates multiple partitions, prefer a count that differs from ``file_records``."""
    row_count_sql = "coalesce(array_min(array_remove(stored_rows, file_records)), array_min(stored_rows), table_records)"
    joined = stored_counts.attach(metrics, DELIVERY_KEY, "left")
    return joined.withColumn("table_records", F.expr(row_count_sql)).drop("stored_rows")


def aggregate_metrics_by_request(metrics: DataFrame) -> DataFrame:
    """Aggregate metrics across each request's targets, summing counts and preferring a mismatched column count."""
    widths_sql = "min_by(struct(file_width, declared_width), struct(file_width = declared_width, tableid))"
    totals = (
        F.sum(name).alias(name)
        for name in ("file_records", "table_records", "misfits", "bad_headers")
    )
    aggregated = metrics.groupBy("unique_id", "dataset", "raw_table", "folder").agg(
        F.expr(f"{widths_sql} AS widths"), *totals
    )
    return aggregated.selectExpr("* EXCEPT (widths)", "widths.*")


def with_check_results(metrics: DataFrame) -> DataFrame:
    """Add pass flags for the record count, column count and type checks, plus the overall ``verdict``."""
    check_results = metrics.selectExpr(
        "*",
        "file_records = table_records AS records_ok",
        "file_width = declared_width AS width_ok",
        "misfits = 0 AS types_ok",
    )
    return check_results.withColumn(
        "verdict", verdict(F.expr("records_ok AND width_ok AND types_ok"))
    )


def build_check_result_rows(check_results: DataFrame) -> DataFrame:
    """Unpivot each ``with_check_results`` row into four result ledger rows: the three checks and the verdict."""
    unpivot_sql = f"""stack(4,
        '{schemas.RECORD_COUNT_CHECK}', file_records, table_records, if(records_ok, 'Success', 'Failure'),
        '{schemas.COLUMN_COUNT_CHECK}', bigint(file_width), bigint(declared_width), if(width_ok, 'Success', 'Failure'),
        '{schemas.TYPE_CHECK}', NULL, NULL, if(types_ok, 'Success', 'Failure'),
        '{schemas.FINAL_RESULT}', NULL, NULL, verdict) AS (check_name, source_value, target_value, status)"""
    return check_results.selectExpr("*", "unique_id AS refid", unpivot_sql)


def build_metric_rows(metrics: DataFrame) -> DataFrame:
    """Unpivot metrics into metric ledger rows. The header check is included but does not affect the verdict."""
    unpivot_sql = f"""stack(6,
        '{schemas.FILE_RECORDS}', string(file_records), '{schemas.TABLE_RECORDS}', string(table_records),
        '{schemas.FILE_COLUMNS}', string(file_width), '{schemas.TABLE_COLUMNS}', string(declared_width),
        '{schemas.TYPE_CHECK}', if(misfits = 0, 'PASS', 'FAIL'),
        '{schemas.HEADER_CHECK}', if(bad_headers = 0, 'PASS', 'FAIL')) AS (chk_type, chk_value)"""
    return metrics.selectExpr(
        "unique_id AS refid",
        "dataset AS dataset_id",
        "folder AS data_location",
        "raw_table AS object_name",
        unpivot_sql,
    )


def find_bad_records(deliveries: Deliveries) -> DataFrame:
    """Return the bad records in the current deliveries, with ``line_no``, ``reason`` and ``misfit_columns``.

    A record is flagged as too long only if it has more fields than every target of its folder declares, because a
    target may use just the leading fields.
    """
    column_counts = deliveries.with_definition(
        deliveries.listing().frame, "size(file_columns) AS expected"
    )
    column_counts = deliveries.files.derive(
        column_counts.selectExpr(
            "*", "max(expected) OVER (PARTITION BY folder) AS widest"
        )
    )
    current = deliveries.current()
    reason_sql = f"""CASE WHEN trim(line) = '' THEN 'blank'
                      WHEN pieces IS NULL THEN 'malformed'
                      WHEN file_kind = '{DELIMITED}' AND size(pieces) < expected THEN 'short'
                      WHEN file_kind = '{DELIMITED}' AND size(pieces) > widest THEN 'long'
                      WHEN size(misfit_columns) > 0 THEN 'misfit' END AS reason"""
    record_key = ["tableid", "file_id", "line_pos"]
    records = column_counts.attach(
        current.records(), DELIVERY_KEY, spread_by=record_key
    )
    classified = current.with_misfits(current.pieces(records)).selectExpr(
        *record_key, "folder", reason_sql, "misfit_columns", "line"
    )
    bad_records = current.zone.with_line_numbers(
        classified.where("reason IS NOT NULL"), current.files
    )
    return bad_records.select(
        "tableid", "folder", "file_id", "line_no", "reason", "misfit_columns", "line"
    )


def _names_hash_sql(names_expr: str) -> str:
    """Return SQL that hashes an array of column names, ignoring case, quotes and spaces."""
    return rf"""xxhash64(size({names_expr}), upper(translate(array_join({names_expr}, '\n'), '" ', '')))"""
