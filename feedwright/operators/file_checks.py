"""Structural checks on delivered files: column counts, headers, trailers and sender control files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright import schemas
from feedwright.functions.fields import (
    DELIMITED,
    FIXED,
    NAMED_DELIMITERS,
    split_delimited_sql,
    file_kind_sql,
    separator_pattern_sql,
    separator_sql,
)
from feedwright.functions.sql import evaluate_once_sql, literal
from feedwright.functions.text import parse_count, normalize_name, check_status
from feedwright.operators.deliveries import DELIVERY_KEY, Deliveries
from feedwright.scale.lookup import CheckpointedTable
from feedwright.sources.landing import LandingZone

CONTROL_FOLDER = "control/"
EXTRACT_FOLDER = "extract/"
# Column counts in control files include two columns that are not present in the data files.
CONTROL_EXTRA_COLUMNS = 2

_FIELDS_SQL = split_delimited_sql("line", "separator_pattern")
_TRAILER_COUNT_SQL = (
    r"nullif(regexp_extract(line, r'\ATRAILER[^0-9]*([0-9]{1,18})\z'), '')"
)


def infer_column_count(field_count_sql: str, line_length_sql: str) -> Column:
    """Infer a file's column count from its first line. Returns null for XML and empty files.

    A fixed-width file gets the declared count if the line reaches the start of the last column, and 0 otherwise.
    """
    return F.expr(f"""CASE WHEN file_kind = '{DELIMITED}' THEN {field_count_sql}
                 WHEN file_kind = '{FIXED}' AND {line_length_sql} IS NOT NULL
                 THEN if({line_length_sql} >= last_start, declared_width, 0) END""")


def check_column_counts(deliveries: Deliveries) -> DataFrame:
    """Compare actual and declared column counts for each non-empty delimited or fixed-width file."""
    first_lines = deliveries.of_kind(DELIMITED, FIXED).first_lines()
    column_count = infer_column_count(f"size({_FIELDS_SQL})", "length(line)").alias(
        "file_width"
    )
    return (
        deliveries.with_definition(first_lines, "declared_width", "last_start")
        .select("tableid", "file_id", column_count, "declared_width")
        .withColumn("status", check_status(F.expr("file_width = declared_width")))
    )


def check_header_names(deliveries: Deliveries) -> DataFrame:
    """Compare each delimited file's header with the declared column names, ignoring case, quotes and spaces."""

    def normalize_names_sql(names_sql: str) -> str:
        return f"""transform({names_sql}, name -> upper(translate(name, '" ', '')))"""

    headers = (
        deliveries.of_kind(DELIMITED)
        .first_lines()
        .selectExpr("*", f"{normalize_names_sql(_FIELDS_SQL)} AS found")
    )
    return deliveries.with_definition(
        headers, f"{normalize_names_sql('file_columns')} AS expected"
    ).selectExpr(
        "tableid",
        "file_id",
        "found",
        "found = expected AS header_matches",
        "sort_array(array_except(expected, found)) AS missing",
        "sort_array(array_except(found, expected)) AS unexpected",
    )


def source_headers(deliveries: Deliveries) -> DataFrame:
    """Compare the single-quoted header names in each sender extract with the declared source column names."""
    zone = deliveries.zone
    first_lines = zone.first_lines(
        zone.files.where(F.col("folder").endswith(EXTRACT_FOLDER)).select("file_id")
    )
    extracts = _join_subfolder_files(deliveries, EXTRACT_FOLDER).join(
        first_lines.select("file_id", "line"), "file_id", "left"
    )
    quoted_names = F.regexp_extract_all(
        F.coalesce("line", F.lit("")), F.lit("'([^']*)'")
    )
    return (
        deliveries.with_definition(extracts, "columns.source_name AS expected")
        .withColumn("found", F.transform(quoted_names, lambda name: F.trim(name)))
        .withColumn("status", check_status(F.expr("found = expected")))
        .select(
            *DELIVERY_KEY,
            "dataset",
            "folder",
            "file_id",
            "file_name",
            "found",
            "status",
        )
    )


def trailer_counts(deliveries: Deliveries) -> DataFrame:
    """Compare each file's trailer count with its actual record count. Truncated files have no trailer."""
    files = deliveries.of_kind(DELIMITED, FIXED).files.where("footer_count >= 1")
    trailer_count_sql = f"CASE WHEN startswith(line, 'TRAILER') THEN CAST({_TRAILER_COUNT_SQL} AS BIGINT) END"
    file_stats = (
        deliveries.zone.lines(files.distinct("file_id"))
        .groupBy("file_id")
        .agg(
            F.expr(f"max_by({trailer_count_sql}, line_pos) AS claimed"),
            F.expr("count(*) AS line_count"),
        )
    )
    status = F.when(F.col("claimed").isNull(), "No trailer").otherwise(
        check_status(F.expr("claimed = records"))
    )
    return (
        files.frame.join(file_stats, "file_id", "left")
        .selectExpr(
            "tableid",
            "file_id",
            "claimed",
            "greatest(line_count - header_count - footer_count, 0) AS records",
        )
        .withColumn("status", status)
    )


def profile_field_counts(deliveries: Deliveries) -> DataFrame:
    """Count records and files by number of fields for each delimited delivery."""
    delimited = deliveries.of_kind(DELIMITED)
    counts = (
        delimited.records()
        .groupBy(*DELIVERY_KEY, F.expr(f"size({_FIELDS_SQL}) AS piece_count"))
        .agg(F.expr("count(*) AS records"), F.expr("count(DISTINCT file_id) AS files"))
    )
    counts_with_folder = delimited.listing().attach(counts, DELIVERY_KEY)
    return deliveries.with_definition(
        counts_with_folder, "size(file_columns) AS expected"
    ).selectExpr(
        "tableid",
        "folder",
        "piece_count",
        "records",
        "files",
        "piece_count - expected AS surplus",
    )


def suggest_separators(deliveries: Deliveries) -> DataFrame:
    """For each delimited delivery, find the separator that splits the most records into the declared column count.

    Candidates are the requested separator, the definition's and the named delimiters. The requested one wins ties.
    """
    delimited = deliveries.of_kind(DELIMITED)
    table_delimiter_sql = f"CASE WHEN {file_kind_sql('table_delimiter', 'file_format')} = '{DELIMITED}' THEN table_delimiter END"
    named_delimiters_sql = ", ".join(map(literal, NAMED_DELIMITERS.values()))
    candidates = CheckpointedTable.of(
        deliveries.with_definition(
            delimited.listing("separator").frame,
            f"nullif({table_delimiter_sql}, '') AS defined",
        )
        .selectExpr(
            "*",
            f"explode(array_distinct(array(separator, {separator_sql('defined')}, {named_delimiters_sql}))) AS candidate",
        )
        .where("candidate IS NOT NULL")
        .selectExpr("*", f"{separator_pattern_sql('candidate')} AS pattern")
    )
    records_with_patterns = candidates.select(*DELIVERY_KEY, "pattern").attach(
        delimited.records(), DELIVERY_KEY
    )
    match_counts = (
        deliveries.with_definition(
            records_with_patterns, "size(file_columns) AS expected"
        )
        .groupBy(*DELIVERY_KEY, "pattern")
        .agg(
            F.expr("count(*) AS records"),
            F.expr(
                f"count_if(size({split_delimited_sql('line', 'pattern')}) = expected) AS fitting"
            ),
        )
    )
    return (
        candidates.attach(match_counts, [*DELIVERY_KEY, "pattern"])
        .groupBy("tableid", "folder", "separator", "records")
        .agg(
            F.expr(
                "max(fitting) FILTER (WHERE candidate = separator) AS fitting_records"
            ),
            F.expr(
                "min_by(candidate, struct(-fitting, candidate != separator, candidate)) AS best_separator"
            ),
            F.expr("max(fitting) AS best_fitting_records"),
        )
    )


def parse_control_entries(lines: DataFrame, extra_columns: int = 0) -> DataFrame:
    """Parse ``table,records,columns`` lines into ``announced_table``, ``announced_records`` and ``announced_width``.

    ``extra_columns`` is how many columns, beyond ``CONTROL_EXTRA_COLUMNS``, a sender counts but does not deliver.
    """
    lines = lines.selectExpr(
        "*", evaluate_once_sql("split(line, ',', 4)") + " AS parts"
    )
    table_field, records_field, columns_field = (
        F.expr(f"get(parts, {index})") for index in range(3)
    )
    column_count = parse_count(F.regexp_replace(columns_field, "[^0-9]", "")) - (
        CONTROL_EXTRA_COLUMNS + extra_columns
    )
    parsed_columns = {
        "announced_table": normalize_name(table_field),
        "announced_records": parse_count(records_field),
        "announced_width": column_count,
    }
    return lines.withColumns(parsed_columns).where("announced_table != ''")


def read_control_counts(zone: LandingZone, extra_columns: int = 0) -> DataFrame:
    """Return two metric rows per control file entry: the expected record count and the expected column count."""
    files = zone.files.where(_is_in_subfolder(CONTROL_FOLDER)).select(
        "file_id", "folder"
    )
    unpivot_sql = f"""stack(2, '{schemas.SENDER_RECORDS}', announced_records, '{schemas.SENDER_COLUMNS}',
        announced_width) AS (chk_type, chk_value)"""
    entries = parse_control_entries(
        zone.numbered_lines(CheckpointedTable.of(files)), extra_columns
    )
    return entries.selectExpr(
        "folder", "file_id", "line_no", "announced_table AS table_name", unpivot_sql
    )


def reconcile_control_counts(
    deliveries: Deliveries, extra_columns: int = 0
) -> DataFrame:
    """Reconcile each delivery's record count and declared column count with its control files."""
    control_files = CheckpointedTable.of(
        _join_subfolder_files(deliveries, CONTROL_FOLDER).select(
            *DELIVERY_KEY, "raw_table", "file_id"
        )
    )
    expected_counts = (
        parse_control_entries(deliveries.zone.lines(control_files), extra_columns)
        .where("announced_table = raw_table")
        .groupBy(*DELIVERY_KEY)
        .agg(
            F.expr("try_sum(announced_records) AS expected_records"),
            F.expr("sort_array(collect_set(announced_width)) AS expected_widths"),
        )
    )
    actual_counts = (
        deliveries.record_counts()
        .groupBy(*DELIVERY_KEY, "folder")
        .agg(F.expr("sum(record_count) AS records"))
    )
    return deliveries.with_definition(
        actual_counts.join(expected_counts, DELIVERY_KEY), "declared_width"
    ).select(
        "tableid",
        "folder",
        "expected_records",
        "records",
        check_status(F.expr("expected_records = records")).alias("records_status"),
        "expected_widths",
        "declared_width",
        check_status(
            F.expr("expected_widths = array(CAST(declared_width AS BIGINT))")
        ).alias("columns_status"),
    )


def get_file_sizes(zone: LandingZone) -> DataFrame:
    """Return every landing file with its size and an ``is_empty`` flag."""
    return zone.sizes().selectExpr(
        "file_id", "folder", "file_name", "size_bytes", "size_bytes = 0 AS is_empty"
    )


def find_unloaded_folders(deliveries: Deliveries, requests: DataFrame) -> DataFrame:
    """Find data folders with no matching delivery, and report the reason and the size of the backlog."""
    data_files = deliveries.zone.files.where(
        ~_is_in_subfolder(CONTROL_FOLDER) & ~_is_in_subfolder(EXTRACT_FOLDER)
    )
    unloaded_files = deliveries.files.distinct("folder").attach(
        data_files, ["folder"], "left_anti"
    )
    requested_folders = requests.selectExpr(
        "destination_path AS folder", "'no usable definition' AS reason"
    ).distinct()
    return (
        deliveries.zone.line_counts(unloaded_files)
        .groupBy("folder")
        .agg(
            F.expr("count(*) AS files"),
            F.expr("sum(line_count) AS line_count"),
            F.expr("min(modified_at) AS oldest_file_at"),
        )
        .join(requested_folders, "folder", "left")
        .selectExpr(
            "folder",
            "coalesce(reason, 'never requested') AS reason",
            "files",
            "line_count",
            "oldest_file_at",
        )
    )


def _is_in_subfolder(subfolder: str) -> Column:
    return F.col("folder").endswith(f"/{subfolder}")


def _join_subfolder_files(deliveries: Deliveries, subfolder: str) -> DataFrame:
    """Join each delivery to the files in the given subfolder of its folder."""
    delivery_folders = deliveries.listing("dataset", "raw_table").frame
    subfolders = deliveries.files.derive(
        delivery_folders.withColumn("folder", F.concat("folder", F.lit(subfolder)))
    )
    return subfolders.attach(deliveries.zone.files, ["folder"], spread_by=["file_id"])
