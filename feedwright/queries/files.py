"""Landing file inventory and structural validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedwright.operators import file_checks, repeats
from feedwright.plans import loading, validating
from feedwright.queries import sandbox


def head_lines(spark: SparkSession, data_dir: str, num_lines: int = 2) -> DataFrame:
    """Preview the first ``num_lines`` lines of each landing file."""
    landing_zone = sandbox(spark, data_dir).landing
    return landing_zone.first_lines(landing_zone.files, num_lines).select(
        "file_id", "line_no", "folder", "file_name", "line"
    )


def strip_headers_and_footers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop each delivered file's header and footer lines and number the remaining records."""
    records_df = sandbox(spark, data_dir).deliveries.numbered_lines().where("is_record")
    return records_df.selectExpr(
        "tableid", "file_id", "line_no - header_count AS record_no", "line"
    )


def file_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines and records in each delivered file."""
    counts_df = sandbox(spark, data_dir).deliveries.record_counts()
    return counts_df.select("tableid", "file_id", "line_count", "record_count")


def file_column_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the actual and declared column counts of each delimited or fixed-width file."""
    return file_checks.check_column_counts(sandbox(spark, data_dir).deliveries)


def check_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each delimited file's header row lists the declared columns in order, and report mismatches."""
    return file_checks.check_header_names(sandbox(spark, data_dir).deliveries)


def check_source_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the column names in the source extracts against the declared upstream names."""
    return validating.check_source_headers(sandbox(spark, data_dir))


def check_trailer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect truncated files by comparing each trailer count with the file's record count."""
    return file_checks.trailer_counts(sandbox(spark, data_dir).deliveries)


def check_empty_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every landing file with its size, and flag the empty ones."""
    return file_checks.get_file_sizes(sandbox(spark, data_dir).landing)


def ragged_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the number of fields per record in each delivery to detect wrong delimiters and schema drift."""
    return file_checks.profile_field_counts(sandbox(spark, data_dir).deliveries)


def suggest_delimiters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the best delimiter for each delivery so that misconfigured requests can be corrected."""
    return file_checks.suggest_separators(sandbox(spark, data_dir).deliveries)


def partition_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each curated partition to the source files a full load would use, without loading any data."""
    return loading.build_lineage(sandbox(spark, data_dir))


def scan_control_counts(
    spark: SparkSession, data_dir: str, index_fix: int = 0
) -> DataFrame:
    """Parse the expected record and column counts from the senders' control files."""
    return validating.record_control_counts(sandbox(spark, data_dir), index_fix)


def reconcile_control_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each delivery's record and column counts against its control file counts."""
    return file_checks.reconcile_control_counts(sandbox(spark, data_dir).deliveries)


def find_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate files delivered under different names, which would load the same data twice."""
    return repeats.find_duplicate_files(sandbox(spark, data_dir).landing)


def repeated_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each delivery's duplicate records, both within the delivery and against earlier deliveries."""
    return repeats.count_duplicate_records(sandbox(spark, data_dir).deliveries)


def unloaded_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find folders whose files will never be loaded, with the reason for each."""
    site = sandbox(spark, data_dir)
    return file_checks.find_unloaded_folders(site.deliveries, site.requests)
