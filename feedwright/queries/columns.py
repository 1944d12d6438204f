"""Column-level queries on delivered data: type validation, profiling and approximate statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedwright.operators import profiling, validation
from feedwright.plans import reporting, validating
from feedwright.queries import sandbox


def check_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values that do not match the declared type or date format, per delivery and column."""
    return validation.validate_column_types(sandbox(spark, data_dir).deliveries)


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine a copy of each record that loads with errors, with its location and the reason, for the sender."""
    return validating.quarantine_bad_records(sandbox(spark, data_dir))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the current deliveries: null count, distinct count, value range and maximum length."""
    return profiling.profile_columns(
        sandbox(spark, data_dir).deliveries.current()
    ).drop("unique_id")


def suggest_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a type for each untyped column from all of its values in the current deliveries."""
    return profiling.suggest_types(sandbox(spark, data_dir).deliveries.current()).drop(
        "unique_id"
    )


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality across all deliveries of its table, using stored sketches."""
    return reporting.estimate_distinct_values(sandbox(spark, data_dir))


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quantiles of each numeric column per delivery to reveal distribution drift."""
    return profiling.estimate_numeric_quantiles(sandbox(spark, data_dir).deliveries)


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent values, such as placeholders and hot keys, in the string columns of each current delivery."""
    return profiling.find_frequent_values(
        sandbox(spark, data_dir).deliveries.current()
    ).drop("unique_id")
