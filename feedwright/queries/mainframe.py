"""Queries that preview, validate, flatten and export mainframe files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedwright.bank import feeds, loads
from feedwright.operators import mainframe
from feedwright.queries import sandbox
from feedwright.sources.tables import table_path


def head_mainframe_records(
    spark: SparkSession, data_dir: str, num_records: int = 10
) -> DataFrame:
    """Preview the first ``num_records`` decoded records of each mainframe file."""
    site = sandbox(spark, data_dir)
    return mainframe.preview_records(site.mainframe, site.layouts, num_records)


def check_mainframe_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each mainframe file against its copybook for incomplete records and invalid numeric fields."""
    site = sandbox(spark, data_dir)
    return mainframe.check_files(site.mainframe, site.layouts)


def mainframe_field_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize numeric decoding errors by file and field for the sender, with the location of the first error."""
    site = sandbox(spark, data_dir)
    return mainframe.summarize_field_errors(site.mainframe, site.layouts)


def flatten_mainframe_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the billing records into typed columns, handling group, OCCURS, REDEFINES and FILLER items."""
    return feeds.HOST_BILLING.rows(sandbox(spark, data_dir))


def write_mainframe_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the customer table as fixed-length EBCDIC records, then read them back and return them."""
    customers_df = spark.read.parquet(table_path(data_dir, "customer"))
    return loads.export_customers(
        customers_df, sandbox(spark, data_dir).folder("exports", "customer")
    )
