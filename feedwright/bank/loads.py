"""The bank's recurring load and export jobs. Each returns the data it wrote, or a summary of it."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.bank import feeds
from feedwright.bank.accounts import AMOUNT_CENTS_SQL
from feedwright.functions import ebcdic
from feedwright.functions.sql import identifier
from feedwright.plans import loading, mainframe
from feedwright.plans.loader import get_data_column_types
from feedwright.scale.concurrent import run_concurrently
from feedwright.schemas import PARTITION_COLUMNS
from feedwright.site import Site
from feedwright.sources.copybook import Layout
from feedwright.sources.mainframe import BinaryFiles
from feedwright.streaming.files import FileStreamIngestor

CUSTOMER_COPYBOOK = """
       01 CUSTOMER-REC.
           03 C-CUSTKEY    PIC S9(18).
           03 C-NAME       PIC X(25).
           03 C-NATIONKEY  PIC S9(4) COMP-5.
           03 C-ACCTBAL    PIC S9(9)V99 COMP-3.
           03 C-MKTSEGMENT PIC X(10).
"""


def load_and_reconcile_deposits(site: Site) -> DataFrame:
    """Load deposit transactions, aggregate them by code, and reconcile partition row counts with the source files."""
    stored_df = feeds.DEPOSIT_TXN.refresh(site)
    partition_counts = loading.reconcile_table(
        site, feeds.DEPOSIT_TXN.table_name, stored_df
    )
    totals = (
        stored_df.groupBy(*PARTITION_COLUMNS, "txn_code")
        .agg(
            F.expr("count(*) AS txns"),
            F.expr(f"coalesce(sum({AMOUNT_CENTS_SQL}), 0) AS amount_cents"),
        )
        .withColumn("partition", F.struct(*PARTITION_COLUMNS))
    )
    return partition_counts.attach(totals, ["partition"]).drop("partition")


def load_card_tables(site: Site) -> DataFrame:
    """Load the card file into both target tables and return their union, tagged with the table name."""

    def refresh(feed: feeds.Feed) -> DataFrame:
        return feed.refresh(site).withColumn("table_name", F.lit(feed.table_name))

    card_feeds = (feeds.CARD_MASTER, feeds.CARD_BRIEF)
    master_df, brief_df = run_concurrently(
        site.spark, (partial(refresh, feed) for feed in card_feeds)
    )
    columns = dict.fromkeys(name for feed in card_feeds for name in feed.types)
    return master_df.unionByName(brief_df, allowMissingColumns=True).select(
        "table_name", *columns, *PARTITION_COLUMNS
    )


def load_account_master(site: Site) -> DataFrame:
    """Load all columns of the wide account feed and report each row's completeness by data type."""
    stored_df = loading.refresh_table(site, "ACCOUNT_MASTER")
    column_types = get_data_column_types(stored_df.schema)

    def get_columns_of_type(sql_type: str) -> list[str]:
        return [name for name in column_types if column_types[name] == sql_type]

    def greatest_sql(sql_type: str) -> str:
        return f"CAST(greatest({', '.join([*map(identifier, get_columns_of_type(sql_type)), 'NULL', 'NULL'])}) AS {sql_type})"

    def cast_to_string_sql(name: str) -> str:
        return f"string({identifier(name) if name in column_types else 'NULL'})"

    return stored_df.selectExpr(
        f"{cast_to_string_sql('account_no')} AS account_no",
        f"{cast_to_string_sql('div')} AS division",
        f"{loading.value_count_sql(get_columns_of_type('string'))} AS string_values",
        f"{loading.value_count_sql(get_columns_of_type('double'))} AS double_values",
        f"{loading.value_count_sql(get_columns_of_type('timestamp_ntz'))} AS timestamp_values",
        f"{greatest_sql('double')} AS max_double",
        f"{greatest_sql('timestamp_ntz')} AS max_timestamp",
        *PARTITION_COLUMNS,
    )


def load_host_accounts(site: Site) -> DataFrame:
    """Load the mainframe account records into a typed table."""
    return feeds.HOST_ACCOUNT.read(
        site, partial(mainframe.load_feed, site, feeds.HOST_ACCOUNT.name)
    )


def query_host_accounts_after_branch(site: Site, branch: str) -> DataFrame:
    """Query the account files in place with SQL for records whose branch id is lexicographically after ``branch``."""

    def run_query(layout: Layout) -> DataFrame:
        table = mainframe.register_text_table(site, feeds.HOST_ACCOUNT.name, layout)
        return site.spark.sql(
            f"SELECT * FROM {table} WHERE branch_id > :branch", args={"branch": branch}
        )

    result_df = feeds.HOST_ACCOUNT.read(site, run_query).drop(
        "file_id", "record_offset"
    )
    return result_df.select(
        *(result_df[name].cast("string") for name in result_df.columns)
    )


def follow_card_files(site: Site) -> DataFrame:
    """Ingest card transaction files that arrived since the last run and return totals for each file ingested so far."""
    ingestor = FileStreamIngestor(site, feeds.CARD_TXN.table_name, feeds.CARD_TXN.types)
    for query in ingestor.start():
        query.awaitTermination()
    return (
        feeds.CARD_TXN.agreed(ingestor.table.read(), "tableid", "file_id")
        .groupBy("tableid", "file_id")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("sum(amount) AS total_amount"),
            F.expr("min(approved_at) AS first_approved"),
            F.expr("max(approved_at) AS last_approved"),
        )
    )


def export_customers(customers: DataFrame, output_dir: str) -> DataFrame:
    """Export customers as mainframe records and return each customer's ``record_hex``, read back from the output.

    ``record_hex`` is null for customers rejected because a value does not fit the record layout.
    """
    layout = Layout.from_copybook(CUSTOMER_COPYBOOK)
    rejected_df = mainframe.export_records(customers, layout, output_dir)
    records = BinaryFiles.under(customers.sparkSession, output_dir, "CUSTOMER").records(
        {"CUSTOMER": layout.record_length}
    )
    key_field = layout.leaves[0]
    exported_df = records.selectExpr(
        f"{ebcdic.decode_sql(key_field.bytes_sql('record'), key_field.picture)} AS {key_field.name}",
        "hex(record) AS record_hex",
    )
    return exported_df.unionByName(
        rejected_df.select(key_field.name), allowMissingColumns=True
    )
