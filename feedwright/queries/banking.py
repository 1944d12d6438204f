"""Customer and account analytics on the bank's feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedwright.bank import accounts, credit, feeds
from feedwright.operators import repeats
from feedwright.queries import sandbox


def monthly_account_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's monthly inflow, outflow and running net total across all years and sources."""
    return accounts.aggregate_monthly_activity(
        feeds.DEPOSIT_TXN.rows(sandbox(spark, data_dir).deliveries)
    )


def unmatched_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity across feeds by finding transactions on accounts with no linked customer."""
    deliveries = sandbox(spark, data_dir).deliveries
    return accounts.find_unmatched_accounts(
        feeds.DEPOSIT_TXN.rows(deliveries), feeds.ACCOUNT_LINK.rows(deliveries)
    )


def linked_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers that are directly or transitively connected through shared accounts."""
    return accounts.find_linked_customer_groups(
        feeds.ACCOUNT_LINK.rows(sandbox(spark, data_dir).deliveries)
    )


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers inserted, deleted or updated by the latest full refresh."""
    table_name = feeds.CUSTOMER_MASTER.table_name
    snapshots = sandbox(spark, data_dir).deliveries.with_types(
        table_name, {"customer_no": "BIGINT"}
    )
    return repeats.diff_snapshots(
        snapshots.of_table(table_name), "customer_no", "BIGINT"
    )


def mainframe_balances_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join a mainframe feed with two text feeds to aggregate account balances by customer segment and product."""
    site = sandbox(spark, data_dir)
    return accounts.aggregate_balances_by_segment(
        feeds.HOST_ACCOUNT.rows(site),
        feeds.ACCOUNT_LINK.rows(site.deliveries),
        feeds.CUSTOMER_MASTER.rows(site.deliveries),
    )


def predict_credit_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's probability of default with a model trained on the labelled credit feed."""
    return credit.predict_default_risk(
        credit.load_credit_history(sandbox(spark, data_dir).deliveries)
    )
