"""Account and account holder analytics. Each query pre-aggregates by account to avoid join skew from hot accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.functions.text import parse_count
from feedwright.functions.times import truncate_to_month
from feedwright.scale.components import connected_components
from feedwright.scale.lookup import CheckpointedTable, checkpoint_dataframe

# The ``amount`` column in integer cents, rounded half away from zero.
AMOUNT_CENTS_SQL = "try_cast(round(amount * 100) AS BIGINT)"


def aggregate_monthly_activity(transactions: DataFrame) -> DataFrame:
    """Compute the transaction count, inflow, outflow and running net total per account and month."""
    running_net_sql = (
        "sum(in_cents - out_cents) OVER (PARTITION BY account_no ORDER BY month)"
    )
    return (
        transactions.select(
            "account_no", truncate_to_month("posted_on").alias("month"), "amount"
        )
        .selectExpr("*", f"{AMOUNT_CENTS_SQL} AS cents")
        .groupBy("account_no", "month")
        .agg(
            F.expr("count(amount) AS txns"),
            F.expr("sum(greatest(cents, 0)) AS in_cents"),
            F.expr("-sum(least(cents, 0)) AS out_cents"),
        )
        .where("account_no IS NOT NULL AND month IS NOT NULL AND txns > 0")
        .withColumn("running_net_cents", F.expr(running_net_sql))
    )


def find_unmatched_accounts(transactions: DataFrame, links: DataFrame) -> DataFrame:
    """Return accounts that have transactions but no linked customer."""
    linked_accounts = (
        links.where("customer_no IS NOT NULL").select("account_no").distinct()
    )
    activity = (
        transactions.where("account_no IS NOT NULL")
        .groupBy("data_source", "account_no")
        .agg(
            F.expr("count(*) AS txns"),
            F.expr("min(posted_on) AS first_posted"),
            F.expr("max(posted_on) AS last_posted"),
        )
    )
    joined_df = activity.join(
        linked_accounts.withColumn("linked", F.lit(True)), "account_no", "left"
    )
    return joined_df.where("linked IS NULL").select(*activity.columns)


def find_linked_customer_groups(links: DataFrame) -> DataFrame:
    """Return the id and size of each customer's connected component in the graph of shared accounts.

    Holders are linked only to their account's lowest customer number, giving one edge per holder rather than per pair.
    """
    account_holders = checkpoint_dataframe(
        links.select("customer_no", "account_no")
        .distinct()
        .where("customer_no IS NOT NULL")
    )
    shared_accounts = (
        account_holders.where("account_no IS NOT NULL")
        .groupBy("account_no")
        .agg(F.expr("min(customer_no) AS a"), F.expr("count(*) AS holders"))
        .where("holders > 1")
    )
    edges = (
        CheckpointedTable.of(shared_accounts)
        .attach(account_holders, ["account_no"])
        .selectExpr("a", "customer_no AS b")
    )
    members = CheckpointedTable.of(
        connected_components(edges).withColumnRenamed("node", "customer_no")
    )
    groups = members.frame.groupBy("component").agg(
        F.expr("min(customer_no) AS first"), F.expr("count(*) AS size")
    )
    return (
        account_holders.select("customer_no")
        .distinct()
        .join(
            members.derive(groups).attach(members.frame, ["component"]),
            "customer_no",
            "left",
        )
        .selectExpr(
            "customer_no",
            "coalesce(first, customer_no) AS group_id",
            "coalesce(size, 1) AS group_size",
        )
    )


def aggregate_balances_by_segment(
    host_accounts: DataFrame, links: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute the mainframe account record count, distinct owners and total balance by owner segment and product."""
    owners = (
        links.where("holder_role = 'OWNER'")
        .groupBy(parse_count("account_no").alias("acct_no"))
        .agg(F.expr("min(customer_no) AS owner"))
    )
    segments = (
        customers.where("data_source = 'CRM' AND trim(segment) != ''")
        .groupBy(F.col("customer_no").alias("owner"))
        .agg(F.expr("min(upper(trim(segment))) AS segment"))
    )
    return (
        host_accounts.groupBy("acct_no", "product_cd")
        .agg(F.expr("count(*) AS records"), F.expr("sum(ledger_bal) AS balance"))
        .join(owners, "acct_no", "left")
        .groupBy("owner", "product_cd")
        .agg(F.expr("sum(records) AS records"), F.expr("sum(balance) AS balance"))
        .join(segments, "owner", "left")
        .groupBy("segment", "product_cd")
        .agg(
            F.expr("sum(records) AS records"),
            F.expr("count(owner) AS owners"),
            F.expr(
                "CAST(coalesce(sum(balance), 0) AS DECIMAL(23, 2)) AS total_balance"
            ),
        )
    )
