"""Tests for the risk models, evaluated on held-out data, and for linked customer groups."""

from __future__ import annotations

import random
from collections import defaultdict

import pandas as pd

from feedwright.bank import credit
from feedwright.queries import banking, operations
from tests.compare import query_duckdb
from tests.installation import collect_sorted_rows


def compute_roc_auc(labels, scores) -> float:
    """Return the ROC AUC: the probability that a positive row scores above a negative one, with ties counted as half."""
    is_positive = pd.Series(labels).astype(bool)
    num_positive = is_positive.sum()
    return (
        pd.Series(scores).rank()[is_positive].sum()
        - num_positive * (num_positive + 1) / 2
    ) / (num_positive * (~is_positive).sum())


def test_default_risk_outperforms_arrears_baseline_on_holdout_set(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    customers = query_duckdb(
        data_dir,
        """SELECT customer_no, customer_no % 5 = 0, max(label) FILTER (label IN (0, 1)), coalesce(max(arrears), 0)
        FROM (
            SELECT DISTINCT list(value ORDER BY column_id), max(as_bigint) FILTER (name = 'CUSTOMER_NO') AS customer_no,
                max(as_int) FILTER (name = 'DEFAULTED') AS label, max(as_int) FILTER (name = 'ARREARS_1') AS arrears
            FROM loaded_cells WHERE table_name = 'CREDIT_HISTORY' GROUP BY file_id, line_no
        ) WHERE customer_no IS NOT NULL GROUP BY 1 HAVING count(*) = 1 ORDER BY 1""",
    )
    predictions = collect_sorted_rows(banking.predict_credit_default(spark, data_dir))
    assert [row[:3] for row in predictions] == [row[:3] for row in customers]
    holdout_rows = [
        (row[2], row[3], customer[3])
        for row, customer in zip(predictions, customers)
        if row[1] and row[2] is not None
    ]
    labels, risks, arrears = zip(*holdout_rows)
    assert compute_roc_auc(labels, risks) > compute_roc_auc(labels, arrears) + 0.05


def test_default_risk_ignores_holdout_labels_and_row_order_and_handles_edge_cases(
    spark,
):
    rng = random.Random(4)
    rows = [(n, n % 4, 1.0, None, int(rng.random() < n % 4 / 4)) for n in range(300)]
    rows += [rows[1], (2, 9, 1.0, None, 1), (None, 1, 1.0, None, 0)]
    rows += [(301, None, None, "x", None), (302, 1, 1e300, "", 7)]
    schema = "customer_no BIGINT, arrears_1 INT, constant DOUBLE, untyped STRING, defaulted INT"

    def predict_risks(history: list[tuple], num_partitions: int) -> dict[int, float]:
        predictions_df = credit.predict_default_risk(
            spark.createDataFrame(history, schema).repartition(num_partitions)
        )
        return dict(collect_sorted_rows(predictions_df, "customer_no", "risk"))

    risk_by_customer = predict_risks(rows, 1)
    assert risk_by_customer.keys() == {*range(300), 301, 302} - {2}
    assert (
        all(0 < risk < 1 for risk in risk_by_customer.values())
        and risk_by_customer[3] > risk_by_customer[4]
    )
    assert (
        predict_risks(
            [
                (*row[:4], 1) if (row[0] or 0) % 5 == 0 else row
                for row in reversed(rows)
            ],
            7,
        )
        == risk_by_customer
    )
    assert set(predict_risks([(*row[:4], None) for row in rows], 1).values()) == {0.5}


def test_failure_risk_outperforms_historical_failure_rate_per_feed(
    spark, configure, data_root
):
    data_dir = str(data_root / "sf0.1")
    expected = query_duckdb(
        data_dir,
        """SELECT unique_id, failed, coalesce(avg(known) OVER (PARTITION BY dataset, raw_table), avg(known) OVER ())
        FROM (
            SELECT *, status <> 'Completed' AS failed, CASE WHEN ended_at < '2024-07-01' THEN failed::INT END AS known
            FROM runs JOIN requests ON unique_id = refid QUALIFY started_at = min(started_at) OVER (PARTITION BY refid)
        ) QUALIFY started_at >= '2024-07-01' ORDER BY 1""",
    )
    predictions = collect_sorted_rows(operations.predict_load_failure(spark, data_dir))
    assert [row[:2] for row in predictions] == [row[:2] for row in expected]
    _, labels, risks = zip(*predictions)
    assert all(0 < risk < 1 for risk in risks)
    assert compute_roc_auc(labels, risks) > compute_roc_auc(
        labels, [row[2] for row in expected]
    )
    configure("spark.sql.shuffle.partitions", 3)
    assert (
        collect_sorted_rows(operations.predict_load_failure(spark, data_dir))
        == predictions
    )


def test_customer_groups_match_breadth_first_search(spark, data_dir):
    neighbours = defaultdict(set)
    for customer, account in query_duckdb(
        data_dir, "SELECT customer_no, account_no FROM account_link"
    ):
        if customer is not None:
            neighbours[customer].add(account or customer)
            neighbours[account or customer].add(customer)
    expected = {}
    for start in (
        node for node in neighbours if isinstance(node, int) and node not in expected
    ):
        visited, frontier = set(), {start}
        while frontier:
            visited |= frontier
            frontier = set().union(*(neighbours[node] for node in frontier)) - visited
        members = [node for node in visited if isinstance(node, int)]
        expected.update(
            {member: (member, min(members), len(members)) for member in members}
        )
    assert collect_sorted_rows(
        banking.linked_customer_groups(spark, data_dir)
    ) == sorted(expected.values())
