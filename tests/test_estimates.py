"""Tests that approximate aggregations stay within their error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from feedwright.plans import reporting
from feedwright.queries import columns
from tests.compare import query_duckdb
from tests.installation import collect_sorted_rows


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = query_duckdb(
        data_dir,
        """SELECT tableid, column_id, count(value), count(DISTINCT value)
        FROM deliveries JOIN cols USING (tableid) LEFT JOIN cells USING (tableid, folder, column_id)
        GROUP BY ALL ORDER BY ALL""",
    )
    for actual, expected in zip(
        collect_sorted_rows(columns.approx_distinct_values(spark, data_dir)),
        exact,
        strict=True,
    ):
        assert actual[:3] == expected[:3]
        assert actual[3] == pytest.approx(
            expected[3], rel=0.05, abs=2 if expected[3] else 0
        )


def test_quantiles_are_input_values_within_one_percent_rank_error(spark, data_dir):
    exact = query_duckdb(
        data_dir,
        """SELECT tableid, folder, column_id, unnest([1, 25, 50, 75, 99]), list(number ORDER BY number)
        FROM cells WHERE number IS NOT NULL GROUP BY 1, 2, 3 ORDER BY 1, 2, 3, 4""",
    )
    estimates = collect_sorted_rows(columns.approx_numeric_quantiles(spark, data_dir))
    for (*key, count, estimate), (*expected_key, values) in zip(
        estimates, exact, strict=True
    ):
        assert (key, count) == (expected_key, len(values))
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        tolerance = count / 100 + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= count * key[-1] / 100 <= max_rank + tolerance
        )


def test_frequent_values_include_all_above_five_percent_and_none_below_four(
    spark, data_dir
):
    counts = query_duckdb(
        data_dir,
        """SELECT tableid, column_id, value, sum(count(*)) OVER (PARTITION BY tableid, column_id), count(*)
        FROM cells WHERE is_current AND type_name IN ('', 'STRING') AND value IS NOT NULL GROUP BY 1, 2, 3""",
    )
    exact = {row[:3]: row[3:] for row in counts}
    estimates = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(columns.approx_frequent_values(spark, data_dir))
    }
    assert {
        key for key, (total, count) in exact.items() if count >= 0.05 * total
    } <= estimates.keys()
    for key, (total, estimate) in estimates.items():
        assert exact[key] == (total, pytest.approx(estimate, abs=total / 100))
        assert exact[key][1] >= 0.04 * total


def test_sketches_update_incrementally_without_rereading_earlier_deliveries(shop):
    shop.define(1, "SALES", "ID DOUBLE, NAME STRING")
    first_file = shop.deliver("day1", "7|a", "007|A", "0|", "-0|a")
    shop.request(1, "SALES", "day1")
    assert collect_sorted_rows(reporting.estimate_distinct_values(shop.site())) == [
        (1, 1, 4, 2),
        (1, 2, 3, 2),
    ]

    shop.deliver("day2", "7.0|b", "8|a")
    shop.request(2, "SALES", "day2")
    site = shop.site()
    first_file.unlink()
    assert collect_sorted_rows(reporting.estimate_distinct_values(site)) == [
        (1, 1, 6, 3),
        (1, 2, 5, 3),
    ]

    shop.deliver("day2", "9|c", name="late.txt")
    assert collect_sorted_rows(reporting.estimate_distinct_values(shop.site())) == [
        (1, 1, 3, 3),
        (1, 2, 3, 3),
    ]
