"""Tests for the physical plan properties that let loads scale: raw lines are never shuffled and stay in the JVM."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from feedwright import Site
from feedwright.bank import feeds
from feedwright.operators import validation
from feedwright.scale.lookup import BROADCAST_BYTES_SETTING
from tests.installation import collect_sorted_rows


def get_plan_operators(df: DataFrame, capsys) -> list[str]:
    capsys.readouterr()
    df.explain("formatted")
    return re.split(r"\n\(\d+\) ", capsys.readouterr().out)[1:]


def assert_lines_not_shuffled(operators: list[str]) -> None:
    exchanges_and_sorts = [
        op
        for op in operators
        if op.startswith(("Exchange", "BroadcastExchange", "Sort"))
    ]
    assert exchanges_and_sorts and not [
        op for op in exchanges_and_sorts if re.search(r"\b(line|value|pieces)#", op)
    ]
    assert not [
        op
        for op in operators
        if re.match(r"\w*(Python|InArrow|InPandas|Cartesian|NestedLoop)", op)
    ]
    assert sum(op.count("split(line#") for op in operators) == 1


def test_loading_from_folders_does_not_shuffle_lines(shop, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    shop.define(1, "SALES")
    shop.deliver("day1", "1|a")
    shop.request(1, "SALES", "day1")
    df = (
        shop.site()
        .deliveries.values({"id": "INT", "name": "STRING"})
        .where("id > 0 AND name != ''")
    )
    assert_lines_not_shuffled(get_plan_operators(df, capsys))


def test_file_listing_above_broadcast_threshold_does_not_shuffle_lines(
    shop, configure, capsys
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(BROADCAST_BYTES_SETTING, 2000)
    shop.define(1, "SALES")
    for number in range(10):
        shop.deliver("day1", f"{number}|a", name=f"{number:0200}.txt")
    shop.request(1, "SALES", "day1")
    deliveries = shop.site().deliveries
    df = deliveries.values({"id": "INT", "name": "STRING"})
    assert not deliveries.files.small
    assert_lines_not_shuffled(get_plan_operators(df, capsys))
    assert collect_sorted_rows(df) == [(number, "a") for number in range(10)]


def test_all_feeds_in_line_table_are_read_in_one_scan_without_shuffle(
    spark, configure, capsys, data_root
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    deliveries = Site.sandbox(spark, str(data_root / "sf0.001")).deliveries
    operators = get_plan_operators(deliveries.cells(), capsys)
    assert_lines_not_shuffled(operators)
    assert (
        sum("line:string" in op for op in operators if op.startswith("Scan parquet"))
        == 1
    )
    assert not any(
        "line:string" in op
        for op in get_plan_operators(deliveries.record_counts(), capsys)
    )


def test_only_selected_mainframe_fields_are_decoded(spark, capsys, data_root):
    df = feeds.HOST_ACCOUNT.rows(Site.sandbox(spark, str(data_root / "sf0.001")))
    assert "translate(" in "".join(get_plan_operators(df.select("holder_name"), capsys))
    assert "translate(" not in "".join(
        get_plan_operators(df.select("ledger_bal"), capsys)
    )


def test_validation_supports_codegen_and_does_not_shuffle_raw_text(
    shop, configure, capsys
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    shop.define(1, "SALES")
    shop.deliver("day1", "1|a")
    shop.request(1, "SALES", "day1")
    deliveries = shop.site().deliveries
    assert "lambda" not in "".join(
        get_plan_operators(validation.compute_delivery_metrics(deliveries), capsys)
    )

    plan = "".join(
        get_plan_operators(validation.validate_column_types(deliveries), capsys)
    )
    shuffle_keys = set(
        re.findall(r"(\w+)#", "".join(re.findall(r"hashpartitioning\(.*?\)", plan)))
    )
    assert shuffle_keys == {"tableid", "unique_id", "column_id"}

    operators = get_plan_operators(validation.find_bad_records(deliveries), capsys)
    assert_lines_not_shuffled(operators)
    assert sum(op.startswith("Scan text") for op in operators) == 1


def test_mainframe_payloads_are_not_shuffled(spark, capsys, data_root):
    operators = get_plan_operators(
        feeds.HOST_BILLING.rows(Site.sandbox(spark, str(data_root / "sf0.001"))), capsys
    )
    assert not [
        op for op in operators if "Exchange" in op.splitlines()[0] and "payload#" in op
    ]
    assert sum(op.startswith("Scan parquet") for op in operators) == 2
