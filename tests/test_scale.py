"""Tests for the skew-resistant primitives against naive reference implementations."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from feedwright.scale.components import connected_components
from feedwright.scale.lookup import BROADCAST_BYTES_SETTING, CheckpointedTable
from feedwright.scale.ordered import with_preceding_aggregates, with_previous_row
from tests.installation import collect_sorted_rows


@pytest.fixture(scope="module")
def series() -> list[tuple]:
    """Return skewed rows including a hot key, a single-row key, and positions at both BIGINT limits."""
    rng = random.Random(3)
    positions = {
        "hot": [*rng.sample(range(-400, 400), 300), -(2**63), 2**63 - 1],
        "few": [5, 6, 900],
        "one": [0],
    }
    return [
        (key, position, rng.randrange(-9, 99))
        for key in positions
        for position in positions[key]
    ]


@pytest.mark.parametrize("block_bits", [(), (0,), (4,), (2, 3)])
def test_running_aggregates_carry_across_blocks(spark, series, block_bits):
    df = spark.createDataFrame(series, "key STRING, position BIGINT, value BIGINT")
    aggregated_df = with_preceding_aggregates(
        df,
        ["key"],
        "position",
        block_bits,
        {"total": F.col("value")},
        {"top": F.col("value")},
    )
    expected = []
    for key, position, _ in series:
        preceding_values = [
            value for k, p, value in series if k == key and p < position
        ]
        key_total = sum(value for k, _, value in series if k == key)
        expected.append(
            (
                key,
                position,
                sum(preceding_values),
                max(preceding_values, default=None),
                key_total,
            )
        )
    assert collect_sorted_rows(
        aggregated_df, "key", "position", "total", "top", "total_total"
    ) == sorted(expected)


@pytest.mark.parametrize("bits", [0, 1, 5, 63])
def test_previous_rows_are_found_across_blocks(spark, series, bits):
    df = spark.createDataFrame(series, "key STRING, position BIGINT, value BIGINT")
    lagged_df = with_previous_row(
        df, ["key"], F.shiftright("position", bits), ["position"], wanted="value > 30"
    )
    assert collect_sorted_rows(
        lagged_df, "key", "position", "previous.position"
    ) == sorted(
        (
            key,
            position,
            max((p for k, p, _ in series if k == key and p < position), default=None),
        )
        for key, position, value in series
        if value > 30
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_above_broadcast_threshold_matches_regular_join(
    spark, configure, how
):
    df = spark.createDataFrame(
        [(n % 4 or None, n % 90) for n in range(200)], "key INT, value INT"
    )
    lookup_df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (2, "c"), (None, "d"), (7, "e")], "key INT, label STRING"
    )
    assert CheckpointedTable.of(lookup_df).small
    configure(BROADCAST_BYTES_SETTING, 4)
    large_lookup = CheckpointedTable.of(lookup_df)
    assert not large_lookup.small
    assert collect_sorted_rows(
        large_lookup.attach(df, ["key"], how)
    ) == collect_sorted_rows(df.join(lookup_df, "key", how))


def test_lookup_with_few_wide_rows_is_not_broadcast(spark, configure):
    configure(BROADCAST_BYTES_SETTING, 10_000)
    assert CheckpointedTable.of(spark.range(100)).small
    assert not CheckpointedTable.of(
        spark.range(2).selectExpr("repeat('x', 6000) AS text")
    ).small
    assert not CheckpointedTable.of(
        spark.range(2).selectExpr("array(struct(map(id, repeat('x', 6000)))) AS nested")
    ).small


def test_connected_components_handles_long_chains_and_high_degree_nodes(spark):
    nodes = random.Random(5).sample(range(-(2**62), 2**62, 2**40), 330)
    chain = nodes[:200]
    star = nodes[200:300]
    pairs = list(zip(nodes[300::2], nodes[301::2]))
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *pairs,
        *pairs,
        (chain[90], chain[3]),
    ]
    labels_df = connected_components(spark.createDataFrame(edges, "a BIGINT, b BIGINT"))
    components_df = labels_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node"))
    )
    assert sorted(members for _, members in components_df.collect()) == sorted(
        map(sorted, [chain, star, *pairs])
    )


def test_graph_with_only_self_loops_has_no_components(spark):
    assert (
        connected_components(
            spark.createDataFrame([(1, 1)], "a BIGINT, b BIGINT")
        ).collect()
        == []
    )
