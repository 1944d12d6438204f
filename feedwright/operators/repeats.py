"""Detect duplicate files, duplicate records and changes between snapshots.

Lines are compared by SHA-256 digest, so shuffle size does not depend on line length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.operators.deliveries import (
    DELIVERY_KEY,
    VALUE_COLUMNS,
    Deliveries,
    delivery_filter_sql,
)
from feedwright.scale.lookup import CheckpointedTable
from feedwright.scale.ordered import with_preceding_aggregates
from feedwright.sources.landing import LandingZone
from feedwright.sources.line_table import LINE_BLOCK_BITS

_LINE_DIGEST_SQL = "unhex(sha2(line, 256)) AS digest"


def find_duplicate_files(zone: LandingZone) -> DataFrame:
    """Find files that have the same lines, in the same order, as an earlier file in the same folder.

    An order-independent checksum rules out nearly all files without shuffling their lines. Only the remaining
    candidates have their lines numbered to compute an order-dependent digest. Files are never compared pairwise.
    """
    files = CheckpointedTable.of(zone.files.select("file_id", "folder", "modified_at"))
    checksums = (
        zone.lines(files.select("file_id"))
        .groupBy("file_id")
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr("bit_xor(xxhash64(line)) AS content"),
        )
    )
    candidates = CheckpointedTable.of(
        _match_duplicates_to_original(files, checksums).select(*files.frame.columns)
    )

    line_digests = zone.lines(candidates.select("file_id")).selectExpr(
        "file_id", "line_pos", _LINE_DIGEST_SQL
    )
    numbered_digests = with_preceding_aggregates(
        line_digests, ["file_id"], "line_pos", LINE_BLOCK_BITS, sums={"place": F.lit(1)}
    )
    chunk_xor_exprs = (
        f"bit_xor(bigint(conv(substr(placed, {start}, 16), 16, -10)))"
        for start in (1, 17, 33, 49)
    )
    file_digests = (
        numbered_digests.selectExpr(
            "file_id", "sha2(concat(digest, binary(string(place))), 256) AS placed"
        )
        .groupBy("file_id")
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr(f"array({', '.join(chunk_xor_exprs)}) AS content"),
        )
    )
    duplicates = _match_duplicates_to_original(candidates, file_digests).where(
        "file_id != original_file_id"
    )
    return duplicates.select("file_id", "original_file_id", "folder", "line_count")


def _match_duplicates_to_original(
    files: CheckpointedTable, content_hashes: DataFrame
) -> DataFrame:
    """Return files that share a folder, line count and content hash, each with the ID of its group's earliest file."""
    group_keys = ["folder", "line_count", "content"]
    hashed_files = files.attach(content_hashes, ["file_id"])
    groups = hashed_files.groupBy(*group_keys).agg(
        F.expr("min(struct(modified_at, file_id)).file_id AS original_file_id"),
        F.expr("count(*) AS members"),
    )
    return files.derive(groups.where("members > 1")).attach(
        hashed_files, group_keys, spread_by=["file_id"]
    )


def count_duplicate_records(deliveries: Deliveries) -> DataFrame:
    """Count distinct non-blank records duplicated within each delivery, across its files or from earlier deliveries."""
    count_exprs = {
        "records": "sum(copies)",
        "distinct_records": "count(*)",
        "repeated_records": "count_if(copies > 1)",
        "in_several_files": "count_if(spread)",
        "seen_before": "count_if(first_request < unique_id)",
    }
    delivery_counts = (
        deliveries.records()
        .where("trim(line) != ''")
        .groupBy(*DELIVERY_KEY, F.expr(_LINE_DIGEST_SQL))
        .agg(
            F.expr("count(*) AS copies"),
            F.expr("min(file_id) != max(file_id) AS spread"),
        )
        .selectExpr(
            "*", "min(unique_id) OVER (PARTITION BY digest, tableid) AS first_request"
        )
        .groupBy(*DELIVERY_KEY)
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in count_exprs.items()))
    )
    deliveries_with_counts = deliveries.listing().frame.join(
        delivery_counts, DELIVERY_KEY, "left"
    )
    return deliveries_with_counts.fillna(0, list(count_exprs)).select(
        "tableid", "folder", *count_exprs
    )


def diff_snapshots(deliveries: Deliveries, key_column: str, key_type: str) -> DataFrame:
    """Find entities added, removed or changed between each target's two most recent deliveries.

    An entity is identified by ``key_column`` and may have many records. A column has changed if its set of values
    differs. Sets are compared value by value in an aggregation, so they never have to be collected.
    """
    ranked = deliveries.listing().frame.selectExpr(
        *DELIVERY_KEY,
        "row_number() OVER (PARTITION BY tableid ORDER BY unique_id DESC) AS age",
        "count(*) OVER (PARTITION BY tableid) AS deliveries",
    )
    rank_by_delivery = {
        (row.tableid, row.unique_id): row.age
        for row in ranked.where("age <= 2 AND deliveries >= 2").collect()
    }
    is_latest_sql = delivery_filter_sql(
        delivery for delivery, rank in rank_by_delivery.items() if rank == 1
    )
    snapshots = deliveries.only(rank_by_delivery)
    presence_flags = (
        F.expr("bool_or(in_new) AS in_new"),
        F.expr("bool_or(in_old) AS in_old"),
    )
    entity_diffs = (
        snapshots.cells(
            keep=[
                f"{snapshots.value_sql(key_column, key_type)} AS entity",
                f"{is_latest_sql} AS in_new",
            ]
        )
        .where("entity IS NOT NULL")
        .withColumn("in_old", ~F.col("in_new"))
        .groupBy("tableid", "entity", "column_id", *VALUE_COLUMNS)
        .agg(*presence_flags)
        .groupBy("tableid", "entity")
        .agg(
            F.expr(
                "collect_set(CASE WHEN in_new != in_old THEN column_id END) AS differing"
            ),
            *presence_flags,
        )
        .where("size(differing) > 0")
    )
    return deliveries.with_definition(
        entity_diffs, "transform(columns, c -> (c.column_id, c.name)) AS names"
    ).selectExpr(
        "tableid",
        f"entity AS {key_column}",
        "CASE WHEN NOT in_old THEN 'added' WHEN NOT in_new THEN 'removed' ELSE 'changed' END AS change",
        "filter(names, c -> in_new AND in_old AND array_contains(differing, c.column_id)).name AS changed_columns",
    )
