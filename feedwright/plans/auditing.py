"""Reconcile stored curated tables against the current contents of their landing folders."""

from __future__ import annotations

from collections import defaultdict
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright import schemas
from feedwright.functions.sql import case_when_sql, identifier, literal, in_list_sql
from feedwright.functions.text import check_status
from feedwright.operators.deliveries import (
    DELIVERY_KEY,
    Deliveries,
    delivery_filter_sql,
)
from feedwright.plans.loader import get_data_column_types
from feedwright.plans.shares import (
    PARTITION_SCHEMA,
    CuratedTable,
    list_curated_tables,
    build_active_load_listing,
)
from feedwright.plans.validating import record_row_counts
from feedwright.scale.concurrent import run_concurrently
from feedwright.scale.lookup import checkpoint_dataframe
from feedwright.site import Site
from feedwright.sources.tables import create_empty_dataframe, union_all

_PARTITION_KEY_COLUMNS = ["final_db", "table_name", *schemas.PARTITION_COLUMNS]
_COUNT_COLUMNS = [
    "file_records",
    "table_records",
    "missing_rows",
    "extra_rows",
    "unreadable_files",
]


def audit_stored_tables(site: Site) -> DataFrame:
    """Reconcile each stored partition with the records currently in its deliveries' landing folders.

    Detects late-arriving, rewritten, deleted or unreadable files, and rows lost from a table. ``missing_rows`` counts
    source records with no matching stored row and ``extra_rows`` the reverse, including duplicates. Only a digest of
    each row is shuffled. The source and table counts and the status are recorded under the partition's latest request.
    """
    tables = list_curated_tables(site.warehouse)
    delivery_keys = {
        (target.tableid, target.request) for table in tables for target in table.shares
    }
    requests = site.table("load_requests").where(
        in_list_sql("unique_id", {request_id for _, request_id in delivery_keys})
    )
    requests = requests.withColumn("request", F.col("unique_id"))
    deliveries = Deliveries.find(
        requests, site.definitions, site.landing, apart_by=["request"]
    ).only(delivery_keys)
    zone, unreadable_files = deliveries.zone.without_unreadable(deliveries.files)
    readable_files = deliveries.files.frame.join(
        unreadable_files.select("file_id"), "file_id", "left_anti"
    )
    readable_deliveries = Deliveries.of_files(readable_files, zone, site.definitions)

    empty_digests = create_empty_dataframe(
        site.spark, f"{PARTITION_SCHEMA}, digest BINARY, in_files BOOLEAN"
    )
    digests = run_concurrently(
        site.spark,
        (
            partial(_compute_row_digests, site, table, readable_deliveries)
            for table in tables
        ),
    )
    digest_counts = (
        union_all(empty_digests, *digests)
        .groupBy(*_PARTITION_KEY_COLUMNS, "digest")
        .agg(
            F.expr("count_if(in_files) AS file_records"),
            F.expr("count_if(NOT in_files) AS table_records"),
        )
        .selectExpr(
            "* EXCEPT (digest)",
            "greatest(file_records - table_records, 0) AS missing_rows",
            "greatest(table_records - file_records, 0) AS extra_rows",
        )
    )
    active_loads = build_active_load_listing(site.warehouse, tables).join(
        unreadable_files.select(*DELIVERY_KEY, "file_id"), DELIVERY_KEY, "left"
    )
    partitions = active_loads.groupBy(*_PARTITION_KEY_COLUMNS).agg(
        F.count_distinct("file_id").alias("unreadable_files"),
        F.max("unique_id").alias("refid"),
    )
    audit_results = checkpoint_dataframe(
        partitions.unionByName(digest_counts, allowMissingColumns=True)
        .groupBy(*_PARTITION_KEY_COLUMNS)
        .agg(
            *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in _COUNT_COLUMNS),
            F.max("refid").alias("refid"),
        )
        .withColumn(
            "status",
            check_status(F.expr("missing_rows + extra_rows + unreadable_files = 0")),
        )
    )
    ledger_aliases = (
        "data_source AS dataset_id",
        "final_db AS data_location",
        "table_name AS object_name",
    )
    record_row_counts(
        site, audit_results.selectExpr("*", *ledger_aliases), schemas.STORED_ROWS_CHECK
    )
    return audit_results.drop("refid")


def _compute_row_digests(
    site: Site, table: CuratedTable, deliveries: Deliveries
) -> DataFrame:
    """Return the partition key and digest of each of a table's stored rows and source records."""
    column_types = get_data_column_types(table.version.schema)
    # Adding zero normalizes -0.0 to 0.0 so that both produce the same digest.
    value_exprs = (
        f"{identifier(name)}{' + 0' * (sql_type in ('float', 'double'))}"
        for name, sql_type in column_types.items()
    )
    digest_sql = f"unhex(md5(to_json(struct({', '.join(f'{expr} AS c{index}' for index, expr in enumerate(value_exprs))}))))"
    table_literals = literal(table.database), literal(table.name)

    partitions_by_delivery = defaultdict(list)
    for target in table.shares:
        partitions_by_delivery[target.tableid, target.request].append(
            f"(int({literal(target.data_year)}), {literal(target.dataset)})"
        )
    branches = (
        (delivery_filter_sql([delivery]), f"array({', '.join(partitions)})")
        for delivery, partitions in partitions_by_delivery.items()
    )
    partitions_sql = case_when_sql(
        branches, "ARRAY<STRUCT<data_year: INT, data_source: STRING>>"
    )
    source_df = deliveries.only(partitions_by_delivery).values(
        column_types, keep=[f"inline({partitions_sql})"]
    )
    stored_df = site.warehouse.table(table.database, table.name).read()
    sides = ((source_df, "true"), (stored_df, "false"))
    return union_all(
        *(
            df.selectExpr(
                *table_literals,
                "data_year",
                "nvl(data_source, '')",
                digest_sql,
                in_files,
            )
            for df, in_files in sides
        )
    )
