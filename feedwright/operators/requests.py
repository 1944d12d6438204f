"""Join load requests to table definitions to resolve their targets and check readiness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.functions import fields
from feedwright.functions.text import normalize_name
from feedwright.scale.lookup import CheckpointedTable
from feedwright.sources.definitions import Definitions

FEED_KEY_COLUMNS = ["dataset", "raw_table"]


def with_feed(requests: DataFrame) -> DataFrame:
    """Add the ``dataset`` and ``raw_table`` join keys, normalized to match the definitions."""
    return requests.selectExpr(
        "*",
        "upper(trim(dataset_id)) AS dataset",
        "upper(trim(table_name)) AS raw_table",
    )


def with_targets(requests: DataFrame, targets: CheckpointedTable) -> DataFrame:
    """Join each request to its feed's targets and add ``file_kind`` and ``separator``.

    The request's delimiter takes precedence over the target's. Defaults to a comma if neither is set.
    """
    separator_expr = f"CASE WHEN file_kind = '{fields.DELIMITED}' THEN {fields.separator_sql('given')} END"
    return (
        targets.attach(requests, FEED_KEY_COLUMNS, spread_by=["unique_id"])
        .selectExpr(
            "*",
            "coalesce(nullif(delimiter, ''), nullif(table_delimiter, ''), ',') AS given",
        )
        .selectExpr("*", f"{fields.file_kind_sql('given', 'file_format')} AS file_kind")
        .selectExpr(
            "* EXCEPT (given, delimiter, table_delimiter, file_format)",
            f"{separator_expr} AS separator",
        )
    )


def with_readiness(requests: DataFrame, definitions: Definitions) -> DataFrame:
    """Add ``tables_defined``, ``tables_with_columns`` and ``ready`` (true if targets exist and all have columns)."""
    target_counts = definitions.targets.frame.groupBy(*FEED_KEY_COLUMNS).agg(
        F.expr("count(*) AS tables_defined"),
        F.expr("count_if(size(columns) > 0) AS tables_with_columns"),
    )
    return (
        definitions.targets.derive(target_counts)
        .attach(requests, FEED_KEY_COLUMNS, "left", spread_by=["unique_id"])
        .fillna(0, ["tables_defined", "tables_with_columns"])
        .withColumn(
            "ready",
            F.expr("tables_defined > 0 AND tables_defined = tables_with_columns"),
        )
    )


def resolve_load_targets(requests: DataFrame, definitions: Definitions) -> DataFrame:
    """Return one row of load settings per request, target and registration."""
    distinct_requests = (
        with_feed(requests)
        .select("unique_id", "delimiter", *FEED_KEY_COLUMNS)
        .distinct()
    )
    return with_targets(distinct_requests, definitions.targets).selectExpr(
        "unique_id",
        "tableid",
        "inline(registrations)",
        "table_name",
        "load_type",
        "load_type = 'INCREMENTAL' AS incremental",
        "header_count",
        "footer_count",
        "file_kind",
        "separator",
    )


def resolve_validation_targets(
    requests: DataFrame, definitions: Definitions, catalog: DataFrame
) -> DataFrame:
    """Resolve the tables to validate each request against, using the dataset catalog.

    The request's table name is matched against curated names first, falling back to raw names if none match.
    """
    unpivot_names_sql = (
        "stack(2, 'curated', table_name, 'raw', raw_table) AS (matched_on, asked_name)"
    )
    candidates = (
        definitions.targets.frame.where("size(file_columns) > 0")
        .selectExpr(
            "tableid",
            "dataset",
            "declared_width",
            "last_position",
            "registrations",
            unpivot_names_sql,
        )
        .selectExpr(
            "*",
            "bool_or(matched_on = 'curated') OVER (PARTITION BY dataset, asked_name) AS has_curated",
        )
        .where("matched_on = 'curated' OR NOT has_curated")
        .selectExpr("* EXCEPT (registrations, has_curated)", "inline(registrations)")
        .drop("data_year")
        .distinct()
        .join(
            catalog.select(
                F.col("sourceid").alias("dataset_id"),
                normalize_name("dataset").alias("dataset"),
            ),
            "dataset",
        )
    )
    distinct_requests = requests.selectExpr(
        "unique_id",
        "dataset_id",
        "upper(trim(table_name)) AS asked_name",
        "destination_path",
        "upper(delimiter) AS request_delimiter",
    ).distinct()
    return (
        CheckpointedTable.of(candidates)
        .attach(
            distinct_requests, ["dataset_id", "asked_name"], spread_by=["unique_id"]
        )
        .select(
            "unique_id",
            "tableid",
            "stage_db",
            "final_db",
            "dataset",
            "matched_on",
            "destination_path",
            "request_delimiter",
            "declared_width",
            "last_position",
        )
    )
