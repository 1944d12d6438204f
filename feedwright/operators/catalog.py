"""Dataset catalog reports: latest loads, freshness and per-load statistics."""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.functions.sql import case_when_sql
from feedwright.functions.times import timestamp_ntz_literal
from feedwright.operators.deliveries import (
    DELIVERY_KEY,
    HAS_VALUE_SQL,
    VALUE_COLUMNS,
    Deliveries,
)
from feedwright.scale.lookup import CheckpointedTable

# Maximum number of days allowed between loads, by declared update frequency.
MAX_AGE_DAYS = {"WEEKLY": 7, "MONTHLY": 31, "QUARTERLY": 92}


def get_latest_loads(catalog: DataFrame, loads: DataFrame) -> DataFrame:
    """Join each dataset's catalog metadata to its most recent load, keeping all ties."""
    latest = loads.groupBy("sourceid").agg(F.expr("max(ingestion_ts) AS ingestion_ts"))
    metadata = catalog.drop("entity_table", "entity_field")
    detail_columns = [
        column
        for column in (*metadata.columns, *loads.columns)
        if column not in ("dataset", "sourceid")
    ]
    latest_loads = CheckpointedTable.of(metadata.join(latest, "sourceid")).attach(
        loads, ["sourceid", "ingestion_ts"]
    )
    return latest_loads.select("dataset", "sourceid", *detail_columns)


def check_freshness(
    catalog: DataFrame, loads: DataFrame, as_of_date: date
) -> DataFrame:
    """Check the age of each dataset's last load before ``as_of_date`` against the limit for its update frequency."""
    prior_loads = loads.where(
        F.col("ingestion_ts")
        < timestamp_ntz_literal(datetime.combine(as_of_date, time()))
    )
    max_age_cases = (
        (f"upper(trim(update_frequency)) = '{name}'", str(days))
        for name, days in MAX_AGE_DAYS.items()
    )
    state = """CASE WHEN last_load IS NULL THEN 'never loaded' WHEN allowed_days IS NULL THEN 'unscheduled'
                    WHEN age_days > allowed_days THEN 'overdue' ELSE 'fresh' END"""
    return (
        catalog.join(
            prior_loads.groupBy("sourceid").agg(
                F.expr("max(ingestion_ts) AS last_load")
            ),
            "sourceid",
            "left",
        )
        .selectExpr(
            "sourceid",
            "last_load",
            f"datediff(DATE '{as_of_date}', CAST(last_load AS DATE)) AS age_days",
            f"{case_when_sql(max_age_cases, 'INT')} AS allowed_days",
        )
        .withColumn("state", F.expr(state))
    )


def load_statistics(deliveries: Deliveries, catalog: DataFrame) -> DataFrame:
    """Return the arrival time, record count and distinct entity count per catalog entry and delivery of its dataset.

    Entities are the values of the column named by the catalog entry. The count is null if there is no such column.
    """
    normalized_catalog = catalog.selectExpr(
        "sourceid",
        *(
            f"upper(trim({name})) AS {name}"
            for name in ("dataset", "entity_table", "entity_field")
        ),
    )
    entity_column_sql = "get(filter(columns, c -> table_name = entity_table AND c.name = entity_field), 0).column_id"
    entries = CheckpointedTable.of(
        normalized_catalog.join(
            deliveries.definitions.targets.frame, "dataset"
        ).selectExpr("sourceid", "tableid", f"{entity_column_sql} AS column_id"),
        counted="collect_set(CASE WHEN column_id IS NOT NULL THEN struct(tableid, column_id) END)",
    )
    entity_columns = {tuple(column) for column in entries.facts["counted"]}
    entity_counts = (
        deliveries.of_targets(tableid for tableid, _ in entity_columns)
        .cells(lambda spec, column: (spec.tableid, column.column_id) in entity_columns)
        .select(*DELIVERY_KEY, "column_id", *VALUE_COLUMNS)
        .distinct()
        .groupBy(*DELIVERY_KEY, "column_id")
        .agg(F.expr(f"count_if({HAS_VALUE_SQL}) AS entities"))
    )
    delivery_stats = (
        deliveries.record_counts()
        .groupBy(*DELIVERY_KEY, "folder")
        .agg(
            F.expr("max(modified_at) AS delivery_ts"),
            F.expr("sum(record_count) AS ingestion_row_cnt"),
        )
    )
    return (
        entries.attach(delivery_stats, ["tableid"])
        .join(entity_counts, [*DELIVERY_KEY, "column_id"], "left")
        .selectExpr(
            "sourceid",
            "tableid",
            "folder",
            "delivery_ts",
            "ingestion_row_cnt",
            "CASE WHEN column_id IS NOT NULL THEN coalesce(entities, 0) END AS entity_cnt",
        )
    )
