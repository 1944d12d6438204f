"""Load lineage for curated tables: which targets and requests supplied the rows in each partition.

Each table version records these loads in its ``shares`` metadata. This lets one raw table be reloaded without
affecting the others in its partition, and stops a request that is processed late from overwriting newer data.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.scale.lookup import CheckpointedTable
from feedwright.sinks.partitioned import (
    PartitionKey,
    TableVersion,
    make_partition_key,
    extract_writer_id,
)
from feedwright.sinks.warehouse import Warehouse
from feedwright.sources.tables import create_empty_dataframe, create_inline_table
from feedwright.storage import escape_glob

PARTITION_SCHEMA = (
    "final_db STRING, table_name STRING, data_year INT, data_source STRING"
)


@dataclass(frozen=True)
class TargetLoad:
    """One target's load into one partition. ``writer`` is the ID in its file names, or None if it has no rows."""

    request: int
    tableid: int
    data_year: int | None
    dataset: str
    incremental: bool = True
    writer: str | None = None

    @property
    def partition(self) -> PartitionKey:
        return make_partition_key(self.data_year, self.dataset)

    @property
    def turn(self) -> tuple:
        return self.request, self.tableid, self.data_year is not None, self.data_year


class CuratedTable(NamedTuple):
    """A stored table populated by loads, with its database and table names as written in the definitions."""

    database: str
    name: str
    version: TableVersion

    @property
    def shares(self) -> list[TargetLoad]:
        return get_active_loads(get_load_history(self.version))


def get_load_history(version: TableVersion | None) -> list[TargetLoad]:
    """Return a version's recorded loads in order, including dropped loads that may still supersede a late request."""
    return (
        [TargetLoad(**entry) for entry in version.notes.get("shares", ())]
        if version
        else []
    )


def build_version_metadata(
    database: str, table_name: str, history: Iterable[TargetLoad]
) -> dict:
    """Build table version metadata, keeping the latest load in ``history`` per partition, target and load type."""
    latest_loads: dict[tuple, TargetLoad] = {}
    for load in reversed(_sort_by_load_order(history)):
        latest_loads.setdefault((load.partition, load.tableid, load.incremental), load)
    return {
        "database": database,
        "name": table_name,
        "shares": [asdict(load) for load in reversed(latest_loads.values())],
    }


def get_active_loads(history: Iterable[TargetLoad]) -> list[TargetLoad]:
    """Return the loads still active after replay by request, target and year. Each overwrites its target's rows in its
    partition and, unless incremental, drops all other partitions. A rerun of a load supersedes the earlier run.
    """
    active_loads: dict[tuple[PartitionKey, int], TargetLoad] = {}
    for load in _sort_by_load_order(history):
        if not load.incremental:
            active_loads = {
                key: other
                for key, other in active_loads.items()
                if other.partition == load.partition
            }
        active_loads[load.partition, load.tableid] = load
    return list(active_loads.values())


def list_curated_tables(warehouse: Warehouse) -> list[CuratedTable]:
    """List all warehouse tables populated from deliveries, in this run or an earlier one."""
    versions = (
        warehouse.table(*table).current() for table in warehouse.stored_tables()
    )
    return [
        CuratedTable(v.notes["database"], v.notes["name"], v)
        for v in versions
        if v and "shares" in v.notes
    ]


def build_active_load_listing(
    warehouse: Warehouse, tables: Iterable[CuratedTable]
) -> DataFrame:
    """Return one row per active load in ``tables``, with its partition, ``tableid``, ``unique_id`` and ``writer``."""
    rows = [
        (
            table.database,
            table.name,
            load.data_year,
            load.dataset,
            load.tableid,
            load.request,
            load.writer,
        )
        for table in tables
        for load in table.shares
    ]
    return create_inline_table(
        warehouse.spark,
        rows,
        f"{PARTITION_SCHEMA}, tableid BIGINT, unique_id BIGINT, writer STRING",
    )


def count_stored_rows(
    warehouse: Warehouse, tables: list[CuratedTable]
) -> CheckpointedTable:
    """For each active delivery in ``tables``, return its distinct per-partition row counts as ``stored_rows``.

    The counts come from the Parquet footers, so they do not depend on the table schemas.
    """
    spark = warehouse.spark
    folders = [
        escape_glob(folder)
        for table in tables
        for folder in table.version.partitions.values()
    ]
    if folders:
        file_counts_df = (
            spark.read.schema("_none INT")
            .parquet(*folders)
            .groupBy("_metadata.file_name")
            .count()
        )
    else:
        file_counts_df = create_empty_dataframe(spark, "file_name STRING, count BIGINT")
    writer_counts_df = file_counts_df.groupBy(
        extract_writer_id("file_name").alias("writer")
    ).agg(F.sum("count").alias("stored"))
    active_loads_df = (
        build_active_load_listing(warehouse, tables)
        .join(writer_counts_df, "writer", "left")
        .fillna({"stored": 0})
    )
    return CheckpointedTable.of(
        active_loads_df.groupBy("tableid", "unique_id").agg(
            F.collect_set("stored").alias("stored_rows")
        )
    )


def _sort_by_load_order(history: Iterable[TargetLoad]) -> list[TargetLoad]:
    return sorted(history, key=lambda load: load.turn)
