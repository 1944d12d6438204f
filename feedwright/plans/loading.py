"""Load jobs for the full warehouse, a single curated table, or a table's delivery history."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright import schemas
from feedwright.functions.sql import case_when_sql, identifier, literal
from feedwright.functions.text import check_status
from feedwright.operators.deliveries import DELIVERY_KEY, Deliveries
from feedwright.plans.loader import (
    Load,
    Loader,
    SchemaMismatchError,
    TableName,
    build_curated_schema,
    get_data_column_types,
    prune_superseded_loads,
)
from feedwright.plans.shares import (
    PARTITION_SCHEMA,
    CuratedTable,
    list_curated_tables,
    build_active_load_listing,
)
from feedwright.plans.validating import record_row_counts
from feedwright.scale.concurrent import run_concurrently
from feedwright.scale.lookup import CheckpointedTable, checkpoint_dataframe
from feedwright.sinks.partitioned import extract_writer_id
from feedwright.site import Site
from feedwright.sources.definitions import Definitions, TableSpec
from feedwright.sources.tables import create_empty_dataframe, union_all

# Fallback database for tables that are loaded by name and have no registered database.
DEFAULT_DATABASE = "CURATED"


def plan_registered_loads(
    specs: Mapping[int, TableSpec],
    latest_requests: Mapping[int, int],
    singly: bool = False,
) -> list[Load]:
    """Return the loads required by the definitions, ordered by request, target and year.

    ``latest_requests`` maps each target to the request ID of the delivery to load into every database and year
    registered for it. Unless ``singly`` is set, each load also includes the deliveries of the other raw tables
    that share its partition, so that they do not overwrite one another.
    """
    loads = []
    for tableid in sorted(
        latest_requests, key=lambda tableid: (latest_requests[tableid], tableid)
    ):
        spec = specs[tableid]
        delivery_keys = (
            ((tableid, latest_requests[tableid]),)
            if singly
            else _get_partition_delivery_keys(spec, specs, latest_requests)
        )
        for year in spec.years:
            databases = {
                entry.final_db
                for entry in spec.registrations
                if entry.data_year == year and entry.final_db
            }
            for database in sorted(databases):
                loads.append(
                    Load(
                        database,
                        spec.table_name,
                        year,
                        spec.dataset,
                        spec.incremental,
                        delivery_keys,
                    )
                )
    return loads


def load_all(site: Site) -> list[TableName]:
    """Build every curated table from the current deliveries, and return the tables that were loaded."""
    deliveries = site.deliveries.current()
    loads = _plan_full_load(deliveries)
    staging_databases = {
        entry.stage_db
        for spec in deliveries.specs.values()
        for entry in spec.registrations
    }
    for database in filter(None, staging_databases):
        site.warehouse.create_database(database)
    Loader(site.warehouse, deliveries).run(loads)
    return sorted({load.table for load in loads})


def build_lineage(site: Site) -> DataFrame:
    """Return the source files each partition would have after ``load_all``, with their request ID and record count."""
    deliveries = site.deliveries.current()
    partition_columns = ["final_db", "table_name", "data_year", "data_source"]
    destinations = defaultdict(list)
    for load in _plan_full_load(deliveries):
        for tableid, _ in load.deliveries:
            destinations[f"tableid = {tableid}"].append(
                f"({literal(load.database)}, int({literal(load.data_year)}))"
            )
    branches = (
        (condition, f"array({', '.join(structs)})")
        for condition, structs in destinations.items()
    )
    destinations_sql = case_when_sql(
        branches, "ARRAY<STRUCT<final_db: STRING, data_year: INT>>"
    )
    lineage_df = deliveries.record_counts().selectExpr(
        "*", "dataset AS data_source", f"inline({destinations_sql})"
    )
    return lineage_df.select(
        *partition_columns, *DELIVERY_KEY, "file_id", "record_count"
    )


def refresh_table(
    site: Site, table_name: str, type_overrides: Mapping[str, str] | None = None
) -> DataFrame:
    """Load a curated table's current deliveries for all datasets and years together, and return the stored table.

    If all its targets are incremental, partitions without a delivery are kept; otherwise the table is rebuilt.
    ``type_overrides`` replaces the declared types of the given columns.
    """
    deliveries = (
        site.deliveries.with_types(table_name, type_overrides or {})
        .of_table(table_name)
        .current()
    )
    database = get_primary_database(site, table_name)
    latest_requests = dict(get_delivery_keys(deliveries))
    loads = prune_superseded_loads(
        Load(
            database,
            table_name,
            year,
            spec.dataset,
            True,
            _get_partition_delivery_keys(spec, deliveries.specs, latest_requests),
        )
        for spec in deliveries.specs.values()
        for year in spec.years
    )
    if not all(spec.incremental for spec in deliveries.specs.values()):
        loads[0] = replace(loads[0], incremental=False)
    Loader(site.warehouse, deliveries).run(loads)
    return _read_table_or_empty(site, deliveries, database, table_name)


def replay_deliveries(
    site: Site,
    table_name: str,
    incremental: bool,
    type_overrides: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load a curated table's full delivery history in request order, and return the stored table.

    Each load creates a table version, overwriting one partition if ``incremental`` and the whole table otherwise.
    """
    history = site.deliveries.with_types(table_name, type_overrides or {}).of_table(
        table_name
    )
    database = get_primary_database(site, table_name)
    loads = [
        Load(
            database,
            table_name,
            year,
            history.specs[tableid].dataset,
            incremental,
            ((tableid, request_id),),
        )
        for tableid, request_id in get_delivery_keys(history)
        for year in history.specs[tableid].years
    ]
    loader = Loader(site.warehouse, history)
    errors = loader.stage(loads)
    publishable_loads = list(takewhile(lambda load: load not in errors, loads))
    for index, load in enumerate(publishable_loads):
        loader.publish([load], later=publishable_loads[index + 1 :])
    if errors:
        raise errors[loads[len(publishable_loads)]]
    return _read_table_or_empty(site, history, database, table_name)


def attempt_load(
    site: Site, tableid: int, definitions: Definitions, incremental: bool
) -> DataFrame:
    """Load a target's current delivery into its latest year, using ``definitions`` that may have changed.

    Returns one row describing the resulting table: ``outcome``, ``column_names``, ``row_count`` and non-null
    ``value_count``. If an incremental load would change the schema, the outcome is 'Failed' and the table is unchanged.
    """
    deliveries = (
        replace(site.deliveries, definitions=definitions)
        .of_targets([tableid])
        .current()
    )
    spec = deliveries.specs[tableid]
    delivery_keys = tuple(get_delivery_keys(deliveries))
    database = get_primary_database(site, spec.table_name)
    load = Load(
        database,
        spec.table_name,
        spec.years[-1],
        spec.dataset,
        incremental,
        delivery_keys,
    )
    try:
        Loader(site.warehouse, deliveries).run([load])
        outcome = schemas.COMPLETED
    except SchemaMismatchError:
        outcome = schemas.FAILED
    table_df = site.warehouse.read(database, spec.table_name)
    columns = list(get_data_column_types(table_df.schema))
    return table_df.selectExpr(
        f"{literal(spec.table_name)} AS table_name",
        f"{literal(outcome)} AS outcome",
        f"array({', '.join(literal(column.upper()) for column in columns)}) AS column_names",
        "count(*) AS row_count",
        f"coalesce(sum({value_count_sql(columns)}), 0) AS value_count",
    )


def reconcile_table(
    site: Site, table_name: str, table_df: DataFrame
) -> CheckpointedTable:
    """Compare record counts per ``partition`` between the source files and ``table_df``, and record the results.

    The ledger rows are attributed to the latest request that supplied data to the partition.
    """
    partition = F.struct(*schemas.PARTITION_COLUMNS).alias("partition")
    deliveries = site.deliveries.of_table(table_name).current()
    source_counts_df = (
        deliveries.with_definition(
            deliveries.record_counts(),
            "array_distinct(registrations.data_year) AS years",
        )
        .selectExpr("*", "explode(years) AS data_year", "dataset AS data_source")
        .groupBy(partition)
        .agg(
            F.expr("sum(record_count) AS file_records"),
            F.expr("max(unique_id) AS refid"),
            F.expr("max_by(folder, unique_id) AS data_location"),
        )
    )
    table_counts_df = (
        table_df.groupBy(*schemas.PARTITION_COLUMNS).count().select(partition, "count")
    )
    counts = CheckpointedTable.of(
        source_counts_df.join(table_counts_df, "partition", "left")
        .selectExpr("* EXCEPT (count)", "coalesce(count, 0) AS table_records")
        .withColumn("status", check_status(F.expr("file_records = table_records")))
    )
    audit_columns = (
        "partition.data_source AS dataset_id",
        f"{literal(table_name)} AS object_name",
    )
    record_row_counts(
        site, counts.frame.selectExpr("*", *audit_columns), schemas.RECORD_COUNT_CHECK
    )
    return counts.select("partition", "file_records", "table_records", "status")


def summarize_partitions(site: Site, tables: Sequence[TableName]) -> DataFrame:
    """Return the ``row_count`` and non-null ``value_count`` of each stored partition in ``tables``."""

    def read_value_counts(database: str, table_name: str) -> DataFrame:
        table_df = site.warehouse.read(database, table_name)
        count_sql = value_count_sql(list(get_data_column_types(table_df.schema)))
        return table_df.selectExpr(
            literal(database),
            literal(table_name),
            *schemas.PARTITION_COLUMNS,
            count_sql,
        )

    empty_df = create_empty_dataframe(site.spark, f"{PARTITION_SCHEMA}, filled INT")
    return (
        union_all(
            empty_df,
            *run_concurrently(
                site.spark, (partial(read_value_counts, *table) for table in tables)
            ),
        )
        .groupBy("final_db", "table_name", *schemas.PARTITION_COLUMNS)
        .agg(F.expr("count(*) AS row_count"), F.expr("sum(filled) AS value_count"))
    )


def share_summary(site: Site) -> DataFrame:
    """Summarize the active loads in the curated tables.

    For each partition and ``tableid``, returns the request that supplied the rows, with their ``row_count`` and
    non-null ``value_count`` as read back from the tables.
    """

    def read_value_counts(table: CuratedTable) -> DataFrame:
        table_df = site.warehouse.read(table.database, table.name)
        return table_df.select(
            "_metadata.file_name",
            F.expr(value_count_sql(list(get_data_column_types(table_df.schema)))),
        )

    tables = list_curated_tables(site.warehouse)
    empty_df = create_empty_dataframe(site.spark, "file_name STRING, filled INT")
    writer_counts_df = (
        union_all(
            empty_df,
            *run_concurrently(
                site.spark, (partial(read_value_counts, table) for table in tables)
            ),
        )
        .groupBy(extract_writer_id("file_name").alias("writer"))
        .agg(F.expr("count(*) AS row_count"), F.expr("sum(filled) AS value_count"))
    )
    return checkpoint_dataframe(
        build_active_load_listing(site.warehouse, tables)
        .join(writer_counts_df, "writer")
        .drop("writer")
    )


def value_count_sql(columns: Sequence[str]) -> str:
    """Build SQL that counts a row's non-null ``columns``. The sum is a balanced tree, as there may be hundreds."""
    if len(columns) <= 1:
        return f"int({identifier(columns[0])} IS NOT NULL)" if columns else "0"
    middle = len(columns) // 2
    return (
        f"({value_count_sql(columns[:middle])} + {value_count_sql(columns[middle:])})"
    )


def get_delivery_keys(deliveries: Deliveries) -> list[tuple[int, int]]:
    """Return the (tableid, unique_id) of each delivery to load, ordered by request and target."""
    keys = deliveries.files.distinct(*DELIVERY_KEY).frame.collect()
    return [
        tuple(key) for key in sorted(keys, key=lambda key: (key.unique_id, key.tableid))
    ]


def get_primary_database(site: Site, table_name: str) -> str:
    """Return the alphabetically first database a curated table is registered in, or ``DEFAULT_DATABASE``."""
    specs = site.definitions.specs_named([table_name]).values()
    databases = (entry.final_db for spec in specs for entry in spec.registrations)
    return min(filter(None, databases), default=DEFAULT_DATABASE)


def _plan_full_load(deliveries: Deliveries) -> list[Load]:
    return prune_superseded_loads(
        plan_registered_loads(deliveries.specs, dict(get_delivery_keys(deliveries)))
    )


def _get_partition_delivery_keys(
    spec: TableSpec, specs: Mapping[int, TableSpec], latest_requests: Mapping[int, int]
) -> tuple[tuple[int, int], ...]:
    return tuple(
        (tableid, request_id)
        for tableid, request_id in sorted(latest_requests.items())
        if (specs[tableid].dataset, specs[tableid].table_name)
        == (spec.dataset, spec.table_name)
    )


def _read_table_or_empty(
    site: Site, deliveries: Deliveries, database: str, table_name: str
) -> DataFrame:
    """Read the stored table, or return an empty DataFrame if it has never been loaded."""
    if site.warehouse.table(database, table_name).current() is None:
        return create_empty_dataframe(
            site.spark,
            build_curated_schema(
                deliveries.definitions.specs_named([table_name]).values()
            ),
        )
    return site.warehouse.read(database, table_name)
