"""Load deliveries into curated tables.

A load has two phases. *Staging* reads, converts and writes the rows to a new folder; it does all the processing
and can fail. *Publishing* only points the table at that folder. Loads are therefore staged concurrently and
published in order, and a failed load leaves the table unchanged.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import takewhile
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField, StructType

from feedwright import storage
from feedwright.functions.sql import identifier, literal
from feedwright.operators.deliveries import Deliveries
from feedwright.plans.shares import (
    TargetLoad,
    get_load_history,
    build_version_metadata,
    get_active_loads,
)
from feedwright.scale.concurrent import run_concurrently
from feedwright.schemas import PARTITION_COLUMNS
from feedwright.sinks.partitioned import (
    PartitionKey,
    TableVersion,
    group_files_by_writer,
    make_partition_key,
)
from feedwright.sinks.warehouse import Warehouse
from feedwright.sources.definitions import TableSpec

# A curated table's database and name.
TableName = tuple[str, str]


class SchemaMismatchError(Exception):
    """Raised when an incremental load targets a stored table whose schema differs from the definitions."""


LOAD_ERRORS = (SchemaMismatchError, FileNotFoundError, PySparkException, Py4JJavaError)


@dataclass(frozen=True)
class Load:
    """An overwrite of one curated table partition with the records of deliveries, given as (tableid, unique_id).

    A load that is not ``incremental`` is a full refresh: it also drops all other partitions and replaces the schema.
    """

    database: str
    table_name: str
    data_year: int | None
    dataset: str
    incremental: bool
    deliveries: tuple[tuple[int, int], ...]

    @property
    def table(self) -> TableName:
        return self.database, self.table_name

    @property
    def partition(self) -> PartitionKey:
        return make_partition_key(self.data_year, self.dataset)

    @property
    def shares(self) -> list[TargetLoad]:
        partition_values = self.data_year, self.dataset
        return [
            TargetLoad(request_id, tableid, *partition_values, self.incremental)
            for tableid, request_id in self.deliveries
        ]


def prune_superseded_loads(loads: Iterable[Load]) -> list[Load]:
    """Return the minimal list of loads that produces the same table state as running all ``loads`` in order."""
    latest_loads: dict[TableName, dict[PartitionKey, Load]] = {}
    refreshed_tables: set[TableName] = set()
    for load in loads:
        if not load.incremental:
            latest_loads.pop(load.table, None)
            refreshed_tables.add(load.table)
        latest_loads.setdefault(load.table, {})[load.partition] = load
    return [
        replace(load, incremental=index > 0 or table not in refreshed_tables)
        for table, partitions in latest_loads.items()
        for index, load in enumerate(partitions.values())
    ]


def build_curated_schema(specs: Iterable[TableSpec]) -> StructType:
    """Build a curated table schema by merging the targets' columns by name and appending the partition columns.

    Descriptions become column comments. Columns declared with conflicting types fall back to STRING.
    """
    column_types: dict[str, str] = {}
    column_metadata: dict[str, dict[str, str]] = {}
    for column in (column for spec in specs for column in spec.columns):
        sql_type = column.value_type.sql_type
        column_types[column.stored_name] = (
            sql_type
            if column_types.get(column.stored_name, sql_type) == sql_type
            else "STRING"
        )
        if column.description:
            column_metadata.setdefault(
                column.stored_name, {"comment": column.description}
            )
    column_types.update(zip(PARTITION_COLUMNS, ("INT", "STRING")))
    base_schema = StructType.fromDDL(
        ", ".join(
            f"{identifier(name)} {sql_type}" for name, sql_type in column_types.items()
        )
    )
    return StructType(
        [
            StructField(
                column.name, column.dataType, metadata=column_metadata.get(column.name)
            )
            for column in base_schema
        ]
    )


def get_data_column_types(schema: StructType) -> dict[str, str]:
    """Return the SQL type of each non-partition column of a curated table."""
    return {
        column.name: column.dataType.simpleString()
        for column in schema
        if column.name not in PARTITION_COLUMNS
    }


def with_partition_columns(
    df: DataFrame, data_year: int | None, dataset: str
) -> DataFrame:
    """Add the partition columns. Year and source come from the definitions, never from the files."""
    return df.selectExpr(
        "*",
        f"CAST({literal(data_year)} AS INT) AS data_year",
        f"{literal(dataset)} AS data_source",
    )


class _StagedOutput(NamedTuple):
    """A target load's staging folder and the writer id in its file names. Both are None if it has no rows."""

    folder: str | None = None
    writer: str | None = None


@dataclass
class Loader:
    """Stages and publishes loads of ``deliveries``. Staging results are cached, so a revised plan repeats no work.

    With ``by_request``, a load replaces only the rows of its own targets and is ordered by request within the
    table's full load history. Otherwise it unconditionally overwrites its entire partition.
    """

    warehouse: Warehouse
    deliveries: Deliveries
    by_request: bool = False
    _schemas: dict[TableName, StructType] = field(default_factory=dict)
    _staged: dict[tuple[TableName, tuple], _StagedOutput | Exception] = field(
        default_factory=dict
    )

    def run(self, loads: Sequence[Load]) -> None:
        """Stage and publish all ``loads``. If any fails to stage, raise its error and publish nothing."""
        for error in self.stage(loads).values():
            raise error
        self.publish(loads)

    def stage(self, loads: Sequence[Load]) -> dict[Load, Exception]:
        """Write each load to staging, where it is not visible to readers, and return the errors of failed loads."""
        self._define_tables(loads)
        loads = self.effective(loads)
        errors = self._refusals(loads)
        target_loads = {
            (load.table, target.turn): target
            for load in loads
            if load not in errors
            for target in load.shares
        }
        pending_keys = sorted(
            target_loads.keys() - self._staged.keys(),
            key=lambda key: -len(self._schemas[key[0]]),
        )
        jobs = (
            partial(self._write_delivery, name, target_loads[name, order_key])
            for name, order_key in pending_keys
        )
        self._staged.update(
            zip(pending_keys, run_concurrently(self.warehouse.spark, jobs))
        )
        results = (
            (load, self._staged.get((load.table, target.turn)))
            for load in loads
            for target in load.shares
        )
        return errors | {
            load: result for load, result in results if isinstance(result, Exception)
        }

    def effective(self, loads: Sequence[Load]) -> list[Load]:
        """Return the loads that need to be written. With ``by_request``, skip those superseded by a newer load."""
        if not self.by_request:
            return list(loads)
        active_by_table = {
            name: get_active_loads(
                [
                    *get_load_history(self._stored(name)),
                    *(target for load in table_loads for target in load.shares),
                ]
            )
            for name, table_loads in _group_by_table(loads).items()
        }
        return [
            load
            for load in loads
            if any(target in active_by_table[load.table] for target in load.shares)
        ]

    def publish(self, loads: Sequence[Load], later: Sequence[Load] = ()) -> None:
        """Apply staged loads in order, with a single atomic update per table.

        Any other staged output for these tables is discarded unless it belongs to the ``later`` loads.
        """
        jobs = (
            partial(self._publish_table, name, table_loads, later)
            for name, table_loads in _group_by_table(loads).items()
        )
        run_concurrently(self.warehouse.spark, jobs)

    def _stored(self, name: TableName) -> TableVersion | None:
        return self.warehouse.table(*name).current()

    def _define_tables(self, loads: Sequence[Load]) -> None:
        new_tables = {
            name: table_loads
            for name, table_loads in _group_by_table(loads).items()
            if name not in self._schemas
        }
        specs = self.deliveries.definitions.specs_named(
            {table_name for _, table_name in new_tables}
        )
        for (database, table_name), table_loads in new_tables.items():
            target_ids = {
                tableid for load in table_loads for tableid, _ in load.deliveries
            }
            self._schemas[database, table_name] = build_curated_schema(
                spec
                for spec in specs.values()
                if spec.table_name == table_name
                and (
                    spec.tableid in target_ids
                    or any(entry.final_db == database for entry in spec.registrations)
                )
            )

    def _refusals(self, loads: Sequence[Load]) -> dict[Load, Exception]:
        """Return an error for each incremental load that would require a schema change to a stored table."""
        errors: dict[Load, Exception] = {}
        for name, table_loads in _group_by_table(loads).items():
            stored_version = self._stored(name)
            if stored_version and _column_types(stored_version.schema) != _column_types(
                self._schemas[name]
            ):
                error = SchemaMismatchError(
                    f"The columns of {'.'.join(name)} have changed; it needs a full refresh."
                )
                errors.update(
                    dict.fromkeys(
                        takewhile(lambda load: load.incremental, table_loads), error
                    )
                )
        return errors

    def _write_delivery(
        self, name: TableName, target: TargetLoad
    ) -> _StagedOutput | Exception:
        try:
            delivery = self.deliveries.only([(target.tableid, target.request)])
            return self._write(
                name,
                target,
                delivery.values(get_data_column_types(self._schemas[name])),
            )
        except LOAD_ERRORS as error:
            return error

    def _write(
        self, name: TableName, target: TargetLoad, df: DataFrame
    ) -> _StagedOutput:
        output_df = with_partition_columns(df, target.data_year, target.dataset).to(
            self._schemas[name]
        )
        for folder in self.warehouse.table(*name).stage(output_df).values():
            return _StagedOutput(
                folder, *group_files_by_writer(self.warehouse.spark, folder)
            )
        return _StagedOutput()

    def _converted(
        self, name: TableName, target: TargetLoad, old_version: TableVersion
    ) -> _StagedOutput:
        """Cast a target load's stored rows to the table's new column types and stage the result."""
        spark = self.warehouse.spark
        files = group_files_by_writer(spark, old_version.partitions[target.partition])[
            target.writer
        ]
        stored_df = spark.read.schema(old_version.schema).parquet(
            *map(storage.escape_glob, files)
        )
        cast_exprs = (
            f"try_cast({identifier(column) if column in stored_df.columns else 'NULL'} AS {sql_type}) AS {identifier(column)}"
            for column, sql_type in get_data_column_types(self._schemas[name]).items()
        )
        return self._write(name, target, stored_df.selectExpr(*cast_exprs))

    def _history_after(
        self, name: TableName, old_version: TableVersion | None, loads: Sequence[Load]
    ) -> list[TargetLoad]:
        history = get_load_history(old_version)
        for load in loads:
            staged_outputs = (
                self._staged.get((name, target.turn), _StagedOutput())
                for target in load.shares
            )
            target_loads = [
                replace(target, writer=output.writer)
                for target, output in zip(load.shares, staged_outputs)
            ]
            if not self.by_request:
                # Apply the overwrite now, then mark all target loads as incremental so none can drop another later.
                history = [
                    prior
                    for prior in get_active_loads(history)
                    if load.incremental and prior.partition != load.partition
                ]
                history, target_loads = (
                    [replace(target, incremental=True) for target in group]
                    for group in (history, target_loads)
                )
            history += target_loads
        return history

    def _publish_table(
        self, name: TableName, loads: Sequence[Load], later: Sequence[Load]
    ) -> None:
        """Publish a new table version. If a partition retains any files, new files move into its existing folder."""
        spark = self.warehouse.spark
        table = self.warehouse.table(*name)
        old_version = self._stored(name)
        is_full_refresh = old_version is None or not all(
            load.incremental for load in self.effective(loads)
        )
        schema = self._schemas[name] if is_full_refresh else old_version.schema
        history = self._history_after(name, old_version, loads)
        staged_folders = {
            output.writer: output.folder
            for output in self._staged.values()
            if isinstance(output, _StagedOutput)
        }
        if old_version and _has_type_change(old_version.schema, schema):
            for target in [
                target
                for target in get_active_loads(history)
                if target.writer and target.writer not in staged_folders
            ]:
                converted = self._converted(name, target, old_version)
                staged_folders[converted.writer] = converted.folder
                history.append(replace(target, writer=converted.writer))

        nonempty_loads = [
            target for target in get_active_loads(history) if target.writer
        ]
        partitions = {
            prior.partition: old_version.partitions[prior.partition]
            for prior in nonempty_loads
            if prior.writer not in staged_folders
        }
        reused_folders = list(partitions.values())
        for target in (
            target for target in nonempty_loads if target.writer in staged_folders
        ):
            if (
                partition_folder := partitions.setdefault(
                    target.partition, staged_folders[target.writer]
                )
            ) != staged_folders[target.writer]:
                storage.move_files(
                    spark,
                    group_files_by_writer(spark, staged_folders[target.writer])[
                        target.writer
                    ],
                    partition_folder,
                )
        if not is_full_refresh:
            # Partitions absent from the load history were written outside the loader, so preserve them.
            tracked_partitions = {
                target.partition
                for target in (*get_load_history(old_version), *history)
            }
            partitions |= {
                key: folder
                for key, folder in old_version.partitions.items()
                if key not in tracked_partitions
            }
        new_version = table.publish(
            schema, partitions, old_version, **build_version_metadata(*name, history)
        )
        for folder in reused_folders:
            for writer, files in group_files_by_writer(spark, folder).items():
                if writer not in {target.writer for target in nonempty_loads}:
                    table.retire(files)
        pending_outputs = (
            self._staged[name, target.turn]
            for load in later
            if load.table == name
            for target in load.shares
        )
        self.warehouse.switch_to(
            *name,
            new_version,
            [output.folder for output in pending_outputs if output.folder],
        )


def _has_type_change(old_schema: StructType, new_schema: StructType) -> bool:
    """Return whether any column changed type. Parquet reads tolerate added or dropped columns, but not type changes."""
    return any(
        column.name in old_schema.names
        and old_schema[column.name].dataType != column.dataType
        for column in new_schema
    )


def _group_by_table(loads: Iterable[Load]) -> dict[TableName, list[Load]]:
    loads_by_table: dict[TableName, list[Load]] = {}
    for load in loads:
        loads_by_table.setdefault(load.table, []).append(load)
    return loads_by_table


def _column_types(schema: StructType) -> dict[str, DataType]:
    return {column.name: column.dataType for column in schema}
