"""Storage and Spark catalog registration for the target databases and tables of loads."""

from __future__ import annotations

import re
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedwright import storage
from feedwright.functions.sql import identifier, literal
from feedwright.schemas import PARTITION_COLUMNS
from feedwright.sinks.partitioned import (
    PartitionedTable,
    PartitionKey,
    TableVersion,
    parse_partition,
)


@dataclass(frozen=True)
class Warehouse:
    """Tables stored at ``<folder>/<database>/<table>``, with ``prefix`` prepended to database names in the catalog.

    Tables are registered as external, so dropping one never deletes data, and they can be re-registered from
    storage at any time. Nothing is lost in a session without a metastore.
    """

    spark: SparkSession
    folder: str
    prefix: str = ""

    def table(
        self,
        database: str,
        name: str,
        partition_by: tuple[str, ...] = PARTITION_COLUMNS,
    ) -> PartitionedTable:
        """Return a handle to the named table, which may not exist yet."""
        return PartitionedTable(
            self.spark,
            f"{self.folder}/{escape_name(database)}/{escape_name(name)}",
            partition_by,
        )

    def stored_tables(self) -> list[tuple[str, str]]:
        """List the database and name of every table in the warehouse folder."""
        return [
            tuple(path.split("/")[-3:-1])
            for path in storage.find(self.spark, self.folder, "*/*/_versions")
        ]

    def catalog_name(self, database: str, name: str) -> str:
        """Return the qualified table name for use in SQL."""
        return f"{self._database(database)}.{identifier(escape_name(name))}"

    def read(self, database: str, name: str) -> DataFrame:
        """Read a table through the catalog, registering it first if needed."""
        full_name = self.catalog_name(database, name)
        if not self.spark.catalog.tableExists(full_name) and (
            version := self.table(database, name).current()
        ):
            self._register(database, name, version)
        return self.spark.table(full_name)

    def save(
        self, database: str, name: str, df: DataFrame, partition_by: tuple[str, ...]
    ) -> DataFrame:
        """Overwrite a table with ``df`` and return the stored rows."""
        self.switch_to(
            database, name, self.table(database, name, partition_by).replace_all(df)
        )
        return self.read(database, name).select(*map(identifier, df.columns))

    def create_database(self, database: str) -> None:
        """Create a database if it does not exist."""
        location = literal(f"{self.folder}/{escape_name(database)}")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self._database(database)} LOCATION {location}"
        )

    def switch_to(
        self,
        database: str,
        name: str,
        version: TableVersion,
        staged: Collection[str] = (),
    ) -> None:
        """Register a newly published version in the catalog, then retire data not referenced by it or ``staged``."""
        self._register(database, name, version)
        self.table(database, name, version.partition_by).retire_unused(version, staged)

    def _register(self, database: str, name: str, version: TableVersion) -> None:
        """Point the catalog table at ``version``. If the schema changed, create a staging table and swap it in."""
        catalog = self.spark.catalog
        full_name = self.catalog_name(database, name)
        self.create_database(database)
        if not catalog.tableExists(full_name):
            self._define(full_name, self.table(database, name).folder, version)
        elif catalog.getTable(full_name).tableType != "EXTERNAL":
            raise PermissionError(
                f"{full_name} is managed by the catalog, so changing it could delete its data."
            )
        elif _column_definitions_sql(
            self.spark.table(full_name).schema, version
        ) == _column_definitions_sql(version.schema, version):
            existing_keys = {
                parse_partition(row[0])
                for row in self.spark.sql(f"SHOW PARTITIONS {full_name}").collect()
            }
            self._set_partitions(full_name, version, existing_keys)
        else:
            staging_table = self.catalog_name(
                database, f"{name}_{storage.generate_unique_name()}"
            )
            self._define(staging_table, self.table(database, name).folder, version)
            self.spark.sql(f"DROP TABLE {full_name}")
            self.spark.sql(f"ALTER TABLE {staging_table} RENAME TO {full_name}")

    def _set_partitions(
        self, full_name: str, version: TableVersion, existing_keys: set[PartitionKey]
    ) -> None:
        def format_spec(key: PartitionKey) -> str:
            values = (
                f"{column} = {literal(value)}"
                for column, value in zip(version.partition_by, key)
            )
            return f"PARTITION ({', '.join(values)})"

        for key in existing_keys & version.partitions.keys():
            self.spark.sql(
                f"ALTER TABLE {full_name} {format_spec(key)} SET LOCATION {literal(version.partitions[key])}"
            )
        if added_keys := version.partitions.keys() - existing_keys:
            clauses = " ".join(
                f"{format_spec(key)} LOCATION {literal(version.partitions[key])}"
                for key in added_keys
            )
            self.spark.sql(f"ALTER TABLE {full_name} ADD {clauses}")
        if dropped_keys := existing_keys - version.partitions.keys():
            self.spark.sql(
                f"ALTER TABLE {full_name} DROP {', '.join(format_spec(key) for key in dropped_keys)}"
            )

    def _define(self, full_name: str, folder: str, version: TableVersion) -> None:
        self.spark.sql(
            f"CREATE TABLE {full_name} ({_column_definitions_sql(version.schema, version)}) USING parquet "
            f"PARTITIONED BY ({', '.join(version.partition_by)}) LOCATION {literal(folder)}"
        )
        self._set_partitions(full_name, version, set())

    def _database(self, database: str) -> str:
        return identifier(self.prefix + escape_name(database))


def escape_name(name: str) -> str:
    """Make a name safe for paths and any catalog: lowercase it and encode special characters as hex code points."""
    return re.sub("[^a-z0-9_]", lambda match: f"u{ord(match[0]):x}_", name.lower())


def _column_definitions_sql(schema: StructType, version: TableVersion) -> str:
    """Build the DDL column list, with the version's partition columns last."""
    columns = []
    for field in sorted(schema, key=lambda field: field.name in version.partition_by):
        comment = (
            f" COMMENT {literal(field.metadata['comment'])}"
            if "comment" in field.metadata
            else ""
        )
        columns.append(
            f"{identifier(field.name)} {field.dataType.simpleString()}{comment}"
        )
    return ", ".join(columns)
