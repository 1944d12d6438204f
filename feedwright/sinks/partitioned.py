"""Versioned Parquet tables whose partitions are replaced by pointing them at newly written folders.

Spark's overwrite modes are not atomic: they delete the old files first or move the new ones into place one by one,
so a failed job can corrupt the table. Here new data is written alongside the old, then committed with a small
manifest that maps each partition to its folder. Replaced data is moved out of the table folder and never deleted.
"""

from __future__ import annotations

import json
import posixpath
import re
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedwright import storage
from feedwright.sources.tables import create_empty_dataframe

# Partition column values, in the string form used to name partition folders.
PartitionKey = tuple[str | None, ...]

_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
# Spark includes the write job's ID in every output file name.
_WRITER_ID_PATTERN = "^part-[0-9]+-([0-9a-f-]{36})"


def extract_writer_id(file_name: Column | str) -> Column:
    """Extract the write job's ID from a data file name."""
    return F.regexp_extract(file_name, _WRITER_ID_PATTERN, 1)


def group_files_by_writer(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """Group a partition's files by the ID of the job that wrote them."""
    files_by_writer: dict[str, list[str]] = {}
    for path in storage.find(spark, folder, "part-*"):
        if match := re.match(_WRITER_ID_PATTERN, posixpath.basename(path)):
            files_by_writer.setdefault(match[1], []).append(path)
    return files_by_writer


def make_partition_key(*values: object) -> PartitionKey:
    """Build a partition key from column values. Spark writes empty strings and nulls to the same partition."""
    return tuple(None if value in (None, "") else str(value) for value in values)


def parse_partition(name: str) -> PartitionKey:
    """Parse a Spark partition name of the form ``<column>=<value>/...`` into a partition key."""
    values = (part.split("=", 1)[1] for part in name.split("/"))
    return tuple(
        None if value == _NULL_PARTITION_VALUE else unquote(value) for value in values
    )


@dataclass(frozen=True)
class TableVersion:
    """A table version: its schema (including partition columns), partition locations and writer metadata."""

    number: int
    schema: StructType
    partition_by: tuple[str, ...]
    partitions: Mapping[PartitionKey, str]
    notes: Mapping[str, Any]


@dataclass(frozen=True)
class PartitionedTable:
    """A single-writer table stored under ``folder``. A concurrent writer fails rather than causing a lost update."""

    spark: SparkSession
    folder: str
    partition_by: tuple[str, ...]

    def current(self) -> TableVersion | None:
        """Return the latest version, or None if the table does not exist yet."""
        manifest_paths = storage.find(self.spark, self.folder, "_versions/*.json")
        if not manifest_paths:
            return None
        manifest = json.loads(storage.read_text(self.spark, manifest_paths[-1]))
        schema = StructType.fromJson(manifest["schema"])
        partitions = self._by_key(manifest["partitions"])
        return TableVersion(
            manifest["number"],
            schema,
            tuple(manifest["partition_by"]),
            partitions,
            manifest.get("notes", {}),
        )

    def stage(self, df: DataFrame) -> dict[PartitionKey, str]:
        """Write ``df`` to a new folder that is not yet visible to readers, and return each partition's location."""
        load_dir = f"{self.folder}/_load={storage.generate_unique_name()}"
        df.write.partitionBy(*self.partition_by).parquet(load_dir)
        return self._by_key(map(self._relative, self._partition_folders(load_dir)))

    def publish(
        self,
        schema: StructType,
        partitions: Mapping[PartitionKey, str],
        after: TableVersion | None,
        **notes: Any,
    ) -> TableVersion:
        """Commit the version that follows ``after``, containing exactly ``partitions``."""
        version = TableVersion(
            after.number + 1 if after else 1,
            schema,
            self.partition_by,
            partitions,
            notes,
        )
        manifest = {
            "number": version.number,
            "schema": schema.jsonValue(),
            "partition_by": self.partition_by,
            "partitions": sorted(self._relative(path) for path in partitions.values()),
            "notes": notes,
        }
        storage.write_text(
            self.spark,
            f"{self.folder}/_versions/{version.number:012}.json",
            json.dumps(manifest),
        )
        return version

    def replace_all(self, df: DataFrame) -> TableVersion:
        """Overwrite the entire table with ``df``."""
        previous = self.current()
        return self.publish(df.schema, self.stage(df), previous)

    def replace_partitions(
        self, df: DataFrame, emptied: Iterable[PartitionKey] = ()
    ) -> TableVersion:
        """Overwrite the partitions present in ``df``, drop any others listed in ``emptied``, and keep the rest."""
        previous = self.current()
        dropped = set(emptied)
        retained = (
            {
                key: path
                for key, path in previous.partitions.items()
                if key not in dropped
            }
            if previous
            else {}
        )
        return self.publish(df.schema, retained | self.stage(df), previous)

    def read(self, partition_keys: Iterable[PartitionKey] | None = None) -> DataFrame:
        """Read the current version, optionally pruned to ``partition_keys``. Later commits do not affect the result."""
        version = self.current()
        if version is None:
            raise FileNotFoundError(f"There is no table at {self.folder}")
        keys = (
            version.partitions.keys()
            if partition_keys is None
            else version.partitions.keys() & set(partition_keys)
        )
        if not keys:
            return create_empty_dataframe(self.spark, version.schema)
        reader = self.spark.read.schema(version.schema).option("basePath", self.folder)
        return reader.parquet(
            *(storage.escape_glob(version.partitions[key]) for key in keys)
        ).drop("_load")

    @property
    def retired_folder(self) -> str:
        """The folder where replaced data is retained until the table's owner removes it. No job reads it."""
        parent, name = posixpath.split(self.folder)
        return f"{parent}/_retired/{name}"

    def retire(self, paths: Iterable[str]) -> None:
        """Move files or folders of this table to ``retired_folder``, preserving their relative paths."""
        for path in paths:
            relative_parent = posixpath.dirname(path[path.rindex("/_load=") :])
            storage.move_files(
                self.spark, [path], self.retired_folder + relative_parent
            )

    def retire_unused(
        self, version: TableVersion, staged: Collection[str] = ()
    ) -> None:
        """Retire replaced partitions and incomplete loads, except the ``staged`` folders awaiting commit."""
        used_paths = {
            self._relative(path) for path in (*version.partitions.values(), *staged)
        }
        used_loads = {path.split("/")[0] for path in used_paths}
        for load_dir in storage.find(self.spark, self.folder, "_load=*"):
            if posixpath.basename(load_dir) in used_loads:
                self.retire(
                    path
                    for path in self._partition_folders(load_dir)
                    if self._relative(path) not in used_paths
                )
            else:
                self.retire([load_dir])

    def _partition_folders(self, load_dir: str) -> list[str]:
        return storage.find(
            self.spark,
            load_dir,
            "/".join(f"{column}=*" for column in self.partition_by),
        )

    def _relative(self, partition_folder: str) -> str:
        """Return the relative path ``_load=<name>/<column>=<value>/...``, which stays valid if the table is moved."""
        return "/".join(partition_folder.split("/")[-1 - len(self.partition_by) :])

    def _by_key(self, relative_folders: Iterable[str]) -> dict[PartitionKey, str]:
        return {
            parse_partition(path.split("/", 1)[1]): f"{self.folder}/{path}"
            for path in relative_folders
        }
