"""Append-only Parquet tables."""

from __future__ import annotations

import posixpath
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedwright import storage
from feedwright.functions.sql import identifier
from feedwright.functions.times import timestamp_ntz_literal
from feedwright.sources.tables import create_empty_dataframe, stream_parquet, union_all


@dataclass(frozen=True)
class Snapshot:
    """Compacted rows in ``folder`` that replace the table parts listed in ``absorbed``."""

    folder: str
    absorbed: frozenset[str]


@dataclass(frozen=True)
class AppendOnlyTable:
    """A table that stores each appended batch in a ``batch=<name>`` subfolder of ``folder``.

    ``history`` optionally lists paths of existing Parquet data to include as historical rows. They are read-only,
    so a job can work on a zero-copy clone of a large ledger.
    """

    spark: SparkSession
    folder: str
    schema: str
    history: tuple[str, ...] = ()
    snapshot: Snapshot | None = None

    def read(self) -> DataFrame:
        """Read the current live rows. Later appends do not affect the result."""
        if self.snapshot:
            return self.read_parts(self.parts())
        return self._read(*self.history, *self._own_folder())

    def parts(self) -> dict[str, str]:
        """Return the paths of all batches and history files, keyed by a name that changes with their content."""
        parts = {
            posixpath.basename(path): path
            for path in storage.find(self.spark, self.folder, "batch=*")
        }
        for history_path in self.history:
            parts |= storage.list_files_by_fingerprint(
                self.spark, history_path, unchanging="batch="
            )
        return parts

    def read_parts(self, parts: dict[str, str]) -> DataFrame:
        """Read the live rows of ``parts``: the snapshot, if any, plus the parts not compacted into it."""
        if not self.snapshot:
            return self._read(*parts.values())
        return self._read(
            self.snapshot.folder,
            *(parts[name] for name in parts.keys() - self.snapshot.absorbed),
        )

    def earlier(self) -> DataFrame:
        """Read only the historical rows."""
        return self._read(*self.history)

    def appended(self) -> DataFrame:
        """Read all rows ever appended, excluding historical rows."""
        return self._read(*self._own_folder())

    def stream(self, max_files: int) -> DataFrame:
        """Return a streaming DataFrame of the historical rows and all past and future appends."""
        storage.make_folder(self.spark, self.folder)
        paths = (self.folder, *self.history)
        return union_all(
            *(
                stream_parquet(self.spark, path, self.schema, max_files)
                for path in paths
            )
        )

    def has_batch(self, name: str = "*") -> bool:
        """Return whether the named batch exists, or whether any batch exists if no name is given."""
        return bool(storage.find(self.spark, self.folder, f"batch={name}"))

    def append(self, df: DataFrame, name: str | None = None) -> DataFrame:
        """Atomically append ``df``, conformed to the table schema, and return the stored batch.

        Named appends are idempotent: if batch ``name`` already exists, it is returned and nothing is written.
        """
        if name is None or not self.has_batch(name):
            name = name or storage.generate_unique_name()
            with storage.created_atomically(
                self.spark, f"{self.folder}/batch={name}"
            ) as staging_dir:
                self._conformed(df).write.parquet(staging_dir)
        return self._read(f"{self.folder}/batch={name}")

    def _own_folder(self) -> list[str]:
        return [self.folder] if storage.exists(self.spark, self.folder) else []

    def _conformed(self, df: DataFrame) -> DataFrame:
        types = {
            identifier(column.name): column.dataType.simpleString()
            for column in StructType.fromDDL(self.schema)
        }
        return df.selectExpr(
            *(
                f"CAST({name} AS {sql_type}) AS {name}"
                for name, sql_type in types.items()
            )
        )

    def _read(self, *paths: str) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return (
            reader.parquet(*map(storage.escape_glob, paths))
            if paths
            else create_empty_dataframe(self.spark, self.schema)
        )


@dataclass(frozen=True)
class Ledger(AppendOnlyTable):
    """An append-only table with an insert timestamp on every row."""

    time_column: str = "rec_insert_date"

    def record(
        self, df: DataFrame, timestamp: datetime, name: str | None = None
    ) -> DataFrame:
        """Append ``df`` with the job's ``timestamp``, skipping rows already written with that timestamp."""
        new_df = self._conformed(
            df.withColumn(self.time_column, timestamp_ntz_literal(timestamp))
        )
        if name is None and self.has_batch():
            existing_df = self.appended().where(
                F.col(self.time_column) == timestamp_ntz_literal(timestamp)
            )
            join_condition = " AND ".join(
                f"new.{identifier(col)} <=> old.{identifier(col)}"
                for col in existing_df.columns
            )
            new_df = new_df.alias("new").join(
                existing_df.distinct().alias("old"), F.expr(join_condition), "left_anti"
            )
        return self.append(new_df, name)
