"""Helpers for building a test site with table definitions, load requests, ledgers and on-disk landing folders."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from feedwright import FolderZone, Site, schemas, storage

NOON = datetime(2025, 1, 1, 12)
NIGHT = datetime(2025, 1, 1, 23)

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as plain tuples, sorted with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def write_part(
    data_dir: Path, table: str, rows: list[dict], part: str = "part"
) -> None:
    """Write one Parquet part file for a control table. Missing columns are filled with nulls."""
    columns = (column.split() for column in schemas.TABLES[table].split(","))
    schema = pa.schema([(name, _ARROW_TYPES[sql_type]) for name, sql_type in columns])
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), table_dir / f"{part}.parquet")


class SiteBuilder:
    """Build a ``Site`` from synthetic control tables and landing files supplied by a test."""

    def __init__(self, spark: SparkSession, root: Path) -> None:
        self.spark = spark
        self.data = root / "data"
        self.landing = root / "landing"
        self.work = root / "work"
        self.landing.mkdir()
        self.prefix = f"test_{storage.generate_unique_name()}_"
        self.tables: dict[str, list[dict]] = defaultdict(list)

    def define(
        self,
        table_id: int,
        table: str,
        columns: str = "ID INT, NAME STRING",
        *,
        dataset: str = "SHOP",
        raw: str | None = None,
        years: tuple[int | None, ...] = (2024,),
        **overrides: object,
    ) -> None:
        """Add or replace a target table definition. Each column is specified as ``NAME TYPE [POSITION]``."""
        for name in ("table_defs", "column_defs"):
            self.tables[name] = [
                row for row in self.tables[name] if row["tableid"] != table_id
            ]
        identifiers = {
            "tableid": table_id,
            "table_name": table,
            "table_dataset": dataset,
            "raw_table_name": raw or table,
        }
        defaults = {
            "table_delimiter": "|",
            "header_count": 1,
            "footer_count": 1,
            "load_type": "incremental",
        }
        self.tables["table_defs"].append(identifiers | defaults | overrides)
        for column_id, column in enumerate(filter(None, columns.split(", ")), start=1):
            column_def = dict(
                zip(
                    ("column_name", "column_datatype", "column_position"),
                    column.split(),
                )
            )
            description = f"The sender's {column_def['column_name'].lower()}"
            self.tables["column_defs"].append(
                {
                    "tableid": table_id,
                    "column_id": column_id,
                    "column_description": description,
                    **column_def,
                }
            )
        for year in years:
            self.tables["dataset_tables"].append(
                {
                    "dataset": dataset,
                    "table_name": table,
                    "data_year": year,
                    "stage_db": "stg",
                    "final_db": "cur",
                }
            )

    def deliver(
        self,
        folder: str,
        *records: str,
        name: str = "data.txt",
        header: str = "ID|NAME",
    ) -> Path:
        """Write a data file with a header and a trailer to a landing folder."""
        path = self.landing / folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(
            "".join(
                f"{line}\n" for line in (header, *records, f"TRAILER|{len(records)}")
            ),
            "utf-8",
        )
        return path

    def request(
        self,
        unique_id: int,
        raw: str,
        folder: str,
        dataset: str = "SHOP",
        **overrides: object,
    ) -> dict:
        request = {
            "unique_id": unique_id,
            "dataset_id": dataset,
            "table_name": raw,
            "destination_path": f"{self.landing}/{folder}/",
            "processing_priority": "PEAK",
            **overrides,
        }
        self.tables["load_requests"].append(request)
        return request

    def note(
        self,
        request_id: int,
        status: str,
        at: datetime = datetime(2024, 6, 1),
        raw: str = "SALES",
    ) -> None:
        """Append a row to the request status history."""
        self.tables["request_status"].append(
            {
                "refid": request_id,
                "status": status,
                "rec_insert_date": at,
                "dataset_id": "SHOP",
                "table_name": raw,
            }
        )

    def site(self, run_time: datetime = NOON) -> Site:
        """Write the control tables and open the site as a new run would."""
        for table in schemas.TABLES:
            write_part(self.data, table, self.tables[table])
        return self.reopen(run_time)

    def reopen(self, run_time: datetime = NOON) -> Site:
        landing_zone = FolderZone.under(self.spark, str(self.landing))
        return Site(
            self.spark,
            str(self.data),
            str(self.work),
            run_time,
            landing_zone,
            database_prefix=self.prefix,
        )

    def stored(self, table: str, *columns: str) -> list[tuple]:
        """Return the sorted rows of a curated table, read through the catalog as a consumer would."""
        return collect_sorted_rows(
            self.spark.table(f"{self.prefix}cur.{table}"), *columns
        )
