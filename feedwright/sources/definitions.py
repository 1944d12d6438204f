"""Table, column and registration metadata that drives every load."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from feedwright.functions.sql import in_list_sql
from feedwright.functions.values import ValueType
from feedwright.scale.lookup import CheckpointedTable
from feedwright.schemas import PARTITION_COLUMNS, SURROGATE_COLUMN


@dataclass(frozen=True)
class ColumnSpec:
    """A declared column. ``index`` is its zero-based position in a record; ``stored_name`` is unique per table."""

    index: int
    column_id: int
    name: str
    stored_name: str
    type_name: str
    value_type: ValueType
    span: tuple[int, int] | None
    description: str | None


@dataclass(frozen=True)
class Registration:
    """The data year and target databases that a dataset's table is loaded into."""

    data_year: int | None
    stage_db: str | None
    final_db: str | None


@dataclass(frozen=True)
class TableSpec:
    """A load target: how to read a raw table's files and which curated table to load them into."""

    tableid: int
    table_name: str
    dataset: str
    raw_table: str | None
    incremental: bool
    columns: tuple[ColumnSpec, ...]
    registrations: tuple[Registration, ...]

    def column(self, name: str) -> ColumnSpec | None:
        """Return the first column with the given name (case-insensitive), or None."""
        return next(
            (column for column in self.columns if column.name == name.upper()), None
        )

    @property
    def years(self) -> list[int | None]:
        """The distinct registered years in load order, nulls first."""
        years = {registration.data_year for registration in self.registrations}
        return sorted(years, key=lambda year: (year is not None, year))


@dataclass(frozen=True)
class Definitions:
    """The three definition tables, normalized and joined into ``tables`` with one row per table ID.

    Names are trimmed and upper-cased, defaults are applied and rows are deduplicated. Each row holds its
    ordered ``columns`` and its distinct ``registrations``.
    """

    tables: CheckpointedTable
    agreed_types: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    _collected: dict[int, Row] = field(default_factory=dict, repr=False)

    @classmethod
    def read(
        cls, table_defs: DataFrame, column_defs: DataFrame, dataset_tables: DataFrame
    ) -> Definitions:
        tables_df = (
            _normalize_table_defs(table_defs)
            .join(
                _aggregate_registrations(dataset_tables),
                ["dataset", "table_name"],
                "left",
            )
            .join(_normalize_column_defs(column_defs), "tableid", "left")
            .selectExpr(
                "* EXCEPT (columns, registrations)",
                "coalesce(columns, array()) AS columns",
                "coalesce(registrations, array()) AS registrations",
            )
        )
        file_columns_sql = f"filter(columns, c -> c.name != '{SURROGATE_COLUMN}')"
        last_column_sql = f"try_element_at({file_columns_sql}, -1)"
        enriched_df = tables_df.selectExpr(
            "*",
            f"{file_columns_sql}.name AS file_columns",
            f"coalesce({last_column_sql}.column_id, 0) AS declared_width",
            f"{last_column_sql}.position AS last_position",
            f"{last_column_sql}.span.start AS last_start",
        )
        targets_sql = "collect_set(CASE WHEN size(registrations) > 0 THEN struct(tableid, table_name) END)"
        return cls(CheckpointedTable.of(enriched_df, targets=targets_sql))

    @property
    def targets(self) -> CheckpointedTable:
        """Tables with at least one registration. Only these can be requested."""
        return self.tables.where("size(registrations) > 0")

    def with_types(
        self, table_name: str, type_overrides: Mapping[str, str]
    ) -> Definitions:
        """Return a copy with a curated table's column types overridden to match what downstream consumers expect."""
        types_by_column = {
            column.upper(): type_name for column, type_name in type_overrides.items()
        }
        return replace(
            self, agreed_types={**self.agreed_types, table_name: types_by_column}
        )

    def specs(self, tableids: Iterable[int]) -> dict[int, TableSpec]:
        """Collect the given tables to the driver as ``TableSpec`` objects for building per-column expressions."""
        tableids = sorted(set(tableids))
        if uncached_ids := [
            tableid for tableid in tableids if tableid not in self._collected
        ]:
            rows = self.tables.frame.where(
                in_list_sql("tableid", uncached_ids)
            ).collect()
            self._collected.update({row.tableid: row for row in rows})
        rows = (self._collected[tableid] for tableid in tableids)
        return {
            row.tableid: _build_table_spec(
                row, self.agreed_types.get(row.table_name, {})
            )
            for row in rows
        }

    def specs_named(self, table_names: Collection[str]) -> dict[int, TableSpec]:
        """Return the specs of all registered targets that load into the named curated tables."""
        return self.specs(
            tableid
            for tableid, name in self.tables.facts["targets"]
            if name in table_names
        )


# Definitions are maintained manually and do not grow with the data, so coalesce to one partition to avoid a shuffle.


def _normalize_table_defs(table_defs: DataFrame) -> DataFrame:
    return (
        table_defs.coalesce(1)
        .selectExpr(
            "tableid",
            "upper(trim(table_name)) AS table_name",
            "upper(trim(table_dataset)) AS dataset",
            "upper(trim(raw_table_name)) AS raw_table",
            "table_delimiter",
            "upper(trim(table_data_file_format)) AS file_format",
            "greatest(coalesce(header_count, 1), 0) AS header_count",
            "greatest(coalesce(footer_count, 0), 0) AS footer_count",
            "coalesce(nullif(upper(trim(load_type)), ''), 'TRUNCATE_LOAD') AS load_type",
            "coalesce(trim(copybook), '') != '' AS has_copybook",
        )
        .distinct()
    )


def _normalize_column_defs(column_defs: DataFrame) -> DataFrame:
    start, end = (
        f"try_cast(split_part(trim(column_position), '-', {part}) AS BIGINT)"
        for part in (1, 2)
    )
    is_valid_range = rf"trim(column_position) RLIKE r'\A[0-9]+-[0-9]+\z' AND {start} >= 1 AND {start} <= {end}"
    column_sql = f"""named_struct(
        'column_id', column_id,
        'name', upper(trim(column_name)),
        'type_name', coalesce(upper(trim(column_datatype)), ''),
        'date_format', coalesce(trim(date_format), ''),
        'position', column_position,
        'span', CASE WHEN {is_valid_range} THEN named_struct('start', {start}, 'stop', {end}) END,
        'description', column_description,
        'source_name', coalesce(trim(source_column_name), ''))"""
    df = (
        column_defs.coalesce(1)
        .groupBy("tableid")
        .agg(F.expr(f"sort_array(collect_set({column_sql})) AS columns"))
    )
    return df.hint("shuffle_hash")


def _aggregate_registrations(dataset_tables: DataFrame) -> DataFrame:
    registration_sql = "struct(data_year, upper(trim(stage_db)) AS stage_db, upper(trim(final_db)) AS final_db)"
    return (
        dataset_tables.coalesce(1)
        .groupBy(
            F.expr("upper(trim(dataset)) AS dataset"),
            F.expr("upper(trim(table_name)) AS table_name"),
        )
        .agg(F.expr(f"sort_array(collect_set({registration_sql})) AS registrations"))
        .hint("shuffle_hash")
    )


def _build_table_spec(row: Row, type_overrides: Mapping[str, str]) -> TableSpec:
    used_names = set(PARTITION_COLUMNS)
    columns = []
    for index, column in enumerate(row.columns):
        stored_name = column.name.lower() or "column"
        while stored_name in used_names:
            stored_name += f"_{column.column_id}"
        used_names.add(stored_name)
        type_name = type_overrides.get(column.name, column.type_name)
        columns.append(
            ColumnSpec(
                index=index,
                column_id=column.column_id,
                name=column.name,
                stored_name=stored_name,
                type_name=type_name,
                value_type=ValueType.declared(type_name, column.date_format),
                span=tuple(column.span) if column.span else None,
                description=column.description,
            )
        )
    return TableSpec(
        tableid=row.tableid,
        table_name=row.table_name,
        dataset=row.dataset,
        raw_table=row.raw_table,
        incremental=row.load_type == "INCREMENTAL",
        columns=tuple(columns),
        registrations=tuple(
            Registration(*registration) for registration in row.registrations
        ),
    )
