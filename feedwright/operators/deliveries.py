"""Find deliveries and parse their files into typed values.

A *delivery* is a folder of files requested for a target, keyed by ``tableid`` and the ``unique_id`` of its latest
request. A target's *current* delivery is the most recently requested one. Each step builds on the previous one:

    records     lines without headers and footers
    pieces      each record split into raw fields by delimiter, fixed-width positions or XML child elements
    values      one typed column per field, for loading
    cells       one row per field, for validating and profiling many tables at once

Lines are scanned once and never shuffled, regardless of the number of targets.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.functions import fields, screening
from feedwright.functions.sql import (
    evaluate_once_sql,
    case_when_sql,
    identifier,
    literal,
    in_list_sql,
)
from feedwright.functions.values import TypeFamily, ValueType
from feedwright.operators.requests import FEED_KEY_COLUMNS, with_feed, with_targets
from feedwright.scale.lookup import CheckpointedTable
from feedwright.sources.definitions import ColumnSpec, Definitions, TableSpec
from feedwright.sources.landing import IS_RECORD_SQL, LandingZone

DELIVERY_KEY = ["tableid", "unique_id"]
COLUMN_KEY = [*DELIVERY_KEY, "column_id"]

# Each cell stores its value in the column that matches its type. Decimals are stored as strings to stay exact.
VALUE_COLUMNS = {
    "text_value": ("STRING", TypeFamily.TEXT),
    "whole_value": ("BIGINT", TypeFamily.WHOLE),
    "real_value": ("DOUBLE", TypeFamily.REAL),
    "decimal_value": ("STRING", TypeFamily.DECIMAL),
    "time_value": ("TIMESTAMP_NTZ", TypeFamily.TIME),
    "boolean_value": ("BOOLEAN", TypeFamily.BOOLEAN),
}
HAS_VALUE_SQL = (
    "(" + " OR ".join(f"{column} IS NOT NULL" for column in VALUE_COLUMNS) + ")"
)
NUMERIC_VALUE_SQL = (
    "coalesce(real_value, CAST(whole_value AS DOUBLE), CAST(decimal_value AS DOUBLE))"
)

ColumnFilter = Callable[[TableSpec, ColumnSpec], bool]

_FILE_METADATA_COLUMNS = (
    "folder",
    *FEED_KEY_COLUMNS,
    "table_name",
    "separator",
    "is_current",
    "modified_at",
)
# Maximum read configurations pre-screened by regex, per target or file. The rest are validated field by field.
_MAX_SCREENED_READERS = 4


class ReadSpec(NamedTuple):
    """A target table and a file format delivered for it."""

    tableid: int
    table_name: str
    file_kind: str


def delivery_filter_sql(keys: Iterable[tuple[int, int]]) -> str:
    """Build a SQL predicate matching rows with the given (``tableid``, ``unique_id``) delivery keys."""
    request_ids = defaultdict(list)
    for tableid, unique_id in keys:
        request_ids[tableid].append(unique_id)
    predicates = [
        f"(tableid = {tableid} AND {in_list_sql('unique_id', ids)})"
        for tableid, ids in request_ids.items()
    ]
    return f"({' OR '.join(predicates) or 'false'})"


@dataclass(frozen=True)
class Deliveries:
    """A set of deliveries. ``files`` has one row per delivered file, with its read settings.

    ``readings`` covers every target and file format to parse. Its size is bounded by the definitions, and it is all
    the driver needs to build the expressions.
    """

    files: CheckpointedTable
    readings: frozenset[ReadSpec]
    zone: LandingZone
    definitions: Definitions

    @classmethod
    def of_files(
        cls, files: DataFrame, zone: LandingZone, definitions: Definitions
    ) -> Deliveries:
        """Create deliveries from rows with the ``files`` schema, such as a subset of another instance's files."""
        checkpoint = CheckpointedTable.of(
            files, readings=f"collect_set(struct({', '.join(ReadSpec._fields)}))"
        )
        return cls(
            checkpoint,
            frozenset(ReadSpec(*row) for row in checkpoint.facts["readings"]),
            zone,
            definitions,
        )

    @classmethod
    def find(
        cls,
        requests: DataFrame,
        definitions: Definitions,
        zone: LandingZone,
        apart_by: Sequence[str] = (),
    ) -> Deliveries:
        """Find the deliveries for ``requests``, skipping targets without columns and folders without files.

        Requests are deduplicated by target, folder and any extra keys in ``apart_by``, which may include columns of
        ``requests`` as well as ``file_kind`` and ``separator``.
        """
        request_columns = [column for column in apart_by if column in requests.columns]
        latest_requests = (
            with_feed(requests)
            .groupBy(
                *FEED_KEY_COLUMNS,
                F.expr("destination_path AS folder"),
                "delimiter",
                *request_columns,
            )
            .agg(F.expr("max(unique_id) AS unique_id"))
        )
        targets = definitions.targets.where("size(columns) > 0").select(
            *FEED_KEY_COLUMNS,
            "tableid",
            "table_name",
            "table_delimiter",
            "file_format",
            "header_count",
            "footer_count",
        )
        partition_by = ", ".join(["tableid", "folder", *apart_by])
        files = (
            with_targets(latest_requests, targets)
            .join(zone.files.select("folder").distinct(), "folder", "left_semi")
            .selectExpr(
                "*",
                "unique_id = max(unique_id) OVER (PARTITION BY tableid) AS is_current",
            )
            .selectExpr(
                "*",
                f"unique_id = max(unique_id) OVER (PARTITION BY {partition_by}) AS is_latest",
            )
            .where("is_latest")
            .selectExpr(
                "* EXCEPT (is_latest)",
                f"{fields.separator_pattern_sql('separator')} AS separator_pattern",
            )
            .join(zone.files.drop("file_name"), "folder")
        )
        return cls.of_files(files, zone, definitions)

    def where(self, condition: Column | str) -> Deliveries:
        """Filter the files by ``condition``. ``readings`` and ``specs`` are not filtered."""
        return replace(self, files=self.files.where(condition))

    def current(self) -> Deliveries:
        """Filter to the latest delivery for each target."""
        return self.where("is_current")

    def of_table(self, *table_names: str) -> Deliveries:
        """Filter to deliveries for the given curated tables. Names must be upper case."""
        return self._having("table_name", table_names)

    def of_kind(self, *file_kinds: str) -> Deliveries:
        """Filter to deliveries in the given file formats: delimited, fixed-width or XML."""
        return self._having("file_kind", file_kinds)

    def of_targets(self, tableids: Iterable[int]) -> Deliveries:
        """Filter to deliveries for the given targets."""
        return self._having("tableid", sorted(set(tableids)))

    def only(self, keys: Collection[tuple[int, int]]) -> Deliveries:
        """Filter to deliveries with the given (``tableid``, ``unique_id``) keys."""
        return self.of_targets(tableid for tableid, _ in keys).where(
            delivery_filter_sql(keys)
        )

    def with_types(
        self, table_name: str, type_overrides: Mapping[str, str]
    ) -> Deliveries:
        """Return a copy that overrides the declared types of the given columns of a curated table."""
        return replace(
            self, definitions=self.definitions.with_types(table_name, type_overrides)
        )

    def listing(self, *columns: str) -> CheckpointedTable:
        """Return one row per delivery with its key, ``folder`` and the settings named in ``columns``."""
        return self.files.distinct(*DELIVERY_KEY, "folder", *columns)

    def with_definition(self, df: DataFrame, *expressions: str) -> DataFrame:
        """Evaluate ``expressions`` on the table definitions and join the results to ``df`` on ``tableid``."""
        tables = self.definitions.tables
        return tables.derive(tables.frame.selectExpr("tableid", *expressions)).attach(
            df, ["tableid"]
        )

    @cached_property
    def specs(self) -> dict[int, TableSpec]:
        """The target table specs for these deliveries, keyed by ``tableid``."""
        return self.definitions.specs(read_spec.tableid for read_spec in self.readings)

    def records(self) -> DataFrame:
        """Return every record with its delivery key and settings, ``file_id``, ``line_pos`` and ``line``."""
        return self.zone.records(self._chosen)

    def numbered_lines(self) -> DataFrame:
        """Like ``records``, but return every line, with ``line_no``, ``line_count`` and ``is_record``."""
        return self.zone.numbered_lines(self._chosen).withColumn(
            "is_record", F.expr(IS_RECORD_SQL)
        )

    def screened_lines(self) -> DataFrame:
        """Return ``numbered_lines`` with ``is_clean``, true only if a line is guaranteed to have no type mismatch.

        The regex patterns are passed as data, so the generated code does not grow with the number of targets. An
        expression caches only its last compiled pattern, so each reader of a file gets its own expression.
        """
        file_counts = self.files.frame.groupBy(
            "tableid", "file_kind", "separator"
        ).count()
        rank = "row_number() OVER (PARTITION BY tableid ORDER BY count DESC, file_kind, separator) AS rank"
        top_formats = (
            file_counts.selectExpr("* EXCEPT (count)", rank)
            .where(f"rank <= {_MAX_SCREENED_READERS}")
            .drop("rank")
        )
        patterns, branches = [], []
        for index, (tableid, kind, separator) in enumerate(
            sorted(top_formats.collect())
        ):
            patterns.append(
                literal(
                    _build_valid_line_pattern(
                        self.specs[tableid].columns, kind, separator
                    )
                )
            )
            condition = f"tableid = {tableid} AND file_kind = '{kind}' AND separator <=> {literal(separator)}"
            branches.append((condition, str(index)))
        reader_no = "row_number() OVER (PARTITION BY file_id ORDER BY unique_id DESC, tableid) AS reader_no"
        files = self.files.frame.selectExpr(
            "*", f"{case_when_sql(branches, 'INT')} AS shape_no", reader_no
        )
        match_sql = (
            f"regexp_instr(line, get(array({', '.join(patterns)}), shape_no)) = 1"
        )
        is_clean = case_when_sql(
            ((f"reader_no = {i + 1}", match_sql) for i in range(_MAX_SCREENED_READERS)),
            "BOOLEAN",
        )
        lines = replace(self, files=self.files.derive(files)).numbered_lines()
        return lines.selectExpr(
            "* EXCEPT (shape_no, reader_no)",
            f"{evaluate_once_sql(f'{is_clean} IS TRUE')} AS is_clean",
        )

    def first_lines(self) -> DataFrame:
        """Like ``records``, but return the first line of each non-empty file."""
        return self.zone.first_lines(self._chosen.frame)

    def record_counts(self) -> DataFrame:
        """Return ``files`` with ``line_count`` and ``record_count``, without inspecting line contents."""
        record_count_sql = (
            "greatest(line_count - header_count - footer_count, 0) AS record_count"
        )
        return self.zone.line_counts(self.files.frame).selectExpr("*", record_count_sql)

    def pieces(
        self, records: DataFrame | None = None, unless: str = "false"
    ) -> DataFrame:
        """Split each record into the raw field array ``pieces``, null for malformed XML or where ``unless`` is true."""
        records = self.records() if records is None else records
        file_kinds = {read_spec.file_kind for read_spec in self.readings}
        branches = [(unless, "NULL")]
        if fields.XML in file_kinds:
            xml_rows_sql = fields.parse_xml_rows_sql("line")
            parsed_sql = f"CASE WHEN {unless} THEN NULL WHEN file_kind = '{fields.XML}' THEN {xml_rows_sql} END"
            records = records.selectExpr("*", f"{parsed_sql} AS parsed")
        if fields.DELIMITED in file_kinds:
            split_sql = fields.split_delimited_sql("line", "separator_pattern")
            branches.append((f"file_kind = '{fields.DELIMITED}'", split_sql))
        for tableid, _, kind in sorted(self.readings):
            columns = self.specs[tableid].columns
            if kind == fields.FIXED:
                branches.append(
                    (
                        f"tableid = {tableid}",
                        fields.split_fixed_width_sql("line", [c.span for c in columns]),
                    )
                )
            elif kind == fields.XML:
                branches.append(
                    (
                        f"tableid = {tableid}",
                        fields.extract_xml_fields_sql(
                            "parsed", [c.name for c in columns]
                        ),
                    )
                )
        fields_sql = evaluate_once_sql(case_when_sql(branches, "ARRAY<STRING>"))
        return records.selectExpr("*", f"{fields_sql} AS pieces")

    def values(
        self,
        types: Mapping[str, str],
        keep: Sequence[str] = (),
        records: DataFrame | None = None,
    ) -> DataFrame:
        """Return one row per record with the ``keep`` expressions and a typed column for each entry of ``types``.

        ``types`` maps stored column names to SQL types. Targets are aligned by column name, and columns missing from
        a target are null.
        """
        value_exprs = [
            f"{self.value_sql(name, sql_type)} AS {identifier(name)}"
            for name, sql_type in types.items()
        ]
        return self.pieces(records).selectExpr(*keep, *value_exprs)

    def loaded_rows(self, table_name: str, types: Mapping[str, str]) -> DataFrame:
        """Return the rows that loading a curated table would produce, without writing them.

        ``types`` selects the columns and the types to read them as. Each record of the current deliveries appears
        once per registered ``data_year``, with its ``data_source``.
        """
        current = self.with_types(table_name, types).of_table(table_name).current()
        specs = current.specs.values()
        year_cases = (
            (
                f"tableid = {spec.tableid}",
                f"array({', '.join(map(literal, spec.years))})",
            )
            for spec in specs
        )
        source_cases = (
            (f"tableid = {spec.tableid}", literal(spec.dataset)) for spec in specs
        )
        metadata_exprs = [
            f"explode({case_when_sql(year_cases, 'ARRAY<INT>')}) AS data_year",
            f"{case_when_sql(source_cases, 'STRING')} AS data_source",
        ]
        return current.values(
            {name: ValueType.declared(dtype).sql_type for name, dtype in types.items()},
            metadata_exprs,
        )

    def value_sql(self, stored_name: str, sql_type: str) -> str:
        """Build SQL over ``pieces()`` that parses a column using the position and type declared by each target."""
        tableids_by_expr = defaultdict(list)
        for spec in self.specs.values():
            for column in spec.columns:
                if column.stored_name == stored_name:
                    tableids_by_expr[
                        f"CAST({_column_value_sql(column)} AS {sql_type})"
                    ].append(spec.tableid)
        if [len(ids) for ids in tableids_by_expr.values()] == [len(self.specs)]:
            return next(iter(tableids_by_expr))
        return case_when_sql(
            (
                (in_list_sql("tableid", ids), expr)
                for expr, ids in tableids_by_expr.items()
            ),
            sql_type,
        )

    def cells(
        self,
        column_filter: ColumnFilter | None = None,
        keep: Sequence[str] = (),
        records: DataFrame | None = None,
    ) -> DataFrame:
        """Unpivot to one row per record and selected column.

        Each row has the delivery key, ``column_id``, ``field`` and ``VALUE_COLUMNS``. ``keep`` lists expressions
        over ``pieces()`` to pass through to every cell of a record.
        """
        column_list_sql, value_types = self._column_list_sql(column_filter)
        value_exprs = []
        for value_column, (sql_type, family) in VALUE_COLUMNS.items():
            branches = [
                (
                    f"type_no = {type_no}",
                    f"try_cast({value_type.value_sql('field')} AS {sql_type})",
                )
                for type_no, value_type in enumerate(value_types)
                if value_type.family is family
            ]
            value_exprs.append(f"{case_when_sql(branches, sql_type)} AS {value_column}")
        return (
            self.pieces(records)
            .selectExpr(*DELIVERY_KEY, "pieces", *keep)
            .selectExpr("*", f"inline({column_list_sql})")
            .selectExpr(
                "* EXCEPT (pieces, place, name)",
                f"{fields.get_field_sql('pieces', 'place')} AS field",
            )
            .selectExpr("* EXCEPT (type_no)", *value_exprs)
        )

    def judged_fields(self, split_records: DataFrame, *keep: str) -> DataFrame:
        """Explode the output of ``pieces()`` to one type-checked row per ``field``, with the ``keep`` expressions.

        A line with no fields still produces one row. ``is_misfit`` flags a field that does not match the type of its
        column (``column_id``), and ``is_first`` marks one row per line. The check uses code generation and the rows
        omit the source line, so the cost of a wide record is linear in its number of fields.
        """
        column_list_sql, value_types = self._column_list_sql(None)
        df = split_records.selectExpr("*", f"{column_list_sql} AS declared")
        return df.selectExpr(
            *keep, "posexplode_outer(arrays_zip(pieces, declared)) AS (field_no, c)"
        ).selectExpr(
            "* EXCEPT (field_no, c)",
            "c.pieces AS field",
            "c.declared.column_id",
            "coalesce(field_no, 0) = 0 AS is_first",
            f"{_type_mismatch_sql(value_types, 'c.declared.type_no', 'c.pieces')} AS is_misfit",
        )

    def with_misfits(self, split_records: DataFrame) -> DataFrame:
        """Add ``misfit_columns`` to the output of ``pieces()``: the names of columns with a type mismatch, in order."""
        column_list_sql, value_types = self._column_list_sql(
            lambda _, column: not column.value_type.is_text
        )
        mismatch_sql = _type_mismatch_sql(
            value_types, "c.type_no", "get(pieces, c.place)"
        )
        names_sql = evaluate_once_sql(
            f"filter({column_list_sql}, c -> {mismatch_sql}).name"
        )
        return split_records.selectExpr("*", f"{names_sql} AS misfit_columns")

    def declared_columns(self) -> DataFrame:
        """Return ``folder``, ``column_id``, ``column_name`` and ``type_name`` per delivery and declared column."""
        exploded = self.with_definition(self.listing().frame, "columns").selectExpr(
            "*", "inline(columns)"
        )
        return exploded.selectExpr(
            *DELIVERY_KEY, "folder", "column_id", "name AS column_name", "type_name"
        )

    def _having(self, column: str, values: Collection[str | int]) -> Deliveries:
        read_specs = frozenset(
            read_spec
            for read_spec in self.readings
            if getattr(read_spec, column) in values
        )
        return replace(
            self,
            files=self.files.where(in_list_sql(column, values)),
            readings=read_specs,
        )

    @property
    def _chosen(self) -> CheckpointedTable:
        return self.files.derive(self.files.frame.drop(*_FILE_METADATA_COLUMNS))

    def _column_list_sql(
        self, column_filter: ColumnFilter | None
    ) -> tuple[str, list[ValueType]]:
        """Return SQL for the array of a record's selected columns, and the value types indexed by ``type_no``.

        Columns are encoded as literals rather than expressions, so the plan grows with the number of distinct types
        instead of the number of columns.
        """
        array_type = (
            "ARRAY<STRUCT<place: INT, column_id: INT, type_no: INT, name: STRING>>"
        )
        type_indexes: dict[ValueType, int] = {}

        def encode_column(column: ColumnSpec) -> dict[str, int | str]:
            type_no = type_indexes.setdefault(column.value_type, len(type_indexes))
            return {
                "place": column.index,
                "column_id": column.column_id,
                "type_no": type_no,
                "name": column.name,
            }

        columns_by_table = {
            spec.tableid: [
                encode_column(c)
                for c in spec.columns
                if column_filter is None or column_filter(spec, c)
            ]
            for spec in self.specs.values()
        }
        keys_sql = f"from_json('{list(columns_by_table)}', 'ARRAY<BIGINT>')"
        values_sql = f"from_json({literal(json.dumps(list(columns_by_table.values())))}, 'ARRAY<{array_type}>')"
        return f"map_from_arrays({keys_sql}, {values_sql})[tableid]", list(type_indexes)


def _column_value_sql(column: ColumnSpec) -> str:
    if column.value_type.is_text:
        return fields.get_field_sql("pieces", column.index)
    return column.value_type.value_sql(f"get(pieces, {column.index})")


def _build_valid_line_pattern(
    columns: Sequence[ColumnSpec], file_kind: str, separator: str | None
) -> str | None:
    types = [column.value_type for column in columns]
    if len(columns) > screening.MAX_COLUMNS:
        return None
    if file_kind == fields.FIXED:
        return screening.build_fixed_width_pattern(
            [column.span for column in columns], types
        )
    if file_kind == fields.XML:
        return screening.build_xml_pattern([column.name for column in columns], types)
    return screening.build_delimited_pattern(separator, types)


def _type_mismatch_sql(
    value_types: Sequence[ValueType], type_no: str, field: str
) -> str:
    checks = (
        (f"{type_no} = {i}", dtype.misfit_sql(field))
        for i, dtype in enumerate(value_types)
        if not dtype.is_text
    )
    return case_when_sql(checks, "BOOLEAN")
