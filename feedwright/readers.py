"""Ad hoc readers for files that have no table definition yet. They use the same parsing rules as the load jobs.

Each reads the file at ``path``, or all files under it, and includes a ``file_name`` column. The text readers accept
the ``header_count`` and ``footer_count`` options of ``read_records`` and return string columns, which can be
converted with ``cast_columns``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from feedwright.functions import fields
from feedwright.functions.sql import evaluate_once_sql, identifier, literal
from feedwright.functions.values import cast_to_declared_type
from feedwright.operators.mainframe import read_feed
from feedwright.scale.lookup import CheckpointedTable
from feedwright.sources.copybook import Layout
from feedwright.sources.listing import list_files
from feedwright.sources.mainframe import BinaryFiles
from feedwright.sources.text_files import FolderZone


def read_records(
    spark: SparkSession, path: str, header_count: int = 1, footer_count: int = 0
) -> DataFrame:
    """Read each ``line`` with its ``record_no``, skipping every file's header and footer lines."""
    count_exprs = (
        f"{max(header_count, 0)} AS header_count",
        f"{max(footer_count, 0)} AS footer_count",
    )
    files = CheckpointedTable.of(list_files(spark, path).selectExpr("*", *count_exprs))
    records_df = FolderZone(files.frame).records(files)
    return records_df.selectExpr(
        "file_name", "line_pos - header_count AS record_no", "line"
    )


def read_delimited(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    delimiter: str = ",",
    **read_options: int,
) -> DataFrame:
    """Read delimited files, mapping fields to ``columns`` by position. ``delimiter`` may be a name such as ``TAB``."""
    pattern = fields.separator_pattern_sql(fields.separator_sql(literal(delimiter)))
    return _expand_fields_to_columns(
        read_records(spark, path, **read_options),
        fields.split_delimited_sql("line", pattern),
        columns,
    )


def read_fixed_width(
    spark: SparkSession,
    path: str,
    positions: Mapping[str, tuple[int, int]],
    **read_options: int,
) -> DataFrame:
    """Read fixed-width files. ``positions`` maps each column to its 1-based, inclusive character range."""
    fields_expr = fields.split_fixed_width_sql("line", list(positions.values()))
    return _expand_fields_to_columns(
        read_records(spark, path, **read_options), fields_expr, list(positions)
    )


def read_xml_lines(
    spark: SparkSession,
    path: str,
    child_tags: Sequence[str],
    row_tag: str = "row",
    **read_options: int,
) -> DataFrame:
    """Read XML files with one ``row_tag`` element per line. A malformed line produces a row of nulls."""
    parse_expr = f"{fields.parse_xml_rows_sql('line', row_tag)} AS parsed"
    records_df = read_records(spark, path, **read_options).selectExpr("*", parse_expr)
    return _expand_fields_to_columns(
        records_df, fields.extract_xml_fields_sql("parsed", child_tags), child_tags
    )


def read_mainframe(
    spark: SparkSession, path: str, copybook: str, as_text: bool = False
) -> DataFrame:
    """Decode EBCDIC files using ``copybook`` text into ``record_offset`` and leaf fields, typed unless ``as_text``."""
    files = CheckpointedTable.of(
        list_files(spark, path).selectExpr("*", "'FILES' AS feed")
    )
    records_df = read_feed(
        BinaryFiles(files.frame), "FILES", Layout.from_copybook(copybook), as_text
    )
    joined_df = files.select("file_id", "file_name").attach(
        records_df, ["file_id"], spread_by=["record_offset"]
    )
    return joined_df.selectExpr("file_name", "* EXCEPT (file_id, file_name)")


def cast_columns(
    df: DataFrame,
    types: Mapping[str, str],
    date_formats: Mapping[str, str] | None = None,
) -> DataFrame:
    """Cast the string columns listed in ``types``. Values that do not match their type or date format become null."""
    date_formats = date_formats or {}
    return df.withColumns(
        {
            name: cast_to_declared_type(name, types[name], date_formats.get(name))
            for name in types
        }
    )


def _expand_fields_to_columns(
    records_df: DataFrame, fields_expr: str, column_names: Sequence[str]
) -> DataFrame:
    column_exprs = (
        f"{fields.get_field_sql('pieces', index)} AS {identifier(name)}"
        for index, name in enumerate(column_names)
    )
    return records_df.selectExpr(
        "*", f"{evaluate_once_sql(fields_expr)} AS pieces"
    ).selectExpr("file_name", "record_no", *column_exprs)
