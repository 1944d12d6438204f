"""Decode, validate and encode mainframe records using their copybook layouts."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.functions import ebcdic
from feedwright.functions.fields import quote_field_sql
from feedwright.functions.sql import (
    evaluate_once_sql,
    case_when_sql,
    identifier,
    literal,
)
from feedwright.functions.text import check_status
from feedwright.sources.copybook import Layout, LeafField
from feedwright.sources.mainframe import MainframeSource


def get_record_lengths(layouts: Mapping[str, Layout]) -> dict[str, int]:
    """Map each feed to its record length, the only part of the layout that a source needs."""
    return {feed: layout.record_length for feed, layout in layouts.items()}


def read_feed(
    source: MainframeSource, feed: str, layout: Layout, as_text: bool = False
) -> DataFrame:
    """Decode a feed's records into ``file_id``, ``record_offset`` and one column per leaf field, typed or as text."""
    decode = ebcdic.text_form_sql if as_text else ebcdic.decode_sql
    field_exprs = (
        f"{decode(leaf.bytes_sql('record'), leaf.picture)} AS {identifier(leaf.name)}"
        for leaf in layout.leaves
    )
    return source.records({feed: layout.record_length}).selectExpr(
        "file_id", "record_offset", *field_exprs
    )


def preview_records(
    source: MainframeSource, layouts: Mapping[str, Layout], limit: int
) -> DataFrame:
    """Return the first ``limit`` records of each file, with all field values as text in ``leaves``."""

    def build_field_array_sql(layout: Layout) -> str:
        return f"array({', '.join(_field_as_text_sql(leaf) for leaf in layout.leaves)})"

    record_no_sql = _case_by_feed_sql(
        layouts, lambda layout: f"record_offset DIV {layout.record_length} + 1", "INT"
    )
    return source.records(get_record_lengths(layouts), first=limit).selectExpr(
        "feed",
        "file_id",
        f"{record_no_sql} AS record_no",
        f"{_case_by_feed_sql(layouts, build_field_array_sql, 'ARRAY<STRING>')} AS leaves",
    )


def to_delimited_lines(
    source: MainframeSource, layouts: Mapping[str, Layout], separator: str
) -> DataFrame:
    """Serialize each record as a ``line`` for the delimited loader. Line breaks in text fields become spaces."""

    def format_field_sql(leaf: LeafField) -> str:
        if leaf.picture.encoding is ebcdic.Encoding.TEXT:
            return quote_field_sql(
                rf"replace(replace({_field_as_text_sql(leaf)}, '\r', ' '), '\n', ' ')",
                separator,
            )
        return f"coalesce({_field_as_text_sql(leaf)}, '')"

    def format_line_sql(layout: Layout) -> str:
        return f"concat_ws({literal(separator)}, {', '.join(format_field_sql(leaf) for leaf in layout.leaves)})"

    return source.records(get_record_lengths(layouts)).selectExpr(
        "feed", f"{_case_by_feed_sql(layouts, format_line_sql, 'STRING')} AS line"
    )


def count_trailing_bytes(
    source: MainframeSource, layouts: Mapping[str, Layout]
) -> DataFrame:
    """Return each file's size, complete record count and trailing ``leftover_bytes``, which indicate truncation."""
    return source.sizes(get_record_lengths(layouts)).selectExpr(
        "feed",
        "file_id",
        "size_bytes",
        "record_length",
        "size_bytes DIV record_length AS records",
        "CAST(size_bytes % record_length AS INT) AS leftover_bytes",
    )


def check_files(source: MainframeSource, layouts: Mapping[str, Layout]) -> DataFrame:
    """Extend ``count_trailing_bytes`` with a status and a count of ``bad_records`` (invalid numeric digit or sign).

    REDEFINES fields are skipped: they are alternative interpretations of the same bytes, and only one must be valid.
    """

    def is_valid_record_sql(layout: Layout) -> str:
        base_fields = (leaf for leaf in layout.leaves if not leaf.redefines)
        return " AND ".join(
            ebcdic.is_decodable_sql(leaf.bytes_sql("record"), leaf.picture)
            for leaf in base_fields
        )

    bad_record_counts = (
        source.records(get_record_lengths(layouts))
        .groupBy("feed", "file_id")
        .agg(
            F.expr(
                f"count_if(NOT {_case_by_feed_sql(layouts, is_valid_record_sql, 'BOOLEAN')}) AS bad_records"
            )
        )
    )
    files = (
        count_trailing_bytes(source, layouts)
        .join(bad_record_counts, ["feed", "file_id"], "left")
        .fillna({"bad_records": 0})
    )
    return files.withColumn(
        "status", check_status(F.expr("leftover_bytes = 0 AND bad_records = 0"))
    )


def summarize_field_errors(
    source: MainframeSource, layouts: Mapping[str, Layout]
) -> DataFrame:
    """Count numeric decoding errors per file and field, with the byte offset and hex content of the first error."""

    def build_field_errors_sql(layout: Layout) -> str:
        checks = (
            f"""CASE WHEN NOT {ebcdic.is_decodable_sql(leaf.bytes_sql("record"), leaf.picture)}
                THEN ({literal(leaf.name)}, record_offset + {leaf.offset}, hex({leaf.bytes_sql("record")})) END"""
            for leaf in layout.leaves
            if not leaf.redefines
        )
        return f"array({', '.join(checks)})"

    errors_sql = _case_by_feed_sql(
        layouts,
        build_field_errors_sql,
        "ARRAY<STRUCT<leaf: STRING, byte_offset: BIGINT, content: STRING>>",
    )
    return (
        source.records(get_record_lengths(layouts))
        .selectExpr("feed", "file_id", f"inline({errors_sql})")
        .where("leaf IS NOT NULL")
        .groupBy("feed", "file_id", "leaf")
        .agg(
            F.expr("count(*) AS bad_values"),
            F.expr("min(byte_offset) AS first_offset"),
            F.expr("min_by(content, byte_offset) AS first_hex"),
        )
    )


def encode_record_sql(layout: Layout, columns: list[str], strict: bool = True) -> str:
    """Build SQL that encodes ``columns``, matched to fields by name, as one record (null if any value does not fit).

    Fillers without a column are padded with spaces. REDEFINES fields are skipped in favor of the items they redefine.
    """
    input_columns = {column.lower() for column in columns}
    parts, end_offset = [], 0
    for leaf in layout.leaves:
        if leaf.redefines or (
            leaf.name.startswith("filler") and leaf.name not in input_columns
        ):
            continue
        parts += [
            _ebcdic_spaces_sql(leaf.offset - end_offset),
            ebcdic.encode_sql(identifier(leaf.name), leaf.picture, strict),
        ]
        end_offset = leaf.offset + leaf.picture.size
    return f"concat({', '.join([*parts, _ebcdic_spaces_sql(layout.record_length - end_offset)])})"


def reencode_records(records: DataFrame, layout: Layout) -> DataFrame:
    """Return ``file_id``, ``record`` and its decode/encode round trip as ``rewritten`` (null if any value is null)."""
    base_fields = [leaf for leaf in layout.leaves if not leaf.redefines]
    field_exprs = (
        f"{_decode_field_sql(leaf)} AS {identifier(leaf.name)}" for leaf in base_fields
    )
    decoded = records.selectExpr(
        "file_id AS _file",
        "record AS _record",
        f"inline(array(struct({', '.join(field_exprs)})))",
    )
    encoded_sql = evaluate_once_sql(
        encode_record_sql(layout, [leaf.name for leaf in base_fields], strict=False)
    )
    return decoded.selectExpr(
        "_file AS file_id", "_record AS record", f"{encoded_sql} AS rewritten"
    )


def summarize_record_differences(record_pairs: DataFrame, layout: Layout) -> DataFrame:
    """Compare each ``record`` with its ``copy`` (null if rejected). Per ``file_id``, return the ``rejected`` and
    ``changed`` counts, ``changed_leaves`` in layout order, and the sum of the copies' CRC-32s as ``checksum``.
    """
    changed_field_exprs = (
        f"CASE WHEN any({leaf.bytes_sql('record')} != {leaf.bytes_sql('copy')}) THEN {literal(leaf.name.upper())} END"
        for leaf in layout.leaves
        if not leaf.redefines
    )
    return record_pairs.groupBy("file_id").agg(
        F.expr("count_if(copy IS NULL) AS rejected"),
        F.expr("count_if(copy != record) AS changed"),
        F.expr(
            f"array_compact(array({', '.join(changed_field_exprs)})) AS changed_leaves"
        ),
        F.expr("sum(crc32(copy)) AS checksum"),
    )


def _ebcdic_spaces_sql(count: int) -> str:
    return f"X'{(' ' * count).encode('cp037').hex()}'"


def _decode_field_sql(leaf: LeafField) -> str:
    return ebcdic.decode_sql(leaf.bytes_sql("record"), leaf.picture)


def _field_as_text_sql(leaf: LeafField) -> str:
    return ebcdic.text_form_sql(leaf.bytes_sql("record"), leaf.picture)


def _case_by_feed_sql(
    layouts: Mapping[str, Layout], build_sql: Callable[[Layout], str], sql_type: str
) -> str:
    return case_when_sql(
        (
            (f"feed = {literal(feed)}", build_sql(layout))
            for feed, layout in layouts.items()
        ),
        sql_type,
    )
