"""SQL expressions for parsing delimited, fixed-width and XML lines into fields."""

from __future__ import annotations

import re
from collections.abc import Sequence

from feedwright.functions.sql import identifier, literal, in_list_sql

DELIMITED = "delimited"
FIXED = "fixed"
XML = "xml"

# Aliases that a request or definition may use instead of a literal delimiter.
NAMED_DELIMITERS = {
    "PIPE": "|",
    "COMMA": ",",
    "TAB": "\t",
    "SPACE": " ",
    "SEMICOLON": ";",
}
# Delimiter values that indicate a fixed-width file; source systems use both spellings.
FIXED_WIDTH_KEYWORDS = ("NO DELIMITER", "NO DEMILITER")

# A field is either quoted (group 1) or unquoted (group 2).
_FIELD_PATTERN = r'(?s)\G(?:"((?:[^"\\]++|\\.)*+)"|(.*?))'
_XML_OPTIONS = "map('ignoreSurroundingSpaces', 'false', 'excludeAttribute', 'true')"
_XML_DECLARATION = r"\A(?:<\?xml\s[^>]*+>)?+"
_XML_ATTRIBUTES = r"""(?:\s++[^\s=/>]++\s*+=\s*+(?:'[^']*+'|"[^"]*+"))*+\s*+"""
# Whitespace, comments and processing instructions, which may surround an element.
_XML_MISC = r"(?>\s++|<!--.*?-->|<\?.*?\?>)*+"
_MAX_LINE_LENGTH = 2**31 - 1


def file_kind_sql(delimiter: str, file_format: str) -> str:
    """Return SQL that classifies a file as ``'xml'``, ``'fixed'`` or ``'delimited'`` by its delimiter and format."""
    is_fixed = in_list_sql(f"upper({delimiter})", FIXED_WIDTH_KEYWORDS)
    return f"CASE WHEN {file_format} = 'XML' THEN '{XML}' WHEN {is_fixed} THEN '{FIXED}' ELSE '{DELIMITED}' END"


def separator_sql(delimiter: str) -> str:
    """Return SQL that resolves a delimiter alias to its character, leaving other delimiters unchanged."""
    when_clauses = " ".join(
        f"WHEN '{alias}' THEN {literal(char)}"
        for alias, char in NAMED_DELIMITERS.items()
    )
    return f"CASE upper({delimiter}) {when_clauses} ELSE {delimiter} END"


def separator_pattern_sql(separator: str) -> str:
    """Return SQL that escapes the separator so a regular expression matches it literally."""
    return rf"regexp_replace({separator}, '[^0-9A-Za-z]', r'\\$0')"


def split_delimited_sql(line: str, pattern: str) -> str:
    """Return SQL that splits a line into fields, including empty ones. The expression ``pattern`` matches the separator.

    A double-quoted field may contain the separator and backslash-escaped quotes or backslashes. The separator can
    vary by row, so a single scan handles every feed. Lines without quotes use a plain ``split``.

    Other lines are rewritten using CR and LF as sentinels, since neither can occur in a line. Each field first becomes
    ``<quoted text> CR <unquoted text> LF``, then escapes are resolved, skipping from each CR to its LF. A higher-order
    function over the fields would be simpler, but would disable whole-stage code generation for the scan.
    """
    field_pattern = (
        f"concat({literal(_FIELD_PATTERN + '(?:')}, {pattern}, {literal(r'|\n\z)')})"
    )
    marked_line = rf"regexp_replace(concat({line}, '\n'), {field_pattern}, '$1\r$2\n')"
    unescape_pattern = literal(r'\\(["\\])|\r([^\n]*+)(?:\n\z)?')
    unescaped_fields = (
        rf"split(regexp_replace({marked_line}, {unescape_pattern}, '$1$2'), '\n', -1)"
    )
    return f"""if(contains({line}, '"'), {unescaped_fields}, split({line}, {pattern}, -1))"""


def split_fixed_width_sql(line: str, ranges: Sequence[tuple[int, int] | None]) -> str:
    """Return SQL that extracts a trimmed field for each (start, end) range, 1-based and inclusive."""
    field_exprs = []
    for span in ranges:
        if span is None or span[0] >= _MAX_LINE_LENGTH:
            field_exprs.append("''")
        else:
            start = span[0]
            end = min(span[1], _MAX_LINE_LENGTH - 1)
            field_exprs.append(f"trim(substr({line}, {start}, {end - start + 1}))")
    return f"array({', '.join(field_exprs)})"


def parse_xml_rows_sql(line: str, row_tag: str = "row") -> str:
    """Return SQL that parses each row element on a line into a map of its children. Malformed lines yield null.

    Spark's parser stops after the first element, so the line is wrapped in a root element, which also rules out
    document type declarations. The root is named after a hash of the line, so the line cannot close it. Children are
    parsed as a map because struct field names are case-insensitive, and an empty placeholder child is prepended
    because an element parsed as a map cannot start with text.
    """
    tag = re.escape(row_tag)
    schema = literal(f"{identifier(row_tag)} ARRAY<MAP<STRING, STRING>>")
    start_tag_pattern = f"{_XML_MISC}<{tag}{_XML_ATTRIBUTES}"
    rows_only_pattern = literal(
        rf"(?s)\A{start_tag_pattern}(?:/>|>.*</{tag}\s*>){_XML_MISC}\z"
    )
    padded = f"regexp_replace({line}, {literal(f'(?s){_XML_DECLARATION}({start_tag_pattern}>)')}, '$1<_/>')"
    wrapped = f"concat('<_', md5({line}), '>', {padded}, '</_', md5({line}), '>')"
    rows = f"from_xml({wrapped}, {schema}, {_XML_OPTIONS}).{identifier(row_tag)}"
    return f"CASE WHEN {line} RLIKE {rows_only_pattern} THEN {rows} END"


def extract_xml_fields_sql(rows: str, names: Sequence[str]) -> str:
    """Return SQL for the named children's trimmed text from ``parse_xml_rows_sql``; null unless it has exactly one row."""
    field_exprs = ", ".join(f"trim({rows}[0][{literal(name)}])" for name in names)
    return f"CASE WHEN size({rows}) = 1 THEN array({field_exprs}) END"


def get_field_sql(fields: str, index: int | str) -> str:
    """Return SQL for the field at the 0-based ``index`` of the ``fields`` array; null if it is missing or empty."""
    field = f"get({fields}, {index})"
    return f"CASE WHEN {field} != '' THEN {field} END"


def quote_field_sql(field: str, separator: str) -> str:
    """Return SQL that escapes and quotes a text field so that it round-trips through ``split_delimited_sql``.

    Only fields containing the separator, a double quote or a backslash are quoted. Null becomes an empty string.
    """
    special_chars = literal(r'["\\]')
    replacement = literal(r"\\$0")
    escaped = f"regexp_replace(coalesce({field}, ''), {special_chars}, {replacement})"
    needs_quotes_pattern = literal(rf"(?s)\A.*?(?:\\|{re.escape(separator)}).*")
    quoted_replacement = literal('"$0"')
    return f"regexp_replace({escaped}, {needs_quotes_pattern}, {quoted_replacement})"
