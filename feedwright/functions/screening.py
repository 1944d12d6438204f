"""Fast-path validation that checks all fields of a line against their types with a single regex.

Splitting a line and casting each field is far more expensive than one regex match. The patterns are conservative and
accept only values that are certainly valid, such as an INT of up to nine digits or a day that exists in every year.
A failed match does not prove that a line is invalid: it must then be validated field by field.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import pairwise

from feedwright.functions.values import TypeFamily, ValueType

# The JVM regex engine uses one stack frame for each column in a pattern.
MAX_COLUMNS = 500

_NEVER_MATCH = "(?!)"
_MAX_POSITION = 2**20
_SAFE_DIGITS = {"TINYINT": 2, "SMALLINT": 4, "INT": 9, "INTEGER": 9, "BIGINT": 18}
_TIME_TOKEN = re.compile(r"'T'|([A-Za-z])\1*|.", re.DOTALL)
_TIME_TOKEN_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "yy": "[0-9]{2}",
    "HH": "(?:[01][0-9]|2[0-3])",
    "mm": "[0-5][0-9]",
    "ss": "[0-5][0-9]",
    "'T'": "T",
    **{"S" * digits: f"[0-9]{{{digits}}}" for digits in range(1, 10)},
    **{char: re.escape(char) for char in "-/.: "},
}
# Pairs of (months, days valid in all of them). ``{0}`` is the leading zero, which is optional in some formats.
_MONTH_DAY_PATTERNS = (
    ("(?:1[0-2]|{0}[1-9])", "(?:1[0-9]|2[0-8]|{0}[1-9])"),
    ("(?:1[0-2]|{0}[13-9])", "(?:29|30)"),
    ("(?:1[02]|{0}[13578])", "31"),
)


def build_delimited_pattern(separator: str, types: Sequence[ValueType]) -> str:
    """Build a regex for delimited lines whose fields match ``types``. Anything after the last non-text field is ignored."""
    num_checked = max(
        (
            position
            for position, dtype in enumerate(types, start=1)
            if not dtype.is_text
        ),
        default=0,
    )
    if not num_checked:
        return r"\A"
    reserved_chars = '"\\\r\n+-.' + "".join(dtype.date_format for dtype in types)
    if len(separator) != 1 or separator.isalnum() or separator in reserved_chars:
        return rf"\A{_NEVER_MATCH}"
    escaped_sep = rf"\x{{{ord(separator):x}}}"
    padding = "" if separator == " " else " *+"

    def build_column_pattern(dtype: ValueType, terminator: str) -> str:
        unquoted = (
            rf'(?!")[^{escaped_sep}\r\n]*+'
            if dtype.is_text
            else _build_field_pattern(dtype, padding)
        )
        quoted = r'[^"\\\r\n]*+' if dtype.is_text else unquoted
        return f'(?>{unquoted}{terminator}|"{quoted}"{terminator})'

    leading = "".join(
        build_column_pattern(dtype, escaped_sep) for dtype in types[: num_checked - 1]
    )
    return (
        r"\A"
        + leading
        + build_column_pattern(types[num_checked - 1], rf"(?:{escaped_sep}|\z)")
    )


def build_fixed_width_pattern(
    ranges: Sequence[tuple[int, int] | None], types: Sequence[ValueType]
) -> str:
    """Build a regex for fixed-width lines whose fields, given as (start, end) ranges, match ``types``."""
    typed_fields = [
        (*span, dtype)
        for span, dtype in zip(ranges, types)
        if span and not dtype.is_text
    ]
    if any(end > _MAX_POSITION for _, end, _ in typed_fields):
        return rf"\A{_NEVER_MATCH}"
    lookaheads = (
        rf"(?=.{{{start - 1}}}{_build_field_pattern(dtype, ' *')}(?<=\A.{{{end}}}))"
        for start, end, dtype in typed_fields
    )
    # After invalid UTF-8 bytes, the regex engine and ``substr`` may count positions differently.
    return r"(?s)\A(?=[^\x{fffd}]*+\z)" + "".join(lookaheads)


def build_xml_pattern(names: Sequence[str], types: Sequence[ValueType]) -> str:
    """Build a regex for simple XML row elements whose children follow the order of ``names`` and match ``types``."""
    if len(set(names)) < len(names) or not all(
        re.fullmatch(r"\w+", name, re.ASCII) for name in names
    ):
        return rf"\A{_NEVER_MATCH}"
    children = (
        f"(?><{name}>{'[^<]*+' if dtype.is_text else _build_field_pattern(dtype, ' *+')}</{name}>|<{name}/>|)"
        for name, dtype in zip(names, types)
    )
    return rf"\A<row>{''.join(children)}</row>\z"


def _build_field_pattern(dtype: ValueType, padding: str) -> str:
    return f"{padding}(?:|(?:{_build_value_pattern(dtype)}){padding})"


def _build_value_pattern(dtype: ValueType) -> str:
    if dtype.family is TypeFamily.WHOLE:
        return _build_integer_pattern(_SAFE_DIGITS[dtype.sql_type])
    if dtype.family is TypeFamily.REAL:
        return r"[+-]?[0-9]{1,38}(?:\.[0-9]+|)"
    if dtype.family is TypeFamily.DECIMAL:
        precision, scale = map(int, re.findall("[0-9]+", dtype.sql_type))
        return rf"{_build_integer_pattern(precision - scale)}(?:\.[0-9]{{0,{scale}}}|)"
    if dtype.family is TypeFamily.BOOLEAN:
        return "(?i:true|false|yes|no|[tfyn01])"
    return _build_timestamp_pattern(
        "yyyy-MM-dd" if dtype.sql_type == "DATE" else dtype.date_format
    )


def _build_integer_pattern(digits: int) -> str:
    return f"[+-]?0*[0-9]{{1,{digits}}}" if digits else "[+-]?0+"


def _build_timestamp_pattern(date_format: str) -> str:
    """Build a regex for timestamps that are valid in every year. Textual or ambiguous formats never match."""
    tokens = [match[0] for match in _TIME_TOKEN.finditer(date_format)]
    parts = [token[0] for token in tokens if token.isalpha()]
    is_ambiguous = any(
        token in ("M", "d") and next_token.isalpha()
        for token, next_token in pairwise(tokens)
    )
    if (
        not parts
        or len(set(parts)) < len(parts)
        or is_ambiguous
        or set(tokens) - {"M", "MM", "d", "dd", *_TIME_TOKEN_PATTERNS}
    ):
        return _NEVER_MATCH
    variants = (
        _TIME_TOKEN_PATTERNS
        | {
            "M": month.format("0?"),
            "MM": month.format("0"),
            "d": day.format("0?"),
            "dd": day.format("0"),
        }
        for month, day in _MONTH_DAY_PATTERNS
    )
    return "|".join(
        "".join(patterns[token] for token in tokens) for patterns in variants
    )
