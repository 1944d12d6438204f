"""Conversion of text fields to their declared types.

A value that is invalid for its type becomes null; no record is ever rejected. Spark's casts are too lenient for
feed validation (they accept ``1d``, ``NaN`` or ``2024-1``), so each one is guarded by a strict regex for its type.
The guard also avoids the casts' slow exception path when a column contains many invalid values.
"""

from __future__ import annotations

import logging
import re
from dataclasses import dataclass
from enum import Enum
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedwright.functions.sql import identifier, literal

log = logging.getLogger(__name__)

# Two-digit years up to and including this one are 20yy, later ones 19yy.
TWO_DIGIT_YEAR_CUTOFF = 37
# The only format that ignores trailing characters: just the first six digits are parsed.
SHORT_DATE_FORMAT = "yyMMdd"

_INTEGER_PATTERN = literal(r"\A[+-]?[0-9]+\z")
_NUMBER_PATTERN = literal(
    r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
)
_ISO_DATE_PATTERN = literal(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
_ISO_FORMAT = re.compile(r"yyyy-MM-dd( HH:mm:ss(\.S+)?)?")
_FORMAT_TOKEN = re.compile(r"'[^']*'|([A-Za-z])\1*|.", re.DOTALL)
_NUMERIC_TOKEN = re.compile(r"yyyy|yy|MM?|dd?|HH?|mm?|ss?|S+")
_MONTHS = "january february march april may june july august september october november december".split()
# Patterns for the remaining date format tokens. Weekdays and zone offsets are matched but ignored.
_TEXT_TOKEN_PATTERNS = {
    "MMM": f"(?i:{'|'.join(month[:3] for month in _MONTHS)})",
    "MMMM": f"(?i:{'|'.join(_MONTHS)})",
    "DDD": "[0-9]{3}",
    "h": "1[0-2]|0?[1-9]",
    "hh": "1[0-2]|0[1-9]",
    "a": "(?i:[ap]m)",
    "EEE": "[A-Za-z]{3}",
    "EEEE": "[A-Za-z]+",
    "XXX": "Z|[+-][0-9]{2}:[0-9]{2}",
    "Z": "[+-][0-9]{4}",
}
_DECIMAL_TYPE = re.compile(
    r"(?:DECIMAL|NUMERIC) *(?:\( *([0-9]+) *(?:, *([0-9]+) *)?\))?"
)


class TypeFamily(Enum):
    """A group of types whose values are compared and summarised in the same way."""

    TEXT = "text"
    WHOLE = "whole"
    REAL = "real"
    DECIMAL = "decimal"
    TIME = "time"
    BOOLEAN = "boolean"


_TYPE_FAMILIES = {
    "STRING": TypeFamily.TEXT,
    "TINYINT": TypeFamily.WHOLE,
    "SMALLINT": TypeFamily.WHOLE,
    "INT": TypeFamily.WHOLE,
    "INTEGER": TypeFamily.WHOLE,
    "BIGINT": TypeFamily.WHOLE,
    "FLOAT": TypeFamily.REAL,
    "DOUBLE": TypeFamily.REAL,
    "DATE": TypeFamily.TIME,
    "TIMESTAMP": TypeFamily.TIME,
    "BOOLEAN": TypeFamily.BOOLEAN,
}


@dataclass(frozen=True)
class ValueType:
    """A column's Spark type and, for timestamps, its source date format."""

    sql_type: str
    family: TypeFamily
    date_format: str = ""

    @classmethod
    def declared(
        cls, type_name: str | None, date_format: str | None = None
    ) -> ValueType:
        """Parse a type name from a column definition. Blank and unknown types fall back to ``STRING``.

        An unsupported date format is logged and treated as blank, which makes every value invalid.
        """
        name = (type_name or "").strip(" ").upper()
        if name == "TIMESTAMP":
            return cls(
                "TIMESTAMP_NTZ",
                TypeFamily.TIME,
                _resolve_date_format((date_format or "").strip(" ")),
            )
        if name in _TYPE_FAMILIES:
            return cls(name, _TYPE_FAMILIES[name])
        if decimal := _DECIMAL_TYPE.fullmatch(name):
            precision = int(decimal[1] or 10)
            scale = int(decimal[2] or 0)
            if 1 <= precision <= 38 and scale <= precision:
                return cls(f"DECIMAL({precision},{scale})", TypeFamily.DECIMAL)
        return cls("STRING", TypeFamily.TEXT)

    @property
    def is_text(self) -> bool:
        return self.family is TypeFamily.TEXT

    @property
    def is_number(self) -> bool:
        return self.family in (TypeFamily.WHOLE, TypeFamily.REAL, TypeFamily.DECIMAL)

    def value_sql(self, field: str) -> str:
        """Build SQL that casts the string expression ``field``. Invalid values and non-text blanks become null."""
        if self.is_text:
            return field
        text = f"trim({field})"
        cast = f"try_cast({text} AS {self.sql_type})"
        if self.family is TypeFamily.WHOLE:
            return f"CASE WHEN {text} RLIKE {_INTEGER_PATTERN} THEN {cast} END"
        if self.family is TypeFamily.REAL:
            # Out-of-range numbers cast to infinity. Modulo infinity turns those into NaN and preserves finite values.
            finite = f"nanvl({cast} % CAST('Infinity' AS {self.sql_type}), NULL)"
            return f"CASE WHEN {text} RLIKE {_NUMBER_PATTERN} THEN {finite} END"
        if self.family is TypeFamily.DECIMAL:
            # Treat underflow as zero: the decimal cast would need a billion digits to rescale 1E-999999999.
            rounded = f"try_cast(if(try_cast({text} AS DOUBLE) = 0, '0', {text}) AS {self.sql_type})"
            return f"CASE WHEN {text} RLIKE {_NUMBER_PATTERN} THEN {rounded} END"
        if self.family is TypeFamily.BOOLEAN:
            return cast
        if self.sql_type == "DATE":
            return f"CASE WHEN {text} RLIKE {_ISO_DATE_PATTERN} THEN {cast} END"
        return _parse_timestamp_sql(text, self.date_format)

    def misfit_sql(self, field: str) -> str:
        """Build a SQL predicate that is true if ``field`` is not blank but fails to cast."""
        return (
            f"(coalesce(trim({field}), '') != '' AND {self.value_sql(field)} IS NULL)"
        )


def cast_to_declared_type(
    column: str, type_name: str, date_format: str | None = None
) -> Column:
    """Cast the string column named ``column`` to its declared type."""
    return F.expr(
        ValueType.declared(type_name, date_format).value_sql(identifier(column))
    )


@cache
def _resolve_date_format(date_format: str) -> str:
    _, parts = _tokenize_date_format(date_format)
    if parts and all(
        _NUMERIC_TOKEN.fullmatch(part) or part in _TEXT_TOKEN_PATTERNS for part in parts
    ):
        return date_format
    if date_format:
        log.warning(
            "The date format %r cannot be used, so every value of its columns is a misfit.",
            date_format,
        )
    return ""


def _tokenize_date_format(date_format: str) -> tuple[list[str], list[str]]:
    """Return all tokens of a date format, and the subset that represents date or time parts."""
    tokens = [match[0] for match in _FORMAT_TOKEN.finditer(date_format)]
    return tokens, [token for token in tokens if token.isascii() and token.isalpha()]


def _parse_timestamp_sql(text: str, date_format: str) -> str:
    """Build SQL that casts the text via ISO order, dropping fractional seconds. No time zone is involved."""
    if not date_format:
        return "CAST(NULL AS TIMESTAMP_NTZ)"
    tokens, parts = _tokenize_date_format(date_format)
    suffix = ".*" if date_format == SHORT_DATE_FORMAT else ""
    pattern = literal(
        r"(?s)\A"
        + "".join(_build_token_pattern(token) for token in tokens)
        + suffix
        + r"\z"
    )
    if _TEXT_TOKEN_PATTERNS.keys() & parts:
        return f"CASE WHEN {text} RLIKE {pattern} THEN {_parse_text_timestamp_sql(text, pattern, parts)} END"
    if _ISO_FORMAT.fullmatch(date_format):
        iso = f"substr({text}, 1, 19)"
    else:
        groups = {"y": "1970", "M": "1", "d": "1", "H": "0", "m": "0", "s": "0"}
        groups.update(
            {part[0]: f"${group}" for group, part in enumerate(parts, start=1)}
        )
        iso = f"regexp_replace({text}, {pattern}, {literal('{y}-{M}-{d} {H}:{m}:{s}'.format(**groups))})"
    if "yy" in parts:
        year = f"substr({text if tokens[0] == 'yy' else iso}, 1, 2)"
        iso = f"concat(if({year} <= '{TWO_DIGIT_YEAR_CUTOFF}', '20', '19'), {iso})"
    return f"CASE WHEN {text} RLIKE {pattern} THEN try_cast({iso} AS TIMESTAMP_NTZ) END"


def _build_token_pattern(token: str) -> str:
    if token in ("M", "d"):
        return "([0-9]{1,2})"
    if token == "yyyy":
        return "(?!0000)([0-9]{4})"
    if _NUMERIC_TOKEN.fullmatch(token):
        return f"([0-9]{{{len(token)}}})"
    if token in _TEXT_TOKEN_PATTERNS:
        return f"({_TEXT_TOKEN_PATTERNS[token]})"
    return re.escape(token.strip("'") or "'")


def _parse_text_timestamp_sql(text: str, pattern: str, parts: list[str]) -> str:
    """Build a timestamp from its parts. Spark's parser raises on some formats and values, which would fail the load."""
    part_exprs = {
        "y": "1970",
        "M": "1",
        "d": "1",
        "H": "0",
        "h": "0",
        "a": "0",
        "m": "0",
        "s": "0",
    }
    for group, part in enumerate(parts, start=1):
        extracted = f"regexp_extract({text}, {pattern}, {group})"
        if part in ("MMM", "MMMM"):
            part_exprs["M"] = (
                f"find_in_set(lower(left({extracted}, 3)), '{','.join(month[:3] for month in _MONTHS)}')"
            )
        elif part == "a":
            part_exprs["a"] = (
                f"if(lower({extracted}) = 'pm' AND {'h' in ''.join(parts)}, 12, 0)"
            )
        elif part == "yy":
            part_exprs["y"] = (
                f"(try_cast({extracted} AS INT) + if({extracted} <= '{TWO_DIGIT_YEAR_CUTOFF}', 2000, 1900))"
            )
        else:
            part_exprs[part[0]] = f"try_cast({extracted} AS INT)"
    timestamp = "try_make_timestamp_ntz({y}, {M}, {d}, {H} + {h} % 12 + {a}, {m}, nullif({s}, 60))".format(
        **part_exprs
    )
    if "DDD" not in parts:
        return timestamp
    with_day_of_year = f"{timestamp} + make_dt_interval({part_exprs['D']} - 1)"
    return f"CASE WHEN year({with_day_of_year}) = {part_exprs['y']} THEN {with_day_of_year} END"
