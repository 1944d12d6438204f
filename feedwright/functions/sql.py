"""Helpers for quoting identifiers and literals and building SQL expressions."""

from __future__ import annotations

import re
from collections.abc import Iterable


def identifier(name: str) -> str:
    """Quote an identifier with backticks so that it can be a keyword or contain any character."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | int | None) -> str:
    """Render a value as a SQL literal. ``${`` is also escaped to prevent Spark variable substitution."""
    if value is None:
        return "NULL"
    if isinstance(value, int):
        return str(value)
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    escaped = re.sub(
        r"[\x00-\x1f\x7f-\x9f]|\$(?=\{)",
        lambda match: f"\\u{ord(match[0]):04x}",
        escaped,
    )
    return f"'{escaped}'"


def in_list_sql(expression: str, values: Iterable[str | int]) -> str:
    """Build an ``IN`` predicate, or ``false`` if ``values`` is empty."""
    literals = ", ".join(literal(value) for value in values)
    return f"{expression} IN ({literals})" if literals else "false"


def case_when_sql(branches: Iterable[tuple[str, str]], sql_type: str) -> str:
    """Build a ``CASE`` expression from (condition, result) pairs, defaulting to a typed null."""
    cases = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in branches
    )
    return (
        f"CAST(CASE {cases} END AS {sql_type})"
        if cases
        else f"CAST(NULL AS {sql_type})"
    )


def evaluate_once_sql(expression: str) -> str:
    """Wrap a ``selectExpr`` expression so that it is evaluated once per row, however often it is used downstream.

    Predicate pushdown inlines a copy of the projected expression into each filter. Filters on a generator's output
    cannot be pushed down, so an expensive expression is wrapped in a generator that yields a single row.
    """
    return f"explode(array({expression}))"
