"""DuckDB SQL reference implementations of the queries, over views named after the control tables.

The statements follow the definitions as directly as possible and are not optimized for scale. They share no logic
with the Spark jobs, which makes them an independent cross-check.
"""

from __future__ import annotations

from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"
_SHARED_CTE_FILES = ("definitions", "records", "feeds", "ledgers", "mainframe")


def list_statement_names() -> list[str]:
    """Return the sorted names of the queries that have a SQL implementation."""
    return sorted(path.stem for path in SQL_FOLDER.glob("*.sql"))


def statement(name: str, folder: Path = SQL_FOLDER) -> str:
    """Read the statement in ``<folder>/<name>.sql`` and prepend the shared CTEs."""
    return with_shared_ctes((folder / f"{name}.sql").read_text(encoding="utf-8"))


def with_shared_ctes(query: str) -> str:
    """Wrap ``query`` so that the CTEs in ``sql/shared`` are in scope."""
    code_page_cte = f"code_page AS (SELECT {[ord(character) for character in bytes(range(256)).decode('cp037')]} AS points)"
    shared_ctes = [
        (SQL_FOLDER / "shared" / f"{name}.sql").read_text(encoding="utf-8").strip()
        for name in _SHARED_CTE_FILES
    ]
    return (
        "WITH "
        + ",\n".join([code_page_cte, *shared_ctes])
        + f"\nSELECT * FROM (\n{query.strip()}\n)"
    )
