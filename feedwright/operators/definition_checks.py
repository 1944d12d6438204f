"""Layout reports and validation checks for table definitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.functions.fields import FIXED_WIDTH_KEYWORDS
from feedwright.functions.sql import in_list_sql
from feedwright.operators.requests import FEED_KEY_COLUMNS, with_feed
from feedwright.sources.definitions import Definitions

_IS_FIXED_WIDTH_SQL = in_list_sql("upper(table_delimiter)", FIXED_WIDTH_KEYWORDS)

# Maps each problem to a SQL predicate on a table's row, where ``spans`` lists its valid positions sorted by start.
DEFINITION_CHECKS = {
    "not registered": "size(registrations) = 0",
    "no columns": "size(columns) = 0",
    "column id gap": "size(filter(columns, (c, i) -> c.column_id != i + 1)) > 0",
    "duplicate column name": "size(array_distinct(columns.name)) < size(columns)",
    "blank type": "array_contains(columns.type_name, '')",
    "timestamp without format": "exists(columns, c -> c.type_name = 'TIMESTAMP' AND c.date_format = '')",
    "bad position": f"{_IS_FIXED_WIDTH_SQL} AND size(spans) < size(columns)",
    "overlapping positions": f"{_IS_FIXED_WIDTH_SQL} AND size(filter(spans, (s, i) -> s.start <= get(spans, i - 1).stop)) > 0",
}


def get_column_layouts(definitions: Definitions) -> DataFrame:
    """Return each table's column names, types, positions and date formats in column order, plus its declared width."""
    return definitions.tables.frame.selectExpr(
        "tableid",
        "size(columns) AS column_count",
        "columns.name AS column_names",
        "transform(columns, c -> if(c.type_name = '', 'STRING', c.type_name)) AS column_types",
        "transform(columns, c -> coalesce(trim(c.position), '')) AS column_positions",
        "columns.date_format AS date_formats",
        "declared_width",
        "CASE WHEN size(file_columns) > 0 THEN coalesce(trim(last_position), '') END AS last_position",
    )


def validate_definitions(definitions: Definitions, requests: DataFrame) -> DataFrame:
    """Return one row per problem in each text table's definition, with the number of affected requests."""
    checks_sql = ", ".join(
        f"CASE WHEN {check} THEN '{problem}' END"
        for problem, check in DEFINITION_CHECKS.items()
    )
    request_counts = (
        with_feed(requests)
        .groupBy(*FEED_KEY_COLUMNS)
        .agg(F.expr("count(DISTINCT unique_id) AS requests"))
    )
    return (
        definitions.tables.frame.where("NOT has_copybook")
        .selectExpr("*", "sort_array(array_compact(columns.span)) AS spans")
        .selectExpr(
            "tableid",
            *FEED_KEY_COLUMNS,
            f"explode(array_compact(array({checks_sql}))) AS problem",
        )
        .join(request_counts, FEED_KEY_COLUMNS, "left")
        .selectExpr("tableid", "problem", "coalesce(requests, 0) AS requests")
    )
