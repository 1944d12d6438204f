"""Jobs that register staging views over delivered files and convert fixed-width files to delimited text."""

from __future__ import annotations

import re
from functools import partial

from pyspark.sql import DataFrame

from feedwright.functions.fields import FIXED, get_field_sql, quote_field_sql
from feedwright.functions.sql import case_when_sql, identifier, literal
from feedwright.operators.deliveries import DELIVERY_KEY, Deliveries
from feedwright.plans.loading import get_delivery_keys
from feedwright.plans.mainframe import register_text_table
from feedwright.scale.concurrent import run_concurrently
from feedwright.sinks.text import write_lines
from feedwright.sinks.warehouse import escape_name
from feedwright.site import Site
from feedwright.sources.copybook import Layout
from feedwright.sources.definitions import TableSpec
from feedwright.sources.tables import create_empty_dataframe, union_all


def get_staging_view_name(spec: TableSpec) -> str:
    """Return ``<staging database>_<raw table>_<tableid>``, since one raw table may be staged for several targets."""
    database = min(
        (entry.stage_db for entry in spec.registrations if entry.stage_db),
        default="staging",
    )
    return escape_name(f"{database}_{spec.raw_table}_{spec.tableid}")


def stage_tables(site: Site, *file_kinds: str) -> dict[int, str]:
    """Register a session-scoped view over each target's current delivery, and return the view names by ``tableid``.

    No data is copied. Each view has the declared columns as strings plus ``_file_id``, and covers the files that
    existed when it was registered. ``file_kinds`` restricts staging to delimited, fixed-width or XML deliveries.
    """
    deliveries = site.deliveries.current()
    deliveries = deliveries.of_kind(*file_kinds) if file_kinds else deliveries
    specs = [deliveries.specs[tableid] for tableid, _ in get_delivery_keys(deliveries)]
    view_names = run_concurrently(
        site.spark,
        (partial(_register_staging_view, site, deliveries, spec) for spec in specs),
    )
    return {spec.tableid: view_name for spec, view_name in zip(specs, view_names)}


def run_sql(site: Site, statement: str) -> DataFrame:
    """Run a SQL statement, registering only the staging views, mainframe feeds and curated tables it references."""
    tokens = {
        token.removeprefix(site.database_prefix)
        for token in re.findall(r"\w+", statement.lower())
    }
    deliveries = site.deliveries.current()
    for spec in deliveries.specs.values():
        if get_staging_view_name(spec) in tokens:
            _register_staging_view(site, deliveries, spec)
    for feed, copybook in site.copybooks.items():
        if escape_name(feed) in tokens:
            register_text_table(site, feed, Layout.from_copybook(copybook))
    for table in site.warehouse.stored_tables():
        if tokens.issuperset(table):
            site.warehouse.read(*table)
    return site.spark.sql(statement)


def read_staged_fields(site: Site, views: dict[int, str]) -> DataFrame:
    """Union the staging views into one DataFrame of ``tableid``, ``file_id`` and a ``fields`` array."""

    def read_view(tableid: int, view_name: str) -> DataFrame:
        view_df = site.spark.table(view_name)
        return view_df.selectExpr(
            f"{tableid}L",
            "_file_id",
            f"array({', '.join(map(identifier, view_df.columns[:-1]))})",
        )

    empty_df = create_empty_dataframe(
        site.spark, "tableid BIGINT, file_id BIGINT, fields ARRAY<STRING>"
    )
    return union_all(
        empty_df,
        *(read_view(tableid, view_name) for tableid, view_name in views.items()),
    )


def fixed_width_to_delimited(
    site: Site, folder: str, separator: str = "|"
) -> DataFrame:
    """Rewrite every fixed-width delivery as delimited text in ``<folder>/tableid=<id>/unique_id=<request>``.

    Returns ``tableid``, the delivery's ``folder`` and each ``line`` as read back from the new files.
    """
    deliveries = site.deliveries.of_kind(FIXED)

    def build_line_sql(spec: TableSpec) -> str:
        fields = (
            quote_field_sql(f"pieces[{column.index}]", separator)
            for column in spec.columns
        )
        return f"concat_ws({literal(separator)}, {', '.join(fields)})"

    line_sql = case_when_sql(
        (
            (f"tableid = {tableid}", build_line_sql(spec))
            for tableid, spec in deliveries.specs.items()
        ),
        "STRING",
    )
    written_df = write_lines(
        deliveries.pieces().selectExpr(*DELIVERY_KEY, f"{line_sql} AS line"), folder
    )
    return (
        deliveries.listing()
        .attach(written_df, DELIVERY_KEY)
        .select("tableid", "folder", "line")
    )


def _register_staging_view(site: Site, deliveries: Deliveries, spec: TableSpec) -> str:
    records_df = deliveries.of_targets([spec.tableid]).pieces()
    fields = (
        f"{get_field_sql('pieces', column.index)} AS {identifier(column.stored_name)}"
        for column in spec.columns
    )
    view_name = site.database_prefix + get_staging_view_name(spec)
    records_df.selectExpr(*fields, "file_id AS _file_id").createOrReplaceTempView(
        view_name
    )
    return view_name
