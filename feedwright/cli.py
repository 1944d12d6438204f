"""Command-line interface: ``python -m feedwright <command> --help``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedwright.bank import loads as bank_loads
from feedwright.operators.status import OffPeakWindow
from feedwright.plans import (
    archiving,
    auditing,
    loading,
    mainframe,
    queue,
    reporting,
    staging,
    validating,
)
from feedwright.queries import banking, columns, files, ledgers, operations, requests
from feedwright.queries import mainframe as mainframe_queries
from feedwright.session import build_session, temporary_defaults
from feedwright.site import (
    LANDING_ROOT_SETTING,
    MAINFRAME_ROOT_SETTING,
    WORK_ROOT_SETTING,
    Site,
)
from feedwright.streaming import monitors, spool
from feedwright.streaming.files import FileStreamIngestor
from feedwright.streaming.requests import report_shifts, serve_requests

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

QUERIES = {
    name: function
    for module in (
        requests,
        files,
        columns,
        mainframe_queries,
        ledgers,
        operations,
        banking,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
SITE_JOBS = {
    "run-queue": queue.run_queue,
    "resume-stalled": queue.resume_stalled,
    "acknowledge": queue.acknowledge_requests,
    "reject-invalid": queue.reject_invalid_requests,
    "validate": validating.validate_deliveries,
    "audit-tables": auditing.audit_stored_tables,
    "show-tables": loading.share_summary,
    "quarantine": validating.quarantine_bad_records,
    "check-source-headers": validating.check_source_headers,
    "check-locations": validating.check_locations,
    "record-control-counts": validating.record_control_counts,
    "reconcile": validating.reconcile_metrics,
    "record-verdicts": validating.record_final_verdicts,
    "close-validations": validating.close_validations,
    "record-load-statistics": reporting.record_load_statistics,
    "write-job-log": reporting.write_job_log,
    "estimate-distinct-values": reporting.estimate_distinct_values,
    "load-deposits": bank_loads.load_and_reconcile_deposits,
    "load-cards": bank_loads.load_card_tables,
    "load-account-master": bank_loads.load_account_master,
    "follow-card-files": bank_loads.follow_card_files,
}
MONITORS = {table.name: table for table in monitors.LiveTable.__subclasses__()}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print or save its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = SparkSession.getActiveSession() or build_session(args.master)
    for option, config_key in (
        ("landing", LANDING_ROOT_SETTING),
        ("mainframe", MAINFRAME_ROOT_SETTING),
    ):
        if root := getattr(args, option, None):
            spark.conf.set(config_key, root)
    result = args.command(spark, args)
    if result is not None and args.save:
        result.write.parquet(args.save)
    elif result is not None:
        result.show(args.show, truncate=60)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the first line of each job's docstring as its help text."""
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    common_parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the result to this new folder as Parquet",
    )
    common_parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print if it is not saved",
    )
    data_parser = argparse.ArgumentParser(add_help=False, parents=[common_parser])
    data_parser.add_argument(
        "--data", required=True, help="the folder of control tables; it is only read"
    )
    data_parser.add_argument(
        "--landing", help="the root of the text files, if they are not kept as tables"
    )
    data_parser.add_argument(
        "--mainframe", help="the root of the mainframe files, with one folder per feed"
    )
    site_parser = argparse.ArgumentParser(add_help=False, parents=[data_parser])
    site_parser.add_argument(
        "--work",
        required=True,
        help="the folder for the warehouse, ledgers and stream progress",
    )
    site_parser.add_argument(
        "--clock",
        type=datetime.fromisoformat,
        help="the time to start the clock at (default: now)",
    )
    site_parser.set_defaults(started=datetime.now())
    site_parser.add_argument(
        "--off-peak",
        type=time.fromisoformat,
        nargs=2,
        default=(),
        metavar=("OPENS", "CLOSES"),
    )
    stream_parser = argparse.ArgumentParser(add_help=False)
    stream_parser.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute', after catching up",
    )

    parser = argparse.ArgumentParser(
        prog="feedwright",
        description="Turn delivered files into typed, checked tables.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        command: Command,
        *parents: argparse.ArgumentParser,
        doc_source: object = None,
    ):
        summary = (
            inspect.getdoc(doc_source or command).splitlines()[0].replace("``", "")
        )
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=list(parents)
        )
        subparser.set_defaults(command=command)
        return subparser

    for name, job in SITE_JOBS.items():
        add_command(
            name,
            lambda spark, args, job=job: job(_create_site(spark, args)),
            site_parser,
            doc_source=job,
        )
    add_command("load-all", _load_all, site_parser)
    add_command("load-table", _load_table, site_parser).add_argument(
        "table", type=str.upper
    )
    replay_parser = add_command("replay", _replay, site_parser)
    replay_parser.add_argument("table", type=str.upper)
    replay_parser.add_argument(
        "--incremental",
        action="store_true",
        help="each load replaces one partition, not the table",
    )
    add_command("load-mainframe", _load_mainframe, site_parser).add_argument(
        "feed", type=str.upper
    )
    add_command("convert-fixed-width", _convert_fixed_width, site_parser).add_argument(
        "output"
    )
    convert_parser = add_command("convert-mainframe", _convert_mainframe, common_parser)
    for name in ("copybook", "input", "output"):
        convert_parser.add_argument(name)
    convert_parser.add_argument(
        "--delimiter", choices=mainframe.EXPORT_SEPARATORS, default="pipe"
    )
    add_command("round-trip", _round_trip, site_parser).add_argument("output")
    add_command("serve", _serve, site_parser, stream_parser)
    add_command("report-shifts", _report_shifts, site_parser).add_argument(
        "starts", type=datetime.fromisoformat, nargs="+"
    )
    add_command("archive", _archive, site_parser).add_argument(
        "cutoff", type=datetime.fromisoformat
    )
    add_command("follow-files", _follow_files, site_parser, stream_parser).add_argument(
        "table", type=str.upper
    )
    add_command("monitor", _monitor, site_parser, stream_parser).add_argument(
        "table", choices=MONITORS
    )
    collect_parser = add_command(
        "collect-spool", _collect_spool, common_parser, stream_parser
    )
    for name in ("spool", "output", "checkpoint"):
        collect_parser.add_argument(name)
    collect_parser.add_argument(
        "--archive",
        help="move consumed files here, instead of to a subfolder of the spool",
    )
    collect_parser.add_argument(
        "--small-rolls", action="store_true", help="roll at 512 KiB instead of 256 MiB"
    )
    add_command("sql", _sql, site_parser).add_argument("statement")
    query_parser = add_command("query", _query, data_parser)
    query_parser.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help=", ".join(QUERIES)
    )
    query_parser.add_argument(
        "--work",
        help="a work folder whose ledgers the report includes; it is only read",
    )
    return parser


def _create_site(spark: SparkSession, args: argparse.Namespace) -> Site:
    clock = args.clock and args.clock + (datetime.now() - args.started)
    return Site(
        spark,
        args.data,
        args.work,
        clock,
        off_peak=OffPeakWindow(*args.off_peak),
        running=True,
    )


def _create_site_with_table(spark: SparkSession, args: argparse.Namespace) -> Site:
    site = _create_site(spark, args)
    if not site.definitions.specs_named([args.table]):
        raise SystemExit(f"No curated table {args.table} is defined and registered.")
    return site


def _await_queries(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all streaming queries to terminate, raising as soon as any of them fails."""
    active_queries = list(queries)
    while active_queries:
        active_queries = [
            query for query in active_queries if not query.awaitTermination(1)
        ]


def _load_all(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build every curated table from its current deliveries."""
    site = _create_site(spark, args)
    return loading.summarize_partitions(site, loading.load_all(site))


def _load_table(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the current deliveries of one curated table."""
    return loading.refresh_table(_create_site_with_table(spark, args), args.table)


def _replay(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Replay all deliveries of one curated table sequentially, including historical ones."""
    return loading.replay_deliveries(
        _create_site_with_table(spark, args), args.table, args.incremental
    )


def _load_mainframe(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load a mainframe feed into a typed table using the copybook in its definition."""
    site = _create_site(spark, args)
    if args.feed not in site.copybooks:
        raise SystemExit(f"No copybook is defined for {args.feed}.")
    return mainframe.load_feed(site, args.feed, site.layouts[args.feed])


def _convert_fixed_width(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Convert every fixed-width delivery to pipe-delimited text."""
    return staging.fixed_width_to_delimited(_create_site(spark, args), args.output)


def _convert_mainframe(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Convert a folder of mainframe files to delimited text using a copybook file."""
    return mainframe.convert_folder(
        spark, args.copybook, args.input, args.output, args.delimiter
    )


def _serve(spark: SparkSession, args: argparse.Namespace) -> None:
    """Serve load requests as they arrive."""
    _await_queries([serve_requests(lambda: _create_site(spark, args), args.every)])


def _report_shifts(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Report how open requests were handled by the shifts starting at the given times."""
    return report_shifts(_create_site(spark, args), sorted(args.starts))


def _archive(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Move requests closed before the cutoff, along with their ledger rows, to the monthly archive."""
    return archiving.archive_closed_requests(_create_site(spark, args), args.cutoff)


def _round_trip(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Decode and re-encode every mainframe record, and count the records whose bytes differ."""
    site = _create_site(spark, args)
    return mainframe.verify_round_trip(site.mainframe, site.layouts, args.output)


def _follow_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append files from a table's current deliveries to a typed table as they arrive."""
    _await_queries(
        FileStreamIngestor(_create_site_with_table(spark, args), args.table).start(
            args.every
        )
    )


def _monitor(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Keep a streaming table up to date from a ledger."""
    table = MONITORS[args.table](_create_site(spark, args))
    _await_queries([table.start(args.every)])
    return table.read()


def _collect_spool(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest files from a spool directory into rolling text files."""
    rollover_policy = (
        spool.SMALL_ROLLOVER_POLICY if args.small_rolls else spool.LARGE_ROLLOVER_POLICY
    )
    directories = (args.spool, args.output, args.checkpoint)
    _await_queries(
        [
            spool.SpoolCollector(
                spark, *directories, rollover_policy, args.archive
            ).start(args.every)
        ]
    )


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run SQL over staged text files, mainframe files and curated tables."""
    return staging.run_sql(_create_site(spark, args), args.statement)


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a predefined report or check in a sandbox."""
    with temporary_defaults(spark, {WORK_ROOT_SETTING: args.work} if args.work else {}):
        return QUERIES[args.name](spark, args.data)
