"""Runtime context that provides a job's sources, sinks and clock."""

from __future__ import annotations

import time
from contextlib import nullcontext
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from functools import cached_property, partial
from threading import RLock

from pyspark.sql import DataFrame, SparkSession

from feedwright import schemas, storage
from feedwright.operators.deliveries import Deliveries
from feedwright.operators.status import OffPeakWindow, open_requests
from feedwright.scale.concurrent import run_concurrently
from feedwright.session import set_conf_if_unset
from feedwright.sinks.archive import Archive
from feedwright.sinks.ledger import Ledger
from feedwright.sinks.warehouse import Warehouse
from feedwright.sources.copybook import Layout
from feedwright.sources.definitions import Definitions
from feedwright.sources.landing import LandingZone
from feedwright.sources.line_table import LineTableZone
from feedwright.sources.mainframe import (
    BinaryFiles,
    BlockTable,
    MainframeSource,
    get_feed_copybooks,
    parse_feed_layouts,
)
from feedwright.sources.tables import read_table, table_path
from feedwright.sources.text_files import FolderZone

LANDING_ROOT_SETTING = "spark.feedwright.landingRoot"
MAINFRAME_ROOT_SETTING = "spark.feedwright.mainframeRoot"
WORK_ROOT_SETTING = "spark.feedwright.workRoot"


class _LockedCachedProperty(cached_property):
    """A thread-safe cached property. Concurrent callers wait for the result instead of rerunning its Spark jobs."""

    def __get__(self, site: Site | None, owner: type | None = None):
        with site._lock if site else nullcontext():
            return super().__get__(site, owner)


@dataclass(frozen=True)
class Site:
    """The deployment context for a single job run.

    ``data_dir`` is read-only and holds the control tables as ``<name>.parquet``. All output goes to ``work_dir``:
    the warehouse, new ledger rows and streaming checkpoints.

    Text files are read from ``landing_zone``, falling back to the folder set in ``spark.feedwright.landingRoot`` and
    then to the landing tables in ``data_dir``. Mainframe files follow the same precedence: ``mainframe_source``,
    ``spark.feedwright.mainframeRoot``, then their table.

    System time is used unless ``clock`` is set. A supplied clock is frozen for reproducible runs, unless ``running``
    is true. ``looks_at`` is another work folder whose ledgers are included read-only.
    """

    spark: SparkSession
    data_dir: str
    work_dir: str
    clock: datetime | None = None
    landing_zone: LandingZone | None = None
    mainframe_source: MainframeSource | None = None
    off_peak: OffPeakWindow = field(default_factory=OffPeakWindow)
    database_prefix: str = ""
    running: bool = False
    looks_at: str | None = None
    _opened_at: float = field(
        default_factory=time.monotonic, init=False, repr=False, compare=False
    )
    _lock: RLock = field(default_factory=RLock, init=False, repr=False, compare=False)

    def __post_init__(self) -> None:
        # The JVM does not JIT-compile methods over 8000 bytes, a size reached by converting only about 20 columns.
        set_conf_if_unset(self.spark, "spark.sql.codegen.hugeMethodLimit", 8000)

    @classmethod
    def sandbox(cls, spark: SparkSession, data_dir: str, **settings) -> Site:
        """Create an isolated site with its own work folder and database prefix, so a job cannot affect other runs.

        If ``spark.feedwright.workRoot`` is set, the ledgers in that work folder are included read-only.
        """
        run_id = f"run_{storage.generate_unique_name()}"
        settings = {
            "database_prefix": f"{run_id}_",
            "looks_at": spark.conf.get(WORK_ROOT_SETTING, None),
            **settings,
        }
        return cls(
            spark, data_dir, f"{storage.checkpoint_folder(spark)}/{run_id}", **settings
        )

    def now(self) -> datetime:
        """Return the current time on the site's clock, used to timestamp job steps."""
        if self.clock is None:
            return datetime.now()
        return (
            self.clock + timedelta(seconds=time.monotonic() - self._opened_at)
            if self.running
            else self.clock
        )

    def table(self, name: str) -> DataFrame:
        """Read a control table from the data folder."""
        return read_table(self.spark, self.data_dir, name)

    def folder(self, *parts: str) -> str:
        """Build a path under the work folder."""
        return "/".join([self._work_root, *parts])

    @_LockedCachedProperty
    def requests(self) -> DataFrame:
        """All unarchived load requests, including duplicates."""
        name = "load_requests"
        return (
            self.ledger(name).read()
            if self.archive.snapshot(name)
            else self.table(name)
        )

    def open_requests(self, requests: DataFrame) -> DataFrame:
        """Return the pending ``requests``, deduplicated and with an ``acknowledged`` column."""
        return self.archive.unknown(open_requests(requests, self.status.read()))

    @_LockedCachedProperty
    def definitions(self) -> Definitions:
        """The table definitions, column definitions and dataset registrations, cached on first access."""
        return Definitions.read(
            self.table("table_defs"),
            self.table("column_defs"),
            self.table("dataset_tables"),
        )

    @_LockedCachedProperty
    def landing(self) -> LandingZone:
        """The landing zone for text files."""
        if self.landing_zone:
            return self.landing_zone
        if root := self.spark.conf.get(LANDING_ROOT_SETTING, None):
            return FolderZone.under(self.spark, root)
        return LineTableZone(self.table("landing_files"), self.table("landing_lines"))

    @_LockedCachedProperty
    def deliveries(self) -> Deliveries:
        """The deliveries for all requests, including past and archived ones."""
        return Deliveries.find(
            self.table("load_requests"), self.definitions, self.landing
        )

    @_LockedCachedProperty
    def mainframe(self) -> MainframeSource:
        """The source of mainframe files."""
        if self.mainframe_source:
            return self.mainframe_source
        if root := self.spark.conf.get(MAINFRAME_ROOT_SETTING, None):
            return BinaryFiles.under(self.spark, root)
        return BlockTable(self.table("mainframe_blocks"))

    @_LockedCachedProperty
    def copybooks(self) -> dict[str, str]:
        """The copybook text for each mainframe feed."""
        return get_feed_copybooks(self.table("table_defs"))

    @_LockedCachedProperty
    def layouts(self) -> dict[str, Layout]:
        """The record layout of every mainframe feed that has a usable copybook."""
        return parse_feed_layouts(self.copybooks)

    @_LockedCachedProperty
    def archive(self) -> Archive:
        """The archive of closed requests and their ledger rows."""
        return Archive(
            self.spark,
            self.folder("archive"),
            f"{self.looks_at}/archive" if self.looks_at else None,
        )

    @_LockedCachedProperty
    def warehouse(self) -> Warehouse:
        """The warehouse for curated and audit tables."""
        return Warehouse(self.spark, self.folder("warehouse"), self.database_prefix)

    @_LockedCachedProperty
    def status(self) -> Ledger:
        """The ledger of request status changes."""
        return self.ledger("request_status")

    @_LockedCachedProperty
    def metrics(self) -> Ledger:
        """The ledger of audit metrics."""
        return self.ledger("audit_metrics")

    @_LockedCachedProperty
    def results(self) -> Ledger:
        """The ledger of individual and final check results."""
        return self.ledger("check_results")

    @_LockedCachedProperty
    def load_history(self) -> Ledger:
        """The ledger of historical load statistics for the dataset catalog."""
        return self.ledger("dataset_loads", time_column="ingestion_ts")

    def record_audit(
        self, metrics: DataFrame, results: DataFrame, batch_name: str | None = None
    ) -> None:
        """Append to the metric and result ledgers with the current timestamp."""
        now = self.now()
        appends = ((self.metrics, metrics), (self.results, results))
        run_concurrently(
            self.spark,
            (partial(ledger.record, df, now, batch_name) for ledger, df in appends),
        )

    def ledger(self, name: str, **settings: str) -> Ledger:
        """Return a control table as a ledger that includes appended rows and excludes archived ones."""
        paths = [
            table_path(self.data_dir, name),
            *([f"{self.looks_at}/ledgers/{name}"] if self.looks_at else []),
        ]
        history = tuple(path for path in paths if storage.exists(self.spark, path))
        folder = self.folder("ledgers", name)
        snapshot = self.archive.snapshot(name)
        return Ledger(
            self.spark, folder, schemas.TABLES[name], history, snapshot, **settings
        )

    @_LockedCachedProperty
    def _work_root(self) -> str:
        return storage.qualify_path(self.spark, self.work_dir)
