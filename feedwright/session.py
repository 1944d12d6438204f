"""SparkSession builder for the CLI, and helpers for adjusting the configuration of any session."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from feedwright.storage import generate_unique_name

# Tuned for jobs with many tables and wide schemas.
RECOMMENDED_SETTINGS = {
    # Processing all feeds generates several hundred classes; the default cache size of 100 would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Capturing the Python call site of an expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The JVM's case mappings are sufficient for names, and ICU's take many seconds to load.
    "spark.sql.icu.caseMappings.enabled": "false",
    # A long-running stream would otherwise keep the checkpoints of all its batches.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``.

    If ``master`` is omitted, it is left to ``spark-submit``.
    """
    builder = SparkSession.builder.appName("feedwright").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def scan_with_settings(
    spark: SparkSession,
    settings: Mapping[str, object],
    read_files: Callable[[SparkSession], DataFrame],
) -> DataFrame:
    """Return the scan built by ``read_files``, with its input splits controlled by ``settings``.

    Spark splits files using the configuration of the session that opened them. Opening them in a cloned session
    and returning the scan through a global temp view keeps ``settings`` in effect regardless of the caller's
    current or future configuration.
    """
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in settings.items():
        cloned_session.conf.set(key, str(value))
    view_name = f"scan_{generate_unique_name()}"
    read_files(cloned_session).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        ).select("*")
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def set_conf_if_unset(spark: SparkSession, key: str, value: object) -> None:
    """Set a runtime config value for the rest of the session, unless it is already set explicitly."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, str(value))


@contextmanager
def temporary_defaults(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Apply ``settings`` like ``set_conf_if_unset``, but only for jobs that run inside the ``with`` block."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, str(settings[key]))
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
