"""Jobs that keep the catalog, the run log and the column statistics up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.operators import catalog, monitoring, profiling
from feedwright.operators.deliveries import DELIVERY_KEY, Deliveries
from feedwright.plans.validating import AUDIT_DATABASE
from feedwright.scale.lookup import checkpoint_dataframe
from feedwright.sinks.ledger import AppendOnlyTable
from feedwright.site import Site

LATEST_LOADS_VIEW = "latest_dataset_loads"
JOB_LOG_TABLE = "JOB_RUN_LOG"

_SKETCH_SCHEMA = """
    tableid BIGINT, folder STRING, fingerprint BIGINT, column_id INT, non_null_values BIGINT, sketch BINARY"""


def register_latest_loads(site: Site) -> DataFrame:
    """Register and return the ``latest_dataset_loads`` view of each dataset's description and latest load."""
    latest_loads_df = catalog.get_latest_loads(
        site.table("dataset_catalog"), site.load_history.read()
    )
    latest_loads_df.createOrReplaceTempView(site.database_prefix + LATEST_LOADS_VIEW)
    return site.spark.table(site.database_prefix + LATEST_LOADS_VIEW)


def record_load_statistics(site: Site) -> DataFrame:
    """Count every delivery's rows and entities, and append new or changed statistics to the load history."""
    stats_df = checkpoint_dataframe(
        catalog.load_statistics(site.deliveries, site.table("dataset_catalog"))
    )
    stats_columns = ["sourceid", "delivery_ts", "ingestion_row_cnt", "entity_cnt"]
    new_stats_df = stats_df.select(*stats_columns).exceptAll(
        site.load_history.read().select(*stats_columns)
    )
    site.load_history.record(
        new_stats_df.selectExpr("*", "NULL AS dqc_ts", "NULL AS dq_row_cnt"), site.now()
    )
    return stats_df


def write_job_log(site: Site) -> DataFrame:
    """Rebuild the job run log from all started requests, and return the stored table."""
    runs_df = monitoring.job_run_log(
        site.requests, site.status.read(), site.metrics.read(), site.definitions
    )
    return site.warehouse.save(AUDIT_DATABASE, JOB_LOG_TABLE, runs_df, ("data_year",))


def estimate_distinct_values(site: Site) -> DataFrame:
    """Estimate each column's distinct count across all deliveries, from one stored sketch per delivery and column.

    A delivery is only read if it has no sketch yet, or if its files or its definition have changed since.
    """
    sketch_table = AppendOnlyTable(
        site.spark, site.folder("summaries", "distinct_values"), _SKETCH_SCHEMA
    )
    join_keys = ["tableid", "folder", "fingerprint"]
    pending_deliveries = site.deliveries
    fingerprints = pending_deliveries.files.derive(
        _compute_fingerprints(pending_deliveries)
    )
    if sketch_table.has_batch():
        pending_keys = fingerprints.derive(
            fingerprints.frame.join(sketch_table.read(), join_keys, "left_anti").select(
                *DELIVERY_KEY
            )
        )
        pending_deliveries = Deliveries.of_files(
            pending_keys.attach(pending_deliveries.files.frame, DELIVERY_KEY),
            site.landing,
            site.definitions,
        )
    if pending_deliveries.readings:
        sketch_table.append(
            fingerprints.select(*DELIVERY_KEY, "fingerprint").attach(
                profiling.build_distinct_sketches(pending_deliveries), DELIVERY_KEY
            )
        )
    return profiling.merge_distinct_sketches(
        fingerprints.attach(sketch_table.read(), join_keys, "left_semi")
    )


def _compute_fingerprints(deliveries: Deliveries) -> DataFrame:
    """Hash the file metadata, read options and column definitions that determine each delivery's values."""
    files_df = deliveries.with_definition(
        deliveries.files.frame, "xxhash64(columns) AS layout"
    )
    hash_columns = (
        "file_id, modified_at, file_kind, separator, header_count, footer_count, layout"
    )
    return files_df.groupBy(*DELIVERY_KEY, "folder").agg(
        F.expr(f"bit_xor(xxhash64({hash_columns})) AS fingerprint")
    )
