"""Load monitoring reports: outcomes, durations, concurrency and the job run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwright import schemas
from feedwright.functions.text import parse_count
from feedwright.functions.times import epoch_micros, truncate_to_month
from feedwright.operators.audit import latest_measurement
from feedwright.operators.requests import FEED_KEY_COLUMNS, with_feed
from feedwright.operators.status import (
    is_terminal_status,
    get_load_runs,
    summarize_request_progress,
)
from feedwright.scale.lookup import CheckpointedTable, checkpoint_dataframe
from feedwright.scale.ordered import with_preceding_aggregates
from feedwright.sources.definitions import Definitions

# Block sizes for running aggregates: 2 ** 32 microseconds (72 minutes) for timestamps, about a second for durations.
_TIME_BLOCK_BITS = (32,)
_DURATION_BLOCK_BITS = (20,)


def count_outcomes_by_month(requests: DataFrame, status: DataFrame) -> DataFrame:
    """Count request outcomes and retried requests per feed and first-seen month."""
    return (
        _get_request_feeds(requests)
        .join(summarize_request_progress(status), "unique_id")
        .groupBy(*FEED_KEY_COLUMNS, truncate_to_month("first_seen_at").alias("month"))
        .agg(
            F.expr("count(*) AS requests"),
            F.expr(f"count_if(outcome.status = '{schemas.COMPLETED}') AS completed"),
            F.expr(
                f"count_if(startswith(outcome.status, '{schemas.FAILED}')) AS failed"
            ),
            F.expr("count_if(outcome IS NULL) AS waiting"),
            F.count_if(~is_terminal_status("outcome.status")).alias("unfinished"),
            F.expr("count_if(first_started_at < last_started_at) AS retried"),
        )
    )


def compute_duration_percentiles(requests: DataFrame, status: DataFrame) -> DataFrame:
    """Compute the exact nearest-rank p50, p95 and maximum duration of completed runs for each feed.

    Ranks come from a running count, because Spark's exact percentile would hold all of a feed's durations in one task.
    """
    duration_micros = (epoch_micros("ended_at") - epoch_micros("started_at")).alias(
        "micros"
    )
    durations = (
        get_load_runs(status)
        .where(F.col("outcome") == schemas.COMPLETED)
        .join(_get_request_feeds(requests), "unique_id")
        .groupBy(F.struct(*FEED_KEY_COLUMNS).alias("feed"), duration_micros)
        .agg(F.expr("count(*) AS runs"))
    )
    ranked = with_preceding_aggregates(
        durations,
        ["feed"],
        "micros",
        _DURATION_BLOCK_BITS,
        sums={"shorter": F.col("runs")},
    )
    percentiles = (
        F.expr(
            f"min(micros) FILTER (WHERE 100 * (shorter + runs) >= {p} * shorter_total) / 1E6 AS p{p}_seconds"
        )
        for p in (50, 95)
    )
    return (
        ranked.groupBy("feed")
        .agg(
            F.expr("sum(runs) AS runs"),
            *percentiles,
            F.expr("max(micros) / 1E6 AS max_seconds"),
        )
        .selectExpr("feed.*", "* EXCEPT (feed)")
    )


def compute_daily_concurrency(status: DataFrame, limit: int = 10) -> DataFrame:
    """Report daily run starts, peak concurrency at those starts, and the starts with concurrency above ``limit``."""
    run_events = _aggregate_run_events(get_load_runs(status), [])
    running_totals = with_preceding_aggregates(
        run_events, [], "micros", _TIME_BLOCK_BITS, sums={"active": F.col("change")}
    )
    return (
        running_totals.where("starts > 0")
        .groupBy(F.expr("CAST(at AS DATE) AS day"))
        .agg(
            F.expr("sum(starts) AS runs_started"),
            F.expr("max(active + change) AS peak_level"),
            F.expr(f"sum(if(active + change > {limit}, starts, 0)) AS runs_over_limit"),
        )
    )


def find_overlapping_loads(
    requests: DataFrame, status: DataFrame, definitions: Definitions
) -> DataFrame:
    """Find runs that started during other loads of the same curated table, with those loads' count and latest end.

    A sweep line over start and end events tracks the active run count and latest end time, avoiding a pairwise join.
    Runs of the same request never overlap, so only the current run has to be excluded from both values.
    """
    table_key = ["final_db", "table_name"]
    curated_targets = definitions.targets.select(
        *FEED_KEY_COLUMNS, "table_name", F.inline("registrations")
    ).where("final_db != ''")
    runs = get_load_runs(status).join(_get_request_feeds(requests), "unique_id")
    runs = (
        curated_targets.distinct(*FEED_KEY_COLUMNS, *table_key)
        .attach(runs, FEED_KEY_COLUMNS)
        .select(*table_key, "unique_id", "started_at", "ended_at")
    )
    runs = checkpoint_dataframe(runs)

    same_start_window = Window.partitionBy(*table_key, "started_at").orderBy(
        F.desc("ended_at")
    )
    latest_end_times = (
        runs.withColumn("place", F.row_number().over(same_start_window))
        .where("place <= 2")
        .groupBy(*table_key, F.col("started_at").alias("at"))
        .agg(
            F.expr("max(ended_at) AS last_end"),
            F.expr("max(ended_at) FILTER (WHERE place = 2) AS next_end"),
        )
    )
    running_aggregates = with_preceding_aggregates(
        _aggregate_run_events(runs, table_key).join(
            latest_end_times, [*table_key, "at"], "left"
        ),
        table_key,
        "micros",
        _TIME_BLOCK_BITS,
        sums={"active": F.col("change")},
        maxima={"earlier_end": F.col("last_end")},
    )
    overlapping_starts = running_aggregates.where(
        "starts > 1 OR (starts = 1 AND earlier_end > at)"
    ).withColumnRenamed("at", "started_at")
    return (
        CheckpointedTable.of(overlapping_starts)
        .attach(runs, [*table_key, "started_at"])
        .selectExpr(
            *table_key,
            "unique_id AS refid",
            "started_at",
            "active + change - CAST(ended_at > started_at AS INT) AS other_runs",
            "greatest(earlier_end, if(ended_at = last_end, next_end, last_end)) AS free_at",
        )
        .where("other_runs > 0")
    )


def job_run_log(
    requests: DataFrame, status: DataFrame, metrics: DataFrame, definitions: Definitions
) -> DataFrame:
    """Build one row per started request with its first target, latest table counts, status, and start and end times."""
    order_by_sql = "tableid, data_year DESC NULLS LAST, final_db NULLS LAST"
    first_target = (
        definitions.targets.select(
            *FEED_KEY_COLUMNS, "tableid", "table_name", F.inline("registrations")
        )
        .select(
            "*",
            F.expr(
                f"row_number() OVER (PARTITION BY dataset, raw_table ORDER BY {order_by_sql}) AS place"
            ),
        )
        .where("place = 1")
    )
    counts = (
        metrics.where(
            F.col("chk_type").isin(schemas.TABLE_RECORDS, schemas.TABLE_COLUMNS)
        )
        .groupBy(F.col("refid").alias("unique_id"))
        .agg(
            latest_measurement(schemas.TABLE_RECORDS).alias("records"),
            latest_measurement(schemas.TABLE_COLUMNS).alias("width"),
        )
    )
    distinct_requests = (
        with_feed(requests)
        .selectExpr(
            "unique_id", "destination_path AS source_location", *FEED_KEY_COLUMNS
        )
        .distinct()
    )
    started_requests = distinct_requests.join(
        summarize_request_progress(status).where("first_started_at IS NOT NULL"),
        "unique_id",
    )
    return first_target.attach(
        started_requests.join(counts, "unique_id", "left"),
        FEED_KEY_COLUMNS,
        "left",
        ["unique_id"],
    ).select(
        "unique_id",
        "source_location",
        "table_name",
        "final_db",
        "data_year",
        parse_count("records.value").alias("record_count"),
        parse_count("width.value").alias("column_count"),
        "outcome.status",
        F.col("first_started_at").alias("started_at"),
        F.when(is_terminal_status("outcome.status"), F.col("outcome.at")).alias(
            "ended_at"
        ),
    )


def _get_request_feeds(requests: DataFrame) -> DataFrame:
    return with_feed(requests).select("unique_id", *FEED_KEY_COLUMNS).distinct()


def _aggregate_run_events(runs: DataFrame, keys: list[str]) -> DataFrame:
    """Count run ``starts`` and the net ``change`` in active runs, grouped by ``keys`` and event timestamp ``at``."""
    return (
        runs.selectExpr(*keys, "stack(2, started_at, 1, ended_at, -1) AS (at, change)")
        .groupBy(*keys, "at")
        .agg(F.expr("count_if(change > 0) AS starts"), F.expr("sum(change) AS change"))
        .withColumn("micros", epoch_micros("at"))
    )
