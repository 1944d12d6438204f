"""Exact and approximate profiling of delivered columns. Each profile covers all tables and columns in one scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.functions.sql import case_when_sql
from feedwright.functions.values import ValueType
from feedwright.operators.deliveries import (
    COLUMN_KEY,
    DELIVERY_KEY,
    HAS_VALUE_SQL,
    NUMERIC_VALUE_SQL,
    VALUE_COLUMNS,
    Deliveries,
)
from feedwright.scale.lookup import checkpoint_dataframe
from feedwright.session import temporary_defaults

# Candidate types for an untyped column, narrowest first.
CANDIDATE_TYPES = ("INT", "BIGINT", "DOUBLE", "DATE")
# 2 ** 14 registers give a standard error of 0.8% and use at most 16 KB.
SKETCH_LOG_SIZE = 14
# Limits the relative rank error of a percentile to 1/1000.
QUANTILE_ACCURACY = 1000
# Number of profiled columns a task can hash-aggregate before falling back to sort-based aggregation.
SORT_FALLBACK_THRESHOLD = 1024


def profile_columns(deliveries: Deliveries) -> DataFrame:
    """Compute null and exact distinct counts, numeric and time ranges, and max text length per delivery and column."""
    profiles = (
        deliveries.cells()
        .groupBy(*COLUMN_KEY, *VALUE_COLUMNS)
        .count()
        .groupBy(*COLUMN_KEY)
        .agg(
            F.expr(f"sum(count) FILTER (WHERE NOT {HAS_VALUE_SQL}) AS null_values"),
            F.expr(f"count_if({HAS_VALUE_SQL}) AS distinct_values"),
            F.expr(f"min({NUMERIC_VALUE_SQL}) AS min_number"),
            F.expr(f"max({NUMERIC_VALUE_SQL}) AS max_number"),
            F.expr("min(time_value) AS min_time"),
            F.expr("max(time_value) AS max_time"),
            F.expr("max(length(text_value)) AS max_length"),
        )
    )
    declared_columns = deliveries.declared_columns().select(*COLUMN_KEY, "column_name")
    return declared_columns.join(profiles, COLUMN_KEY, "left").fillna(
        0, ["null_values", "distinct_values"]
    )


def suggest_types(deliveries: Deliveries) -> DataFrame:
    """For each untyped column, count the values each candidate type can parse and suggest the first that parses all."""
    untyped_table_ids = (
        spec.tableid
        for spec in deliveries.specs.values()
        if any(not c.type_name for c in spec.columns)
    )
    types_by_alias = {
        f"fit_{type_name.lower()}": type_name for type_name in CANDIDATE_TYPES
    }
    counts = (
        deliveries.of_targets(untyped_table_ids)
        .cells(lambda _, column: not column.type_name)
        .groupBy(*COLUMN_KEY)
        .agg(
            F.expr("count_if(trim(field) != '') AS filled"),
            *(
                F.expr(
                    f"count({ValueType.declared(type_name).value_sql('field')}) AS {alias}"
                )
                for alias, type_name in types_by_alias.items()
            ),
        )
    )
    inferred_type_sql = case_when_sql(
        (
            (f"{alias} = filled", f"'{type_name}'")
            for alias, type_name in types_by_alias.items()
        ),
        "STRING",
    )
    return (
        deliveries.declared_columns()
        .where("type_name = ''")
        .select(*COLUMN_KEY, "column_name")
        .join(counts, COLUMN_KEY, "left")
        .fillna(0, ["filled", *types_by_alias])
        .selectExpr(
            "*",
            f"CASE WHEN filled > 0 THEN coalesce({inferred_type_sql}, 'STRING') END AS suggested_type",
        )
    )


def build_distinct_sketches(deliveries: Deliveries) -> DataFrame:
    """Count ``non_null_values`` and build a mergeable HyperLogLog ``sketch`` per delivery and column."""
    sketches = (
        deliveries.cells()
        .selectExpr(
            *COLUMN_KEY,
            f"CASE WHEN {HAS_VALUE_SQL} THEN xxhash64({', '.join(VALUE_COLUMNS)}) END AS value_hash",
        )
        .groupBy(*COLUMN_KEY)
        .agg(
            F.expr("count(value_hash) AS non_null_values"),
            F.expr(f"hll_sketch_agg(value_hash, {SKETCH_LOG_SIZE}) AS sketch"),
        )
    )
    return (
        deliveries.declared_columns()
        .select(*COLUMN_KEY, "folder")
        .join(_materialize_sketches(sketches), COLUMN_KEY, "left")
    )


def merge_distinct_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches into a non-null count and an approximate distinct count per target and column."""
    non_null_count_sql = "coalesce(sum(non_null_values), 0)"
    return sketches.groupBy("tableid", "column_id").agg(
        F.expr(f"{non_null_count_sql} AS non_null_values"),
        F.expr(
            f"least(hll_sketch_estimate(hll_union_agg(sketch, true)), {non_null_count_sql}) AS distinct_estimate"
        ),
    )


def estimate_numeric_quantiles(
    deliveries: Deliveries, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Estimate percentiles per delivery and numeric column. Each estimate is an actual value from the column."""
    estimates = F.percentile_approx(
        "number", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    quantiles = (
        deliveries.cells(lambda _, column: column.value_type.is_number)
        .selectExpr(*COLUMN_KEY, f"{NUMERIC_VALUE_SQL} AS number")
        .groupBy(*COLUMN_KEY)
        .agg(F.expr("count(number) AS value_count"), estimates.alias("estimate"))
        .withColumn("percent", F.lit(list(percentiles)))
        .selectExpr(*COLUMN_KEY, "value_count", "inline(arrays_zip(percent, estimate))")
    )
    quantiles_with_folder = deliveries.listing().attach(
        _materialize_sketches(quantiles), DELIVERY_KEY
    )
    return quantiles_with_folder.select(
        "tableid", "folder", "column_id", "percent", "value_count", "estimate"
    )


def find_frequent_values(
    deliveries: Deliveries, min_support: float = 0.05
) -> DataFrame:
    """Find values that make up at least ``min_support`` of a text column, using a fixed-size frequent-items sketch.

    There are no false negatives. Values with a frequency above ``0.8 * min_support`` may appear as false positives.
    """
    top_k_sql = (
        f"approx_top_k(field, {round(2 / min_support)}, {round(75 / min_support)})"
    )
    return _materialize_sketches(
        deliveries.cells(lambda _, column: column.value_type.is_text)
        .where("field IS NOT NULL")
        .groupBy(*COLUMN_KEY)
        .agg(F.expr("count(*) AS value_count"), F.expr(f"{top_k_sql} AS top"))
        .selectExpr(
            *COLUMN_KEY,
            "value_count",
            "inline(top) AS (frequent_value, count_estimate)",
        )
        .where(f"count_estimate >= 0.9 * {min_support} * value_count")
        .select(*COLUMN_KEY, "frequent_value", "value_count", "count_estimate")
    )


def _materialize_sketches(sketches: DataFrame) -> DataFrame:
    """Materialize sketches with a sort fallback threshold high enough for wide tables. Spark's default is 128 keys."""
    config_key = "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
    with temporary_defaults(
        sketches.sparkSession, {config_key: SORT_FALLBACK_THRESHOLD}
    ):
        return checkpoint_dataframe(sketches)
