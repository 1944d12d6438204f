"""Predict request failure risk from historical load runs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.functions.times import timestamp_ntz_literal
from feedwright.operators.status import get_load_runs
from feedwright.scale.lookup import CheckpointedTable, checkpoint_with_metrics
from feedwright.schemas import COMPLETED

# Categorical features, in fitting order. Each is wrapped in a struct so that null is treated as its own category.
FEATURE_EXPRS = {
    "dataset": "struct(upper(trim(dataset_id)))",
    "feed": "struct(upper(trim(dataset_id)), upper(trim(table_name)))",
    "priority": "struct(upper(processing_priority))",
    "delimiter_word": "struct(upper(delimiter))",
}
# Pseudo-counts that smooth rare categories: each feature value gets this many extra runs at the expected failure rate.
PRIOR_RUNS = {"dataset": 20, "feed": 4, "priority": 200, "delimiter_word": 200}


def predict_failure_risk(
    requests: DataFrame, status: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on first runs that ended before ``cutoff`` and score requests whose first run started at or after it.

    The model is additive in log-odds. Features are fitted sequentially: each value gets an offset that aligns the
    current prediction with its observed failures. Fitting uses counts per feature combination, so training needs
    only one aggregation over the runs. Returns ``unique_id``, the ``failed`` label and the predicted ``risk``.
    """
    first_runs = (
        get_load_runs(status)
        .groupBy("unique_id")
        .agg(F.expr("min(struct(started_at, ended_at, outcome)) AS run"))
    )
    request_features = requests.selectExpr(
        "unique_id",
        *(f"{expr} AS {feature}" for feature, expr in FEATURE_EXPRS.items()),
    ).distinct()
    runs, metrics = checkpoint_with_metrics(
        request_features.join(first_runs, "unique_id").select(
            *request_features.columns,
            (F.col("run.outcome") != COMPLETED).alias("failed"),
            (F.col("run.ended_at") < timestamp_ntz_literal(cutoff)).alias("known"),
            (F.col("run.started_at") >= timestamp_ntz_literal(cutoff)).alias("scored"),
        ),
        base_rate="(count_if(known AND failed) + 1) / (count_if(known) + 2)",
    )
    feature_stats = (
        runs.groupBy(*FEATURE_EXPRS)
        .agg(
            F.expr("count_if(known) AS runs"),
            F.expr("count_if(known AND failed) AS failures"),
        )
        .withColumn("risk", F.lit(metrics["base_rate"]))
    )
    for feature, prior_runs in PRIOR_RUNS.items():
        feature_stats = _adjust_odds_for_feature(feature_stats, feature, prior_runs)
    model = CheckpointedTable.of(feature_stats.select(*FEATURE_EXPRS, "risk"))
    return model.attach(runs.where("scored"), list(FEATURE_EXPRS)).select(
        "unique_id", "failed", "risk"
    )


def _adjust_odds_for_feature(
    feature_stats: DataFrame, feature: str, prior_runs: int
) -> DataFrame:
    """Update ``risk`` by scaling its odds by the observed-to-expected odds ratio for each value of ``feature``."""
    window_sql = f"OVER (PARTITION BY {feature})"
    # Decimal sums do not depend on row order, which keeps the risk scores deterministic.
    expected_rate_sql = f"try_divide(double(sum(CAST(runs * risk AS DECIMAL(28, 12))) {window_sql}), sum(runs) {window_sql})"
    observed_rate_sql = f"(sum(failures) {window_sql} + {prior_runs} * {expected_rate_sql}) / (sum(runs) {window_sql} + {prior_runs})"
    return (
        feature_stats.selectExpr(
            "*", f"{expected_rate_sql} AS expected", f"{observed_rate_sql} AS observed"
        )
        .selectExpr(
            "*",
            "coalesce(try_divide(observed * (1 - expected), expected * (1 - observed)), 1) AS ratio",
        )
        .selectExpr(
            *FEATURE_EXPRS,
            "runs",
            "failures",
            "risk * ratio / (1 + risk * (ratio - 1)) AS risk",
        )
    )
