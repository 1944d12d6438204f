"""Predicts each customer's probability of default from labelled credit history."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.bank.feeds import CREDIT_HISTORY
from feedwright.functions.sql import identifier
from feedwright.functions.values import ValueType
from feedwright.operators.deliveries import Deliveries
from feedwright.scale.lookup import checkpoint_with_metrics
from feedwright.schemas import PARTITION_COLUMNS

# One in every N customers is held out from training for model evaluation.
HOLDOUT_MODULUS = 5
# Ridge (L2) penalty, expressed as the number of pseudo-observations supporting a zero coefficient.
PRIOR_ROWS = 30
# Fitted parameters are rounded so that risk scores do not depend on task completion order.
COEFFICIENT_DECIMALS = 5

_TRAINING_FILTER = "defaulted IS NOT NULL AND NOT held_out"


def load_credit_history(deliveries: Deliveries) -> DataFrame:
    """Return the loaded rows of the credit history feed with all declared columns."""
    specs = deliveries.definitions.specs_named([CREDIT_HISTORY.table_name]).values()
    declared_types = {
        column.stored_name: column.type_name
        for spec in specs
        for column in spec.columns
    }
    return deliveries.loaded_rows(
        CREDIT_HISTORY.table_name, {**declared_types, **CREDIT_HISTORY.types}
    )


def predict_default_risk(history: DataFrame) -> DataFrame:
    """Fit a logistic regression on the feature columns (excluding ``customer_no`` and ``defaulted``) and score customers.

    Customers with conflicting rows are excluded. Returns ``customer_no``, ``held_out``, ``defaulted`` and ``risk``.
    """
    features = {
        f"x{index}": feature
        for index, feature in enumerate(_build_feature_exprs(history))
    }

    def aggregate_features_sql(agg_func: str) -> str:
        return f"array({', '.join(f'{agg_func}(if({_TRAINING_FILTER}, {name}, NULL))' for name in features)})"

    customers, metrics = checkpoint_with_metrics(
        _deduplicate_customers(history).selectExpr(
            "customer_no",
            f"customer_no % {HOLDOUT_MODULUS} = 0 AS held_out",
            "CASE WHEN defaulted IN (0, 1) THEN defaulted END AS defaulted",
            *(f"{feature} AS {name}" for name, feature in features.items()),
        ),
        labelled=f"count_if({_TRAINING_FILTER})",
        defaults=f"count_if({_TRAINING_FILTER} AND defaulted = 1)",
        means=aggregate_features_sql("avg"),
        spreads=aggregate_features_sql("stddev_pop"),
    )
    # Standardize features, imputing nulls with the mean and clipping outliers at five standard deviations.
    scaled_features = [
        f"greatest(least(coalesce(({name} - {round(mean, COEFFICIENT_DECIMALS)}D) / {round(stddev, COEFFICIENT_DECIMALS)}D, 0D), 5D), -5D)"
        for name, mean, stddev in zip(features, metrics["means"], metrics["spreads"])
        if round(stddev or 0, COEFFICIENT_DECIMALS) > 0
    ]
    if scaled_features and 0 < metrics["defaults"] < metrics["labelled"]:
        risk_expr = _fit_risk_expr(
            customers.where(_TRAINING_FILTER), scaled_features, metrics["labelled"]
        )
    else:
        risk_expr = f"{(metrics['defaults'] + 1) / (metrics['labelled'] + 2)}D"
    return customers.selectExpr(
        "customer_no", "held_out", "defaulted", f"{risk_expr} AS risk"
    )


def _deduplicate_customers(history: DataFrame) -> DataFrame:
    """Deduplicate rows, ignoring the partition columns (year and source), and drop customers with conflicting rows."""
    row = F.struct(*map(identifier, history.drop(*PARTITION_COLUMNS).columns))
    min_max_df = history.groupBy("customer_no").agg(
        F.min(row).alias("lowest"), F.max(row).alias("highest")
    )
    return min_max_df.where("customer_no IS NOT NULL AND lowest = highest").select(
        "lowest.*"
    )


def _build_feature_exprs(history: DataFrame) -> list[str]:
    """Build a signed log transform for each feature column, which suits both amounts and small counts."""
    features = []
    for name, sql_type in history.dtypes:
        if name not in (
            "customer_no",
            "defaulted",
            *PARTITION_COLUMNS,
        ) and sql_type not in ("date", "timestamp_ntz"):
            column = identifier(name)
            number = (
                ValueType.declared("DOUBLE").value_sql(column)
                if sql_type == "string"
                else f"double({column})"
            )
            features.append(f"signum({number}) * log1p(abs({number}))")
    return features


def _fit_risk_expr(training_df: DataFrame, features: list[str], row_count: int) -> str:
    examples = training_df.select(
        array_to_vector(F.expr(f"array({', '.join(features)})")).alias("features"),
        "defaulted",
    )
    regression = GeneralizedLinearRegression(
        family="binomial", labelCol="defaulted", regParam=PRIOR_ROWS / row_count
    )
    examples.persist()
    try:
        model = regression.fit(examples)
    finally:
        examples.unpersist()
    terms = [
        f"{round(float(weight), COEFFICIENT_DECIMALS)}D * {feature}"
        for weight, feature in zip(model.coefficients, features)
    ]
    return f"1 / (1 + exp(-({round(model.intercept, COEFFICIENT_DECIMALS)}D + {' + '.join(terms)})))"
