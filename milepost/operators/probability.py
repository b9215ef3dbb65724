"""Fit a logistic regression with MLlib, return it as a column expression, and evaluate its predictions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, lit

# Just enough L2 regularization to keep weights finite when a feature perfectly separates the classes.
_RIDGE_PENALTY = 1e-4


@dataclass(frozen=True)
class ClassificationMetrics:
    """Evaluation metrics for predicted probabilities. A metric is None if it is undefined for the data."""

    rows: int
    positive_share: float | None
    mean_probability: float | None
    area_under_roc: float | None


def fit_logistic_regression(
    training_df: DataFrame, label: Column, features: Sequence[str]
) -> Column:
    """Fit a logistic regression on rows with a non-null `label` and return the probability that it is true.

    `features` are numeric SQL expressions. Nulls are imputed with the training mean, so the returned expression
    can score any row of a DataFrame with the same columns, and depends only on that row.
    `training_df` is scanned three times, so it should be materialized or checkpointed.
    """
    names = [f"feature_{index}" for index in range(len(features))]
    feature_columns = [
        expr(f"double({feature}) AS {name}") for name, feature in zip(names, features)
    ]
    labelled_df = training_df.select(
        label.cast("double").alias("label"), *feature_columns
    ).filter("label IS NOT NULL")
    means = labelled_df.selectExpr(
        *(f"avg({name}) AS {name}" for name in labelled_df.columns)
    ).first()
    if means["label"] in (None, 0.0, 1.0):
        return lit(0.5 if means["label"] is None else means["label"])

    def mean_centre(value: str, name: str) -> str:
        return f"coalesce(double({value}) - ({means[name] or 0.0}D), 0D)"

    feature_array = expr(
        f"array({', '.join(mean_centre(name, name) for name in names)})"
    )
    model = LogisticRegression(regParam=_RIDGE_PENALTY, tol=1e-5).fit(
        labelled_df.select("label", array_to_vector(feature_array).alias("features"))
    )
    terms = zip(model.coefficients.toArray().tolist(), features, names)
    margin = " + ".join(
        f"({weight}D) * {mean_centre(feature, name)}" for weight, feature, name in terms
    )
    return expr(f"1 / (1 + exp(-({model.intercept}D + {margin})))")


def evaluate_predictions(
    predictions: DataFrame, label: Column, probability_column: str
) -> ClassificationMetrics:
    """Evaluate predicted probabilities against `label`, ignoring rows where it is null.

    The area under the ROC curve is approximate: probabilities are binned to three decimal places to avoid
    a global sort.
    """
    buckets = (
        predictions.filter(label.isNotNull())
        .groupBy(F.round(probability_column, 3))
        .agg(
            count_if(label).alias("yes"),
            count_if(~label).alias("no"),
            F.sum(probability_column).alias("total"),
        )
        .collect()
    )
    positives = negatives = concordant_pairs = 0
    for bucket in sorted(buckets):
        concordant_pairs += bucket.yes * (negatives + bucket.no / 2)
        positives = positives + bucket.yes
        negatives = negatives + bucket.no
    if not (n_rows := positives + negatives):
        return ClassificationMetrics(0, None, None, None)
    auc = (
        concordant_pairs / (positives * negatives) if positives and negatives else None
    )
    return ClassificationMetrics(
        n_rows,
        positives / n_rows,
        sum(bucket.total for bucket in buckets) / n_rows,
        auc,
    )
