"""Train a binary classifier on customer attributes and predict a probability for every customer."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from milepost.functions.quoting import sql_literal
from milepost.operators.probability import (
    ClassificationMetrics,
    evaluate_predictions,
    fit_logistic_regression,
)
from milepost.plans.customers.preparation import read_valid_customers
from milepost.schemas import (
    CUSTOMER_CATEGORICAL_COLUMNS,
    CUSTOMER_COLUMNS,
    CUSTOMER_ID,
    YES,
)
from milepost.sources.storage import checkpoint

log = logging.getLogger(__name__)

HOLDOUT_MODULUS = 5


def score_customers(
    customers: DataFrame, target: str, probability: str, unused: Sequence[str] = ()
) -> tuple[DataFrame, ClassificationMetrics]:
    """Score all customers and evaluate the model on a 20% holdout set excluded from training.

    The result has `cliente_id`, `held_out`, the `target` label and the column named by `probability`.
    """
    feature_columns = [
        name for name in CUSTOMER_COLUMNS if name != target and name not in unused
    ]
    is_holdout = expr(f"{CUSTOMER_ID} % {HOLDOUT_MODULUS} = 0 AS held_out")
    dataset = checkpoint(
        customers.select(CUSTOMER_ID, is_holdout, target, *feature_columns)
    )
    outcome = col(target) == YES
    probability_expr = fit_logistic_regression(
        dataset.filter("NOT held_out"), outcome, _build_features(feature_columns)
    )
    scored_df = dataset.select(
        CUSTOMER_ID, "held_out", target, probability_expr.alias(probability)
    )
    metrics = evaluate_predictions(scored_df.filter("held_out"), outcome, probability)
    log.info("%s on the held-out customers: %s", probability, metrics)
    return scored_df, metrics


def churn_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's churn probability."""
    return score_customers(
        read_valid_customers(spark, data_dir), "churn", "churn_probability"
    )[0]


def app_adoption_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's propensity to use the app.

    Churn is excluded to avoid data leakage, since it is only known afterwards.
    """
    customers = read_valid_customers(spark, data_dir)
    return score_customers(
        customers, "usa_app_mobile", "app_probability", unused=["churn"]
    )[0]


def _build_features(columns: Sequence[str]) -> list[str]:
    """Pass numeric columns through and one-hot encode categorical columns, dropping the first label."""
    features = []
    for name in columns:
        if name in CUSTOMER_CATEGORICAL_COLUMNS:
            features.extend(
                f"{name} = {sql_literal(label)}"
                for label in CUSTOMER_CATEGORICAL_COLUMNS[name].labels[1:]
            )
        else:
            features.append(name)
    return features
