"""Churn prediction and churn driver analysis."""

import logging
import math
from datetime import date
from uuid import uuid4

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillhouse.analytics.churn import join_customer_profiles
from tillhouse.analytics.customers import REPORTING_DAY
from tillhouse.functions.numbers import ratio
from tillhouse.models.classification import (
    CUSTOMER_FEATURES,
    MAX_ITERATIONS,
    SPLIT,
    feature_columns,
    fit_classifier,
    with_probability,
)
from tillhouse.operators.ranking import with_exclusive_prefix_sums
from tillhouse.sources.literals import literal_table
from tillhouse.sources.scratch import materialize
from tillhouse.sources.store import Folder, TableStore
from tillhouse.sources.tables import Source, Tables, open_tables

_TERMS = {
    "intercept": "1",
    "premium": CUSTOMER_FEATURES["premium"],
    "low_income": CUSTOMER_FEATURES["low_income"],
    "high_income": CUSTOMER_FEATURES["high_income"],
    "engagement": "engagement_score / 10",
    "log_spend": "log1p(greatest(total_spend, 0))",
}

log = logging.getLogger(__name__)


def _risk_features(as_of: date) -> dict[str, str]:
    def years_since(date_col: str) -> str:
        return f"least(greatest(datediff(DATE '{as_of}', {date_col}) / 365, 0), 10)"

    return {
        **CUSTOMER_FEATURES,
        "orders": "log1p(greatest(num_orders, 0)) - 2",
        "satisfaction": "(least(greatest(coalesce(satisfaction_score, 6), 1), 10) - 6) / 2",
        "never_ordered": "last_order_date IS NULL",
        "idle": f"2 * sqrt({years_since('last_order_date')}) - 1",
        "tenure": f"{years_since('first_seen_date')} - 2",
    }


def churn_prediction(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    as_of: date = REPORTING_DAY,
    max_passes: int = MAX_ITERATIONS,
) -> DataFrame:
    """Train a churn model on 80% of customers, save it, and score all customers with the saved model.

    Publishes ``churn_scores`` and the test-set ``churn_model_metrics`` together with the model, which
    :func:`score_churn` can apply to new data. Outcome columns are excluded from the features to avoid label leakage.
    """
    customers = materialize(_build_customer_features(open_tables(spark, source), as_of))
    train_df = customers.where("split = 'train'").selectExpr(
        "*", "double(churn_flag) AS label", "1D AS weight"
    )

    store = TableStore(spark, target)
    store.properties["churn_model"] = f"churn_model/{uuid4().hex}"
    fit_classifier(train_df, list(_risk_features(as_of)), max_passes, ["region"]).save(
        _model_path(store)
    )
    scores = store.replace("churn_scores", _score_customers(store, customers))
    store.replace("churn_model_metrics", _compute_test_metrics(scores))
    store.publish()
    return scores


def score_churn(
    spark: SparkSession, source: Source, model: Folder, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Score customers with the model that :func:`churn_prediction` published to ``model``, without retraining."""
    return _score_customers(
        TableStore(spark, model),
        _build_customer_features(open_tables(spark, source), as_of),
    )


def _build_customer_features(tables: Tables, as_of: date) -> DataFrame:
    features = feature_columns(_risk_features(as_of))
    return join_customer_profiles(tables).selectExpr(
        "customer_id", "churn_flag", f"{SPLIT} AS split", "region", *features
    )


def _score_customers(store: TableStore, customers: DataFrame) -> DataFrame:
    scored = with_probability(
        PipelineModel.load(_model_path(store)), customers, "churn_probability"
    )
    return scored.selectExpr("customer_id", "churn_flag", "split", "churn_probability")


def _model_path(store: TableStore) -> str:
    return f"{store.root}/{store.properties['churn_model']}"


def _compute_test_metrics(scores: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC (ties count as half) and the mean squared error on the test split."""
    by_score = scores.where("split = 'test'").groupBy(
        expr("churn_probability AS chance")
    )
    histogram = by_score.agg(
        expr("count_if(churn_flag) AS churned"),
        expr("count_if(NOT churn_flag) AS stayed"),
    )
    concordant_pairs = "sum(churned * (stayed_below + stayed / 2))"
    squared_error = "sum(churned * pow(1 - chance, 2) + stayed * pow(chance, 2))"
    return with_exclusive_prefix_sums(histogram, "chance", ["stayed"]).selectExpr(
        "coalesce(sum(churned + stayed), 0) AS test_customers",
        f"{ratio(concordant_pairs, 'double(sum(churned)) * sum(stayed)')} AS area_under_roc",
        f"{ratio(squared_error, 'sum(churned + stayed)')} AS mean_squared_error",
    )


def churn_driver_regression(
    spark: SparkSession, source: Source, max_steps: int = 25
) -> DataFrame:
    """Estimate churn odds ratios for membership, income, engagement and spend, each controlling for the others.

    Fits an unregularized logistic regression on customers with an engagement score. Engagement is in
    units of 10 points and spend is log-transformed. Odds ratios are null if the model is not identifiable
    or does not converge within ``max_steps`` Newton steps. Non-convergence is logged as a warning.
    """
    customers = join_customer_profiles(open_tables(spark, source)).where(
        "engagement_score IS NOT NULL"
    )
    train_df = materialize(
        customers.selectExpr("double(churn_flag) AS label", *feature_columns(_TERMS))
    )
    num_customers, is_identifiable = _check_training_data(train_df)
    coefficients = (
        _fit_maximum_likelihood(train_df, max_steps) if is_identifiable else {}
    )
    rows = [(term, num_customers, coefficients.get(term)) for term in _TERMS]
    terms = literal_table(
        spark, rows, "term string, customers bigint, coefficient double"
    )
    return terms.selectExpr("term", "customers", "exp(coefficient) AS odds_ratio")


def _check_training_data(train_df: DataFrame) -> tuple[int, bool]:
    """Return the row count, and whether both classes are present and the design matrix has full rank."""
    products = ", ".join(
        f"sum({left} * {right})" for left in _TERMS for right in _TERMS
    )
    num_rows, has_both_labels, gram = train_df.selectExpr(
        "count(*)", "min(label) < max(label)", f"array({products})"
    ).first()
    return num_rows, bool(has_both_labels) and np.linalg.matrix_rank(
        np.reshape(gram, (len(_TERMS), -1))
    ) == len(_TERMS)


def _fit_maximum_likelihood(train_df: DataFrame, max_steps: int) -> dict[str, float]:
    """Return coefficients by term, or an empty dict if the fit does not converge (e.g. under perfect separation)."""
    assembler = VectorAssembler(inputCols=list(_TERMS)[1:], outputCol="features")
    estimator = GeneralizedLinearRegression(
        family="binomial", maxIter=max_steps, tol=1e-7
    )
    model = estimator.fit(assembler.transform(train_df))
    coefficients = [model.intercept, *map(float, model.coefficients)]
    converged = model.summary.numIterations < max_steps and all(
        map(math.isfinite, coefficients)
    )
    if not converged:
        log.warning(
            "No optimum after %d Newton steps; some terms may separate the labels",
            max_steps,
        )
    return dict(zip(_TERMS, coefficients)) if converged else {}
