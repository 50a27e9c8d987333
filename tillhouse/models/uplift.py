"""Uplift model that estimates each customer's treatment effect from past experiments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillhouse.analytics.experiments import VALID_ARM_PREDICATE
from tillhouse.models.classification import (
    CUSTOMER_FEATURES,
    MAX_ITERATIONS,
    SPLIT,
    feature_columns,
    fit_classifier,
    with_probability,
)
from tillhouse.schema import ARMS
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Source, open_tables


def _treatment_features(arm: str) -> dict[str, str]:
    treated = f"double({arm} = 'treatment')"
    return {
        "treated": treated,
        **{f"treated_{name}": f"{treated} * {name}" for name in CUSTOMER_FEATURES},
    }


def conversion_uplift(
    spark: SparkSession, source: Source, max_passes: int = MAX_ITERATIONS
) -> DataFrame:
    """Return each customer's conversion probability under control and treatment, and the difference (uplift).

    Fits a single logistic regression on the features and their treatment interactions. It trains on all
    exposures of ``train`` customers, including repeats, aggregated into two weighted rows per customer and arm.
    """
    tables = open_tables(spark, source)
    profiles = tables["dim_customer"].join(tables["fact_churn"], "customer_id", "left")
    features = feature_columns(CUSTOMER_FEATURES)
    customers = materialize(
        profiles.selectExpr("customer_id", f"{SPLIT} AS split", *features)
    )

    grouped_exposures = (
        tables["fact_ab_test"]
        .where(VALID_ARM_PREDICATE)
        .groupBy(expr("user_id AS customer_id"), "group_name")
    )
    outcomes = grouped_exposures.agg(
        expr("avg(int(converted)) AS rate"), expr("count(*) AS mass")
    )
    treatment_terms = _treatment_features("group_name")
    training_data = outcomes.join(
        customers.where("split = 'train'"), "customer_id"
    ).selectExpr(
        *CUSTOMER_FEATURES,
        *feature_columns(treatment_terms),
        "stack(2, 1D, mass * rate, 0D, mass * (1 - rate)) AS (label, weight)",
    )
    model = fit_classifier(
        materialize(training_data.where("weight > 0")),
        [*CUSTOMER_FEATURES, *treatment_terms],
        max_passes,
    )

    for arm in ARMS:
        counterfactual = customers.selectExpr(
            "*", *feature_columns(_treatment_features(f"'{arm}'"))
        )
        customers = with_probability(model, counterfactual, f"p_{arm}").drop(
            *treatment_terms
        )
    return customers.selectExpr(
        "customer_id",
        "split",
        "p_control",
        "p_treatment",
        "p_treatment - p_control AS uplift",
    )
