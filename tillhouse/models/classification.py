"""Shared features, train/test split and estimator for the customer classifiers."""

import logging
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# Hold out 20% of customers. The split depends only on the id, so assignments stay stable as the data grows.
SPLIT = "IF(pmod(xxhash64(customer_id), 5) = 0, 'test', 'train')"

# Features from the customer dimension and churn tables. They are never null, and typical values are near 0.
CUSTOMER_FEATURES = {
    "premium": "membership_status = 'Premium'",
    "low_income": "income_band = 'Low'",
    "high_income": "income_band = 'High'",
    "engagement": "(least(greatest(coalesce(engagement_score, 50), 0), 100) - 50) / 25",
    "engagement_unknown": "engagement_score IS NULL",
    "spend": "log1p(greatest(total_spend, 0)) / 2 - 2.5",
}

_NUM_HASH_FEATURES = 512
MAX_ITERATIONS = 100

log = logging.getLogger(__name__)


def feature_columns(features: dict[str, str]) -> list[str]:
    """Build select expressions that cast each named feature to double."""
    return [f"double({definition}) AS {name}" for name, definition in features.items()]


def fit_classifier(
    train_df: DataFrame,
    numeric_cols: Sequence[str],
    max_passes: int,
    categorical_cols: Sequence[str] = (),
) -> PipelineModel:
    """Fit a lightly regularized logistic regression on ``train_df``, which needs ``label`` and ``weight`` columns.

    Categorical columns are hashed, so their distinct values are never collected. One baseline row per label,
    weighted 0.5, acts as a prior that keeps the model defined when the data is empty or has a single class.
    Logs a warning if the fit reaches ``max_passes`` iterations.
    """
    baseline = [
        *(f"0D AS {name}" for name in numeric_cols),
        *(f"string(NULL) AS {name}" for name in categorical_cols),
    ]
    prior = train_df.sparkSession.sql(
        f"SELECT explode(array(0D, 1D)) AS label, 0.5D AS weight, {', '.join(baseline)}"
    )
    hash_cols = {name: f"{name}_hash" for name in categorical_cols}
    stages = [
        *(
            FeatureHasher(
                inputCols=[name],
                outputCol=hash_cols[name],
                numFeatures=_NUM_HASH_FEATURES,
            )
            for name in hash_cols
        ),
        VectorAssembler(
            inputCols=[*numeric_cols, *hash_cols.values()], outputCol="features"
        ),
        LogisticRegression(
            weightCol="weight",
            regParam=1e-3,
            standardization=False,
            maxIter=max_passes,
            tol=1e-5,
        ),
    ]
    model = Pipeline(stages=stages).fit(
        train_df.selectExpr(*prior.columns).union(prior)
    )
    if model.stages[-1].summary.totalIterations >= max_passes:
        log.warning("The classifier had not converged after %d passes", max_passes)
    return model


def with_probability(model: PipelineModel, df: DataFrame, output_col: str) -> DataFrame:
    """Add the positive-class probability as ``output_col``.

    Values are rounded to six decimal places, since further digits only reflect summation order.
    """
    scored = model.transform(df).withColumn(
        "chances", vector_to_array(expr("probability"))
    )
    return scored.selectExpr(*df.columns, f"round(chances[1], 6) AS {output_col}")
