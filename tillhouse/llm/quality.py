"""A quality classifier: ordinal cumulative-link regression on graded ratings.

A text's score is the sum of the weights of its hashed features. Ordered thresholds map the score to grades:
``P(grade > g) = sigmoid(score - thresholds[g])``. The weights are shared across grades, so a grade with few ratings
benefits from the ratings of the others.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, exp, expr, lit

from tillhouse.llm.arrays import Texts, to_list_array
from tillhouse.llm.corpus import TEXT_EXPR, select_id_and_text, configure_arrow_batches
from tillhouse.llm.descent import minimize
from tillhouse.llm.text_features import extract_hashed_features
from tillhouse.llm.workspace import Workspace, broadcast_if_small

TOXIC, POOR, GOOD = range(3)

# A feature is a candidate if its documents' mean grade is over this many standard errors from the overall mean.
_MIN_FEATURE_SCORE = 3.0


def grades_from_labels(labels: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``grade`` from the ``quality`` and ``toxic`` flags. Undetermined grades are null."""
    grade_expr = f"CASE toxic WHEN 1 THEN {TOXIC} WHEN 0 THEN CASE quality WHEN 0 THEN {POOR} WHEN 1 THEN {GOOD} END END"
    return labels.selectExpr("doc_id", f"{grade_expr} AS grade")


@dataclass(frozen=True)
class OrdinalModel:
    """An ordinal regression model: ``weights`` for hashed ``features``, and ascending ``thresholds`` between grades."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        ratings: DataFrame,
        grades: int = 3,
        max_examples: int = 20_000,
        max_features: int = 2048,
        l1_penalty: float = 0.3,
        steps: int = 300,
    ) -> "OrdinalModel":
        """Fit the model to ``ratings`` (``doc_id`` and zero-based ``grade``) by L1-regularised maximum likelihood.

        Training uses at most ``max_examples`` rated documents, sampled by hash, and the ``max_features`` features most
        strongly associated with the grade. Spark extracts and selects the features, so only that bounded matrix is
        collected. Null and out-of-range ratings are ignored, and a document with several ratings takes the lowest.
        With no ratings, the model predicts the top grade for every text.
        """
        if grades < 2:
            raise ValueError("A scale needs two grades at least")
        configure_arrow_batches(docs.sparkSession)
        with Workspace(docs.sparkSession) as workspace:
            examples = workspace.keep(
                _build_training_examples(docs, ratings, grades, max_examples)
            )
            features = np.sort(
                _select_features(examples, max_features).toArrow()["feature"].to_numpy()
            )

            @arrow_udf("array<int>")
            def to_column_indices(feature_lists: pa.Array) -> pa.Array:
                match_indices, vocab_indices = _find(
                    features, feature_lists.flatten().to_numpy()
                )
                row_indices = np.repeat(
                    np.arange(len(feature_lists)),
                    feature_lists.value_lengths().to_numpy(),
                )
                return to_list_array(
                    vocab_indices.astype(np.int32),
                    np.bincount(
                        row_indices[match_indices], minlength=len(feature_lists)
                    ),
                )

            matrix = examples.select(
                "doc_id", "grade", to_column_indices("features").alias("columns")
            ).toArrow()
        weights, thresholds = _maximize_likelihood(
            matrix.sort_by("doc_id"), len(features), grades, l1_penalty, steps
        )
        return cls(features[weights != 0], weights[weights != 0], thresholds)

    def grade(
        self,
        docs: DataFrame,
        least_grade: int | None = None,
        min_probability: float = 0.5,
    ) -> DataFrame:
        """Add or replace the ``score``, ``expected_grade``, ``tail_probability`` and ``keep`` columns.

        The tail probability is ``P(grade >= least_grade)``, using the top grade by default. ``keep`` is true if it is
        at least ``min_probability`` and the text is not null, empty or whitespace. Long texts are not truncated.
        Predictions depend only on the text, so duplicate rows and other columns, null or not, have no effect.
        """
        tail_probs = self._tails(col("score"))
        tail_prob = tail_probs[-1 if least_grade is None else least_grade]
        keep = _passes_threshold(tail_prob, min_probability)
        prediction_cols = {
            "expected_grade": sum(tail_probs[1:]),
            "tail_probability": tail_prob,
            "keep": keep,
        }
        return docs.withColumn("score", self._score(docs)).withColumns(prediction_cols)

    def select(
        self,
        docs: DataFrame,
        least_grade: int | None = None,
        min_probability: float = 0.5,
    ) -> DataFrame:
        """Filter to the rows that :meth:`grade` flags as ``keep``, leaving the schema unchanged."""
        tail_prob = self._tails(self._score(docs))[
            -1 if least_grade is None else least_grade
        ]
        return docs.where(_passes_threshold(tail_prob, min_probability))

    def _score(self, docs: DataFrame) -> Column:
        configure_arrow_batches(docs.sparkSession)
        # Capture only the two arrays in the UDF closure, so tasks don't need this class or its training code.
        vocabulary, weights = self.features, self.weights

        @arrow_udf("double")
        def score_texts(texts: pa.Array) -> pa.Array:
            features, feature_counts = extract_hashed_features(Texts.of(texts))
            match_indices, vocab_indices = _find(vocabulary, features)
            row_indices = np.repeat(np.arange(len(texts)), feature_counts)
            return pa.array(
                np.bincount(
                    row_indices[match_indices], weights[vocab_indices], len(texts)
                ),
                pa.float64(),
            )

        return score_texts(expr(TEXT_EXPR))

    def _tails(self, score: Column) -> list[Column]:
        """Return the tail probability ``P(grade >= g)`` for each grade ``g``."""
        return [
            lit(1.0),
            *(
                1 / (1 + exp(threshold - score))
                for threshold in self.thresholds.tolist()
            ),
        ]


def _passes_threshold(tail_prob: Column, min_probability: float) -> Column:
    return (tail_prob >= min_probability) & expr(TEXT_EXPR).rlike(r"\S")


def _find(
    vocabulary: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of matches in ``features`` and in the sorted ``vocabulary``. A bitmap prunes most misses."""
    bitmap = np.zeros(1 << 18, bool)
    bitmap[vocabulary % len(bitmap)] = True
    candidates = np.flatnonzero(bitmap[features % len(bitmap)])
    vocab_indices = np.minimum(
        np.searchsorted(vocabulary, features[candidates]), len(vocabulary) - 1
    )
    is_match = vocabulary[vocab_indices] == features[candidates]
    return candidates[is_match], vocab_indices[is_match]


def _build_training_examples(
    docs: DataFrame, ratings: DataFrame, grades: int, max_examples: int
) -> DataFrame:
    @arrow_udf("array<int>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return to_list_array(*extract_hashed_features(Texts.of(texts)))

    texts = select_id_and_text(docs)
    valid_ratings = ratings.selectExpr("doc_id", "CAST(grade AS int) AS grade").where(
        f"grade BETWEEN 0 AND {grades - 1}"
    )
    doc_grades = (
        valid_ratings.groupBy("doc_id")
        .agg(expr("min(grade) AS grade"))
        .join(texts, "doc_id", "semi")
    )
    sample = doc_grades.orderBy(expr("xxhash64(doc_id)")).limit(max_examples)
    examples = texts.join(
        broadcast_if_small(sample, max_examples), "doc_id"
    ).withColumn("features", extract_features("text"))
    return examples.groupBy("doc_id", "grade").agg(expr("max(features) AS features"))


def _select_features(examples: DataFrame, max_features: int) -> DataFrame:
    mean, stddev = examples.selectExpr(
        "coalesce(avg(grade), 0)", "coalesce(stddev_pop(grade), 0)"
    ).first()
    score_expr = f"abs(sum(grade) - count(*) * {mean!r}D) / sqrt(count(*)) AS evidence"
    feature_scores = (
        examples.selectExpr("explode(features) AS feature", "grade")
        .groupBy("feature")
        .agg(expr(score_expr))
    )
    significant_features = feature_scores.where(
        col("evidence") > _MIN_FEATURE_SCORE * stddev
    )
    return significant_features.orderBy(col("evidence").desc(), "feature").limit(
        max_features
    )


def _maximize_likelihood(
    matrix: pa.Table, num_features: int, grades: int, l1_penalty: float, steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weights and thresholds. Gaps between thresholds are parameterised as exponentials to preserve order."""
    labels, sparse_rows = matrix["grade"].to_numpy(), matrix["columns"].combine_chunks()
    row_indices = np.repeat(
        np.arange(len(labels)), sparse_rows.value_lengths().to_numpy()
    )
    col_indices = sparse_rows.flatten().to_numpy().astype(np.int64)
    # Add one featureless top-grade example so the thresholds are determined even without training data.
    labels = np.append(labels, grades - 1)

    def compute_thresholds(params: np.ndarray) -> np.ndarray:
        return np.cumsum(
            [params[num_features], *np.exp(params[num_features + 1 :]) + 1e-3]
        )

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        scores = np.bincount(row_indices, params[col_indices], len(labels))
        cutpoints = np.array([-np.inf, *compute_thresholds(params), np.inf])
        # A grade's probability is sigmoid(upper - score) * sigmoid(score - lower) * (1 - exp(lower - upper)).
        prob_above = _sigmoid(scores - cutpoints[labels + 1])
        prob_below = _sigmoid(cutpoints[labels] - scores)
        gap_term = 1 / np.expm1(np.minimum(np.diff(cutpoints), 50))[labels]
        grad_upper = np.bincount(labels, -prob_above - gap_term, grades)[:-1]
        grad_lower = np.bincount(labels, prob_below + gap_term, grades)[1:]
        grad_gaps = np.cumsum((grad_upper + grad_lower)[::-1])[::-1] * np.exp(
            [0, *params[num_features + 1 :]]
        )
        return np.concatenate(
            [
                np.bincount(
                    col_indices, (prob_above - prob_below)[row_indices], num_features
                ),
                grad_gaps + params[num_features:] / 100,
            ]
        )

    penalties = np.concatenate(
        [np.full(num_features, l1_penalty), np.zeros(grades - 1)]
    )
    fitted_params = minimize(
        compute_gradient,
        np.zeros(num_features + grades - 1),
        steps,
        rate=0.3,
        sparsity=penalties,
    )
    return fitted_params[:num_features], compute_thresholds(fitted_params)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
