"""Behavioural customer segmentation using k-means on recency, frequency and monetary value (RFM).

MLlib's random k-means initialization depends on the partitioning, so its segments would change with the
size of the Spark cluster. This implementation initializes from the RFM score grouping with the lowest
within-cluster sum of squares (WCSS). It is therefore deterministic, and its WCSS never exceeds that of the
quintiles of any single score. Each iteration is one aggregation.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import expr

from tillhouse.analytics.customers import (
    REPORTING_DAY,
    RFM_SORT_EXPRESSIONS,
    RFM_NUM_BUCKETS,
    rfm_segments,
)
from tillhouse.operators.frames import unpivot_attributes
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Source

NUM_CLUSTERS = RFM_NUM_BUCKETS

_RFM_FEATURES = {
    "recency": "log1p(recency_days)",
    "frequency": "log1p(frequency)",
    "monetary": "log1p(greatest(monetary, 0))",
}
_SCALED_COLUMNS = [f"scaled_{name}" for name in _RFM_FEATURES]

# Floating-point sums vary in their last digits with row order, so round the means to keep them deterministic.
_CENTROID_EXPR = (
    f"array({', '.join(f'round(avg({column}), 12)' for column in _SCALED_COLUMNS)})"
)
_DISTANCE_EPSILON = 1e-20

# Stop iterating when at most this fraction of customers would be reassigned to another cluster.
_CONVERGENCE_TOLERANCE = 0.01

log = logging.getLogger(__name__)

Point = list[float]


def customer_clusters(
    spark: SparkSession,
    source: Source,
    as_of: date = REPORTING_DAY,
    max_steps: int = 200,
) -> DataFrame:
    """Group buyers into five clusters by their log-transformed RFM features, scaled to unit variance.

    If k-means has not converged after ``max_steps`` iterations, log a warning and return the current clusters.
    """
    feature_exprs = [
        f"{definition} AS {name}" for name, definition in _RFM_FEATURES.items()
    ]
    buyers = materialize(
        rfm_segments(spark, source, as_of).selectExpr(
            "customer_id", *feature_exprs, *RFM_SORT_EXPRESSIONS
        )
    )
    scales = _compute_scale_factors(buyers)
    scaled_exprs = [
        f"{name} * {scale}D AS {alias}"
        for name, scale, alias in zip(_RFM_FEATURES, scales, _SCALED_COLUMNS)
    ]
    points = buyers.selectExpr("*", *scaled_exprs)
    cluster_expr = (
        _nearest_centroid_expr(
            _run_kmeans(points, _initialize_centroids(points), max_steps)
        )
        if any(scales)
        else "0"
    )
    return points.selectExpr(
        "customer_id", *_RFM_FEATURES, f"{cluster_expr} AS cluster"
    )


def _compute_scale_factors(buyers: DataFrame) -> Row:
    """Return the inverse standard deviation of each feature, or 0 for a constant feature so it is ignored."""
    scale_exprs = [
        f"float(IF(min({name}) < max({name}), 1 / stddev_pop({name}), 0))"
        for name in _RFM_FEATURES
    ]
    return buyers.selectExpr(*scale_exprs).first()


def _distances_expr(centroids: list[Point]) -> str:
    squared_distances = [
        " + ".join(
            f"pow({column} - ({coord}D), 2)"
            for column, coord in zip(_SCALED_COLUMNS, centroid)
        )
        for centroid in centroids
    ]
    return f"array({', '.join(squared_distances)})"


def _nearest_centroid_expr(centroids: list[Point]) -> str:
    return f"int(array_position({_distances_expr(centroids)}, array_min({_distances_expr(centroids)})) - 1)"


def _initialize_centroids(points: DataFrame) -> list[Point]:
    """Return the quintile means of the RFM score with the lowest within-cluster sum of squares."""
    wcss_expr = (
        f"count(*) * ({' + '.join(f'var_pop({column})' for column in _SCALED_COLUMNS)})"
    )
    groups = unpivot_attributes(points, list(RFM_SORT_EXPRESSIONS)).groupBy(
        "attribute", "segment"
    )
    quintiles = groups.agg(
        expr(f"{_CENTROID_EXPR} AS mean"), expr(f"{wcss_expr} AS scatter")
    ).collect()
    by_score = [
        [quintile for quintile in quintiles if quintile.attribute == score]
        for score in RFM_SORT_EXPRESSIONS
    ]
    best_grouping = min(
        by_score,
        key=lambda grouping: round(sum(quintile.scatter for quintile in grouping), 6),
    )
    return sorted(quintile.mean for quintile in best_grouping)


def _run_kmeans(
    points: DataFrame, centroids: list[Point], max_steps: int
) -> list[Point]:
    """Run Lloyd's algorithm until assignments converge or ``max_steps`` is reached, and return the centroids."""
    prev_centroids = None
    for _ in range(max_steps):
        clusters = _compute_cluster_stats(points, centroids, prev_centroids)
        if sum(cluster.moved for cluster in clusters) <= _CONVERGENCE_TOLERANCE * sum(
            cluster.size for cluster in clusters
        ):
            return prev_centroids
        prev_centroids = centroids
        centroids = [cluster.mean for cluster in clusters]
        if len(centroids) < NUM_CLUSTERS and (
            outlier := _farthest_point(points, centroids)
        ):
            prev_centroids = None
            centroids = [*centroids, outlier]
    log.warning("The clusters had not settled after %d steps", max_steps)
    return centroids


def _compute_cluster_stats(
    points: DataFrame, centroids: list[Point], prev_centroids: list[Point] | None
) -> list[Row]:
    """Return each non-empty cluster's size, mean and number of points reassigned since ``prev_centroids``."""
    reassigned_expr = (
        f"count_if(cluster <> {_nearest_centroid_expr(prev_centroids)})"
        if prev_centroids
        else "count(*)"
    )
    clusters = points.selectExpr(
        *_SCALED_COLUMNS, f"{_nearest_centroid_expr(centroids)} AS cluster"
    ).groupBy("cluster")
    summary = clusters.agg(
        expr("count(*) AS size"),
        expr(f"{_CENTROID_EXPR} AS mean"),
        expr(f"{reassigned_expr} AS moved"),
    )
    return sorted(summary.collect())


def _farthest_point(points: DataFrame, centroids: list[Point]) -> Point | None:
    """Return the point farthest from its centroid to reseed an empty cluster, or None if all lie on a centroid."""
    min_distance_expr = f"array_min({_distances_expr(centroids)})"
    distance, *point = points.selectExpr(
        f"max(array({min_distance_expr}, {', '.join(_SCALED_COLUMNS)}))"
    ).first()[0]
    return point if distance > _DISTANCE_EPSILON else None
