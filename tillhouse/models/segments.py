"""Interpretable customer segments with unusually high churn.

A segment filters on any of region, membership and income band, plus a spend range and an engagement range.
Customers are aggregated once by attribute values and bins; every segment is then scored from those counts.
"""

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, expr, lit

from tillhouse.analytics.churn import join_customer_profiles
from tillhouse.analytics.experiments import Z_95
from tillhouse.schema import SEGMENT_ATTRIBUTES
from tillhouse.sources.literals import literal_table
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Source, open_tables

# A missing engagement score is imputed as -1.
_RANGE_FEATURES = {
    "spend": "double(total_spend)",
    "engagement": "double(coalesce(engagement_score, -1))",
}
_NUM_BINS = 8

_RESULT_SCHEMA = """segment_rank int, regions array<string>, memberships array<string>, income_bands array<string>,
             spend_above double, spend_upto double, engagement_above double, engagement_upto double,
             customers bigint, churned bigint, churn_rate double"""

BinEdges = dict[str, list[float]]


def churn_top_segments(
    spark: SparkSession, source: Source, count: int = 5, min_percent: int = 2
) -> DataFrame:
    """Return up to ``count`` disjoint segments, each with at least ``min_percent`` percent of all customers.

    A segment's churn rate must exceed the overall rate and be at least that of any single region,
    membership or income band with 10% or more of the customers; otherwise it would add nothing to the
    standard charts. A null condition matches any value. A range excludes its ``above`` bound and includes
    its ``upto`` bound.
    """
    range_exprs = [
        f"{definition} AS {name}" for name, definition in _RANGE_FEATURES.items()
    ]
    customers = join_customer_profiles(open_tables(spark, source)).selectExpr(
        *SEGMENT_ATTRIBUTES, "churn_flag", *range_exprs
    )
    total_customers, overall_rate, bin_edges = _summarize_customers(customers)
    min_customers = (min_percent * total_customers + 99) // 100
    candidates = materialize(
        _enumerate_segments(customers, bin_edges, min_customers).where(
            col("rate") > lit(overall_rate)
        )
    )

    baseline_segments = candidates.where(
        f"{_is_single_level(bin_edges)} AND 10 * customers >= {total_customers}"
    )
    min_rate = baseline_segments.selectExpr("coalesce(max(rate), 0)").first()[0]
    selected = _select_disjoint_segments(
        candidates.where(col("rate") >= min_rate), count
    )
    ranked = enumerate(sorted(selected, key=lambda segment: -segment.rate), start=1)
    return literal_table(
        spark,
        [_to_result_row(rank, segment, bin_edges) for rank, segment in ranked],
        _RESULT_SCHEMA,
    )


def _summarize_customers(customers: DataFrame) -> tuple[int, float | None, BinEdges]:
    """Return the customer count, overall churn rate and approximate quantile bin edges of each range feature."""
    probabilities = ", ".join(str(i / _NUM_BINS) for i in range(1, _NUM_BINS))
    quantiles = [
        f"percentile_approx({name}, array({probabilities})) AS {name}"
        for name in _RANGE_FEATURES
    ]
    summary = customers.selectExpr(
        "count(*) AS customers", "avg(int(churn_flag)) AS rate", *quantiles
    ).first()
    bin_edges = {
        name: sorted({_round_bin_edge(value) for value in summary[name] or []})
        for name in _RANGE_FEATURES
    }
    return summary.customers, summary.rate, bin_edges


def _round_bin_edge(value: float) -> float:
    """Round to a whole number with at most two significant digits."""
    return float(round(float(f"{value:.2g}")))


def _sum_counts(counts: DataFrame, keys: list[str]) -> DataFrame:
    return counts.groupBy(*keys).agg(
        expr("sum(customers) AS customers"), expr("sum(churned) AS churned")
    )


def _enumerate_segments(
    customers: DataFrame, bin_edges: BinEdges, min_customers: int
) -> DataFrame:
    """Return the counts and churn ``rate`` of every segment with at least ``min_customers`` customers.

    Ranges are expressed as bin indices. A subset of an undersized segment is also undersized, so attribute
    combinations are pruned before the ranges are exploded. With a minimum of 2%, at most 400 combinations
    remain, regardless of the number of regions.
    """
    bin_exprs = {
        name: " + ".join(f"int({name} > {edge}D)" for edge in bin_edges[name]) or "0"
        for name in bin_edges
    }
    binned = customers.withColumns(
        {name: expr(bin_expr) for name, bin_expr in bin_exprs.items()}
    )
    keys = [*SEGMENT_ATTRIBUTES, *bin_edges]
    counts = _sum_counts(
        binned.selectExpr(*keys, "1 AS customers", "int(churn_flag) AS churned"), keys
    )

    for attribute in SEGMENT_ATTRIBUTES:
        counts = counts.withColumn(
            attribute, expr(f"explode(array({attribute}, NULL))")
        )
    group_size = f"sum(customers) OVER (PARTITION BY {', '.join(SEGMENT_ATTRIBUTES)})"
    counts = (
        _sum_counts(counts, keys)
        .selectExpr("*", f"{group_size} >= {min_customers} AS viable")
        .where("viable")
    )

    for name in bin_edges:
        keys = [*(key for key in keys if key != name), f"{name}_from", f"{name}_to"]
        range_starts = counts.selectExpr(
            "*", f"explode(sequence(0, {name})) AS {name}_from"
        )
        counts = _sum_counts(
            range_starts.selectExpr(
                "*", f"explode(sequence({name}, {len(bin_edges[name])})) AS {name}_to"
            ),
            keys,
        )
    return counts.where(f"customers >= {min_customers}").selectExpr(
        "*", "churned / customers AS rate"
    )


def _is_single_level(bin_edges: BinEdges) -> str:
    num_constrained = " + ".join(
        f"int({attribute} IS NOT NULL)" for attribute in SEGMENT_ATTRIBUTES
    )
    unbounded = [
        f"{name}_from = 0 AND {name}_to = {len(bin_edges[name])}" for name in bin_edges
    ]
    return " AND ".join([f"{num_constrained} = 1", *unbounded])


def _select_disjoint_segments(candidates: DataFrame, count: int) -> list[Row]:
    """Greedily select disjoint segments by the churn rate's lower confidence bound, which penalizes small samples."""
    lower_bound = expr(
        f"rate - {Z_95} * sqrt((rate * (1 - rate) + 1 / customers) / customers)"
    )
    selected = []
    while len(selected) < count and (
        best := candidates.orderBy(lower_bound.desc(), *candidates.columns).first()
    ):
        selected.append(best)
        candidates = candidates.where(_is_disjoint_from(best))
    return selected


def _is_disjoint_from(segment: Row) -> Column:
    is_disjoint = lit(False)
    for attribute in SEGMENT_ATTRIBUTES:
        is_disjoint |= col(attribute) != lit(segment[attribute])
    for name in _RANGE_FEATURES:
        is_disjoint |= (col(f"{name}_to") < segment[f"{name}_from"]) | (
            col(f"{name}_from") > segment[f"{name}_to"]
        )
    return is_disjoint


def _to_result_row(rank: int, segment: Row, bin_edges: BinEdges) -> tuple:
    levels = [
        None if segment[attribute] is None else [segment[attribute]]
        for attribute in SEGMENT_ATTRIBUTES
    ]
    bounds = []
    for name in bin_edges:
        edges = [None, *bin_edges[name], None]
        bounds += [edges[segment[f"{name}_from"]], edges[segment[f"{name}_to"] + 1]]
    return (rank, *levels, *bounds, segment.customers, segment.churned, segment.rate)
