"""Experiment validity checks: assignment, overlap, significance and bootstrap confidence intervals."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillhouse.analytics.experiments import (
    ARM_KEYS,
    VALID_ARM_PREDICATE,
    Z_95,
    named_exposures,
    aggregate_by_participant,
)
from tillhouse.functions.numbers import ratio, total
from tillhouse.operators.cooccurrence import item_counts, pack_groups, pair_counts
from tillhouse.schema import ARMS
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Source, open_tables

# Chi-square critical value for the sample ratio mismatch (SRM) test: one degree of freedom, p = 0.001.
SRM_CHI_SQUARE_THRESHOLD = 10.828

# Standard normal quantile for 80% power.
_Z_POWER_80 = 0.8416

# The means are subtracted as decimals, so arms with equal means differ by exactly 0.
_REVENUE_DIFFERENCE = (
    "double(treatment.revenue / treatment.users - control.revenue / control.users)"
)


def _pivot_arms(arm_stats: DataFrame, *keys: str) -> DataFrame:
    """Pivot arm metrics into ``control`` and ``treatment`` structs, keeping only groups that have both arms."""
    metric_columns = ", ".join(
        column for column in arm_stats.columns if column not in (*keys, "group_name")
    )
    pivoted = arm_stats.groupBy(*keys).agg(
        *(
            expr(
                f"max(struct({metric_columns})) FILTER (WHERE group_name = '{arm}') AS {arm}"
            )
            for arm in ARMS
        )
    )
    return pivoted.where("control IS NOT NULL AND treatment IS NOT NULL")


def ab_assignment_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Audit each experiment for repeated users, users in both arms, invalid arms and sample ratio mismatch."""
    tables = open_tables(spark, source)
    users = aggregate_by_participant(named_exposures(tables), "experiment_name")
    counts = users.groupBy("experiment_name").agg(
        expr("count_if(control_rows + treatment_rows > 0) AS test_users"),
        expr("count_if(control_rows + treatment_rows > 1) AS repeated_users"),
        expr("count_if(control_rows > 0 AND treatment_rows = 0) AS control_only"),
        expr("count_if(control_rows = 0 AND treatment_rows > 0) AS treatment_only"),
        expr("count_if(control_rows > 0 AND treatment_rows > 0) AS both_arms"),
        expr("sum(all_rows - control_rows - treatment_rows) AS other_arm_rows"),
    )
    experiment_names = tables["dim_experiment"].select("experiment_name").distinct()
    audit = experiment_names.join(counts, "experiment_name", "left").fillna(0)
    return audit.selectExpr(
        "*",
        f"{ratio('pow(control_only - treatment_only, 2)', 'control_only + treatment_only')} AS chi_square",
        f"coalesce(chi_square > {SRM_CHI_SQUARE_THRESHOLD}, false) AS uneven_split",
    )


def experiment_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Return pairs of experiments that share users and may therefore interfere with each other."""
    users = aggregate_by_participant(
        named_exposures(open_tables(spark, source)), "experiment_name"
    )
    user_experiments = pack_groups(
        users.selectExpr(
            "user_id AS owner",
            "0 AS slot",
            "struct(experiment_name AS name, treatment_rows > 0 AS treated) AS item",
        )
    )
    user_counts = item_counts(user_experiments).groupBy("item.name").sum("groups")
    by_pair = pair_counts(user_experiments, min_groups=1).groupBy(
        expr("item_a.name AS experiment_a"), expr("item_b.name AS experiment_b")
    )
    overlap = by_pair.agg(
        expr("sum(together) AS shared_users"),
        expr(
            "sum(IF(item_a.treated AND item_b.treated, together, 0)) AS treated_in_both"
        ),
    )
    for side in "ab":
        overlap = overlap.join(
            user_counts.toDF(f"experiment_{side}", f"users_{side}"),
            f"experiment_{side}",
        )
    return overlap.selectExpr(
        "experiment_a",
        "experiment_b",
        "shared_users",
        "treated_in_both",
        f"{ratio('shared_users', 'users_a + users_b - shared_users')} AS jaccard",
    )


def ab_significance(spark: SparkSession, source: Source) -> DataFrame:
    """Run a two-proportion z-test on conversion and Welch's t-test on revenue per user for each experiment.

    Each user counts once, and users exposed to both arms are excluded.
    """
    exposures = named_exposures(open_tables(spark, source)).where(VALID_ARM_PREDICATE)
    users = exposures.groupBy("experiment_name", "user_id").agg(
        expr(
            """CASE WHEN every(group_name = 'control') THEN 'control'
                     WHEN every(group_name = 'treatment') THEN 'treatment' END AS arm"""
        ),
        expr("any(converted) AS converted"),
        expr(f"{total('revenue')} AS revenue"),
    )
    by_arm = users.where("arm IS NOT NULL").groupBy(
        "experiment_name", expr("arm AS group_name")
    )
    arm_stats = by_arm.agg(
        expr("count(*) AS users"),
        expr("count_if(converted) AS converters"),
        expr(f"{total('revenue')} AS revenue"),
        # Floating-point error from merging partial variances can give a result above 0 even when all values are equal.
        expr(
            "IF(count(*) > 1 AND min(revenue) = max(revenue), 0, var_samp(revenue)) AS variance"
        ),
    )
    pooled_rate = "(control.converters + treatment.converters) / (control.users + treatment.users)"
    rate_std_error = f"sqrt({pooled_rate} * (1 - {pooled_rate}) * (1 / control.users + 1 / treatment.users))"
    revenue_std_error = (
        "sqrt(control.variance / control.users + treatment.variance / treatment.users)"
    )
    return _pivot_arms(arm_stats, "experiment_name").selectExpr(
        "experiment_name",
        "control.users AS control_users",
        "treatment.users AS treatment_users",
        "treatment.converters / treatment.users - control.converters / control.users AS rate_difference",
        f"{ratio('rate_difference', rate_std_error)} AS z_score",
        f"coalesce(abs(z_score) > {Z_95}, false) AS significant",
        f"{_REVENUE_DIFFERENCE} AS revenue_difference",
        f"{ratio('revenue_difference', revenue_std_error)} AS revenue_t",
    )


def ab_detectable_lift(spark: SparkSession, source: Source) -> DataFrame:
    """Return each experiment's minimum detectable effect (MDE) on the share of users who convert.

    Uses 80% power and a 5% significance level. A non-significant result does not rule out smaller effects.
    """
    users = aggregate_by_participant(
        named_exposures(open_tables(spark, source)), "experiment_name"
    )
    experiment_stats = users.groupBy("experiment_name").agg(
        *(expr(f"count_if({arm}_rows > 0) AS {arm}_users") for arm in ARMS),
        expr(
            f"{ratio('count_if(control_conversions > 0)', 'count_if(control_rows > 0)')} AS baseline_rate"
        ),
    )
    variance = "nullif(baseline_rate * (1 - baseline_rate), 0) * (1 / control_users + 1 / treatment_users)"
    return experiment_stats.where(
        "control_users > 0 AND treatment_users > 0"
    ).selectExpr(
        "*",
        f"({Z_95} + {_Z_POWER_80}) * sqrt({variance}) AS detectable_lift",
        f"{ratio('detectable_lift', 'baseline_rate')} AS detectable_relative_lift",
    )


def ab_bootstrap_revenue(
    spark: SparkSession, source: Source, resamples: int = 2000
) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for the difference in revenue per user in each experiment.

    Revenue is too skewed for a normal approximation. The Poisson bootstrap gives each user a Poisson(1)
    weight in each resample, which needs no coordination between tasks. Users with equal revenue are
    sampled together, so the cost scales with the number of distinct amounts rather than users.
    """
    exposures = named_exposures(open_tables(spark, source)).where(VALID_ARM_PREDICATE)
    user_revenue = exposures.groupBy(*ARM_KEYS, "user_id").agg(
        expr(f"{total('revenue')} AS amount")
    )
    histogram = materialize(
        user_revenue.groupBy(*ARM_KEYS, "amount").agg(expr("count(*) AS users"))
    )

    arm_stats = histogram.groupBy(*ARM_KEYS).agg(
        expr("sum(users) AS users"), expr(f"{total('amount * users')} AS revenue")
    )
    observed = _pivot_arms(arm_stats, "experiment_name").selectExpr(
        "experiment_name",
        "control.users AS control_users",
        "treatment.users AS treatment_users",
        f"{_REVENUE_DIFFERENCE} AS revenue_difference",
    )

    def mean_cents_expr(arm: str) -> str:
        return ratio(
            *(
                f"sum({column}) FILTER (WHERE group_name = '{arm}')"
                for column in ("cents", "users")
            )
        )

    differences = (
        _bootstrap_partial_sums(histogram, resamples)
        .groupBy("experiment_name", "resample")
        .agg(
            expr(
                f"({mean_cents_expr('treatment')} - {mean_cents_expr('control')}) / 100 AS difference"
            )
        )
    )
    bounds = differences.groupBy("experiment_name").agg(
        expr("percentile(difference, 0.025) AS ci_lower"),
        expr("percentile(difference, 0.975) AS ci_upper"),
    )
    return observed.join(bounds, "experiment_name")


def _bootstrap_partial_sums(histogram: DataFrame, resamples: int) -> DataFrame:
    """Return partial sums of ``users`` and ``cents`` per arm and ``resample``.

    Each histogram row seeds its own RNG from its experiment, arm and amount, and sums use integer cents,
    so the totals are deterministic regardless of row order, partitioning or task retries.
    """
    keys = list(ARM_KEYS)

    def resample_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key_values, arm_rows in batch.groupby(keys):
                users = np.zeros(resamples, np.int64)
                cents = np.zeros(resamples, np.int64)
                for row in arm_rows.itertuples():
                    weights = np.random.default_rng(row.seed).poisson(
                        row.users, resamples
                    )
                    users += weights
                    cents += weights * row.cents
                partial_sums = {
                    "resample": np.arange(resamples),
                    "users": users,
                    "cents": cents,
                }
                yield pd.DataFrame({**dict(zip(keys, key_values)), **partial_sums})

    seed_expr = "shiftrightunsigned(xxhash64(experiment_name, group_name, amount), 1)"
    seeded = histogram.selectExpr(
        *ARM_KEYS, "users", "bigint(amount * 100) AS cents", f"{seed_expr} AS seed"
    )
    # The input is small but resampling is CPU-intensive, so repartition across all cores. Range
    # partitioning keeps each arm in few tasks while still splitting large arms.
    partitioned = seeded.repartitionByRange(
        histogram.sparkSession.sparkContext.defaultParallelism, *ARM_KEYS, "seed"
    )
    return partitioned.mapInPandas(
        resample_batches,
        "experiment_name string, group_name string, resample long, users long, cents long",
    )
