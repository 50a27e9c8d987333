"""Conversion, lift and trends of A/B tests.

Conversion rate intentionally has two definitions. Tabular reports divide conversions by exposure rows.
Dashboard metrics divide them by distinct users, so repeat conversions can push those rates above 1.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillhouse.functions.numbers import ratio, rounded_ratio, total_or_null
from tillhouse.functions.text import is_in
from tillhouse.operators.frames import unpivot_attributes, join_calendar
from tillhouse.operators.joins import join_dimension
from tillhouse.schema import ARMS, SEGMENT_ATTRIBUTES
from tillhouse.sources.tables import Source, Tables, open_tables

ARM_KEYS = ("experiment_name", "group_name")
VALID_ARM_PREDICATE = is_in("group_name", ARMS)

# Standard normal critical value for a two-sided 95% confidence interval.
Z_95 = 1.96


def named_exposures(tables: Tables) -> DataFrame:
    """Add ``experiment_name`` to exposures, dropping those with no matching experiment."""
    experiment_names = tables["dim_experiment"].selectExpr(
        "experiment_id", "experiment_name"
    )
    return join_dimension(tables["fact_ab_test"], experiment_names, "experiment_id")


def compute_conversion_rates(exposures: DataFrame, *keys: str) -> DataFrame:
    """Return ``exposures``, distinct ``test_users``, ``conversions`` and per-user ``conversion_rate`` by group."""
    counts = exposures.groupBy(*keys).agg(
        expr("count(*) AS exposures"),
        expr("count(DISTINCT user_id) AS test_users"),
        expr("count_if(converted) AS conversions"),
    )
    return counts.selectExpr(
        "*", f"{ratio('conversions', 'test_users')} AS conversion_rate"
    )


def aggregate_by_participant(exposures: DataFrame, *keys: str) -> DataFrame:
    """Return one row per group and user with ``<arm>_rows``, ``<arm>_conversions`` and ``all_rows`` counts."""
    aggregations = [expr("count(*) AS all_rows")]
    for arm in ARMS:
        aggregations.append(expr(f"count_if(group_name = '{arm}') AS {arm}_rows"))
        aggregations.append(
            expr(f"count_if(group_name = '{arm}' AND converted) AS {arm}_conversions")
        )
    return exposures.groupBy(*keys, "user_id").agg(*aggregations)


def _arm_rate_columns() -> list[Column]:
    return [
        expr(
            f"{ratio(f'sum({arm}_conversions)', f'count_if({arm}_rows > 0)')} AS {arm}_rate"
        )
        for arm in ARMS
    ]


def _exposure_totals(tables: Tables) -> DataFrame:
    by_id = tables["fact_ab_test"].groupBy("experiment_id", "group_name")
    totals = by_id.agg(
        expr("count(*) AS exposures"),
        expr("count_if(converted) AS conversions"),
        expr("sum(revenue) AS revenue"),
    )
    by_name = totals.join(tables["dim_experiment"], "experiment_id").groupBy(*ARM_KEYS)
    return by_name.agg(
        expr("sum(exposures) AS exposures"),
        expr("sum(conversions) AS conversions"),
        expr(f"{total_or_null('revenue')} AS total_revenue"),
    ).orderBy(*ARM_KEYS)


def ab_conversion(spark: SparkSession, source: Source) -> DataFrame:
    """Return the conversion rate per experiment and arm, based on exposure rows."""
    return _exposure_totals(open_tables(spark, source)).selectExpr(
        *ARM_KEYS,
        "exposures AS test_users",
        "conversions AS converts",
        f"{rounded_ratio('conversions', 'exposures', 'decimal(5,4)')} AS conversion_rate",
    )


def ab_conversion_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return participants, conversion percentage and revenue per experiment and arm, based on exposure rows."""
    return _exposure_totals(open_tables(spark, source)).selectExpr(
        *ARM_KEYS,
        "exposures AS participants",
        "conversions",
        f"{rounded_ratio('100 * conversions', 'exposures', 'decimal(5,2)')} AS conversion_rate_pct",
        "total_revenue",
    )


def ab_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Return distinct users, conversions and conversion rate per experiment.

    The row with a null ``experiment_name`` is the grand total over all exposures.
    """
    tables = open_tables(spark, source)
    per_experiment = compute_conversion_rates(
        named_exposures(tables), "experiment_name"
    )
    overall = compute_conversion_rates(tables["fact_ab_test"])
    return per_experiment.unionByName(overall, allowMissingColumns=True).drop(
        "exposures"
    )


def ab_lift(spark: SparkSession, source: Source) -> DataFrame:
    """Return the absolute and relative lift of treatment over control in each experiment."""
    users = aggregate_by_participant(
        named_exposures(open_tables(spark, source)), "experiment_name"
    )
    rates = users.groupBy("experiment_name").agg(*_arm_rate_columns())
    lift = "treatment_rate - control_rate"
    return rates.selectExpr(
        "*", f"{lift} AS lift", f"{ratio(lift, 'control_rate')} AS relative_lift"
    )


def ab_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Pivot conversion rates with experiments as rows and arms as columns.

    The total row has a null ``experiment_name``. Totals count each user once, so they are not averages
    of the cells.
    """
    exposures = named_exposures(open_tables(spark, source)).where(VALID_ARM_PREDICATE)
    total_rate = ratio("sum(control_conversions + treatment_conversions)", "count(*)")
    rate_columns = [*_arm_rate_columns(), expr(f"{total_rate} AS total_rate")]
    per_experiment = (
        aggregate_by_participant(exposures, "experiment_name")
        .groupBy("experiment_name")
        .agg(*rate_columns)
    )
    return per_experiment.unionByName(
        aggregate_by_participant(exposures).agg(*rate_columns), allowMissingColumns=True
    )


def ab_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return each arm's daily conversions and their running total as a share of all the arm's users.

    Unconverted exposures rarely have a date, so the daily rate stays near 1; use the cumulative rate
    to track progress.
    """
    return _daily_rates(open_tables(spark, source)).selectExpr(
        *ARM_KEYS,
        "full_date",
        "test_users AS dated_users",
        "conversions",
        "conversion_rate",
        "cumulative_conversions",
        "cumulative_rate",
    )


def _daily_rates(tables: Tables) -> DataFrame:
    exposures = named_exposures(tables)
    arm_totals = compute_conversion_rates(exposures, *ARM_KEYS).selectExpr(
        *ARM_KEYS, "test_users AS arm_users", "exposures AS arm_exposures"
    )
    running_total = "sum(conversions) OVER (PARTITION BY experiment_name, group_name ORDER BY full_date)"
    daily = compute_conversion_rates(
        join_calendar(exposures), *ARM_KEYS, "full_date"
    ).join(arm_totals, list(ARM_KEYS))
    return daily.selectExpr(
        "*",
        f"{running_total} AS cumulative_conversions",
        f"{ratio(running_total, 'arm_users')} AS cumulative_rate",
    )


def interval_margin(rate: str, sample_size: str) -> str:
    """Return a SQL expression for the margin of error of a 95% Wald interval; null for a rate above 1."""
    return (
        f"IF({rate} <= 1, {Z_95} * sqrt({rate} * (1 - {rate}) / {sample_size}), NULL)"
    )


def _confidence_interval_exprs(prefix: str, rate: str, sample_size: str) -> list[str]:
    margin = interval_margin(rate, sample_size)
    expressions = {
        "margin": margin,
        "lower": f"{rate} - {margin}",
        "upper": f"{rate} + {margin}",
    }
    return [
        f"{expression} AS {prefix}_{suffix}"
        for suffix, expression in expressions.items()
    ]


def ab_confidence_interval(spark: SparkSession, source: Source) -> DataFrame:
    """Return a 95% binomial confidence interval for each arm's conversion rate.

    Bounds are not clipped to [0, 1], and are null for rates above 1.
    """
    # The exposure ID is the fact table's primary key, so the row count equals the distinct ID count.
    rates = compute_conversion_rates(
        named_exposures(open_tables(spark, source)), *ARM_KEYS
    )
    return rates.selectExpr(
        *ARM_KEYS,
        "exposures",
        "conversion_rate",
        *_confidence_interval_exprs("ci", "conversion_rate", "exposures"),
    )


def ab_interval_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return 95% confidence intervals for the daily and cumulative conversion rates per arm and day.

    The cumulative interval uses all the arm's exposures, including undated ones, as its sample size.
    Neither interval is clipped to [0, 1].
    """
    return _daily_rates(open_tables(spark, source)).selectExpr(
        *ARM_KEYS,
        "full_date",
        "exposures",
        "conversion_rate",
        *_confidence_interval_exprs("ci", "conversion_rate", "exposures"),
        "cumulative_rate",
        *_confidence_interval_exprs("cumulative", "cumulative_rate", "arm_exposures"),
    )


def ab_lift_by_segment(spark: SparkSession, source: Source) -> DataFrame:
    """Return each experiment's lift by region, membership and income band."""
    tables = open_tables(spark, source)
    users = aggregate_by_participant(
        named_exposures(tables).where(VALID_ARM_PREDICATE), "experiment_name"
    )
    customers = tables["dim_customer"].selectExpr(
        "customer_id AS user_id", *SEGMENT_ATTRIBUTES
    )
    segments = unpivot_attributes(users.join(customers, "user_id"), SEGMENT_ATTRIBUTES)
    rates = segments.groupBy("experiment_name", "attribute", "segment").agg(
        *(expr(f"count_if({arm}_rows > 0) AS {arm}_users") for arm in ARMS),
        *_arm_rate_columns(),
    )
    return rates.selectExpr("*", "treatment_rate - control_rate AS lift")
