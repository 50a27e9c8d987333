"""Downstream impact of experiments: sales attribution and churn guardrail metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillhouse.analytics.experiments import (
    ARM_KEYS,
    VALID_ARM_PREDICATE,
    named_exposures,
)
from tillhouse.analytics.revenue import daily_totals, sales_totals
from tillhouse.functions.numbers import ratio, total
from tillhouse.operators.frames import join_calendar
from tillhouse.sources.tables import Source, open_tables


def ab_churn_guardrail(spark: SparkSession, source: Source) -> DataFrame:
    """Return churn and total sales per arm, to detect treatments that convert but hurt retention or revenue."""
    tables = open_tables(spark, source)
    users = (
        named_exposures(tables)
        .where(VALID_ARM_PREDICATE)
        .selectExpr(*ARM_KEYS, "user_id AS customer_id")
        .distinct()
    )
    enriched_users = users.join(tables["fact_churn"], "customer_id", "left").join(
        sales_totals(tables["fact_sales"], "customer_id"), "customer_id", "left"
    )
    return enriched_users.groupBy(*ARM_KEYS).agg(
        expr("count(*) AS test_users"),
        expr("count(churn_flag) AS profiled_users"),
        expr("count_if(churn_flag) AS churned_users"),
        expr(f"{ratio('count_if(churn_flag)', 'count(churn_flag)')} AS churn_rate"),
        expr(f"{total('total_revenue')} AS sales_revenue"),
        expr(f"{ratio(total('total_revenue'), 'count(*)')} AS revenue_per_user"),
    )


def ab_sales_attribution(
    spark: SparkSession, source: Source, window_days: int = 30
) -> DataFrame:
    """Attribute each sale to the buyer's latest conversion within a ``window_days`` lookback, if any.

    This is an as-of join: sales and conversions are each aggregated to one row per customer and day,
    then unioned, and the latest conversion is forward-filled. This avoids a many-to-many join and limits
    each customer's window partition to two rows per calendar day.
    """
    tables = open_tables(spark, source)
    conversions = (
        join_calendar(named_exposures(tables).where("converted"))
        .groupBy(expr("user_id AS customer_id"), "full_date")
        .agg(
            expr(
                "max(struct(full_date, ab_test_id, experiment_name, group_name)) AS conversion"
            )
        )
    )
    timeline = daily_totals(tables, "customer_id").unionByName(
        conversions, allowMissingColumns=True
    )
    latest_conversion = (
        "max(conversion) OVER (PARTITION BY customer_id ORDER BY full_date)"
    )
    sales = timeline.selectExpr("*", f"{latest_conversion} AS latest").where(
        "sales_count IS NOT NULL"
    )
    within_lookback = f"datediff(full_date, latest.full_date) <= {window_days}"
    return sales.groupBy(
        *(
            expr(f"IF({within_lookback}, latest.{key}, NULL) AS {key}")
            for key in ARM_KEYS
        )
    ).agg(
        expr("sum(sales_count) AS num_sales"),
        expr("count(DISTINCT customer_id) AS buyers"),
        expr(f"{total('total_revenue')} AS total_revenue"),
        expr(f"{total('total_profit')} AS total_profit"),
    )
