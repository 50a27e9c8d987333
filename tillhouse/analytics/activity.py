"""Customer activity reports: cohort retention, monthly flows and rolling active counts.

Sales are pre-aggregated to one row per customer and day or month. This bounds each customer's window
partition by the number of periods, even for a skewed key that accounts for a third of all sales.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillhouse.analytics.revenue import daily_totals
from tillhouse.functions.dates import calendar_month_diff
from tillhouse.functions.numbers import ratio, total
from tillhouse.operators.frames import date_spine, join_calendar
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Source, Tables, open_tables

ROLLING_WINDOW_DAYS = (1, 7, 28)


def _monthly_customer_revenue(tables: Tables) -> DataFrame:
    grouped = join_calendar(tables["fact_sales"]).groupBy(
        "customer_id", expr("trunc(full_date, 'MM') AS sale_month")
    )
    return grouped.agg(expr("sum(revenue) AS revenue"))


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly retention and revenue for each cohort, defined by month of first purchase."""
    monthly_revenue = _monthly_customer_revenue(open_tables(spark, source))
    cohort_activity = (
        monthly_revenue.selectExpr(
            "*", "min(sale_month) OVER (PARTITION BY customer_id) AS cohort_month"
        )
        .groupBy(
            "cohort_month",
            expr(
                f"{calendar_month_diff('cohort_month', 'sale_month')} AS months_since"
            ),
        )
        .agg(
            expr("count(*) AS active_customers"),
            expr(f"{total('revenue')} AS total_revenue"),
        )
    )
    # The whole cohort is active in its first month, so the maximum active count is the cohort size.
    cohort_size = "max(active_customers) OVER (PARTITION BY cohort_month)"
    return cohort_activity.selectExpr(
        "cohort_month",
        "months_since",
        f"{cohort_size} AS cohort_size",
        "active_customers",
        f"{ratio('active_customers', cohort_size)} AS retention",
        "total_revenue",
    )


def monthly_customer_flows(spark: SparkSession, source: Source) -> DataFrame:
    """Count new, retained, returning and lapsed (active last month but not this month) customers per month."""
    customer_window = "OVER (PARTITION BY customer_id ORDER BY sale_month)"
    monthly_activity = _monthly_customer_revenue(open_tables(spark, source)).selectExpr(
        "sale_month",
        f"lag(sale_month) {customer_window} = add_months(sale_month, -1) AS came_last_month",
        f"lead(sale_month) {customer_window} <=> add_months(sale_month, 1) AS comes_next_month",
    )
    flows = materialize(
        monthly_activity.groupBy("sale_month").agg(
            expr("count(*) AS active_customers"),
            expr("count_if(came_last_month IS NULL) AS new_customers"),
            expr("count_if(came_last_month) AS retained_customers"),
            expr("count_if(NOT came_last_month) AS returning_customers"),
            expr("count_if(NOT comes_next_month) AS leaving"),
        )
    )
    lapsed = flows.selectExpr(
        "add_months(sale_month, 1) AS sale_month", "leaving AS lapsed_customers"
    )
    months = date_spine(flows, "sale_month", "MONTH")
    return (
        months.join(flows.drop("leaving"), "sale_month", "left")
        .join(lapsed, "sale_month", "left")
        .fillna(0)
    )


def rolling_active_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Return exact distinct buyer counts over trailing 1, 7 and 28 days, and 28-day revenue, for each day.

    Each customer is counted only through their latest purchase as of a given day. This turns distinct
    counts into sums, so only totals by date and days to next purchase are exploded across the window.
    """
    max_days = max(ROLLING_WINDOW_DAYS)
    next_purchase = "lead(full_date) OVER (PARTITION BY customer_id ORDER BY full_date)"
    gap_totals = materialize(
        daily_totals(open_tables(spark, source), "customer_id")
        .selectExpr(
            "*", f"least(datediff({next_purchase}, full_date), {max_days}) AS gap"
        )
        .groupBy("full_date", "gap")
        .agg(expr("count(*) AS buyers"), expr(f"{total('total_revenue')} AS revenue"))
    )
    exploded = gap_totals.selectExpr(
        "*", f"explode(sequence(0, {max_days - 1})) AS age"
    )
    daily_contributions = exploded.withColumn(
        "full_date", expr("date_add(full_date, age)")
    )
    rolling_totals = daily_contributions.groupBy("full_date").agg(
        *(
            expr(f"sum(IF(age < least(gap, {days}), buyers, 0)) AS buyers_{days}d")
            for days in ROLLING_WINDOW_DAYS
        ),
        expr(f"{total('revenue')} AS revenue_{max_days}d"),
    )
    return (
        date_spine(gap_totals, "full_date", "DAY")
        .join(rolling_totals, "full_date", "left")
        .fillna(0)
    )
