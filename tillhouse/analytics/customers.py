"""Customer-level reports: tenure, customer 360, RFM scores and revenue concentration."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillhouse.analytics.revenue import sales_totals
from tillhouse.functions.dates import from_date_key, calendar_month_diff
from tillhouse.functions.numbers import to_money, ratio
from tillhouse.operators.frames import join_calendar
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.ranking import with_quantile_scores, with_exclusive_prefix_sums
from tillhouse.sources.scratch import materialize
from tillhouse.sources.store import Folder, TableStore
from tillhouse.sources.tables import Source, open_tables

REPORTING_DAY = date(2025, 1, 1)

# Sort expression for each RFM score. Recency is negated so that higher is always better.
RFM_SORT_EXPRESSIONS = {
    "r_score": "-recency_days",
    "f_score": "frequency",
    "m_score": "monetary",
}
RFM_NUM_BUCKETS = 5

# Cumulative revenue percentage thresholds for ABC classes A and B.
_CLASS_A_PERCENT, _CLASS_B_PERCENT = 80, 95


def customer_tenure(
    spark: SparkSession, source: Source, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Return each customer's tenure as the number of month boundaries between ``first_seen_date`` and ``as_of``."""
    tenure_expr = calendar_month_diff("first_seen_date", f"DATE '{as_of}'")
    customers = open_tables(spark, source)["dim_customer"]
    return customers.selectExpr(
        "customer_id", "first_seen_date", f"{tenure_expr} AS tenure_months"
    )


def customer_360(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Publish one wide row per customer with their purchases, churn status and experiment history.

    Each fact table is aggregated to one row per customer before the joins, which then share one partitioning.
    """
    tables = open_tables(spark, source)
    sales = join_dimension(
        tables["fact_sales"],
        tables["dim_product"].select("product_id", "category"),
        "product_id",
        "left",
    )
    by_category = sales.selectExpr(
        "*", f"{from_date_key('date_key')} AS sold_on"
    ).groupBy("customer_id", "category")
    category_totals = by_category.agg(
        expr("count(*) AS sales"),
        expr("sum(revenue) AS revenue"),
        expr("sum(gross_profit) AS profit"),
        expr("min(sold_on) AS first_sale"),
        expr("max(sold_on) AS last_sale"),
    )
    purchase_totals = category_totals.groupBy("customer_id").agg(
        expr("sum(sales) AS sales"),
        expr("sum(revenue) AS revenue"),
        expr("sum(profit) AS profit"),
        expr("min(first_sale) AS first_sale"),
        expr("max(last_sale) AS last_sale"),
        expr(
            "min(struct(-revenue, category)) FILTER (WHERE category IS NOT NULL) AS best"
        ),
    )
    by_user = tables["fact_ab_test"].groupBy(expr("user_id AS customer_id"))
    ab_counts = by_user.agg(
        expr("count(DISTINCT experiment_id) AS experiments"),
        expr("count_if(converted) AS conversions"),
    )

    customers = tables["dim_customer"]
    for facts in (purchase_totals, tables["fact_churn"], ab_counts):
        customers = customers.join(facts, "customer_id", "left")
    profiles = customers.selectExpr(
        "customer_id",
        "region",
        "membership_status",
        "coalesce(sales, 0) AS num_sales",
        f"{to_money('revenue')} AS total_revenue",
        f"{to_money('profit')} AS total_profit",
        "first_sale",
        "last_sale",
        "best.category AS top_category",
        "churn_flag",
        "engagement_score",
        "coalesce(experiments, 0) AS experiments",
        "coalesce(conversions, 0) AS conversions",
    )
    store = TableStore(spark, target)
    written = store.replace("customer_360", profiles)
    store.publish()
    return written


def rfm_segments(
    spark: SparkSession, source: Source, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and monetary value, using sales before ``as_of``.

    Scores are exact quintiles based on the number of customers ranked strictly lower, so ties get the same score.
    """
    sales = join_calendar(
        open_tables(spark, source)["fact_sales"], last=as_of - timedelta(days=1)
    )
    rfm_metrics = materialize(
        sales.groupBy("customer_id").agg(
            expr(f"datediff(DATE '{as_of}', max(full_date)) AS recency_days"),
            expr("count(*) AS frequency"),
            expr("sum(revenue) AS monetary"),
        )
    )
    scored = with_quantile_scores(rfm_metrics, RFM_SORT_EXPRESSIONS, RFM_NUM_BUCKETS)
    return scored.selectExpr(
        "*", f"concat({', '.join(RFM_SORT_EXPRESSIONS)}) AS segment"
    )


def customer_revenue_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Rank buyers by revenue and assign ABC classes by cumulative revenue share.

    Customers with equal revenue get the same rank, cumulative values and class.
    """
    totals = sales_totals(open_tables(spark, source)["fact_sales"], "customer_id")
    buyers = materialize(
        totals.where("total_revenue > 0").selectExpr("customer_id", "total_revenue")
    )
    histogram = buyers.groupBy("total_revenue").agg(
        expr("-total_revenue AS place"),
        expr("count(*) AS buyers"),
        expr("sum(total_revenue) AS revenue"),
    )
    prefix_sums = with_exclusive_prefix_sums(histogram, "place", ["buyers", "revenue"])
    pareto_curve = prefix_sums.withColumn(
        "whole", buyers.selectExpr("sum(total_revenue)").scalar()
    ).selectExpr(
        "total_revenue",
        "buyers_below + 1 AS revenue_rank",
        f"{to_money('revenue_below + revenue')} AS cumulative_revenue",
        f"{ratio('cumulative_revenue', 'whole')} AS cumulative_share",
        f"""CASE WHEN 100 * revenue_below < {_CLASS_A_PERCENT} * whole THEN 'A'
                 WHEN 100 * revenue_below < {_CLASS_B_PERCENT} * whole THEN 'B'
                 ELSE 'C' END AS abc_class""",
    )
    return join_dimension(
        buyers, materialize(pareto_curve), "total_revenue"
    ).selectExpr("customer_id", *pareto_curve.columns)
