"""Churn analysis: rates by segment, trends, revenue impact and survival curves."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import array, col, count_if, expr, lit, product, struct

from tillhouse.analytics.measures import (
    Selection,
    measure_columns,
    slicer_values,
    summarize,
    with_attributes,
)
from tillhouse.functions.dates import from_date_key, calendar_month_diff
from tillhouse.functions.numbers import fraction_sort_key, ratio, rounded_ratio, total
from tillhouse.operators.frames import unpivot_attributes, join_calendar
from tillhouse.operators.joins import join_dimension
from tillhouse.schema import MONEY, SEGMENT_ATTRIBUTES
from tillhouse.sources.store import Folder, TableStore
from tillhouse.sources.tables import Source, Tables, open_tables

RATE_MEASURES = ("total_customers", "churned_customers", "churn_rate")
CARD_MEASURES = (
    "total_customers",
    "churned_customers",
    "active_customers",
    "churn_rate",
)

# Bin edges for spend and engagement; a value equal to an edge falls in the upper bin.
INFLUENCER_BIN_EDGES = {
    "total_spend": (100, 500, 2000),
    "engagement_score": (25, 50, 75),
}

# Default dashboard selections: no filter, each slicer alone, and all slicers combined.
_SLICERS = {
    "region": {"regions": ("Harrowmere", "Upper Tarn")},
    "membership": {"memberships": ("Standard",)},
    "income": {"income_bands": ("Low", "Medium")},
    "dates": {"first_day": date(2024, 1, 1), "last_day": date(2024, 6, 30)},
}
SAVED_SELECTIONS = {
    "none": Selection(),
    **{name: Selection(**slicer) for name, slicer in _SLICERS.items()},
    "combined": Selection(
        **{key: value for slicer in _SLICERS.values() for key, value in slicer.items()}
    ),
}


def join_customer_profiles(tables: Tables) -> DataFrame:
    """Inner join the churn fact table to the customer dimension."""
    return tables["fact_churn"].join(tables["dim_customer"], "customer_id")


def with_churned_revenue(tables: Tables) -> DataFrame:
    """Return each customer's churn flag and ``lost_revenue``: their total revenue if churned, otherwise null."""
    customer_revenue = (
        tables["fact_sales"].groupBy("customer_id").agg(expr("sum(revenue) AS bought"))
    )
    customers = tables["fact_churn"].join(customer_revenue, "customer_id", "left")
    return customers.selectExpr(
        "customer_id", "churn_flag", "IF(churn_flag, bought, NULL) AS lost_revenue"
    )


def churn_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Return the headline KPIs: total, churned and active customers, churn rate and churned revenue."""
    customers = with_churned_revenue(open_tables(spark, source))
    return customers.agg(
        *measure_columns(*CARD_MEASURES),
        expr(f"{total('lost_revenue')} AS churned_revenue"),
    )


def churn_by_membership(spark: SparkSession, source: Source) -> DataFrame:
    """Return churn rate and average spend per membership status, highest churn rate first."""
    by_membership = join_customer_profiles(open_tables(spark, source)).groupBy(
        "membership_status"
    )
    report = by_membership.agg(
        expr("count(*) AS customer_count"),
        expr(
            f"{rounded_ratio('count_if(churn_flag)', 'count(*)', 'decimal(5,4)')} AS churn_rate"
        ),
        expr(
            f"{rounded_ratio('sum(total_spend)', 'count(*)', MONEY)} AS avg_total_spend"
        ),
    )
    return report.orderBy(col("churn_rate").desc(), "membership_status")


def churn_by_region(spark: SparkSession, source: Source) -> DataFrame:
    """Return total and churned customers and churn percentage per region, highest percentage first."""
    by_region = join_customer_profiles(open_tables(spark, source)).groupBy("region")
    report = by_region.agg(
        expr("count(*) AS total_customers"),
        expr("count_if(churn_flag) AS churned"),
        expr(
            f"{rounded_ratio('100 * count_if(churn_flag)', 'count(*)', 'decimal(5,2)')} AS churn_rate_pct"
        ),
    )
    return report.orderBy(col("churn_rate_pct").desc(), "region")


def _aggregate_by_segment(tables: Tables, *measures: str) -> DataFrame:
    segments = unpivot_attributes(
        with_attributes(tables, "fact_churn", SEGMENT_ATTRIBUTES), SEGMENT_ATTRIBUTES
    )
    return segments.groupBy("attribute", "segment").agg(*measure_columns(*measures))


def churn_by_segment(spark: SparkSession, source: Source) -> DataFrame:
    """Return churn rate by region, by membership and by income band. Unknown customers get a null segment."""
    return _aggregate_by_segment(open_tables(spark, source), *RATE_MEASURES)


def segment_averages(spark: SparkSession, source: Source) -> DataFrame:
    """Return average orders, spend, satisfaction and engagement by region, membership and income band."""
    measures = ("avg_orders", "avg_spend", "avg_satisfaction", "avg_engagement")
    segments = _aggregate_by_segment(
        open_tables(spark, source), "total_customers", *measures
    )
    return segments.withColumnRenamed("total_customers", "customers")


def spend_satisfaction(spark: SparkSession, source: Source) -> DataFrame:
    """Return scatter plot data: spend, satisfaction, customer count and churn rate per region and income band."""
    measures = ["total_spend", "avg_satisfaction", "total_customers", "churn_rate"]
    points = summarize(spark, source, measures, by=["region", "income_band"])
    return points.withColumnRenamed("total_customers", "customers")


def churn_decomposition(spark: SparkSession, source: Source) -> DataFrame:
    """Return a churn rate rollup: overall, then by region, membership and income band.

    ``depth`` distinguishes the nulls in subtotal rows from the null attributes of unknown customers.
    """
    segment_counts = summarize(
        spark, source, ["total_customers", "churned_customers"], by=SEGMENT_ATTRIBUTES
    )
    rolled_up = segment_counts.rollup(*SEGMENT_ATTRIBUTES).agg(
        expr(f"{len(SEGMENT_ATTRIBUTES)} - bit_count(grouping_id()) AS depth"),
        expr("sum(total_customers) AS total_customers"),
        expr("sum(churned_customers) AS churned_customers"),
        expr(
            f"{ratio('sum(churned_customers)', 'sum(total_customers)')} AS churn_rate"
        ),
    )
    return rolled_up.selectExpr("depth", *SEGMENT_ATTRIBUTES, *RATE_MEASURES)


def sliced_churn(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    selections: Mapping[str, Selection] = SAVED_SELECTIONS,
) -> DataFrame:
    """Compute churn KPIs for every named selection in a single pass, and publish ``slicer_values``."""
    tables = open_tables(spark, source)
    store = TableStore(spark, target)
    store.replace("slicer_values", slicer_values(spark, tables))
    store.publish()

    count_structs = []
    for name, selection in selections.items():
        predicate = selection.matches("fact_churn")
        count_structs.append(
            struct(
                lit(name), count_if(predicate), count_if(predicate & col("churn_flag"))
            )
        )
    customers = with_attributes(
        tables, "fact_churn", [*SEGMENT_ATTRIBUTES, "full_date"]
    )
    counts = customers.agg(array(*count_structs).alias("cards"))
    return counts.selectExpr(
        "inline(cards) AS (selection, total_customers, churned_customers)"
    ).selectExpr(
        "*",
        "total_customers - churned_customers AS active_customers",
        f"{ratio('churned_customers', 'total_customers')} AS churn_rate",
    )


def _churn_over_time(tables: Tables, *period_exprs: str) -> DataFrame:
    churn = tables["fact_churn"]
    trend = (
        join_calendar(churn)
        .groupBy(*map(expr, period_exprs))
        .agg(*measure_columns(*RATE_MEASURES))
    )
    population_size = churn.selectExpr("double(count(*))").scalar()
    return trend.withColumn(
        "population_rate", col("churned_customers") / population_size
    ).withColumnRenamed("total_customers", "dated_customers")


def churn_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly churn, relative to both the customers dated in that month and the whole customer base.

    Active customers rarely have a date, so ``churn_rate`` stays near 1 and ``population_rate`` is the
    more informative metric.
    """
    period_exprs = (
        "date_format(full_date, 'yyyy-MM') AS year_month",
        "date_format(full_date, 'MMMM') AS month_name",
    )
    return _churn_over_time(open_tables(spark, source), *period_exprs).orderBy(
        "year_month"
    )


def churn_seasonality(spark: SparkSession, source: Source) -> DataFrame:
    """Return churn by month of the year, aggregated across all years."""
    period_exprs = (
        "smallint(month(full_date)) AS month",
        "date_format(full_date, 'MMMM') AS month_name",
    )
    return _churn_over_time(open_tables(spark, source), *period_exprs).orderBy("month")


def churned_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue at risk: the amount and share of each category's revenue from churned customers."""
    tables = open_tables(spark, source)
    sales = join_dimension(
        tables["fact_sales"],
        tables["dim_product"].select("product_id", "category"),
        "product_id",
        "left",
    )
    # Pre-aggregate to one row per customer, category and day to limit skew in the join below.
    daily_revenue = sales.groupBy(
        "customer_id", "category", expr(f"{from_date_key('date_key')} AS sold_on")
    ).agg(expr("sum(revenue) AS revenue"))
    churned = tables["fact_churn"].where("churn_flag")
    by_buyer = daily_revenue.join(churned, "customer_id", "left").groupBy(
        "customer_id", "category", "churn_flag"
    )
    buyer_revenue = by_buyer.agg(
        expr("sum(revenue) AS revenue"),
        expr("sum(IF(sold_on > churn_date, revenue, NULL)) AS afterwards"),
    )
    category_totals = buyer_revenue.groupBy("category").agg(
        expr(f"{total('revenue')} AS total_revenue"),
        expr("count(churn_flag) AS churned_buyers"),
        expr(f"{total('IF(churn_flag, revenue, NULL)')} AS churned_revenue"),
        expr(f"{total('afterwards')} AS revenue_after_churn"),
    )
    return category_totals.selectExpr(
        "*", f"{ratio('churned_revenue', 'total_revenue')} AS churned_share"
    )


def churn_influencers(spark: SparkSession, source: Source) -> DataFrame:
    """Rank segments, spend bins and engagement bins by their churn rate relative to all other customers."""
    bin_columns = {
        name: expr(
            f"coalesce('bin' || (1 + {' + '.join(f'int({name} >= {edge})' for edge in edges)}), 'missing')"
        )
        for name, edges in INFLUENCER_BIN_EDGES.items()
    }
    customers = join_customer_profiles(open_tables(spark, source)).withColumns(
        bin_columns
    )
    level_counts = (
        unpivot_attributes(customers, [*SEGMENT_ATTRIBUTES, *INFLUENCER_BIN_EDGES])
        .groupBy(expr("attribute AS factor"), expr("segment AS level"))
        .agg(expr("count(*) AS customers"), expr("count_if(churn_flag) AS churned"))
    )
    # The windows below run over one row per level, a few dozen in total. Each factor covers every customer.
    comparison = level_counts.selectExpr(
        "*",
        "sum(customers) OVER (PARTITION BY factor) - customers AS others",
        "sum(churned) OVER (PARTITION BY factor) - churned AS others_churned",
    ).selectExpr(
        "*",
        "CAST(churned AS decimal(12,0)) * CAST(others AS decimal(12,0)) AS above",
        "CAST(customers AS decimal(12,0)) * CAST(others_churned AS decimal(12,0)) AS below",
    )
    return comparison.selectExpr(
        "factor",
        "level",
        "customers",
        f"{ratio('churned', 'customers')} AS churn_rate",
        f"{ratio('others_churned', 'others')} AS rest_rate",
        f"{ratio('above', 'below')} AS rate_ratio",
        f"IF(below > 0, rank() OVER (ORDER BY {fraction_sort_key('above', 'below')} DESC), NULL) AS influence_rank",
    )


def churn_survival(
    spark: SparkSession, source: Source, as_of: date = date(2024, 12, 31)
) -> DataFrame:
    """Compute Kaplan-Meier survival curves by membership status over months of tenure.

    Customers who had not churned by ``as_of`` are right-censored on that date. Churned customers
    without a churn date, and customers whose end date precedes their start date, are excluded.
    """
    has_churned = f"churn_flag AND churn_date <= DATE '{as_of}'"
    event_counts = (
        join_customer_profiles(open_tables(spark, source))
        .where("NOT churn_flag OR churn_date IS NOT NULL")
        .selectExpr(
            "*",
            f"{has_churned} AS has_left",
            f"IF({has_churned}, churn_date, DATE '{as_of}') AS ended_on",
        )
        .where("ended_on >= first_seen_date")
        .groupBy(
            "membership_status",
            expr(
                f"{calendar_month_diff('first_seen_date', 'ended_on')} AS tenure_months"
            ),
        )
        .agg(
            expr("count_if(has_left) AS churned"),
            expr("count_if(NOT has_left) AS censored"),
        )
    )
    tenure_window_sql = "PARTITION BY membership_status ORDER BY tenure_months"
    risk_table = event_counts.selectExpr(
        "membership_status",
        "tenure_months",
        f"sum(churned + censored) OVER ({tenure_window_sql} DESC) AS at_risk",
        "churned",
        "censored",
    )
    cumulative_window = Window.partitionBy("membership_status").orderBy("tenure_months")
    return risk_table.withColumn(
        "survival", product(expr("1 - churned / at_risk")).over(cumulative_window)
    )
