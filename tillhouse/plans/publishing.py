"""Publish reports, extracts and summaries for downstream warehouse consumers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillhouse.analytics.churn import churn_by_membership
from tillhouse.analytics.experiments import ab_conversion
from tillhouse.analytics.measures import with_attributes
from tillhouse.analytics.revenue import (
    daily_totals,
    monthly_channel_revenue,
    roll_up,
    sales_totals,
    top_products,
)
from tillhouse.feeds import SALES
from tillhouse.functions.dates import from_date_key
from tillhouse.functions.numbers import to_money
from tillhouse.operators.deliveries import inherit_delivery_log, register_new_rows
from tillhouse.operators.frames import union_all
from tillhouse.operators.merge import merge_into
from tillhouse.operators.validation import get_valid_rows
from tillhouse.sources.scratch import materialize
from tillhouse.sources.store import Folder, TableStore
from tillhouse.sources.tables import Source, open_tables

MONTHLY_SUMMARY = "monthly_summary"

# Maps each standard report to the column that counts its underlying fact rows.
_STANDARD_REPORTS = {
    monthly_channel_revenue: "sales_count",
    churn_by_membership: "customer_count",
    top_products: "sales_count",
    ab_conversion: "test_users",
}


def publish_analytics_reports(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Publish the four standard reports from a single warehouse snapshot, overwriting previous versions.

    Each report is written to its own directory, with files in the report's sort order. Returns each report's
    row count and the number of fact rows it covers.
    """
    tables = open_tables(spark, source)
    store = TableStore(spark, target)
    store.replace_all(
        {report.__name__: report(spark, tables) for report in _STANDARD_REPORTS}
    )
    store.publish()
    return union_all(
        store.read(report.__name__).selectExpr(
            f"'{report.__name__}' AS report",
            "count(*) AS report_rows",
            f"coalesce(sum({count_col}), 0) AS facts_covered",
        )
        for report, count_col in _STANDARD_REPORTS.items()
    )


def export_sales_star(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Publish ``sales_star``: sales denormalized with their dimension attributes, partitioned by ``sale_month``.

    Sales with invalid foreign keys are retained, with null attributes and 'unknown' for an unresolved month.
    """
    customer_cols = ["region", "income_band", "membership_status"]
    product_cols = ["category", "product_name"]
    sales = with_attributes(
        open_tables(spark, source),
        "fact_sales",
        [*customer_cols, *product_cols, "channel_name"],
    )
    denormalized = sales.selectExpr(
        "sale_id",
        f"{from_date_key('date_key')} AS full_date",
        "coalesce(date_format(full_date, 'yyyy-MM'), 'unknown') AS sale_month",
        "customer_id",
        *customer_cols,
        "product_id",
        *product_cols,
        "channel_name",
        "quantity",
        "revenue",
        "cogs",
        "gross_profit",
    )
    store = TableStore(spark, target)
    written = store.replace("sales_star", denormalized, partition_by="sale_month")
    store.publish()
    return written


def restate_monthly_revenue(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Merge staged sales, including late-arriving ones, into the monthly summary and return the changes per month.

    The summary is built from the sales fact table only if ``target`` has none yet. Later runs rewrite only the
    partitions with new sales, and skip rows already loaded into the summary or the fact table.
    """
    tables = open_tables(spark, source)
    store = TableStore(spark, target)
    if MONTHLY_SUMMARY not in store:
        summary = roll_up(daily_totals(tables), "trunc(full_date, 'MM') AS sale_month")
        store.replace(MONTHLY_SUMMARY, summary, partition_by="sale_month")
        inherit_delivery_log(store, MONTHLY_SUMMARY, tables, made_from="fact_sales")
        store.publish()
    before = store.read(MONTHLY_SUMMARY).selectExpr(
        "sale_month", "sales_count AS orders", "total_revenue AS revenue"
    )

    staged = register_new_rows(store, MONTHLY_SUMMARY, tables[SALES.table])
    if staged is not None:
        sales = get_valid_rows(staged, SALES).withColumn(
            "sale_month", expr("trunc(order_date, 'MM')")
        )
        monthly_deltas = materialize(sales_totals(sales, "sale_month"))
        merge_into(
            store,
            MONTHLY_SUMMARY,
            monthly_deltas,
            "sale_month",
            lambda df: roll_up(df, "sale_month"),
        )
        store.publish()

    comparison = store.read(MONTHLY_SUMMARY).join(before, "sale_month", "left")
    return comparison.selectExpr(
        "sale_month",
        "coalesce(orders, 0) AS orders_before",
        f"{to_money('revenue')} AS revenue_before",
        "sales_count - orders_before AS orders_added",
        f"{to_money('total_revenue - revenue_before')} AS revenue_added",
        "total_revenue AS revenue_after",
        "CASE WHEN orders_before = 0 THEN 'new' WHEN orders_added = 0 THEN 'unchanged' ELSE 'restated' END AS status",
    )
