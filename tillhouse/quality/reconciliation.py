"""Reconciliation checks for sales amounts, duplicate sales and churn data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillhouse.feeds import SALES
from tillhouse.functions.numbers import to_money
from tillhouse.functions.text import parse
from tillhouse.operators.validation import get_valid_rows
from tillhouse.schema import FACT_SALES, MONEY, MONEY_TOTAL
from tillhouse.sources.tables import Source, open_tables


def sales_amount_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile staged revenue with quantity * price, and profit with revenue - cost, by month and channel."""
    sales = get_valid_rows(open_tables(spark, source)[SALES.table], SALES)
    differences = sales.selectExpr(
        "trunc(order_date, 'MM') AS order_month",
        "channel",
        f"revenue - quantity * {parse('unit_price', MONEY)} AS revenue_gap",
        "gross_profit - (revenue - cost) AS profit_gap",
    )
    return differences.groupBy("order_month", "channel").agg(
        expr("count(*) AS num_sales"),
        expr("count_if(revenue_gap IS NULL) AS unpriced"),
        expr("count_if(revenue_gap <> 0) AS revenue_mismatches"),
        expr("CAST(coalesce(sum(revenue_gap), 0) AS decimal(38,2)) AS revenue_gap"),
        expr("count_if(profit_gap IS NULL) AS uncosted"),
        expr("count_if(profit_gap <> 0) AS profit_mismatches"),
        expr("CAST(coalesce(sum(profit_gap), 0) AS decimal(38,2)) AS profit_gap"),
    )


def churn_spend_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each customer's spend and order count from the customer system with ``fact_sales``."""
    tables = open_tables(spark, source)
    reported = tables["fact_churn"].selectExpr(
        "customer_id", "num_orders AS reported_orders", "total_spend AS reported_spend"
    )
    actual = (
        tables["fact_sales"]
        .groupBy("customer_id")
        .agg(expr("count(*) AS orders"), expr("sum(revenue) AS spend"))
    )
    comparison = reported.join(actual, "customer_id", "full").selectExpr(
        *reported.columns,
        "coalesce(orders, 0) AS actual_orders",
        f"{to_money('spend')} AS actual_spend",
    )
    return comparison.selectExpr(
        "*",
        f"CAST(reported_spend - actual_spend AS {MONEY_TOTAL}) AS spend_gap",
        """CASE WHEN reported_orders IS NULL THEN 'no_profile'
                WHEN reported_orders = actual_orders AND reported_spend = actual_spend THEN 'match'
                WHEN actual_orders = 0 THEN 'no_sales'
                ELSE 'differs' END AS status""",
    )


def repeated_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate sales that differ only in ``sale_id``, e.g. because a file was loaded twice.

    Returns one row per duplicate group, with the first loaded id and the excess revenue. Sales from different
    orders are never duplicates. Without an ``order_id``, a duplicate may be a legitimate repeat purchase on the
    same day, so the ``finding`` is ``suspected`` instead of ``confirmed``.
    """
    sales = open_tables(spark, source)["fact_sales"]
    if "order_id" not in sales.columns:
        sales = sales.selectExpr("*", "string(NULL) AS order_id")
    grouped = sales.groupBy(
        "order_id",
        *(column for column in FACT_SALES.columns if column != FACT_SALES.key),
    )
    duplicates = grouped.agg(
        expr("min(sale_id) AS first_sale_id"), expr("count(*) AS copies")
    ).where("copies > 1")
    return duplicates.selectExpr(
        "first_sale_id",
        "order_id",
        "customer_id",
        "product_id",
        "date_key",
        "copies",
        f"{to_money('revenue * (copies - 1)')} AS surplus_revenue",
        "IF(order_id IS NULL, 'suspected', 'confirmed') AS finding",
    )


def churn_state_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Return customers whose churn status differs between the dimension and the fact, classified by ``finding``.

    Loads set both from the same flag, so every mismatch indicates a missed update. A missing fact row is treated
    as not churned.
    """
    tables = open_tables(spark, source)
    joined = tables["dim_customer"].join(tables["fact_churn"], "customer_id", "full")
    return joined.where("NOT is_churned <=> coalesce(churn_flag, false)").selectExpr(
        "customer_id",
        "is_churned",
        "churn_flag",
        "churn_date",
        "total_spend",
        """CASE WHEN is_churned IS NULL THEN 'not_in_dimension'
                WHEN churn_flag IS NULL THEN 'not_in_fact'
                WHEN churn_flag THEN 'churned_in_fact_only'
                ELSE 'churned_in_dimension_only' END AS finding""",
    )
