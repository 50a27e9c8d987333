"""Build the data extract for the churn dashboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillhouse.analytics.churn import churn_trend, with_churned_revenue
from tillhouse.analytics.measures import slicer_values
from tillhouse.functions.numbers import ratio, total
from tillhouse.operators.frames import conform_to_schema
from tillhouse.quality.checks import duplicate_check, enforce_checks
from tillhouse.schema import DIMENSIONS, WAREHOUSE_TABLES
from tillhouse.sources.store import Folder, TableStore
from tillhouse.sources.tables import Source, Tables, open_tables


def refresh_dashboard_model(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Copy the warehouse into an extract and compute the KPI cards, churn trend and slicer values from it.

    Duplicate dimension keys would fan out fact rows in joins, so they fail the refresh. Readers see the
    previous extract until the new one is published. Returns the KPI cards.
    """
    tables = open_tables(spark, source)
    store = TableStore(spark, target)
    store.start_over()
    store.replace_all(
        {
            name: conform_to_schema(tables[name], table)
            for name, table in WAREHOUSE_TABLES.items()
        }
    )
    extract = open_tables(spark, store)
    enforce_checks(
        extract, [duplicate_check(table.name, table.key) for table in DIMENSIONS]
    )
    store.replace_all(
        {
            "churn_cards": churn_cards(extract),
            "churn_trend": churn_trend(spark, extract),
            "slicer_values": slicer_values(spark, extract),
            "slicer_dates": extract["dim_date"].selectExpr("full_date"),
        }
    )
    store.publish()
    return store.read("churn_cards")


def churn_cards(tables: Tables) -> DataFrame:
    """Compute the churn KPI cards overall, by region, by membership status and by both.

    Facts with no matching customer in the dimension can't be selected by a slicer and count only in scope 'all'.
    """
    customers = tables["dim_customer"].join(
        with_churned_revenue(tables), "customer_id", "full"
    )
    segment_totals = customers.groupBy("region", "membership_status").agg(
        expr("count(churn_flag) AS customers"),
        expr("count_if(churn_flag) AS churned"),
        expr(f"{total('lost_revenue')} AS revenue"),
    )
    # Add a zero-count row so that the cube produces the overall card even for an empty warehouse.
    segment_totals = segment_totals.unionByName(
        tables.spark.sql("SELECT 0L AS customers, 0L AS churned"),
        allowMissingColumns=True,
    )
    cards = segment_totals.cube("region", "membership_status").agg(
        expr(
            "array('both', 'region', 'membership', 'all')[int(grouping_id())] AS scope"
        ),
        expr("sum(customers) AS total_customers"),
        expr("sum(churned) AS churned_customers"),
        expr("sum(customers - churned) AS active_customers"),
        expr(f"{ratio('sum(churned)', 'sum(customers)')} AS churn_rate"),
        expr(f"{total('revenue')} AS churned_revenue"),
    )
    selectable_cards = cards.where(
        "scope = 'all' OR coalesce(region, membership_status) IS NOT NULL"
    )
    return selectable_cards.selectExpr("scope", "* EXCEPT (scope)")
