"""SCD Type 2 history of the customer attributes that the dimension upsert overwrites."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillhouse.feeds import CHURN, SALES
from tillhouse.functions.numbers import to_money
from tillhouse.operators.validation import get_valid_rows
from tillhouse.sources.store import Folder, TableStore
from tillhouse.sources.tables import Source, open_tables

CUSTOMER_VERSIONS = "customer_versions"

_TRACKED_ATTRIBUTES = "struct(region, income_band, membership_status, is_churned)"
_VERSION_WINDOW = "OVER (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)"


def customer_profile_history(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Publish each customer's version history and attribute staged sales to versions by order date.

    The dimension row is the first version and has a null ``valid_from``. A delivery starts a new version if its
    rows agree on changed attributes. A sale is attributed to the version in effect at the start of its order
    date, defaulting to the first version.
    """
    tables = open_tables(spark, source)
    store = TableStore(spark, target)
    profiles = get_valid_rows(tables[CHURN.table], CHURN)
    versions = store.replace(
        CUSTOMER_VERSIONS, build_customer_versions(tables["dim_customer"], profiles)
    )
    store.publish()
    sales_totals = _sales_by_version(
        versions, get_valid_rows(tables[SALES.table], SALES)
    )
    return versions.join(sales_totals, ["customer_id", "version"]).selectExpr(
        *versions.columns,
        "coalesce(sales, 0) AS num_sales",
        f"{to_money('revenue')} AS total_revenue",
    )


def build_customer_versions(customers: DataFrame, profiles: DataFrame) -> DataFrame:
    """Build one row per customer and ``version``. Each delivery is reduced to one row per customer before windowing."""
    deliveries = profiles.withColumnRenamed("churn_flag", "is_churned").groupBy(
        "customer_id", "loaded_at"
    )
    consistent_states = deliveries.agg(
        expr(f"min({_TRACKED_ATTRIBUTES}) AS state"),
        expr(f"max({_TRACKED_ATTRIBUTES}) AS other"),
    ).where("state = other")
    initial_states = customers.selectExpr(
        "customer_id",
        "CAST(NULL AS timestamp_ntz) AS valid_from",
        f"{_TRACKED_ATTRIBUTES} AS state",
    )
    states = initial_states.union(consistent_states.drop("other")).selectExpr(
        "*", f"lag(state) {_VERSION_WINDOW} AS before"
    )
    return states.where("NOT state <=> before").selectExpr(
        "customer_id",
        f"row_number() {_VERSION_WINDOW} AS version",
        "state.*",
        "valid_from",
        f"lead(valid_from) {_VERSION_WINDOW} AS valid_to",
    )


def _sales_by_version(versions: DataFrame, sales: DataFrame) -> DataFrame:
    """Aggregate sales per customer version, unioning daily totals and versions into one timeline to avoid a range join."""
    sales_by_day = sales.groupBy(
        "customer_id", expr("CAST(order_date AS timestamp_ntz) AS valid_from")
    )
    daily_totals = sales_by_day.agg(
        expr("count(*) AS sales"), expr("sum(revenue) AS revenue")
    )
    timeline = versions.select("customer_id", "valid_from", "version").unionByName(
        daily_totals, allowMissingColumns=True
    )
    attributed = timeline.withColumn(
        "version", expr(f"coalesce(max(version) {_VERSION_WINDOW}, 1)")
    )
    return attributed.groupBy("customer_id", "version").agg(
        expr("sum(sales) AS sales"), expr("sum(revenue) AS revenue")
    )
