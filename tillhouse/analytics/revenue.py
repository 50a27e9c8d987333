"""Revenue and profit by month, channel, product and category."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tillhouse.functions.dates import date_key_between
from tillhouse.functions.numbers import to_money, ratio, rounded_ratio, total
from tillhouse.operators.frames import join_calendar
from tillhouse.operators.joins import join_dimension
from tillhouse.schema import MONEY
from tillhouse.sources.literals import calendar
from tillhouse.sources.scratch import materialize
from tillhouse.sources.store import Folder, TableStore
from tillhouse.sources.tables import Source, Tables, open_tables


def sales_totals(sales: DataFrame, *keys: str) -> DataFrame:
    """Aggregate sales by ``keys`` into ``sales_count``, ``total_revenue`` and ``total_profit``."""
    return sales.groupBy(*keys).agg(
        expr("count(*) AS sales_count"),
        expr("sum(revenue) AS total_revenue"),
        expr("sum(gross_profit) AS total_profit"),
    )


def roll_up(totals: DataFrame, *keys: str) -> DataFrame:
    """Re-aggregate :func:`sales_totals` to a coarser grain. ``keys`` are SQL expressions."""
    return totals.groupBy(*map(expr, keys)).agg(
        expr("sum(sales_count) AS sales_count"),
        expr(f"{total('total_revenue')} AS total_revenue"),
        expr(f"{total('total_profit')} AS total_profit"),
    )


def daily_totals(tables: Tables, *keys: str) -> DataFrame:
    """Compute :func:`sales_totals` per ``full_date`` and ``keys``, joining the calendar after aggregation."""
    return join_calendar(sales_totals(tables["fact_sales"], "date_key", *keys))


def daily_category_totals(tables: Tables) -> DataFrame:
    """Compute :func:`sales_totals` for known products per calendar ``full_date`` and ``category``."""
    sales_in_range = tables["fact_sales"].where(date_key_between("date_key"))
    sales = join_dimension(
        sales_in_range,
        tables["dim_product"].select("product_id", "category"),
        "product_id",
    )
    return join_calendar(sales_totals(sales, "date_key", "category"))


def monthly_channel_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Compute sales count, revenue, profit and average order value per month and known channel."""
    tables = open_tables(spark, source)
    monthly = roll_up(
        daily_totals(tables, "channel_id").join(tables["dim_channel"], "channel_id"),
        "smallint(year(full_date)) AS year",
        "smallint(month(full_date)) AS month",
        "date_format(full_date, 'MMMM') AS month_name",
        "channel_name",
    )
    avg_order_value = rounded_ratio("total_revenue", "sales_count", MONEY)
    return monthly.selectExpr("*", f"{avg_order_value} AS avg_order_value").orderBy(
        "year", "month", "channel_name"
    )


def monthly_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Compute order count, revenue and gross profit for each month with sales."""
    monthly = roll_up(
        daily_totals(open_tables(spark, source)),
        "smallint(year(full_date)) AS year",
        "smallint(month(full_date)) AS month",
    )
    return monthly.toDF(
        "year", "month", "num_orders", "total_revenue", "total_gross_profit"
    ).orderBy("year", "month")


def channel_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Compute total and average revenue per known channel, sorted by total revenue descending."""
    tables = open_tables(spark, source)
    channel_totals = sales_totals(tables["fact_sales"], "channel_id").join(
        tables["dim_channel"], "channel_id"
    )
    report = roll_up(channel_totals, "channel_name").selectExpr(
        "channel_name",
        "sales_count AS num_sales",
        "total_revenue",
        f"{rounded_ratio('total_revenue', 'sales_count', MONEY)} AS avg_order_revenue",
    )
    return report.orderBy(col("total_revenue").desc(), "channel_name")


def top_products(spark: SparkSession, source: Source, count: int = 15) -> DataFrame:
    """Return the top products by revenue, combining IDs that share a category and name."""
    tables = open_tables(spark, source)
    totals_by_id = sales_totals(tables["fact_sales"], "product_id").join(
        tables["dim_product"], "product_id"
    )
    totals_by_name = roll_up(totals_by_id, "category", "product_name")
    return totals_by_name.orderBy(
        col("total_revenue").desc(), "category", "product_name"
    ).limit(count)


def calendar_daily_sales(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Publish the date dimension and return it with daily sales totals, including days with no sales."""
    store = TableStore(spark, target)
    dim_date = store.replace("dim_date", calendar(spark))
    store.publish()
    sales = sales_totals(
        open_tables(spark, source)["fact_sales"].where(date_key_between("date_key")),
        "date_key",
    )
    return dim_date.join(sales, "date_key", "left").selectExpr(
        *dim_date.columns,
        "coalesce(sales_count, 0) AS num_sales",
        f"{to_money('total_revenue')} AS total_revenue",
    )


def retail_kpi_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Compute revenue, margin, YTD revenue, MoM and YoY growth, and rank per category and month.

    Months without sales are zero-filled, so that ``lag`` offsets always correspond to calendar months.
    """
    daily = daily_category_totals(open_tables(spark, source))
    monthly = materialize(
        roll_up(daily, "category", "trunc(full_date, 'MM') AS sale_month")
    )

    months = monthly.selectExpr(
        "sequence(min(sale_month), max(sale_month), INTERVAL 1 MONTH)"
    ).scalar()
    categories = monthly.select("category").distinct().withColumn("months", months)
    spine = categories.selectExpr("category", "explode(months) AS sale_month")
    filled = spine.join(monthly, ["category", "sale_month"], "left").withColumn(
        "revenue", expr(to_money("total_revenue"))
    )

    def build_growth_expr(lag_months: int) -> str:
        prior_revenue = f"lag(revenue, {lag_months}) OVER (PARTITION BY category ORDER BY sale_month)"
        return ratio(f"revenue - {prior_revenue}", prior_revenue)

    year_to_date = "sum(revenue) OVER (PARTITION BY category, year(sale_month) ORDER BY sale_month)"
    return filled.selectExpr(
        "category",
        "sale_month",
        "revenue",
        f"{ratio('total_profit', 'revenue')} AS margin",
        f"{to_money(year_to_date)} AS ytd_revenue",
        f"{build_growth_expr(1)} AS mom_growth",
        f"{build_growth_expr(12)} AS yoy_growth",
        "rank() OVER (PARTITION BY sale_month ORDER BY revenue DESC) AS revenue_rank",
    )
