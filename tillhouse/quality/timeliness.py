"""Ingestion lag and daily volume anomaly checks for sales."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillhouse.analytics.revenue import daily_totals
from tillhouse.feeds import SALES
from tillhouse.functions.numbers import ratio, total
from tillhouse.operators.frames import date_spine
from tillhouse.operators.validation import get_valid_rows
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Source, open_tables

_NEIGHBOUR_WEEKS = 4

# An anomaly must differ from its baseline by more than both this many Poisson standard deviations and this fraction.
_UNUSUAL_DEVIATIONS, _UNUSUAL_SHARE = 4, 0.5


def sales_delivery_lag(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distribution of order-to-load lag in days per channel, with the cumulative share of sales loaded.

    Use this to decide how long to wait for late-arriving data before closing a day or month.
    """
    sales = get_valid_rows(open_tables(spark, source)[SALES.table], SALES)
    lags = sales.groupBy(
        "channel", expr("datediff(date(loaded_at), order_date) AS lag_days")
    ).agg(expr("count(*) AS num_sales"), expr(f"{total('revenue')} AS total_revenue"))
    running_total = "sum(num_sales) OVER (PARTITION BY channel ORDER BY lag_days)"
    return lags.selectExpr(
        "*",
        f"{ratio(running_total, 'sum(num_sales) OVER (PARTITION BY channel)')} AS share_arrived",
    )


def unusual_sales_days(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Find days with anomalous sales volume, which may indicate a missing or duplicate load.

    A day's baseline is the median for its weekday over a centred window of four weeks on each side. The check ends
    at the last sale or, if ``as_of`` is given, the day before ``as_of``. Days after the last sale use a
    forward-filled baseline, so a stalled feed is reported as ``missing`` however long ago it stopped.
    """
    counts = materialize(
        daily_totals(open_tables(spark, source)).selectExpr(
            "full_date", "sales_count AS num_sales"
        )
    )
    days = (
        date_spine(counts, "full_date", "DAY")
        .join(counts, "full_date", "left")
        .fillna(0)
    )
    window = f"""PARTITION BY weekday(full_date) ORDER BY full_date
                     ROWS BETWEEN {_NEIGHBOUR_WEEKS} PRECEDING AND {_NEIGHBOUR_WEEKS} FOLLOWING"""
    baselines = days.selectExpr(
        "*", f"sort_array(collect_list(num_sales) OVER ({window})) AS around"
    ).selectExpr(
        "full_date",
        "num_sales",
        "(around[int((size(around) - 1) DIV 2)] + around[int(size(around) DIV 2)]) / 2 AS usual_sales",
        "CASE WHEN num_sales = 0 THEN 'missing' WHEN num_sales < usual_sales THEN 'low' ELSE 'high' END AS finding",
    )
    if as_of:
        baselines = baselines.unionByName(
            _trailing_days_without_sales(baselines, as_of)
        ).where(f"full_date < DATE '{as_of}'")
    tolerance = f"greatest({_UNUSUAL_DEVIATIONS} * sqrt(usual_sales + 1), {_UNUSUAL_SHARE} * usual_sales)"
    return baselines.where(f"abs(num_sales - usual_sales) > {tolerance}")


def _trailing_days_without_sales(baselines: DataFrame, as_of: date) -> DataFrame:
    """Generate the days after the last sale, forward-filling the latest baseline for each weekday."""
    latest = baselines.groupBy(expr("weekday(full_date)")).agg(
        expr("max(struct(full_date, usual_sales)) AS last")
    )
    return latest.where(f"last.full_date + 7 < DATE '{as_of}'").selectExpr(
        f"explode(sequence(last.full_date + 7, DATE '{as_of}', INTERVAL 7 DAYS)) AS full_date",
        "0L AS num_sales",
        "last.usual_sales",
        "'missing' AS finding",
    )
