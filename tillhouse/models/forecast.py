"""Daily revenue forecast per category, with actuals where available."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillhouse.analytics.revenue import daily_category_totals
from tillhouse.functions.numbers import to_money, ratio, total
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Source, open_tables

_LEVEL_WEEKS, _YEAR_WEEKS = 4, 52

# A seasonal factor estimated from this many sales is shrunk halfway towards 1.
_SHRINKAGE_PRIOR_SALES = 300

# Maximum factor by which yearly seasonality may raise or lower the recent level.
_MAX_YEARLY_FACTOR = 2


def revenue_forecast(
    spark: SparkSession, source: Source, as_of: date = date(2024, 12, 4), weeks: int = 4
) -> DataFrame:
    """Forecast each category's daily revenue for ``weeks`` weeks from ``as_of``, using earlier sales only.

    The forecast is the category's recent daily mean multiplied by a weekday factor and a yearly factor
    (the change in sales at the same time last year). Both factors use medians of sales counts across all
    categories, so they are robust to a single outlier sale or day.
    """
    daily = materialize(daily_category_totals(open_tables(spark, source)))
    history = daily.selectExpr(
        "*", f"floor(datediff(full_date, DATE '{as_of}') / 7) AS week"
    ).where("week < 0")

    recent_revenue = total(f"IF(week >= -{_LEVEL_WEEKS}, total_revenue, NULL)")
    levels = history.groupBy("category").agg(
        expr(f"greatest(double({recent_revenue}), 0) / {7 * _LEVEL_WEEKS} AS level")
    )
    forecast_days = levels.withColumn(
        "factors", _seasonal_factors(history, weeks).scalar()
    ).selectExpr(
        "*",
        f"explode(sequence(DATE '{as_of}', DATE '{as_of}' + {7 * weeks - 1})) AS full_date",
    )
    return forecast_days.join(daily, ["category", "full_date"], "left").selectExpr(
        "category",
        "full_date",
        f"{to_money('total_revenue')} AS actual_revenue",
        "level * factors[weekday(full_date)] AS forecast_revenue",
    )


def _seasonal_factors(history: DataFrame, weeks: int) -> DataFrame:
    """Return one row with an array of the factors for Monday to Sunday, each multiplied by the yearly factor."""
    weekdays = range(7)
    weekly = history.groupBy("week").agg(
        expr("sum(sales_count) AS sales"),
        *(
            expr(f"sum(IF(weekday(full_date) = {day}, sales_count, 0)) AS day{day}")
            for day in weekdays
        ),
    )

    def apply_shrinkage(factor: str, predicate: str) -> str:
        sample_size = f"sum(sales) FILTER (WHERE {predicate})"
        return f"coalesce(1 + ({factor} - 1) * {sample_size} / ({sample_size} + {_SHRINKAGE_PRIOR_SALES}), 1)"

    in_last_year = f"week >= -{_YEAR_WEEKS}"
    in_baseline = f"week + {_YEAR_WEEKS} BETWEEN -{_LEVEL_WEEKS} AND -1"
    in_horizon = f"week + {_YEAR_WEEKS} BETWEEN 0 AND {weeks - 1}"
    seasonal_ratio = ratio(
        f"median(IF({in_horizon}, sales, NULL))",
        f"median(IF({in_baseline}, sales, NULL))",
    )
    # Require history before last year's baseline, so a new shop's initial growth isn't mistaken for seasonality.
    has_enough_history = f"min(week) < -{_YEAR_WEEKS + _LEVEL_WEEKS}"
    yearly_factor = f"IF({has_enough_history}, least(greatest({apply_shrinkage(seasonal_ratio, in_baseline)}, 1 / {_MAX_YEARLY_FACTOR}), {_MAX_YEARLY_FACTOR}), 1)"
    weekday_factors = [
        apply_shrinkage(
            f"median(IF({in_last_year}, 7 * day{day} / sales, NULL))", in_last_year
        )
        for day in weekdays
    ]
    return weekly.selectExpr(
        f"array({', '.join(f'{factor} * {yearly_factor}' for factor in weekday_factors)})"
    )
