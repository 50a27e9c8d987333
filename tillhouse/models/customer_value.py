"""Prediction of each buyer's revenue over the next six months."""

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillhouse.functions.numbers import total
from tillhouse.operators.frames import join_calendar
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Source, open_tables

_HORIZON_MONTHS = 6

# Half-lives of the three exponentially decayed sales count features.
_HALF_LIFE_DAYS = {"recent_sales": 30, "seasonal_sales": 120, "lasting_sales": 480}

# Prior weight, in sales, used to shrink a customer's average sale value towards the global mean.
_PRIOR_SALES = 10


def customer_value_prediction(
    spark: SparkSession, source: Source, as_of: date = date(2024, 7, 1)
) -> DataFrame:
    """Predict each buyer's revenue for the six months from ``as_of``, using earlier sales only.

    A linear regression, trained on snapshots from six and twelve months earlier, predicts the number of sales
    from time-decayed sales counts. That number is multiplied by the customer's smoothed average sale value.
    The result also includes revenue for the previous six months and actual revenue where available.
    """
    customers = materialize(
        _aggregate_sales_history(
            join_calendar(open_tables(spark, source)["fact_sales"]), as_of
        )
    )
    training_data = customers.selectExpr(
        "inline(array(half_year_ago, year_ago))"
    ).where("sales > 0")
    # Use a geometric mean so that a few outlier sales don't inflate every prediction.
    global_mean = customers.selectExpr("expm1(avg(log1p(spent / now.sales)))").scalar()
    smoothed_value = (
        f"(spent + {_PRIOR_SALES} * typical) / (now.sales + {_PRIOR_SALES})"
    )
    return customers.withColumn("typical", global_mean).selectExpr(
        "customer_id",
        "previous_revenue",
        "actual_revenue",
        f"round(greatest({_expected_sales_expr(training_data)}, 0) * {smoothed_value}, 2) AS predicted_revenue",
    )


def _aggregate_sales_history(sales: DataFrame, as_of: date) -> DataFrame:
    """Aggregate each customer's revenue totals and feature snapshots (current, 6 and 12 months ago) in one pass."""

    def period_start(period_offset: int) -> str:
        return f"add_months(DATE '{as_of}', {period_offset * _HORIZON_MONTHS})"

    def in_period(period_offset: int) -> str:
        return f"full_date >= {period_start(period_offset)} AND full_date < {period_start(period_offset + 1)}"

    def sum_revenue(predicate: str) -> str:
        return total(f"IF({predicate}, revenue, NULL)")

    def snapshot_expr(period_offset: int) -> str:
        age = f"datediff({period_start(period_offset)}, full_date)"
        decayed_counts = [
            f"sum(IF({age} > 0, pow(0.5, {age} / {days}), 0)) AS {name}"
            for name, days in _HALF_LIFE_DAYS.items()
        ]
        return f"struct(count_if({age} > 0) AS sales, {', '.join(decayed_counts)}, count_if({in_period(period_offset)}) AS label)"

    histories = sales.groupBy("customer_id").agg(
        expr(f"{sum_revenue(in_period(-1))} AS previous_revenue"),
        expr(f"{sum_revenue(in_period(0))} AS actual_revenue"),
        expr(
            f"greatest(double({sum_revenue(f'full_date < {period_start(0)}')}), 0) AS spent"
        ),
        expr(f"{snapshot_expr(0)} AS now"),
        expr(f"{snapshot_expr(-1)} AS half_year_ago"),
        expr(f"{snapshot_expr(-2)} AS year_ago"),
    )
    return histories.where("now.sales > 0")


def _expected_sales_expr(training_data: DataFrame) -> str:
    """Fit the regression and return a SQL expression that predicts the sales count from the ``now`` snapshot."""
    if training_data.where("label > 0").isEmpty():
        # No positive labels to train on. At a constant sales rate, this count approximates six months of sales.
        return "now.seasonal_sales"
    # Omitting the intercept lets the model scale to accounts of any size, and the weights keep the largest
    # accounts from dominating the fit.
    weighted = training_data.selectExpr(
        "*", f"pow(sales + {_PRIOR_SALES}, -2) AS weight"
    )
    assembler = VectorAssembler(inputCols=list(_HALF_LIFE_DAYS), outputCol="features")
    estimator = LinearRegression(
        weightCol="weight", fitIntercept=False, solver="normal"
    )
    coefficients = estimator.fit(assembler.transform(weighted)).coefficients
    return " + ".join(
        f"{float(coefficient)}D * now.{name}"
        for coefficient, name in zip(coefficients, _HALF_LIFE_DAYS)
    )
