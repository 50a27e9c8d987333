"""Dashboard measures that can be computed for any grouping and slicer selection.

Filters propagate from a dimension to the facts that reference it, never in reverse. A fact row with an
orphaned foreign key is grouped under null, and is excluded when that dimension is filtered.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tillhouse.analytics.experiments import interval_margin
from tillhouse.functions.dates import CALENDAR_START, CALENDAR_END
from tillhouse.functions.numbers import ratio, total, total_or_null
from tillhouse.operators.frames import unpivot_attributes, join_calendar
from tillhouse.operators.joins import join_dimension
from tillhouse.schema import (
    DIM_CUSTOMER,
    DIM_DATE,
    FACTS,
    SEGMENT_ATTRIBUTES,
    WAREHOUSE_TABLES,
)
from tillhouse.sources.tables import Source, Tables, open_tables


def _arm_rate(arm: str) -> str:
    in_arm = f"group_name = '{arm}'"
    return ratio(
        f"count_if(converted AND {in_arm})",
        f"count(DISTINCT user_id) FILTER (WHERE {in_arm})",
    )


def _mean(column: str) -> str:
    return ratio(f"sum({column})", f"count({column})")


_LIFT = f"{_arm_rate('treatment')} - {_arm_rate('control')}"
_CONVERSION_RATE = ratio("count_if(converted)", "count(DISTINCT user_id)")
_MARGIN_OF_ERROR = interval_margin(_CONVERSION_RATE, "count(*)")
_CHURNED_SALES_MEASURES = {
    "churned_buyers": "count(DISTINCT IF(churn_flag, customer_id, NULL))",
    "churned_revenue": total("IF(churn_flag, revenue, NULL)"),
    "churned_share": ratio(total("IF(churn_flag, revenue, NULL)"), "sum(revenue)"),
}
_EXPOSURE_COUNTS = {"exposures", "conversions"}
_DATE_PARTS = {"month_start": "trunc(full_date, 'MM')"}
_UNFILTERED_CHURN_TABLE = "fact_churn_unsliced"

ADDITIVE_SALES_COLUMNS = ("quantity", "revenue", "cogs", "gross_profit")

# The churn fact has one row per customer, so its row count equals the distinct customer count.
MEASURES = {
    "fact_sales": {
        "num_sales": "coalesce(sum(num_sales), 0)",
        "buyers": "count(DISTINCT customer_id)",
        "quantity": "sum(quantity)",
        "revenue": total_or_null("revenue"),
        "cogs": total_or_null("cogs"),
        "gross_profit": total_or_null("gross_profit"),
        **_CHURNED_SALES_MEASURES,
    },
    "fact_churn": {
        "total_customers": "count(*)",
        "churned_customers": "count_if(churn_flag)",
        "active_customers": "count_if(NOT churn_flag)",
        "churn_rate": ratio("count_if(churn_flag)", "count(*)"),
        "total_spend": total_or_null("total_spend"),
        "num_orders": "sum(num_orders)",
        "avg_orders": _mean("num_orders"),
        "avg_spend": _mean("total_spend"),
        "avg_satisfaction": _mean("satisfaction_score"),
        "avg_engagement": _mean("engagement_score"),
    },
    "fact_ab_test": {
        "exposures": "count(*)",
        "test_users": "count(DISTINCT user_id)",
        "conversions": "count_if(converted)",
        "conversion_rate": _CONVERSION_RATE,
        "ci_margin": _MARGIN_OF_ERROR,
        "ci_lower": f"{_CONVERSION_RATE} - {_MARGIN_OF_ERROR}",
        "ci_upper": f"{_CONVERSION_RATE} + {_MARGIN_OF_ERROR}",
        "control_rate": _arm_rate("control"),
        "treatment_rate": _arm_rate("treatment"),
        "lift": _LIFT,
        "relative_lift": ratio(_LIFT, _arm_rate("control")),
        "test_revenue": total_or_null("revenue"),
    },
}
_FACT_BY_MEASURE = {
    name: fact for fact, measures in MEASURES.items() for name in measures
}


@dataclass(frozen=True)
class Selection:
    """Selected slicer values. None means no filter; the date range is inclusive.

    ``products`` matches exact names, and ``product_words`` matches names containing any of the given substrings.
    """

    regions: Sequence[str] | None = None
    memberships: Sequence[str] | None = None
    income_bands: Sequence[str] | None = None
    experiments: Sequence[str] | None = None
    first_day: date | None = None
    last_day: date | None = None
    channels: Sequence[str] | None = None
    categories: Sequence[str] | None = None
    products: Sequence[str] | None = None
    product_words: Sequence[str] | None = None

    @property
    def days(self) -> tuple[date, date]:
        """The selected start and end dates, clamped to the calendar range."""
        return max(self.first_day or CALENDAR_START, CALENDAR_START), min(
            self.last_day or CALENDAR_END, CALENDAR_END
        )

    def conditions(self, fact: str) -> dict[str, Column]:
        """Return a predicate per filtered attribute, limited to the dimensions that ``fact`` references."""
        selected_values = {
            "region": self.regions,
            "membership_status": self.memberships,
            "income_band": self.income_bands,
            "experiment_name": self.experiments,
            "channel_name": self.channels,
            "category": self.categories,
            "product_name": self.products,
        }
        conditions = {
            name: col(name).isin(list(values))
            for name, values in selected_values.items()
            if values is not None
        }
        if self.product_words is not None:
            contains_any_word = reduce(
                or_, map(col("product_name").contains, self.product_words), lit(False)
            )
            conditions["product_name"] = (
                conditions.get("product_name", lit(True)) & contains_any_word
            )
        if self.first_day or self.last_day:
            conditions["full_date"] = col("full_date").between(*self.days)
        dim_cols = {
            column
            for table in WAREHOUSE_TABLES[fact].foreign_keys.values()
            for column in table.columns
        }
        return {
            name: condition
            for name, condition in conditions.items()
            if name in dim_cols
        }

    def matches(self, fact: str, columns: Collection[str] | None = None) -> Column:
        """Return the combined predicate for :func:`with_attributes` rows, optionally limited to ``columns``."""
        filters = (
            condition
            for name, condition in self.conditions(fact).items()
            if columns is None or name in columns
        )
        return reduce(and_, filters, lit(True))


def measure_columns(*names: str) -> list[Column]:
    """Return the named measures as aggregate columns."""
    return [
        expr(f"{MEASURES[_FACT_BY_MEASURE[name]][name]} AS {name}") for name in names
    ]


def with_attributes(tables: Tables, fact: str, attributes: Sequence[str]) -> DataFrame:
    """Add dimension attributes to a fact table, left joining only the dimensions that provide them.

    The date dimension also provides the derived column ``month_start``.
    """
    df, table = tables[fact], WAREHOUSE_TABLES[fact]
    for key, dimension in table.foreign_keys.items():
        exprs = {name: name for name in dimension.columns} | (
            _DATE_PARTS if dimension is DIM_DATE else {}
        )
        projection = [
            f"{exprs[name]} AS {name}"
            for name in exprs
            if name in attributes and name not in df.columns
        ]
        if projection:
            dim_df = tables[dimension.name].selectExpr(
                f"{dimension.key} AS {key}", *projection
            )
            # The fact's primary key is unique, so a join on it needs no skew detection.
            df = (
                df.join(dim_df, key, "left")
                if key == table.key
                else join_dimension(df, dim_df, key, "left")
            )
    if unknown := [name for name in attributes if name not in df.columns]:
        raise ValueError(f"{fact} is not related to {', '.join(unknown)}")
    return df


def customer_totals(tables: Tables, sales: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate ``sales`` counts and sums per customer and ``by`` columns.

    Customer attributes are joined after aggregation, so even a hot key such as a walk-in account has few rows.
    """
    customer_cols = [name for name in by if name not in sales.columns]
    group_keys = dict.fromkeys(
        ["customer_id", *(name for name in by if name in sales.columns)]
    )
    totals = sales.groupBy(*group_keys).agg(
        expr("count(*) AS num_sales"), *measure_columns(*ADDITIVE_SALES_COLUMNS)
    )
    if customer_cols:
        totals = totals.join(
            tables["dim_customer"].select("customer_id", *customer_cols),
            "customer_id",
            "left",
        )
    return totals


def with_churn_flag(tables: Tables, totals: DataFrame) -> DataFrame:
    """Flag the rows of churned customers, regardless of churn date or slicer selection."""
    churn = tables[
        _UNFILTERED_CHURN_TABLE if _UNFILTERED_CHURN_TABLE in tables else "fact_churn"
    ]
    return totals.join(
        churn.where("churn_flag").select("customer_id", "churn_flag"),
        "customer_id",
        "left",
    )


def apply_selection(
    spark: SparkSession, source: Source, selection: Selection
) -> Tables:
    """Return the warehouse with its facts filtered by ``selection``, usable as the source of any report.

    Dimensions are filtered first, and the date range is pushed down to prune fact folders and Parquet scans.
    """
    tables = open_tables(spark, source)
    filtered_facts = {}
    for fact in FACTS:
        if fact.name not in tables or not (
            conditions := selection.conditions(fact.name)
        ):
            continue
        df = tables[fact.name]
        if "full_date" in conditions:
            df = join_calendar(
                tables.around(fact.name, *selection.days), *selection.days
            )
        for key, dimension in fact.foreign_keys.items():
            if dimension is not DIM_DATE and conditions.keys() & dimension.columns:
                dim_df = tables[dimension.name].where(
                    selection.matches(fact.name, dimension.columns)
                )
                df = join_dimension(
                    df,
                    dim_df.selectExpr(f"{dimension.key} AS {key}"),
                    key,
                    "semi",
                    spread_by=fact.key,
                )
        filtered_facts[fact.name] = df.selectExpr(*tables[fact.name].columns)
    unfiltered_churn = (
        {_UNFILTERED_CHURN_TABLE: tables["fact_churn"]}
        if "fact_churn" in filtered_facts
        else {}
    )
    return open_tables(spark, [filtered_facts, tables, unfiltered_churn])


def summarize(
    spark: SparkSession, source: Source, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the requested ``MEASURES``, grouped ``by`` columns of their facts or related dimensions.

    Each fact is aggregated separately before the results are combined, which avoids join fan-out.
    A measure is null in a group where its fact has no rows.
    """
    if unknown := [name for name in measures if name not in _FACT_BY_MEASURE]:
        raise ValueError(f"Unknown measures: {', '.join(unknown)}")
    tables, summaries = open_tables(spark, source), []
    for fact, fact_measures in MEASURES.items():
        if names := [name for name in measures if name in fact_measures]:
            summaries.append(_summarize_fact(tables, fact, names, by))
    return join_summaries(summaries, by).selectExpr(*by, *measures)


def _summarize_fact(
    tables: Tables, fact: str, measures: Sequence[str], by: Sequence[str]
) -> DataFrame:
    customer_cols = [
        name
        for name in by
        if name in DIM_CUSTOMER.columns and name not in tables[fact].columns
    ]
    if (
        fact == "fact_ab_test"
        and customer_cols
        and _EXPOSURE_COUNTS.issuperset(measures)
    ):
        # Counts are additive, so pre-aggregate per user instead of joining every exposure to the dimension.
        exposure_cols = [name for name in by if name not in customer_cols]
        by_user = with_attributes(tables, fact, exposure_cols).groupBy(
            *dict.fromkeys(["user_id", *exposure_cols])
        )
        customers = tables["dim_customer"].selectExpr(
            "customer_id AS user_id", *customer_cols
        )
        counts = by_user.agg(*measure_columns(*dict.fromkeys(measures))).join(
            customers, "user_id", "left"
        )
        return counts.groupBy(*by).agg(
            *(expr(f"coalesce(sum({name}), 0) AS {name}") for name in measures)
        )
    df = (
        prepare_sales_for_measures(tables, measures, by)
        if fact == "fact_sales"
        else with_attributes(tables, fact, by)
    )
    return df.groupBy(*by).agg(*measure_columns(*measures))


def prepare_sales_for_measures(
    tables: Tables, measures: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return sales with the ``by`` columns and the inputs needed to aggregate ``measures``."""
    sales_cols = [name for name in by if name not in DIM_CUSTOMER.columns]
    sales = with_attributes(tables, "fact_sales", sales_cols)
    if any(name in _CHURNED_SALES_MEASURES for name in measures):
        return with_churn_flag(tables, customer_totals(tables, sales, by))
    return (
        sales.selectExpr("*", "1L AS num_sales")
        if sales_cols == list(by)
        else customer_totals(tables, sales, by)
    )


def join_summaries(summaries: Sequence[DataFrame], by: Sequence[str]) -> DataFrame:
    """Combine summaries that have one row per ``by`` group, equivalent to a null-safe full outer join."""
    if len(summaries) == 1:
        return summaries[0]
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), summaries
    )
    return unioned.groupBy(*by).agg(
        *(expr(f"max({name}) AS {name}") for name in unioned.columns if name not in by)
    )


def default_summaries(spark: SparkSession, source: Source) -> DataFrame:
    """Compute sums and averages from all three fact tables per customer region."""
    tables = open_tables(spark, source)
    # Sums are additive, so pre-aggregate the two large facts per customer before joining the dimension.
    sales = (
        tables["fact_sales"]
        .groupBy("customer_id")
        .agg(*measure_columns(*ADDITIVE_SALES_COLUMNS))
    )
    ab_tests = (
        tables["fact_ab_test"]
        .groupBy(expr("user_id AS customer_id"))
        .agg(*measure_columns("revenue"))
    )

    def agg_by_region(df: DataFrame, *measures: str) -> DataFrame:
        with_region = df.join(tables["dim_customer"], "customer_id", "left")
        return with_region.groupBy("region").agg(*measure_columns(*measures))

    churn = agg_by_region(
        tables["fact_churn"],
        "total_spend",
        "num_orders",
        "avg_engagement",
        "avg_satisfaction",
    )
    summary = join_summaries(
        [
            agg_by_region(sales, *ADDITIVE_SALES_COLUMNS),
            churn,
            agg_by_region(ab_tests, "test_revenue"),
        ],
        ["region"],
    )
    return summary.withColumnsRenamed(
        {"avg_engagement": "engagement_score", "avg_satisfaction": "satisfaction_score"}
    )


def slicer_values(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct values of each customer slicer with their customer counts."""
    attribute_values = unpivot_attributes(
        open_tables(spark, source)["dim_customer"], SEGMENT_ATTRIBUTES
    )
    return (
        attribute_values.groupBy("attribute", "segment")
        .count()
        .toDF("slicer", "value", "customers")
    )
