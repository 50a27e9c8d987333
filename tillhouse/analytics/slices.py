"""Sales and churned revenue for multiple selections or groupings. Each report makes a single pass over the sales."""

from collections.abc import Mapping
from datetime import date
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    explode,
    expr,
    grouping,
    lit,
    when,
)

from tillhouse.analytics.measures import (
    ADDITIVE_SALES_COLUMNS,
    Selection,
    customer_totals,
    prepare_sales_for_measures,
    measure_columns,
    apply_selection,
    with_attributes,
    with_churn_flag,
)
from tillhouse.functions.numbers import total
from tillhouse.schema import DIM_CUSTOMER
from tillhouse.sources.literals import literal_table
from tillhouse.sources.tables import Source, open_tables

_SLICERS = {
    "channel": {"channels": ("online", "mobile")},
    "category": {"categories": ("Cookware", "Pantry")},
    "product": {"product_words": ("Skillet", "Poncho")},
    "customer": {"memberships": ("Premium",)},
    "dates": {"first_day": date(2024, 1, 1), "last_day": date(2024, 12, 31)},
}
SALES_SELECTIONS = MappingProxyType(
    {
        "none": Selection(),
        **{name: Selection(**slicer) for name, slicer in _SLICERS.items()},
        "combined": Selection(
            **{
                name: value
                for slicer in _SLICERS.values()
                for name, value in slicer.items()
            }
        ),
    }
)
BREAKDOWN_COLUMNS = MappingProxyType(
    {"month": "month_start", "channel": "channel_name", "band": "income_band"}
)


def sliced_sales(
    spark: SparkSession,
    source: Source,
    selections: Mapping[str, Selection] = SALES_SELECTIONS,
) -> DataFrame:
    """Compute sales, buyers, amounts and churned revenue per named selection, with 0 where no rows match.

    Sales are pre-aggregated by customer and non-customer filter results before joining the customer tables.
    """
    tables = open_tables(spark, source)
    filter_cols = sorted(
        {
            name
            for selection in selections.values()
            for name in selection.conditions("fact_sales")
        }
    )
    customer_cols = [name for name in filter_cols if name in DIM_CUSTOMER.columns]
    sales_cols = [name for name in filter_cols if name not in customer_cols]

    match_flags = array(
        *(
            selection.matches("fact_sales", sales_cols)
            for selection in selections.values()
        )
    )
    sales = with_attributes(tables, "fact_sales", sales_cols).withColumn(
        "outcomes", match_flags
    )
    totals = with_churn_flag(
        tables, customer_totals(tables, sales, ["outcomes", *customer_cols])
    )
    matched_names = (
        when(
            col("outcomes")[index] & selection.matches("fact_sales", customer_cols),
            name,
        )
        for index, (name, selection) in enumerate(selections.items())
    )
    selected = totals.withColumn(
        "selection", explode(array_compact(array(*matched_names)))
    )
    selection_names = literal_table(
        spark, [(name,) for name in selections], "selection string"
    )
    zero_rows = selection_names.selectExpr(
        "*", *(f"0 AS {name}" for name in ADDITIVE_SALES_COLUMNS)
    )
    measures = measure_columns(
        "num_sales", "buyers", *ADDITIVE_SALES_COLUMNS, "churned_revenue"
    )
    return (
        selected.unionByName(zero_rows, allowMissingColumns=True)
        .groupBy("selection")
        .agg(*measures)
    )


def churned_revenue_breakdown(
    spark: SparkSession,
    source: Source,
    selection: Selection = SALES_SELECTIONS["channel"],
    by: Mapping[str, str] = BREAKDOWN_COLUMNS,
) -> DataFrame:
    """Compute churned revenue of the selected sales for every combination of the grouping attributes.

    ``by`` maps a label to a sales or dimension column. ``grouped_by`` lists the labels in a row's grouping set,
    or is 'all' for the grand total, which is returned even when there are no sales.
    """
    churn_measures = ["churned_buyers", "churned_revenue", "churned_share"]
    group_cols = list(by.values())
    totals = prepare_sales_for_measures(
        apply_selection(spark, source, selection), churn_measures, group_cols
    )
    labels = concat_ws(
        ",", *(when(grouping(column) == 0, lit(label)) for label, column in by.items())
    )
    cube = totals.unionByName(
        spark.sql("SELECT 0L AS num_sales"), allowMissingColumns=True
    ).cube(*group_cols)
    aggregated = cube.agg(
        labels.alias("labels"),
        expr(f"{total('revenue')} AS total_revenue"),
        *measure_columns("num_sales", *churn_measures),
    )
    return (
        aggregated.where("num_sales > 0 OR labels = ''")
        .selectExpr(
            "IF(labels = '', 'all', labels) AS grouped_by",
            *group_cols,
            "total_revenue",
            *churn_measures,
        )
        .withColumnRenamed("month_start", "sale_month")
    )
