"""Every job with a reference SQL definition matches it on sample, edge-case and empty tables."""

import pytest

from tests.comparison import DEFINITIONS, assert_matches_sql
from tillhouse.catalog import JOBS

ORDERED_JOBS = {
    "monthly_channel_revenue",
    "monthly_revenue",
    "channel_revenue",
    "top_products",
    "churn_by_membership",
    "churn_by_region",
    "churn_trend",
    "churn_seasonality",
    "ab_conversion",
    "ab_conversion_revenue",
}


@pytest.mark.parametrize("name", [name for name in JOBS if name in DEFINITIONS])
def test_job_matches_reference_sql(spark, on_all_tables, name):
    def check(data_dir):
        result_df = JOBS[name](spark, data_dir)
        assert_matches_sql(
            result_df, data_dir, DEFINITIONS[name], ordered=name in ORDERED_JOBS
        )
        plan = result_df._jdf.queryExecution().executedPlan().toString()
        assert not any(
            operator in plan
            for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        )

    on_all_tables(check)


@pytest.mark.parametrize(
    "name",
    ["export_sales_star", "churned_revenue", "ab_trend", "frequent_product_sets"],
)
def test_results_do_not_depend_on_broadcasting(spark, awkward, no_broadcasts, name):
    assert_matches_sql(JOBS[name](spark, awkward), awkward, DEFINITIONS[name])


def test_monthly_report_prunes_fact_columns_and_pushes_down_date_filter(
    spark, small, capsys
):
    JOBS["monthly_channel_revenue"](spark, small).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "struct<date_key:int,channel_id:bigint,revenue:decimal(12,2),gross_profit:decimal(12,2)>"
        in plan
    )
    assert (
        "GreaterThanOrEqual(date_key,20200101), LessThanOrEqual(date_key,20301231)"
        in plan
    )
