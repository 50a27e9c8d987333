import re
from datetime import date

import pytest

from tests import builders as make
from tests.comparison import (
    DEFINITIONS,
    run_query,
    assert_matches_sql,
    assert_same_rows,
    values,
)
from tillhouse import TableStore, open_tables
from tillhouse.analytics.churn import churn_kpis, sliced_churn
from tillhouse.analytics.experiments import ab_kpis
from tillhouse.analytics.measures import Selection, apply_selection, summarize
from tillhouse.analytics.revenue import daily_category_totals, monthly_revenue


def test_measures_from_multiple_fact_tables_do_not_fan_out(spark, awkward):
    result_df = summarize(
        spark,
        awkward,
        ["test_users", "revenue", "churn_rate"],
        by=["membership_status", "quarter"],
    )
    expected_sql = """
        SELECT membership_status, quarter, nullif(count(DISTINCT user_id), 0), sum(revenue), avg(churn_flag::INT)
        FROM (FROM fact_sales UNION ALL BY NAME FROM fact_churn
              UNION ALL BY NAME SELECT user_id, user_id AS customer_id, date_key FROM fact_ab_test)
        LEFT JOIN dim_customer USING (customer_id) LEFT JOIN dim_date USING (date_key) GROUP BY ALL"""
    assert_same_rows(
        result_df.collect(), run_query(awkward, expected_sql, ["dim_date"])
    )


def test_lift_measures_match_lift_report(spark, awkward):
    result_df = summarize(
        spark,
        awkward,
        ["control_rate", "treatment_rate", "lift", "relative_lift"],
        ["experiment_name"],
    )
    assert_matches_sql(
        result_df.where("experiment_name IS NOT NULL"), awkward, DEFINITIONS["ab_lift"]
    )


def test_dimension_filters_propagate_to_all_related_fact_tables(spark, awkward):
    selection = Selection(
        regions=["Île", 'a,"b"\nc\\'],
        experiments=["banner"],
        first_day=date(2024, 2, 1),
    )
    result_df = summarize(
        spark,
        apply_selection(spark, awkward, selection),
        ["num_sales", "total_customers", "exposures"],
    )
    filter_sql = "JOIN dim_date USING (date_key) WHERE (region = 'Île' OR region LIKE 'a,%') AND full_date >= '2024-02-01'"
    expected_sql = f"""
        SELECT (SELECT count(*) FROM fact_sales JOIN dim_customer USING (customer_id) {filter_sql}),
               (SELECT count(*) FROM fact_churn JOIN dim_customer USING (customer_id) {filter_sql}),
               (SELECT count(*) FROM fact_ab_test JOIN dim_customer ON user_id = customer_id {filter_sql}
                AND experiment_id = 1)"""
    assert (
        result_df.collect()
        == run_query(awkward, expected_sql, ["dim_date"])
        != [(0, 0, 0)]
    )


def test_empty_filter_list_matches_no_rows(spark, awkward):
    assert churn_kpis(
        spark, apply_selection(spark, awkward, Selection(regions=[]))
    ).collect() == [(0, 0, 0, None, 0)]


def test_sliced_churn_accepts_custom_selections_and_writes_slicer_values(
    spark, awkward, tmp_path
):
    result_df = sliced_churn(
        spark, awkward, tmp_path, {"it's gold": Selection(memberships=["Gold"])}
    )
    expected_sql = "SELECT 'it''s gold', count(*) FROM fact_churn NATURAL JOIN dim_customer WHERE membership_status = 'Gold'"
    assert values(result_df, "selection", "total_customers") == run_query(
        awkward, expected_sql
    )
    assert_matches_sql(
        TableStore(spark, tmp_path).read("slicer_values"),
        awkward,
        DEFINITIONS["slicer_values"],
    )


def test_summarize_rejects_unknown_measures_and_unrelated_columns(spark, awkward):
    with pytest.raises(ValueError, match="Unknown measures: margin"):
        summarize(spark, awkward, ["margin"])
    with pytest.raises(ValueError, match="fact_churn is not related to category"):
        summarize(spark, awkward, ["churn_rate"], by=["category"])


def test_ab_kpis_group_experiments_by_name_not_id(spark, tmp_path):
    source = make.write_tables(
        tmp_path,
        dim_experiment=[
            {"experiment_id": key, "experiment_name": "banner"} for key in (1, 2)
        ],
        fact_ab_test=[
            make.exposure(key, experiment_id=key, converted=True) for key in (1, 2)
        ],
    )
    assert_same_rows(
        ab_kpis(spark, source).collect(), [("banner", 1, 2, 2.0), (None, 1, 2, 2.0)]
    )


def test_churned_revenue_by_month_with_channel_and_date_filters(spark, tmp_path):
    sales = [
        ("gone", 20240105, 1),
        ("gone", 20240205, 1),
        ("gone", 20240206, 2),
        ("gone", 20230105, 1),
    ]
    sales = enumerate([*sales, ("C1", 20240207, 1)])
    source = make.write_tables(
        tmp_path,
        dim_channel=[
            {"channel_id": 1, "channel_name": "online"},
            {"channel_id": 2, "channel_name": "store"},
        ],
        fact_churn=[
            make.churn_fact("gone", churn_flag=True, date_key=20220101),
            make.churn_fact("C1"),
        ],
        fact_sales=[
            make.sale(n, customer_id=customer, date_key=day, channel_id=channel)
            for n, (customer, day, channel) in sales
        ],
    )
    online_source = apply_selection(
        spark, source, Selection(channels=["online"], first_day=date(2024, 1, 1))
    )
    result_df = summarize(
        spark,
        online_source,
        ["revenue", "churned_revenue", "churned_share"],
        ["month_start"],
    )
    assert_same_rows(
        result_df.collect(),
        [(date(2024, 1, 1), 10, 10, 1.0), (date(2024, 2, 1), 20, 10, 0.5)],
    )


def test_confidence_intervals_by_day_and_arm_match_interval_trend(spark, awkward):
    group_columns = ["experiment_name", "group_name", "full_date"]
    ci_measures = ["ci_margin", "ci_lower", "ci_upper"]
    result_df = summarize(spark, awkward, ci_measures, group_columns).dropna(
        subset=group_columns
    )
    expected = run_query(
        awkward,
        f"SELECT {', '.join(group_columns + ci_measures)} FROM ab_interval_trend",
        ["ab_interval_trend"],
    )
    assert expected
    assert_same_rows(result_df.collect(), expected)


def test_salted_star_joins_preserve_column_pruning_and_date_predicate_pushdown(
    spark, large, no_broadcasts, capsys
):
    def inspect_sales_scan(df):
        df.explain("formatted")
        plan = capsys.readouterr().out
        [scan] = [node for node in plan.split("\n\n") if "fact_sales.parquet" in node]
        return (
            re.findall(r"(\w+):", scan.partition("ReadSchema:")[2]),
            "OrEqual(date_key" in scan,
            "salt" in plan,
        )

    assert inspect_sales_scan(summarize(spark, large, ["revenue"], ["region"]))[0] == [
        "customer_id",
        "revenue",
    ]
    category_scan = inspect_sales_scan(daily_category_totals(open_tables(spark, large)))
    assert category_scan == (
        ["product_id", "date_key", "revenue", "gross_profit"],
        True,
        True,
    )
    premium_scan = inspect_sales_scan(
        monthly_revenue(
            spark, apply_selection(spark, large, Selection(memberships=["Premium"]))
        )
    )
    assert premium_scan == (
        ["sale_id", "customer_id", "date_key", "revenue", "gross_profit"],
        True,
        True,
    )
