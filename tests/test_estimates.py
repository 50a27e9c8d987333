"""Compare sketch estimates and bootstrap confidence intervals with reference results."""

import numpy as np
import pytest

from tests.comparison import run_query
from tillhouse import TableStore, open_tables
from tillhouse.analytics import sketches
from tillhouse.analytics.experiment_validity import ab_bootstrap_revenue


@pytest.fixture
def everywhere(on_all_tables, large):
    """Extend `on_all_tables` with the largest sample, where the sketches are too small to be exact."""
    return lambda check: (on_all_tables(check), check(large))


def test_distinct_buyer_estimates_are_within_five_percent(spark, everywhere):
    exact_sql = """SELECT sale_month, channel_name, count(*), count(DISTINCT customer_id)
               FROM dated_sales JOIN dim_channel USING (channel_id) GROUP BY CUBE (1, 2) HAVING count(*) > 0"""

    def check(data_dir):
        exact_counts = {
            row[:3]: row[3] for row in run_query(data_dir, exact_sql, ["dated_sales"])
        }
        estimates = sketches.approx_distinct_buyers(spark, data_dir).collect()
        assert len(estimates) == len(exact_counts)
        assert {row[:3]: row[3] for row in estimates} == pytest.approx(
            exact_counts, rel=0.05, abs=2
        )

    everywhere(check)


def test_stored_buyer_sketch_size_is_bounded(spark, small, tmp_path):
    sales_df = spark.range(200_000).selectExpr(
        "string(id) AS customer_id", "20240101 AS date_key", "1L AS channel_id"
    )
    sketches.approx_distinct_buyers(spark, [{"fact_sales": sales_df}, small], tmp_path)
    (sketch_row,) = TableStore(spark, tmp_path).read("buyer_sketches").collect()
    assert len(sketch_row.buyers) < 17_000


def test_quantiles_are_observed_values_within_rank_error(spark, everywhere):
    exact_sql = """SELECT channel_name, category, list(revenue ORDER BY revenue)
               FROM fact_sales JOIN dim_channel USING (channel_id) JOIN dim_product USING (product_id) GROUP BY ALL"""

    def check(data_dir):
        groups = {row[:2]: row[2] for row in run_query(data_dir, exact_sql)}
        rows = sketches.approx_order_value_quantiles(spark, data_dir).collect()
        assert sorted(row[:3] for row in rows) == sorted(
            (*group, p) for group in groups for p in sketches.PERCENTILES
        )
        for row in rows:
            sorted_values = groups[row[:2]]
            min_rank = sorted_values.index(row.order_value) + 1
            size = len(sorted_values)
            max_rank = min_rank + sorted_values.count(row.order_value) - 1
            tolerance = 0.001 * size + 1
            assert (
                row.num_sales == size
                and min_rank - tolerance
                <= size * row.percentile / 100
                <= max_rank + tolerance
            )

    everywhere(check)


def test_finds_all_heavy_hitters_with_bounded_count_error(spark, everywhere):
    exact_sql = "SELECT name, value, count(*) FROM (UNPIVOT fact_sales ON customer_id, product_id) GROUP BY ALL"

    def check(data_dir):
        exact_counts = {row[:2]: row[2] for row in run_query(data_dir, exact_sql)}
        num_sales = sum(exact_counts.values()) / 2
        estimates = {
            row[:2]: row[2]
            for row in sketches.approx_heavy_hitters(spark, data_dir).collect()
        }
        assert {
            key for key, count in exact_counts.items() if count >= 0.01 * num_sales
        } <= estimates.keys()
        for key, count in estimates.items():
            assert (
                exact_counts[key] >= 0.005 * num_sales
                and abs(count - exact_counts[key]) <= 0.002 * num_sales
            )

    everywhere(check)


def test_early_heavy_hitter_is_not_evicted_by_many_rare_keys(spark):
    key_expr = "IF(id < 3000, 'early', string(id))"
    sales_df = spark.range(0, 300_000, numPartitions=2).selectExpr(
        f"{key_expr} AS customer_id", "string(id) AS product_id"
    )
    assert sketches.approx_heavy_hitters(spark, {"fact_sales": sales_df}).collect() == [
        ("customer_id", "early", pytest.approx(3000, abs=600))
    ]


def test_bootstrap_bounds_match_numpy_resampling(spark, on_all_tables):
    per_user_sql = """
        SELECT experiment_name, list(amount ORDER BY amount) FILTER (in_control) AS control,
               list(amount ORDER BY amount) FILTER (in_treatment) AS treatment
        FROM (SELECT experiment_name, in_control, in_treatment, user_id, coalesce(sum(revenue), 0)::DOUBLE AS amount
              FROM named_exposures GROUP BY ALL)
        GROUP BY experiment_name HAVING control IS NOT NULL AND treatment IS NOT NULL"""

    def check(data_dir):
        rng = np.random.default_rng(1)
        arms = {
            name: (control, treatment)
            for name, control, treatment in run_query(
                data_dir, per_user_sql, ["named_exposures"]
            )
        }
        rows = ab_bootstrap_revenue(spark, data_dir).collect()
        assert sorted(row.experiment_name for row in rows) == sorted(arms)
        for row in rows:
            control, treatment = arms[row.experiment_name]
            assert row[1:4] == (
                len(control),
                len(treatment),
                pytest.approx(np.mean(treatment) - np.mean(control)),
            )
            assert row.ci_lower <= row.ci_upper
            if min(len(control), len(treatment)) >= 200:
                control_means, treatment_means = (
                    rng.choice(arm, (10_000, len(arm))).mean(axis=1)
                    for arm in (control, treatment)
                )
                bounds = np.percentile(
                    treatment_means - control_means, [0.5, 5, 95, 99.5]
                )
                assert (
                    bounds[0] <= row.ci_lower <= bounds[1]
                    and bounds[2] <= row.ci_upper <= bounds[3]
                )

    on_all_tables(check)


def test_bootstrap_bounds_do_not_depend_on_row_order(spark, small):
    shuffled_tables = {
        "fact_ab_test": open_tables(spark, small)["fact_ab_test"].repartition(
            5, "revenue"
        )
    }
    original_result, shuffled_result = (
        sorted(ab_bootstrap_revenue(spark, source).collect())
        for source in (small, [shuffled_tables, small])
    )
    assert original_result == shuffled_result
