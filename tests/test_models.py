"""Evaluate models against simple baselines on holdout data and check for data leakage."""

from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from tests import builders as make
from tests.comparison import run_query, assert_same_rows, values
from tillhouse import TableStore, open_tables
from tillhouse.models.churn_risk import (
    churn_driver_regression,
    churn_prediction,
    score_churn,
)
from tillhouse.models.clusters import customer_clusters
from tillhouse.models.customer_value import customer_value_prediction
from tillhouse.models.forecast import revenue_forecast
from tillhouse.models.recommendations import product_recommendations
from tillhouse.models.segments import churn_top_segments
from tillhouse.models.uplift import conversion_uplift

CHURN_PROFILE_FROM_CLAUSE = "FROM fact_churn JOIN dim_customer USING (customer_id)"
HOLDOUT_PREDICATE = "pmod(xxhash64({}), 5) = 0"


def to_pandas(df):
    return pd.DataFrame(df.collect(), columns=df.columns)


def source_with_modified_columns(spark, data_dir, table, **column_exprs):
    modified_df = open_tables(spark, data_dir)[table].withColumns(
        {name: expr(sql) for name, sql in column_exprs.items()}
    )
    return [{table: modified_df}, data_dir]


def source_with_sales_before(spark, data_dir, date_key):
    return [
        {
            "fact_sales": open_tables(spark, data_dir)["fact_sales"].where(
                f"date_key < {date_key}"
            )
        },
        data_dir,
    ]


def roc_auc(labels, scores):
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_churn_model_beats_engagement_baseline_without_label_leakage(
    spark, medium, tmp_path
):
    result_df = churn_prediction(spark, medium, tmp_path)
    scores = to_pandas(result_df)
    engagement = dict(
        run_query(
            medium,
            f"SELECT customer_id, coalesce(engagement_score, 50)::DOUBLE {CHURN_PROFILE_FROM_CLAUSE}",
        )
    )
    test = scores[scores.split == "test"]
    train = scores[scores.split == "train"]
    assert (
        sorted(scores.customer_id) == sorted(engagement)
        and 0.15 < len(test) / len(scores) < 0.25
    )

    auc = roc_auc(test.churn_flag, test.churn_probability)
    brier_score = ((test.churn_probability - test.churn_flag) ** 2).mean()
    assert auc > roc_auc(test.churn_flag, -test.customer_id.map(engagement))
    assert brier_score < ((train.churn_flag.mean() - test.churn_flag) ** 2).mean()
    metrics = TableStore(spark, tmp_path).read("churn_model_metrics").first()
    assert tuple(metrics) == pytest.approx((len(test), auc, brier_score))
    assert_same_rows(
        score_churn(spark, medium, tmp_path).collect(), result_df.collect()
    )

    flipped_source = source_with_modified_columns(
        spark,
        medium,
        "fact_churn",
        churn_flag=f"churn_flag <> ({HOLDOUT_PREDICATE.format('customer_id')})",
    )
    columns = ("customer_id", "churn_probability")
    assert values(churn_prediction(spark, flipped_source), *columns) == values(
        result_df, *columns
    )


def test_classifiers_handle_single_class_and_missing_features(spark, tmp_path):
    source = make.write_tables(
        tmp_path,
        dim_customer=[make.customer("C1"), make.customer("no profile")],
        fact_churn=[make.churn_fact("C1", total_spend=Decimal(-5), num_orders=-1)],
    )
    (probability,) = values(churn_prediction(spark, source), "churn_probability")
    assert 0 <= probability <= 0.5
    assert (
        values(conversion_uplift(spark, source), "p_control", "uplift")
        == [(0.5, 0.0)] * 2
    )


def test_odds_ratios_match_maximum_likelihood_estimates(spark, medium):
    terms = """1, membership_status = 'Premium', income_band = 'Low', income_band = 'High', engagement_score / 10,
               ln(1 + greatest(total_spend, 0))"""
    data = np.array(
        run_query(
            medium,
            f"SELECT churn_flag, {terms} {CHURN_PROFILE_FROM_CLAUSE} WHERE engagement_score IS NOT NULL",
        ),
        float,
    )
    labels = data[:, 0]
    features = data[:, 1:]
    coefficients = np.zeros(6)
    for _ in range(30):
        probs = 1 / (1 + np.exp(-features @ coefficients))
        coefficients += np.linalg.solve(
            features.T * (probs * (1 - probs)) @ features, features.T @ (labels - probs)
        )
    result = to_pandas(churn_driver_regression(spark, medium))
    assert list(result.term) == [
        "intercept",
        "premium",
        "low_income",
        "high_income",
        "engagement",
        "log_spend",
    ]
    assert set(result.customers) == {len(data)}
    assert list(result.odds_ratio) == pytest.approx(np.exp(coefficients), rel=1e-8)


def test_odds_ratios_are_null_for_empty_or_rank_deficient_data(spark, empty, medium):
    assert set(
        values(churn_driver_regression(spark, empty), "customers", "odds_ratio")
    ) == {(0, None)}
    all_standard = source_with_modified_columns(
        spark, medium, "dim_customer", membership_status="'Standard'"
    )
    assert set(values(churn_driver_regression(spark, all_standard), "odds_ratio")) == {
        None
    }


def test_uplift_ranks_customers_by_treatment_effect_without_label_leakage(spark, large):
    result_df = conversion_uplift(spark, large)
    scores = to_pandas(result_df)
    assert [(len(scores),)] == run_query(large, "SELECT count(*) FROM dim_customer")
    assert (
        scores.p_control.between(0, 1).all() and scores.p_treatment.between(0, 1).all()
    )
    rows = run_query(
        large, "SELECT ab_test_id, user_id, group_name, converted FROM fact_ab_test"
    )
    examples = pd.DataFrame(
        rows, columns=["id", "customer_id", "arm", "converted"]
    ).merge(scores)
    test = examples.query(
        "split == 'test' and arm in ('control', 'treatment')"
    ).sort_values(["uplift", "id"])
    halves = (test[: len(test) // 2], test[len(test) // 2 :])
    bottom_half_lift, top_half_lift = (
        half.groupby("arm").converted.mean().diff().treatment for half in halves
    )
    assert top_half_lift > bottom_half_lift + 0.03

    flipped_source = source_with_modified_columns(
        spark,
        large,
        "fact_ab_test",
        converted=f"converted <> ({HOLDOUT_PREDICATE.format('user_id')})",
    )
    assert_same_rows(
        conversion_uplift(spark, flipped_source).collect(), result_df.collect()
    )


def test_clusters_converge_and_beat_single_feature_quintiles_on_inertia(
    spark, on_all_tables
):
    rfm_sql = """SELECT customer_id, ln(1 + min(DATE '2025-01-01' - full_date)), ln(1 + count(*)),
                         ln(1 + greatest(sum(revenue), 0)) FROM dated_sales WHERE year < 2025 GROUP BY ALL"""

    def check(data_dir):
        customers = to_pandas(customer_clusters(spark, data_dir))
        assert_same_rows(
            customers.drop(columns="cluster").values.tolist(),
            run_query(data_dir, rfm_sql, ["dated_sales"]),
        )
        if customers.empty:
            return
        features = customers[["recency", "frequency", "monetary"]]
        features = features / features.std()
        centroids = features.groupby(customers.cluster).mean()
        assert list(centroids.index) == [0, 1, 2, 3, 4]
        nearest_centroid = (
            ((features.values[:, None] - centroids.values) ** 2)
            .sum(axis=2)
            .argmin(axis=1)
        )
        assert (nearest_centroid == customers.cluster).mean() >= 0.98

        def compute_inertia(labels):
            return (
                (features - features.groupby(labels).transform("mean")) ** 2
            ).values.sum()

        quintiles = (
            pd.qcut(features[name].rank(method="first"), 5, labels=False)
            for name in features
        )
        assert compute_inertia(customers.cluster) <= min(
            map(compute_inertia, quintiles)
        )

    on_all_tables(check)


def test_clusters_do_not_depend_on_partitioning(spark, small):
    repartitioned_source = {
        "fact_sales": open_tables(spark, small)["fact_sales"].repartition(
            7, "product_id"
        )
    }
    assert_same_rows(
        customer_clusters(spark, repartitioned_source).collect(),
        customer_clusters(spark, small).collect(),
    )


@pytest.mark.parametrize("amounts", [[1] * 30 + [2, 3, 4, 5], [1, 1, 1, 9]])
def test_up_to_k_distinct_points_each_get_their_own_cluster(spark, tmp_path, amounts):
    sales = [
        make.sale(n, customer_id=f"C{n}", revenue=Decimal(amount))
        for n, amount in enumerate(amounts)
    ]
    pairs = set(
        values(
            customer_clusters(spark, make.write_tables(tmp_path, fact_sales=sales)),
            "monetary",
            "cluster",
        )
    )
    assert len(pairs) == len({cluster for _, cluster in pairs}) == len(set(amounts))


def test_top_segments_are_disjoint_have_exact_counts_and_beat_single_attribute_baselines(
    spark, on_all_tables
):
    columns = "region, membership_status, income_band, total_spend, coalesce(engagement_score, -1), churn_flag"

    def is_member(customer, segment):
        in_categories = all(
            allowed is None or value in allowed
            for value, allowed in zip(customer, segment[1:4])
        )
        ranges = zip(customer[3:5], segment[4:8:2], segment[5:8:2])
        in_ranges = all(
            (low is None or low < value) and (high is None or value <= high)
            for value, low, high in ranges
        )
        return in_categories and in_ranges

    def check(data_dir):
        customers = run_query(data_dir, f"SELECT {columns} {CHURN_PROFILE_FROM_CLAUSE}")
        segments = churn_top_segments(spark, data_dir).collect()
        assert bool(segments) == bool(customers) and len(segments) <= 5
        assert [segment.segment_rank for segment in segments] == list(
            range(1, len(segments) + 1)
        )
        assert segments == sorted(segments, key=lambda segment: -segment.churn_rate)
        assert all(
            sum(is_member(customer, segment) for segment in segments) <= 1
            for customer in customers
        )
        flags_by_level = defaultdict(list)
        for customer in customers:
            for level in enumerate(customer[:3]):
                flags_by_level[level].append(customer[-1])
        large_levels = [
            flags
            for flags in flags_by_level.values()
            if 10 * len(flags) >= len(customers)
        ]
        for segment in segments:
            flags = [
                customer[-1] for customer in customers if is_member(customer, segment)
            ]
            assert segment[8:] == (len(flags), sum(flags), sum(flags) / len(flags))
            assert len(flags) >= 0.02 * len(customers) and segment.churn_rate > np.mean(
                [row[-1] for row in customers]
            )
            assert all(segment.churn_rate >= np.mean(level) for level in large_levels)

    on_all_tables(check)


def get_purchased_products(data_dir, date_predicate):
    sql = f"SELECT DISTINCT customer_id, product_id FROM dated_sales JOIN dim_product USING (product_id) WHERE {date_predicate}"
    purchases = defaultdict(set)
    for customer, product in run_query(data_dir, sql, ["dated_sales"]):
        purchases[customer].add(product)
    return purchases


def test_recommendations_match_brute_force_top_ten(spark, on_all_tables):
    def check(data_dir):
        purchases = get_purchased_products(data_dir, "date_key < 20241001")
        category_by_product = dict(
            run_query(data_dir, "SELECT product_id, category FROM dim_product")
        )
        buyer_counts = Counter(
            product for products in purchases.values() for product in products
        )
        category_counts = Counter(
            category_by_product[product] for product in buyer_counts.elements()
        )
        total_purchases = buyer_counts.total()
        recommendations = defaultdict(list)
        for row in sorted(product_recommendations(spark, data_dir).collect()):
            recommendations[row.customer_id].append(row)
        assert recommendations.keys() <= purchases.keys()
        for customer, products in purchases.items():
            customer_category_counts = Counter(
                category_by_product[product] for product in products
            )
            affinity = {
                category: customer_category_counts[category] / size
                + 2 / total_purchases
                for category, size in category_counts.items()
            }
            scores = {
                product: count
                * affinity[category_by_product[product]]
                / (len(products) + 2)
                for product, count in buyer_counts.items()
                if product not in products
            }
            rows = recommendations[customer]
            assert [row.item_rank for row in rows] == list(
                range(1, len({row.product_id for row in rows}) + 1)
            )
            assert [row.score for row in rows] == pytest.approx(
                [scores[row.product_id] for row in rows]
            )
            assert [row.score for row in rows] == pytest.approx(
                sorted(scores.values(), reverse=True)[:10]
            )

    on_all_tables(check)


def test_recommendations_beat_popularity_baseline(spark, medium):
    train_purchases = get_purchased_products(medium, "date_key < 20241001")
    test_purchases = get_purchased_products(medium, "date_key >= 20241001")
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    bestsellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    recommendations = product_recommendations(spark, medium).collect()
    hits = {
        row.customer_id
        for row in recommendations
        if row.product_id in test_purchases[row.customer_id]
    }
    baseline_hits = [
        customer
        for customer, products in train_purchases.items()
        if test_purchases[customer]
        & set([product for product in bestsellers if product not in products][:10])
    ]
    assert len(hits) > 1.2 * len(baseline_hits)


@pytest.mark.parametrize(("size", "allowed_error"), [("medium", 1.0), ("large", 0.8)])
def test_forecast_beats_trailing_mean_without_temporal_leakage(
    spark, request, size, allowed_error
):
    data_dir = request.getfixturevalue(size)
    daily_sql = "SELECT category, full_date, sum(revenue) FROM dated_sales JOIN dim_product USING (product_id) GROUP BY ALL"
    revenue = {
        (category, day): amount
        for category, day, amount in run_query(data_dir, daily_sql, ["dated_sales"])
    }
    trailing_mean = Counter()
    for (category, day), amount in revenue.items():
        trailing_mean[category] += (
            amount / 28 if date(2024, 11, 6) <= day < date(2024, 12, 4) else 0
        )
    result_df = revenue_forecast(spark, data_dir)
    rows = result_df.collect()
    assert len({row[:2] for row in rows}) == len(rows) == 28 * len(trailing_mean)
    assert all(row.actual_revenue == revenue.get(row[:2], 0) for row in rows)
    error = sum(abs(row.forecast_revenue - float(row.actual_revenue)) for row in rows)
    assert error < allowed_error * float(
        sum(abs(trailing_mean[row.category] - row.actual_revenue) for row in rows)
    )

    without_holdout_df = revenue_forecast(
        spark, source_with_sales_before(spark, data_dir, 20241204)
    )
    assert_same_rows(
        without_holdout_df.drop("actual_revenue").collect(),
        result_df.drop("actual_revenue").collect(),
    )


@pytest.mark.parametrize("size", ["medium", "large"])
def test_value_prediction_meets_rank_correlation_and_mae_thresholds_without_temporal_leakage(
    spark, request, size
):
    data_dir = request.getfixturevalue(size)
    half_year_sql = """SELECT customer_id, sum(IF(year = 2024 AND month <= 6, revenue, 0)),
                       sum(IF(year = 2024 AND month > 6, revenue, 0))
                FROM dated_sales GROUP BY customer_id HAVING min(date_key) < 20240701"""
    result_df = customer_value_prediction(spark, data_dir)
    assert_same_rows(
        result_df.drop("predicted_revenue").collect(),
        run_query(data_dir, half_year_sql, ["dated_sales"]),
    )
    amounts = to_pandas(result_df).drop(columns="customer_id").astype(float)
    rank_correlation = amounts.rank().corr().actual_revenue
    assert (
        rank_correlation.predicted_revenue >= rank_correlation.previous_revenue - 0.03
    )
    mae = (amounts.predicted_revenue - amounts.actual_revenue).abs().mean()
    assert (
        mae
        < 0.8 * (amounts.previous_revenue.mean() - amounts.actual_revenue).abs().mean()
    )

    without_holdout_df = customer_value_prediction(
        spark, source_with_sales_before(spark, data_dir, 20240701)
    )
    columns = ("customer_id", "predicted_revenue")
    assert values(without_holdout_df, *columns) == values(result_df, *columns)


@pytest.mark.parametrize("model", [revenue_forecast, customer_value_prediction])
def test_predicted_revenue_is_finite_and_non_negative(spark, on_all_tables, model):
    def check(data_dir):
        assert all(0 <= row[-1] < np.inf for row in model(spark, data_dir).collect())

    on_all_tables(check)


def test_value_prediction_handles_identical_customers(spark, tmp_path):
    date_keys = [20230105, 20230805, 20240205]
    sales = [
        make.sale(n, customer_id=f"C{n // 3}", date_key=date_keys[n % 3])
        for n in range(6)
    ]
    predictions_df = customer_value_prediction(
        spark, make.write_tables(tmp_path, fact_sales=sales)
    )
    (amount,) = set(values(predictions_df, "predicted_revenue"))
    assert 0 <= amount < 100


def test_uplift_counts_each_repeated_exposure_as_a_training_example(spark, tmp_path):
    customer_ids = [f"C{n}" for n in range(40)]
    ids_df = spark.sql(f"SELECT explode(array{tuple(customer_ids)}) AS id")
    [(frequent_user,), *other_users] = ids_df.where(
        f"NOT {HOLDOUT_PREDICATE.format('id')}"
    ).collect()
    outcomes = [(frequent_user, True)] * 2000 + [
        (customer_id, False) for (customer_id,) in other_users[:10] for _ in range(50)
    ]
    source = make.write_tables(
        tmp_path,
        dim_customer=[make.customer(customer_id) for customer_id in customer_ids],
        fact_ab_test=[
            make.exposure(n, user_id=user, converted=converted)
            for n, (user, converted) in enumerate(outcomes)
        ],
    )
    assert conversion_uplift(spark, source).first().p_control == pytest.approx(
        0.8, abs=0.02
    )


def test_reaching_iteration_limit_logs_warning(spark, small, caplog):
    conversion_uplift(spark, small, max_passes=1)
    churn_driver_regression(spark, small, max_steps=1)
    customer_clusters(spark, small, max_steps=1)
    assert [
        record.name.rpartition(".")[2]
        for record in caplog.records
        if record.levelname == "WARNING"
    ] == [
        "classification",
        "churn_risk",
        "clusters",
    ]
