"""Test the skew-handling operators against plain Spark or brute-force reference implementations."""

import random
from collections import Counter
from decimal import Decimal
from itertools import combinations

import pytest

from tests.comparison import assert_same_rows, values
from tillhouse.operators.cooccurrence import (
    find_frequent_itemsets,
    group_count,
    item_counts,
    pack_groups,
    pair_counts,
)
from tillhouse.operators.frames import conform_to_schema
from tillhouse.operators.identity import fingerprint
from tillhouse.operators.joins import (
    semi_join_history,
    fits_in_broadcast,
    hot_keys,
    salted_join,
    anti_join_history,
)
from tillhouse.operators.ranking import with_exclusive_prefix_sums
from tillhouse.schema import FACT_CHURN
from tillhouse.sources.literals import literal_table


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where a third of the rows are exact duplicates on one hot key and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 500 END"
    return spark.range(0, 60_000, numPartitions=16).selectExpr(
        f"{key_expr} AS key", "IF(id % 3 = 0, 0, id) AS payload"
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, no_broadcasts, how):
    dimension_df = spark.range(0, 400, numPartitions=1).selectExpr(
        "id AS key", "-id AS label"
    )
    salted_df = salted_join(skewed, dimension_df, "key", how)
    unsalted_df = skewed.join(dimension_df, "key", how)
    assert salted_df.columns == unsalted_df.columns
    assert fingerprint(salted_df) == fingerprint(unsalted_df)


def test_salted_join_distributes_hot_key_across_partitions(
    spark, skewed, no_broadcasts
):
    assert values(hot_keys(skewed, "key"), "key") == [None, 7]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined_df = salted_join(skewed, spark.range(400).toDF("key"), "key", "left")
        hot_key_df = joined_df.selectExpr(
            "key", "payload", "spark_partition_id() AS task"
        ).where("key = 7 AND payload = 0")
        assert hot_key_df.select("task").distinct().count() >= 4
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_fits_in_broadcast_respects_size_threshold(spark):
    assert fits_in_broadcast(spark.range(1000))
    assert not fits_in_broadcast(spark.range(10**9))


def test_history_joins_split_batch_into_new_and_existing_keys(spark):
    assert values(
        anti_join_history(spark.range(8, 12), spark.range(10), ["id"]), "id"
    ) == [10, 11]
    assert values(
        semi_join_history(spark.range(8, 12), spark.range(10), ["id"]), "id"
    ) == [8, 9]


def test_fingerprint_ignores_row_order_but_not_duplicates_or_null_positions(spark):
    def fingerprint_rows(*rows):
        return fingerprint(literal_table(spark, rows, "a string, b string"))

    row_a, row_b = ("x", None), (None, "x")
    assert fingerprint_rows(row_a, row_b) == fingerprint_rows(row_b, row_a)
    assert (
        len(
            {
                fingerprint_rows(),
                fingerprint_rows(row_a),
                fingerprint_rows(row_b),
                fingerprint_rows(row_a, row_a, row_b),
                fingerprint_rows(row_a, row_b, row_b),
            }
        )
        == 5
    )


def test_conform_to_schema_applies_defaults_and_raises_on_missing_required_columns(
    spark,
):
    row = conform_to_schema(
        spark.sql("SELECT 'C1' AS customer_id, 5 AS total_spend"), FACT_CHURN
    ).first()
    assert (row.churn_flag, row.num_orders, row.churn_date, row.total_spend) == (
        False,
        0,
        None,
        Decimal("5.00"),
    )
    with pytest.raises(ValueError, match="total_spend"):
        conform_to_schema(spark.sql("SELECT 'C1' AS customer_id"), FACT_CHURN)


def test_exclusive_prefix_sums_are_exact_within_and_across_buckets(spark):
    rng = random.Random(1)
    cents = {0, 1, -1, 10**21, 10**21 + 1, -(10**21), *range(10**6, 10**6 + 50)}
    cents.update(rng.sample(range(-9999, 9999), 200))
    rows = [
        (group, Decimal(value) / 100, rng.randint(1, 9))
        for group in "ab"
        for value in cents
    ]
    histogram_df = literal_table(
        spark, rows, "part string, value decimal(22,2), n bigint"
    )
    expected = [
        (*row, sum(n for part, value, n in rows if part == row[0] and value < row[1]))
        for row in rows
    ]
    assert_same_rows(
        with_exclusive_prefix_sums(histogram_df, "value", ["n"], by=["part"]).collect(),
        expected,
    )


@pytest.fixture(scope="module")
def groups():
    """Return narrow groups, wide groups around a 64-slot boundary, a repeated itemset, and a group with every item."""
    rng = random.Random(3)
    items_by_group = {
        (f"o{n % 9}", n): set(rng.sample(range(14), rng.randint(1, 4)))
        for n in range(120)
    }
    items_by_group |= {
        ("busy", slot): set(rng.sample(range(9), rng.randint(3, 7)))
        for slot in [-1, 0, 1, 62, 63, 64, 65]
    }
    items_by_group |= {
        (f"bundle{index}", 0): {1, 3, 5, 7, 11, index} for index in range(4)
    }
    return items_by_group | {
        ("giant", 5): set(range(16)),
        ("other", 63): set(range(8, 14)),
    }


@pytest.fixture(scope="module")
def packed(spark, groups):
    rows = [(*group, item) for group, items in groups.items() for item in items]
    return pack_groups(
        literal_table(spark, rows, "owner string, slot int, item int"), narrow_items=3
    )


def brute_force_frequent_itemsets(groups, sizes, min_support):
    counts = Counter()
    for items in groups.values():
        counts.update(
            itemset for size in sizes for itemset in combinations(sorted(items), size)
        )
    return {itemset: count for itemset, count in counts.items() if count >= min_support}


def test_pack_groups_preserves_group_and_item_counts(groups, packed):
    assert group_count(packed) == len(groups)
    assert {
        (item,): count for item, count in item_counts(packed).collect()
    } == brute_force_frequent_itemsets(groups, [1], 1)


@pytest.mark.parametrize("minimum", [1, 3, 6])
def test_pair_counts_are_exact_for_narrow_and_wide_groups(groups, packed, minimum):
    expected = [
        (*pair, count)
        for pair, count in brute_force_frequent_itemsets(groups, [2], minimum).items()
    ]
    assert_same_rows(pair_counts(packed, minimum).collect(), expected)


def test_pair_counts_are_exact_across_tiles(spark):
    members_df = spark.range(600).selectExpr(
        "'busy' AS owner", "explode(array(1, 2, 3)) AS slot", "id AS item"
    )
    pairs_df = pair_counts(pack_groups(members_df), 3)
    assert tuple(
        pairs_df.selectExpr("count(*)", "min(together)", "max(together)").first()
    ) == (600 * 599 // 2, 3, 3)


def test_frequent_itemsets_are_exact_for_narrow_and_wide_groups(groups, packed):
    expected = [
        (list(itemset), count)
        for itemset, count in brute_force_frequent_itemsets(
            groups, range(2, 17), 4
        ).items()
    ]
    assert max(len(itemset) for itemset, _ in expected) >= 4
    assert_same_rows(find_frequent_itemsets(packed, 4).collect(), expected)
