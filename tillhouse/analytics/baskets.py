"""Market basket analysis. A basket is all products one customer bought on one day, with no size limit."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.numbers import ratio
from tillhouse.operators.cooccurrence import (
    find_frequent_itemsets,
    group_count,
    pack_groups,
    pair_counts,
    with_item_counts,
)
from tillhouse.operators.frames import join_calendar
from tillhouse.sources.tables import Source, Tables, open_tables


def _build_baskets(tables: Tables) -> DataFrame:
    sales = join_calendar(tables["fact_sales"])
    basket_items = sales.selectExpr(
        "customer_id AS owner", "unix_date(full_date) AS slot", "product_id AS item"
    )
    return pack_groups(basket_items.distinct())


def product_affinity(
    spark: SparkSession, source: Source, min_baskets: int = 3
) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_baskets`` baskets, with confidence and lift."""
    baskets = _build_baskets(open_tables(spark, source))
    return with_item_counts(pair_counts(baskets, min_baskets), baskets).selectExpr(
        "item_a AS product_a",
        "item_b AS product_b",
        "together AS pair_baskets",
        "groups_a AS baskets_a",
        "groups_b AS baskets_b",
        f"{ratio('together', 'groups_a')} AS confidence",
        f"{ratio(f'double(together) * {group_count(baskets)}', 'double(groups_a) * groups_b')} AS lift",
    )


def frequent_product_sets(
    spark: SparkSession, source: Source, min_baskets: int = 3, one_in: int = 1000
) -> DataFrame:
    """Return itemsets of any size with at least ``min_baskets`` baskets and support of at least ``1 / one_in``."""
    baskets = _build_baskets(open_tables(spark, source))
    basket_count = group_count(baskets)
    min_support_count = max(min_baskets, (basket_count + one_in - 1) // one_in)
    return find_frequent_itemsets(baskets, min_support_count).selectExpr(
        "array_join(items, '|') AS products",
        "size(items) AS set_size",
        "together AS baskets",
        f"{ratio('together', str(basket_count))} AS support",
    )
