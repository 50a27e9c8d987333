"""Recommendations of products that a customer has not yet purchased."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillhouse.operators.frames import join_calendar
from tillhouse.operators.joins import join_dimension
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Source, open_tables

# Prior weight, in purchases, used to smooth each customer's preferences towards the global distribution.
_PRIOR_PURCHASES = 2


def product_recommendations(
    spark: SparkSession,
    source: Source,
    as_of: date = date(2024, 10, 1),
    count: int = 10,
) -> DataFrame:
    """Return each customer's top ``count`` unpurchased products, based on sales before ``as_of``.

    A product's score is the probability that the customer's next purchase is in its category, times its
    share of that category's buyers. The ranking within a category is therefore the same for all customers.
    If a customer has purchased n products in a category, only its top n + ``count`` need to be candidates,
    and likewise for the whole catalogue. This gives the exact top-k without a customer-product cross join.
    """
    tables = open_tables(spark, source)
    sales = join_calendar(
        tables["fact_sales"], last=as_of - timedelta(days=1)
    ).selectExpr("customer_id", "product_id")
    products = tables["dim_product"].selectExpr("product_id", "category")
    purchases = materialize(join_dimension(sales, products, "product_id").distinct())

    raw_candidates = _generate_candidates(purchases, count)
    flagged = raw_candidates.unionByName(
        purchases.drop("category").selectExpr("*", "true AS owned"),
        allowMissingColumns=True,
    )
    # A customer has at most three rows per product, so the aggregation and the window can share one shuffle.
    candidates = (
        flagged.repartition("customer_id")
        .groupBy("customer_id", "product_id")
        .agg(
            expr("max(weight) AS weight"),
            expr("max(purchases) AS purchases"),
            expr("any(owned) AS owned"),
        )
    )
    ranked = candidates.where("owned IS NULL").selectExpr(
        "customer_id",
        "row_number() OVER (PARTITION BY customer_id ORDER BY weight DESC, product_id) AS item_rank",
        "product_id",
        f"weight / (max(purchases) OVER (PARTITION BY customer_id) + {_PRIOR_PURCHASES}) AS score",
    )
    return ranked.where(f"item_rank <= {count}")


def _generate_candidates(purchases: DataFrame, count: int) -> DataFrame:
    """Return weighted candidates: enough top products per ranking to include ``count`` unpurchased ones.

    Each product is ranked twice: within its category (``shelf`` is the category) and globally (``shelf`` is null).
    """
    exploded = purchases.selectExpr(
        "customer_id", "product_id", "explode(array(category, NULL)) AS shelf"
    )
    rank_expr = "bigint(row_number() OVER (PARTITION BY shelf ORDER BY buyers DESC, product_id))"
    product_ranks = materialize(
        exploded.groupBy("shelf", "product_id")
        .agg(expr("count(*) AS buyers"))
        .withColumn("all_buyers", purchases.selectExpr("count(*)").scalar())
        .selectExpr(
            f"struct(shelf, {rank_expr} AS rank) AS place",
            "product_id",
            "buyers / sum(buyers) OVER (PARTITION BY shelf) AS shelf_share",
            "buyers / all_buyers AS shop_share",
        )
    )
    candidate_ranks = (
        exploded.groupBy("customer_id", "shelf")
        .agg(expr("count(*) AS owns"))
        .selectExpr("*", f"explode(sequence(1, owns + {count})) AS rank")
        .selectExpr("customer_id", "owns", "struct(shelf, rank) AS place")
    )
    return join_dimension(candidate_ranks, product_ranks, "place").selectExpr(
        "customer_id",
        "product_id",
        f"IF(place.shelf IS NULL, 0, owns * shelf_share) + {_PRIOR_PURCHASES} * shop_share AS weight",
        "IF(place.shelf IS NULL, owns, NULL) AS purchases",
    )
