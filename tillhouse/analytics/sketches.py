"""Approximate aggregations using mergeable sketches, for when shuffling every key is too expensive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillhouse.operators.frames import join_calendar
from tillhouse.operators.joins import join_dimension
from tillhouse.sources.store import Folder, TableStore
from tillhouse.sources.tables import Source, open_tables

# 2^14 registers: 8 KB per sketch and a standard error of 0.8%.
_HLL_PRECISION = 14

PERCENTILES = (25, 50, 75, 90, 99)
_QUANTILE_ACCURACY = 10_000

# Counter error is at most 0.02% of a shard's rows, and a key outside a shard's top k accounts for at most
# 0.1% of them. The error of a summed estimate is therefore within 0.13% of the total row count.
_COUNTERS = 10_000
_REPORTED_PER_SHARD = 1_000
_SHARDS = 256


def approx_distinct_buyers(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Estimate distinct buyers by month and channel, with subtotals and a grand total.

    Publishes ``buyer_sketches``, one HyperLogLog sketch per month and channel. All totals are computed by
    merging these sketches, so new groupings don't need to rescan the sales.
    """
    tables = open_tables(spark, source)
    store = TableStore(spark, target)
    by_id = join_calendar(tables["fact_sales"]).groupBy(
        expr("trunc(full_date, 'MM') AS sale_month"), "channel_id"
    )
    sketches = by_id.agg(
        expr("count(*) AS num_sales"),
        expr(f"hll_sketch_agg(xxhash64(customer_id), {_HLL_PRECISION}) AS buyers"),
    )
    by_name = sketches.join(tables["dim_channel"], "channel_id").groupBy(
        "sale_month", "channel_name"
    )
    merged = by_name.agg(
        expr("sum(num_sales) AS num_sales"), expr("hll_union_agg(buyers) AS buyers")
    )
    buyer_sketches = store.replace("buyer_sketches", merged)
    store.publish()
    return buyer_sketches.cube("sale_month", "channel_name").agg(
        expr("sum(num_sales) AS num_sales"),
        expr("hll_sketch_estimate(hll_union_agg(buyers)) AS approx_buyers"),
    )


def approx_order_value_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate order value percentiles per channel and category, with a rank error of at most 0.01%."""
    tables = open_tables(spark, source)
    sales = join_dimension(tables["fact_sales"], tables["dim_channel"], "channel_id")
    sales = join_dimension(
        sales, tables["dim_product"].select("product_id", "category"), "product_id"
    )
    probabilities = ", ".join(str(percentile / 100) for percentile in PERCENTILES)
    stats = sales.groupBy("channel_name", "category").agg(
        expr("count(*) AS num_sales"),
        expr(
            f"percentile_approx(revenue, array({probabilities}), {_QUANTILE_ACCURACY}) AS quantiles"
        ),
    )
    exploded = stats.selectExpr(
        "*",
        f"inline(arrays_zip(array{PERCENTILES}, quantiles)) AS (percentile, order_value)",
    )
    return exploded.selectExpr(
        "channel_name", "category", "percentile", "num_sales", "order_value"
    )


def approx_heavy_hitters(
    spark: SparkSession, source: Source, min_share: float = 0.0075
) -> DataFrame:
    """Find the most frequent customers and products in sales, such as shared walk-in accounts, in one pass.

    The default ``min_share`` returns every ID with at least 1% of all sales and none with under 0.5%.
    """
    key_cols = ("customer_id", "product_id")
    sales = open_tables(spark, source)["fact_sales"]
    # Shard the aggregation so that no single task has to merge the counters from every partition.
    shards = sales.selectExpr(
        *key_cols, f"pmod(spark_partition_id(), {_SHARDS}) AS shard"
    ).groupBy("shard")
    top_k_aggs = [
        expr(f"approx_top_k({name}, {_REPORTED_PER_SHARD}, {_COUNTERS}) AS {name}")
        for name in key_cols
    ]
    estimates = (
        shards.agg(*top_k_aggs)
        .unpivot([], list(key_cols), "column_name", "top")
        .selectExpr("column_name", "inline(top) AS (key_value, seen)")
        .groupBy("column_name", "key_value")
        .agg(expr("sum(seen) AS approx_rows"))
    )
    return estimates.where(
        estimates.approx_rows >= sales.selectExpr(f"count(*) * {min_share}").scalar()
    )
