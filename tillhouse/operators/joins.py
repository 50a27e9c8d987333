"""Many-to-one joins that handle skewed keys, such as a walk-in account that appears in most rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tillhouse.sources.scratch import materialize

# The target salt bucket size is 1 / MAX_SALT_BUCKETS of all rows or MIN_SHARE_ROWS, whichever is larger.
# Fewer than MAX_SALT_BUCKETS keys can exceed that size, which bounds the broadcast list of hot keys.
MAX_SALT_BUCKETS = 20_000
MIN_SHARE_ROWS = 2_000


def fits_in_broadcast(rows: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def join_dimension(
    rows: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "inner",
    spread_by: str | None = None,
) -> DataFrame:
    """Join ``rows`` to a dimension that is unique on ``key``; ``how`` is inner, left, semi or anti.

    A dimension within the broadcast threshold is broadcast to avoid shuffling ``rows``. Larger
    dimensions fall back to :func:`salted_join`.
    """
    if fits_in_broadcast(dimension):
        return rows.join(broadcast(dimension), key, how)
    return salted_join(rows, dimension, key, how, spread_by)


def salted_join(
    rows: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "inner",
    spread_by: str | None = None,
) -> DataFrame:
    """Run a shuffle join that salts hot keys and replicates their dimension rows across the salt buckets.

    Key counts are computed once, eagerly. By default the salt comes from the partition id, which needs no extra
    column and spreads exact duplicates, but blocks predicate pushdown, so filter before joining. If that isn't
    possible, set ``spread_by`` to a high-cardinality column to salt on, which preserves pushdown.
    """
    skewed_keys = materialize(hot_keys(rows, key))
    if skewed_keys.isEmpty():
        return rows.join(dimension, key, how)
    salt_expr = f"pmod(xxhash64({spread_by or 'spark_partition_id()'}), coalesce(shares, 1)) AS salt"
    # Null can be a hot key too, so look up the bucket count with a null-safe comparison.
    with_bucket_counts = rows.join(
        broadcast(skewed_keys.toDF("hot_key", "shares")),
        expr(f"{key} <=> hot_key"),
        "left",
    )
    salted_dim = dimension.join(broadcast(skewed_keys), key, "left").selectExpr(
        "* EXCEPT (shares)", "explode(sequence(0, coalesce(shares, 1) - 1)) AS salt"
    )
    return (
        with_bucket_counts.selectExpr("* EXCEPT (hot_key, shares)", salt_expr)
        .join(salted_dim, [key, "salt"], how)
        .drop("salt")
    )


def hot_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the keys with too many rows for one task, with their salt bucket counts in ``shares``."""
    key_counts = rows.groupBy(key).agg(expr("count(*) AS key_rows"))
    bucket_size = key_counts.selectExpr(
        f"greatest(ceil(sum(key_rows) / {MAX_SALT_BUCKETS}), {MIN_SHARE_ROWS})"
    ).scalar()
    bucket_counts = key_counts.withColumn("share_rows", bucket_size).selectExpr(
        key, "ceil(key_rows / share_rows) AS shares"
    )
    return bucket_counts.where("shares > 1")


def anti_join_history(
    rows: DataFrame, history: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``rows`` whose keys are not in a large ``history`` table. Expects few ``rows`` per key."""
    return rows.join(_prune_history_keys(rows, history, list(keys)), list(keys), "anti")


def semi_join_history(
    rows: DataFrame, history: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``rows`` whose keys are in ``history``; the complement of :func:`anti_join_history`."""
    return rows.join(_prune_history_keys(rows, history, list(keys)), list(keys), "semi")


def _prune_history_keys(
    rows: DataFrame, history: DataFrame, keys: list[str]
) -> DataFrame:
    """Return the history keys, filtered to the batch's keys if those are small enough to broadcast.

    Semi and anti joins can't broadcast their left side, so without pruning they would shuffle the full
    history for every small batch.
    """
    history_keys = history.select(*keys)
    batch_keys = rows.select(*keys)
    return (
        history_keys.join(broadcast(batch_keys), keys, "semi")
        if fits_in_broadcast(batch_keys)
        else history_keys
    )
