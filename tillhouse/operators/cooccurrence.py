"""Exact co-occurrence counts for items in groups, such as products in baskets.

A group is keyed by an ``owner`` and an integer ``slot``, for example a customer and a day number.
Groups of every size are counted, but only narrow ones are exploded into pairs, at most 32 rows per item.
Wide groups are encoded as bitmasks, each covering 64 slots of one owner, and counted by intersection.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import join_dimension
from tillhouse.sources.scratch import materialize

MAX_NARROW_ITEMS = 64
_TILE_ITEMS = 256


def pack_groups(
    memberships: DataFrame, narrow_items: int = MAX_NARROW_ITEMS
) -> DataFrame:
    """Pack distinct (owner, slot, item) rows into sorted arrays of at most ``narrow_items`` items.

    A narrow group fits in one row. A ``wide`` group spans several rows, numbered by ``chunk`` from 0.
    """
    partition_clause = "PARTITION BY owner, slot"
    chunked = memberships.selectExpr(
        "*",
        f"(row_number() OVER ({partition_clause} ORDER BY item) - 1) DIV {narrow_items} AS chunk",
        f"lead(true, {narrow_items}) OVER ({partition_clause} ORDER BY item) AS continues",
    )
    return materialize(
        chunked.groupBy("owner", "slot", "chunk").agg(
            expr("chunk > 0 OR count(continues) > 0 AS wide"),
            expr("sort_array(collect_list(item)) AS items"),
        )
    )


def group_count(packed: DataFrame) -> int:
    """Return the number of groups."""
    return packed.where("chunk = 0").count()


def item_counts(packed: DataFrame) -> DataFrame:
    """Count the ``groups`` that contain each ``item``."""
    return (
        packed.selectExpr("explode(items) AS item")
        .groupBy("item")
        .agg(expr("count(*) AS groups"))
    )


def pair_counts(packed: DataFrame, min_groups: int) -> DataFrame:
    """Count co-occurrences (``together``) of each pair ``item_a`` < ``item_b`` in at least ``min_groups`` groups."""
    pairs = (
        packed.where("NOT wide AND size(items) > 1")
        .selectExpr("items", "posexplode(items) AS (position, item_a)")
        .selectExpr(
            "item_a", "explode(slice(items, position + 2, size(items))) AS item_b"
        )
        .groupBy("item_a", "item_b")
        .agg(expr("count(*) AS together"))
    )
    wide_groups = packed.where("wide")
    if not wide_groups.isEmpty():
        pairs = materialize(pairs)
        masks = materialize(_build_bitmasks(wide_groups, min_groups))
        counts = union_all(
            [pairs, _count_common_pairs(masks), _count_rare_pairs(pairs, masks)]
        )
        pairs = counts.groupBy("item_a", "item_b").agg(
            expr("sum(together) AS together")
        )
    return pairs.where(f"together >= {min_groups}")


def with_item_counts(pairs: DataFrame, packed: DataFrame) -> DataFrame:
    """Add ``groups_a`` and ``groups_b``, the number of groups that contain each item of a pair."""
    counts = item_counts(packed)
    return pairs.join(counts.toDF("item_a", "groups_a"), "item_a").join(
        counts.toDF("item_b", "groups_b"), "item_b"
    )


def _build_bitmasks(wide_groups: DataFrame, min_groups: int) -> DataFrame:
    """Build a bitmask (``bits``) of the wide groups that contain each item, per 64-slot ``word``.

    An item is ``common`` if it occurs in at least ``min_groups`` wide groups, so that its pairs could reach
    the threshold from wide groups alone.
    """
    members = wide_groups.selectExpr(
        "struct(owner, shiftright(slot, 6) AS span) AS word",
        "slot",
        "explode(items) AS item",
    )
    masks = members.groupBy("word", "item").agg(
        expr("bit_or(shiftleft(1L, slot & 63)) AS bits")
    )
    common_flags = masks.groupBy("item").agg(
        expr(f"sum(bit_count(bits)) >= {min_groups} AS common")
    )
    return join_dimension(masks, common_flags, "item")


def _count_common_pairs(masks: DataFrame) -> DataFrame:
    """Count pairs of common items in wide groups, using a bit-matrix product split into evenly sized tiles."""
    tiled = (
        masks.where("common")
        .selectExpr(
            "*", f"ceil(count(*) OVER (PARTITION BY word) / {_TILE_ITEMS}) AS tiles"
        )
        .selectExpr(
            "word",
            "item",
            "bits",
            "pmod(hash(item), tiles) AS own",
            "explode(sequence(0, tiles - 1))",
        )
    )
    join_keys = ["word", "tile_a", "tile_b"]
    # The join fans out, so set the partition count explicitly to stop AQE from coalescing its small inputs.
    num_partitions = int(masks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left = tiled.toDF("word", "item_a", "bits_a", "tile_a", "tile_b").repartition(
        num_partitions, *join_keys
    )
    right = tiled.toDF("word", "item_b", "bits_b", "tile_b", "tile_a")
    overlapping = left.join(right, join_keys).where(
        "(bits_a & bits_b) <> 0 AND item_a < item_b"
    )
    return overlapping.selectExpr(
        "item_a", "item_b", "bigint(bit_count(bits_a & bits_b)) AS together"
    )


def _count_rare_pairs(narrow_pairs: DataFrame, masks: DataFrame) -> DataFrame:
    """Count wide-group co-occurrences for pairs with a rare item that can still reach the threshold.

    Such a pair must occur in at least one narrow group, so it is already in ``narrow_pairs`` and only needs
    a lookup. As a result, a few very large groups never generate candidate pairs of their own.
    """
    probes = narrow_pairs.selectExpr(
        "item_a", "item_b", "stack(2, item_a, item_b, item_b, item_a) AS (item, other)"
    )
    rare_masks = masks.where("NOT common").drop("common")
    other_masks = masks.selectExpr(
        "word", "item AS other", "bits AS other_bits", "common"
    )
    matched = (
        probes.join(rare_masks, "item")
        .join(other_masks, ["word", "other"])
        .where("common OR item = item_a")
    )
    return matched.selectExpr(
        "item_a", "item_b", "bigint(bit_count(bits & other_bits)) AS together"
    )


def find_frequent_itemsets(packed: DataFrame, min_groups: int) -> DataFrame:
    """Return every sorted itemset of two or more ``items`` with support (``together``) of at least ``min_groups``.

    Itemsets grow by one item per pass. For each frequent ``prefix`` it contains, a group keeps the suffix
    (``rest``) of items that may still extend that prefix; groups with the same prefix and suffix are
    aggregated into one weighted row. Nothing is kept in executor memory between passes.
    """
    pairs = materialize(pair_counts(packed, min_groups))
    level = pairs.selectExpr("array(item_a) AS prefix", "item_b AS item", "together")
    levels = [level]

    # Keep only items that occur in a frequent pair. There are at most (all memberships / min_groups) of them,
    # which bounds the array size regardless of the original group size.
    frequent_items = pairs.selectExpr(
        "explode(array(item_a, item_b)) AS item"
    ).distinct()
    members = packed.where("wide OR size(items) > 2").selectExpr(
        "owner", "slot", "explode(items) AS item"
    )
    groups = join_dimension(members, frequent_items, "item", "semi").groupBy(
        "owner", "slot"
    )
    transactions = groups.agg(expr("sort_array(collect_list(item)) AS rest"))
    projected = _extend_prefixes(
        transactions.selectExpr("slice(rest, 1, 0) AS prefix", "rest", "1L AS weight")
    )

    while not level.isEmpty():
        extensions = level.groupBy("prefix").agg(
            expr("collect_list(item) AS extensions")
        )
        pruned = join_dimension(
            projected.where("size(rest) > 1"), extensions, "prefix"
        ).selectExpr("prefix", "array_intersect(rest, extensions) AS rest", "weight")
        projected = materialize(
            _extend_prefixes(pruned)
            .groupBy("prefix", "rest")
            .agg(expr("sum(weight) AS weight"))
        )
        candidates = projected.selectExpr("prefix", "explode(rest) AS item", "weight")
        support_counts = candidates.groupBy("prefix", "item").agg(
            expr("sum(weight) AS together")
        )
        level = materialize(support_counts.where(f"together >= {min_groups}"))
        levels.append(level)
    return union_all(levels).selectExpr(
        "array_append(prefix, item) AS items", "together"
    )


def _extend_prefixes(df: DataFrame) -> DataFrame:
    """Emit a row per item of ``rest`` except the last, appending it to ``prefix`` and keeping the items after it."""
    exploded = df.where("size(rest) > 1").selectExpr(
        "*", "explode(sequence(1, size(rest) - 1)) AS position"
    )
    return exploded.selectExpr(
        "array_append(prefix, element_at(rest, position)) AS prefix",
        "slice(rest, position + 1, size(rest)) AS rest",
        "weight",
    )
