"""Even sharding that co-locates linked documents, using balanced label propagation and only built-in SQL functions.

Based on Ugander and Backstrom, "Balanced label propagation for partitioning massive graphs" (2013). Documents are
first assigned round-robin. In each iteration, a linked document proposes a move to the shard with most of its
neighbours. Adjacent nodes never move together, so every move reduces the edge cut and nothing oscillates. A quota for
each pair of shards admits the best moves: as many as go the other way, plus the target's free capacity. Unlinked
documents don't affect the edge cut, so they are assigned last and fill the remaining capacity.
"""

import logging
from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.llm.corpus import DIGEST_EXPR, select_id_and_text
from tillhouse.llm.workspace import Workspace, broadcast_if_small, join_lookup_table
from tillhouse.operators.joins import join_dimension

ID_BYTES = 8

# Rows are ranked in bands (buckets) of about this size, so no task sorts a whole shard.
_ROWS_PER_BAND = 2_000_000
_MIN_BANDS = 1024

log = logging.getLogger(__name__)


def shard_documents(
    docs: DataFrame,
    num_shards: int,
    links: DataFrame | None = None,
    max_steps: int = 10,
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a consecutive ``slot`` in it. Shard row counts differ by at most one.

    ``links`` holds ``left_id``, ``right_id`` pairs. By default, duplicate texts are linked to one representative copy.
    A group larger than a shard is split. Returns ``doc_id``, ``size`` (bytes of text and id), ``text_crc32``,
    ``shard`` and ``slot``. Slot order is pseudo-random, and the result is deterministic.

    Null texts are treated as empty, and text length does not affect balancing. Rows with null or duplicate ids are all
    assigned; a link to a duplicate id applies to one of its rows. Links are deduplicated, and those with an unknown or
    null endpoint are dropped. Other columns are ignored; empty input gives empty output. Logs a warning if propagation
    does not converge within ``max_steps``.
    """
    if num_shards < 1:
        raise ValueError("There must be a shard at least")
    with Workspace(docs.sparkSession) as workspace:
        metadata = select_id_and_text(docs).selectExpr(
            "doc_id",
            f"{DIGEST_EXPR} AS digest",
            f"octet_length(text) + {ID_BYTES}L AS size",
            "crc32(text) AS text_crc32",
        )
        persisted_metadata = workspace.keep(metadata)
        layout = _ShardLayout(persisted_metadata.count(), num_shards, workspace)
        band_expr = f"pmod(xxhash64(doc_id, digest), {layout.bands})"
        nodes = workspace.keep(
            _with_distributed_rank(
                persisted_metadata,
                "node",
                [],
                band_expr,
                "doc_id, digest",
                layout.bands,
            )
        )
        edges = (
            _duplicate_text_edges(nodes, workspace)
            if links is None
            else _links_to_node_edges(links, nodes)
        )
        sharded_nodes = layout.fill(
            nodes.drop("digest"), layout.propagate(edges, max_steps)
        )
        band_expr = f"pmod(xxhash64(node), {layout.bands})"
        ranked_nodes = _with_distributed_rank(
            workspace.keep(sharded_nodes),
            "slot",
            ["shard"],
            band_expr,
            "node",
            num_shards * layout.bands,
        )
        return workspace.result(
            ranked_nodes.selectExpr(
                "doc_id", "size", "text_crc32", "CAST(shard AS int) AS shard", "slot"
            )
        )


class _ShardLayout:
    """Assigns nodes numbered 0 to ``size - 1`` to shards whose capacities sum to exactly ``size``."""

    def __init__(self, size: int, num_shards: int, workspace: Workspace):
        self.shards, self.work = num_shards, workspace
        self.bands = max(size // _ROWS_PER_BAND, _MIN_BANDS)
        self._capacity = (
            f"{size // num_shards}L + IF(shard < {size % num_shards}, 1, 0)"
        )

    def propagate(self, links: DataFrame, max_steps: int) -> DataFrame:
        """Return the ``shard`` of each linked ``node`` once no quota admits another move, or after ``max_steps``."""
        # Add self-loops so each node gets its own shard without an extra join.
        symmetric_edges_expr = "stack(4, a, b, b, a, a, a, b, b) AS (node, neighbour)"
        edges = self.work.keep(
            links.where("a != b").selectExpr(symmetric_edges_expr).distinct()
        )
        proposals = self.work.keep(
            _propose_moves(edges.selectExpr("*", f"neighbour % {self.shards} AS shard"))
        )
        for step in count():
            num_linked, num_proposed = proposals.selectExpr(
                "count(*)", "count(target)"
            ).first()
            if not num_proposed:
                break
            free_capacity = broadcast_if_small(
                self.work.keep(self._room(proposals).toDF("target", "room")),
                self.shards,
            )
            moves = self.work.keep(
                _select_independent_moves(
                    proposals.join(free_capacity, "target"), num_proposed, edges
                )
            )
            quotas = self.work.keep(_compute_move_quotas(moves))
            if quotas.isEmpty():
                break
            if step == max_steps:
                log.warning(
                    "Label propagation stopped after %d steps, before it had settled",
                    max_steps,
                )
                break
            with_targets = join_lookup_table(
                proposals.select("node", "shard"),
                self._admitted(moves, num_proposed, quotas),
                num_proposed,
                "left",
            )
            neighbour_shards = with_targets.selectExpr(
                "node AS neighbour", "coalesce(target, shard) AS shard"
            )
            proposals = self.work.keep(
                _propose_moves(join_lookup_table(edges, neighbour_shards, num_linked))
            )
        return proposals.select("node", "shard")

    def fill(self, nodes: DataFrame, assignments: DataFrame) -> DataFrame:
        """Return all nodes with a shard. Those missing from ``assignments`` fill the free capacity in shard order."""
        cumulative_capacity = self._room(assignments).selectExpr(
            "sum(room) OVER (ORDER BY shard) AS room_end"
        )
        bounds = cumulative_capacity.selectExpr(
            "sort_array(collect_list(room_end))"
        ).scalar()
        joined = join_lookup_table(nodes, assignments, assignments.count(), "left")
        unassigned = _with_distributed_rank(
            joined.where("shard IS NULL"),
            "turn",
            [],
            f"node % {self.bands}",
            "node",
            self.bands,
        )
        newly_assigned = unassigned.withColumn("bounds", bounds).selectExpr(
            *nodes.columns, "size(filter(bounds, bound -> bound <= turn)) AS shard"
        )
        return joined.where("shard IS NOT NULL").unionByName(newly_assigned)

    def _room(self, assignments: DataFrame) -> DataFrame:
        zero_loads = self.work.spark.range(0, self.shards, 1, 1).selectExpr(
            "id AS shard", "0 AS load"
        )
        loads = (
            assignments.selectExpr("shard", "1 AS load")
            .unionByName(zero_loads)
            .groupBy("shard")
        )
        return loads.agg(expr(f"{self._capacity} - sum(load) AS room")).coalesce(1)

    def _admitted(
        self, moves: DataFrame, max_moves: int, quotas: DataFrame
    ) -> DataFrame:
        """Return the highest-gain moves that fit within each shard pair's quota."""
        band_expr = f"struct(-floor(log2(gain)), pmod(xxhash64(node), {self.bands}))"
        ranked_moves = _with_distributed_rank(
            moves, "turn", ["shard", "target"], band_expr, "gain DESC, node", max_moves
        )
        ranked_moves = ranked_moves.join(
            broadcast_if_small(quotas, self.shards**2), ["shard", "target"]
        )
        return ranked_moves.where("turn < quota").select("node", "target")


def _duplicate_text_edges(nodes: DataFrame, workspace: Workspace) -> DataFrame:
    groups = nodes.groupBy("digest").agg(
        expr("min(node) AS a"), expr("count(*) AS copies")
    )
    duplicate_groups = workspace.keep(groups.where("copies > 1"))
    return join_lookup_table(
        nodes, duplicate_groups, duplicate_groups.count()
    ).selectExpr("a", "node AS b")


def _links_to_node_edges(links: DataFrame, nodes: DataFrame) -> DataFrame:
    node_lookup = nodes.groupBy("doc_id").agg(expr("min(node) AS node"))
    left = node_lookup.toDF("left_id", "a")
    right = node_lookup.toDF("right_id", "b")
    return join_dimension(
        join_dimension(links.select("left_id", "right_id"), left, "left_id"),
        right,
        "right_id",
    ).select("a", "b")


def _propose_moves(labelled_edges: DataFrame) -> DataFrame:
    """Return each node's current shard and proposed ``target``, the shard with most of its neighbours.

    ``target`` is null unless it has more neighbours than the current shard. Ties are broken by hash.
    """
    votes = labelled_edges.groupBy("node", "shard").agg(
        expr("count_if(node != neighbour) AS votes"),
        expr("any(node = neighbour) AS is_own"),
    )
    node_stats = votes.groupBy("node").agg(
        expr("max(IF(is_own, shard, NULL)) AS shard"),
        expr("max(IF(is_own, votes, NULL)) AS at_home"),
        expr("sum(votes) AS degree"),
        expr("max(struct(votes, hash(node, shard), shard)) AS best"),
    )
    return node_stats.selectExpr(
        "* EXCEPT (best)",
        "IF(best.votes > at_home, best.shard, NULL) AS target",
        "best.votes - at_home AS gain",
    )


def _select_independent_moves(
    proposals: DataFrame, max_moves: int, edges: DataFrame
) -> DataFrame:
    """Select the moves that outrank all neighbouring proposals: targets with free capacity first, then low degree."""
    priority_expr = "struct(room = 0, degree, node, shard, target, gain, room) AS wish"
    priorities = proposals.selectExpr("node AS neighbour", priority_expr)
    best_proposals = (
        join_lookup_table(edges, priorities, max_moves)
        .groupBy("node")
        .agg(expr("min(wish) AS wish"))
    )
    return best_proposals.where("wish.node = node").select(
        "node", "wish.shard", "wish.target", "wish.gain", "wish.room"
    )


def _compute_move_quotas(moves: DataFrame) -> DataFrame:
    """Return the number of moves allowed for each source and target shard, omitting zero quotas."""
    pair_window = "OVER (PARTITION BY least(shard, target), greatest(shard, target))"
    reserved_expr = (
        "sum(asked - swaps) OVER (PARTITION BY target ORDER BY shard) - (asked - swaps)"
    )
    return (
        moves.groupBy("shard", "target", "room")
        .agg(expr("count(*) AS asked"))
        .coalesce(1)
        .selectExpr(
            "*", f"IF(count(*) {pair_window} = 2, min(asked) {pair_window}, 0) AS swaps"
        )
        .selectExpr(
            "shard",
            "target",
            f"swaps + least(asked - swaps, greatest(room - ({reserved_expr}), 0)) AS quota",
        )
        .where("quota > 0")
    )


def _with_distributed_rank(
    df: DataFrame,
    rank_col: str,
    partition_cols: Sequence[str],
    band_expr: str,
    order_by: str,
    max_bands: int,
) -> DataFrame:
    """Add a zero-based rank per group, by ``band_expr`` then ``order_by``. Only band counts go to a single task."""
    keys = [*partition_cols, "band"]
    banded = df.selectExpr("*", f"{band_expr} AS band")
    partition_clause = (
        f"PARTITION BY {', '.join(partition_cols)}" if partition_cols else ""
    )
    band_counts = banded.groupBy(*keys).count()
    offsets = band_counts.selectExpr(
        *keys, f"sum(count) OVER ({partition_clause} ORDER BY band) - count AS base"
    )
    rank_expr = f"base + row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by}) - 1 AS {rank_col}"
    return banded.join(broadcast_if_small(offsets, max_bands), keys).selectExpr(
        *df.columns, rank_expr
    )
