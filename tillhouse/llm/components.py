"""Connected components, computed in memory for small graphs or with distributed joins for graphs of any size."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.llm.workspace import Workspace
from tillhouse.operators.joins import join_dimension


def find_local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node id in the component of each node from ``0`` to ``num_nodes - 1``."""
    roots = np.arange(num_nodes)
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, compressed := roots[roots]):
            roots = compressed
    return roots


def connected_components(input_edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest id in its component, given edges in long columns ``a`` and ``b``.

    Root nodes have no row of their own. Large-star and small-star steps alternate until only stars remain (Kiveris
    et al., "Connected components in MapReduce and beyond", 2014), which takes a logarithmic number of iterations
    even on a chain. Minima use map-side aggregation, and joins are salted for high-degree nodes.
    """
    edges = workspace.keep(
        input_edges.where("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = workspace.keep(_small_star(_large_star(edges)))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, is_leaf)")
    return (
        endpoints.groupBy("node")
        .agg(expr("any(is_leaf) AND count(*) > 1 AS tangled"))
        .where("tangled")
        .count()
        == 0
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = edges.groupBy("node").agg(expr("min(root)")).toDF("root", "least")
    return join_dimension(edges, min_neighbours, "root", "left").selectExpr(
        "node", "coalesce(least, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(expr("min(root) AS least"))
    return (
        join_dimension(edges, min_neighbours, "node")
        .selectExpr("IF(root = least, node, root) AS node", "least AS root")
        .distinct()
    )
