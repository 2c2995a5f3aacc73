"""Distributed connected components using iterative graph contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.dataframes import salted_left_join, with_group_totals
from tickloom.llm.frames import settle


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edge list (``a``, ``b``) with ``component``, the smallest node it can reach.

    Each iteration assigns every node to the cluster of the minimum-rank node within two hops, then
    drops intra-cluster edges. After the first iteration, nodes are ranked by hash so that long
    chains also shrink by a constant factor. Self-loops are ignored.
    """
    edges = settle(edges.filter("a != b").select("a", "b").distinct())
    labels = edges.selectExpr("a AS node", "a AS label").limit(0)
    iteration = 0
    while not edges.isEmpty():
        clusters = settle(_assign_clusters(edges, iteration))
        labels = (
            clusters if iteration == 0 else settle(_propagate_labels(labels, clusters))
        )
        edges = settle(_contract_edges(edges, clusters))
        iteration += 1
    return with_group_totals(labels, "label", "node", component=("min", "node")).select(
        "node", "component"
    )


def _assign_clusters(edges: DataFrame, iteration: int) -> DataFrame:
    def min_rank_label(column: str) -> Column:
        return F.min_by(
            column, F.xxhash64(column, F.lit(iteration)) if iteration else F.col(column)
        ).alias("label")

    adjacency = edges.selectExpr(
        "inline(array((a AS node, b AS near), (b AS node, a AS near)))"
    )
    one_hop = settle(
        adjacency.selectExpr("node", "explode(array(node, near)) AS near")
        .groupBy("node")
        .agg(min_rank_label("near"))
    )
    two_hops = adjacency.join(one_hop.toDF("near", "label"), "near").select(
        "node", "label"
    )
    return two_hops.unionByName(one_hop).groupBy("node").agg(min_rank_label("label"))


def _contract_edges(edges: DataFrame, clusters: DataFrame) -> DataFrame:
    """Replace each endpoint with its cluster label, dropping self-loops and duplicate edges.

    Both sides of these joins are plain shuffles, so AQE can split partitions skewed by high-degree nodes.
    """
    relabeled = edges.join(clusters.toDF("a", "new_a"), "a").join(
        clusters.toDF("b", "new_b"), "b"
    )
    return (
        relabeled.selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
        .filter("a != b")
        .distinct()
    )


def _propagate_labels(labels: DataFrame, clusters: DataFrame) -> DataFrame:
    joined = salted_left_join(labels, clusters.toDF("label", "next"), ["label"], "node")
    return joined.selectExpr("node", "coalesce(next, label) AS label")
