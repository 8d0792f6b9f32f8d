"""Graph algorithms built on iterative joins and aggregations. No step collects a node's neighbours in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.operators.joins import join_lookup
from marketflow.workspace import materialize

_ITERATIONS_PER_CHECKPOINT = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected ``edges`` (a, b) with the minimum node id in its ``component``.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which shorten paths
    geometrically, until every component is a star centred on its minimum node.
    """
    ordered_edges = edges.select(
        F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")
    )
    current_edges = materialize(
        ordered_edges.filter(F.col("low") != F.col("high")).distinct()
    )
    while not _is_star_forest(current_edges):
        current_edges = materialize(
            _small_star(materialize(_large_star(current_edges)))
        )
    components = current_edges.select(
        F.explode(F.array("low", "high")).alias("node"), F.col("low").alias("component")
    )
    return components.distinct()


def _get_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_col)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = join_lookup(edges, _get_min_neighbours(edges, "low"), "low", "left")
    return joined.select(F.coalesce("least", "low").alias("low"), "high")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = join_lookup(edges, _get_min_neighbours(edges, "high"), "high")
    other_node = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(
        F.col("least").alias("low"), other_node.alias("high")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.unpivot([], ["low", "high"], "side", "node")
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("links"), F.bool_or(F.col("side") == "high").alias("leaf")
    )
    return degrees.filter(F.col("leaf") & (F.col("links") > 1)).isEmpty()


def membership_pagerank(
    memberships: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank, where an edge's weight is the number of groups its two nodes share.

    ``memberships`` holds distinct rows of ``node``, ``group`` and ``group_size``. The result has
    ``node``, ``strength`` (weighted degree) and ``score``, for nodes with at least one edge.

    The node-to-node edges are never built. Contributions are summed per group and propagated back
    to its members, so an iteration costs one row per membership instead of one per pair in a group.
    Each node's own contribution is cancelled by a synthetic single-node group with a negative weight.
    """
    shared = memberships.filter(F.col("group_size") > 1)
    degrees = shared.groupBy("node").agg(
        F.sum(F.col("group_size") - 1).alias("strength"), F.count("*").alias("groups")
    )
    # Shuffle numeric surrogate keys instead of names. Checkpointing keeps the generated ids stable.
    nodes = materialize(degrees.withColumn("node_no", F.monotonically_increasing_id()))
    groups = materialize(
        shared.select("group")
        .distinct()
        .withColumn("pool", F.monotonically_increasing_id())
    )
    out_weight = (1 / F.col("strength")).alias("paid")
    group_edges = (
        shared.join(nodes, "node")
        .join(groups, "group")
        .select("node_no", "pool", out_weight, F.lit(1).alias("drawn"))
    )
    correction_edges = nodes.select(
        "node_no",
        (-1 - F.col("node_no")).alias("pool"),
        out_weight,
        (-F.col("groups")).alias("drawn"),
    )
    edges = materialize(
        group_edges.unionByName(correction_edges).hint("rebalance", "pool")
    )

    uniform_score = 1 / max(nodes.count(), 1)
    total = F.sum(F.col("score") * F.col("paid")).alias("total")
    score = (
        (1 - damping) * uniform_score + damping * F.sum(F.col("total") * F.col("drawn"))
    ).alias("score")
    scores = nodes.select("node_no", F.lit(uniform_score).alias("score"))
    for iteration in range(1, iterations + 1):
        group_totals = join_lookup(edges, scores, "node_no").groupBy("pool").agg(total)
        scores = join_lookup(edges, group_totals, "pool").groupBy("node_no").agg(score)
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
    return nodes.join(scores, "node_no").select("node", "strength", "score")
