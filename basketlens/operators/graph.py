"""Connected components of the co-purchase graph.

Items are linked when one user bought both. Rather than materialising that
item-item graph (every pair inside every basket), each user's items are
linked to the user's smallest item, one edge per purchase; this graph has the
same components.

The algorithm is the alternating Large-Star / Small-Star contraction of
Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014),
which converges in O(log^2 n) rounds. Each round is a grouped minimum and a
keyed join, so a user with a huge basket is handled by partial aggregation and
adaptive skew-join splitting rather than by one task. Every round's edges are
checkpointed to the session's checkpoint folder, which cuts the lineage and
lets a lost executor recompute one round instead of the whole history.

Node ids are the item ids, so each component's minimum node is its smallest
item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.operators.baskets import baskets

MAX_ROUNDS = 200


def _large_star(edges: DataFrame) -> DataFrame:
    """Edges (large, small), large > small; link each larger neighbour of u to min(N(u) ∪ {u})."""
    low = edges.groupBy("large").agg(F.min("small").alias("m")).withColumnRenamed("large", "node")
    return (
        edges.join(low, edges["small"] == low["node"], "left")
        .select(F.col("large"), F.coalesce(F.col("m"), F.col("small")).alias("small"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link u and each smaller neighbour of u to u's smallest neighbour."""
    low = edges.groupBy("large").agg(F.min("small").alias("m"))
    moved = (
        edges.join(low, "large")
        .where(F.col("small") != F.col("m"))
        .select(F.col("small").alias("large"), F.col("m").alias("small"))
    )
    own = low.select("large", F.col("m").alias("small"))
    return moved.unionByName(own).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every edge joins a leaf to a centre: each larger end has one edge,
    and no smaller end is itself the larger end of an edge. One job checks both."""
    per_node = edges.select(F.col("large").alias("node"), F.lit(1).alias("as_large"), F.lit(0).alias("as_small")).unionByName(
        edges.select(F.col("small").alias("node"), F.lit(0).alias("as_large"), F.lit(1).alias("as_small"))
    )
    violations = (
        per_node.groupBy("node")
        .agg(F.sum("as_large").alias("as_large"), F.sum("as_small").alias("as_small"))
        .where((F.col("as_large") > 1) | ((F.col("as_large") > 0) & (F.col("as_small") > 0)))
    )
    return violations.isEmpty()


def component_edges(edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Contract an undirected edge list (large, small) to stars: (node, component minimum).

    Needs a checkpoint folder on the SparkContext (``spark.checkpoint.dir``).
    """
    current = edges.checkpoint()
    for _ in range(max_rounds):
        current = _small_star(_large_star(current)).checkpoint()
        if _is_star_forest(current):
            return current
    raise RuntimeError(f"components did not converge in {max_rounds} rounds")


def co_purchase_components(events: DataFrame, action: str = "buy") -> DataFrame:
    """Each bought item with component_id, the smallest item_id in its co-purchase component.

    Each user's items are first linked to that user's smallest item: one edge
    per purchase, no pairs within a basket, and the same components as the
    co-purchase graph. The contraction then runs on items alone.
    """
    basket = baskets(events, action)
    roots = basket.groupBy("user_id").agg(F.min("item_id").alias("root"))
    edges = (
        basket.join(roots, "user_id")
        .where(F.col("item_id") != F.col("root"))
        .select(F.col("item_id").alias("large"), F.col("root").alias("small"))
        .distinct()
    )
    stars = component_edges(edges)
    items = basket.select(F.col("item_id").alias("node")).distinct()
    return items.join(stars, items["node"] == stars["large"], "left").select(
        F.col("node").alias("item_id"), F.coalesce(F.col("small"), F.col("node")).alias("component_id")
    )
