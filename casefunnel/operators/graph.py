"""Connected components of an undirected graph held as an edge DataFrame.

The alternating large-star / small-star algorithm (Kiveris et al., 2014)
rewires edges towards the smallest node of each neighbourhood until every
component is a star around its smallest node.  Each step is one
aggregation (with map-side partial aggregation, so a node with millions of
neighbours is reduced per task first) and one equi-join against one row
per node.  Rounds are O(log^2 n); each round's edges are checkpointed to
the shared checkpoint folder, so lineage stays short and a lost executor
only recomputes one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casefunnel.session import materialize

A, B = "a", "b"


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Move edges to the smallest neighbour: those to larger nodes, or to smaller ones."""
    down = edges.select(F.col(A).alias("u"), F.col(B).alias("v"))
    up = edges.select(F.col(B).alias("u"), F.col(A).alias("v"))
    if larger:
        least = down.unionByName(up).groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        moved = up.join(least, "u").select(F.col("v").alias(A), F.col("m").alias(B))
    else:
        least = down.groupBy("u").agg(F.min("v").alias("m"))
        moved = down.join(least, "u").select(F.col("v").alias(A), F.col("m").alias(B)).unionByName(
            least.select(F.col("u").alias(A), F.col("m").alias(B))
        )
    return moved.where(F.col(A) != F.col(B)).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Whether every node is either a centre or a leaf of exactly one centre."""
    ends = edges.select(F.col(A).alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        edges.select(F.col(B).alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    )
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return nodes.where(F.col("up") + F.col("down") > 1).where(F.col("up") > 0).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node of each node's component.

    ``edges`` has columns ``a`` and ``b`` of one orderable type.  Nodes that
    appear in no edge are not returned; callers add them as their own
    component.  Runs until nothing is left to move, however long the chains.
    """
    current = materialize(
        edges.select(F.greatest(A, B).alias(A), F.least(A, B).alias(B))
        .where(F.col(A) != F.col(B))
        .distinct()
    )
    while not _is_star_forest(current):
        current = materialize(_star(_star(current, larger=True), larger=False))
    centers = current.select(F.col(B).alias("node"), F.col(B).alias("component")).distinct()
    return current.select(F.col(A).alias("node"), F.col(B).alias("component")).unionByName(centers)
