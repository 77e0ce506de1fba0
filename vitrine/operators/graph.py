"""Connected components of an undirected graph, as iterated DataFrame joins.

The algorithm alternates the *large-star* and *small-star* steps of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014): each step links every node
of a neighbourhood to the neighbourhood's smallest node, so after O(log^2 n) rounds
every component is a star around its smallest node. Each round is two aggregations and
two joins keyed by node; a hub node with many edges is a skewed join key that adaptive
execution splits, and its minimum is a partial aggregate. Every round's edge set is
checkpointed to the shared checkpoint folder, so plans stay short and a lost executor
only costs the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.sources.storage import cut_lineage


def _normalised(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Edges as (lo, hi) pairs with lo < hi, self loops and repeats removed."""
    return (
        edges.select(F.least(a, b).alias("lo"), F.greatest(a, b).alias("hi"))
        .where(F.col("lo") != F.col("hi"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("lo").alias("u"), F.col("hi").alias("v")).unionByName(
        edges.select(F.col("hi").alias("u"), F.col("lo").alias("v"))
    )
    smallest = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    linked = both.join(smallest, on="u", how="inner").where(F.col("v") > F.col("u"))
    return _normalised(linked, "v", "m")


def _small_star(edges: DataFrame) -> DataFrame:
    # Each edge points from its larger end u to its smaller end v.
    smallest = edges.groupBy(F.col("hi").alias("u")).agg(F.min("lo").alias("m"))
    to_members = edges.join(smallest, edges["hi"] == smallest["u"], "inner").select(
        F.col("lo").alias("x"), F.col("m").alias("y")
    )
    to_centre = smallest.select(F.col("u").alias("x"), F.col("m").alias("y"))
    return _normalised(to_members.unionByName(to_centre), "x", "y")


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every edge's small end is a root and every large end has one root."""
    roots_pointing = edges.join(edges.select(F.col("hi").alias("lo")), on="lo", how="left_semi").limit(1).count()
    if roots_pointing:
        return False
    shared = edges.groupBy("hi").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).limit(1).count()
    return shared == 0


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst", max_rounds: int = 100) -> DataFrame:
    """(node, component) for every node on an edge; component is its component's smallest node.

    Node ids are compared as values of their type (binary order for strings).
    """
    current = cut_lineage(_normalised(edges, src, dst))
    for _ in range(max_rounds):
        if _is_star_forest(current):
            break
        current = cut_lineage(_small_star(_large_star(current)))
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    members = current.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    roots = current.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return members.unionByName(roots)
