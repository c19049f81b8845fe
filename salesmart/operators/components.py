"""Connected components of a large graph with DataFrame joins.

The edges are rewritten round by round until every node points straight at the
smallest node of its component. One round has two steps: each node first hands
its smallest neighbour to its larger neighbours, then to itself and its smaller
neighbours. Both keep the components as they are and flatten the graph, so the
number of rounds grows with the logarithm of its size, also on long chains with
unfavourable numbering. Each round is cut off with a checkpoint in the session's
checkpoint folder, so a lost executor recomputes one round at most. A hub costs
one partially aggregated minimum and one join row per edge, never a pair list.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root


def star_edges(members: DataFrame, node: str, group: str) -> DataFrame:
    """Link every member of a group to the group's smallest node (no all-pairs expansion)."""
    roots = members.groupBy(group).agg(F.min(node).alias("_root"))
    return (
        members.join(roots, group)
        .where(F.col(node) != F.col("_root"))
        .select(F.col(node).alias("src"), F.col("_root").alias("dst"))
    )


def _point_larger_neighbours_at_minimum(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    smallest = both.groupBy("src").agg(F.min("dst").alias("_low"))
    return (
        both.join(smallest, "src")
        .where(F.col("dst") > F.col("src"))
        .select(F.col("dst").alias("src"), F.least("src", "_low").alias("dst"))
        .distinct()
    )


def _point_smaller_neighbours_at_minimum(edges: DataFrame) -> DataFrame:
    """Edges run from the larger to the smaller node, as the step before leaves them."""
    smallest = edges.groupBy("src").agg(F.min("dst").alias("_low"))
    moved = edges.join(smallest, "src").where(F.col("dst") != F.col("_low"))
    return (
        moved.select(F.col("dst").alias("src"), F.col("_low").alias("dst"))
        .unionByName(smallest.select("src", F.col("_low").alias("dst")))
        .distinct()
    )


def connected_components(
    nodes: DataFrame, edges: DataFrame, node: str = "id", on_round: Callable[[int], None] | None = None
) -> DataFrame:
    """Return (``node``, ``component``) with the smallest node id of each component.

    ``edges`` has the columns ``src`` and ``dst``; direction, repeats and loops do
    not matter. ``on_round`` is told the number of each finished round.
    """
    checkpoint_root(nodes.sparkSession)
    current = (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .distinct()
        .checkpoint()
    )
    state, finished = None, 0
    while True:
        seen = current.agg(
            F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)")).alias("digest")
        ).first()
        if seen["n"] == 0 or seen == state:
            break
        state = seen
        current = _point_smaller_neighbours_at_minimum(_point_larger_neighbours_at_minimum(current)).checkpoint()
        finished += 1
        if on_round:
            on_round(finished)
    roots = current.select(F.col("src").alias(node), F.col("dst").alias("_root"))
    return (
        nodes.select(node).distinct().join(roots, node, "left")
        .select(node, F.coalesce("_root", node).alias("component"))
    )
