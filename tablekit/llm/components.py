"""Connected components of a large undirected graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.operators.joins import materialize


def _with_smallest(pairs: DataFrame) -> DataFrame:
    """Add to every (node, other) pair the smallest ``other`` of its node.

    The minimum is a partial aggregation and comes back by a join, so a node with very many
    neighbours is never gathered into one task.
    """
    smallest = pairs.groupBy("node").agg(F.min("other").alias("low"))
    return pairs.join(smallest, "node")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
    starred = _with_smallest(both).where(F.col("other") > F.col("node"))
    return starred.select(F.col("other").alias("node"), F.least("low", "node").alias("other")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them. Edges point to smaller nodes."""
    starred = _with_smallest(edges)
    own = starred.select("node", F.col("low").alias("other"))
    rest = starred.select(F.col("other").alias("node"), F.col("low").alias("other"))
    return own.unionByName(rest).where("node <> other").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``edges`` has two bigint columns ``node`` and ``other``; direction, repeats, self links and
    links with a NULL end do not matter. Returns ``node`` and ``component`` for every node that is
    not the smallest of its component; an empty graph gives an empty table. Every round is stored
    as a table, so that lineage stays short and lost executors cost one round at most.
    """
    edges = materialize(
        edges.where("node <> other")
        .select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
        .distinct()
    )
    seen = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            return edges.select("node", F.col("other").alias("component"))
        seen = state
        edges = materialize(_small_star(_large_star(edges)))
