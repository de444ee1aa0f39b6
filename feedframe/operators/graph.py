"""Connected components of an undirected graph given as an edge DataFrame.

Each round rewires the edges with a *large star* and a *small star* step: every
node hands its neighbours over to the smallest id it knows, first the larger
neighbours, then the smaller ones. The number of rounds grows with the logarithm
of a component's size, not with its length, so long chains settle in a few rounds.
At the end every node points straight at the smallest id of its component.

Minima are combined map-side, and the joins on a hub node are equi-joins that
Spark's adaptive skew handling splits. Each round's edges are checkpointed to the
shared folder, so a lost executor recomputes one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedframe.session import ensure_rdd_checkpoint_dir


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``nodes(id)`` and ``edges(src, dst)`` to ``(id, component)``.

    ``component`` is the smallest id (by the column's ordering) in the node's
    connected part; a node without edges is its own component. Edge ends must be
    nodes.
    """
    labels = component_labels(edges)
    return (nodes.select("id").distinct().join(labels, "id", "left")
            .select("id", F.coalesce("component", "id").alias("component")))


def component_labels(edges: DataFrame) -> DataFrame:
    """``(id, component)`` of the nodes that have an edge and aren't the smallest of their part."""
    ensure_rdd_checkpoint_dir(edges.sparkSession)
    links = (edges.where(F.col("src") != F.col("dst"))
             .select(F.greatest("src", "dst").alias("id"), F.least("src", "dst").alias("component"))
             .distinct())
    state = None
    while True:
        links = _small_star(_large_star(links)).checkpoint(eager=True)
        before, state = state, links.agg(
            F.count("*"), F.sum(F.xxhash64("id", "component").cast("decimal(20,0)"))).first()
        if state == before:
            return links


def _large_star(links: DataFrame) -> DataFrame:
    """Point each node's larger neighbours at the smallest of the node and its neighbours."""
    both = links.union(links.select("component", "id")).toDF("u", "v")
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return (both.where(F.col("v") > F.col("u")).join(least, "u")
            .select(F.col("v").alias("id"), F.col("m").alias("component")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Point each node and its smaller neighbours at the smallest of them."""
    least = links.groupBy("id").agg(F.min("component").alias("m"))
    moved = (links.join(least, "id").where(F.col("component") != F.col("m"))
             .select(F.col("component").alias("id"), F.col("m").alias("component")))
    return moved.union(least).toDF("id", "component").distinct()
