"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def _state(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges, whatever their order."""
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of an undirected graph with its component's smallest node.

    ``edges`` has two columns ``a`` and ``b`` of one orderable type. Returns
    ``node``, ``root``; a root is listed as its own root. Self-loops and
    repeated edges do no harm, edges with a null end are ignored, and no edges
    give no rows.

    Alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014): every node's
    neighbours are hooked to the smallest of them until only stars remain. A
    step handles each edge once, so it costs the same for one giant component
    as for many small ones. Each round is checkpointed, which cuts the lineage.
    """
    edges = (edges.where("a <> b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before = _state(edges)
    while before[0]:
        both = edges.union(edges.select("b", "a"))
        hubs = both.groupBy("a").agg(F.least("a", F.min("b")).alias("hub"))
        large = (both.where("b > a").join(hubs, "a")
                 .select(F.col("b").alias("a"), F.col("hub").alias("b")).where("a <> b").distinct())
        hubs = large.groupBy("a").agg(F.min("b").alias("hub"))
        small = (large.join(hubs, "a").where("b <> hub")
                 .select(F.col("b").alias("a"), F.col("hub").alias("b"))
                 .union(hubs.select("a", "hub")))
        edges = small.distinct().checkpoint()
        after = _state(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
