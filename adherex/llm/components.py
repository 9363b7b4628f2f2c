"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adherex.llm.storage import stored


def _stars(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Relink each node's neighbours to the smallest node next to it."""
    both = edges if larger_only else edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    linked = both.join(least, "a")
    if larger_only:
        # Each node's smaller neighbours and the node itself.
        moved = linked.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b"))
        )
    else:
        moved = linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.where("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node for each node of an undirected graph.

    ``edges`` has long columns ``a`` and ``b``; nulls and self-links are left
    out.  Returns ``node`` and ``component`` for every node that is linked to a
    smaller one.  Alternating star contractions need a number of steps that
    grows with the logarithm of the longest chain; each step is written to the
    shared folder.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = stored(edges, "links")
    state = None
    while True:
        summary = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if summary == state or not summary[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = summary
        edges = stored(_stars(_stars(edges, larger_only=False), larger_only=True), "links")
