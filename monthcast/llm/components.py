"""Connected components of a link table, without gathering the links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.llm.storage import stored


def _stars(edges: DataFrame, large: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node around it.

    ``large``: only neighbours above the node move; otherwise those below it and
    the node itself.
    """
    around = edges.select(F.col("a").alias("node"), F.col("b").alias("near"))
    if large:
        around = around.unionByName(edges.select(F.col("b").alias("node"), F.col("a").alias("near")))
    else:
        around = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
    least = around.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("least"))
    moved = around.join(least, "node").where("near > node" if large else "near != least")
    pairs = moved.select(F.col("near").alias("a"), F.col("least").alias("b"))
    if not large:
        pairs = pairs.unionByName(least.select(F.col("node").alias("a"), F.col("least").alias("b")))
    return pairs.where("a != b").distinct()


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node has one edge to a smaller node that itself has none."""
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")),
        F.struct(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))).alias("end")).select("end.*")
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return nodes.where("up + down > 1").isEmpty()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``doc_id`` and ``component``, the smallest id reachable over ``links`` (columns a, b), for each linked id.

    Alternating large-star and small-star steps; the number of rounds grows with
    the logarithm of the longest chain.  Ids without a link have no row.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   "edges")
    while not _are_stars(edges):
        edges = stored(_stars(_stars(edges, True), False), "edges")
    return edges.select(F.col("a").alias("doc_id"), F.col("b").alias("component"))
