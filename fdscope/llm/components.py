"""Connected components of an edge table, by rounds of joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared import join_in_parts, parts_used, saved


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node each node reaches: ``node``, ``root``, for nodes with an edge.

    ``edges`` has two columns of one orderable type.  Each round hangs every node's larger
    neighbours, then its smaller ones, on the smallest (large-star and small-star), until every
    node hangs on the root of its component.  Neighbours are only ever summed up by their
    minimum, which goes back to them in parts, so no task holds all edges of a node with very many.
    """
    a, b = edges.columns
    edges = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
    edges = saved(edges.where("node > root").distinct())
    size = _fingerprint(edges)
    while size[0]:
        both = edges.union(edges.select("root", "node"))
        least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"),
                                         parts_used("root").alias("parts"))
        large = (join_in_parts(both, least, "node", "root").where("root > node")
                 .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())
        least = large.groupBy("node").agg(F.min("root").alias("least"), parts_used("root").alias("parts"))
        small = join_in_parts(large, least, "node", "root").select(
            F.explode(F.array(F.struct("node", F.col("least").alias("root")),
                              F.struct(F.col("root").alias("node"), F.col("least").alias("root"))))
            .alias("edge")).select("edge.*").where("node > root").distinct()
        edges, before = saved(small), size
        size = _fingerprint(edges)
        if size == before:
            break
    return edges


def _fingerprint(edges: DataFrame) -> tuple:
    """Equal for equal edge sets: their number and the sum of their hashes."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())
