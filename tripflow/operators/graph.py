"""Graph operators over edge tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.sinks import cut_lineage


def _neighbours(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Hang each node's larger (``large``) or smaller neighbours on its smallest neighbour.

    The smallest neighbour comes from an aggregation that combines before the
    shuffle, so a node with very many neighbours is never held as one list.
    """
    seen = _neighbours(edges)
    if not large:
        seen = seen.where(F.col("v") < F.col("u"))
    lowest = seen.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    joined = seen.join(lowest, "u")
    if large:
        hung = joined.where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        hung = joined.select(F.col("v").alias("u"), F.col("m").alias("v")).union(
            lowest.select("u", F.col("m").alias("v"))
        )
    return hung.where(F.col("u") != F.col("v")).distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Component of every node that has an edge: ``node``, ``component`` (its smallest node).

    Alternates two contractions that hang neighbours on the smallest one, until
    every component is a star around its smallest node. It needs a number of
    rounds that grows with the logarithm of the graph's size, always runs to
    that end, and writes each round to the shared checkpoint folder. Edges with
    a null end and loops are left out.
    """
    e = edges.select(F.col(src).alias("u"), F.col(dst).alias("v"))
    e = cut_lineage(e.where(F.col("u") != F.col("v")).distinct())
    before = None
    while True:
        e = cut_lineage(_star(_star(e, large=True), large=False))
        # Order-free digest of the edge set: equal digests mean nothing moved.
        now = tuple(
            e.agg(
                F.count(F.lit(1)),
                F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")),
                F.bit_xor(F.xxhash64("v", "u")),
            ).first()
        )
        if now == before:
            break
        before = now
    return e.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        e.select(F.col("v"), F.col("v")).distinct()
    )
