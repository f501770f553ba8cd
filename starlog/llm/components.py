"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlog.llm.tables import written


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for edges (a, b): the component is its smallest node.

    Alternates two steps until nothing changes: each node links its larger neighbours, then
    its smaller ones, to the smallest node around it.  Every step only needs the minimum per
    node, never a list of neighbours, so a node with very many links is no burden.  A node
    that only links to itself is left out.
    """
    edges = written(edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    signature = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("_m")) \
            .select("a", F.least("a", "_m").alias("_m"))
        large = (both.join(least, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("_m").alias("b")))
        large = large.where("a <> b").distinct()
        down = large.groupBy("a").agg(F.min("b").alias("_m"))
        small = large.join(down, "a").select(F.explode(F.array(
            F.struct("a", F.col("_m").alias("b")),
            F.struct(F.col("b").alias("a"), F.col("_m").alias("b")))).alias("e")).select("e.*")
        edges = written(small.where("a <> b").distinct(), "links")
        now = edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == signature:
            return edges.groupBy("a").agg(F.min("b").alias("component")).select(
                F.col("a").alias("node"), "component").unionAll(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        signature = now
