"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnguard.session import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each id of ``links`` (bigint a, b) can reach: id, component.

    Each round links every id's larger neighbours, and then its smaller ones, to
    the smallest id around it, until only stars are left. That takes a number of
    rounds that grows with the logarithm of the graph's size, and no step
    gathers a component or an id's neighbours. Links of an id with itself and
    nulls are ignored.
    """

    def star(edges: DataFrame, larger: bool) -> DataFrame:
        ends = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
        # In ``edges``, a is the larger end.
        least = ends.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        joined = ends.join(least, "a")
        if larger:
            return joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        others = joined.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        return others.unionByName(least.select("a", F.col("least").alias("b"))).distinct()

    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    while True:
        after = stored(star(star(edges, True), False), "links")
        facts = [df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
                 for df in (edges, after)]
        edges = after
        if facts[0] == facts[1]:
            break
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")) \
        .unionByName(edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
