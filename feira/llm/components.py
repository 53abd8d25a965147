"""Connected components of a graph that is given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.llm.common import discard, saved


def are_stars(links: DataFrame) -> bool:
    """Whether every node ``u`` has one ``v``, which is no node's ``u``."""
    ends = links.select(F.col("u").alias("node"), F.lit(1).alias("ups"), F.lit(0).alias("downs")) \
        .unionByName(links.select(F.col("v").alias("node"), F.lit(0).alias("ups"), F.lit(1).alias("downs")))
    return ends.groupBy("node").agg(F.sum("ups").alias("ups"), F.max("downs").alias("downs")) \
        .where("ups > 1 or (ups > 0 and downs > 0)").isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges ``(a, b)``; a component is its smallest node.

    Alternates two steps until all links are stars around their smallest node: every node's larger
    neighbours, then its smaller ones, are tied to the smallest node next to it.  Rounds grow with
    the logarithm of the number of nodes, also for long chains.  Neighbours are only ever summed up
    to a minimum.
    """
    links = saved(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                  .where("u <> v").distinct(), "links")
    while not are_stars(links):
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy(F.col("u").alias("of")).agg(F.min("v").alias("low"))
        large = both.join(lowest, F.col("u") == F.col("of")).where("v > u") \
            .select(F.col("v").alias("u"), F.least("low", "u").alias("v")).distinct()
        large = saved(large, "links")
        discard(links)
        lowest = large.groupBy(F.col("u").alias("of")).agg(F.min("v").alias("low"))
        small = large.join(lowest, F.col("u") == F.col("of")) \
            .select(F.explode(F.array(F.struct(F.col("v").alias("u"), F.col("low").alias("v")),
                                      F.struct("u", F.col("low").alias("v")))).alias("link")) \
            .select("link.*").where("u <> v").distinct()
        links = saved(small, "links")
        discard(large)
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")) \
        .unionByName(links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
