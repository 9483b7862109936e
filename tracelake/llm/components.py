"""Connected components of a graph given as links, without ever gathering a component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.llm.texts import materialize


def _distinct_links(links: DataFrame) -> DataFrame:
    return links.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links(a, b)``; a component's name is its smallest node.

    Alternates two steps until no link changes: link every larger neighbour of a node to the smallest
    one, then do the same for smaller neighbours.  The links turn into stars around the smallest node in
    a number of rounds that grows with the logarithm of the component size.  Links with a null end and
    links of a node to itself are ignored; no links give no rows.
    """
    stars = materialize(_distinct_links(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).dropna()))
    state = None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        large = _distinct_links(both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a")
        stars = materialize(_distinct_links(
            small.select("a", F.col("low").alias("b"))
            .unionByName(small.select(F.col("b").alias("a"), F.col("low").alias("b")))))
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    member = stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return member.unionByName(member.select(F.col("component").alias("node"), "component").distinct())
