"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.session import Workspace


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node of its component: node, root.

    ``links`` has two columns of node numbers. Each round links all larger
    neighbours of a node, then all smaller ones, to the smallest; it ends when
    every component is a star. Roots appear as nodes too.
    """
    work = Workspace(links.sparkSession)
    a, b = links.columns
    edges = work.checkpoint(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a != b").distinct())
    seen = None
    while True:
        sum_ = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if sum_ == seen:
            break
        seen = sum_
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = work.checkpoint(small.union(least).distinct())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
