"""Connected components of a graph given as links, by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelspark.llm.tables import checkpoint


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """(node, component): each linked node and the smallest node that it reaches.

    ``links`` has columns a and b (long); order, repeats and loops don't matter.
    Each round moves every node's links to its smallest neighbour, first for the
    larger neighbours and then for the smaller ones, until only stars remain. A
    round aggregates and joins by node. The minima are stored before they are joined,
    so that adaptive execution can split the links of a node that has very many. The number of
    rounds grows with the logarithm of the longest path.
    """
    links = checkpoint(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                       .where("a <> b").distinct())
    before = None
    while (now := _state(links)) != before:
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = checkpoint(both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = checkpoint(large)
        least = checkpoint(large.groupBy("a").agg(F.min("b").alias("m")))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
        links = checkpoint(small.unionByName(least.withColumnRenamed("m", "b")).distinct())
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
