"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bosun.session import scratch_path


def _written(links: DataFrame) -> DataFrame:
    """The links, written to the shared folder and read back, so that a lost executor costs no earlier round."""
    path = scratch_path(links.sparkSession, "links")
    links.write.parquet(path)
    return links.sparkSession.read.schema(links.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (columns a, b); a component is named by its smallest node.

    Alternating large and small stars: every node's neighbours move to the smallest of them until nothing
    moves. A chain halves with every round. Each round only groups and joins by node, so a node with very many links is summed
    before it is moved, and its join can be split.
    """
    pairs = _written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        pairs = _written(small.union(least.select("a", "m")).distinct())
        now = tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
        if now == state:
            break
        state = now
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(pairs.select("b", "b").distinct())
