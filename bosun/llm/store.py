"""Written tables that cut a job's lineage, and connected components on top of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bosun.session import scratch_path


def stored(df: DataFrame, name: str, compression: str = "zstd") -> DataFrame:
    """The rows of `df`, written once below the shared checkpoint folder and read back.

    Later steps start from the files, so a lost executor costs no earlier step.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bucketed(df: DataFrame, name: str, key: str) -> tuple[DataFrame, str]:
    """Like `stored`, in as many buckets of `key` as a shuffle has partitions, so that a join by `key` moves no row of it.

    `df` should be partitioned by `key` already, or each task writes a file for every bucket. Also returns the
    table's name in the catalog; dropping it leaves the files.
    """
    spark, path = df.sparkSession, scratch_path(df.sparkSession, name)
    table = path.rsplit("/", 1)[-1].replace("-", "_")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.bucketBy(buckets, key).option("path", path).option("compression", "zstd").saveAsTable(table)
    return spark.table(table), table


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (columns a, b); a component is named by its smallest node.

    Alternating large and small stars: every node's neighbours move to the smallest of them until nothing
    moves. Each round only groups and joins by node, so a node with very many links is summed before it is
    moved, and its join can be split.
    """
    pairs = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        pairs = stored(small.union(least.select("a", "m")).distinct(), "links")
        now = tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
        if now == state:
            break
        state = now
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(pairs.select("b", "b").distinct())
