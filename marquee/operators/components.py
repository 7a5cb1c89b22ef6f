"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.workspace import new_folder


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` from a table in the shared folder, so that later steps never recompute it."""
    folder = new_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for all nodes of (a, b).

    Each round hangs a node's larger neighbours on its smallest one, then a node's
    smallest neighbours on each other, until every edge leads to a smallest node. Both
    steps aggregate before they shuffle, and a node with very many neighbours is met
    by joins that can be split. Needs a few rounds even for long chains.
    """
    edges = written(edges.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select(
            "a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"),
                                                             F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")) \
            .where("a != b").unionByName(low.select("a", F.col("low").alias("b"))).distinct()
        small = written(small, "edges")
        same = [df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
                for df in (edges, small)]
        edges = small
        if same[0] == same[1]:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
