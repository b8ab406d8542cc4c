"""Connected components of an edge table, by joins and grouped minima only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import checkpoint_root, scratch_path


def saved(df: DataFrame) -> DataFrame:
    """The table written to the shared checkpoint folder and read from there.

    Cuts the lineage, survives lost executors, and gives joins a plain input that Spark can
    split where one key holds many rows.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """The table written as Parquet to the shared checkpoint folder and read back.

    Like ``saved``, and Spark then knows its size, so that a join sends it to all tasks only
    if it is small.
    """
    path = scratch_path(df.sparkSession, "tables")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b): the smallest node it reaches.

    Alternates two steps until all components are stars around their smallest node: every
    node links its larger neighbours to its smallest one, then its smaller neighbours and
    itself. Both steps keep the number of edges, and a node with very many neighbours is only
    ever grouped by a minimum and counts. Loops and repeated edges are harmless; edges with a
    null end are left out.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = saved(edges.filter("a > b").distinct())
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = saved(both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"), F.count_if(F.col("b") < F.col("a")).alias("smaller"),
                                               F.count("*").alias("all")))
        # In a star, a node has either one smaller neighbour and no other, or only larger ones.
        if lowest.filter("smaller > 0 AND all > 1").isEmpty():
            return lowest.select(F.col("a").alias("node"), F.col("low").alias("component"))
        large = saved(both.join(lowest.select("a", "low"), "a").filter("b > a")
                        .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        lowest = saved(large.groupBy("a").agg(F.min("b").alias("low")))
        small = large.join(lowest, "a").filter("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = saved(small.union(lowest).distinct())
