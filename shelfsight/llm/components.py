"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import fresh_dir


def _stored(df: DataFrame) -> DataFrame:
    path = fresh_dir(df.sparkSession, "links")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a, b``): the smallest node it reaches.

    Alternates two steps until nothing changes: every node hands its larger neighbours to its
    smallest one, then its smaller neighbours. The number of rounds grows with the logarithm of
    the largest component, links never multiply, and a node with very many links is summed up
    before its rows are joined, never gathered.
    """
    edges = _stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = _stored(both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        smallest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(smallest, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
            .select("e.a", "e.b").where("a > b").distinct())
        after = _stored(small)
        # Stars only: no node has two smaller neighbours, and no centre has a smaller one.
        open_ends = after.groupBy("a").agg(F.count("*").alias("n"), F.lit(0).alias("as_centre")).unionAll(
            after.select("b").distinct().select(F.col("b").alias("a"), F.lit(0).cast("long"), F.lit(1)))
        state = open_ends.groupBy("a").agg(F.sum("n").alias("n"), F.sum("as_centre").alias("c")).where("n > 1 OR (n = 1 AND c = 1)")
        edges = after
        if state.isEmpty():
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        edges.select("b", "b").distinct())
