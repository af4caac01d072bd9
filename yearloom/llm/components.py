"""Connected components of a graph that only Spark holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearloom.llm.staging import staged


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Hang each node's neighbours on the smallest of them: the larger ones, or the smaller ones."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else edges
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    hung = both.join(least, "a")
    if large:
        hung = hung.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        hung = hung.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b")))
    return hung.where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node ``a`` or ``b`` of ``edges``, as ``node, component``.

    Large and small stars take turns until nothing changes, which takes a number
    of rounds in the order of the logarithm of the longest path.
    """
    edges = staged(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "edges")
    mark = None
    while True:
        edges = staged(_star(_star(edges, True), False), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    roots = edges.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
