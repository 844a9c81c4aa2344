"""Connected components of an undirected graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.session import scratch_path


def components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (columns a and b).

    The root is the least node of the component.  Edges are rewired in
    alternating steps (each node's greater neighbours, then its lesser ones, are
    linked to its least neighbour) until they are stars around the roots.  Every
    step is written to the shared folder, which cuts the lineage.
    """
    current = _written(spark, edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not _only_stars(current):
        both = current.union(current.select("b", "a"))
        wide = _rewired(both, both.where("b > a"))
        current = _written(spark, _rewired(wide, wide))
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).union(current.select("b", "b").distinct())


def _only_stars(edges: DataFrame) -> bool:
    """Whether every node that has a lesser neighbour has no other neighbour."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("lesser")).union(edges.select("b", F.lit(0)))
    return ends.groupBy("node").agg(F.count("*").alias("edges"), F.max("lesser").alias("lesser")).where("lesser = 1 and edges > 1").count() == 0


def _rewired(edges: DataFrame, moved: DataFrame) -> DataFrame:
    """Link ``moved`` neighbours, and the node itself, to the node's least neighbour."""
    least = edges.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    linked = moved.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    pairs = linked.union(least).where("a <> b")
    return pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _written(spark: SparkSession, edges: DataFrame) -> DataFrame:
    path = scratch_path(spark, "components")
    edges.write.parquet(path)
    return spark.read.parquet(path)
