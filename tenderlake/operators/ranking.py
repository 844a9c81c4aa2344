"""Exact global ranks without funnelling rows through one task.

A window with no partition key sends every row to a single task.  Instead the
rows are range-partitioned on the sort key, numbered inside each partition,
and shifted by the sizes of the partitions before them.  The offset table has
one row per partition, so broadcasting it is bounded by the partition count,
not by the data.

The range boundaries are drawn from a sample, and every evaluation of a range
shuffle draws its own.  The numbered rows are therefore written once (under
the shared scratch folder) and both the partition sizes and the ranks are
taken from that one table; otherwise the sizes could come from other
boundaries than the rows, and two reads of the ranks could disagree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import scratch_path

_LOCAL_MASK = (1 << 33) - 1


def global_rank(df: DataFrame, order: list[Column], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add a 1-based ``name`` column numbering rows in ``order`` (which must be
    a total order for the result to be deterministic)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOCAL_MASK)))
    )
    path = scratch_path(spark, "rank")
    numbered.write.parquet(path)
    sorted_df = spark.read.parquet(path)
    sizes = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, ["_offset"])
    return (
        sorted_df.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_local") + F.col("_offset") + 1).cast("long"))
        .drop("_pid", "_local", "_offset")
    )
