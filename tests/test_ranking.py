"""Global ranks against a single-window numbering, on enough rows that the
range partitioning samples its boundaries."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from tenderlake.operators.ranking import global_rank


def test_global_rank_is_exact_and_stable(spark):
    # A hot key holding a third of the rows, plus unique keys; the payload
    # column is what lets the size count and the numbering prune differently.
    rows = spark.range(0, 120_000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.format_string("k%06d", F.col("id"))).alias("key"),
        F.col("id").alias("seq"),
        F.sha2(F.col("id").cast("string"), 256).alias("payload"),
    )
    order = [F.col("key").asc(), F.col("seq").asc()]
    ranked = global_rank(rows, order, partitions=16)
    expected = rows.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))
    got = {(r["key"], r["seq"]): r["rank"] for r in ranked.collect()}
    assert len(got) == 120_000
    assert sorted(got.values()) == list(range(1, 120_001))
    assert got == {(r["key"], r["seq"]): r["rank"] for r in expected.collect()}
    # Two reads of the same ranks agree.
    again = ranked.select("key", "seq", F.col("rank").alias("again"))
    assert ranked.join(again, ["key", "seq"]).where(F.col("rank") != F.col("again")).count() == 0
