"""The landed raw payload archive (``notice_xml``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from .tables import read_table


def spread(df: DataFrame) -> DataFrame:
    """Give CPU-heavy per-row work (XML parsing) enough tasks.

    A few large row groups would otherwise pin the parse to a few cores.  When
    the scan already has at least as many splits as the cluster has cores, the
    frame is returned unchanged and nothing is shuffled.  Rows are dealt by their
    ``arrival_seq``: without a key Spark first sorts each task's payloads in memory.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, "arrival_seq")


def read_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed copy, spread for parsing."""
    return spread(read_table(spark, data_dir, "notice_xml"))


def newest_copies(raw: DataFrame, key: list[str]) -> DataFrame:
    """The copy with the greatest ``arrival_seq`` of each key, its bytes unchanged.

    Keys that occur more than once are found first, without reading any payload, and
    written.  All other rows pass as they are; only payloads of repeated keys are
    compared.  While the written list is small, Spark sends it to every task, and no
    payload is shuffled but those few.
    """
    path = scratch_path(raw.sparkSession, "repeated-keys")
    counts = raw.groupBy(*key).agg(F.max("arrival_seq").alias("_newest"), F.count(F.lit(1)).alias("_n"))
    counts.where("_n > 1").drop("_n").write.parquet(path)
    repeated = raw.sparkSession.read.parquet(path)
    once = raw.join(repeated, key, "left_anti")
    newest = raw.join(repeated, key).where(F.col("arrival_seq") == F.col("_newest")).select(*raw.columns)
    return once.unionByName(newest.dropDuplicates(list({*key, "arrival_seq"})))


def scan_raw_xml(raw: DataFrame) -> DataFrame:
    """One row per distinct landed copy (notice_id, arrival_seq) with its exact
    bytes.  Rows equal in arrival_seq are the same landed file, so one is kept."""
    return (
        newest_copies(raw, ["notice_id", "arrival_seq"])
        .select(
            "notice_id",
            "ingest_date",
            "arrival_seq",
            F.octet_length("content").cast("int").alias("byte_size"),
            "content",
        )
    )
