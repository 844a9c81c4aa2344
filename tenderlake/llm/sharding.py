"""Stable shards by jump consistent hashing, written as one folder of files each.

A row's shard follows from its key and the number of shards alone; there is no ring
or table to keep.  With one more shard, 1 in (shards + 1) keys moves, and only into
the new one.  Keys are hashed as text, so that an id keeps its shard when its column
changes type.

A row's slot is its place in its shard: the rows of the files before its own, in
order of their names, and its place in that file.  Slots so need no numbering pass
over the data and no column in the files.

All rows without a key share a shard, as do rows with equal keys, in as many files
as others; a null text changes nothing.  A column named ``shard`` is replaced, and
so are ``shard`` and ``slot`` when read.
"""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

_STEP = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, from 0, of every unsigned 64-bit key.

    A key jumps ahead from shard to shard, each jump drawn from the key alone, and
    stays where the next jump would lead beyond the last shard.
    """
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), dtype=np.int64)
    ahead = shard.copy()
    moving = np.arange(len(state))
    while len(moving):
        shard[moving] = ahead[moving]
        state[moving] = state[moving] * _STEP + np.uint64(1)
        share = (state[moving] >> np.uint64(33)).astype(np.float64) + 1
        ahead[moving] = ((shard[moving] + 1) * (2.0**31 / share)).astype(np.int64)
        moving = moving[ahead[moving] < shards]
    return shard.astype(np.int32)


def shard_of(key: Column, shards: int) -> Column:
    """The shard of each row by its key."""

    @F.pandas_udf("int")
    def jump(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashes.to_numpy().view(np.uint64), shards))

    return jump(F.xxhash64(key.cast("string")))


def write_shards(docs: DataFrame, path: str, shards: int, key: str = "doc_id", files: int | None = None) -> None:
    """Write every row into the folder of its shard, in about ``files`` files each.

    Rows of one shard are dealt over tasks by their content and by the task that read
    them, so that neither a hot key nor many equal rows burden one task.
    """
    tasks = max(docs.rdd.getNumPartitions(), 1)
    files = files or -(-tasks // shards)
    content = F.xxhash64(*[c for c, kind in docs.dtypes if not kind.startswith("map")])
    placed = docs.withColumn("shard", shard_of(F.col(key), shards))
    lane = F.pmod(F.hash(content, F.spark_partition_id()), F.lit(files))
    placed.withColumn("_lane", lane).repartition(shards * files, "shard", "_lane").drop("_lane").write.partitionBy("shard").parquet(path)
    # An empty table leaves no file that tells its columns.
    columns = docs.drop("shard").schema.add("shard", IntegerType())
    docs.sparkSession.createDataFrame([(columns.json(),)], "value string").coalesce(1).write.text(f"{path}/_columns")


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """All rows with their ``shard`` and their ``slot`` there, from 0 without gaps."""
    columns = StructType.fromJson(json.loads(spark.read.text(f"{path}/_columns").first()[0]))
    rows = spark.read.schema(columns).parquet(path)
    placed = rows.withColumn("_file", F.col("_metadata.file_name")).withColumn("slot", F.col("_metadata.row_index"))
    # One row per file, of which the writer made shards * files at most.
    before = Window.partitionBy("shard").orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("shard", "_file").agg(F.count("slot").alias("_rows"))
    firsts = sizes.select("shard", "_file", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_first"))
    return placed.join(F.broadcast(firsts), ["shard", "_file"]).withColumn("slot", F.col("slot") + F.col("_first")).select(*[c for c in rows.columns if c != "slot"], "slot")
