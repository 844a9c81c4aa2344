"""Exact search for the k vectors with the greatest inner product (a Voronoi join).

Vectors are dealt to the nearest of a few pivots.  Each cell is summarised by its
size and its radius, from which every query gets a score that its k-th neighbour
reaches at least, and for each cell a score that no member can exceed.  A query
goes only to cells that can matter.  Large cells are split into blocks, so that
neither a popular vector nor a growing table makes a group larger.

Components are turned into whole numbers, floor(scale * x), before scoring.
Vectors that are null, empty or hold null or non-finite components take no part;
a shorter vector counts as ending in zeros.  Ties go to the smaller id.
Rows that share an id are one candidate and one query: two ids score the greatest
product of their vectors, so a repeated row changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PIVOTS = 32
BLOCK_ROWS = 1024


def scaled(vector: Column, scale: int) -> Column:
    """floor(scale * x) of every component, or null for an unusable vector."""
    values = F.transform(vector, lambda x: x.cast("double"))
    usable = (F.size(values) > 0) & ~F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(usable, F.transform(values, lambda x: F.floor(x * scale).cast("long")))


def _matrix(rows, width: int) -> np.ndarray:
    out = np.zeros((len(rows), width), dtype=np.int64)
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """a @ b.T, in floating point only where that is exact."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if most < 2**53 else a @ b.T


def nearest(
    spark: SparkSession, vectors: DataFrame, queries: Column, k: int = 10, scale: int = 1024, id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """(query_id, rank, id, score): the k best rows for each row where ``queries`` holds.

    A query's own id is no candidate for it.
    """
    data = vectors.select(F.col(id).cast("long").alias("id"), scaled(F.col(vector), scale).alias("v"), queries.alias("asks")).where("v is not null")
    width = data.agg(F.max(F.size("v"))).first()[0] or 1
    pivots = _matrix([row.v for row in data.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).collect()], width).astype(float)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = _matrix(batch["v"].tolist(), width).astype(float)
            apart = ((pivots**2).sum(1) - 2 * x @ pivots.T) + (x**2).sum(1)[:, None]
            cell = apart.argmin(1)
            radius = np.sqrt(np.maximum(apart[np.arange(len(x)), cell], 0))
            yield batch[["id", "v", "asks"]].assign(cell=cell, apart=radius)

    dealt = data.mapInPandas(deal, "id long, v array<long>, asks boolean, cell int, apart double")
    cells = dealt.groupBy("cell").agg(F.count("*").alias("n"), F.max("apart").alias("radius"), F.count_if("asks").alias("asks")).toPandas().set_index("cell")
    sizes = cells["n"].reindex(range(len(pivots)), fill_value=0).to_numpy()
    radii = cells["radius"].reindex(range(len(pivots)), fill_value=0.0).to_numpy()
    # Each id counts in one cell, so that k neighbours are k different ids.
    homes = dealt.groupBy("id").agg(F.min("cell").alias("cell")).groupBy("cell").agg(F.count("*").alias("n")).toPandas().set_index("cell")
    ids_at = homes["n"].reindex(range(len(pivots)), fill_value=0).to_numpy()

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            q = _matrix(batch["v"].tolist(), width).astype(float)
            centre, spread = q @ pivots.T, np.linalg.norm(q, axis=1)[:, None] * radii * (1 + 1e-9) + 1
            order = np.argsort(-(centre - spread), axis=1)
            enough = (np.cumsum(ids_at[order], axis=1) > k).argmax(1)
            sure = np.take_along_axis(centre - spread, order, 1)[np.arange(len(q)), enough]
            sure[ids_at.sum() <= k] = -np.inf
            matters = (centre + spread >= sure[:, None]) & (sizes > 0)
            yield batch[["id", "v"]].assign(cell=[np.flatnonzero(row) for row in matters])

    def block(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id")
        ids, x = group["id"].to_numpy(dtype="i8"), _matrix(group["v"].tolist(), width)
        return pd.DataFrame([(int(group["cell"].iloc[0]), ids.tobytes(), x.tobytes())], columns=["cell", "ids", "x"])

    def blocks(rows: DataFrame, counts: np.ndarray) -> DataFrame:
        pieces = F.get(F.lit([max(1, -(-int(n) // BLOCK_ROWS)) for n in counts]), F.col("cell"))
        return rows.withColumn("piece", F.pmod(F.xxhash64("id"), pieces)).groupBy("cell", "piece").applyInPandas(block, "cell int, ids binary, x binary")

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                asking, ids = np.frombuffer(row.query_ids, "i8"), np.frombuffer(row.ids, "i8")
                scores = _product(np.frombuffer(row.q, "i8").reshape(-1, width), np.frombuffer(row.x, "i8").reshape(-1, width))
                first = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
                if len(first) < len(ids):
                    ids, scores = ids[first], np.maximum.reduceat(scores, first, axis=1)
                scores[asking[:, None] == ids] = -np.iinfo("i8").max
                best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                found = pd.DataFrame({"query_id": np.repeat(asking, best.shape[1]), "id": ids[best].ravel(), "score": np.take_along_axis(scores, best, 1).ravel()})
                yield found[found["query_id"] != found["id"]]

    asked = dealt.where("asks").select("id", "v").distinct().mapInPandas(route, "id long, v array<long>, cell array<int>")
    asked = asked.select("id", "v", F.explode("cell").alias("cell"))
    asked = blocks(asked, np.full(len(pivots), cells["asks"].sum())).select("cell", F.col("ids").alias("query_ids"), F.col("x").alias("q"))
    pairs = asked.join(blocks(dealt.select("id", "v", "cell"), sizes), "cell").select("query_ids", "q", "ids", "x")
    found = pairs.mapInPandas(score, "query_id long, id long, score long").groupBy("query_id", "id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id), "score")
