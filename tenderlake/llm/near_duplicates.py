"""Near duplicates: consistent weighted sampling over TF-IDF shingles.

Texts are bags of five-word shingles weighted by one plus the logarithm of their
count in the text, times their inverse document frequency.  Improved consistent weighted sampling draws
``BANDS * ROWS`` samples per text; two texts agree in a sample with a probability
equal to their weighted Jaccard similarity.  Texts that agree in all samples of a
band are compared exactly, and those at or above the threshold are linked.  The
similarity of the plain shingle sets links as well: in a text that was copied very
often, what is copied weighs little against one edit.

The work is done on distinct texts, so a group of exact copies of any size costs
one entry.  In each band bucket every text is first compared with a few hubs; the
links found make components, and only texts of different components are then
compared with each other within a bucket.  No link between two texts that share
a bucket is lost, and a large group of near copies does not become all its pairs.

Rows with null or blank text are their own class.  Rows with equal text are one
class, also when their ids repeat.  A null id is no candidate for a class id.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.llm.components import components
from tenderlake.llm.shingles import in_chunks, mix, shingle_hashes
from tenderlake.llm.text import SPACES
from tenderlake.session import limit_batches, scratch_path

THRESHOLD = 0.8
BANDS, ROWS = 14, 3
# Sets at the threshold have a weighted similarity of 0.73 or more, if no shingle
# repeats.  Such texts agree in 31 of the 42 samples on average; fewer than 22 have
# a probability of about 0.002, no common band one of 0.001.
LEAST_AGREEING = 22
# Rounds in which each bucket compares its texts with one hub before all pairs that
# are still in different components are compared.
HUB_ROUNDS = 1
# Buckets of up to FEW_TEXTS are compared pair by pair, larger ones in blocks.
FEW_TEXTS, BLOCK_TEXTS = 32, 128
# Document frequencies are kept for hashed features.  Their noise is the mean
# number of shingles per text over this number, as a share of all texts, at any
# corpus size; the table has a fixed size.
FEATURE_BITS = 16
_DRAW_BITS = 18


def text_key(text: Column) -> Column:
    """A key of the exact text; null where there is no word."""
    return F.when(F.btrim(text, F.lit(SPACES)) != "", F.md5(text))


def document_weights(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Inverse document frequency per hashed shingle feature, scaled to 1..1.5."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros(1 << FEATURE_BITS, dtype=np.int64)
        total = 0
        for batch in batches:
            texts = batch["text"].tolist()
            total += len(texts)
            for part in in_chunks(texts):
                hashes, owner = shingle_hashes(texts[part])
                feature = (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
                once = np.unique((owner << FEATURE_BITS) | feature)
                found += np.bincount(once & ((1 << FEATURE_BITS) - 1), minlength=len(found))
        used = np.flatnonzero(found)
        yield pd.DataFrame({"feature": np.append(used, -1), "texts": np.append(found[used], total)})

    worded = docs.select(F.col(text).alias("text")).where(text_key(F.col("text")).isNotNull())
    counts = worded.mapInPandas(count, "feature long, texts long").groupBy("feature").agg(F.sum("texts").alias("texts")).toPandas()
    counts = counts.set_index("feature")["texts"].reindex(range(-1, 1 << FEATURE_BITS), fill_value=0).to_numpy()
    total = max(int(counts[0]), 1)
    return (1 + np.log((1 + total) / (1 + counts[1:])) / log(1 + total) / 2).astype(np.float32)


def weighted_shingles(texts: list[str], idf: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text in order of hash, their weights and owners."""
    hashes, owner = shingle_hashes(texts)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    first = np.flatnonzero(np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])]))
    counts = np.diff(np.append(first, len(hashes)))
    hashes = hashes[first]
    return hashes, (1 + np.log(counts)) * idf[(hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)], owner[first]


def _draws() -> tuple[np.ndarray, ...]:
    """The random draws of the sampling, looked up by hash: r, ln c and beta."""
    rng = np.random.default_rng(20)
    n = 1 << _DRAW_BITS
    return tuple(x.astype(np.float32) for x in (rng.gamma(2, 1, n), np.log(rng.gamma(2, 1, n)), rng.random(n)))


def samples(hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray, draws: tuple[np.ndarray, ...]) -> np.ndarray:
    """One row of consistent weighted samples (32-bit hashes) for each text."""
    r_of, log_c_of, beta_of = draws
    log_weight = np.log(weights).astype(np.float32)
    out = np.empty((len(starts), BANDS * ROWS), dtype=np.int32)
    seeds = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)
    low = hashes & np.uint64(0xFFFFFFFF)
    for k, seed in enumerate(seeds):
        at = ((hashes * seed) >> np.uint64(64 - _DRAW_BITS)).astype(np.int64)
        r, beta = r_of[at], beta_of[at]
        level = np.floor(log_weight / r + beta)
        rank = (log_c_of[at] - r * (level - beta + 1)).view(np.int32)
        rank = rank ^ ((rank >> 31) & np.int32(0x7FFFFFFF))
        sample = (low + level.astype(np.int64).astype(np.uint64) * np.uint64(0x9E3779B1)) & np.uint64(0xFFFFFFFF)
        keyed = (rank.astype(np.int64) << 32) | sample.astype(np.int64)
        out[:, k] = (np.minimum.reduceat(keyed, starts) & 0xFFFFFFFF).astype(np.uint32).view(np.int32)
    return out


def _signatures(docs: DataFrame, idf) -> DataFrame:
    """One row per distinct text: key, least id, samples and band hashes."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        draws = _draws()
        for batch in batches:
            texts = batch["text"].tolist()
            for part in in_chunks(texts):
                hashes, weights, owner = weighted_shingles(texts[part], idf.value)
                starts = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
                drawn = samples(hashes, weights, starts, draws)
                yield batch.iloc[part][["key", "id"]].assign(samples=list(drawn))

    signed = docs.where("key is not null").mapInPandas(sign, "key string, id long, samples array<int>")
    return signed.groupBy("key").agg(F.min("id").alias("id"), F.first("samples").alias("samples"))


def _agreeing(a: Column, b: Column) -> Column:
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) >= LEAST_AGREEING


def _similar(pairs: DataFrame, vectors: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) whose similarity reaches the threshold."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = [_similarity(*(np.frombuffer(x, t) for x, t in zip(row, ("u8", "f4", "u8", "f4"), strict=True))) >= threshold
                    for row in zip(batch["ha"], batch["wa"], batch["hb"], batch["wb"], strict=True)]
            yield batch.loc[keep, ["a", "b"]]

    side = lambda x: vectors.select(F.col("key").alias(x), F.col("hashes").alias(f"h{x}"), F.col("weights").alias(f"w{x}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "ha", "wa", "hb", "wb").mapInPandas(compare, "a string, b string")


def _similarity(ha: np.ndarray, wa: np.ndarray, hb: np.ndarray, wb: np.ndarray) -> float:
    """The Jaccard similarity of two texts, weighted or of the sets, whichever is greater."""
    _, i, j = np.intersect1d(ha, hb, assume_unique=True, return_indices=True)
    shared = float(np.minimum(wa[i], wb[j]).sum())
    return max(shared / (float(wa.sum()) + float(wb.sum()) - shared), len(i) / (len(ha) + len(hb) - len(i)))


def _vectors(docs: DataFrame, wanted: DataFrame, idf) -> DataFrame:
    """Hashes and weights of the shingles of each wanted text (key, id)."""

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for part in in_chunks(texts):
                hashes, weights, owner = weighted_shingles(texts[part], idf.value)
                cuts = np.flatnonzero(owner[1:] != owner[:-1]) + 1
                yield pd.DataFrame({
                    "key": batch["key"].iloc[part].to_numpy(),
                    "hashes": [x.tobytes() for x in np.split(hashes, cuts)],
                    "weights": [x.astype(np.float32).tobytes() for x in np.split(weights, cuts)],
                })

    same = (docs["key"] == wanted["wanted"]) & docs["id"].eqNullSafe(wanted["least"])
    chosen = docs.join(wanted, same, "left_semi").dropDuplicates(["key", "id"])
    return chosen.mapInPandas(weigh, "key string, hashes binary, weights binary")


def _open_members(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Members of buckets with texts of different components, their root and bucket size."""
    labelled = members.join(roots, members["key"] == roots["node"], "left").withColumn("root", F.coalesce("root", "key")).drop("node")
    mixed = labelled.groupBy("band").agg(F.min("root").alias("least"), F.max("root").alias("most"), F.count("*").alias("size"))
    return labelled.join(mixed.where("least <> most").select("band", "size"), "band")


def _hub_pairs(members: DataFrame, turn: int) -> DataFrame:
    """Every member with its bucket's hub, unless they are linked already.

    The first hub is the text with most texts in its buckets, as the original of
    edited copies has; later ones are chosen by hash.
    """
    order = F.struct(-F.col("near"), "key") if turn == 0 else F.struct(F.xxhash64(F.lit(turn), "key"), "key")
    hubs = members.groupBy("band").agg(F.min_by(F.struct("key", "root", "samples"), order).alias("hub"))
    apart = (F.col("root") != F.col("hub.root")) & _agreeing(F.col("samples"), F.col("hub.samples"))
    return members.join(hubs, "band").where(apart).select(F.col("key").alias("a"), F.col("hub.key").alias("b")).distinct()


def _all_pairs(members: DataFrame) -> DataFrame:
    """Pairs of texts of different components, each in the first bucket that they share."""
    a, b = members.alias("a"), members.alias("b")
    same = lambda i: F.get("a.samples", i) == F.get("b.samples", i)
    earlier = F.sequence(F.lit(0), F.col("a.at"))
    first = F.size(F.filter(earlier, lambda band: same(band * ROWS) & same(band * ROWS + 1) & same(band * ROWS + 2))) == 1
    between = (F.col("a.band") == F.col("b.band")) & (F.col("a.root") < F.col("b.root")) & _agreeing(F.col("a.samples"), F.col("b.samples")) & first
    return a.join(b, between).select(F.col("a.key").alias("a"), F.col("b.key").alias("b"))


def _links_in_large_buckets(members: DataFrame, vectors: DataFrame, threshold: float) -> DataFrame:
    """Links between components in buckets of any size.

    A bucket's texts are held in blocks.  Each pair of blocks is compared in one
    row, and of its links only those come out that join components not yet joined.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, joined = [], {}

            def top(root: str) -> str:
                while root in joined:
                    root = joined[root]
                return root

            for at, left, right in zip(batch["at"], batch["left"], batch["right"], strict=True):
                drawn = [np.array([text["samples"] for text in side]) for side in (left, right)]
                same = drawn[0][:, None, :] == drawn[1][None, :, :]
                whole = same.reshape(len(left), len(right), BANDS, ROWS).all(3)
                near = (same.sum(2) >= LEAST_AGREEING) & (whole[:, :, : at + 1].sum(2) == 1)
                for i, j in np.argwhere(near):
                    a, b = left[i], right[j]
                    roots = top(a["root"]), top(b["root"])
                    if roots[0] != roots[1]:
                        sides = [np.frombuffer(x[name], t) for x in (a, b) for name, t in (("hashes", "u8"), ("weights", "f4"))]
                        if _similarity(*sides) >= threshold:
                            joined[max(roots)] = min(roots)
                            found.append((a["key"], b["key"]))
            yield pd.DataFrame(found, columns=["a", "b"])

    block = F.pmod(F.xxhash64("key"), F.ceil(F.col("size") / BLOCK_TEXTS))
    held = F.collect_list(F.struct("key", "root", "samples", "hashes", "weights"))
    blocks = members.join(vectors, "key").groupBy("band", "at", block.alias("block")).agg(held.alias("texts"))
    side = lambda name: blocks.select("band", "at", F.col("block").alias(f"{name}_block"), F.col("texts").alias(name))
    pairs = side("left").join(side("right"), ["band", "at"]).where("left_block <= right_block").select("at", "left", "right")
    return pairs.mapInPandas(compare, "a string, b string")


def text_classes(spark: SparkSession, docs: DataFrame, id: str = "doc_id", text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """One row per distinct text with words: key, id (its least), root and class_id.

    Texts linked directly or in steps have one root, a key.  The class id is the
    least id among them; classes without an id have none, and ids may repeat.
    """
    limit_batches(spark)
    docs = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"), text_key(F.col(text)).alias("key"))
    idf = spark.sparkContext.broadcast(document_weights(docs))
    texts = _kept(spark, _signatures(docs, idf), "signatures")

    drawn = lambda band: [F.get("samples", F.lit(band * ROWS + row)) for row in range(ROWS)]
    bands = F.array(*[F.xxhash64(F.lit(band), *drawn(band)) for band in range(BANDS)])
    members = texts.select("key", "samples", F.posexplode(bands).alias("at", "band"))
    shared = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = _kept(spark, members.join(shared, "band"), "buckets")

    sizes = members.groupBy("key").agg(F.sum("n").alias("near"))
    wanted = sizes.join(texts, "key").select(F.col("key").alias("wanted"), F.col("id").alias("least"))
    vectors = _kept(spark, _vectors(docs, wanted, idf), "vectors")

    members = members.drop("n").join(sizes, "key")
    roots = texts.select(F.col("key").alias("node"), F.col("key").alias("root")).limit(0)
    for turn in range(HUB_ROUNDS + 1):
        open_members = _kept(spark, _open_members(members, roots), "open-buckets")
        if turn < HUB_ROUNDS:
            links = _similar(_hub_pairs(open_members, turn), vectors, threshold)
        else:
            few = F.col("size") <= FEW_TEXTS
            links = _similar(_all_pairs(open_members.where(few)), vectors, threshold)
            links = links.union(_links_in_large_buckets(open_members.where(~few), vectors, threshold))
        roots = components(spark, links.union(roots.select(F.col("node").alias("a"), F.col("root").alias("b"))))

    rooted = texts.select("key", "id").join(roots, texts["key"] == roots["node"], "left").select("key", "id", F.coalesce("root", "key").alias("root"))
    rooted = _kept(spark, rooted, "roots")
    return rooted.join(rooted.groupBy("root").agg(F.min("id").alias("class_id")), "root").select("key", "id", "root", "class_id")


def near_duplicates(spark: SparkSession, docs: DataFrame, id: str = "doc_id", text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """(id, class_id) for every row of ``docs``; a class has one class id.

    A document without a near duplicate has its own id as class id.
    """
    classes = text_classes(spark, docs, id, text, threshold).select("key", "class_id")
    rows = docs.select(F.col(id), text_key(F.col(text)).alias("key"))
    return rows.join(classes, "key", "left").select(F.col(id), F.coalesce("class_id", F.col(id)).alias("class_id"))


def one_of_each(spark: SparkSession, docs: DataFrame, id: str = "doc_id", text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` with one document left of each class, unchanged.

    The document with the least id stays, one without an id only where no other has
    one; rows without words all stay.
    """
    first = F.min_by(F.struct("key", "id"), F.struct(F.isnull("id"), "id", "key"))
    stays = text_classes(spark, docs, id, text, threshold).groupBy("root").agg(first.alias("first"))
    stays = stays.select(F.col("first.key").alias("__stays"), F.col("first.id").alias("__id"))
    keyed = docs.withColumn("__key", text_key(F.col(text)))
    same = (keyed["__key"] == stays["__stays"]) & keyed[id].eqNullSafe(stays["__id"])
    chosen = keyed.where("__key is not null").join(stays, same, "left_semi").dropDuplicates(["__key", id])
    return chosen.union(keyed.where("__key is null")).drop("__key")


def _kept(spark: SparkSession, data: DataFrame, name: str) -> DataFrame:
    """Write the rows to the shared folder and read them back."""
    path = scratch_path(spark, name)
    data.write.parquet(path)
    return spark.read.parquet(path)
