"""Exact ranked search for texts by the words that they share, with ball trees.

A text's terms are its runs of ASCII letters, digits and characters beyond ASCII;
only A-Z are lower-cased.  Every document is a sparse vector with one whole number
per term, the term's weight in that document; an item is the vector of its term
counts, and a document's score their inner product.  Frequent terms weigh little,
and a term counts less in a long document (``term_weights``, ``document_weights``).

Every task builds trees over its own documents.  A node knows the centroid and the
radius of its documents, so none of them can score more than the item's product
with the centroid plus the item's length times the radius.  That ball is cut by its
reach along each axis: a term that no document of the node holds adds nothing.  An
item visits nodes by falling bound and stops once a bound lies below its k-th best
score; bounds are computed in floating point and widened by more than their rounding
error, while scores at the leaves are exact 64-bit sums.

Items are searched in blocks of bounded size, each one pass over the documents, and
vectors hold the terms of the block only, since others change no score.

A null text, of a document or an item, has no terms: it matches nothing.  Documents
with equal ids are ranked one by one, one without an id after others with its score.
Items equal in id and text are searched once.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenderlake.session import scratch_path

# Bytes that belong to a term as themselves or in lower case; all others end it.
_IN_TERMS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
ITEM_BLOCK = 1 << 17
LEAF = 64
# Entries that one tree's documents may have, and numbers that its nodes may hold.
TREE_ENTRIES = 1 << 20
TREE_CELLS = 1 << 22
_SLACK = 1e-9
FOUND = pa.schema([("item", pa.int32()), ("doc_id", pa.int64()), ("score", pa.int64())])


def terms(text: str | None) -> list[bytes]:
    """All terms of a text in order."""
    return (text or "").encode("utf-8", "replace").translate(_IN_TERMS).split()


def term_weights(n_docs: int, frequencies: np.ndarray) -> np.ndarray:
    """Weights of terms that so many documents hold."""
    return np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in frequencies], dtype=np.int64)


def document_weights(counts: np.ndarray, lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    """What ``counts`` occurrences of a term are worth in documents of so many terms."""
    m = 75 + (25 * lengths * n_docs) // n_terms
    return (1_000_000_000 * counts) // (1000 * counts + 12 * m)


class Vectors:
    """Sparse rows: ``terms`` and ``values`` of row i lie at starts[i]:starts[i+1]; none is empty."""

    def __init__(self, starts: np.ndarray, terms: np.ndarray, values: np.ndarray):
        self.starts, self.terms, self.values = starts, terms, values

    def __len__(self) -> int:
        return len(self.starts) - 1

    def take(self, rows: np.ndarray) -> Vectors:
        sizes = np.diff(self.starts)[rows]
        starts = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(starts[-1]) + np.repeat(self.starts[rows] - starts[:-1], sizes)
        return Vectors(starts, self.terms[at], self.values[at])

    def dot(self, dense: np.ndarray) -> np.ndarray:
        """The inner product of every row with a dense vector."""
        return np.add.reduceat(dense[self.terms] * self.values, self.starts[:-1])


class BallTree:
    """Halves documents by their distance to two far ones, down to leaves of ``leaf``."""

    def __init__(self, vectors: Vectors, n_terms: int, leaf: int = LEAF):
        self.n_terms, self.leaf = n_terms, leaf
        self.centroids: list[np.ndarray] = []
        self.radii: list[float] = []
        self.reaches: list[np.ndarray] = []
        self.children: list[tuple[int, int] | None] = []
        self.leaves: dict[int, tuple[np.ndarray, Vectors]] = {}
        self._add(np.arange(len(vectors)), vectors)
        self.centres, self.radius, self.reach = np.array(self.centroids), np.array(self.radii), np.array(self.reaches)

    def _add(self, rows: np.ndarray, own: Vectors) -> int:
        node = len(self.radii)
        real = Vectors(own.starts, own.terms, own.values.astype(np.float64))
        centre = np.bincount(real.terms, real.values, self.n_terms) / len(rows)
        squares = np.add.reduceat(real.values**2, real.starts[:-1])
        far, size = squares - 2 * real.dot(centre) + centre @ centre, squares.max() + centre @ centre
        self.centroids.append(centre)
        self.radii.append(math.sqrt(max(far.max(), 0) + _SLACK * size))
        self.children.append(None)
        self.reaches.append(np.zeros(self.n_terms))
        if len(rows) <= self.leaf:
            self.leaves[node] = (rows, own)
            np.maximum.at(self.reaches[node], real.terms, real.values)
            return node
        first = self._distances(real, squares, int(far.argmax()))
        second = self._distances(real, squares, int(first.argmax()))
        order = np.argsort(first - second, kind="stable")
        halves = [np.sort(half) for half in np.array_split(order, 2)]
        self.children[node] = left, right = tuple(self._add(rows[half], own.take(half)) for half in halves)
        np.maximum(self.reaches[left], self.reaches[right], out=self.reaches[node])
        return node

    def _distances(self, real: Vectors, squares: np.ndarray, row: int) -> np.ndarray:
        """Squared distances to one row, but for a constant."""
        one = slice(real.starts[row], real.starts[row + 1])
        return squares - 2 * real.dot(np.bincount(real.terms[one], real.values[one], self.n_terms))

    def visit(self, query_terms: np.ndarray, counts: np.ndarray, least: callable) -> Iterator[tuple[np.ndarray, Vectors]]:
        """Leaves that may hold a score of ``least()`` or more, best bound first."""
        ball = self.centres[:, query_terms] @ counts + math.sqrt(counts @ counts) * self.radius
        bounds = np.minimum(ball, self.reach[:, query_terms] @ counts) * (1 + _SLACK) + 1
        queue = [(-bounds[0], 0)]
        while queue:
            bound, node = heapq.heappop(queue)
            if -bound < least():
                return
            if self.children[node] is None:
                yield self.leaves[node]
            else:
                for child in self.children[node]:
                    heapq.heappush(queue, (-bounds[child], child))


class _Best:
    """The k best (score, document) of one item so far; ties go to the smaller id."""

    def __init__(self, k: int):
        self.k = k
        self.scores, self.ids, self.missing = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)

    def least(self) -> int:
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray, missing: np.ndarray) -> None:
        good = scores >= self.least()
        if good.any():
            scores, ids, missing = (np.concatenate(both) for both in ((self.scores, scores[good]), (self.ids, ids[good]), (self.missing, missing[good])))
            order = np.lexsort((ids, missing, -scores))[: self.k]
            self.scores, self.ids, self.missing = scores[order], ids[order], missing[order]


def _search_block(spark: SparkSession, docs: DataFrame, texts: list[str], k: int) -> DataFrame:
    """(item, doc_id, score): at least the k best of each text of a bounded list."""
    queries = [Counter(terms(text)) for text in texts]
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*queries)))}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ids, counts = [], [], []
            for text in batch.column("text").to_pylist():
                found = terms(text)
                held = Counter([vocabulary[term] for term in found if term in vocabulary])
                lengths.append(len(found))
                ids.append(list(held))
                counts.append(list(held.values()))
            yield pa.record_batch([batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(ids, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32()))], names=["doc_id", "n", "terms", "counts"])

    path = scratch_path(spark, "term-counts")
    docs.mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<int>").write.parquet(path)
    counted = spark.read.parquet(path)
    n_docs, n_terms = counted.where("n > 0").agg(F.count("n"), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequencies = np.zeros(len(vocabulary), dtype=np.int64)
    # One row per term of the block at most.
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        frequencies[row[0]] = row[1]
    weights = term_weights(n_docs, frequencies)
    vectors = [(np.array([vocabulary[t] for t in query], dtype=np.int64), np.array(list(query.values()), dtype=np.int64)) for query in queries]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [_Best(k) for _ in vectors]
        dense = np.zeros(len(weights), dtype=np.int64)
        for batch in batches:
            for ids, missing, rows in _trees(batch, weights, n_docs, n_terms):
                tree = BallTree(rows, len(weights))
                for (own, counts), found in zip(vectors, best, strict=True):
                    if not len(own):
                        continue
                    dense[own] = counts
                    for at, leaf in tree.visit(own, counts.astype(np.float64), found.least):
                        found.add(leaf.dot(dense), ids[at], missing[at])
                    dense[own] = 0
        for item, found in enumerate(best):
            docs_found = pa.array(found.ids, mask=found.missing)
            yield pa.record_batch([pa.array(np.full(len(found.ids), item, np.int32)), docs_found, pa.array(found.scores)], schema=FOUND)

    return counted.where("size(terms) > 0").mapInArrow(search, "item int, doc_id long, score long")


def _trees(batch: pa.RecordBatch, weights: np.ndarray, n_docs: int, n_terms: int) -> Iterator[tuple[np.ndarray, np.ndarray, Vectors]]:
    """Ids, which of them are missing, and vectors, in groups that one tree takes."""
    column = pa.array(batch.column("terms"))
    sizes = np.diff(column.offsets.to_numpy())
    own = column.flatten().to_numpy().astype(np.int64)
    counts = pa.array(batch.column("counts")).flatten().to_numpy().astype(np.int64)
    lengths = np.repeat(batch.column("n").to_numpy(), sizes)
    values = weights[own] * document_weights(counts, lengths, n_docs, n_terms)
    missing = batch.column("doc_id").is_null().to_numpy(zero_copy_only=False)
    ids = batch.column("doc_id").fill_null(0).to_numpy()
    starts = np.concatenate([[0], np.cumsum(sizes)])
    whole = Vectors(starts, own, values)
    first, rows = 0, max(1, TREE_CELLS * LEAF // (4 * len(weights)))
    while first < len(ids):
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + TREE_ENTRIES, side="right")) - 1)
        last = min(last, first + rows)
        yield ids[first:last], missing[first:last], whole.take(np.arange(first, last))
        first = last


def _ranked(found: DataFrame, k: int) -> DataFrame:
    """The k best per item with their rank, reduced in many tasks before one."""
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    lanes = found.withColumn("lane", F.pmod(F.xxhash64("doc_id"), F.lit(64)))
    some = lanes.withColumn("rank", F.row_number().over(Window.partitionBy("item", "lane").orderBy(*order))).where(F.col("rank") <= k)
    return some.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*order))).where(F.col("rank") <= k).drop("lane")


def search(
    spark: SparkSession, docs: DataFrame, items: DataFrame, k: int = 20,
    id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """(item_id, rank, doc_id, score): the k documents with the highest scores above 0
    of each item, equal scores by ascending id."""
    docs = docs.select(F.col(id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    items = items.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text")).distinct()
    path = scratch_path(spark, "items")
    items.write.parquet(path)
    items = spark.read.schema(items.schema).parquet(path)
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-size // ITEM_BLOCK) or 1
    results = []
    for block in range(blocks):
        # About ITEM_BLOCK characters, whatever the number of items.
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        found = _ranked(_search_block(spark, docs, [row["text"] for row in own], k), k)
        names = spark.createDataFrame([(i, row["item_id"]) for i, row in enumerate(own)], f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
        results.append(found.join(names, "item").select("item_id", "rank", "doc_id", "score"))
    ranked = results[0]
    for more in results[1:]:
        ranked = ranked.union(more)
    return ranked


# The same ranks for the tables ``documents`` and ``benchmark``, by a plain sum over shared terms.
RANKED_SEARCH_SQL = r"""
WITH terms AS (
  SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
         '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM documents
), counted AS (SELECT doc_id, term, count(*) AS tf FROM terms GROUP BY ALL),
lengths AS (SELECT doc_id, CAST(sum(tf) AS BIGINT) AS n FROM counted GROUP BY doc_id),
totals AS (SELECT count(*) AS n_docs, CAST(sum(n) AS BIGINT) AS n_terms FROM lengths),
weights AS (
  SELECT term, CAST(floor(1000 * ln(CAST(2 * n_docs + 2 AS DOUBLE) / (2 * count(*) + 1))) AS BIGINT) AS w
  FROM counted, totals GROUP BY term, n_docs
), items AS (
  SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
         '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM (SELECT DISTINCT item_id, text FROM benchmark)
), scores AS (
  SELECT item_id, doc_id, CAST(sum(w * ((1000000000 * tf) // (1000 * tf + 12 * (75 + (25 * n * n_docs) // n_terms)))) AS BIGINT) AS score
  FROM items JOIN counted USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id), totals GROUP BY ALL
)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 20
"""
