"""Token ids as binary blocks with Elias-Fano encoded document boundaries.

A store is a folder of Parquet files.  Each row is a block: the token ids of
consecutive documents as one array (2 bytes an id where the vocabulary allows it,
else 4), and where each document ends, as an Elias-Fano sequence of about
2 + log2(mean length) bits a document.  Documents lie in ascending order of id
across blocks (null first; equal ids by text), so that a range of tokens or a
document can be read without the others.

A null or empty text is a document with the end token alone.  Documents with
equal ids are stored one after another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenderlake.llm.tokens import WordIds

BLOCK_TOKENS = 1 << 20
BLOCK = "part long, block long, n_docs long, n_tokens long, width int, ids binary, doc_ids binary, missing_ids int, ends binary"


class EliasFano:
    """An ascending sequence of whole numbers with fast access to any of them.

    The low bits of each value are kept as they are.  The high bits are counts in
    unary: the i-th set bit stands at (high part of value i) + i.  ``ranks`` holds
    the number of set bits before every 512th bit for ``select``.
    """

    def __init__(self, n: int, low_bits: int, low: np.ndarray, high: np.ndarray):
        self.n, self.low_bits, self.low, self.high = n, low_bits, low, high
        counts = np.add.reduceat(np.bitwise_count(high).astype(np.int64), np.arange(0, len(high), 64)) if len(high) else np.zeros(0, int)
        self.ranks = np.concatenate([[0], np.cumsum(counts)])

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, dtype=np.int64)
        n = len(values)
        low_bits = max(0, int(values[-1] // n).bit_length() - 1) if n else 0
        bits = (values[:, None] >> np.arange(low_bits)) & 1
        high = np.zeros(int(values[-1] >> low_bits) + n if n else 0, dtype=np.uint8)
        high[(values >> low_bits) + np.arange(n)] = 1
        return cls(n, low_bits, np.packbits(bits.astype(np.uint8)), np.packbits(high))

    def to_bytes(self) -> bytes:
        return np.array([self.n, self.low_bits, len(self.low)], dtype="<i8").tobytes() + self.low.tobytes() + self.high.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        n, low_bits, size = (int(x) for x in np.frombuffer(data[:24], dtype="<i8"))
        rest = np.frombuffer(data[24:], dtype=np.uint8)
        return cls(n, low_bits, rest[:size], rest[size:])

    def _low(self, first: int, last: int) -> np.ndarray:
        start, end = first * self.low_bits, last * self.low_bits
        bits = np.unpackbits(self.low[start // 8 : -(-end // 8)])[start % 8 :][: end - start]
        return bits.reshape(last - first, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))

    def select(self, i: int) -> int:
        """The i-th value, from one stretch of 512 high bits."""
        at = int(np.searchsorted(self.ranks, i, side="right")) - 1
        places = np.flatnonzero(np.unpackbits(self.high[at * 64 : at * 64 + 64]))
        place = at * 512 + int(places[i - self.ranks[at]])
        return ((place - i) << self.low_bits) + int(self._low(i, i + 1)[0])

    def values(self) -> np.ndarray:
        """The whole sequence."""
        high = np.flatnonzero(np.unpackbits(self.high))[: self.n] - np.arange(self.n)
        return (high << self.low_bits) + self._low(0, self.n)


def write_store(
    docs: DataFrame, path: str, tokenizer_file: str, end: int, id: str = "doc_id", text: str = "text", block_tokens: int = BLOCK_TOKENS
) -> None:
    """Encode every document, with the ``end`` token after it, into a new store."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, part, block = WordIds(tokenizer_file), TaskContext.get().partitionId(), 0
        width = 2 if words.tokenizer.get_vocab_size() <= 1 << 16 else 4
        held, keys, size = [], [], 0

        def packed() -> pd.DataFrame:
            ids = np.frombuffer(b"".join(held), dtype="<u4").astype(f"<u{width}").tobytes()
            missing = sum(key is None for key in keys)
            ends = EliasFano.of(np.cumsum([len(x) // 4 for x in held])).to_bytes()
            known = np.array([key for key in keys if key is not None], dtype="<i8").tobytes()
            return pd.DataFrame([(part, block, len(held), size, width, ids, known, missing, ends)], columns=[x.split()[0] for x in BLOCK.split(", ")])

        for batch in batches:
            for key, ids in zip(batch["id"].astype("Int64"), words.encode_all(batch["text"], end), strict=True):
                if held and size + len(ids) // 4 > block_tokens:
                    yield packed()
                    held, keys, size, block = [], [], 0, block + 1
                held.append(ids)
                keys.append(None if key is pd.NA else int(key))
                size += len(ids) // 4
        if held:
            yield packed()

    rows = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    partitions = max(rows.rdd.getNumPartitions(), int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ordered = rows.repartitionByRange(partitions, F.asc_nulls_first("id")).sortWithinPartitions(F.asc_nulls_first("id"), F.asc_nulls_first("text"))
    ordered.mapInPandas(encode, BLOCK).write.parquet(path)


def block_starts(spark: SparkSession, path: str) -> DataFrame:
    """(part, block, first): the number of tokens before each block."""
    blocks = spark.read.parquet(path).select("part", "block", "n_tokens")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("total")).select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    inside = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return blocks.join(parts, "part").select("part", "block", (F.col("base") + F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))).alias("first"))


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: its block, its place there and its ids.

    ``ids`` holds little-endian unsigned 32-bit integers.  Add ``first`` of
    ``block_starts`` to ``start_in_block`` for the place among all tokens.
    """

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids = np.frombuffer(row.ids, dtype=f"<u{row.width}").astype("<u4")
                ends = EliasFano.from_bytes(row.ends).values()
                starts = np.concatenate([[0], ends[:-1]])
                keys = [None] * row.missing_ids + np.frombuffer(row.doc_ids, dtype="<i8").tolist()
                yield pd.DataFrame({
                    "id": pd.array(keys, dtype="Int64"), "part": row.part, "block": row.block, "start_in_block": starts,
                    "n_tokens": ends - starts, "ids": [ids[a:b].tobytes() for a, b in zip(starts, ends, strict=True)],
                })

    return spark.read.parquet(path).mapInPandas(decode, "id long, part long, block long, start_in_block long, n_tokens long, ids binary")
