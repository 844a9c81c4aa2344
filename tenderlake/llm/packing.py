"""Harmonic packing: token sequences of a fixed capacity with little padding.

A class k takes pieces longer than capacity/(k+1) and no longer than capacity/k,
and fills each of its sequences with exactly k pieces.  A document is cut into
pieces just as long as such a class allows, from whole sequences downwards, until
at most 1/32 of the capacity is left; that rest is one piece of its own class.
A full sequence so has hardly any padding.

Every task fills sequences on its own and needs to hold only one open sequence
per class.  What stays in open sequences (bounded per task, whatever the input)
is packed again by a sixteenth of the tasks, and so on down to one task, which
puts the last pieces together by best fit.

A null or empty text is one piece with the end token alone.  Documents with the
same id, or none, are packed separately.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.llm.tokens import WordIds
from tenderlake.session import scratch_path

CAPACITY = 2048
FINEST = 32
LANES_PER_ROUND = 16
SCHEMA = "id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
_FIELDS = [field.split()[0] for field in SCHEMA.split(", ")]


def cuts(length: int, capacity: int = CAPACITY) -> list[int]:
    """Lengths of the pieces that a document of so many tokens is cut into."""
    pieces = [capacity] * (length // capacity)
    rest = length % capacity
    while rest * FINEST > capacity:
        pieces.append(capacity // -(-capacity // rest))
        rest -= pieces[-1]
    return pieces + [rest] * (rest > 0)


class _Lane:
    """The open sequences of one task, one per class."""

    def __init__(self, level: int, capacity: int):
        self.capacity, self.open = capacity, {}
        self.next_id = (level << 56) | (TaskContext.get().partitionId() << 32)

    def close(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for piece in pieces:
            yield (*piece[:5], self.next_id, offset)
            offset += piece[2]
        self.next_id += 1

    def add(self, piece: tuple) -> Iterator[tuple]:
        size = self.capacity // piece[2]
        held = self.open.setdefault(size, [])
        held.append(piece)
        if len(held) == size:
            yield from self.close(self.open.pop(size))

    def left(self) -> Iterator[tuple]:
        for pieces in self.open.values():
            yield from ((*piece[:5], None, None) for piece in pieces)

    def best_fit(self) -> Iterator[tuple]:
        """Close the open pieces, longest first, each where it leaves least room."""
        room: list[tuple[int, int]] = []
        sequences: list[list[tuple]] = []
        for piece in sorted((p for held in self.open.values() for p in held), key=lambda p: -p[2]):
            at = bisect_left(room, (piece[2], -1))
            if at < len(room):
                free, number = room.pop(at)
            else:
                free, number = self.capacity, len(sequences)
                sequences.append([])
            sequences[number].append(piece)
            insort(room, (free - piece[2], number))
        for pieces in sequences:
            yield from self.close(pieces)


def _frames(rows: Iterator[tuple], size: int = 20_000, ids_bytes: int = 4 << 20) -> Iterator[pd.DataFrame]:
    """Frames of consecutive rows, small ones as a worker holds each several times over."""
    batch, held = [], 0
    for row in rows:
        batch.append(row)
        held += len(row[3])
        if len(batch) == size or held >= ids_bytes:
            yield _frame(batch)
            batch, held = [], 0
    yield _frame(batch)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=_FIELDS)
    return frame.astype({name: "Int64" for name in _FIELDS if name != "ids"})


def pack(
    spark: SparkSession, docs: DataFrame, tokenizer_file: str, end: int, id: str = "doc_id", text: str = "text", capacity: int = CAPACITY
) -> DataFrame:
    """One row per piece with its token ids (little-endian unsigned 32-bit).

    ``start`` counts the document's tokens before the piece, ``doc_tokens`` all of
    them with the end token; ``offset`` is the piece's place in its sequence.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, lane = WordIds(tokenizer_file), _Lane(0, capacity)

        def rows() -> Iterator[tuple]:
            for batch in batches:
                for key, ids in zip(batch["id"].astype("Int64"), words.encode_all(batch["text"], end), strict=True):
                    start = 0
                    for length in cuts(len(ids) // 4, capacity):
                        yield from lane.add((key, start, length, ids[4 * start : 4 * (start + length)], len(ids) // 4))
                        start += length
            yield from lane.left()

        yield from _frames(rows())

    def refill(level: int, last: bool):
        def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            lane = _Lane(level, capacity)

            def rows() -> Iterator[tuple]:
                for batch in batches:
                    for piece in batch[_FIELDS].itertuples(index=False, name=None):
                        yield from lane.add(piece)
                yield from lane.best_fit() if last else lane.left()

            yield from _frames(rows())

        return fill

    pieces = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    lanes, level = pieces.rdd.getNumPartitions(), 0
    pieces = pieces.mapInPandas(cut, SCHEMA)
    done = []
    while True:
        path = scratch_path(spark, "packed")
        pieces.withColumn("packed", F.col("sequence_id").isNotNull()).write.partitionBy("packed").parquet(path)
        written = spark.read.schema(f"{SCHEMA}, packed boolean").parquet(path)
        done.append(written.where("packed").drop("packed"))
        if level and lanes == 1:
            break
        lanes, level = -(-lanes // LANES_PER_ROUND), level + 1
        pieces = written.where("not packed").drop("packed").coalesce(lanes).mapInPandas(refill(level, lanes == 1), SCHEMA)
    packed = done[0]
    for more in done[1:]:
        packed = packed.union(more)
    return packed.withColumnRenamed("id", id)
