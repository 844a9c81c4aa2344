"""Groups spelling variants: words one edit apart, led by the most frequent one.

Words are runs of Latin letters, only A-Z lower-cased.  Two words are near if one
inserted, deleted or replaced character turns one into the other.  Such a pair
agrees either in the first half of its characters or in the last, so near words are
looked for twice: in the sorted vocabulary, and in that of all words reversed.

The sorted vocabulary is cut into blocks of bounded size.  A word is looked up in the
stretch of words that begin with its first half: mostly a part of its own block,
otherwise it visits further blocks too.  The scan walks the stretch in order with the
edit matrix, in which only three cells a row can be at most 1, and goes on from the row
of the prefix that a word shares with the one before it.  Once a prefix takes an edit,
the rest must follow unchanged: those few words are looked up, and all others with that
prefix are skipped.

A null text has no words.  Texts with equal or no ids count as texts of their own.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.session import scratch_path

# Latin-1 bytes that belong to words, as themselves or in lower case; all others end one.
_IN_WORDS = bytes(b if b >= 0xC0 or chr(b).isascii() and chr(b).isalpha() else 0x20 for b in range(256)).lower()
LEAST_LENGTH, LEAST_COUNT = 5, 3
BLOCK_WORDS = 50_000
COUNTED_AT_ONCE = 400_000
_LAST = "\U0010ffff"


def latin_words(text: str | None) -> list[bytes]:
    """All words of a text in order, in Latin-1; characters that it lacks are in no word."""
    return (text or "").encode("latin-1", "replace").translate(_IN_WORDS).split()


def count_words(docs: DataFrame, text: str = "text", least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, n): all words of that length found that often, with their counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for content in batch.column("text").to_pylist():
                counts.update(latin_words(content))
                if len(counts) >= COUNTED_AT_ONCE:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    def rows(counts: Counter) -> pa.RecordBatch:
        words = [word for word in counts if len(word) >= least_length]
        return pa.record_batch([pa.array([word.decode("latin-1") for word in words], pa.string()), pa.array([counts[word] for word in words], pa.int64())], names=["word", "n"])

    counted = docs.select(F.col(text).alias("text")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def half(word: str) -> int:
    """How many characters a near word has in common with this one, first or last."""
    return len(word) // 2


class SortedWords:
    """A sorted list of distinct words that finds the near ones of any word.

    Row d of the edit matrix holds the edits between the first d characters of a listed
    word and the first d - 1, d and d + 1 of the word asked for.  While both agree it is
    (1, 0, 1).  Any other character leaves no cell below 1 and so no edit for the rest.
    All that a row needs to keep are the beginnings, one character longer, that the list
    has there; words asked for in order share most rows with the one before.
    """

    def __init__(self, words: list[str]):
        self.words = words
        self.known = set(words)
        self.shared = [0] + [_shared(a, b) for a, b in pairwise(words)] + [-1]
        self.rows: dict[int, tuple[str, list[str]]] = {}

    def longer(self, prefix: str) -> list[str]:
        """The beginnings of listed words that have one character more than ``prefix``."""
        depth = len(prefix)
        known, stems = self.rows.get(depth, (None, []))
        if known == prefix:
            return stems
        at, stems = bisect_left(self.words, prefix), []
        if at < len(self.words) and self.words[at] == prefix:
            at += 1
        if at < len(self.words) and self.words[at].startswith(prefix):
            while True:
                stems.append(self.words[at][: depth + 1])
                # Most stems have few words; a long stretch of them is left by bisection.
                at += 1
                last = at + 8
                while self.shared[at] > depth:
                    at += 1
                    if at == last:
                        at = bisect_left(self.words, stems[-1] + _LAST, at)
                        break
                if self.shared[at] < depth:
                    break
        self.rows[depth] = prefix, stems
        return stems

    def near(self, word: str) -> set[str]:
        """Listed words that begin with the first half of ``word`` and are one edit away."""
        found, known = set(), self.known
        for depth in range(half(word), len(word) + 1):
            prefix, rest, after = word[:depth], word[depth:], word[depth + 1 :]
            if rest and prefix + after in known:
                found.add(prefix + after)
            stems = self.longer(prefix)
            if not stems:
                break
            found.update([stem + rest for stem in stems if stem + rest in known])
            if rest:
                found.update([stem + after for stem in stems if stem + after in known])
        found.discard(word)
        return found


def _shared(a: str, b: str) -> int:
    """How many characters two words have in common at the beginning."""
    depth = 0
    for x, y in zip(a, b):
        if x != y:
            break
        depth += 1
    return depth


class Blocks:
    """Where each block of a sorted table begins and ends, as (side, word)."""

    def __init__(self, lows: list[tuple[int, str]], highs: list[tuple[int, str]]):
        self.lows, self.highs = lows, highs
        self.stems = [low[1][: _shared(low[1], high[1])] if low[0] == high[0] else "" for low, high in zip(lows, highs)]

    def visited(self, word: str, side: int) -> Iterator[int]:
        """Blocks that may hold near words.

        What all words of a block begin with must be near to a beginning of the word.
        """
        prefix = word[: half(word)]
        for block in range(bisect_left(self.highs, (side, prefix)), bisect_right(self.lows, (side, prefix + _LAST))):
            stem = self.stems[block]
            depth = _shared(stem, word)
            rests = (word[depth:], word[depth + 1 :], word[depth + 2 :])
            if depth == len(stem) or any((stem[: depth + 1] + rest).startswith(stem) for rest in rests):
                yield block


def near_words(spark: SparkSession, words: DataFrame) -> DataFrame:
    """(word, n, n_near, near_n, near): each word's number of near words, and the most
    frequent of them (the first in code-point order of several)."""
    path = scratch_path(spark, "sorted-words")
    words.write.parquet(f"{path}/words")
    words = spark.read.parquet(f"{path}/words")
    n_blocks = -(-2 * words.count() // BLOCK_WORDS) or 1
    both = words.select(F.lit(0).alias("side"), F.col("word").alias("form"), "n")
    both = both.union(words.select(F.lit(1), F.reverse("word"), "n"))
    both.repartitionByRange(n_blocks, "side", "form").withColumn("part", F.spark_partition_id()).write.parquet(f"{path}/sorted")
    own = spark.read.parquet(f"{path}/sorted")
    # One row per BLOCK_WORDS words.
    edge = F.struct("side", "form")
    edges = own.groupBy("part").agg(F.min(edge).alias("low"), F.max(edge).alias("high")).orderBy("low").collect()
    blocks, parts = Blocks([tuple(e.low) for e in edges], [tuple(e.high) for e in edges]), [e.part for e in edges]

    def visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (side, form, n, parts[block], True)
                for side, form, n, part in batch.itertuples(index=False)
                for block in blocks.visited(form, side)
                if parts[block] != part
            ]
            yield pd.DataFrame(rows, columns=["side", "form", "n", "part", "visits"])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, held, lists = None, [], {}
        for batch in batches:
            rows = []
            for side, form, n, where, visiting in batch.itertuples(index=False):
                if where != part:
                    rows.extend(_compared(held, lists))
                    part, held, lists = where, [], {}
                if not visiting:
                    held.append((side, form, n))
                else:
                    rows.extend(_compared(held, lists))
                    held = []
                    rows.extend(_found(side, form, None, lists))
            yield pd.DataFrame(rows, columns=_NEAR)
        yield pd.DataFrame(_compared(held, lists), columns=_NEAR)

    visiting = own.mapInPandas(visits, "side int, form string, n long, part int, visits boolean")
    meeting = own.withColumn("visits", F.lit(False)).union(visiting).repartition(len(edges) or 1, "part").sortWithinPartitions("part", "visits", "side", "form")
    found = meeting.mapInPandas(compare, "word string, n long, n_near long, near_n long, near string")
    best = F.min(F.when(F.col("near").isNotNull(), F.struct(-F.col("near_n"), "near"))).alias("best")
    merged = found.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best)
    return merged.select("word", "n", "n_near", (-F.col("best.col1")).alias("near_n"), "best.near")


_NEAR = ["word", "n", "n_near", "near_n", "near"]


def _compared(held: list[tuple[int, str, int]], lists: dict[int, tuple[SortedWords, dict[str, int]]]) -> Iterator[tuple]:
    """Sort a block's own words into ``lists``, one per side, and find the near words of each."""
    for side in sorted({row[0] for row in held}):
        own = [row for row in held if row[0] == side]
        lists[side] = SortedWords([form for _, form, _ in own]), {form: n for _, form, n in own}
    for side, form, n in held:
        yield from _found(side, form, n, lists)


def _found(side: int, form: str, n: int | None, lists: dict[int, tuple[SortedWords, dict[str, int]]]) -> Iterator[tuple]:
    """One row with a word's near words in this block; none for a visitor without any."""
    if side not in lists:
        return
    words, counts = lists[side]
    word = form[::-1] if side else form
    near = [(-counts[other], other[::-1] if side else other) for other in words.near(form)]
    if side:
        # Pairs that share the first half too were found in the list of words as they are.
        near = [pair for pair in near if pair[1][: half(word)] != word[: half(word)]]
    if near:
        best = min(near)
        yield word, n, len(near), -best[0], best[1]
    elif n is not None:
        yield word, n, 0, None, None


def group_variants(spark: SparkSession, words: DataFrame, times: int = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for distinct words with their counts.

    A word's form is its most frequent near word, if that is ``times`` as frequent at
    least.  Its root is the last word that forms lead to, or the word itself.
    """
    path = scratch_path(spark, "variants")
    near = near_words(spark, words.select("word", F.col("n").cast("long").alias("n")))
    has_form = F.col("near_n") >= times * F.col("n")
    near.select(
        "word", F.when(has_form, F.col("near")).alias("form"), "n", "n_near", F.when(has_form, F.col("near_n")).alias("form_n")
    ).write.parquet(f"{path}/forms")
    forms = spark.read.parquet(f"{path}/forms")
    # Counts grow along forms, so these never lead in a circle; each pass doubles the steps taken.
    roots, step = forms.where("form is not null").select("word", F.col("form").alias("root")), 0
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        moved.write.parquet(f"{path}/roots-{step}")
        moved = spark.read.parquet(f"{path}/roots-{step}")
        roots, step = moved.drop("moved"), step + 1
        if moved.where("moved").isEmpty():
            break
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
