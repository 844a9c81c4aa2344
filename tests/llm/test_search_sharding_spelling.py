"""Ranked search, shards and spelling variants against brute force.

All texts are made up for the tests.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tenderlake.llm import lexical_search, sharding, spelling

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(seed: int, n: int, alphabet: str = "abcd", most: int = 4) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list(alphabet), rng.integers(1, most + 1))) for _ in range(n))


def ranked_by_hand(docs: list[tuple], text: str | None, k: int) -> list[tuple]:
    """(score, id) of the k best by the formula of the weights, over all documents."""
    own = [(i, Counter(TERM.findall((text or "").translate(CAPITALS)))) for i, text in docs]
    own = [(i, terms) for i, terms in own if terms]
    n_docs, total = len(own), sum(sum(terms.values()) for _, terms in own)
    held = Counter(term for _, terms in own for term in terms)
    scores = []
    for i, terms in own:
        m = 75 + (25 * sum(terms.values()) * n_docs) // total
        score = 0
        for term in TERM.findall((text or "").translate(CAPITALS)):
            if tf := terms.get(term):
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[term] + 1))) * (1_000_000_000 * tf // (1000 * tf + 12 * m))
        scores.append((-score, i is None, i or 0, i))
    return [(-score, i) for score, _, _, i in sorted(scores, key=lambda row: row[:3])[:k] if score < 0]


def test_search_equals_brute_force_on_odd_rows(spark):
    docs = [(i, words(i, 5 + i % 40)) for i in range(300)]
    docs += [(300, None), (301, ""), (302, "?! "), (None, words(3, 8)), (3, words(3, 8)), (3, words(3, 8)), (303, words(9, 20_000)), (304, "Äb ÄB äB x y")]
    items = [(1, docs[3][1]), (1, docs[3][1]), (2, "äB ÄB äb zzz"), (3, None), (4, "nowhere"), (5, words(50, 60)), (None, "ab cd"), (6, docs[7][1] + " " + docs[8][1])]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("clash")).withColumn("rank", F.lit(0)).repartition(5)
    asked = spark.createDataFrame(items, "item_id long, text string").withColumn("doc_id", F.lit("clash"))
    found = {}
    for row in lexical_search.search(spark, table, asked, k=7).orderBy("item_id", "rank").collect():
        found.setdefault(row.item_id, []).append((row["rank"], row.score, row.doc_id))
    for item_id, text in items:
        expected = ranked_by_hand(docs, text, 7)
        assert found.get(item_id, []) == [(i + 1, *pair) for i, pair in enumerate(expected)], item_id
    assert lexical_search.search(spark, table.limit(0), asked).count() == 0
    assert lexical_search.search(spark, table, asked.limit(0)).count() == 0


def test_search_in_several_blocks_of_items(spark, monkeypatch):
    docs = [(i, words(i, 20)) for i in range(60)]
    items = [(i, words(i + 7, 10)) for i in range(12)]
    tables = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    whole = sorted(lexical_search.search(spark, *tables, k=3).collect())
    monkeypatch.setattr(lexical_search, "ITEM_BLOCK", 150)
    assert sorted(lexical_search.search(spark, *tables, k=3).collect()) == whole and len(whole) == 36


def test_tree_skips_leaves_and_keeps_every_bound():
    """Two topics without a common word: an item on one need not visit the other."""
    rng = np.random.default_rng(5)
    rows = [np.unique(rng.integers(0, 50, 12)) + 50 * (i % 2) for i in range(400)]
    starts = np.concatenate([[0], np.cumsum([len(row) for row in rows])])
    vectors = lexical_search.Vectors(starts, np.concatenate(rows), rng.integers(1, 10**10, starts[-1]))
    tree = lexical_search.BallTree(vectors, 100, leaf=10)
    asked, counts, dense = np.arange(5), np.ones(5), np.zeros(100, np.int64)
    dense[:5] = 1
    exact = vectors.dot(dense)
    best, seen = lexical_search._Best(3), 0
    for at, leaf in tree.visit(asked, counts, best.least):
        best.add(leaf.dot(dense), at, np.zeros(len(at), bool))
        seen += len(at)
    assert best.scores.tolist() == sorted(exact.tolist(), reverse=True)[:3]
    assert seen <= 210


def jump_by_hand(key: int, shards: int) -> int:
    shard, ahead = -1, 0
    while ahead < shards:
        shard = ahead
        key = (key * 2862933555777941757 + 1) % 2**64
        ahead = int((shard + 1) * (2.0**31 / ((key >> 33) + 1)))
    return shard


def test_jump_hash_moves_keys_into_the_new_shard_only():
    keys = np.random.default_rng(1).integers(0, 2**64, 3000, dtype=np.uint64)
    before = sharding.jump_hash(keys, 1)
    assert not before.any()
    for shards in range(2, 40):
        after = sharding.jump_hash(keys, shards)
        assert set(after[after != before]) <= {shards - 1}
        assert abs((after != before).mean() - 1 / shards) < 0.05
        before = after
    assert before.tolist() == [jump_by_hand(int(key), 39) for key in keys]


def test_shards_hold_every_row_once_in_gapless_slots(spark, scratch_dir):
    rows = [(i, words(i, 6)) for i in range(500)] + [(None, f"none {i}") for i in range(80)] + [(7, None), (7, None), (8, "")] + [(9, "same")] * 200
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("slot", F.lit("clash")).repartition(6)
    sharding.write_shards(docs.withColumn("shard", F.lit("clash")), f"{scratch_dir}/shards", 5, files=3)
    found = sharding.read_shards(spark, f"{scratch_dir}/shards").collect()
    assert Counter((row.doc_id, row.text) for row in found) == Counter(rows)
    slots = {}
    for row in found:
        slots.setdefault(row.shard, []).append(row.slot)
    assert all(sorted(held) == list(range(len(held))) for held in slots.values())
    assert len({row.shard for row in found if row.doc_id is None}) == 1 and set(slots) == set(range(5))
    sharding.write_shards(docs.limit(0), f"{scratch_dir}/none", 5)
    assert sharding.read_shards(spark, f"{scratch_dir}/none").count() == 0


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) < 2 and (a[same + 1 :] if len(a) == len(b) else a[same:]) == b[same + 1 :]


@pytest.mark.parametrize("block_words", [20, 50_000])
def test_variants_equal_all_pairs(spark, monkeypatch, block_words):
    """With small blocks nearly every word also visits others."""
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block_words)
    rng = np.random.default_rng(2)
    vocabulary = sorted({*words(11, 250, "abé", 9).split(), "x", "xy", "abcde" * 50, "abcde" * 50 + "f"})
    counts = {word: int(n) for word, n in zip(vocabulary, rng.integers(1, 40, len(vocabulary)))}
    found = spelling.group_variants(spark, spark.createDataFrame(list(counts.items()), "word string, n long").withColumn("form", F.lit("clash"))).collect()
    near = {word: sorted((-counts[other], other) for other in vocabulary if one_edit(word, other)) for word in vocabulary}
    forms = {word: near[word][0][1] for word in vocabulary if near[word] and -near[word][0][0] >= 2 * counts[word]}

    def root(word):
        return root(forms[word]) if word in forms else word

    expected = [(word, forms.get(word), root(word), counts[word], len(near[word]), counts.get(forms.get(word))) for word in vocabulary]
    assert sorted(tuple(row) for row in found) == expected


def test_words_are_counted_in_whole_texts(spark):
    texts = ["Hello, HELLO hello's Élan élan", None, "", "hello_world " * 3, "Élan " + "abcdefgh" * 2000]
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "doc_id long, text string").withColumn("n", F.lit(1))
    # Only A-Z are lower-cased, so that É and é stay apart.
    assert {tuple(row) for row in spelling.count_words(docs).collect()} == {("hello", 6), ("world", 3)}
    assert {row.word for row in spelling.count_words(docs, least_length=4, least_count=1).collect()} == {"hello", "world", "Élan", "élan", "abcdefgh" * 2000}
    assert spelling.group_variants(spark, spelling.count_words(docs.limit(0))).count() == 0
