"""The corpus operations against brute force, round trips and held-out texts.

All texts, numbers and addresses here are made up for the tests.
"""

from __future__ import annotations

import re
import tracemalloc
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tenderlake.llm import html_text, language, licences, mixing, near_duplicates, nearest, packing, pseudonyms, quality, token_store
from tenderlake.llm.tokens import WordIds, tokenizer_path
from tenderlake.session import BATCH_BYTES

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int, alphabet: str = "abcdefghij") -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list(alphabet), rng.integers(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Odd rows: null, blank, one word, repeats, separators and a very long text."""
    base = prose(1, 200)
    return [
        None, "", " \n\t ", "one", "one", "a b c d e", "a b c d e a b c d e f", "x\x1cy  z w", "l'été don't <|endoftext|> Σ ΑΣ É!?",
        "same line\nsame line\n\nother", base, base, base.replace("a", "b", 1), base + " tail", prose(2, 30_000), "### $$$ %%% " * 20,
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, "en", f"s{i % 3}" if i % 4 else None, None) for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[10], (None, "no id", None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_measures_equal_brute_force(docs, nothing):
    for row in quality.apply_rules(docs.withColumn("n_words", F.lit("clash"))).collect():
        text = row.text or ""
        words = WORD.findall(text)
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
        assert row.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (row.kept and row.base_failed)
    assert quality.apply_rules(nothing).count() == 0


def test_near_duplicates_find_copies_and_leave_others(spark, docs, nothing):
    found = {row.doc_id: row.class_id for row in near_duplicates.near_duplicates(spark, docs).collect()}
    assert [found[i] for i in (10, 11, 12, 13)] == [10] * 4
    assert found[3] == found[4] == 3
    assert all(found[i] == i for i in (0, 1, 2, 5, 14, 15))
    kept = near_duplicates.one_of_each(spark, docs)
    assert kept.columns == docs.columns
    ids = sorted(row.doc_id for row in kept.collect() if row.doc_id is not None)
    assert ids == [i for i in range(16) if i not in (4, 11, 12, 13)]
    assert near_duplicates.near_duplicates(spark, nothing).count() == 0


def test_one_of_each_keeps_different_texts_without_or_with_equal_ids(spark):
    a, b, c, d, e = (prose(seed, 60) for seed in range(20, 25))
    rows = [(None, a), (None, b), (None, b), (None, b + " tail"), (7, c), (7, d), (None, e), (8, e + " tail")]
    kept = near_duplicates.one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = Counter((row.doc_id, row.text.removesuffix(" tail")) for row in kept)
    assert found == Counter([(None, a), (None, b), (7, c), (7, d), (8, e)])


def test_near_duplicates_equal_all_pairs(spark):
    """Chains of edited texts: classes are the components over all pairs at 0.8."""
    rng = np.random.default_rng(5)
    texts = []
    for group in range(12):
        words = prose(100 + group, 120).split()
        for _ in range(8):
            words = list(words)
            words[rng.integers(len(words))] = f"edit{rng.integers(10**6)}"
            texts.append(" ".join(words))
    shingles = [{tuple(t.split()[i : i + 5]) for i in range(116)} for t in texts]
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b]) >= 0.8:
                old, new = sorted((root[a], root[b]), reverse=True)
                root = [new if r == old else r for r in root]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row.doc_id: row.class_id for row in near_duplicates.near_duplicates(spark, docs).collect()}
    assert all(found[i] == found[r] for i, r in enumerate(root))
    assert all(found[i] // 8 == i // 8 for i in found)


def test_near_duplicates_of_a_text_copied_often(spark):
    """Two edits in a text that most others copy leave a set similarity of 0.83."""
    base = prose(7, 114).split()
    edited = [*base[:30], "here", *base[31:80], "there", *base[81:]]
    rows = [(i, " ".join([*base, f"copy{i}"])) for i in range(300)] + [(300, " ".join(edited)), (301, prose(8, 114))]
    found = {row.doc_id: row.class_id for row in near_duplicates.near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {found[i] for i in range(301)} == {0} and found[301] == 301


@pytest.mark.parametrize("limit", [None, "3m"])
def test_workers_get_long_texts_in_small_batches(spark, limit):
    """Also next to a text over the limit; a limit of the session's own is kept."""
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.unset(setting)
    if limit:
        spark.conf.set(setting, limit)
    long = spark.range(0, 4000, 1, 1).select("id", F.repeat(F.lit("word "), F.when(F.col("id") == 7, 2_000_000).otherwise(1000)).alias("text"))
    near_duplicates.near_duplicates(spark, long.limit(3), "id")

    def sizes(batches):
        for batch in batches:
            yield pd.DataFrame({"rows": [len(batch)], "chars": [batch["text"].str.len().sum()]})

    found = long.where("id <> 7").mapInPandas(sizes, "rows long, chars long").toPandas()
    assert found["rows"].sum() == 3999 and found["chars"].max() <= (3 << 20 if limit else BATCH_BYTES) + 5000
    assert long.mapInPandas(sizes, "rows long, chars long").toPandas()["rows"].sum() == 4000
    spark.conf.unset(setting)


def test_word_ids_equal_whole_text_encoding(texts):
    words = WordIds(tokenizer_path(), limit=20_000)
    rng = np.random.default_rng(4)
    blocks = [(0x20, 0x250), (0x370, 0x600), (0xE00, 0xE80), (0x4E00, 0x4F00), (0xAC00, 0xAD00), (0xFB00, 0xFB50), (0x1F600, 0x1F650)]
    mixed = ["".join(map(chr, rng.integers(*blocks[i % len(blocks)], 8))) + "".join(rng.choice(list("aİΣ.,'² "), 4)) for i in range(2000)]
    for text in [*texts, *mixed, "İ.", "中文字 عربي שלום ไทย 한국어", " ".join(mixed)]:
        assert np.frombuffer(words.encode(text), "<u4").tolist() == words.tokenizer.encode(text or "", add_special_tokens=False).ids


def test_word_forms_share_an_entry():
    words = WordIds(tokenizer_path())
    texts = ["Stone, stone. STONE", None, "(été) ÉTÉ, Été.", "", " stone "]
    found = [np.frombuffer(ids, "<u4").tolist() for ids in words.encode_all(texts, 1)]
    assert found == [[*words.tokenizer.encode(text or "", add_special_tokens=False).ids, 1] for text in texts]
    assert set(words) == {"stone", "été", ",", ".", "(été)"}


def test_lower_case_changes_no_ids():
    """Made-up texts whose case, accents or separators the tokenizer treats otherwise than Python."""
    words = WordIds(tokenizer_path())
    texts = ["J\u030c A", "A <|ENDOFTEXT|> B", "A <|endoftext|> B", "ΟΔΟΣ ΣΑΣ.", "A\x1cB C\x1f D", "A\u00a0B\u3000C", "DON'T, I'M"]
    for text in [*texts, " ".join(texts)]:
        assert np.frombuffer(words.encode(text), "<u4").tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids


def test_packed_pieces_hold_every_token_once(spark, docs, nothing):
    pieces = packing.pack(spark, docs.repartition(3), tokenizer_path(), 1).toPandas()
    words = WordIds(tokenizer_path())
    for row in docs.where("doc_id <> 10").collect():
        own = pieces[pieces.doc_id == row.doc_id].sort_values("start")
        assert b"".join(own.ids) == words.encode(row.text, 1)
        assert own.start.tolist() == [0, *own.length.cumsum().tolist()[:-1]]
    for _, held in pieces.sort_values("offset").groupby("sequence_id"):
        assert held.offset.tolist() == [0, *held.length.cumsum().tolist()[:-1]] and held.length.sum() <= packing.CAPACITY
    assert packing.pack(spark, nothing, tokenizer_path(), 1).count() == 0


@pytest.mark.parametrize("length", [1, 63, 64, 65, 700, 2047, 2048, 2049, 9999])
def test_cuts_add_up_and_fit_their_class(length):
    pieces = packing.cuts(length)
    assert sum(pieces) == length and min(pieces) > 0
    assert all(packing.CAPACITY - (packing.CAPACITY // n) * n <= packing.CAPACITY / 30 for n in pieces)


def test_token_store_round_trip(spark, docs, nothing, scratch_dir):
    token_store.write_store(docs, f"{scratch_dir}/store", tokenizer_path(), 1, block_tokens=500)
    path = f"{scratch_dir}/store"
    read = token_store.read_store(spark, path).join(token_store.block_starts(spark, path), ["part", "block"])
    rows = sorted(read.collect(), key=lambda r: r["first"] + r.start_in_block)
    words = WordIds(tokenizer_path())
    key = lambda r: (r.doc_id is not None, r.doc_id or 0)
    assert [(r.id, r.ids) for r in rows] == [(r.doc_id, words.encode(r.text, 1)) for r in sorted(docs.collect(), key=key)]
    assert [r["first"] + r.start_in_block for r in rows] == np.cumsum([0] + [r.n_tokens for r in rows])[:-1].tolist()
    token_store.write_store(nothing, f"{scratch_dir}/empty", tokenizer_path(), 1)
    assert token_store.read_store(spark, f"{scratch_dir}/empty").count() == 0


@pytest.mark.parametrize("values", [[], [1], [5, 5, 5], list(range(1, 3000, 7)), np.cumsum(np.random.default_rng(1).integers(1, 5000, 4000)).tolist()])
def test_elias_fano_gives_every_value_back(values):
    packed = token_store.EliasFano.from_bytes(token_store.EliasFano.of(np.array(values, dtype=int)).to_bytes())
    assert packed.values().tolist() == values
    assert [packed.select(i) for i in range(len(values))] == values


def test_nearest_equals_brute_force_with_ties(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 6)).astype("f4")
    x[100:250] = x[100]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(500, None), (501, [float("nan")] * 6), (502, [1.0, None] * 3), (503, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest.nearest(spark, vectors, F.col("vec_id") % 20 == 0).toPandas()
    whole = np.floor(1024 * x.astype(float)).astype(int)
    for i in range(0, 400, 20):
        scores = whole @ whole[i]
        best = [j for j in np.lexsort((np.arange(400), -scores)) if j != i][:10]
        own = found[found.query_id == i].sort_values("rank")
        assert own.vec_id.tolist() == best and own.score.tolist() == scores[best].tolist()
    assert set(found.query_id) == set(range(0, 400, 20))
    few = nearest.nearest(spark, vectors.where("vec_id < 4"), F.col("vec_id") == 0)
    assert few.count() == 3
    assert nearest.nearest(spark, vectors.where("vec_id > 499"), F.lit(True)).count() == 0


def test_nearest_counts_repeated_ids_once(spark):
    """Repeated queries and candidates, and ids with several vectors."""
    x = np.random.default_rng(4).normal(size=(300, 6)).astype("f4")
    ids = np.arange(300)
    ids[290:] = [0, 0, 20, 20, 7, 7, 9, 11, 13, 40]
    x[290:296] = x[ids[290:296]]
    rows = [(int(i), v.tolist()) for i, v in zip(ids, x, strict=True)] + [(0, x[0].tolist())] * 20
    found = nearest.nearest(spark, spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0).toPandas()
    whole = np.floor(1024 * x.astype(float)).astype(int)
    for i in range(0, 290, 20):
        scores = {int(j): int((whole[ids == i] @ whole[ids == j].T).max()) for j in set(ids) - {i}}
        best = sorted(scores, key=lambda j: (-scores[j], j))[:10]
        own = found[found.query_id == i].sort_values("rank")
        assert own.vec_id.tolist() == best and own.score.tolist() == [scores[j] for j in best]


def test_language_of_held_out_texts(spark, nothing):
    vocabulary = tokenizer_path("piece_bpe_32k.model")
    rows = [(i, prose(i, 60, "aeiouy" if i % 2 else "bcdfgh"), "vowels" if i % 2 else "consonants") for i in range(60)]
    model = language.train(spark.createDataFrame(rows[:40], "doc_id long, text string, lang string"), vocabulary)
    held = spark.createDataFrame([*rows[40:], (90, None, None), (91, "12 3! ² ½", None), (92, "AEIOU" * 50, None)], "doc_id long, text string, lang string")
    found = {row.doc_id: row for row in language.identify(held, model).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows[40:])
    assert found[90].lang_pred == found[91].lang_pred == "und" and found[92].lang_pred == "vowels"
    assert all(0 <= row.score <= 1 for row in found.values())
    assert language.train(nothing, vocabulary) is None
    assert {row.lang_pred for row in language.identify(held, None).collect()} == {"und"}


def test_language_worker_holds_few_words_at_once():
    model = language.PieceModel(["▁a", "a", "b"], ["one", "two"])
    model.probability[:, 1] = [0.1, 0.2, 0.3, 0.4]
    texts = pa.array(["ababab " * 500] * 2000)
    tracemalloc.start()
    assert sum(map(len, language.guesses([texts], model))) == 2000
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 16 << 20

    odd = pa.array(["left out", None, "", " a  b\n", "12 ½", *(prose(i, 40, "ab") for i in range(600)), "b\x1ca"]).slice(1)
    guessed = [row for part in language.guesses([odd, odd.slice(0, 0), odd], model) for row in part.to_pylist()]
    assert guessed == [row for part in language.guesses([odd, odd], model, known_words=3) for row in part.to_pylist()]
    assert len(guessed) == 2 * len(odd) and guessed[0] == guessed[3] == {"lang_pred": "und", "score": 0.0}


def test_packed_pieces_leave_workers_in_small_frames():
    frames = list(packing._frames((i, 0, 1 << 18, bytes(1 << 20), 1 << 18, 0, 0) for i in range(20)))
    assert sum(map(len, frames)) == 20 and max(map(len, frames)) <= 4


def test_forward_sum_equals_all_segmentations():
    model = language.PieceModel(["▁a", "▁", "a", "b", "ab", "▁ab"], ["one"])
    model.probability[:, 0] = np.arange(1, 8) / 28
    chance = {h: p for h, p in zip(model.hashes, model.probability[:, 0], strict=False)}
    piece = lambda text: chance.get(language.PieceModel([text], ["one"]).hashes[0], 0)
    whole = lambda text: 1 if not text else sum(piece(text[:i]) * whole(text[i:]) for i in range(1, len(text) + 1))
    assert np.isclose(np.exp(model.score(["abab"])[0, 0]), whole("▁abab"))


def test_mix_meets_targets(spark, docs, nothing):
    many = spark.range(900).select(F.col("id").alias("doc_id"), F.expr("repeat('w ', int(id % 50))").alias("text"), F.expr("if(id < 600, 'hot', if(id < 700, null, 's'))").alias("source"))
    mixed = mixing.mix(spark, many).toPandas()
    again = mixing.mix(spark, many.repartition(5)).toPandas()
    assert dict(zip(mixed.doc_id, mixed.taken, strict=True)) == dict(zip(again.doc_id, again.taken, strict=True))
    assert (mixed.taken <= 2 * mixed["size"]).all() and len(mixed) == 900
    sums = mixed.groupby("target").taken.sum()
    assert all(abs(taken - target) < 1 for target, taken in sums.items())
    out = mixing.mixed_documents(spark, many)
    assert out.columns == many.columns
    whole = {i: int(taken / size + 0.5) for i, taken, size in zip(mixed.doc_id, mixed.taken, mixed["size"], strict=True) if size}
    assert Counter((row.doc_id, row.text) for row in out.collect()) == +Counter({(i, "w " * (i % 50)): n for i, n in whole.items()})
    assert mixing.mix(spark, docs).count() == docs.count() and mixing.mix(spark, nothing).count() == 0


def test_targets_share_the_excess_again():
    found = mixing.targets([("b", 100), ("a", 10), (None, 100)])
    assert found["a"] == 20 and np.isclose(sum(found.values()), 315) and np.isclose(found[None], 2 * found["b"])


def test_pseudonyms_keep_format_and_links(spark):
    card = "4539578763621486"
    rows = [f"card {card} and {card[:4]} {card[4:8]} {card[8:12]} {card[12:]}", "4539578763621487", f"+1 (017) 555-7713, jo.do7@mail.example.org; {card}!",
            "10.20.30.40 1.2.3 999.1.1.1 1999-02-28 1999-02-30 123-45-6789", f'"{"0a" * 20}"', "Version 2.0, 17 texts", "", None]
    made = [row[0] for row in spark.createDataFrame([(r,) for r in rows], "text string").select(pseudonyms.pseudonymised(F.col("text"), "k")).collect()]
    first, spaced = re.fullmatch(r"card (\d{16}) and ([\d ]{19})", made[0]).groups()
    assert first == spaced.replace(" ", "") != card and first in made[2]
    digits = [int(c) for c in first[::-1]]
    assert (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0
    assert made[1] == rows[1] and made[5:] == rows[5:]
    assert re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}, \w\w\.\w{3}@mail\.example\.org; \d{16}!", made[2]) and "555-7713" not in made[2]
    assert re.fullmatch(r"(\d+\.){3}\d+ 1\.2\.3 999\.1\.1\.1 \d{4}-\d\d-\d\d 1999-02-30 \d{3}-\d\d-\d{4}", made[3]) and "10.20.30.40" not in made[3]
    assert re.fullmatch('"[0-9a-f]{40}"', made[4]) and made[4] != rows[4]


def test_pseudonyms_of_national_dates_and_telephone_numbers(spark):
    rows = ["12/03/1999", "12.03.1999", "1999-03-12", "03/25/1999", "1/2/1999", "(017) 555-7713", "+1 (017) 555-7713", "555-123-4567", "030 1234567", "(030) 123 45 67", "0171/5557713", "01 23 45 67 89"]
    same = ["31/02/1999", "1.2.1999.4", "3/4", "555-1234", "10 000 000", "1999-2004", "12/13/14"]
    texts = spark.createDataFrame([(f"On {x}, or {x}.",) for x in rows + same], "text string")
    made = [row[0] for row in texts.select(pseudonyms.pseudonymised(F.col("text"), "k")).collect()]
    new = [re.fullmatch(r"On (.*), or \1\.", text)[1] for text in made]
    assert new[len(rows):] == same and not set(new) & set(rows)
    shape = lambda text: re.sub(r"\d", "0", text)
    assert all(shape(a) == shape(b) for a, b in zip(rows, new, strict=False) if a != "1/2/1999")
    day, month, year = new[0].split("/")
    assert new[1] == f"{day}.{month}.{year}" and new[2] == f"{year}-{month}-{day}" and int(new[3].split("/")[1]) > 12 >= int(new[3].split("/")[0])
    assert new[6] == f"+1 {new[5]}" and all(x.lstrip("(")[0] == "0" for x in new[8:12])


def test_late_days_stay_one_to_one(spark):
    days = spark.sql("select date_format(day, 'MM/dd/yyyy') d from (select explode(sequence(date'1990-01-01', date'1999-12-31')) day) where day(day) > 12")
    made = [row[0] for row in days.select(pseudonyms.pseudonymised(F.col("d"), "k")).collect()]
    assert len(set(made)) == len(made) and all(int(text[3:5]) > 12 for text in made)


def test_permutation_is_one_to_one(spark):
    numbers = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("n"))
    assert numbers.select(pseudonyms.permuted(F.col("n"), 10, "k", "t").alias("p")).distinct().count() == 1000


def test_licences_in_odd_places(spark, nothing):
    text = licences.TEMPLATES["GPL-text"]
    rows = [(1, f"start\n{text}\nend"), (2, text.replace("any later version", "a newer one").upper()), (3, "Released under the MIT License. Released under the MIT License."),
            (4, "licensed under### cc&&& by-nc%%% 4.0"), (5, "the license mit general public"), (6, None), (7, ""), (None, "Licensed under the Apache License, Version 2.0.")]
    found = licences.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((row.doc_id or 0, row.licence) for row in found) == [(0, "Apache-2.0"), (1, "GPL-text"), (2, "GPL-text"), (3, "MIT"), (3, "MIT"), (4, "CC-BY-NC-4.0")]
    assert licences.scan(nothing).count() == 0


def test_licences_and_versions_are_told_apart():
    """Notices made up from names that differ in one word, and a text with words inserted."""
    scanner = licences.Scanner(licences.TEMPLATES, licences.LEAST_COVERAGE)
    kinds = {f"Licensed under CC {kind} {v}": f"CC-{kind}-{v}" for kind in ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA") for v in ("3.0", "4.0")}
    kinds |= {f"Released under the {name} License": name for name in ("MIT", "BSD", "Apache", "GPL")}
    kinds |= {f"This work is licensed under the GNU {a}General Public License, version {v}.": name for a, v, name in (("", 2, "GPL-2.0"), ("", 3, "GPL-3.0"), ("Lesser ", 3, "LGPL-3.0"))}
    kinds |= {"Released under the WTF License": None, "Licensed under CC BY 9.9": None}
    for notice, name in kinds.items():
        assert [hit[0] for hit in scanner.find(f"some words before. {notice} and after")] == [name] * (name is not None), notice
    whole = licences.TEMPLATES["MIT-text"].split()
    assert [hit[0] for hit in scanner.find(" ".join([*whole[:30], *prose(3, 40).split(), *whole[30:]]))] == ["MIT-text"]


def test_alignment_ascends_and_matches():
    rng = np.random.default_rng(7)
    for _ in range(50):
        a, b = (list(rng.choice(list("abcdefghijklm"), 12)) for _ in range(2))
        pairs = licences.aligned(a, b)
        assert all(a[i] == b[j] for i, j in pairs)
        assert all(i < k and j < m for (i, j), (k, m) in zip(pairs, pairs[1:], strict=False))


def test_main_text_of_pages(spark):
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><ul><li><a href=x>Home</a></ul></nav>
      <div class="cookie-notice">We use cookies</div><article class="post"><h1>Head &amp; line</h1><p><b>One
      two.<br>three<p>Four</p><form><input>Join</form><div id="comments"><p>First!</p></div></article><footer>&copy; x</footer>"""
    plain = "<div><a href=1>a</a></div><div>" + "long text here " * 20 + "</div><p>" + "more of the text " * 20 + "</p><div><a href=2>b</a> <a href=3>c</a></div><ul><li><a href=4>d</a></ul><ul><li><a href=5>e</a></ul>"
    rows = spark.createDataFrame([(page,), (plain,), (None,), ("",), ("<p>cut &am",)], "html string").select(html_text.extract(F.col("html"))).collect()
    assert rows[0][0] == "Head & line\nOne two. three\nFour"
    assert rows[1][0] == ("long text here " * 20).strip() + "\n" + ("more of the text " * 20).strip()
    assert [row[0] for row in rows[2:4]] == ["", ""]


def test_main_text_beside_teaser_articles():
    body = [f"Paragraph {i} of the body. " + "It has many words of plain text. " * 12 for i in range(5)]
    teasers = "".join(f"<article><h3><a href={i}>Teaser {i}</a></h3><p>In short.</p></article>" for i in range(4))
    page = "<div>" + "".join(f"<p>{text}</p>" for text in body) + f"</div><div>{teasers}</div>"
    assert html_text.main_text(page).split("\n") == [text.strip() for text in body]
    assert html_text.main_text(f"<article><p>{body[0]}</p><p>Short.</p></article><p>{body[1]}</p>").split("\n") == [body[0].strip(), "Short.", body[1].strip()]


def test_main_text_keeps_sections_whose_names_hold_a_furniture_word():
    page = """<div class="layout has-sidebar"><div class="sidebar"><p>Aside</p></div><div class="main-menu">Menu</div><article><h2 id="side-effects">Side effects</h2>
      <section id="related-work"><p>Related work</p></section><h2 id="search">Search</h2><div class="comments"><article class="comment-body">First!</article></div></article></div>"""
    assert html_text.main_text(page) == "Side effects\nRelated work\nSearch"
    assert html_text.main_text(f'<div class="sidebar">{page}</div>') == html_text.main_text(f"<form>{page}</form>") == html_text.main_text(page)


def test_main_text_needs_no_article_element(spark, small):
    pages = [row[0] for row in spark.read.parquet(f"{small}/pages.parquet").select("html").where("html is not null").collect()]
    assert pages and all(html_text.main_text(page) == html_text.main_text(re.sub(r"(</?)(?:article|main)\b", r"\1div", page)) for page in pages)


def test_main_text_of_many_unclosed_tags():
    assert html_text.main_text("<b>x" * 20_000 + "<i>y</u>" * 20_000) == "x" * 20_000 + "y" * 20_000


def test_pseudonyms_of_addresses_accounts_and_national_numbers(spark):
    """The values are made up for the test; the check digits are right."""
    rows = ["jürgen.straße@firma.no", "jurgen.strase@firma.no", "иван@почта.рф", "NO93 8601 1117 947", "NO9386011117947", "DE89370400440532013000", "GB29 NWBK 6016 1331 9268 19", "01010110013"]
    same = ["NO94 8601 1117 947", "01010110014", "99999999999", "AB12 CDEF"]
    texts = spark.createDataFrame([(f"Til {x}, og {x}.",) for x in rows + same], "text string")
    made = [row[0] for row in texts.select(pseudonyms.pseudonymised(F.col("text"), "k")).collect()]
    new = [re.fullmatch(r"Til (.*), og \1\.", text)[1] for text in made]
    assert new[len(rows):] == same and not set(new) & set(rows) and len(set(new)) == len(new)
    assert not any(part in text for text, part in zip(new, ("jü", "jurgen", "иван"))) and new[0].endswith("@firma.no")
    assert new[3].replace(" ", "") == new[4]
    for old, text in zip(rows[3:7], new[3:7]):
        assert re.sub(r"\d", "0", text) == re.sub(r"\d", "0", old) and text[:2] == old[:2]
        account = text.replace(" ", "")
        assert int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1
    digits = [int(c) for c in new[7]]
    assert sum(w * d for w, d in zip((3, 7, 6, 1, 8, 9, 4, 5, 2, 1), digits)) % 11 == 0
    assert sum(w * d for w, d in zip((5, 4, 3, 2, 7, 6, 5, 4, 3, 2, 1), digits)) % 11 == 0
