"""Language identification by unigram piece models summed over all segmentations.

For each language every piece of a fixed public vocabulary has a probability.  A
word's likelihood is the sum over all ways to cut it into pieces (the forward
algorithm), a text's is the product over its words.  The probabilities are
fitted by expectation-maximisation on a bounded sample of labelled texts.

Only letters count, in lower case.  A text that is null or has no letter gets the
language ``und`` and the score 0.  Runs of over 32 letters are cut there first.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tenderlake.session import limit_batches

UNDETERMINED = "und"
SAMPLE_TEXTS = 500
# Texts split at once, runs scored at once, and words whose scores a worker keeps at a time.
TEXTS_AT_ONCE = 250
BATCH = 4_000
KNOWN_WORDS = 250_000
LONGEST_RUN = 32
STEPS = 4
LEAST = 1e-7
_LETTERS = re.compile(r"[^\W\d_]+")
_BASE = 0x9E3779B97F4A7C15


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), dtype="<u4")


class PieceModel:
    """Piece probabilities of each language, one column per language."""

    def __init__(self, pieces: list[str], languages: list[str]):
        self.languages = languages
        self.longest = max(map(len, pieces), default=1)
        self.hashes = np.unique(np.array([reduce(lambda h, code: (h * _BASE + int(code)) % 2**64, _codes(piece), 0) for piece in pieces], dtype=np.uint64))
        # The last row is any single letter that is no piece.
        self.probability = np.full((len(self.hashes) + 1, len(languages)), 1 / (len(self.hashes) + 1))

    @classmethod
    def of_vocabulary(cls, path: str, languages: list[str]) -> PieceModel:
        """Start from the letter pieces of a sentencepiece vocabulary."""
        vocabulary = SentencePieceProcessor(model_file=path)
        pieces = {vocabulary.id_to_piece(i).lower() for i in range(vocabulary.get_piece_size())}
        return cls(sorted(p for p in pieces if _LETTERS.fullmatch(p.removeprefix("▁") or "a")), languages)

    def _pieces(self, runs: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """For each place and piece length the piece that ends there, or -1."""
        lengths = np.array([len(run) for run in runs])
        codes = np.zeros((len(runs), int(lengths.max())), dtype=np.uint64)
        codes[np.arange(codes.shape[1]) < lengths[:, None]] = _codes("".join(runs))
        found = np.full((self.longest, *codes.shape), -1, dtype=np.int32)
        hashes = np.zeros_like(codes)
        for m in range(min(self.longest, codes.shape[1])):
            hashes = hashes[:, : codes.shape[1] - m] * np.uint64(_BASE) + codes[:, m:]
            at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            found[m, :, m:] = np.where(self.hashes[at] == hashes, at, -1)
        found[0][found[0] < 0] = len(self.hashes)
        return found, lengths

    def _forward(self, found: np.ndarray, probability: np.ndarray) -> np.ndarray:
        """Summed probability of all segmentations of each run's first t letters."""
        n, width = found.shape[1:]
        total = np.zeros((width + 1, n, probability.shape[1]))
        total[0] = 1
        for t in range(width):
            for m in range(min(self.longest, t + 1)):
                rows = np.flatnonzero(found[m, :, t] >= 0)
                total[t + 1, rows] += total[t - m, rows] * probability[found[m, rows, t]]
        return total

    def fit(self, runs: list[str], counts: np.ndarray, language: int) -> None:
        """Expectation-maximisation over words with their counts."""
        own = self.probability[:, [language]]
        for _ in range(STEPS):
            expected = np.zeros(len(own))
            for start in range(0, len(runs), BATCH):
                part = runs[start : start + BATCH]
                found, lengths = self._pieces(part)
                ahead = self._forward(found, own)[:, :, 0]
                after = np.zeros_like(ahead)
                after[lengths, np.arange(len(part))] = counts[start : start + len(part)] / ahead[lengths, np.arange(len(part))]
                for t in range(found.shape[2] - 1, -1, -1):
                    for m in range(min(self.longest, t + 1)):
                        rows = np.flatnonzero(found[m, :, t] >= 0)
                        pieces = found[m, rows, t]
                        use = after[t + 1, rows] * own[pieces, 0]
                        expected += np.bincount(pieces, use * ahead[t - m, rows], minlength=len(own))
                        after[t - m, rows] += use
            own = np.maximum(expected / expected.sum(), LEAST)[:, None]
        self.probability[:, language] = own[:, 0]

    def score(self, words: list[str]) -> np.ndarray:
        """Log-likelihood of each word per language; 0 where it has no letter."""
        runs, owner = [], []
        for i, word in enumerate(words):
            for run in letter_runs(word):
                runs.append(run)
                owner.append(i)
        out = np.zeros((len(words), len(self.languages)))
        order = np.argsort([len(run) for run in runs])
        for start in range(0, len(runs), BATCH):
            part = order[start : start + BATCH]
            found, lengths = self._pieces([runs[i] for i in part])
            total = self._forward(found, self.probability)
            np.add.at(out, np.array(owner)[part], np.log(total[lengths, np.arange(len(part))]))
        return out


def letter_runs(word: str) -> list[str]:
    """Runs of letters in lower case, each marked as a word's start."""
    runs = _LETTERS.findall(word.lower())
    if not all(map(str.isalpha, runs)):
        # Signs such as a superscript two or a half are numbers, not letters.
        runs = "".join(c if c.isalpha() else " " for c in word.lower()).split()
    return ["▁" + run[i : i + LONGEST_RUN] for run in runs for i in range(0, len(run), LONGEST_RUN)]


def train(labelled: DataFrame, vocabulary: str, text: str = "text", lang: str = "lang", sample_texts: int = SAMPLE_TEXTS) -> PieceModel | None:
    """Fit a model on about ``sample_texts`` texts of each language.

    Texts are chosen by their hash.  Without any labelled text there is no model.
    """
    labelled = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    sizes = {row.lang: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return None
    share = F.get(F.map_values(F.map_filter(F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, sample_texts / n)]), lambda k, _: k == F.col("lang"))), F.lit(0))
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
    words = sample.select("lang", F.explode(F.split(F.lower("text"), "[^\\p{L}]+")).alias("word")).where("word <> ''")
    counts = words.groupBy("lang", "word").count().toPandas()
    model = PieceModel.of_vocabulary(vocabulary, sorted(sizes))
    for i, language in enumerate(model.languages):
        own = counts[counts["lang"] == language].sort_values("word")
        runs = [(run, n) for word, n in zip(own["word"], own["count"], strict=True) for run in letter_runs(word)]
        runs.sort(key=lambda x: (len(x[0]), x[0]))
        if runs:
            model.fit([run for run, _ in runs], np.array([n for _, n in runs], dtype=float), i)
    return model


def identify(docs: DataFrame, model: PieceModel | None, text: str = "text", known_words: int = KNOWN_WORDS) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score`` to every row.

    Workers remember the scores of up to ``known_words`` words at a time.
    """
    session = docs.sparkSession
    limit_batches(session)
    shared = session.sparkContext.broadcast(model)
    others = [c for c in docs.columns if c not in ("lang_pred", "score")]

    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return guesses(texts, shared.value, known_words)

    guess = F.arrow_udf(predict, "lang_pred string, score double")
    return docs.select(*others, guess(F.col(text)).alias("__guess")).select(*others, "__guess.lang_pred", "__guess.score")


def guesses(texts: Iterable[pa.Array], model: PieceModel | None, known_words: int = KNOWN_WORDS) -> Iterator[pa.Array]:
    """The language and its probability for each text of each array.

    Texts stay in Arrow's memory; only distinct words become Python strings.
    """
    known: dict[str, int] = {}
    scores = np.empty((known_words if model else 0, len(model.languages) if model else 0))
    for batch in texts:
        rows = []
        for start in range(0, len(batch), TEXTS_AT_ONCE):
            part = batch.slice(start, TEXTS_AT_ONCE)
            if model is None:
                rows += [(UNDETERMINED, 0.0)] * len(part)
                continue
            words = pc.utf8_split_whitespace(part.fill_null(""))
            coded = words.flatten().dictionary_encode()
            distinct = coded.dictionary.to_pylist()
            new = [word for word in distinct if word not in known]
            if len(known) + len(new) > len(scores):
                known, new = {}, distinct
                if len(new) > len(scores):
                    scores = np.empty((len(new), scores.shape[1]))
            scores[len(known) : len(known) + len(new)] = model.score(new)
            known.update(zip(new, range(len(known), len(known) + len(new)), strict=True))
            places = np.array([known[word] for word in distinct], dtype=np.int64)[coded.indices.to_numpy()]
            ends = words.offsets.to_numpy() - words.offsets[0].as_py()
            for first, last in pairwise(ends.tolist()):
                total = scores[places[first:last]].sum(0)
                if not total.any():
                    rows.append((UNDETERMINED, 0.0))
                    continue
                best = int(total.argmax())
                rows.append((model.languages[best], float(1 / np.exp(total - total[best]).sum())))
        languages, chances = zip(*rows, strict=True) if rows else ((), ())
        yield pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(chances, pa.float64())], ["lang_pred", "score"])
