"""Quality rules: a table of thresholds compiled into one Spark projection.

``measure`` adds the counts a rule may use, ``verdict`` turns a table of rules
into one boolean expression.  Both are plain column expressions, so a filter
over them needs no shuffle and no Python.

Null or blank text has no words: all its counts are 0 and it fails the rule on
the number of words.  Repeated rows are measured each on their own.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlake.llm.text import SPACES, without, words

SYMBOLS = "#*$%&|<>"
WINDOW = 5

# Frequent function words of English, French, German and Spanish.  Case counts, so
# that text all in capitals has none.
STOP_WORDS = (
    "the of and to in is that it for was on are as with be at this have from or by an not but",
    "le la les de des du et un une est que qui dans pour pas sur au avec par en",
    "der die das und ist von den mit zu ein eine nicht auf für im dem des sich als",
    "el los las del y que es por con para una su al lo se no como más",
)


class Rule(NamedTuple):
    """A ratio of two measures and the range it has to lie in (ends included)."""

    measure: str
    per: str | None
    least: float | None
    most: float | None


# What flowing prose satisfies.  The first two rules are the base rules.
BASE_RULES = (
    Rule("n_words", None, 10, None),
    Rule("n_repeat_words", "n_words", None, 0.2),
)
RULES = (
    Rule("word_chars", "n_words", 2, 15),
    Rule("n_symbols", "n_words", None, 0.1),
    Rule("n_stop_words", "n_words", 0.02, None),
    Rule("n_dup_lines", "n_lines", None, 0.4),
)


def repeated_words(tokens: Column) -> Column:
    """Words lying in a window of five words that occurs at least twice.

    ``tokens`` are the words' 64-bit hashes; windows are compared by a hash of
    those, within one text.  Only a text with a
    repeated window is sorted; neighbours in that order with equal hashes are
    the repeated ones, and overlapping windows count a word once.
    """
    starts = F.sequence(F.lit(0), F.size(tokens) - WINDOW)
    hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(tokens, i + k) for k in range(WINDOW)]))

    def covered(h: Column) -> Column:
        ordered = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))

        def repeats(o: Column) -> Column:
            same = lambda x, j: F.get(o, j)["hash"].eqNullSafe(x["hash"])
            return F.filter(o, lambda x, i: same(x, i - 1) | same(x, i + 1))

        places = F.sort_array(F.transform(bind(ordered, repeats), lambda x: x["at"]))
        return bind(
            places,
            lambda p: F.aggregate(
                F.transform(p, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(p, i + 1) - x, F.lit(WINDOW)))),
                F.lit(0),
                lambda total, step: total + step,
            ),
        )

    found = bind(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))
    return F.when(F.size(tokens) <= WINDOW, 0).otherwise(found)


def bind(value: Column, body) -> Column:
    """Evaluate ``value`` once and use it several times in ``body``."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts (all long) that rules refer to.

    Existing columns of the same names are replaced.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    stops = [F.xxhash64(F.lit(word)) for word in sorted({word for line in STOP_WORDS for word in line.split()})]

    def line_counts(lines: Column) -> Column:
        return F.struct(F.size(lines).alias("n"), (F.size(lines) - F.size(F.array_distinct(lines))).alias("repeated"))

    lines = F.filter(F.split(content, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    tokens, counted = "__tokens", "__lines"
    out = docs.withColumns({tokens: F.transform(words(F.col(text)), lambda w: F.xxhash64(w)), counted: bind(lines, line_counts)})
    return out.withColumns(
        {
            name: value.cast("long")
            for name, value in {
                "n_words": F.size(tokens),
                "word_chars": F.length(without(content, SPACES)),
                "n_symbols": F.length(content) - F.length(without(content, SYMBOLS)),
                "n_lines": F.col(counted)["n"],
                "n_dup_lines": F.col(counted)["repeated"],
                "n_repeat_words": repeated_words(F.col(tokens)),
                "n_stop_words": F.size(F.filter(tokens, lambda w: w.isin(stops))),
            }.items()
        }
    ).drop(tokens, counted)


def verdict(rules: tuple[Rule, ...]) -> Column:
    """True where every rule holds; a ratio over 0 counts as 0."""

    def holds(rule: Rule) -> Column:
        value = F.col(rule.measure)
        if rule.per:
            value = F.when(F.col(rule.per) > 0, value / F.col(rule.per)).otherwise(0.0)
        bounds = [value >= rule.least] if rule.least is not None else []
        bounds += [value <= rule.most] if rule.most is not None else []
        return reduce(Column.__and__, bounds)

    return reduce(Column.__and__, map(holds, rules))


def apply_rules(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every document with its measures, ``base_failed`` and ``kept``."""
    return measure(docs, text).withColumn("base_failed", ~verdict(BASE_RULES)).withColumn("kept", ~F.col("base_failed") & verdict(rules))
