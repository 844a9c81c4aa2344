"""Column expressions over words, shared by the corpus operations.

A word is a run of characters other than space, tab, newline, vertical tab,
form feed and carriage return.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
WORD = "[^ \\t-\\r]+"


def without(text: Column, characters: str) -> Column:
    """The text with every one of the given characters removed."""
    for character in characters:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def words(text: Column) -> Column:
    """The words of a text in order; none for a null or blank text."""
    text = F.coalesce(text, F.lit(""))
    for character in SPACES[1:]:
        text = F.replace(text, F.lit(character), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def word_count(text: Column) -> Column:
    """The number of words as long; 0 for a null text."""
    return F.size(words(text)).cast("long")
