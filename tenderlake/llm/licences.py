"""Licence notices in texts, found by patience alignment with templates.

Words that occur once in both the text and the template are anchors; the longest
increasing run of anchors is kept and the gaps between them are aligned in the same
way.  A notice's coverage is the share of its template's words that are aligned.

Short notices differ only in a name or a version.  Words of a template in capitals, with
a digit, or among ``NAMES`` must therefore all be aligned, whatever the coverage.

A notice with the least coverage asked for lacks few template words, so one of the
template's rarest words must be there (``landmarks``).  Only texts with a landmark
are aligned, each around its landmarks: a notice may have as many words inserted before
and after a landmark as its template is long.

Words are compared in lower case without punctuation at their ends.  Null and empty
texts have no notice; each of several notices in a text is reported.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_COVERAGE = 0.8
TEMPLATES = {
    "MIT": "Released under the MIT License.",
    "MIT-text": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so"
    ),
    "BSD": "Released under the BSD License.",
    "Apache": "Released under the Apache License.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0-text": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at"
    ),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "GPL": "Released under the GPL License.",
    "LGPL-2.1": "This work is licensed under the GNU Lesser General Public License, version 2.1.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-text": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    ),
    "BSD-text": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
    ),
    "CC0-1.0": "Dedicated to the public domain under CC0 1.0.",
} | {
    f"CC-{kind}-{version}": f"Licensed under CC {kind} {version}."
    for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")
    for version in ("2.0", "3.0", "4.0")
}
NAMES = {"Apache", "Mozilla", "Lesser"}
_WORD = re.compile(r"[^ \t-\r]+")
_EDGE = re.compile(r"^[\W_]+|[\W_]+$")


def plain_words(text: str) -> list[str]:
    """The words of a text in lower case, without punctuation at their ends."""
    return [_EDGE.sub("", word).lower() for word in _WORD.findall(text)]


def _tells(word: str) -> bool:
    """Whether a template's word tells its licence or version from others."""
    return word in NAMES or (len(word) > 1 and word.isupper()) or any(map(str.isdigit, word))


def aligned(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Matching places (i, j) of two word lists, ascending in both."""
    found: list[tuple[int, int]] = []
    gaps = [(0, len(a), 0, len(b))]
    while gaps:
        a0, a1, b0, b1 = gaps.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            found.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            found.append((a1, b1))
        times_a, times_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {b[j]: j for j in range(b0, b1) if times_b[b[j]] == 1}
        anchors = longest_increasing([(i, place[a[i]]) for i in range(a0, a1) if times_a[a[i]] == 1 and a[i] in place])
        found += anchors
        if anchors:
            edges = [(a0 - 1, b0 - 1), *anchors, (a1, b1)]
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:], strict=False) if k > i + 1 and m > j + 1]
    return sorted(found)


def longest_increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs, given in order of i, that also ascends in j."""
    tops: list[int] = []
    last: list[int] = []
    previous: list[int] = []
    for n, (_, j) in enumerate(pairs):
        at = bisect_left(tops, j)
        tops[at : at + 1] = [j]
        last[at : at + 1] = [n]
        previous.append(last[at - 1] if at else -1)
    run, n = [], last[-1] if last else -1
    while n >= 0:
        run.append(pairs[n])
        n = previous[n]
    return run[::-1]


class Scanner:
    """Finds notices of a set of templates in one text at a time."""

    def __init__(self, templates: dict[str, str], least: float):
        self.least = least
        self.words = {name: plain_words(text) for name, text in templates.items()}
        self.telling = {name: {i for i, word in enumerate(_WORD.findall(text)) if _tells(_EDGE.sub("", word))} for name, text in templates.items()}
        spread = Counter(word for words in self.words.values() for word in set(words))
        self.places: dict[str, list[tuple[str, int]]] = defaultdict(list)
        for name, words in self.words.items():
            may_lack = len(words) - int(-(-least * len(words) // 1))
            ordered = sorted(range(len(words)), key=lambda i: (words.count(words[i]), -len(words[i]), spread[words[i]], i))
            for i in ordered[: may_lack + 1]:
                self.places[words[i]].append((name, i))

    def pattern(self) -> str:
        """Matches every text that can hold a notice."""
        return "(?iu)" + "|".join(re.escape(word) for word in sorted(self.places))

    def find(self, text: str) -> list[tuple[str, float, int, int]]:
        """(name, coverage, first word, number of words) of notices that don't overlap."""
        words = plain_words(text)
        tries = {(name, at - i) for at, word in enumerate(words) for name, i in self.places.get(word, ())}
        hits = []
        for name, start in tries:
            template = self.words[name]
            # Close by first, where a notice beside this one doesn't disturb the alignment.
            for slack in (len(template) // 5 + 1, len(template)):
                first = max(0, start - slack)
                pairs = aligned(words[first : start + len(template) + slack], template)
                if len(pairs) >= self.least * len(template) and self.telling[name] <= {j for _, j in pairs}:
                    hits.append((len(pairs) / len(template), len(template), name, first + pairs[0][0], pairs[-1][0] - pairs[0][0] + 1))
                    break
        taken: list[tuple[str, float, int, int]] = []
        for coverage, _, name, first, n in sorted(hits, key=lambda x: (-x[0], -x[1], x[2], x[3])):
            if all(first >= f + m or f >= first + n for _, _, f, m in taken):
                taken.append((name, coverage, first, n))
        return sorted(taken, key=lambda x: x[2])


def scan(docs: DataFrame, id: str = "doc_id", text: str = "text", templates: dict[str, str] | None = None, least: float = LEAST_COVERAGE) -> DataFrame:
    """(id, licence, coverage, first_word, n_words) for every notice found."""
    scanner = Scanner(templates or TEMPLATES, least)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(key, *hit) for key, content in zip(batch["id"].astype("Int64"), batch["text"], strict=True) for hit in scanner.find(content)]
            yield pd.DataFrame(rows, columns=["id", "licence", "coverage", "first_word", "n_words"]).astype({"id": "Int64"})

    possible = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text")).where(F.col("text").rlike(scanner.pattern()))
    return possible.mapInPandas(find, "id long, licence string, coverage double, first_word long, n_words long").withColumnRenamed("id", id)
