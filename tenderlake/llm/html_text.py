"""The main text of HTML pages by text-to-tag ratios.

A standard-library parser turns a page into lines, one for each block element, and
gives each line its text-to-tag ratio: characters of text per tag, where the text
of links counts for nothing.  The ratios are smoothed with a Gaussian and lines
above a threshold taken from their spread form the content region.

A short line between paragraphs, such as a heading, has a low ratio itself.  It is content
where most of the text in its box is: the nearest division, section or cell around it.

Marked-up structure adds to the region and takes nothing from it.  A main element and
a page's only article are content as a whole, so a short paragraph in them is kept.  Of
several articles, which may be teasers, those are whole that have half their text in
the region.

Lines inside navigation, page headers, footers, sidebars, forms, adverts, notices and
reader comments never count.  Elements are known as such by their tag, or by a class,
id or role that says nothing else, unless they hold an article or main element.

A null or empty page has an empty text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Elements whose text is never part of the content.
SKIPPED = set("script style noscript template head title nav footer aside button select textarea svg iframe object dialog menu canvas audio video".split())
# Elements that end one line and begin another.
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements whose lines belong together.
BOXES = set("article body div main section td th".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Names (classes, ids and roles) of page furniture: words for it, alone or with words for its place or form.
COMMENTS = r"comments?|replies|reply|disqus|respond"
WORDS = (
    r"ads?|adverts?|advertisement|banner|sponsor(?:ed)?|promo|cookies?|consent|notice|newsletter|subscribe|popup|modal|"
    r"nav|navbar|navigation|menu|breadcrumbs?|sidebar|side|footer|header|masthead|related|share|sharing|social|"
    r"widget|login|search|toolbar|pagination|complementary|contentinfo"
)
PLACES = r"site|main|top|bottom|box|bar|block|list|item|links?|buttons?|icons|container|wrapper|wrap|area|slot|unit|inner|body|form|posts?|articles|div|\d+"


def _named(words: str) -> re.Pattern:
    return re.compile(rf"(?:^|\s)(?:(?:{PLACES})[_-]+)*(?:{words})\d*(?:[_-]+(?:{words}|{PLACES}))*(?:$|\s)", re.IGNORECASE)


FURNITURE, READERS = _named(f"{WORDS}|{COMMENTS}"), _named(COMMENTS)
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Paragraphs close each other; so do items, cells and rows.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}, "option": {"option"}}
SPACE = re.compile(r"\s+")


class _Wrapper:
    """An element that looks like furniture, until an article is found in it."""

    def __init__(self, outer: _Wrapper | None):
        self.outer, self.furniture = outer, True


class _Lines(HTMLParser):
    """Collects lines as [pieces of text, tags, article, box].

    A piece is (text, link characters, wrapper).  Articles are numbered from 1, main
    elements from -1 down, and 0 is the rest of the page.  Boxes are numbered in page order.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, bool, _Wrapper | None, int]] = []
        self.open_tags: Counter[str] = Counter()
        self.lines: list[list] = [[[], 1, 0, 0]]
        self.articles = self.boxes = 0

    def _state(self) -> tuple[int, bool, _Wrapper | None, int]:
        return self.open[-1][1:] if self.open else (0, False, None, 0)

    def _close(self) -> str:
        tag = self.open.pop()[0]
        self.open_tags[tag] -= 1
        return tag

    def _new_line(self) -> None:
        article, _, _, box = self._state()
        if any(text.strip() for text, *_ in self.lines[-1][0]):
            self.lines.append([[], 1, article, box])
        else:
            self.lines[-1][1:] = [self.lines[-1][1] + 1, article, box]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self.handle_data(" ")
        self.lines[-1][1] += 1
        if tag in VOID:
            return self._new_line() if tag == "hr" else None
        if tag in BLOCKS:
            while self.open and (self.open[-1][0] in CLOSES.get(tag, ()) or self.open_tags["p"] and "p" in (x[0] for x in self.open[-3:]) and self.open[-1][0] not in BLOCKS - {"p"}):
                self._close()
        article, skipped, wrapper, box = self._state()
        known = dict(attrs)
        named = " ".join(known.get(name) or "" for name in ("class", "role", "id") if name != "id" or tag not in HEADINGS).strip()
        hidden = "hidden" in known or known.get("aria-hidden") == "true"
        main = tag == "main" or known.get("role") == "main"
        skipped = skipped or tag in SKIPPED or hidden or (tag == "header" and not article)
        if (main or tag == "article") and not READERS.search(named):
            self.articles += not skipped
            article = -self.articles if main else self.articles
            around = wrapper
            while around and not skipped:
                around.furniture, around = False, around.outer
        elif tag == "form" or (named and tag not in ("html", "body") and FURNITURE.search(named)):
            wrapper = _Wrapper(wrapper)
        if tag in BOXES:
            self.boxes += 1
            box = self.boxes
        self.open.append((tag, article, skipped, wrapper, box))
        self.open_tags[tag] += 1
        if tag in BLOCKS:
            self._new_line()

    def handle_endtag(self, tag: str) -> None:
        self.lines[-1][1] += 1
        if self.open_tags[tag]:
            while self._close() != tag:
                pass
        if tag in BLOCKS:
            self._new_line()

    def handle_data(self, data: str) -> None:
        _, skipped, wrapper, _ = self._state()
        if not skipped:
            self.lines[-1][0].append((data, len(SPACE.sub("", data)) if self.open_tags["a"] else 0, wrapper))


def main_text(html: str | None) -> str:
    """The page's content lines in page order, joined by newlines."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    lines = []
    for pieces, tags, article, box in parser.lines:
        pieces = [piece for piece in pieces if not (piece[2] and piece[2].furniture)]
        text = SPACE.sub(" ", "".join(piece[0] for piece in pieces)).strip()
        if text:
            lines.append((text, max(0, len(text.replace(" ", "")) - sum(piece[1] for piece in pieces)), tags, article, box))
    region = content_region(np.array([size / tags for _, size, tags, *_ in lines]))
    region = _with_short_lines(lines, region)
    whole = _whole_articles(lines, region)
    return "\n".join(line[0] for line, keep in zip(lines, region, strict=True) if keep or line[3] in whole)


def _with_short_lines(lines: list[tuple[str, int, int, int, int]], region: np.ndarray) -> np.ndarray:
    """The region with all unlinked lines of the boxes that have most of their text in it."""
    inside: Counter[int] = Counter()
    for (_, size, *_, box), keep in zip(lines, region, strict=True):
        inside[box] += size if keep else -size
    return np.array([keep or (line[1] > 0 and inside[line[4]] > 0) for line, keep in zip(lines, region, strict=True)], dtype=bool)


def _whole_articles(lines: list[tuple[str, int, int, int, int]], region: np.ndarray) -> set[int]:
    """The articles and main elements all of whose lines are content."""
    inside: dict[int, int] = {}
    for (_, size, _, article, _), keep in zip(lines, region, strict=True):
        if article:
            inside[article] = inside.get(article, 0) + (size if keep else -size)
    several = sum(article > 0 for article in inside) > 1
    return {article for article, more in inside.items() if article < 0 or not several or more > 0}


def content_region(ratios: np.ndarray, sigma: float = 1.0) -> np.ndarray:
    """Which lines belong to the content, by their smoothed ratios."""
    if len(ratios) < 3:
        return ratios > 0
    reach = np.arange(-3, 4)
    kernel = np.exp(-(reach**2) / (2 * sigma**2))
    padded = np.pad(ratios, 3, mode="edge")
    smooth = np.convolve(padded, kernel / kernel.sum(), mode="valid")
    return (smooth >= min(smooth.std(), smooth.mean())) & (ratios > 0)


def extract(html: Column) -> Column:
    """``main_text`` of every page of a column."""

    def each(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in pages:
            yield batch.map(main_text, na_action=None).astype(object)

    return F.pandas_udf(each, "string")(html)
