"""Token ids of texts by a public tokenizer file, one distinct word at a time."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from itertools import pairwise
from string import punctuation
from struct import pack
from unicodedata import is_normalized

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import PreTokenizer

# ASCII punctuation but the apostrophe, which can start a token with letters after it.
_TAIL = punctuation.replace("'", "")
# Letters whose lower case depends on their neighbours or has several characters.
_CASES = re.compile("[\u03a3\u0130]")
# White space to Python and Arrow, but not to the tokenizer.
_SEPARATORS = "[\\x1c-\\x1f]"
# The words of about so many characters of text are looked up together.
_CHARS_AT_ONCE = 16 << 20
# What a short word, its ids and their place in the table take besides their characters.
_ENTRY_BYTES = 130
# Stands for a character that is no part of a longer word; no model has it.
_APART = "\0"


class _Letters(dict):
    """Maps a letter's code point to the characters that the tokenizer's model has for it.

    A character that the tokenizer doesn't join with a letter after it has ``_APART``.
    """

    def __init__(self, steps: PreTokenizer):
        super().__init__()
        self.steps = steps

    def __missing__(self, point: int) -> str:
        letter = chr(point)
        joined = len(self.steps.pre_tokenize_str(letter + "a")) == 1
        self[point] = "".join(piece for piece, _ in self.steps.pre_tokenize_str(letter)) if joined else _APART
        return self[point]


def _plain(text: str) -> bool:
    """Whether Python and tokenizers lower the text's case alike, letter by letter."""
    return text.isascii() or (is_normalized("NFC", text) and not _CASES.search(text))


class WordIds(dict):
    """Maps a word to its token ids as little-endian unsigned 32-bit integers.

    For a tokenizer that never joins characters across white space (as a BPE
    with word ends), a text's ids are its words' ids one after another.  Words
    repeat, so each is looked up once for many texts, and most are in the table from
    texts before; forms with capitals or punctuation after them share an entry.  Once
    its entries take about ``limit`` bytes the table starts anew, which bounds its
    memory and changes no result.
    """

    def __init__(self, tokenizer_file: str, limit: int = 48 << 20):
        super().__init__()
        self.held = 0
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.limit = limit
        # Only where all letters in a row are one lower-case token to the model.
        steps = self.tokenizer.pre_tokenizer
        plain = steps is not None and steps.pre_tokenize_str("abc") == [("abc", (0, 3))]
        self.letters = _Letters(steps) if plain and self._ids("Abc") == self._ids("abc") else None
        # Tokens found in the text as it stands, before its case is lowered.
        self.added = [token.content.lower() for token in self.tokenizer.get_added_tokens_decoder().values()]

    def _ids(self, word: str) -> list[int]:
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def _letters_ids(self, word: str) -> list[int] | None:
        """The ids of a word made of lower-case or caseless letters only."""
        mapped = word.translate(self.letters)
        return None if _APART in mapped else [token.id for token in self.tokenizer.model.tokenize(mapped)]

    def _lowered(self, text: str) -> str:
        """The text in lower case, or as it is where that could change its ids."""
        if self.letters is None or not _plain(text):
            return text
        lower = text.lower()
        return lower if _plain(lower) and not any(token in lower for token in self.added) else text

    def __missing__(self, word: str) -> bytes:
        core = word.rstrip(_TAIL)
        plain = core.isalpha() and _plain(core)
        if plain and core != word:
            return self[core] + self[word[len(core) :]]
        if plain and self.letters is not None and (lower := core.lower()) != word:
            return self[lower]
        found = self._letters_ids(word) if plain and self.letters is not None else None
        found = self._ids(word) if found is None else found
        ids = pack(f"<{len(found)}I", *found)
        size = _ENTRY_BYTES + 2 * len(word) + len(ids)
        if self.held + size > self.limit:
            self.clear()
            self.held = 0
        if size <= self.limit:
            self.held += size
            self[word] = ids
        return ids

    def encode(self, text: str | None, end: int | None = None) -> bytes:
        """The ids of a whole text, and ``end`` after them; a null text has none."""
        return next(self.encode_all([text], end))

    def encode_all(self, texts: Iterable[str | None], end: int | None = None) -> Iterator[bytes]:
        """The ids of each text in turn, as ``encode`` gives them."""
        last, some, size = b"" if end is None else pack("<I", end), [], 0
        for text in texts:
            some.append(self._lowered(text or ""))
            size += len(some[-1])
            if size >= _CHARS_AT_ONCE:
                yield from self._encode(some, last)
                some, size = [], 0
        yield from self._encode(some, last)

    def _encode(self, texts: list[str], last: bytes) -> Iterator[bytes]:
        """Look up each distinct word of these texts once."""
        column = pa.array(texts, pa.large_string())
        separated = pc.any(pc.match_substring_regex(column, _SEPARATORS)).as_py()
        words = pc.ascii_split_whitespace(column) if separated else pc.utf8_split_whitespace(column)
        coded = words.flatten().dictionary_encode()
        ids = [self[word] if word else b"" for word in coded.dictionary.to_pylist()]
        places, ends = coded.indices.to_numpy(), words.offsets.to_pylist()
        for start, stop in pairwise(ends):
            yield b"".join(map(ids.__getitem__, places[start:stop].tolist())) + last


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """The named tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
