"""Hashes of words and of five-word shingles for a batch of texts, with numpy.

Word hashes are polynomials over the UTF-8 bytes modulo 2**64, taken for all
words of a batch at once from one running sum.
"""

from __future__ import annotations

import numpy as np

SHINGLE = 5
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)
_MIX = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(_MIX[0])
    x = (x ^ (x >> np.uint64(27))) * np.uint64(_MIX[1])
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.cumprod(steps)


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and the index of the text that it is in."""
    parts = [text.encode("utf-8", "replace") for text in texts]
    data = np.frombuffer(b" ".join(parts) + b" ", dtype=np.uint8)
    inside = (data != 32) & ((data < 9) | (data > 13))
    edges = np.flatnonzero(np.diff(inside.view(np.int8), prepend=np.int8(0)))
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(data)), out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _powers(_INVERSE, len(data))[starts]
    firsts = np.cumsum([0] + [len(part) + 1 for part in parts])
    return mix(hashes + (ends - starts).astype(np.uint64)), np.searchsorted(firsts, starts, side="right") - 1


def shingle_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every shingle, and the index of the text that it is in.

    A text of one to four words has one shingle, made of all its words.
    """
    words, owner = word_hashes(texts)
    n = len(words)
    padded = np.concatenate([words, np.zeros(SHINGLE, dtype=np.uint64)])
    owners = np.concatenate([owner, np.full(SHINGLE, -1)])
    total = np.zeros(n, dtype=np.uint64)
    for k in range(SHINGLE):
        same = owners[k : k + n] == owner
        total = total * np.uint64(_MIX[0]) + np.where(same, padded[k : k + n], np.uint64(0))
    first = np.concatenate([[True], owner[1:] != owner[:-1]]) if n else np.zeros(0, dtype=bool)
    keep = (owners[SHINGLE - 1 : SHINGLE - 1 + n] == owner) | first
    return mix(total[keep]), owner[keep]


def in_chunks(texts: list[str], limit: int = 1 << 19):
    """Slices of consecutive texts with at most ``limit`` characters, or one text."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > limit:
            yield slice(start, i)
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield slice(start, len(texts))
