"""Words, lines and word shingles of many texts at once, as NumPy arrays of 64-bit hashes.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  Hashes depend on the characters alone, so they
agree between tasks, executors and runs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

CHUNK_CHARS = 600_000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_STEP = np.uint64(0xD6E8FEB86659FD93)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Separators of plain words: everything in ASCII but letters and digits.
_NO_LETTER = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def chunks(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """Consecutive texts in lists of about ``CHUNK_CHARS`` characters; null becomes empty."""
    held, size = [], 0
    for text in texts:
        held.append(text or "")
        size += len(held[-1])
        if size >= CHUNK_CHARS:
            yield held
            held, size = [], 0
    if held:
        yield held


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, at least ``n`` of each."""
    if len(_powers[0]) < n:
        n = max(n, 2 * CHUNK_CHARS)
        for k, factor in enumerate((_BASE, _INVERSE)):
            table = np.full(n, factor, np.uint64)
            table[0] = 1
            _powers[k] = np.multiply.accumulate(table)
    return _powers[0], _powers[1]


@dataclass
class TextArrays:
    """Bytes of several texts, each between line feeds, with their words located and hashed."""

    data: np.ndarray          # UTF-8 bytes of all texts
    text_starts: np.ndarray   # first byte of each text
    text_ends: np.ndarray     # byte after each text
    starts: np.ndarray        # first byte of each word
    ends: np.ndarray          # byte after each word
    word_hash: np.ndarray
    first_word: np.ndarray    # index of each text's first word, and the number of words at the end
    _sums: np.ndarray

    @property
    def n_words(self) -> np.ndarray:
        return np.diff(self.first_word)

    def owner(self) -> np.ndarray:
        """For each word, the position of its text."""
        return np.repeat(np.arange(len(self.text_starts)), self.n_words)

    def span_hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of the bytes of each span, equal for equal bytes wherever they stand."""
        return mix((self._sums[ends] - self._sums[starts]) * _power_tables(len(self._sums))[1][starts])


def read_texts(texts: list[str], lower: bool = False, plain: bool = False) -> TextArrays:
    """Locate and hash the words of some texts; ``plain`` words also end at ASCII punctuation."""
    encoded = [(t.lower() if lower else t).encode() for t in texts]
    data = np.frombuffer(b"\n" + b"\n".join(encoded) + b"\n", np.uint8)
    sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
    text_ends = np.cumsum(sizes + 1)
    text_starts = text_ends - sizes
    space = (_NO_LETTER if plain else _SPACE)[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[0::2], edges[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power_tables(len(data) + 1)[0][: len(data)], out=sums[1:])
    first = np.append(np.searchsorted(starts, text_starts), len(starts))
    out = TextArrays(data, text_starts, text_ends, starts, ends, np.empty(0, np.uint64), first, sums)
    out.word_hash = out.span_hash(starts, ends)
    return out


def shingles(arrays: TextArrays, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``n`` words inside one text, and the index of its first word."""
    words = arrays.word_hash
    if len(words) < n:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    m = len(words) - n + 1
    total = words[:m].copy()
    for k in range(1, n):
        total *= _STEP
        total += words[k : m + k]
    owner = arrays.owner()
    at = np.flatnonzero(owner[:m] == owner[n - 1 :])
    return mix(total[at]), at
