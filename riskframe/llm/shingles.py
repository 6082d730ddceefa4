"""Hashes of fixed-length word windows, with NumPy inside Python tasks."""

from __future__ import annotations

import functools
from collections.abc import Iterable

import numpy as np
import xxhash

from riskframe.llm.words import raw_words

#: Words remembered per worker process.  Workers live on between jobs, so this memory adds up on an executor.
REMEMBERED_WORDS = 200_000
BASE = 0x9E3779B97F4A7C15
CHAR_BASE = 0xD1342543DE82EF95
#: Which bytes separate words.
SPACES = np.isin(np.arange(256), list(b" \t\n\r\v\f"))


class WordCodes(dict):
    """Word to a random-looking 64-bit number; emptied when full."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = code = xxhash.xxh64_intdigest(word)
        return code


CODES = WordCodes()


def word_codes(text: str | None) -> np.ndarray:
    """One number for each word of a text."""
    words = raw_words(text)
    return np.fromiter(map(CODES.__getitem__, words), np.uint64, len(words))


@functools.lru_cache(maxsize=8)
def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to ``n`` - 1, modulo 2**64."""
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Hashes whose every bit depends on all higher ones; equal only if they were before."""
    hashes = hashes ^ hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ hashes >> np.uint64(32)


def codes_in_a_row(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """One number for each word of all texts, and how many words each text has.

    Many short texts take far less time together than with :func:`word_codes`,
    whose numbers differ from these.
    """
    parts = [(t or "").encode() for t in texts]
    chars = np.frombuffer(b"\n".join(parts), np.uint8)
    edges = np.flatnonzero(np.diff(SPACES[chars], prepend=True, append=True))
    first, end = edges[::2], edges[1::2]
    room = 1 << len(chars).bit_length()
    sums = np.zeros(len(chars) + 1, np.uint64)
    np.cumsum((chars + np.uint64(1)) * powers(CHAR_BASE, room)[: len(chars)], out=sums[1:])
    codes = (sums[end] - sums[first]) * powers(pow(CHAR_BASE, -1, 1 << 64), room)[first]
    ends = np.cumsum([len(p) + 1 for p in parts])
    return mixed(codes), np.diff(np.searchsorted(first, ends), prepend=0)


def rolling_hashes(codes: np.ndarray, width: int) -> np.ndarray:
    """Rabin-Karp hash of every window of ``width`` words, modulo 2**64, then mixed."""
    n = len(codes) - width + 1
    if n < 1:
        return np.zeros(0, np.uint64)
    room = 1 << len(codes).bit_length()
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * powers(BASE, room)[: len(codes)], dtype=np.uint64)])
    return mixed((sums[width:] - sums[:-width]) * powers(pow(BASE, -1, 1 << 64), room)[:n])


def leftmost_minima(values: np.ndarray, width: int) -> np.ndarray:
    """For every window of ``width`` values, the place of its smallest one, the first on ties."""
    at, span = np.arange(len(values)), 1
    while span < width:
        step = min(span, width - span)
        a, b = at[:-step], at[step:]
        at = np.where(values[b] < values[a], b, a)
        span += step
    return at


def joined(parts: Iterable[np.ndarray], kind: type) -> np.ndarray:
    """Arrays in a row, also none."""
    return np.concatenate([np.zeros(0, kind), *parts])
