"""Finding whole words that differ by one character, with an FM-index.

The index lists every prefix of every word, read backwards from its last
character and sorted, so words that start alike lie in one interval of ranks.
Appending a character to a prefix leads to another interval, found by two binary
searches.  An index over the reversed words does the same from the other end.

One error leaves one half of a word untouched.  So a search matches a half
exactly and allows the error only while it extends over the other half; the
index of each reading direction serves one of the two cases.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Words searched for at the same time.
SEARCHED_TOGETHER = 4096


@dataclass
class Words:
    """Characters of many words in a row; character 0 is left free to mark where a word ends."""

    chars: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, words: list[str]) -> Words:
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        chars = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64) + 1
        return cls(np.append(chars, 0), np.cumsum(lengths) - lengths, lengths)

    def at(self, word: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Character of each word at a place, 0 at its end."""
        return np.where(place < self.lengths[word], self.chars[np.minimum(self.starts[word] + place, len(self.chars) - 1)], 0)


class SuffixRanks:
    """FM-index over distinct words."""

    def __init__(self, words: Words):
        n, longest = len(words.lengths), int(words.lengths.max(initial=0))
        # One row per word and prefix, the empty and the whole one included.
        word = np.repeat(np.arange(n), words.lengths + 1)
        row = np.arange(len(word))
        size = row - np.repeat(words.starts + np.arange(n), words.lengths + 1)
        following = words.at(word, size)
        # Ranks by the last 1, 2, 4, ... characters of the prefix.
        rank = np.where(size > 0, following[row - 1], 0)
        known = 1
        while known <= longest:
            further = np.where(size >= known, rank[row - np.minimum(size, known)], 0)
            rank = np.unique(rank * (int(rank.max(initial=0)) + 1) + further, return_inverse=True)[1]
            known *= 2
        order = np.argsort(rank, kind="stable")
        self.words, self.rows = n, len(word)
        #: The character after each prefix, in order of ranks.
        self.following = following[order]
        self.steps = np.sort(self.following * self.rows + row)
        self.ending = word[order][self.following == 0]

    def extend(self, char: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """Bounds of intervals after one more character; for the end mark, positions in ``ending``."""
        return np.searchsorted(self.steps, char * self.rows + bound)

    def continuations(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Characters that occur after the prefixes of each interval, as pairs of interval number and character."""
        sizes = high - low
        interval = np.repeat(np.arange(len(low)), sizes)
        rows = np.arange(len(interval)) - np.repeat(np.cumsum(sizes) - sizes - low, sizes)
        char = self.following[rows]
        kinds = int(char.max(initial=0)) + 1
        found = np.unique(interval[char > 0] * kinds + char[char > 0])
        return found // kinds, found % kinds


def pair_up(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all equal pairs; ``right`` is sorted."""
    first, last = np.searchsorted(right, left), np.searchsorted(right, left, "right")
    sizes = last - first
    return np.repeat(np.arange(len(left)), sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes - first, sizes)


def one_error(index: SuffixRanks, words: Words, exact: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a ``wanted`` word and an indexed one that differ by one character after the first ``exact`` ones.

    A character may be inserted, deleted or replaced.  Pairs may repeat.
    """
    word, low, high = wanted, np.zeros(len(wanted), np.int64), np.full(len(wanted), index.words)
    # Searches that have used their error: word, interval and the next place in the word.
    used = np.zeros((4, 0), np.int64)
    pairs, place = [np.zeros((2, 0), np.int64)], 0
    while len(word) or used.shape[1]:
        # One step for searches that have used their error.
        w, a, b, p = used
        char = words.at(w, p)
        a, b = index.extend(char, a), index.extend(char, b)
        ended = (char == 0) & (a < b)
        pairs.append(np.stack([w[ended], index.ending[a[ended]]]))
        going = (char > 0) & (a < b)
        used = np.stack([w, a, b, p + 1])[:, going]

        # The error happens here.
        free = place >= exact[word]
        w, a, b = word[free], low[free], high[free]
        next_char = words.at(w, np.full(len(w), place))
        spans, span = np.unique(a * (index.rows + 1) + b, return_inverse=True)
        span_low, span_high = spans // (index.rows + 1), spans % (index.rows + 1)
        of_span, char = index.continuations(span_low, span_high)
        new_low, new_high = index.extend(char, span_low[of_span]), index.extend(char, span_high[of_span])
        mine, found = pair_up(span, of_span)
        # The word's own character is no error here; put in twice, it is found after its last copy.
        other = char[found] != next_char[mine]
        mine, found = mine[other], found[other]
        inserted = np.stack([w[mine], new_low[found], new_high[found], np.full(len(mine), place)])
        replaced = inserted[:, next_char[mine] > 0] + np.array([[0], [0], [0], [1]])
        left_out = (next_char > 0) & (next_char != words.at(w, np.full(len(w), place + 1)))
        deleted = np.stack([w, a, b, np.full(len(w), place + 1)])[:, left_out]
        used = np.concatenate([used, inserted, replaced, deleted], axis=1)

        # The others go on without one.
        char = words.at(word, np.full(len(word), place))
        low, high = index.extend(char, low), index.extend(char, high)
        going = (char > 0) & (low < high)
        word, low, high = word[going], low[going], high[going]
        place += 1
    return tuple(np.concatenate(pairs, axis=1))


def near_words(words: list[str], indexed: np.ndarray, backwards: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of positions in ``words``: each word, and the ``indexed`` ones that differ from it by one character.

    Forwards, the error lies behind the first half of the word; ``backwards``,
    before the second half and not behind the first.  Together the two give every pair once.
    """
    spelled = [w[::-1] for w in words] if backwards else words
    read, targets = Words.of(spelled), np.flatnonzero(indexed)
    index = SuffixRanks(Words.of([spelled[i] for i in targets]))
    # In alphabetical order, words searched for together share most intervals.
    order = np.array(sorted(range(len(words)), key=spelled.__getitem__), np.int64)
    exact = read.lengths - read.lengths // 2 if backwards else read.lengths // 2
    found = [one_error(index, read, exact, order[i : i + SEARCHED_TOGETHER]) for i in range(0, len(order), SEARCHED_TOGETHER)]
    word = np.concatenate([w for w, _ in found] or [order[:0]])
    near = targets[np.concatenate([n for _, n in found] or [order[:0]]).astype(np.int64)]
    word, near = np.divmod(np.unique(word * len(words) + near), len(words))
    if backwards:
        new = [not words[b].startswith(words[a][: len(words[a]) // 2]) for a, b in zip(word, near)]
        new = np.array(new, bool)
        word, near = word[new], near[new]
    return word, near
