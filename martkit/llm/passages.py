"""Lines and passages as numbers, so that equal ones are found by joining keys.

A text's words are hashed once, and the keys of its lines and passages are sums and
chains of those hashes.

A passage is a run of PASSAGE words, wherever its lines break. Two texts with a common
passage also share its anchor, the least of the hashes of all GRAM-word runs in it.
Neighbouring passages mostly have the same anchor, so anchors are few.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

LEADING = 2
PASSAGE = 51
GRAM = 16
# Next to a passage so few words of another line agree by chance.
CHANCE = 8

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_A, _B = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def _mix(x: np.ndarray) -> np.ndarray:
    x = x ^ (x >> np.uint64(30))
    x *= _A
    x ^= x >> np.uint64(27)
    x *= _B
    x ^= x >> np.uint64(31)
    return x


_BYTES = _mix(np.arange(1, 257, dtype=np.uint64))
_PLACES = _mix(np.arange(1000, 1256, dtype=np.uint64))
# What a byte adds to its word's hash at each of the first places.
_PLACED_BYTES = (_PLACES[:, None] * _BYTES).ravel()


def changes(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it. The first one does."""
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    return new


class Words:
    """The words of a text in UTF-8: where they start and end, their hashes, and for
    each line with words its first word and its number of words."""

    def __init__(self, text: bytes):
        data = np.frombuffer(text, np.uint8)
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = ~_SPACE[data]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.start, self.end = edges[::2], edges[1::2]
        self._data, self._inside = data, inside[1:-1]
        # There are fewer lines than words, so the line breaks are looked up among the words.
        bounds = np.concatenate([[0], np.searchsorted(self.start, np.flatnonzero(data == 10)), [len(self.start)]])
        size = np.diff(bounds)
        self.first, self.size = bounds[:-1][size > 0], size[size > 0]

    @cached_property
    def hash(self) -> np.ndarray:
        if len(self.start) == 0:
            return np.zeros(0, np.uint64)
        letters = self._data[self._inside]
        lengths = self.end - self.start
        offsets = np.cumsum(lengths) - lengths
        place = np.arange(len(letters)) - np.repeat(offsets, lengths)
        if lengths.max() <= len(_PLACES):
            place <<= 8
            place += letters
            values = _PLACED_BYTES[place]
        else:
            values = _BYTES[letters] * _mix(np.arange(1000, 1000 + lengths.max(), dtype=np.uint64))[place]
        return _mix(np.add.reduceat(values, offsets))

    def _numeric(self, word: np.ndarray) -> np.ndarray:
        """Whether each of some words holds a digit."""
        # As bytes, all characters below "0" wrap around to large numbers.
        digits = np.flatnonzero(self._data - np.uint8(48) < 10)
        return np.searchsorted(digits, self.start[word]) < np.searchsorted(digits, self.end[word])

    @cached_property
    def _placed(self) -> np.ndarray:
        """Each word's hash, mixed with its place in the line."""
        place = np.arange(len(self.hash)) - np.repeat(self.first, self.size)
        return _mix(self.hash + place.astype(np.uint64) * _B)

    @cached_property
    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """(leaf, whole) of each line. The leaf follows from the number of words and the
        leading ones, where words with digits count alike; the other from all words."""
        leaf = _mix(self.size.astype(np.uint64) * _A)
        for i in range(LEADING):
            here = np.flatnonzero(self.size > i)
            word = self.first[here] + i
            leaf[here] = _mix(leaf[here] * _B + np.where(self._numeric(word), np.uint64(1), self.hash[word]))
        sums = np.concatenate([[np.uint64(0)], np.cumsum(self._placed)])
        return leaf.view(np.int64), _mix(sums[self.first + self.size] - sums[self.first] + leaf).view(np.int64)

    def words_at(self, line: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(line, key) for each word of some lines; equal for equal words at one place of
        lines with the same leaf."""
        of = np.repeat(line, self.size[line])
        word = np.arange(len(of)) - np.repeat(np.cumsum(self.size[line]) - self.size[line], self.size[line]) + self.first[of]
        return of, _mix(self._placed[word] + self.lines[0].view(np.uint64)[of]).view(np.int64)

    @cached_property
    def _grams(self) -> np.ndarray:
        """The hash of the GRAM words from each word on."""
        grams, step = self.hash, 1
        while step < GRAM:
            grams = _mix(grams[:-step] * _A + grams[step:] + _B)
            step *= 2
        return grams

    def anchors(self) -> np.ndarray:
        """The anchor of the passage that starts at each word, as far as there is one."""
        if len(self.hash) < PASSAGE:
            return np.zeros(0, np.int64)
        apart = PASSAGE - GRAM
        least, step = self._grams, 1
        while 2 * step <= apart + 1:
            least = np.minimum(least[:-step], least[step:])
            step *= 2
        rest = apart + 1 - step
        if rest:
            least = np.minimum(least[:-rest], least[rest:])
        return least.view(np.int64)

    def passage_keys(self, word: np.ndarray) -> np.ndarray:
        """The keys of the passages that start at some words."""
        if len(word) == 0:
            return np.zeros(0, np.int64)
        return _mix(self._grams[word] * _A + self._grams[word + PASSAGE - GRAM]).view(np.int64)


def without(text: str, lines: np.ndarray, starts: np.ndarray) -> tuple[str, int]:
    """``text`` without some lines, counted among those with words, and without the
    passages that start at some words; and how many lines that drops.

    A line goes when none of its words is left. Otherwise it stays without the passage,
    but keeps fewer than CHANCE words that a passage has of it.
    """
    data = text.encode()
    words = Words(data)
    n = len(words.start) + 1
    begins = np.bincount(np.concatenate([starts, words.first[lines]]), minlength=n)
    ends = np.bincount(np.concatenate([starts + PASSAGE, words.first[lines] + words.size[lines]]), minlength=n)
    gone = np.cumsum(begins - ends)[:-1] > 0
    before = np.concatenate([[0], np.cumsum(gone)])
    n_gone = before[words.first + words.size] - before[words.first]
    kept, at, dropped = [], 0, 0
    # Most lines lose nothing and are not looked at.
    touched = np.flatnonzero(n_gone)
    for first, size, lost in zip(words.first[touched].tolist(), words.size[touched].tolist(), n_gone[touched].tolist()):
        of_line = gone[first:first + size]
        if lost < size:
            edges = np.flatnonzero(np.diff(of_line, prepend=False, append=False))
            for a, b in zip(edges[::2], edges[1::2]):
                of_line[a:b] = b - a >= CHANCE
            if not of_line.any():
                continue
        begin = data.rfind(b"\n", 0, words.start[first]) + 1
        end = data.find(b"\n", words.end[first + size - 1])
        end = len(data) if end < 0 else end
        kept.append(data[at:begin])
        at = end
        if lost == size:
            dropped += 1
            at += 1
            continue
        # Each run of kept words, with the white space between them.
        edges = np.flatnonzero(np.diff(~of_line, prepend=False, append=False)) + first
        kept.append(b" ".join(data[words.start[a]:words.end[b - 1]] for a, b in zip(edges[::2], edges[1::2])))
    if at <= len(data):
        kept.append(data[at:])
    elif kept:  # the last line went, and with it the line break before it
        whole = b"".join(kept)
        kept = [whole[:-1] if whole.endswith(b"\n") else whole]
    return b"".join(kept).decode(), dropped
