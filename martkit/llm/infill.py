"""Rearrange texts so that a model learns to fill in their middle.

A text is cut at two places into prefix, middle and suffix, and the middle moves to the
end, behind marks that tell the parts from each other. Cuts lie between units: characters,
words or lines.

To find the n-th unit of a long text without walking through it, the text's bytes are
divided into blocks of fixed size. A Fenwick tree over the blocks holds their numbers of
units and of characters. One descent through its powers of two finds the block in which a
cut falls, and only that block is searched.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from martkit.llm.native import let

BLOCK = 4096
UNITS = ("character", "word", "line")
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_PARTS = "units long, prefix string, middle string, suffix string, prefix_chars long, middle_chars long"


@dataclass(frozen=True)
class Marks:
    """What stands before each part of a rearranged text."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def all(self) -> tuple[str, str, str]:
        return self.prefix, self.suffix, self.middle


def _character_starts(data: np.ndarray) -> np.ndarray:
    return (data & 0xC0) != 0x80


def _unit_starts(data: np.ndarray, unit: str) -> np.ndarray:
    """Which bytes begin a unit. White space belongs to the word before it, a line break
    to its line, and what precedes the first word to that word."""
    if unit == "character":
        return _character_starts(data)
    ends = _SPACE[data] if unit == "word" else data == 10
    starts = np.ones(len(data), bool)
    starts[1:] = ends[:-1] & ~_SPACE[data[1:]] if unit == "word" else ends[:-1]
    if unit == "word" and len(data) and ends[0]:
        starts[np.flatnonzero(starts)[1:2]] = False
    return starts


class UnitIndex:
    """Finds where a text's n-th unit begins, in bytes and in characters."""

    def __init__(self, text: bytes, unit: str = "character", block: int = BLOCK):
        self.size, self.block = len(text), block
        data = np.frombuffer(text, np.uint8)
        self._characters = _character_starts(data)
        self._starts = self._characters if unit == "character" else _unit_starts(data, unit)
        blocks = -(-self.size // block)
        self._tree = np.zeros((blocks + 1, 2), np.int64)
        if blocks:
            first = np.arange(0, self.size, block)
            self._tree[1:, 0] = np.add.reduceat(self._starts, first, dtype=np.int64)
            self._tree[1:, 1] = np.add.reduceat(self._characters, first, dtype=np.int64)
        # Node i sums up the blocks after i minus its lowest set bit, up to i.
        step = 1
        while 2 * step <= blocks:
            self._tree[2 * step::2 * step] += self._tree[step:blocks + 1 - step:2 * step]
            step *= 2
        self.units, self.characters = self._before(blocks)

    def _before(self, node: int) -> tuple[int, int]:
        units = characters = 0
        while node:
            units += int(self._tree[node, 0])
            characters += int(self._tree[node, 1])
            node &= node - 1
        return units, characters

    def find(self, n: int) -> tuple[int, int]:
        """(byte, character) at which unit ``n`` begins, counted from 0; the text's end
        if it has no more than ``n`` units."""
        if n >= self.units:
            return self.size, self.characters
        node = units = characters = 0
        step = 1 << (len(self._tree) - 1).bit_length()
        while step:
            after = node + step
            if after < len(self._tree) and units + self._tree[after, 0] <= n:
                node = after
                units += int(self._tree[node, 0])
                characters += int(self._tree[node, 1])
            step >>= 1
        first = node * self.block
        at = int(np.flatnonzero(self._starts[first:first + self.block])[n - units])
        return first + at, characters + int(np.count_nonzero(self._characters[first:first + at]))


def cut(text: Column, one: Column, other: Column, unit: str = "character") -> Column:
    """(units, prefix, middle, suffix, prefix_chars, middle_chars) of each text.

    ``one`` and ``other`` are any two numbers from 0. Each gives a place between two
    units by its remainder, ends included; the middle lies between these places and is
    empty if they are equal. A NULL text gives NULL parts.
    """
    if unit not in UNITS:
        raise ValueError(f"unit is one of {', '.join(UNITS)}")

    def parts(text: str | None, one: int, other: int) -> tuple:
        if text is None:
            return (None,) * 6
        data = text.encode()
        index = UnitIndex(data, unit)
        (a, before), (b, upto) = map(index.find, sorted((one % (index.units + 1), other % (index.units + 1))))
        return index.units, data[:a].decode(), data[a:b].decode(), data[b:].decode(), before, upto - before

    @F.pandas_udf(_PARTS)
    def cut_texts(texts: pd.Series, ones: pd.Series, others: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([parts(*row) for row in zip(texts, ones, others)], columns=[
            "units", "prefix", "middle", "suffix", "prefix_chars", "middle_chars"]).astype(
            {name: "Int64" for name in ("units", "prefix_chars", "middle_chars")})

    return cut_texts(text, one, other)


def draws(key: Column, seed: int = 1) -> Column:
    """Four numbers below 2 ** 32 that depend on the seed and the record's key alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return let(digest, lambda d: F.array(*[F.conv(F.substring(d, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]))


def form_of(text: Column, drawn: Column, rate: int = 90, suffix_first: int = 20, marks: Marks = Marks()) -> Column:
    """How a text is arranged: ``rate`` percent of them are, of which ``suffix_first``
    percent begin with the suffix. Empty and NULL texts stay plain, and so do those
    that hold a mark, because they couldn't be told apart from arranged ones."""
    marked = F.lit(False)
    for mark in marks.all():
        marked = marked | F.contains(text, F.lit(mark))
    plain = text.isNull() | (text == "") | marked | (drawn[2] % 100 >= rate)
    return F.when(plain, PLAIN).when(drawn[3] % 100 < suffix_first, SUFFIX_FIRST).otherwise(PREFIX_FIRST)


def arranged(text: Column, form: Column, parts: Column, marks: Marks = Marks()) -> Column:
    """The text in its form; ``parts`` as from ``cut``."""
    prefix = F.concat(F.lit(marks.prefix), parts["prefix"])
    suffix = F.concat(F.lit(marks.suffix), parts["suffix"])
    middle = F.concat(F.lit(marks.middle), parts["middle"])
    return (F.when(form == PREFIX_FIRST, F.concat(prefix, suffix, middle))
            .when(form == SUFFIX_FIRST, F.concat(suffix, prefix, middle)).otherwise(text))


def restored(output: Column, form: Column, marks: Marks = Marks()) -> Column:
    """The text from which ``arranged`` made ``output``."""
    any_mark = "|".join(r"\Q" + mark + r"\E" for mark in marks.all())
    return F.when(form == PLAIN, output).otherwise(let(F.split(output, any_mark, -1), lambda p: F.when(
        form == PREFIX_FIRST, F.concat(p[1], p[3], p[2])).otherwise(F.concat(p[2], p[3], p[1]))))
