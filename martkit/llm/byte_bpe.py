"""Byte-level BPE in linear time, with the same ids as repeated merging.

An automaton over the vocabulary (bytes as Latin-1 characters) gives the longest
token that starts at each byte. A sequence of tokens is the encoding exactly when
merging would leave each neighbouring pair as it is, so the encoder walks forward
with longest tokens and steps back to a shorter one where a pair does not hold.
Whether a pair holds is worked out once and remembered, as are whole pieces.
"""

from __future__ import annotations

import base64
import os
import struct

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# How texts are cut before encoding; no token crosses a cut.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
_REMEMBERED = 500_000
_NEVER = 1 << 60


class ByteBpe:
    """Encoder and decoder for a vocabulary of byte strings and their ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.finder = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.finder.add_word(token.decode("latin-1"), rank)
        self.finder.make_automaton()
        self._reach = max(map(len, ranks))
        self._lengths = {rank: len(token) for token, rank in ranks.items()}
        self.split = regex.compile(PATTERN).findall
        # Pieces in use, and those from before the last time there were too many.
        self._pieces: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        self._holds: dict[tuple[int, int], bool] = {}
        self._edges: dict[tuple[int, int], list] = {}
        self._shorter: dict[int, int | None] = {}
        self._longest: dict[str, int] = {}

    def _halves(self, token: bytes) -> tuple[bytes, bytes]:
        """The two parts whose merge makes a token."""
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            joined = [self.ranks.get(a + b, _NEVER) for a, b in zip(parts, parts[1:])]
            at = joined.index(min(joined))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts[0], parts[1]

    def _edge(self, token: int, side: int) -> list[tuple[bytes, int]]:
        """The parts that end (side 1) or start (side 0) the token while it is being
        merged, smallest first, each with the rank of the merge that uses it up."""
        key = (token, side)
        if key not in self._edges:
            part, used = self.tokens[token], _NEVER
            chain = [(part, used)]
            while len(part) > 1:
                used = self.ranks[part]
                part = self._halves(part)[side]
                chain.append((part, used))
            self._edges[key] = chain[::-1]
        return self._edges[key]

    def holds(self, first: int, second: int) -> bool:
        """Whether merging the bytes of both tokens would leave these two tokens."""
        known = self._holds.get((first, second))
        if known is None:
            left, right = self._edge(first, 1), self._edge(second, 0)
            i = j = 0
            known = True
            while known:
                (a, a_used), (b, b_used) = left[i], right[j]
                across = self.ranks.get(a + b, _NEVER)
                # Of equal ranks the leftmost pair merges first.
                if across < a_used and across <= b_used and across != _NEVER:
                    known = False
                elif a_used == b_used == _NEVER:
                    break
                elif a_used <= b_used:
                    i += 1
                else:
                    j += 1
            if len(self._holds) > 10 * _REMEMBERED:
                self._holds.clear()
            self._holds[first, second] = known
        return known

    def _longest_within(self, shared: str) -> int:
        """The longest token that ``shared``, the start of some token, begins with."""
        self._longest[shared] = token = next(
            self.finder.get(shared[:n]) for n in range(len(shared), 0, -1) if self.finder.exists(shared[:n]))
        return token

    def _next_shorter(self, token: int) -> int | None:
        """The longest token that is a proper prefix of this one."""
        if token not in self._shorter:
            text = self.tokens[token]
            self._shorter[token] = next(
                (self.ranks[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in self.ranks), None)
        return self._shorter[token]

    def encode_piece(self, piece: bytes) -> list[int]:
        """Token ids of bytes that are merged as a whole."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        # Most of the time goes by here, so what is known is looked up without a call.
        text, size, reach = piece.decode("latin-1"), len(piece), self._reach
        agree, longest, known, lengths = self.finder.longest_prefix, self._longest, self._holds, self._lengths
        found: list[int] = []
        ends = [0]
        dead = bytearray(size + 1)
        start, last, token = 0, None, None
        while start < size:
            if token is None:
                # As far as any token agrees with the piece; the match ends there or before.
                ahead = text[start:start + reach]
                shared = ahead[:agree(ahead)]
                token = longest.get(shared)
                if token is None:
                    token = self._longest_within(shared)
            while token is not None:
                end = start + lengths[token]
                if not dead[end]:
                    holds = last is None or known.get((last, token))
                    if holds is None:
                        holds = self.holds(last, token)
                    if holds:
                        break
                token = self._next_shorter(token)
            if token is None:
                # Nothing that starts here follows the last token: try that one shorter.
                dead[start] = 1
                ends.pop()
                start, token = ends[-1], found.pop()
                last = found[-1] if found else None
            else:
                found.append(token)
                ends.append(end)
                start, last, token = end, token, None
        return found

    def _encode_new(self, piece: str) -> bytes:
        """Ids of a piece that isn't among those in use, which it joins."""
        if len(self._pieces) >= _REMEMBERED:
            self._older = self._pieces.copy()
            self._pieces.clear()
        ids = self._older.get(piece)
        if ids is None:
            found = self.encode_piece(piece.encode())
            ids = struct.pack(f"<{len(found)}I", *found)
        self._pieces[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        known, new = self._pieces.get, self._encode_new
        return b"".join([known(piece) or new(piece) for piece in self.split(text)])

    def decode(self, ids: bytes) -> bytes:
        """The bytes that ``encode`` was given."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def read_ranks(data: bytes) -> dict[bytes, int]:
    """A rank file: one line for each token, its bytes in base64 and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}


_LOADED: dict[int, ByteBpe] = {}


def _loaded(data: bytes) -> ByteBpe:
    """One encoder for each vocabulary and worker process."""
    key = hash(data)
    if key not in _LOADED:
        _LOADED[key] = ByteBpe(read_ranks(data))
    return _LOADED[key]


def vocabulary(path: str | None = None) -> bytes:
    """A rank file's content, by default that in the folder TOKENIZER_DIR. The driver
    reads it and sends it along, so executors need no copy."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


def encode(text: Column, ranks: bytes) -> Column:
    """Token ids of each text, as a binary of little-endian unsigned 32-bit integers.
    A NULL or empty text has none."""
    @F.pandas_udf("binary")
    def ids(texts: pd.Series) -> pd.Series:
        bpe = _loaded(ranks)
        return pd.Series([bpe.encode(t or "") for t in texts], dtype=object)

    return ids(text)


def decode(ids: Column, ranks: bytes) -> Column:
    """The UTF-8 bytes of each encoded text."""
    @F.pandas_udf("binary")
    def texts(values: pd.Series) -> pd.Series:
        bpe = _loaded(ranks)
        return pd.Series([bpe.decode(v) for v in values], dtype=object)

    return texts(ids)
