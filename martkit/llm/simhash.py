"""Near-duplicate texts by SimHash fingerprints and Golay-code keys.

Two fingerprints of 64 bits are linked when they differ in at most three bits. To
find such pairs without comparing all, each fingerprint is cut into three segments
and every segment is decoded with the binary Golay code, which gives each 23-bit
word the index of its nearest codeword. Two words that differ in one bit share a
codeword if one of them also offers the indices reached by flipping any single
bit, which are six at most.

Three differing bits leave one of two cases. Either a segment is equal and another
differs in at most one bit, or all three segments differ in exactly one. Keys of
both kinds are joined and every pair found is verified, so no link is missed.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations, permutations, product

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.components import connected_components
from martkit.llm.native import stored

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42

_SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width
_GENERATOR = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_PART = 1 << 16


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles; 0 without words."""
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for first in range(0, count, _PART):
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle_words]), SEED) if count > 1
                  else xxhash.xxh64_intdigest(b" ".join(words), SEED) for i in range(first, min(count, first + _PART))]
        as_bytes = np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(as_bytes, axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """``text_fingerprint`` as a column of longs."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


def _remainder(words: np.ndarray) -> np.ndarray:
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= np.where((rest >> bit) & 1, _GENERATOR << (bit - 11), 0)
    return rest


@lru_cache(maxsize=1)
def _corrections() -> np.ndarray:
    """For each remainder, the only pattern of up to three wrong bits that leaves it."""
    patterns = np.array([sum(1 << i for i in bits) for n in range(4) for bits in combinations(range(23), n)])
    table = np.zeros(1 << 11, np.int64)
    table[_remainder(patterns)] = patterns
    return table


def codeword(words: np.ndarray) -> np.ndarray:
    """Index of the Golay codeword nearest to each 23-bit word."""
    return (words ^ _corrections()[_remainder(words)]) >> 11


def _segment_keys(prints: np.ndarray) -> tuple[list, list, list]:
    """By segment: its bits, its codeword, and the codewords within one bit of it."""
    exact, own, near = [], [], []
    for first, width in _SEGMENTS:
        bits = ((prints.view(np.uint64) >> np.uint64(first)) & np.uint64((1 << width) - 1)).astype(np.int64)
        exact.append(bits)
        own.append(codeword(bits))
        flipped = np.stack([own[-1], *[codeword(bits ^ (1 << i)) for i in range(width)]], axis=1)
        near.append([set(row) for row in flipped.tolist()])
    return exact, own, near


def stored_keys(prints: np.ndarray) -> list[list[int]]:
    """The keys under which each fingerprint is found by those within three bits."""
    exact, own, near = _segment_keys(prints)
    pairs = [((kind << 24 | exact[a]) << 12) | own[b] for kind, (a, b) in enumerate(permutations(range(3), 2), start=1)]
    tail = (own[1] << 12 | own[2]).tolist()
    return [[*equal, *(code << 24 | rest for code in codes)]
            for equal, codes, rest in zip(np.stack(pairs, axis=1).tolist(), near[0], tail)]


def lookup_keys(prints: np.ndarray) -> list[list[int]]:
    """The keys under which each fingerprint finds those within three bits."""
    exact, own, near = _segment_keys(prints)
    found = [[own0 << 24 | b << 12 | c for b, c in product(near1, near2)]
             for own0, near1, near2 in zip(own[0].tolist(), near[1], near[2])]
    for kind, (a, b) in enumerate(permutations(range(3), 2), start=1):
        for keys, head, codes in zip(found, ((kind << 24 | exact[a]) << 12).tolist(), near[b]):
            keys.extend(head | code for code in codes)
    return found


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b): distinct fingerprints (column fingerprint) that differ in at most
    ``max_bits`` bits, which must not exceed three."""
    if max_bits > 3:
        raise ValueError("the keys find pairs that differ in up to three bits")
    # A table of fingerprints is small for its rows, so few tasks would read it.
    prints = prints.repartition("fingerprint")

    def keyed(name: str, keys_of) -> DataFrame:
        keys = F.pandas_udf(lambda values: pd.Series(keys_of(values.to_numpy())), "array<long>")
        return prints.select(F.col("fingerprint").alias(name), F.explode(keys("fingerprint")).alias("key"))

    # Spark takes the keys for as small as the fingerprints they are made from and would
    # send all of them through the driver; a merge join leaves them on the executors.
    store, look_up = keyed("a", stored_keys).hint("merge"), keyed("b", lookup_keys)
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return store.join(look_up, (store["key"] == look_up["key"]) & (F.col("a") != F.col("b")) & close).select("a", "b")


def _groups(prints: DataFrame, max_bits: int) -> DataFrame:
    """(fingerprint, group) for distinct fingerprints: the smallest one that links reach."""
    parts = connected_components(link_fingerprints(prints, max_bits))
    return prints.join(parts, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("group"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    Documents are in one component when a chain of links joins them; component_id is
    the smallest doc_id in it, NULL if it has none. Texts without words, NULL included,
    have fingerprint 0 and link like any other. Copies share a fingerprint and are
    compared once.
    """
    prints = stored(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")), "simhash")
    firsts = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "simhash-distinct")
    groups = stored(firsts.join(_groups(firsts.select("fingerprint"), max_bits), "fingerprint"), "simhash-groups")
    ids = groups.groupBy("group").agg(F.min("first").alias("component_id"))
    homes = groups.join(ids, "group").select(F.col("fingerprint").alias("of_print"), "component_id")
    return prints.join(homes, F.col("fingerprint") == F.col("of_print"), "left").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents (doc_id, text and any other columns) without near-duplicates: of
    each component one row stays, unchanged. It is the one with the smallest doc_id;
    rows without doc_id come last, and a hash of the text decides between equal ids."""
    prints = stored(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), fingerprint(F.col("text")).alias("fingerprint"))
                    .groupBy("fingerprint", "doc_id", "text_hash").agg(F.count("*").alias("copies")), "simhash")
    distinct = stored(prints.select("fingerprint").distinct(), "simhash-distinct")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash", "copies")
    first = stored(prints.join(_groups(distinct, MAX_BITS), "fingerprint").groupBy("group").agg(F.min(order).alias("first"))
                   .select("first"), "simhash-first")

    def rows(firsts: DataFrame) -> DataFrame:
        same = F.col("row.doc_id").eqNullSafe(F.col("first.doc_id")) & (F.xxhash64("row.text") == F.col("first.text_hash"))
        return docs.select(F.struct("*").alias("row")).join(firsts, same, "left_semi").select("row.*")

    # Nearly every document is the first of its group, so their list grows with the
    # documents and must not pass through the driver either.
    repeated = first.where("first.copies > 1")
    if repeated.isEmpty():
        return rows(first.hint("merge"))
    # Whole rows that occur more than once are few; only they are dealt out again.
    return rows(first.where("first.copies = 1").hint("merge")).unionByName(rows(repeated).dropDuplicates(["doc_id", "text"]))
