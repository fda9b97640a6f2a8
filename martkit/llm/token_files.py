"""Token ids in files of word-aligned Simple-8b codes.

A 64-bit word holds as many ids as fit: four bits name a selector, which says how
many ids follow and how wide each is. Ids too wide for any selector are escaped to
a list behind the words. Ids are packed in blocks, and a table of offsets in front
lets a reader decode any block alone, all of its words at once.

The files are written and read by Spark as rows that carry the packed bytes, so
they can lie in any store Spark reaches, and a lost task leaves no partial file.
Documents follow in ascending doc_id, each with an end mark.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TOKENIZER = "word_bpe_49k.json"
END_ID = 2

# Ids in a word and bits of each, by selector.
SELECTORS = [(60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20),
             (2, 30), (1, 60)]
ESCAPE = 15
BLOCK_IDS = 1 << 14
GROUP_IDS = 1 << 17

_SCHEMA = "part int, number int, ids_before long, n_ids long, doc_ids array<long>, lengths array<long>, packed binary"
_REMEMBERED = 1_000_000


def pack_block(ids: np.ndarray) -> bytes:
    """Simple-8b words of up to 2^60 wide ids, then the escaped ids as they are."""
    values = ids.astype(np.uint64)
    wide = values >> np.uint64(60) != 0
    narrow = np.concatenate([np.where(wide, np.uint64(0), values), np.zeros(60, np.uint64)])
    # The least width that holds each id; no selector holds an escaped one.
    bits = np.zeros(len(narrow), np.uint8)
    for _, width in reversed(SELECTORS):
        bits[narrow < np.uint64(1 << width)] = width
    bits[:len(values)][wide] = 61
    choice = np.full(len(values), ESCAPE, np.uint8)
    widest, reach = bits.copy(), 1
    for selector in range(len(SELECTORS) - 1, -1, -1):
        count, width = SELECTORS[selector]
        while reach < count:
            step = min(reach, count - reach)
            widest[:-step] = np.maximum(widest[:-step], widest[step:])
            reach += step
        choice[widest[:len(values)] <= width] = selector
    steps = np.array([c for c, _ in SELECTORS] + [0, 1], np.uint8)[choice].tolist()
    starts, at = [], 0
    while at < len(steps):
        starts.append(at)
        at += steps[at]
    first = np.array(starts, np.int64)
    chosen = choice[first]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for selector in np.unique(chosen[chosen != ESCAPE]):
        count, width = SELECTORS[selector]
        rows = np.flatnonzero(chosen == selector)
        for i in range(count):
            words[rows] |= narrow[first[rows] + i] << np.uint64(i * width)
    return words.astype("<u8").tobytes() + values[wide].astype("<u8").tobytes()


def unpack_block(data: bytes, n_ids: int) -> np.ndarray:
    """The ids that ``pack_block`` was given."""
    words = np.frombuffer(data, "<u8")
    counts = np.array([c for c, _ in SELECTORS] + [0, 1], np.int64)[(words >> np.uint64(60)).astype(np.int64)]
    used = int(np.searchsorted(np.cumsum(counts), n_ids)) + 1 if n_ids else 0
    escaped, words = words[used:], words[:used]
    selectors, first = words >> np.uint64(60), np.cumsum(counts[:used]) - counts[:used]
    ids = np.zeros(n_ids + 60, np.uint64)
    for selector in np.unique(selectors):
        rows = selectors == selector
        if selector == ESCAPE:
            ids[first[rows]] = escaped
            continue
        count, width = SELECTORS[int(selector)]
        for i in range(count):
            ids[first[rows] + i] = (words[rows] >> np.uint64(i * width)) & np.uint64((1 << width) - 1)
    return ids[:n_ids]


def pack(ids: np.ndarray) -> bytes:
    """Blocks of ids behind a table of their offsets in bytes."""
    blocks = [pack_block(ids[i:i + BLOCK_IDS]) for i in range(0, len(ids), BLOCK_IDS)]
    ends = np.cumsum([0, *map(len, blocks)]).astype("<u4")
    return np.array([len(blocks)], "<u4").tobytes() + ends.tobytes() + b"".join(blocks)


def unpack(packed: bytes, n_ids: int, first: int = 0, last: int | None = None) -> np.ndarray:
    """Ids ``first`` to ``last`` (exclusive) of a packed group; other blocks stay packed."""
    last = n_ids if last is None else last
    count = int(np.frombuffer(packed, "<u4", 1)[0])
    ends = np.frombuffer(packed, "<u4", count + 1, 4).astype(np.int64) + 4 * (count + 2)
    wanted = range(first // BLOCK_IDS, min(count, -(-last // BLOCK_IDS)))
    parts = [unpack_block(packed[ends[b]:ends[b + 1]], min(BLOCK_IDS, n_ids - b * BLOCK_IDS)) for b in wanted]
    ids = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
    return ids[first - wanted.start * BLOCK_IDS:last - wanted.start * BLOCK_IDS]


def _is_plain(word: str) -> bool:
    """Whether a word has Latin-1 letters alone. Some others come apart into a letter and
    an accent when the tokenizer lowers or composes them, and the accent joins marks."""
    return word.isalpha() and (word.isascii() or max(word) <= "\xff")


def _stem(word: str) -> tuple[str, str]:
    """A plain word without the marks behind it, in lower case if it is ASCII, and those
    marks. The tokenizer cuts marks from letters and ignores case."""
    stem = word.rstrip(punctuation)
    if not _is_plain(stem):
        return word, ""
    return (stem.lower() if stem.isascii() else stem), word[len(stem):]


class WordEncoder:
    """Encodes texts with a tokenizer that never joins characters across spaces, so
    each distinct word is encoded once and remembered.

    It must also ignore case and keep runs of letters whole, as word-level BPE does:
    then a word of plain letters is a single piece, which goes to the tokenizer's
    model at once. Other words take all of the tokenizer's steps.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.known: dict[str, bytes] = {}
        # What the model sees for each Latin letter.
        letters = filter(str.isalpha, map(chr, range(256)))
        self.letters = {ord(c): self._pieces(c)[0][0] for c in letters}

    def _pieces(self, text: str) -> list[tuple[str, tuple[int, int]]]:
        return self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(text))

    def _learn(self, words: list[str]) -> None:
        stems = {word: _stem(word) for word in words if word not in self.known}
        others = []
        for part in dict.fromkeys(part for pair in stems.values() for part in pair):
            if part in self.known:
                continue
            if _is_plain(part):
                piece = part if part.isascii() and part.islower() else part.translate(self.letters)
                self.known[part] = array("I", [token.id for token in self.model.tokenize(piece)]).tobytes()
            else:
                others.append(part)
        for part, result in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self.known[part] = array("I", result.ids).tobytes()
        for word, (stem, mark) in stems.items():
            self.known[word] = self.known[stem] + self.known[mark]

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        words = text.replace("\n", " ").split(" ")
        found = list(map(self.known.get, words))
        if None in found:
            if len(self.known) > _REMEMBERED:
                self.known.clear()
            self._learn(words)
            found = list(map(self.known.get, words))
        return b"".join(found)


_LOADED: dict[int, WordEncoder] = {}


def _loaded(tokenizer_json: str) -> WordEncoder:
    """One encoder for each tokenizer and worker process, kept from task to task."""
    key = hash(tokenizer_json)
    if key not in _LOADED:
        _LOADED[key] = WordEncoder(tokenizer_json)
    return _LOADED[key]


def tokenizer_text(path: str | None = None) -> str:
    """A tokenizer file's content, by default that in the folder TOKENIZER_DIR. The
    driver reads it and sends it along, so executors need no copy."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        return file.read()


def write_tokens(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = END_ID) -> None:
    """Encode ``docs`` (doc_id, text) and write their ids to ``path``, which must not exist.

    NULL and empty texts hold only the end mark. A NULL doc_id comes first; rows that
    share a doc_id follow each other in the order of their texts.
    """
    end = np.array([end_id], "<u4").tobytes()

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _loaded(tokenizer_json)
        part, number, before = TaskContext.get().partitionId(), 0, 0
        doc_ids, texts, held = [], [], 0

        def group() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), "<u4")
            columns = [[part], [number], [before], [len(ids)], [doc_ids], [[len(t) // 4 for t in texts]], [pack(ids)]]
            types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            names = [column.split()[0] for column in _SCHEMA.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                doc_ids.append(doc_id)
                texts.append(encoder.encode(text.as_py() or "") + end)
                held += len(texts[-1]) // 4
                if held >= GROUP_IDS:
                    yield group()
                    number, before = number + 1, before + held
                    doc_ids, texts, held = [], [], 0
        if texts:
            yield group()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(groups, _SCHEMA).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) for each document in the files: ``start`` counts
    the ids of all documents before it, ``ids`` are little-endian unsigned 32-bit
    integers with the end mark."""
    groups = spark.read.schema(_SCHEMA).parquet(path)
    # One row for each file, so the table stays as small as the list of files.
    parts = groups.groupBy("part").agg(F.sum("n_ids").alias("ids"))
    before = F.sum("ids").over(Window.orderBy("part")) - F.col("ids")
    placed = groups.join(F.broadcast(parts.select("part", before.alias("part_start"))), "part").select(
        (F.col("part_start") + F.col("ids_before")).alias("start"), "n_ids", "doc_ids", "lengths", "packed")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, n_ids, doc_ids, lengths, packed = (batch.column(i)[row].as_py() for i in range(5))
                data = unpack(packed, n_ids).astype("<u4").tobytes()
                ends = np.cumsum([0, *lengths])
                yield pa.RecordBatch.from_arrays([
                    pa.array(doc_ids, pa.int64()), pa.array(start + ends[:-1], pa.int64()), pa.array(lengths, pa.int64()),
                    pa.array([data[4 * a:4 * b] for a, b in zip(ends, ends[1:])], pa.binary()),
                ], ["doc_id", "start", "n_tokens", "ids"])

    return placed.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")
