"""Drop lines and passages that recur across documents, whatever their variable fields hold.

Boilerplate such as notices, licences and repeated passages differs between documents only
in names, dates or numbers. As a log parser does, a tree of fixed depth sorts lines by
their number of words and their leading words. Most lines stand alone in their leaf and go
no further. In a leaf with different lines, the words at each place are counted: those that
are as common as the line's other words are fixed, all others variable, however many there
are. The fixed words are the line's template, if they make up half of it. So tables of
unlike numbers have no template, and lines that agree word for word always share one.

A passage may also be broken into short lines, or stand within longer ones. So
consecutive lines that recur together are added up, and runs of words that recur are
found apart from lines.

Counting documents for each key needs no comparison of texts with each other, and a
key that a third of all documents hold is counted in parts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from martkit.llm.native import stored
from martkit.llm.passages import PASSAGE, Words, changes, without

# Lines of a template recur in two documents if they make up a passage, alone or with
# their neighbours. Shorter ones agree by chance, so they need three documents, and
# this many words, counted once for each document.
MIN_DOCUMENTS = 3
MIN_WORDS = 150

# So many texts are hashed in one go: enough to keep the fixed cost low.
_PART = 100


class _Texts:
    """The words of several texts, with the text, the line and the word in it of each."""

    def __init__(self, texts: list[str]):
        encoded = [text.encode() for text in texts]
        self.words = Words(b"\n".join(encoded))
        begins = np.cumsum([0, *(len(text) + 1 for text in encoded[:-1])])
        self.first_word = np.searchsorted(self.words.start, begins)
        self.of_word = np.repeat(np.arange(len(texts)), np.diff(self.first_word, append=len(self.words.start)))
        self.of_line = self.of_word[self.words.first]
        self.first_line = np.searchsorted(self.of_line, np.arange(len(texts)))

    def passages(self) -> tuple[np.ndarray, np.ndarray]:
        """(word, anchor) of the passages that lie within one text."""
        anchor = self.words.anchors()
        word = np.flatnonzero(self.of_word[:len(anchor)] == self.of_word[len(self.of_word) - len(anchor):])
        return word, anchor[word]


def _rows_of(docs: DataFrame, kept: list[str], numbers: dict, of_texts: Callable[..., tuple]) -> DataFrame:
    """Rows for documents (the columns ``kept``, then text and what else ``of_texts``
    takes): ``of_texts`` gives the place of each row's document, and an array for each of
    ``numbers``."""
    schema = StructType([docs.schema[name] for name in kept])
    for name, kind in numbers.items():
        schema = schema.add(name, kind)
    types = [pa.int32() if isinstance(kind, IntegerType) else pa.int64() for kind in numbers.values()]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, _PART):
                batch = whole.slice(at, _PART)
                of, *arrays = of_texts(*(column.to_pylist() for column in batch.columns[len(kept):]))
                of = pa.array(of)
                yield pa.RecordBatch.from_arrays(
                    [*(column.take(of) for column in batch.columns[:len(kept)]), *(pa.array(v, t) for v, t in zip(arrays, types))],
                    names=[*kept, *numbers])

    return docs.mapInArrow(rows, schema)


def text_keys(texts: list[str]) -> tuple[np.ndarray, ...]:
    """(text, line, n_words, key, whole): the leaf and the whole of each line, counted among
    those with words, and the anchors of each text's passages, with line -1."""
    parts = _Texts(texts)
    leaf, whole = parts.words.lines
    word, anchor = parts.passages()
    in_text = parts.of_word[word]
    new = changes(anchor) | changes(in_text)
    none = np.zeros(new.sum(), np.int64)
    line = np.arange(len(leaf)) - parts.first_line[parts.of_line]
    return (np.concatenate([parts.of_line, in_text[new]]), np.concatenate([line, none - 1]),
            np.concatenate([parts.words.size, none]), np.concatenate([leaf, anchor[new]]), np.concatenate([whole, none]))


def _looked_up(docs: list[int], texts: list[str], anchors: list[list[int]], gone: list[list[int]],
               asked: list[list[int]]) -> tuple[np.ndarray, ...]:
    """(text, of, word, key): where the passages start that have one of the anchors, but for
    those within lines that are ``gone``, of a document; and a row for each word of the
    ``asked`` lines, of a whole line, with the line's size below zero as its word. One pair
    of columns for both keeps the many rows small."""
    parts = _Texts(texts)
    word, anchor = parts.passages()
    stays = np.ones(len(parts.words.size), bool)
    for first, lines in zip(parts.first_line, gone):
        stays[first + np.asarray(lines, int)] = False
    before = np.concatenate([[0], np.cumsum(np.repeat(stays, parts.words.size))])
    # Neighbours mostly share their anchor, so each run of them is looked up once.
    new = changes(anchor)
    common = np.isin(anchor[new], np.concatenate([np.asarray(a, np.int64) for a in anchors]))
    wanted = common[np.cumsum(new) - 1] & (before[word + PASSAGE] > before[word])
    word = word[wanted]
    text = parts.of_word[word]
    line, at_place = parts.words.words_at(np.concatenate([first + np.asarray(lines, int) for first, lines in zip(parts.first_line, asked)]))
    return (np.concatenate([text, parts.of_line[line]]), np.concatenate([np.asarray(docs, np.int64)[text], parts.words.lines[1][line]]),
            np.concatenate([word - parts.first_word[text], -parts.words.size[line]]), np.concatenate([parts.words.passage_keys(word), at_place]))


def _recurring_lines(members: DataFrame) -> DataFrame:
    """(doc, line): lines whose template recurs and stands in an earlier document or line."""
    by_document = members.groupBy("key", "doc").agg(F.min("line").alias("line"), F.max("n_words").alias("n_words"))
    templates = by_document.groupBy("key").agg(
        F.count("*").alias("documents"), F.min(F.struct("doc", "line")).alias("first"), F.max("n_words").alias("n_words"))
    n = F.col("n_words")
    alone = (n >= PASSAGE) | (F.col("documents") >= MIN_DOCUMENTS) & (F.col("documents") * n >= MIN_WORDS)
    recurring = stored(templates.where("documents > 1").select("key", "first", alone.alias("alone")), "templates")
    later = members.join(recurring, "key").where(F.struct("doc", "line") > F.col("first")).groupBy("doc", "line", "first").agg(
        F.max("n_words").alias("n_words"), F.max("alone").alias("alone"))
    # The others count with those that follow each other both here and in the document
    # where they stand first. Lines that go anyway join them but add no words.
    together = ["doc", "first.doc", F.col("line") - F.col("first.line")]
    place = F.col("line") - F.row_number().over(Window.partitionBy(*together).orderBy("line"))
    words = F.sum(F.when(F.col("alone"), 0).otherwise(n)).over(Window.partitionBy(*together, "run"))
    runs = later.withColumn("run", place).withColumn("words", words)
    return runs.where(F.col("alone") | (F.col("words") >= PASSAGE)).select("doc", "line")


def _templates(words: DataFrame) -> DataFrame:
    """(whole, template) of the lines whose words are given, ``size`` of them a line
    (whole, size, key), if at least half of them are fixed.

    A line's usual count is one that half of its words reach. Words that are half as common
    are fixed too, because a notice may have a few wordings.
    """
    common = words.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").hint("shuffle_hash")
    lines = words.join(common, "key").groupBy("whole").agg(
        F.sort_array(F.collect_list(F.struct("n", "key")), False).alias("words"), F.first("size").alias("size"))
    half = F.ceil(F.col("size") / 2).cast("int")
    usual = F.element_at("words", half)["n"]
    fixed = F.filter("words", lambda word: word["n"] * 2 >= usual)
    return lines.where(F.size("words") >= half).select("whole", F.xxhash64(F.sort_array(fixed["key"])).alias("template"))


def _recurring_passages(places: DataFrame) -> DataFrame:
    """(doc, word): those of the passages (doc, word, key) that stand in an earlier document."""
    # Stored, so that Spark can split the places of a very common passage when it joins them.
    firsts = stored(places.groupBy("key").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where(
        F.col("first") < F.col("last")).select("key", "first"), "first-passages")
    return places.join(firsts.hint("shuffle_hash"), "key").where(F.col("doc") > F.col("first")).select("doc", "word")


def recurring_parts(docs: DataFrame) -> DataFrame:
    """(at, lines, words): for each document (doc_id, text_hash), the lines to drop,
    counted among those with words, and the words where passages to drop start.

    The first line of a template and the first copy of a passage, in the table's order,
    always stay, so no content disappears.
    """
    texts = docs.where("text is not null").select("doc_id", F.hash("text").alias("text_hash"), "text")
    # One number stands for a document wherever keys are compared.
    numbered = texts.select(F.monotonically_increasing_id().alias("doc"), "doc_id", "text_hash", "text")
    keyed = stored(_rows_of(numbered, ["doc", "doc_id", "text_hash"], {
        "line": IntegerType(), "n_words": IntegerType(), "key": LongType(), "whole": LongType()}, text_keys), "template-keys")
    # Rows that share doc_id and text are cut alike, as the first of them is.
    names = stored(keyed.where("line = 0").groupBy("doc_id", "text_hash").agg(F.min("doc").alias("doc")).select(
        "doc", F.struct("doc_id", "text_hash").alias("at")), "template-documents")
    # Nearly all keys occur once, and only the others are looked at with their places. Joins
    # hash those few instead of sorting all rows. A leaf is mixed if it holds different lines.
    often = keyed.groupBy("key").agg(F.count("*").alias("n"), (F.min("whole") < F.max("whole")).alias("mixed")).where(
        "n > 1").select("key", "mixed").hint("shuffle_hash")
    members = stored(keyed.join(often, "key").select("doc", "line", "n_words", "key", "whole", "mixed"), "template-members")
    of_lines = members.where("line >= 0")
    equal = stored(_recurring_lines(of_lines.select("doc", "line", "n_words", F.col("whole").alias("key"))).distinct(), "recurring-lines")

    # One line of each wording is looked at word by word. Two long lines that differ are
    # not worth it: what they share is found as passages.
    wordings = stored(of_lines.where("mixed").groupBy("key", "whole").agg(
        F.min(F.struct("doc", "line")).alias("place"), F.first("n_words").alias("n_words")), "wordings")
    several = wordings.groupBy("key").agg(F.count("*").alias("n"))
    chosen = wordings.join(several, "key").where((F.col("n") >= MIN_DOCUMENTS) | (F.col("n") > 1) & (F.col("n_words") < PASSAGE))
    asked = [members.where("line < 0").select("doc", F.col("key").alias("anchor")), equal.select("doc", F.col("line").alias("gone")),
             chosen.select("place.doc", F.col("place.line").alias("asked"))]
    wanted = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), asked).groupBy("doc").agg(
        *[F.collect_set(c).alias(c) for c in ("anchor", "gone", "asked")]).where("size(anchor) + size(asked) > 0")
    same = F.col("doc_id").eqNullSafe(F.col("at.doc_id")) & (F.col("text_hash") == F.col("at.text_hash"))
    found = stored(_rows_of(texts.join(wanted.join(names, "doc"), same).select("doc", "text", "anchor", "gone", "asked"), [], {
        "of": LongType(), "word": IntegerType(), "key": LongType()}, _looked_up), "template-words")
    # Stored, so that Spark can split the rows of a very common line when it joins them.
    templates = stored(_templates(found.where("word < 0").select(F.col("of").alias("whole"), (-F.col("word")).alias("size"), "key")), "line-templates")
    alike = of_lines.join(templates, "whole")
    lines = equal.union(_recurring_lines(alike.select("doc", "line", "n_words", F.col("template").alias("key"))))
    passages = _recurring_passages(found.where("word >= 0").select(F.col("of").alias("doc"), "word", "key"))
    return lines.unionByName(passages, allowMissingColumns=True).groupBy("doc").agg(
        F.collect_set("line").alias("lines"), F.collect_set("word").alias("words")).join(names, "doc").select("at", "lines", "words")


def _cut(text: Column, lines: Column, words: Column) -> Column:
    @F.pandas_udf("text string, dropped int")
    def cut(texts: pd.Series, lines: pd.Series, words: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(None, 0) if text is None else without(text, np.asarray(a, int), np.asarray(b, int))
                             for text, a, b in zip(texts, lines, words)], columns=["text", "dropped"])

    return cut(text, lines, words)


def drop_recurring_lines(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text and any other columns) without recurring lines and
    passages, plus ``n_dropped``, the number of lines dropped. A line that holds more
    than a recurring passage stays without it. An existing column of that name is
    replaced. NULL and empty texts stay as they are; a text may become empty. Rows
    that share doc_id and text are cut alike, and none loses its text to the others.
    """
    parts = stored(recurring_parts(docs.select("doc_id", "text")), "recurring-parts")
    rows = docs.select(F.struct("*").alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("at.doc_id")) & (F.hash("row.text") == F.col("at.text_hash"))
    touched = F.col("lines").isNotNull()
    found = rows.join(parts, same, "left").withColumn("cut", _cut(F.when(touched, F.col("row.text")), F.col("lines"), F.col("words")))
    others = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("text", "n_dropped")]
    return found.select(*others, F.when(touched, F.col("cut.text")).otherwise(F.col("row.text")).alias("text"),
                        F.coalesce("cut.dropped", F.lit(0)).alias("n_dropped"))
