"""Quality rules with thresholds that adapt to each language and source.

Fixed cut-offs suit one kind of text and fail another. Here each document is
measured, every group of language and source gets a quantile sketch of each
measure, and a document is rejected when a measure lies far outside its group.

The sketch counts values in logarithmic buckets, so a quantile is known to within
a fixed relative error, sketches merge by adding counts, and the result does not
depend on how the rows are split. Groups too small to judge use the sketch of
their language, or of the whole corpus, which are merged from the same counts.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.llm.native import WORD, let, stored, total

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MIN_WORDS = 50

# Share of a text that each measure describes, and the least distance above the
# group's median at which a value can count as an outlier. The distances keep
# ordinary variation when nearly all of a group's documents have the same value.
MEASURES = {
    "symbols": ("n_symbols / n_words", 0.25),
    "repeats": ("n_repeat_words / n_words", 0.30),
    "capitals": ("n_capitals / word_chars", 0.30),
    "word_length": ("word_chars / n_words", 5.0),
}
SPREADS = 4.0
MIN_GROUP = 200
CORPUS_LEVEL = 2  # after a source and its language

_LEAST = 1e-3
_GROWTH = 1.04


def _repeat_words(words: Column) -> Column:
    """Words covered by 3-word windows that occur at least twice. Windows are
    compared by a 64-bit hash; most texts have no repeats and stop there."""
    def covered(keys: Column) -> Column:
        ordered = F.sort_array(F.transform(keys, lambda k, i: F.struct(k.alias("k"), i.alias("i"))))
        places = let(ordered, lambda o: F.sort_array(F.filter(F.transform(o, lambda e, i: F.when(
            (e["k"] == F.get(o, i - 1)["k"]) | (e["k"] == F.get(o, i + 1)["k"]), e["i"])), lambda p: p.isNotNull())))
        return let(places, lambda ps: total(F.transform(
            ps, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(ps, i + 1) - p, F.lit(3))).cast("long"))))

    windows = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
                          lambda w, i: F.xxhash64(w, words[i + 1], words[i + 2]))
    return let(windows, lambda k: F.when(F.size(F.array_distinct(k)) < F.size(k), covered(k)).otherwise(F.lit(0).cast("long")))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and
    n_capitals. A NULL text counts as empty. Existing columns of these names are
    replaced."""
    value = F.coalesce(F.col(text), F.lit(""))

    def without(characters: str) -> Column:
        return F.length(F.translate(value, characters, ""))

    lines = F.filter(F.split(value, "\n", -1), lambda line: line.rlike(WORD))
    of_words = let(F.regexp_extract_all(value, F.lit(WORD), F.lit(0)), lambda w: F.struct(
        F.size(w).alias("n"), _repeat_words(w).alias("repeats")))
    return docs.withColumns({
        "n_words": of_words, "word_chars": without(SPACES).cast("long"),
        "n_symbols": (F.length(value) - without(SYMBOLS)).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_capitals": (F.length(value) - without(CAPITALS)).cast("long"),
    }).withColumn("n_repeat_words", F.col("n_words.repeats")).withColumn("n_words", F.col("n_words.n").cast("long"))


def fails_fixed_rules() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _bucket(value: Column) -> Column:
    return F.when(value <= _LEAST, 0).otherwise(F.ceil(F.log(value / _LEAST) / F.log(F.lit(_GROWTH)))).cast("int")


def _bucket_value(bucket: Column) -> Column:
    return F.when(bucket == 0, 0.0).otherwise(_LEAST * F.pow(F.lit(_GROWTH), bucket - 0.5))


def _levels(lang: Column, source: Column) -> Column:
    """A group's own key, its language's key and the key of the whole corpus."""
    none = F.lit(None).cast("string")
    return F.explode(F.array(*[F.struct(F.lit(level).alias("level"), a.alias("lang"), b.alias("source"))
                               for level, (a, b) in enumerate([(lang, source), (lang, none), (none, none)])]))


def thresholds(measured: DataFrame) -> DataFrame:
    """(lang, source, limits): the highest value of each measure a group allows.

    Documents that fail the fixed rules do not count. A group with fewer than
    MIN_GROUP others takes its limits from its language, then from all documents,
    however few. Without any such document there are no limits (NULL).
    """
    each = F.array(*[F.struct(F.lit(name).alias("measure"), _bucket(F.expr(share)).alias("bucket"))
                     for name, (share, _) in MEASURES.items()])
    sketch = (measured.where(~fails_fixed_rules()).select("lang", "source", F.explode(each).alias("m"))
              .groupBy("lang", "source", "m.measure", "m.bucket").agg(F.count("*").alias("n")))
    merged = (sketch.select(_levels(F.col("lang"), F.col("source")).alias("key"), "measure", "bucket", "n")
              .groupBy("key", "measure", "bucket").agg(F.sum("n").alias("n")))
    group = Window.partitionBy("key", "measure")
    ranked = merged.withColumns({"upto": F.sum("n").over(group.orderBy("bucket")), "all": F.sum("n").over(group)})

    def quantile(q: float) -> Column:
        return _bucket_value(F.min(F.when(F.col("upto") >= q * F.col("all"), F.col("bucket"))))

    found = ranked.groupBy("key", "measure").agg(
        quantile(0.5).alias("mid"), quantile(0.75).alias("high"), F.max("all").alias("documents"))
    least = reduce(lambda rest, m: F.when(F.col("measure") == m[0], m[1][1]).otherwise(rest), MEASURES.items(), F.lit(None))
    limited = found.withColumn("limit", F.col("mid") + F.greatest(least, SPREADS * (F.col("high") - F.col("mid"))))
    limits = limited.where((F.col("documents") >= MIN_GROUP) | (F.col("key.level") == CORPUS_LEVEL)).groupBy("key").agg(
        *[F.max(F.when(F.col("measure") == name, F.col("limit"))).alias(name) for name in MEASURES])

    groups = measured.select("lang", "source").distinct()
    candidates = groups.withColumn("wanted", _levels(F.col("lang"), F.col("source")))
    same = reduce(and_, [F.col(f"wanted.{k}").eqNullSafe(F.col(f"key.{k}")) for k in ("level", "lang", "source")])
    return candidates.join(limits, same, "left").groupBy("lang", "source").agg(
        F.min_by(F.when(F.col("key").isNotNull(), F.struct(*MEASURES)),
                 F.when(F.col("key").isNotNull(), F.col("wanted.level"))).alias("limits"))


def judge(measured: DataFrame) -> DataFrame:
    """``measured`` (see ``measure``; with lang and source) plus base_failed and kept.

    ``measured`` is read twice, so pass a stored table. The table of limits has one
    row for each language and source; Spark broadcasts it when its stored size
    allows that, and otherwise splits the rows of a hot source between tasks.
    """
    limits = stored(thresholds(measured), "quality-limits")
    shares = F.struct(*[F.expr(share).alias(name) for name, (share, _) in MEASURES.items()])
    # The row stays apart, so its other columns may have any name.
    rows = measured.select(F.struct(*[c for c in measured.columns if c not in ("base_failed", "kept")]).alias("row"),
                           F.when(~fails_fixed_rules(), shares).alias("shares"), fails_fixed_rules().alias("base_failed"))
    joined = rows.join(limits, F.col("row.lang").eqNullSafe(F.col("lang")) & F.col("row.source").eqNullSafe(F.col("source")), "left")
    outlier = reduce(or_, [F.coalesce(F.col(f"shares.{name}") > F.col(f"limits.{name}"), F.lit(False)) for name in MEASURES])
    return joined.select("row.*", "base_failed", F.when(F.col("base_failed"), False).otherwise(~outlier).alias("kept"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents (lang, source, text and any other columns) that pass, unchanged."""
    row = docs.select(F.struct("*").alias("row"), "lang", "source", "text")
    measured = stored(measure(row).drop("text"), "quality-measured")
    return judge(measured).where("kept").select("row.*")
