"""Find the listed text that is nearest to a misspelt one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Texts are near if their distance is at most the longer one's length divided by this.
NEAR = 5


def _piece(text: Column, width: int, at: Column, place: Column) -> Column:
    return F.struct(place.cast("int").alias("place"), F.substring(text, at + 1, F.lit(width)).alias("piece"))


def _listed_pieces(text: Column) -> Column:
    """A text cut from its start into pieces of equal width. There are always more
    pieces than edits that a near text may have, so one piece at least is unchanged."""
    def cut(width: int) -> Column:
        return F.transform(F.sequence(F.lit(0), F.floor(F.length(text) / width).cast("int") - 1),
                           lambda i: _piece(text, width, i * width, i))

    return F.when(F.length(text) >= 12, cut(3)).when(F.length(text) >= 2, cut(2)).otherwise(
        F.array(F.struct(F.lit(0).alias("place"), text.alias("piece"))))


def _possible_pieces(text: Column) -> Column:
    """Every piece that a near listed text may share with ``text``, at the places where
    it may stand there: edits before a piece move it by their number at most."""
    reach = F.floor(F.length(text) / (NEAR - 1)).cast("int")

    def all_of(width: int) -> Column:
        return F.flatten(F.transform(F.sequence(F.lit(0), F.length(text) - width), lambda at: F.transform(
            F.sequence(F.ceil(F.greatest(F.lit(0), at - reach) / width).cast("int"), F.ceil((at + reach) / width).cast("int")),
            lambda place: _piece(text, width, at, place))))

    length = F.length(text)
    return (F.when(length >= 14, all_of(3)).when(length >= 10, F.concat(all_of(3), all_of(2))).when(length >= 2, all_of(2))
            .otherwise(F.array(F.struct(F.lit(0).alias("place"), text.alias("piece")))))


def nearest(texts: DataFrame, listed: DataFrame) -> DataFrame:
    """(text, code, distance) for the rows of ``texts`` (text) that have a near name in
    ``listed`` (code, name).

    The distance is the number of characters to insert, delete or replace. It may be a
    fifth of the longer text at most. Of equally near names the one with the smallest code
    is taken. Only texts that share a piece at about the same place are compared, which
    misses no near name. NULL texts, names and codes match nothing.
    """
    asked = texts.select("text").where("text is not null").distinct()
    names = listed.select("code", "name").where("code is not null and name is not null").distinct()
    shared = (asked.select("text", F.explode(_possible_pieces(F.col("text"))).alias("at"))
              .join(names.select("code", "name", F.explode(_listed_pieces(F.col("name"))).alias("at")), "at")
              .select("text", "code", "name").distinct())
    measured = shared.withColumn("distance", F.levenshtein("text", "name")).where(
        F.col("distance") * NEAR <= F.greatest(F.length("text"), F.length("name")))
    return measured.groupBy("text").agg(F.min(F.struct("distance", "code")).alias("best")).select(
        "text", "best.code", "best.distance")
