"""Find faults in stored conversations and repair them with the fewest changes.

Turns may be blank, repeated, cut off or given to the wrong speaker. ``turn_edits`` says
which edits mend a conversation at the least cost; this module applies it to tables in
which one conversation may hold a third of all rows. Turns are range-partitioned, so a
long conversation lies in many tasks, and are searched in chunks that start from guessed
costs. Passes over the chunks' costs go on until the guesses hold.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from martkit.llm import turn_edits
from martkit.llm.native import stored

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
CHUNK_BITS = 10
# After so many passes chunks grow, so that costs which never settle still need few passes.
_PASSES, _GROWTH, _LARGEST = 6, 4, 22

_FULL_NAMES = {"u": "user", "a": "assistant"}
_NUMBERS = ArrayType(IntegerType())
_EDITS = (StructType().add("edits", ArrayType(StringType())).add("roles", ArrayType(StringType())).add("cost", LongType()))


def ordered_turns(turns: DataFrame) -> DataFrame:
    """The turns (conv_id, turn, role, text), stored with ``place``, their order by
    conversation and turn. NULL turns come first, and equal ones stay in the table's
    order. A NULL role or text becomes one space."""
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("given")]
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"),
                        F.coalesce("text", F.lit(" ")).alias("text"), F.monotonically_increasing_id().alias("given"))
    # Ranges split a long conversation, and the numbers given in them rise with the ranges.
    return stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                  .withColumn("place", F.monotonically_increasing_id()).drop("given"), "chat-turns")


def with_faults(ordered: DataFrame) -> DataFrame:
    """``ordered`` turns with their first ``fault`` instead of their text: blank,
    duplicate (of an earlier turn's role and text), truncated, or NULL."""
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    looked = ordered.select("conv_id", "turn", "role", "place", last.alias("last"), F.sha2("text", 256).alias("text_id"))
    # A turn is joined to its own place, not to its text, so common texts are no hot keys.
    firsts = looked.where("last != ''").groupBy("conv_id", "role", "text_id").agg(F.min("place").alias("first"))
    fault = (F.when(F.col("last") == "", BLANK).when(F.col("first").isNull(), DUPLICATE)
             .when(~F.col("last").isin(".", "!", "?"), TRUNCATED))
    return stored(looked.join(firsts.select("first"), F.col("place") == F.col("first"), "left").select(
        "conv_id", "turn", "role", "place", fault.alias("fault")), "chat-faults")


def _chunks(turns: DataFrame, bits: int) -> DataFrame:
    """Runs of up to ``2 ** bits`` turns of a conversation, as strings of initials and of
    symbols (see ``turn_edits``), with the number of turns that have each fault."""
    initial = F.coalesce(F.nullif(F.regexp_extract("role", "^([sua])", 1), F.lit("")), F.lit("o"))
    symbol = (F.when(F.col("fault").isin(BLANK, DUPLICATE), turn_edits.GONE)
              .when(F.col("fault") == TRUNCATED, F.upper(initial)).otherwise(initial))
    rows = F.sort_array(F.collect_list(F.struct("place", initial.alias("initial"), symbol.alias("symbol"))))
    grouped = turns.groupBy("conv_id", F.shiftright("place", bits).alias("chunk")).agg(
        rows.alias("rows"), *[F.count_if(F.coalesce(F.col("fault") == fault, F.lit(False))).alias(fault)
                              for fault in (BLANK, DUPLICATE, TRUNCATED)])
    by_place = Window.partitionBy("conv_id").orderBy("chunk")
    seen = F.concat(F.coalesce(F.lag(F.element_at("rows", -1)["initial"]).over(by_place), F.lit("")),
                    F.array_join("rows.initial", ""))
    legal = F.regexp_count(seen, F.lit("(?=su|ua|au)"))
    return grouped.select(
        "conv_id", "chunk", F.col("rows")[0]["place"].alias("first"), F.array_join("rows.symbol", "").alias("symbols"),
        BLANK, DUPLICATE, TRUNCATED, (F.length(seen) - 1 - legal).cast("long").alias("illegal"),
        F.lead("chunk").over(by_place).isNull().alias("is_last"), F.lag("chunk").over(by_place).isNull().alias("is_first"))


@F.pandas_udf(_NUMBERS)
def _cost_vector(symbols: pd.Series, after: pd.Series) -> pd.Series:
    return pd.Series([turn_edits.cost_vector(s, tuple(map(int, a))) for s, a in zip(symbols, after)], dtype=object)


@F.pandas_udf(_NUMBERS)
def _corrected(symbols: pd.Series, guessed: pd.Series, after: pd.Series, before: pd.Series) -> pd.Series:
    return pd.Series([turn_edits.corrected_vector(s, *(tuple(map(int, v)) for v in vectors))
                      for s, *vectors in zip(symbols, guessed, after, before)], dtype=object)


def _with_costs(turns: DataFrame, bits: int) -> DataFrame:
    """The chunks with ``after``, the cost vector behind them but for a constant."""
    end = F.array(*map(F.lit, turn_edits.END))
    chunks = stored(_chunks(turns, bits).withColumn("after", end), "chat-chunks")
    # A chunk that is deleted as a whole changes no vector, and needs none.
    of_long = chunks.where(~(F.col("is_first") & F.col("is_last")) & (F.translate("symbols", turn_edits.GONE, "") != ""))
    number = F.row_number().over(Window.partitionBy("conv_id").orderBy("chunk"))
    now = stored(of_long.select("conv_id", "chunk", "symbols", number.alias("number"), "after",
                                _cost_vector("symbols", "after").alias("before")), "chat-costs")
    for done in count(1):
        follows = now.select(F.col("conv_id").alias("of"), (F.col("number") - 1).alias("at"), F.col("before").alias("true_after"))
        paired = now.join(follows, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("number") == F.col("at")), "left").drop("of", "at")
        wrong = F.coalesce(F.col("true_after") != F.col("after"), F.lit(False))
        if paired.where(wrong).isEmpty():
            break
        if done > _PASSES and bits < _LARGEST:
            return _with_costs(turns, bits + _GROWTH)
        now = stored(paired.select(
            "conv_id", "chunk", "symbols", "number", F.coalesce("true_after", "after").alias("after"),
            F.when(wrong, _corrected("symbols", "after", F.coalesce("true_after", "after"), "before")).otherwise(F.col("before")).alias("before")),
            "chat-costs")
    true = now.select(F.col("conv_id").alias("of"), F.col("chunk").alias("at"), F.col("after").alias("settled"))
    return chunks.join(true, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("chunk") == F.col("at")), "left").select(
        *[c for c in chunks.columns if c != "after"], F.coalesce("settled", "after").alias("after"))


@F.pandas_udf(StringType())
def _ends(symbols: pd.Series, after: pd.Series) -> pd.Series:
    """For each state in which a chunk may be entered, the number of that after it."""
    return pd.Series(["".join(str(turn_edits.STATES.index(turn_edits.trace(s, state, tuple(map(int, a)))[1]))
                              for state in turn_edits.STATES) for s, a in zip(symbols, after)])


@F.pandas_udf(_NUMBERS)
def _entered(ends: pd.Series) -> pd.Series:
    """The number of the state in which each chunk of a conversation is entered."""
    def walk(chunks) -> list[int]:
        states = [0]
        for chunk in chunks[:-1]:
            states.append(int(chunk[states[-1]]))
        return states

    return pd.Series(map(walk, ends), dtype=object)


@F.pandas_udf(_EDITS)
def _traced(symbols: pd.Series, after: pd.Series, entered: pd.Series, is_last: pd.Series) -> pd.DataFrame:
    def edits(symbols: str, after, entered: int, is_last: bool) -> tuple:
        state = turn_edits.STATES[entered]
        found, then, cost = turn_edits.trace(symbols, state, tuple(map(int, after)))
        roles = turn_edits.roles(found, symbols, state)
        if is_last:
            added = turn_edits.closing(then)
            found[-1] += "I" * len(added)
            roles[-1] += added
            cost += turn_edits.INSERT * len(added)
        return found, roles, cost

    return pd.DataFrame([edits(*row) for row in zip(symbols, after, entered, is_last)], columns=["edits", "roles", "cost"])


def find_edits(turns: DataFrame, chunk_bits: int = CHUNK_BITS) -> DataFrame:
    """The edits of every chunk of ``turns`` (as from ``with_faults``): for each turn
    ``edits`` and ``roles``, as from ``turn_edits``, and the chunk's cost and faults."""
    chunks = stored(_with_costs(turns, chunk_bits), "chat-settled")
    of_long = chunks.where(~(F.col("is_first") & F.col("is_last"))).select("conv_id", "chunk", _ends("symbols", "after").alias("ends"))
    # One short entry a chunk: all that a conversation's chunks must tell each other.
    walks = of_long.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("chunk", "ends"))).alias("chunks"))
    entered = walks.select(F.col("conv_id").alias("of"), "chunks.chunk", _entered("chunks.ends").alias("entered")).select(
        "of", F.explode(F.arrays_zip("chunk", "entered")).alias("at"))
    traced = chunks.join(entered, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("chunk") == F.col("at.chunk")), "left")
    return stored(traced.withColumn("found", _traced("symbols", "after", F.coalesce("at.entered", F.lit(0)), "is_last")).select(
        "conv_id", "chunk", "first", BLANK, DUPLICATE, TRUNCATED, "illegal", "found.*"), "chat-edits")


def _lines(roles: Column, role: Column, text: Column) -> Column:
    """``role:text`` of the turns that come of one turn, in order; NULL if none do."""
    def line(initial: Column) -> Column:
        small = F.lower(initial)
        name = F.when(small == "u", _FULL_NAMES["u"]).when(small == "a", _FULL_NAMES["a"])
        own = F.when(F.lower(F.left(role, F.lit(1))) == small, role).otherwise(name)
        return F.when(initial == small, F.concat(name, F.lit(":"))).otherwise(F.concat(own, F.lit(":"), text))

    return F.when(roles != "", F.array_join(F.transform(F.split(roles, ""), line), "\n"))


def repaired_lines(edits: DataFrame, texts: DataFrame) -> DataFrame:
    """(conv_id, place, lines): the repaired conversations, one row for each original
    turn that stays or has turns inserted next to it. ``lines`` holds them as role:text."""
    each = edits.select(F.col("first"), F.posexplode("roles").alias("i", "roles")).where("roles != ''").select(
        (F.col("first") + F.col("i")).alias("at"), "roles")
    return texts.join(each, F.col("place") == F.col("at")).select(
        "conv_id", "place", _lines(F.col("roles"), F.col("role"), F.col("text")).alias("lines"))


def joined_digests(lines: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's ``lines`` in order, joined by line breaks.

    A digest is made from front to end, so one task reads a whole conversation, but
    holds only one batch of it at a time.
    """
    schema = StructType([lines.schema["conv_id"], StructField("sha256", StringType())])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def table(ids: list, texts: list, kind: pa.DataType) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(texts, pa.string())], names=["conv_id", "sha256"])

        current, digest, kind = None, None, None
        for batch in batches:
            kind, ids, done = batch.schema[0].type, [], []
            for conv_id, text in zip(*(column.to_pylist() for column in batch.columns)):
                if digest is not None and conv_id == current:
                    digest.update(b"\n")
                else:
                    if digest is not None:
                        ids.append(current)
                        done.append(digest.hexdigest())
                    current, digest = conv_id, hashlib.sha256()
                digest.update(text.encode())
            yield table(ids, done, kind)
        if digest is not None:
            yield table([current], [digest.hexdigest()], kind)

    return (lines.repartition("conv_id").sortWithinPartitions("conv_id", "place")
            .select("conv_id", "lines").mapInArrow(digests, schema))


def repair_report(conversations: DataFrame, chunk_bits: int = CHUNK_BITS) -> DataFrame:
    """One row for each conversation of ``conversations`` (conv_id, turn, role, text):
    its faults, the cheapest edits that mend it, and a digest of the result.

    ``gaps`` counts the turn numbers missing between the least and the greatest;
    ``illegal`` the neighbours whose roles may not follow each other; ``audit`` holds the
    edits' initials in order. Rows without conv_id form one conversation. An empty table
    gives no rows.
    """
    texts = ordered_turns(conversations)
    turns = with_faults(texts)
    edits = find_edits(turns, chunk_bits)
    audits = edits.groupBy("conv_id").agg(
        *[F.sum(c).alias(c) for c in (BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")],
        F.array_join(F.flatten(F.sort_array(F.collect_list(F.struct("chunk", "edits")))["edits"]), "").alias("audit"))
    numbers = turns.select("conv_id", "turn").distinct().groupBy(F.col("conv_id").alias("numbered")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps"))
    digests = joined_digests(repaired_lines(edits, texts)).withColumnRenamed("conv_id", "of")
    return (audits.join(numbers, F.col("conv_id").eqNullSafe(F.col("numbered")))
            .join(digests, F.col("conv_id").eqNullSafe(F.col("of")), "left")
            .select("conv_id", "gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost", "audit",
                    F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))
