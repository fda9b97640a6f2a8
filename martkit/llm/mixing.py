"""Mix sources in target proportions into shards of training text.

Documents are put in a fixed random order by a hash and cut into blocks of about
``block_words`` words. Each source owes the mix a number of blocks, its quota. A
tree splits the quotas over the output shards: at every node the blocks that go
left are drawn as from an urn, without replacement (a multivariate hypergeometric
draw), until each leaf holds one shard's exact quotas. A shard then takes its
blocks from each source's order, disjoint from all others, and shuffles them.

Only counts of blocks pass through the tree. Documents are never sorted as a
whole, and a source with a third of all rows is just more blocks.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.llm.native import let, stored, total, word_count

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_COPIES = 2


def source_targets(sized: DataFrame) -> DataFrame:
    """(source, source_size, target, rank): the words each source gives to the mix.

    Sources by code point, NULL last, weigh 5, 2, 1 and so on, and share 1.5 times
    all words. No source gives more than twice its words; what it cannot give is
    shared out by weight again. So each target is the lesser of twice the source's
    words and its weight times one common level, found from running sums over the
    sources in the order in which they reach their limit.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    weighted = (sources.withColumn("rank", F.row_number().over(by_name) - 1)
                .withColumn("weight", F.array(*map(F.lit, WEIGHTS))[F.col("rank") % len(WEIGHTS)])
                .withColumn("full_at", MOST_COPIES * F.col("source_size") / F.col("weight")))
    order = Window.orderBy("full_at", "rank")
    given_before = F.coalesce(F.sum(MOST_COPIES * F.col("source_size")).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weight_left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = (SHARE * F.sum("source_size").over(everything) - given_before) / weight_left
    levelled = weighted.withColumn("level", level)
    common = F.min_by(F.when(F.col("level") <= F.col("full_at"), F.col("level")),
                      F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "rank"))).over(everything)
    return levelled.withColumn("common", common).select(
        "source", "source_size", "rank",
        F.least(F.col("weight") * F.col("common"), (MOST_COPIES * F.col("source_size")).cast("double")).alias("target"))


def _draw(marked: Column, urn: Column, taken: Column, uniform: Column) -> Column:
    """How many of ``taken`` blocks drawn from ``urn`` are among the ``marked`` ones:
    a hypergeometric number, by inversion over all counts within ten standard
    deviations of the mean (the rest has a probability below 1e-20)."""
    mean = taken * marked / F.greatest(urn, F.lit(1))
    spread = F.sqrt(mean * (1 - marked / F.greatest(urn, F.lit(1)))) * 10 + 2
    low = F.greatest(F.lit(0), taken - (urn - marked), F.floor(mean - spread)).cast("long")
    high = F.least(marked, taken, F.ceil(mean + spread)).cast("long")

    def next_weight(weight: Column, k: Column) -> Column:
        return weight * (marked - k) * (taken - k) / ((k + 1.0) * (urn - marked - taken + k + 1.0))

    def pick(counts: Column) -> Column:
        sums = F.aggregate(counts, F.struct(F.lit(1.0).alias("w"), F.lit(0.0).alias("sum")),
                           lambda a, k: F.struct(next_weight(a["w"], k).alias("w"), (a["sum"] + a["w"]).alias("sum")))
        return let(sums["sum"] * uniform, lambda goal: F.aggregate(
            counts, F.struct(F.lit(1.0).alias("w"), F.lit(0.0).alias("sum"), low.alias("k")),
            lambda a, k: F.struct(next_weight(a["w"], k).alias("w"), (a["sum"] + a["w"]).alias("sum"),
                                  F.when(a["sum"] <= goal, k).otherwise(a["k"]).alias("k")))["k"])

    return let(F.sequence(low, high), pick)


def split_quotas(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """(shard, quotas): ``quotas``, one row with an array of block counts by source,
    split into ``shards`` rows that add up to it, of equal total size within one."""
    nodes = quotas.select(F.lit(0).cast("long").alias("shard"), F.lit(shards).cast("long").alias("width"), "quotas")
    for _ in range(math.ceil(math.log2(shards)) if shards > 1 else 0):
        half = F.ceil(F.col("width") / 2)
        blocks = total(F.col("quotas"))
        start = F.struct(blocks.alias("urn"), F.round(blocks * half / F.col("width")).cast("long").alias("open"),
                         F.expr("cast(array() as array<bigint>)").alias("left"))

        def give(state: Column, quota: Column) -> Column:
            hashed = F.xxhash64(F.lit(seed), F.col("shard"), F.col("width"), F.size(state["left"]))
            uniform = (F.shiftrightunsigned(hashed, 11) + 0.5) / float(2 ** 53)
            return let(_draw(quota, state["urn"], state["open"], uniform), lambda k: F.struct(
                (state["urn"] - quota).alias("urn"), (state["open"] - k).alias("open"),
                F.array_append(state["left"], k).alias("left")))

        left = F.aggregate("quotas", start, give, lambda state: state["left"])
        split = let(left, lambda got: F.array(
            F.struct(F.col("shard"), half.alias("width"), got.alias("quotas")),
            F.struct((F.col("shard") + half).alias("shard"), (F.col("width") - half).alias("width"),
                     F.zip_with("quotas", got, lambda q, k: q - k).alias("quotas"))))
        whole = F.array(F.struct("shard", "width", "quotas"))
        nodes = nodes.select(F.explode(F.when(F.col("width") > 1, split).otherwise(whole)).alias("node")).select("node.*")
    return nodes.select("shard", "quotas")


@dataclass(frozen=True)
class Plan:
    """Which documents each shard takes, in tables with a row for each source or block."""

    seed: int
    sources: DataFrame
    homes: DataFrame
    cuts: DataFrame

    def apply(self, docs: DataFrame) -> DataFrame:
        """``docs`` (doc_id, source and any other columns) plus source_size, target and
        ``shards``, as in ``place``. Columns of these names are replaced."""
        own = [c for c in docs.columns if c not in ("source_size", "target", "shards")]
        rows = _in_blocks(docs.select("doc_id", "source", F.struct(*own).alias("row")), self.sources, self.seed)
        taken = F.filter("homes", lambda h: F.col("cut_round").isNull() | (h["round"] < F.col("cut_round"))
                         | F.coalesce(F.struct("mix_key", "doc_id") <= F.col("last"), F.lit(False)))
        return (rows.join(self.homes, ["rank", "block"], "left").join(self.cuts, ["rank", "block"], "left")
                .select("row.*", "source_size", "target", F.coalesce(taken["shard"], F.expr("cast(array() as array<bigint>)")).alias("shards")))


def _in_blocks(rows: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """``rows`` with their source's part of the plan and their own block of it."""
    of_source = sources.withColumnRenamed("source", "of_source")
    return (rows.join(of_source, F.col("source").eqNullSafe(F.col("of_source")), "left").drop("of_source")
            .withColumn("mix_key", F.xxhash64(F.lit(seed), F.col("doc_id"))).withColumn("block", F.pmod("mix_key", "blocks")))


def place(sized: DataFrame, **options) -> DataFrame:
    """``sized`` (doc_id, source, size and any other columns; pass a stored table)
    plus source_size, target and ``shards``: the shards that take the document, up
    to two, in an array that is empty for a document left out. ``options`` as for
    ``draw_plan``."""
    return draw_plan(sized.select("doc_id", "source", "size"), **options).apply(sized)


def draw_plan(sized: DataFrame, block_words: int = 100_000, shard_words: int = 2_000_000, seed: int = 0) -> Plan:
    """Plan the mix of ``sized`` (doc_id, source, size; pass a stored table).

    Each source's chosen words differ from its target by less than one document.
    The result depends only on the rows and the seed. Rows that share a doc_id and
    a source are taken or left together.
    """
    targets = stored(source_targets(sized), "mix-targets")
    facts = targets.agg(F.sum("target")).first()
    shards = max(1, round((facts[0] or 0) / shard_words))

    plans = targets.select(
        "source", "source_size", "target", "rank",
        F.greatest(F.lit(1), F.round(F.col("source_size") / block_words)).cast("long").alias("blocks"),
        F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long").alias("full"))
    rows = _in_blocks(sized, plans, seed)

    # Words by block, and how far each source's last, partial round reaches.
    blocks = stored(rows.groupBy("rank", "block").agg(
        F.sum("size").alias("words"), *[F.first(c).alias(c) for c in ("blocks", "full", "target", "source_size")]), "mix-blocks")
    before = F.sum("words").over(Window.partitionBy("rank").orderBy("block")) - F.col("words")
    room = F.col("target") - F.col("full") * F.col("source_size") - before
    # A block is drawn once in each full round, and once more while there is room.
    reached = stored(blocks.withColumn("room", room).withColumn(
        "rounds", F.col("full") + F.when(F.col("room") > 0.5, 1).otherwise(0)), "mix-rounds")

    # The block in which a source's target falls is cut between two documents.
    cut_blocks = reached.where("room > 0.5 and room < words").select(
        F.col("rank").alias("of_rank"), F.col("block").alias("of_block"), "room")
    inside = rows.select("rank", "block", "full", "mix_key", "doc_id", "size").join(
        cut_blocks, (F.col("rank") == F.col("of_rank")) & (F.col("block") == F.col("of_block")))
    upto = F.sum("size").over(Window.partitionBy("rank", "block").orderBy("mix_key", "doc_id"))
    cuts = stored(inside.withColumn("upto", upto).groupBy("rank", "block").agg(
        F.max(F.when(F.col("upto") - F.col("size") / 2 <= F.col("room"), F.struct("mix_key", "doc_id"))).alias("last"),
        (F.first("full") + 1).alias("cut_round")), "mix-cuts")

    # Number each source's draws, share them out by quota, and see where blocks went.
    draws = (reached.where("rounds > 0").select("rank", "block", F.explode(F.sequence(F.lit(1), F.col("rounds"))).alias("round"))
             .withColumn("draw", F.row_number().over(Window.partitionBy("rank").orderBy("round", "block")).cast("long")))
    counts = reached.groupBy("rank").agg(F.sum("rounds").alias("n"))
    quotas = targets.join(counts, "rank", "left").agg(
        F.sort_array(F.collect_list(F.struct("rank", F.coalesce("n", F.lit(0)).cast("long").alias("n"))))["n"].alias("quotas"))
    leaves = split_quotas(stored(quotas, "mix-quotas"), shards, seed).select("shard", F.posexplode("quotas").alias("rank", "n"))
    drawn_by = (leaves.withColumn("upto", F.sum("n").over(Window.partitionBy("rank").orderBy("shard"))).where("n > 0")
                .select("rank", "shard", F.explode(F.sequence(F.col("upto") - F.col("n") + 1, F.col("upto"))).alias("draw")))
    homes = stored(draws.join(drawn_by, ["rank", "draw"]).groupBy("rank", "block").agg(
        F.sort_array(F.collect_list(F.struct("round", "shard"))).alias("homes")), "mix-homes")

    return Plan(seed, plans, homes, cuts)


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: the rows of ``docs`` (doc_id, source, text and any others),
    repeated where a source is drawn more than once, shard by shard and shuffled
    within each shard. ``options`` as for
    ``draw_plan``."""
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sized")
    # The texts are read again here, not stored with their sizes.
    rows = draw_plan(sized, **options).apply(docs.select("doc_id", "source", F.struct("*").alias("row")))
    placed = rows.select("row", "doc_id", F.posexplode("shards").alias("copy", "shard"))
    return (placed.withColumn("order", F.xxhash64("shard", "copy", "doc_id"))
            .repartition("shard").sortWithinPartitions("shard", "order").select("row.*"))
