"""Near-duplicate vectors by counting collisions of one-dimensional projections.

Vectors close to each other stay close on every line they are projected on. For each
of many random lines the projections are sorted, and every vector counts the others
that fall into a window around it. A pair that collides on enough lines is verified
by its cosine. Window and count are set so that a pair just at the limit is found
with a chosen probability.

Counting needs all vectors of a group together, so groups are cut into chunks and
each pair of chunks is one bounded task. A label is one group until it has very many
vectors. Then the vectors at either end of further lines form its groups: close
vectors share an end of some line with the same chosen probability, whatever the data.
The ends get shorter as a label grows, so each vector meets about as many others as
before, and the work grows almost in proportion to the label.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.components import connected_components
from martkit.llm.native import stored

MIN_COSINE = 0.93
RECALL = 0.999
LINES = 32
CHUNK = 2000
# A label with more chunks than this is parted by the ends of lines.
WHOLE_CHUNKS = 10
# Beyond so many lines (labels of some million vectors) the ends don't get shorter.
MOST_LINES = 8192
SEED = 7


def calibrate(min_cosine: float, lines: int, recall: float) -> tuple[float, int]:
    """Half the window's width, and the collisions that a pair of that cosine reaches
    with the probability ``recall``."""
    distance = math.sqrt(2 - 2 * min_cosine)
    hit = math.erf(1 / math.sqrt(2))  # the chance to differ by at most one standard deviation
    tail, count = 0.0, lines + 1
    while tail < recall:
        count -= 1
        tail += math.comb(lines, count) * hit ** count * (1 - hit) ** (lines - count)
    return distance, count


def close_pairs(a: np.ndarray, b: np.ndarray, min_cosine: float, lines: int = LINES, recall: float = RECALL) -> np.ndarray:
    """A matrix that is true where unit vectors of ``a`` and ``b`` were found to reach the cosine."""
    half, needed = calibrate(min_cosine, lines, recall)
    directions = np.random.default_rng(SEED).standard_normal((a.shape[1], lines))
    on_a, on_b = a @ directions, b @ directions
    counts = np.zeros((len(a), len(b)), np.uint8)
    for line in range(lines):
        order = np.argsort(on_b[:, line])
        ranked = on_b[order, line]
        first = np.searchsorted(ranked, on_a[:, line] - half, "left").tolist()
        last = np.searchsorted(ranked, on_a[:, line] + half, "right").tolist()
        for row, low, high in zip(counts, first, last):
            row[order[low:high]] += 1
    rows, columns = np.nonzero(counts >= needed)
    close = np.zeros(counts.shape, bool)
    for i in range(0, len(rows), 1 << 16):
        r, c = rows[i:i + (1 << 16)], columns[i:i + (1 << 16)]
        close[r, c] = np.einsum("ij,ij->i", a[r], b[c]) >= min_cosine
    return close


def end_lines(level: int, min_cosine: float, recall: float) -> tuple[float, int]:
    """Where the ends of lines begin, and the number of lines on which a pair of that cosine
    shares an end with the probability ``recall``, for labels of WHOLE_CHUNKS * 2 ** level chunks.

    An end holds half a chunk of evenly spread vectors. A pair's projections on a random
    line are normal with the pair's cosine as correlation, so no data lowers the recall.
    """
    x = np.linspace(0, 9, 9001)
    beyond = np.array([math.erfc(v / math.sqrt(2)) / 2 for v in x])
    density = np.exp(-x * x / 2) / math.sqrt(2 * math.pi)
    spread = math.sqrt(1 - min_cosine ** 2)
    start = int(np.searchsorted(-beyond, -0.5 / (WHOLE_CHUNKS * 2 ** level)))
    while True:
        also = np.array([math.erfc((x[start] - min_cosine * v) / spread / math.sqrt(2)) / 2 for v in x[start:]])
        shared = 2 * float((density[start:] * also).sum() * (x[1] - x[0]))
        lines = math.ceil(math.log(1 - recall) / math.log1p(-shared))
        if lines <= MOST_LINES or start == 0:
            return float(x[start]), lines
        start = max(0, start - 50)


def line_ends(unit: np.ndarray, level: int, min_cosine: float, recall: float = RECALL) -> list[np.ndarray]:
    """The ends that each unit vector lies in, two for each line."""
    start, lines = end_lines(level, min_cosine, recall)
    directions = np.random.default_rng([SEED, level]).standard_normal((unit.shape[1], lines))
    found = []
    for i in range(0, len(unit), 1000):
        on_lines = unit[i:i + 1000] @ directions
        found += [np.flatnonzero(row) for row in np.concatenate([on_lines > start, on_lines < -start], axis=1)]
    return found


def _unit(embeddings: pd.Series) -> np.ndarray:
    unit = np.stack(embeddings.to_numpy()).astype(np.float64)
    unit /= np.abs(unit).max(1, keepdims=True)
    return unit / np.linalg.norm(unit, axis=1, keepdims=True)


def _bits_before(groups: pd.Series, group: int) -> np.ndarray:
    """For each vector, one bit for each of its groups with a smaller number than ``group``."""
    member = np.zeros((len(groups), -(-group // 64) * 64), bool)
    for row, numbers in zip(member, groups):
        row[numbers[numbers < group]] = True
    return np.packbits(member, axis=1).view(np.uint64)


def _met_first(close: np.ndarray, before_a: np.ndarray, before_b: np.ndarray) -> np.ndarray:
    """``close`` without the pairs that an earlier group holds too."""
    rows, columns = np.nonzero(close)
    first = np.zeros(close.shape, bool)
    for i in range(0, len(rows), 1 << 13):
        r, c = rows[i:i + (1 << 13)], columns[i:i + (1 << 13)]
        first[r, c] = ~(before_a[r] & before_b[c]).any(1)
    return first


def _roots(close: np.ndarray, ids_a: np.ndarray, ids_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id each vector reaches through the links of two chunks."""
    root_a, root_b = ids_a.copy(), ids_b.copy()
    largest = np.iinfo(np.int64).max
    while True:
        new_a = np.minimum(root_a, np.where(close, root_b, largest).min(1, initial=largest))
        new_b = np.minimum(root_b, np.where(close, new_a[:, None], largest).min(0, initial=largest))
        if (new_a == root_a).all() and (new_b == root_b).all():
            return root_a, root_b
        root_a, root_b = new_a, new_b


def near_duplicates(vectors: DataFrame, min_cosine: float = MIN_COSINE, exact: bool = False) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id,
    embedding, label).

    Vectors link when their labels are equal, their lengths too, and their cosine
    reaches ``min_cosine``. A NULL label and a vector that is NULL, empty, zero or
    holds a NULL or non-finite number link with nothing. Equal vectors are compared
    once and counted in full. Rows that share a vec_id are judged each by its own vector.
    component_id is the smallest vec_id that links reach; the row that bears it is kept.

    ``exact`` compares all pairs of a label instead, so that no link can be missed; the
    work then grows with the square of a label's distinct vectors.
    """
    infinite = float("inf")
    usable = (F.col("label").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinite))
              & F.exists("embedding", lambda x: x != 0))
    rows = vectors.select("vec_id", "label", "embedding", F.coalesce(usable, F.lit(False)).alias("usable"))
    distinct = stored(rows.where("usable").groupBy("label", "embedding").agg(
        F.min("vec_id").alias("first"), F.count("*").alias("copies")).withColumn("node", F.monotonically_increasing_id()), "vectors-distinct")

    @F.pandas_udf("array<int>")
    def groups_of(embedding: pd.Series, level: pd.Series) -> pd.Series:
        found = pd.Series([[0]] * len(level), index=level.index, dtype=object)
        for (depth, _), part in embedding[level >= 0].groupby([level, embedding.map(len)]):
            found[part.index] = pd.Series(line_ends(_unit(part), int(depth), min_cosine), index=part.index, dtype=object)
        return found

    kind = ["label", "width"]
    sized = distinct.withColumn("width", F.size("embedding"))
    # -1 for labels that are one group, else how often they double the largest of those.
    doubled = F.floor(F.log2(F.count("*") / (CHUNK * WHOLE_CHUNKS))).cast("int")
    levels = sized.groupBy(*kind).agg((F.lit(-1) if exact else F.greatest(doubled, F.lit(-1))).alias("level"))
    # Stored, because a second computation could round a vector at the edge of an end differently.
    placed = stored(sized.join(levels, kind).withColumn("groups", groups_of("embedding", "level")), "vectors-groups")
    members = placed.select(*kind, "node", "copies", "embedding", "groups", F.explode("groups").alias("group"))
    chunks = members.groupBy(*kind, "group").agg(F.ceil(F.count("*") / CHUNK).alias("chunks"))
    chunked = members.join(chunks, [*kind, "group"]).withColumn("chunk", F.pmod(F.xxhash64("node"), "chunks"))
    paired = chunked.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1))).select(
        *kind, "group", F.least("chunk", "other").alias("one"), F.greatest("chunk", "other").alias("two"),
        "chunk", "node", "copies", "embedding", "groups")

    def compare(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        _, _, group, one, two = key
        unit, ids, copies = _unit(part["embedding"]), part["node"].to_numpy(), part["copies"].to_numpy()
        a = (part["chunk"] == one).to_numpy()
        b = a if one == two else ~a
        close = unit[a] @ unit[b].T >= min_cosine if exact else close_pairs(unit[a], unit[b], min_cosine)
        if one == two:
            np.fill_diagonal(close, False)
            close |= close.T
        root_a, root_b = _roots(close, ids[a], ids[b])
        if group:
            before = _bits_before(part["groups"], group)
            counted = _met_first(close, before[a], before[b])
        else:
            counted = close
        found = [pd.DataFrame({"node": ids[a], "links": counted @ copies[b], "root": np.minimum(root_a, ids[a])})]
        if one != two:
            found.append(pd.DataFrame({"node": ids[b], "links": counted.T @ copies[a], "root": root_b}))
        result = pd.concat(found)
        return result[(result["links"] > 0) | (result["root"] != result["node"])]

    found = stored(paired.groupBy(*kind, "group", "one", "two").applyInPandas(compare, "node long, links long, root long"), "vectors-links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    parts = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "member")
    linked = distinct.join(links, "node", "left").join(parts, F.col("node") == F.col("member"), "left").withColumn(
        "component", F.coalesce("component", "node"))
    smallest = linked.groupBy("component").agg(F.min("first").alias("component_id"))
    homes = linked.join(smallest, "component").select(
        F.col("label").alias("of_label"), F.col("embedding").alias("of_embedding"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    same = F.col("usable") & (F.col("label") == F.col("of_label")) & (F.col("embedding") == F.col("of_embedding"))
    return rows.join(homes, same, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")).withColumn("kept", F.col("vec_id") == F.col("component_id"))
