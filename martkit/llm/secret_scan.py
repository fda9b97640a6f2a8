"""Secrets in texts: fixed rules, and random strings found by two Markov models.

Three rules find assigned values, cloud access keys and long hex strings. Other
secrets have no fixed shape but look random. Two character models, one of random
strings and one of ordinary words and identifiers, give each long token a
log-likelihood ratio; a token that is far likelier to be random is a secret too.

All work is done by column expressions on one row at a time, so a scan has no
shuffle and its cost follows the length of the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.native import WORD, let, sums_before

ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# A run of allowed characters is matched whole, so a minimum length inside the
# pattern finds the same runs as a later filter would.
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
RULES = ("assign", "access", "hex")
MIN_ASSIGNED = 8

RANDOM = "random"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
SMOOTHING = 0.5
# Mean log odds that a token's pairs must reach to count as random. Random strings
# of 20 characters stay above 1.5, identifiers in mixed case below 1.
MIN_LOG_ODDS = 1.2

_SPANS = "array<struct<start:bigint,kind_no:int,end:bigint,kind:string>>"


def _matches(text: Column, pattern: str, kind: str, keep=None) -> Column:
    """Spans of the leftmost non-overlapping matches. The pieces between the
    matches give the positions, in code points."""
    order = [*RULES, RANDOM].index(kind)

    def spans(found: Column) -> Column:
        gaps = F.split(text, pattern, -1)
        steps = F.zip_with(F.transform(gaps, F.length), F.transform(found, F.length),
                           lambda gap, hit: gap + F.coalesce(hit, F.lit(0)))
        return let(F.struct(F.transform(gaps, F.length).alias("gap"), sums_before(steps).alias("before")),
                   lambda at: F.transform(found, lambda hit, i: F.struct(
                       (at["before"][i] + at["gap"][i]).alias("start"), F.lit(order).alias("kind_no"),
                       (at["before"][i] + at["gap"][i] + F.length(hit)).alias("end"), F.lit(kind).alias("kind"))))

    def located(found: Column) -> Column:
        rows = spans(found)
        if keep is not None:
            rows = let(F.struct(rows.alias("span"), keep(found).alias("keep")),
                       lambda both: F.filter(both["span"], lambda _, i: both["keep"][i]))
        return F.when(F.size(found) > 0, rows.cast(_SPANS)).otherwise(F.array().cast(_SPANS))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), located)


def rule_spans(text: Column) -> Column:
    """Spans found by the fixed rules, by start and then by rule."""
    def long_enough(_: Column) -> Column:
        return F.transform(F.regexp_extract_all(text, F.lit(ASSIGNED), F.lit(1)),
                           lambda value: F.length(value) >= MIN_ASSIGNED)

    return F.sort_array(F.concat(
        _matches(text, ASSIGNED, "assign", long_enough),
        _matches(text, ACCESS_KEY, "access"),
        _matches(text, HEX, "hex")))


def labelled_samples(docs: DataFrame, documents: int = 200) -> DataFrame:
    """(token, random): a bounded training set.

    The ``documents`` lowest ids give ordinary tokens: their words, each joined to
    the next one as identifiers are. Digests of the same ids, written in the usual
    encodings, give random strings.
    """
    some = docs.select("doc_id", "text").where("text is not null").orderBy("doc_id", "text").limit(documents)
    draws = some.select(F.explode(F.sequence(F.lit(1), F.lit(10))).alias("draw"), "doc_id")
    digest = F.sha2(F.concat_ws(" ", "draw", "doc_id"), 256)
    encoded = F.base64(F.unhex(digest))
    random = draws.select(F.explode(F.array(
        digest, F.upper(digest), encoded, encoded, encoded, F.translate(encoded, "+/=", "-_"))).alias("token"))
    clean = F.regexp_replace(F.regexp_replace("text", ASSIGNED, " "), f"{ACCESS_KEY}|{HEX}", " ")
    separators = F.array(*map(F.lit, ["", "_", "-", "/", "="]))
    words = some.select(F.explode(let(F.regexp_extract_all(clean, F.lit(WORD), F.lit(0)), lambda w: F.transform(
        w, lambda word, i: F.concat(word, separators[i % 5], F.initcap(F.coalesce(F.get(w, i + 1), F.lit(""))))))).alias("token"))
    rules = some.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c * 40) for c in "-=_+/"])).alias("token"))
    ordinary = words.union(rules)
    return random.withColumn("random", F.lit(True)).union(ordinary.withColumn("random", F.lit(False)))


def _codes(token: Column) -> Column:
    """Each character's place in the alphabet, 0 for any other character."""
    return F.transform(F.array_remove(F.split(token, ""), ""), lambda c: F.instr(F.lit(ALPHABET), c))


def _pairs(token: Column) -> Column:
    """One number for each pair of neighbouring characters."""
    return let(_codes(token), lambda c: F.transform(
        F.slice(c, 2, F.greatest(F.size(c) - 1, F.lit(0))), lambda x, i: c[i] * (len(ALPHABET) + 1) + x))


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of each pair of neighbouring characters, random over
    ordinary, from labelled tokens (columns token, random).

    The result has one value for each pair of the alphabet's characters,
    whatever the number of samples, so the driver may hold it.
    """
    size = len(ALPHABET) + 1
    pairs = samples.select("random", F.explode(_pairs(F.col("token"))).alias("pair"))
    counts = pairs.groupBy("pair").agg(F.count_if("random").alias("r"), F.count_if(~F.col("random")).alias("o"))
    grid = samples.sparkSession.range(size * size).select(
        F.col("id").alias("pair"), F.floor(F.col("id") / size).alias("first"))
    filled = grid.join(counts, "pair", "left").fillna(0, ["r", "o"])
    firsts = filled.groupBy("first").agg(F.sum("r").alias("all_r"), F.sum("o").alias("all_o"))

    def log_share(n: str, of: str) -> Column:
        return F.log((F.col(n) + SMOOTHING) / (F.col(of) + SMOOTHING * size))

    ratios = filled.join(firsts, "first").select(
        "pair", (log_share("r", "all_r") - log_share("o", "all_o")).alias("ratio"))
    return [row["ratio"] for row in ratios.orderBy("pair").collect()]


def log_odds(token: Column, model: list[float]) -> Column:
    """How much likelier the token is as a random string: the natural logarithm of
    the likelihood ratio, for each pair of characters. NULL below two characters."""
    table = F.split(F.lit(" ".join(f"{x:.6g}" for x in model)), " ").cast("array<double>")
    return let(_pairs(token), lambda pairs: F.when(F.size(pairs) > 0, F.aggregate(
        pairs, F.lit(0.0), lambda acc, pair: acc + table[pair]) / F.size(pairs)))


def find_secrets(docs: DataFrame, model: list[float], text: str = "text") -> DataFrame:
    """``docs`` with two array columns of (start, kind_no, end, kind), positions in
    code points and ends exclusive: ``rule_spans`` from the fixed rules, and
    ``secret_spans``, those and the random-looking tokens that touch none of them.

    A NULL or empty text has no spans. Repeated rows give repeated results.
    Existing columns of these two names are replaced.
    """
    value = F.coalesce(F.col(text), F.lit(""))

    def looks_random(found: Column) -> Column:
        # A number alone is an ordinary identifier, however long it is.
        return F.transform(found, lambda token: token.rlike("[A-Za-z]") & (log_odds(token, model) >= MIN_LOG_ODDS))

    def apart(spans: Column, base: Column) -> Column:
        return F.filter(spans, lambda s: ~F.exists(base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))

    with_rules = docs.withColumn("rule_spans", rule_spans(value))
    return with_rules.withColumn("secret_spans", let(F.col("rule_spans"), lambda base: F.sort_array(F.concat(
        base, apart(_matches(value, CANDIDATE, RANDOM, looks_random), base)))))


def spans_text(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
