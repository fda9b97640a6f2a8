"""Rules, filters and mixing on small made-up documents."""

import base64
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from martkit.llm import line_templates, mixing, quality, secret_scan, simhash
from martkit.llm.native import WORD, sums_before
from martkit.llm.passages import Words, without

DOCS = "doc_id long, lang string, source string, text string"
PROSE = ("morning light fell over quiet hills while two farmers walked slowly towards the old stone bridge and talked "
         "about rain seed prices their children a lost dog new fences winter stores and the long road that leads down to "
         "market where people from every village meet once each week to trade news bread cloth tools").split()


def prose(seed: int, words: int = 60) -> str:
    return " ".join(random.Random(seed).choices(PROSE, k=words))


def test_sums_before_handles_empty_and_long_arrays(spark):
    rows = spark.createDataFrame([([],), ([5],), (list(range(1000)),)], "v array<bigint>")
    got = [r[0] for r in rows.select(sums_before(F.col("v"))).collect()]
    assert got == [[], [0], [i * (i - 1) // 2 for i in range(1000)]]


@pytest.fixture(scope="module")
def secret_model(spark):
    rows = [(i, "en", "a", prose(i, 300)) for i in range(60)]
    return secret_scan.train(secret_scan.labelled_samples(spark.createDataFrame(rows, DOCS)))


def test_rule_spans_equal_a_plain_scan(spark, secret_model):
    # Made-up credentials.
    texts = ['x API_key: "abcdefgh1" token=short secret = \'0123456789abcdef0123456789abcdef0\'', "é🙂 AKIA0123456789AB AKIAX",
             "password: token: abcdefgh12", "a" * 40, "", None, "deadbeef" * 4 + " passwd='aaaaaaaa.bbb'"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("rule_spans", F.lit(1))
    got = {r["doc_id"]: r["s"] for r in secret_scan.find_secrets(docs, secret_model).select(
        "doc_id", secret_scan.spans_text(F.col("rule_spans")).alias("s")).collect()}
    assigned = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    for doc_id, text in enumerate(texts):
        text = text or ""
        spans = [(m.start(), 0, m.end(), "assign") for m in assigned.finditer(text) if len(m[1]) >= 8]
        spans += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        spans += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        assert got[doc_id] == ",".join(f"{k}:{a}:{b}" for a, _, b, k in sorted(spans))


def test_model_tells_held_out_random_strings_from_identifiers(spark, secret_model):
    rng = random.Random(8)  # made-up keys and names
    drawn = {base64.b64encode(rng.randbytes(30)).decode() for _ in range(100)} | {rng.randbytes(20).hex().upper() for _ in range(100)}
    ordinary = {rng.choice(["", "_", "-", "/"]).join(rng.choices(PROSE, k=6)) for _ in range(200)} | {"-" * 30, "=" * 50}
    rows = spark.createDataFrame([(t,) for t in drawn | ordinary], "text string")
    found = {r["text"] for r in secret_scan.find_secrets(rows, secret_model).where("size(secret_spans) > 0").collect()}
    assert len(found & drawn) >= 0.97 * len(drawn) and len(found & ordinary) <= 0.03 * len(ordinary)
    assert secret_scan.find_secrets(rows.limit(0), secret_model).count() == 0


def test_quality_measures_equal_a_plain_count(spark):
    texts = ["a b c a b c a", "x | y\n\nsame line\nsame line\n \n", "", None, " \tone\x0btwo ", "w1 w2 " * 30 + "é&é"]
    rows = quality.measure(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")).collect()
    for r in rows:
        text = r["text"] or ""
        words = re.findall(WORD, text)
        grams = Counter(zip(words, words[1:], words[2:]))
        covered = {j for i, g in enumerate(zip(words, words[1:], words[2:])) if grams[g] > 1 for j in (i, i + 1, i + 2)}
        lines = [line for line in text.split("\n") if re.search(WORD, line)]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered))


def test_quality_limits_follow_the_group_and_keep_clean_texts(spark):
    clean = [(i, "en", "news" if i % 3 else None, prose(i, 80)) for i in range(700)]
    junk = [(1000 + i, "en", "news", prose(i, 80).replace(" ", "### ")) for i in range(30)]
    code = [(2000 + i, "en", "code", prose(i, 80).replace(" ", "& ")) for i in range(300)]
    docs = spark.createDataFrame([*clean, *junk, *code, (5000, None, None, None)], DOCS).withColumn("n_words", F.lit("kept as it is"))
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns and {r["n_words"] for r in kept.collect()} == {"kept as it is"}
    ids = {r["doc_id"] for r in kept.collect()}
    # Symbols are normal in one source and junk in the other.
    assert ids == {r[0] for r in clean} | {r[0] for r in code}
    assert quality.keep_good(docs.limit(0)).count() == 0


def test_keys_join_all_fingerprints_within_three_bits():
    import numpy as np

    rng = np.random.default_rng(3)
    a = rng.integers(-2 ** 63, 2 ** 63 - 1, 400)
    b = a.copy().view(np.uint64)
    for i in range(len(b)):
        for bit in rng.choice(64, i % 4, replace=False):
            b[i] ^= np.uint64(1) << np.uint64(bit)
    stored, looked_up = simhash.stored_keys(a), simhash.lookup_keys(b.view(np.int64))
    assert all(set(x) & set(y) for x, y in zip(stored, looked_up))


def test_fingerprint_keys_stay_on_the_executors(spark):
    links = simhash.link_fingerprints(spark.createDataFrame([(1,), (3,), (1 << 40,)], "fingerprint long"))
    assert "Broadcast" not in links._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, links.distinct().collect())) == [(1, 3), (1, 1 << 40), (3, 1), (3, 1 << 40), (1 << 40, 1), (1 << 40, 3)]


def test_list_of_kept_documents_stays_on_the_executors(spark):
    docs = spark.createDataFrame([(i, f"text number {i} of five {i * i}") for i in range(5)], "doc_id long, text string")
    kept = simhash.drop_near_duplicates(docs)
    assert "Broadcast" not in kept._jdf.queryExecution().executedPlan().toString()
    assert kept.count() == 5


def test_near_duplicates_equal_brute_force(spark):
    base = prose(1, 400)
    texts = [base, base, base.replace("hills", "hill", 1), base + " end", prose(9, 300), "", None, " ", "two words", "TWO  words"]
    docs = spark.createDataFrame([(i + 3, t) for i, t in enumerate(texts)] + [(3, base)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i: simhash.text_fingerprint(t) for i, t in docs.collect()}
    component = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            component[i] = min(component[j] for j in prints if ((prints[i] ^ prints[j]) & (2 ** 64 - 1)).bit_count() <= 3)
    assert {i: (r["fingerprint"], r["component_id"]) for i, r in got.items()} == {i: (prints[i], component[i]) for i in prints}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
    assert {r["doc_id"] for r in simhash.drop_near_duplicates(docs).collect()} == set(component.values())


def test_recurring_lines_go_but_for_the_first(spark):
    passage = " ".join(f"{w}x{i}" for i, w in enumerate(PROSE[:55])).translate(str.maketrans("0123456789", "abcdefghij"))
    notice = [f"this page was last edited by {name} on day {n} please see all the terms" for n, name in enumerate(
        ["anna", "bert", "carla", "dora", "emil", "fritz", "gerd", "hanna", "ida", "jan", "karl", "lena"])]
    rows = [(i, f"{prose(i + 20, 20)}\n{passage}\n{notice[i]}\n\nend") for i in range(12)]
    docs = spark.createDataFrame([*rows, (50, None), (51, ""), (52, prose(99))], "doc_id long, text string").withColumn("drop", F.lit(1))
    got = {r["doc_id"]: r["text"] for r in line_templates.drop_recurring_lines(docs).collect()}
    assert got[0] == rows[0][1] and got[50] is None and got[51] == "" and got[52] == prose(99)
    assert all(got[i] == f"{prose(i + 20, 20)}\n\nend" for i in range(1, 12))
    assert line_templates.drop_recurring_lines(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays_without_or_with_repeated_ids(spark):
    a, b, c, d = (prose(i, 300) for i in range(4))
    rows = [(None, a), (None, b), (None, b), (7, c), (7, c), (7, d), (None, d), (8, c)]
    got = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(None, a), (None, b), (7, c), (7, d)], key=str)


def test_small_corpora_have_limits_too(spark):
    rows = [(i, "en", "news", prose(i, 80)) for i in range(60)]
    junk = [(100 + i, "en", "news", prose(i, 80).replace(" ", "### ")) for i in range(3)]  # made up
    kept = quality.keep_good(spark.createDataFrame([*rows, *junk], DOCS))
    assert {r["doc_id"] for r in kept.collect()} == {r[0] for r in rows}


def words_apart(seed: int, count: int) -> list[str]:
    """Made-up words that no other seed gives."""
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=9)) for _ in range(count)]


def test_passages_in_two_documents_go_whatever_their_line_breaks(spark):
    passage, own = words_apart(0, 60), [" ".join(words_apart(i, 20)) for i in range(1, 9)]

    def broken(width: int) -> str:
        return "\n".join(" ".join(passage[i:i + width]) for i in range(0, 60, width))

    named = [" ".join(words_apart(50 + i, 12)) for i in range(5)]
    letters = [[line.replace(line.split()[5], name) for line in named] for name in ("anna", "bert")]
    texts = [f"{own[0]}\n{broken(60)}", f"{own[1]}\n{broken(60)}\nend", f"{own[2]}\n{broken(12)}\n", f"{own[3]} {broken(60)} {own[4]}",
             "\n".join([own[5], *letters[0]]), "\n".join([own[6], *letters[1]]), " ".join(passage[:50]), f"{own[7]}\n{letters[0][0]}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: (r["text"], r["n_dropped"]) for r in line_templates.drop_recurring_lines(docs).collect()}
    assert got == {0: (texts[0], 0), 1: (f"{own[1]}\nend", 1), 2: (f"{own[2]}\n", 5), 3: (f"{own[3]} {own[4]}", 0),
                   4: (texts[4], 0), 5: (own[6], 5), 6: (texts[6], 0), 7: (texts[7], 0)}


def test_only_lines_that_lose_words_change():
    none = np.zeros(0, int)
    assert without("a  b\n\n c\nd e \n\nf", np.array([1]), none) == ("a  b\n\nd e \n\nf", 1)
    words = words_apart(5, 60)
    text = f"x  y\n{' '.join(words)}\n\n z"
    assert without(text, none, np.array([2])) == (f"x  y\n{' '.join(words[51:])}\n\n z", 0)
    assert without("", none, none) == ("", 0)


def test_leading_words_with_digits_count_alike():
    leaf = Words("x1 y\n2é y\nx: y\nx/ y".encode()).lines[0]
    assert leaf[0] == leaf[1] and len(set(leaf)) == 3


def test_words_know_their_lines_whatever_their_length():
    long = "a" * 300
    words = Words(f"\n\nx y \n \t\n{long}\nx {long}\n".encode())
    assert words.first.tolist() == [0, 2, 3] and words.size.tolist() == [2, 1, 2]
    assert words.hash[0] == words.hash[3] and words.hash[2] == words.hash[4] != words.hash[0]
    assert Words(b"x y").hash.tolist() == words.hash[:2].tolist()
    assert len(Words(b"\n \n").first) == 0


def kept(spark, texts: list[str]) -> list[str]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r["text"] for r in sorted(line_templates.drop_recurring_lines(docs).collect(), key=lambda r: r["doc_id"])]


def test_tables_of_unlike_numbers_stay(spark):
    rng = random.Random(4)  # made-up figures
    one_line = [" ".join(str(rng.randint(100, 99999)) for _ in range(60)) for _ in range(2)]
    sales = ["\n".join(" ".join(str(rng.randint(0, 20)) for _ in range(8)) for _ in range(12)) for _ in range(12)]
    assert kept(spark, one_line + sales) == one_line + sales


def test_a_notice_with_three_variable_fields_goes(spark):
    rng = random.Random(6)  # made-up names
    names = words_apart(70, 8)
    notices = [f"this page was last edited by {rng.choice(names)} on day {i * 37} of {rng.choice(names)} please see all the terms"
               for i in range(40)]
    own = [" ".join(words_apart(100 + i, 20)) for i in range(40)]
    texts = [f"{a}\n{b}" for a, b in zip(own, notices)]
    assert kept(spark, texts) == [texts[0], *own[1:]]


def plain_passages(texts: list[str]) -> list[str]:
    """The words that stay when every run of 51 words of an earlier text goes."""
    seen, out = set(), []
    for text in texts:
        words = text.split()
        runs = [tuple(words[i:i + 51]) for i in range(len(words) - 50)]
        gone = {i + j for i, run in enumerate(runs) if run in seen for j in range(51)}
        seen.update(runs)
        out.append(" ".join(w for i, w in enumerate(words) if i not in gone))
    return out


def test_passages_equal_a_plain_search(spark):
    rng = random.Random(9)
    shared = [words_apart(200 + i, rng.randint(45, 90)) for i in range(12)]
    texts = []
    for i in range(40):
        pieces = [words_apart(300 + 10 * i + j, rng.randint(10, 40)) for j in range(3)]
        pieces[1:1] = rng.sample(shared, 2)
        texts.append(" ".join(sum(pieces, [])))
    assert kept(spark, texts) == plain_passages(texts)


def test_mix_meets_targets_and_repeats_exactly(spark):
    sized = spark.createDataFrame([(i, ["big", "mid", "small", None][min(i % 9, 3)] if i % 2 else "big", i % 50) for i in range(3000)],
                                  "doc_id long, source string, size long")
    first = mixing.place(sized, block_words=500, shard_words=9000).toPandas()
    first["taken"] = first["size"] * first["shards"].map(len)
    assert first["target"].groupby(first["source"].fillna("~")).first().sum() == pytest.approx(1.5 * first["size"].sum())
    for _, group in first.groupby("source", dropna=False):
        assert abs(group["taken"].sum() - group["target"].iloc[0]) <= 50
        assert group["target"].iloc[0] <= 2 * group["source_size"].iloc[0]
    assert first["shards"].map(len).max() <= 2
    again = mixing.place(sized.repartition(7), block_words=500, shard_words=9000).toPandas()
    assert first.set_index("doc_id")["taken"].sort_index().equals(
        (again["size"] * again["shards"].map(len)).set_axis(again["doc_id"]).sort_index().rename("taken"))
    assert mixing.place(sized.limit(0)).count() == 0


def test_quota_tree_loses_no_block(spark):
    quotas = spark.createDataFrame([([1000, 0, 7, 20000],)], "quotas array<bigint>")
    leaves = [r["quotas"] for r in mixing.split_quotas(quotas, 6, 1).collect()]
    assert [sum(x) for x in zip(*leaves)] == [1000, 0, 7, 20000] and len(leaves) == 6
    sizes = [sum(leaf) for leaf in leaves]
    assert max(sizes) - min(sizes) <= 3 and all(100 < leaf[0] < 240 for leaf in leaves)


def test_other_columns_may_have_any_name(spark):
    names = ["rank", "target", "first", "limits", "of_lang", "row", "at", "lines", "shard", "kept"]
    rows = [(i, "en", "news", prose(i, 80), *names) for i in range(30)]
    docs = spark.createDataFrame(rows, DOCS + "".join(f", {name} string" for name in names))
    whole = sorted(map(tuple, docs.collect()))
    assert sorted(map(tuple, simhash.drop_near_duplicates(docs).collect())) == whole
    assert sorted(map(tuple, quality.keep_good(docs).collect())) == whole
    assert {tuple(r) for r in mixing.mix(docs).collect()} == set(whole)
    assert sorted(map(tuple, line_templates.drop_recurring_lines(docs).select(docs.columns).collect())) == whole
    sized = docs.withColumn("size", F.lit(80))
    assert {r["rank"] for r in mixing.place(sized).collect()} == {"rank"}


def test_repeated_rows_keep_their_text(spark):
    text, other = prose(1, 90), " ".join(words_apart(8, 90))
    docs = spark.createDataFrame([(1, text), (1, text), (1, other), (None, None), (2, f"{other} end")], "doc_id long, text string")
    got = line_templates.drop_recurring_lines(docs.coalesce(1)).collect()
    assert sorted((str(r["doc_id"]), r["text"]) for r in got if r["text"]) == sorted([("1", text), ("1", text), ("1", other), ("2", "end")])
