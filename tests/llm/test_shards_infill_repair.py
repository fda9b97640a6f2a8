"""Sharding, infilling and chat repair on small made-up tables."""

import hashlib
import itertools
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from martkit.llm import infill, jobs, repair, sharding, turn_edits

ODD_TEXTS = ["", None, " ", "a", "é🙂x", "  two words \n\nthree\tmore  ", "line\n" * 50, "<P> in the text", "日本語" * 3000, "x" * 20000, "a"]


# ---------------------------------------------------------------- sharding


def test_an_added_shard_takes_rows_only_into_itself(spark):
    rows = spark.range(20000).select("id", *[sharding.shard_of(F.col("id"), w).alias(f"s{i}") for i, w in enumerate(
        ([1] * 10, [1] * 11, [1] * 9 + [4]))]).collect()
    moved = [r for r in rows if r["s0"] != r["s1"]]
    assert {r["s1"] for r in moved} == {10} and abs(len(moved) - 20000 / 11) < 250
    assert {r["s2"] for r in rows if r["s0"] != r["s2"]} == {9}  # so does a shard that gains weight
    counts = Counter(r["s2"] for r in rows)
    assert abs(counts[9] - 20000 * 4 / 13) < 400 and all(abs(counts[s] - 20000 / 13) < 250 for s in range(9))


def test_shard_depends_on_the_text_of_the_key_alone(spark):
    rows = spark.createDataFrame([(5, "5"), (None, None), (None, None)], "a int, b string")
    got = rows.select(sharding.shard_of(F.col("a"), [1] * 7), sharding.shard_of(F.col("b"), [1] * 7)).collect()
    assert all(a == b for a, b in got) and got[1] == got[2]
    with pytest.raises(ValueError):
        sharding.shard_of(F.col("a"), [1, 0])


def test_slots_have_no_gaps_and_keep_all_rows(spark, monkeypatch):
    monkeypatch.setattr(sharding, "_PIECE_BITS", 2)
    # One shard holds most rows; extra columns bear the names that the result uses.
    rows = [(0 if i % 3 else None if i % 2 else 5, i // 4, "row", i) for i in range(300)]
    placed = spark.createDataFrame(rows, "shard int, place int, row string, slot int").repartition(7)
    got = sharding.numbered(placed).collect()
    assert Counter((r["shard"], r["place"], r["row"]) for r in got) == Counter(r[:3] for r in rows)
    for shard in (0, 5, None):
        slots = sorted(r["slot"] for r in got if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert sharding.numbered(placed.limit(0)).count() == 0


def test_written_shards_hold_every_document(spark, out_dir):
    docs = spark.createDataFrame([(i % 40 or None, f"text {i}", 3) for i in range(200)], "doc_id long, text string, shard int")
    sharding.write_shards(docs, f"{out_dir}/shards", [1, 2, 1])
    back = spark.read.parquet(f"{out_dir}/shards")
    assert sorted(r["text"] for r in back.collect()) == sorted(f"text {i}" for i in range(200))
    assert back.groupBy("doc_id").agg(F.countDistinct("shard").alias("n")).where("n > 1").count() == 0


# ---------------------------------------------------------------- infilling


def units_of(text: str, unit: str) -> list[str]:
    if unit == "character":
        return list(text)
    if unit == "line":
        return re.findall(r"[^\n]*\n|[^\n]+\Z", text)
    return re.findall(r"\A\s*\S*\s*|\S+\s*", text, re.A) if text else []


@pytest.mark.parametrize("unit", infill.UNITS)
@pytest.mark.parametrize("block", [1, 3, 64, 4096])
def test_unit_index_finds_every_unit(unit, block):
    rng = random.Random(block)
    texts = [t for t in ODD_TEXTS if t is not None and len(t) < 500] + [
        "".join(rng.choices("ab é🙂\n\t", k=rng.randint(1, 90))) for _ in range(60)]
    for text in texts:
        pieces = [p for p in units_of(text, unit) if p]
        index = infill.UnitIndex(text.encode(), unit, block)
        assert index.units == len(pieces) and index.characters == len(text)
        for n in range(len(pieces) + 2):
            before = "".join(pieces[:n])
            assert index.find(n) == (len(before.encode()), len(before))


def test_infilled_documents_equal_a_plain_version_and_can_be_restored(spark, out_dir):
    texts = ODD_TEXTS + [f"text {i} " * (i % 7 + 1) for i in range(60)]
    rows = [(i if i else None, text, "drawn") for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, form string").write.parquet(f"{out_dir}/documents.parquet")
    got = {r["doc_id"]: r for r in jobs.infill_texts(spark, out_dir).collect()}
    assert len(got) == len(rows)
    for doc_id, text, _ in rows:
        text = text or ""
        digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
        a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
        prefix, middle, suffix = text[:a], text[a:b], text[b:]
        if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
            form, output, sizes = "plain", text, (None, None)
        elif h[3] % 100 < 20:
            form, output, sizes = "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", (a, b - a)
        else:
            form, output, sizes = "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", (a, b - a)
        assert tuple(got[doc_id]) == (doc_id, len(text), form, *sizes, hashlib.sha256(output.encode()).hexdigest(),
                                      hashlib.sha256(text.encode()).hexdigest())
    assert {r["form"] for r in got.values()} == {"plain", "psm", "spm"}


def test_no_documents_to_shard_or_rearrange(spark, out_dir):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{out_dir}/documents.parquet")
    assert jobs.infill_texts(spark, out_dir).count() == 0 == jobs.document_shards(spark, out_dir).count()


def test_document_shards_equal_a_plain_version(spark, out_dir):
    import zlib

    rows = [(i, text) for i, text in enumerate(ODD_TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{out_dir}/documents.parquet")
    for r in jobs.document_shards(spark, out_dir).collect():
        data = (rows[r["doc_id"]][1] or "").encode()
        assert (r["size"], r["text_crc32"], r["law"]) == (len(data) + 8, zlib.crc32(data), "key")
        assert 0 <= r["shard"] < 24 and r["grown_shard"] in (r["shard"], 24)


# ---------------------------------------------------------------- chat repair

GOOD = re.compile(r"(s?(ua)+)?\Z")


def cheapest(symbols: str) -> tuple[int, str, str]:
    """(cost, audit, roles) by trying all edits, with up to two inserted turns in a row."""
    best = None
    gaps = ("", "u", "a", "ua", "au")

    def search(i: int, roles: str, audit: str, cost: int) -> None:
        nonlocal best
        if best and cost > best[0]:
            return
        for gap in gaps:
            here, letters, price = roles + gap, audit + "I" * len(gap), cost + 3 * len(gap)
            if i == len(symbols):
                if GOOD.match(here) and (best is None or (price, letters, here) < best):
                    best = (price, letters, here)
                continue
            search(i + 1, here, letters + "D", price + 4)
            if symbols[i] != "-":
                broken = 3 if symbols[i].isupper() else 0
                search(i + 1, here + symbols[i].lower(), letters + "K", price + broken)
                for role in "ua":
                    search(i + 1, here + role, letters + "R", price + broken + 3)

    search(0, "", "", 0)
    return best


def test_edits_are_the_cheapest_and_first_by_initial():
    rng = random.Random(1)
    for _ in range(400):
        symbols = "".join(rng.choices("sSuUaA-o", k=rng.randint(0, 5)))
        at = rng.randint(0, len(symbols))
        left, right = symbols[:at], symbols[at:]
        first, state, cost = turn_edits.trace(left, "", turn_edits.cost_vector(right, turn_edits.END))
        rest, end, more = turn_edits.trace(right, state, turn_edits.END)
        added = turn_edits.closing(end)
        roles = "".join(turn_edits.roles(first, left, "") + turn_edits.roles(rest, right, state)).lower() + added
        assert (cost + more + 3 * len(added), "".join(first + rest) + "I" * len(added), roles) == cheapest(symbols)


def plain_report(turns: list[tuple]) -> tuple:
    """The report on one conversation, (turn, role, text) in order, without chunks."""
    seen, faults, symbols = set(), Counter(), ""
    for _, role, text in turns:
        letters = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = ("blank" if not letters else "duplicate" if (role, text) in seen else "truncated" if letters[-1] not in ".!?" else None)
        seen.add((role, text))
        faults[fault] += 1
        initial = role[0] if role[0] in "sua" else "o"
        symbols += "-" if fault in ("blank", "duplicate") else initial.upper() if fault else initial
    given = [turn for turn, _, _ in turns if turn is not None]
    gaps = max(given) - min(given) + 1 - len(set(given)) if given else 0
    illegal = sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in itertools.pairwise(turns))
    cost, audit, _ = cheapest(symbols)
    lines, states, edits = [], "", iter(audit)
    needed = {"": "user", "s": "user", "u": "assistant", "a": "user"}
    at = 0
    for edit in edits:
        if edit in "IR":
            role = needed[states[-1:]]
            lines.append(f"{role}:{turns[at][2] if edit == 'R' else ''}")
            states += role[0]
        elif edit == "K":
            lines.append(f"{turns[at][1]}:{turns[at][2]}")
            states += turns[at][1][0]
        at += edit != "I"
    return (gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_repair_report_equals_a_plain_version(spark):
    # Made-up chat turns, many of them damaged.
    rng = random.Random(5)
    rows = []
    for conv_id in [None, *range(40)]:
        for _ in range(rng.randint(1, 5)):
            rows.append((conv_id, rng.choice([None, 1, 2, 3, 9]), rng.choice(["user", "assistant", "system", "tool", None]),
                         rng.choice(["", None, " \n", "One.", "Two?", "cut off", "é🙂! "]), "place"))
    talks = defaultdict(list)
    for conv_id, turn, role, text, _ in rows:
        talks[conv_id].append((turn, " " if role is None else role, " " if text is None else text))
    expected = {c: plain_report(sorted(t, key=lambda r: (r[0] is not None, r[0] or 0))) for c, t in talks.items()}
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string")
    assert {r[0]: tuple(r[1:]) for r in repair.repair_report(table.coalesce(1)).collect()} == expected
    assert repair.repair_report(table.limit(0)).count() == 0


def test_long_conversations_are_repaired_alike_in_any_chunks(spark):
    # Made-up turns: mixed roles, copies of one turn, and turns whose costs never settle.
    rng = random.Random(3)
    rows = [(1, i, rng.choice(["user", "assistant", "system", "tool"]), f"text {i}{rng.choice(['.', ''])}") for i in range(700)]
    rows += [(2, i, "user", "same.") for i in range(400)] + [(3, i, "tool", f"cut {i}") for i in range(300)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    small, whole = ({r["conv_id"]: r for r in repair.repair_report(table, chunk_bits=bits).collect()} for bits in (4, 20))
    assert small == whole and whole[2]["audit"] == "K" + "D" * 399 + "I"
