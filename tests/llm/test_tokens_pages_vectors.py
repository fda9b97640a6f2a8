"""Token codes, page texts, vectors and chats on small made-up inputs."""

import math
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from martkit.llm import byte_bpe, chat, token_files, vectors
from martkit.llm.main_text import main_text

PIECES = ["a", "th", "ing", " ", "  ", "\n", "\t", "12", "--", "é", "漢", "🙂", "'s", "\x85", "A", "The", "\x00", "<|endoftext|>", "İ", "J̌", "Σ", ".", ","]


def made_up_texts(count: int) -> list[str]:
    rng = random.Random(5)
    return ["", *("".join(rng.choices(PIECES, k=rng.randint(1, 60))) for _ in range(count)), "a" * 5000, " " * 3000 + "x"]


def test_byte_bpe_equals_a_public_encoder():
    ranks = byte_bpe.read_ranks(byte_bpe.vocabulary())
    ours, public = byte_bpe.ByteBpe(ranks), tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    for text in made_up_texts(3000):
        ids = ours.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == public.encode_ordinary(text)
        assert ours.decode(ids).decode() == text


@pytest.mark.parametrize("limit", [2, 300, 50_000, 2 ** 40, 2 ** 63])
def test_packed_ids_round_trip(limit):
    ids = np.random.default_rng(limit % 97).integers(0, limit, 40_000, dtype=np.uint64)
    for n in (0, 1, 61, 40_000):
        packed = token_files.pack(ids[:n])
        assert (token_files.unpack(packed, n) == ids[:n]).all()
    assert (token_files.unpack(packed, 40_000, 17_000, 33_000) == ids[17_000:33_000]).all()


def test_token_files_hold_what_the_tokenizer_gives(spark, out_dir):
    texts = made_up_texts(300)
    docs = spark.createDataFrame([*[(i, t) for i, t in enumerate(texts)], (-1, None)], "doc_id long, text string")
    tokenizer = token_files.tokenizer_text()
    token_files.write_tokens(docs.repartition(5), f"{out_dir}/ids", tokenizer)
    public, start = token_files.WordEncoder(tokenizer).tokenizer, 0
    got = token_files.read_tokens(spark, f"{out_dir}/ids").orderBy("doc_id").collect()
    for row, text in zip(got, ["", *texts], strict=True):
        ids = [*public.encode(text, add_special_tokens=False).ids, token_files.END_ID]
        assert (row["start"], row["n_tokens"], np.frombuffer(row["ids"], "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)


def test_remembered_words_join_to_the_tokenizers_ids():
    # Letters of several scripts and cases, a combining accent, digits, marks and spaces.
    characters = "aestDÉéßÿµªİΣςжk\u0301\u017f7²'.,!&$<|>- \n\t\u00a0"
    encoder, rng = token_files.WordEncoder(token_files.tokenizer_text()), random.Random(4)
    made_up = ["".join(rng.choices(characters, k=rng.randrange(40))) for _ in range(5000)]
    for text in [*made_up, "DON'T stop, café's dogs'!! <|endoftext|> end<|endoftext|>."]:
        ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids, text


def test_main_text_leaves_out_everything_else():
    article = "<h1>Title &amp; more</h1><p>First <b>bold</b>\n text, long enough to count as the core of a page.<p>Short.<ul><li>one<li>two</ul>"
    other = ('<nav><a href="/">Home</a></nav><header>Site</header><div class="cookie-notice">We use cookies, read this long text.</div>'
             '<aside>Side</aside><form><input>Search</form><script>var a="<p>no</p>";</script>')
    comments = '<section id="comments"><p>' + "A reader wrote a very long comment here. " * 30 + "</p></section>"
    page = f"<html><head><title>T</title></head><body>{other}<div class='page'><article>{article}</article>{comments}</div><footer>End</footer></body></html>"
    expected = "Title & more\n\nFirst bold text, long enough to count as the core of a page.\n\nShort.\n\none\n\ntwo"
    assert main_text(page) == expected
    assert main_text(page.replace("article>", "div>")) == expected
    assert main_text(None) == main_text("") == main_text("<p>") == main_text("<scr") == ""
    assert main_text("plain text &lt;b&gt;") == "plain text <b>"
    assert main_text("<div>" * 5000 + "deep") == "deep"


def paragraphs(letter: str, count: int, size: int) -> list[str]:
    return [letter * size + str(i) for i in range(count)]


@pytest.mark.parametrize("page", [
    "<p class='notice'>Sale<p>{}<p>{}", "<ul><li class='ad'>Sale<li>{}<li>{}</ul>", "<div><p class='ad'>Sale</div><p>{}<p>{}",
    "<dl><dt class='ad'>Sale<dd>{}<dd>{}</dl>", "<table><tr class='ad'><td>Sale<tr><td>{}<tr><td>{}</table>"])
def test_left_out_elements_may_lack_their_end_tag(page):
    texts = paragraphs("a", 2, 100)
    assert main_text("<body>" + page.format(*texts)).split() == texts


@pytest.mark.parametrize("name", ["content-sidebar-wrap", "site has-sidebar", "post no-comments"])
@pytest.mark.parametrize("inner", ["article", "main", "div"])
def test_wrappers_with_telling_names_keep_their_article(name, inner):
    texts = paragraphs("a", 3, 200)
    side = '<div class="sidebar"><p>' + "s" * 90 + "</div>"
    page = f"<body><div class='{name}'><{inner}><p>{'<p>'.join(texts)}</{inner}>{side}</div>"
    assert main_text(page).split() == texts


def test_an_article_split_into_blocks_stays_whole():
    first, second = paragraphs("a", 3, 300), paragraphs("b", 2, 200)
    parts = "".join(f"<section><p>{'</p><p>'.join(texts)}</p></section>" for texts in (first, second))
    assert main_text(f"<body>{parts}</body>").split() == first + second
    outside = "<div>" + "o" * 900 + "</div>"
    assert main_text(f"<body><article>{parts}</article>{outside}</body>").split()[:5] == first + second


@pytest.mark.parametrize("tag", ["article", "div"])
def test_link_rich_parts_of_an_article_stay(tag):
    links = [f"<a href='/{i}'>source{i}</a>" for i in range(4)]
    menu = f"<ul><li>{'<li>'.join(links)}</ul>".replace("source", "menu")
    body = f"<p>{'a' * 300}</p><p>See {' '.join(links)}</p><ul><li>{'<li>'.join(links)}</ul>"
    found = main_text(f"<body>{menu if tag == 'div' else ''}<{tag}>{body}</{tag}>").split()
    assert found == ["a" * 300, "See", *[f"source{i}" for i in range(4)] * 2]


def test_vector_groups_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((40, 24))
    points = np.repeat(centres, 6, axis=0) + rng.standard_normal((240, 24)) * rng.uniform(0, 0.5, (240, 1))
    rows = [(i, v.tolist(), i % 3) for i, v in enumerate(points)] + [(500 + i, points[0].tolist(), 0) for i in range(5)]
    odd = [(900, None, 0), (901, [0.0] * 24, 0), (902, [float("nan")] * 24, 0), (903, [None] * 24, 0), (904, points[0].tolist(), None), (905, [], 0)]
    given = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: r for r in vectors.near_duplicates(given).collect()}
    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels, ids = np.array([r[2] for r in rows]), np.array([r[0] for r in rows])
    close = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(close, False)
    root = ids.copy()
    for _ in ids:
        root = np.minimum(root, np.where(close, root, 10 ** 6).min(1))
    assert close.sum() > 100
    assert [(got[i]["n_links"], got[i]["component_id"]) for i in ids] == list(zip(close.sum(1), root))
    assert all((got[r[0]]["n_links"], got[r[0]]["component_id"], got[r[0]]["kept"]) == (0, r[0], True) for r in odd)
    assert vectors.near_duplicates(given.limit(0)).count() == 0


def test_chunks_split_a_label_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(vectors, "CHUNK", 40)
    base = np.random.default_rng(4).standard_normal(16)
    rows = [(i, (base + 0.001 * i * np.eye(16)[i % 16]).tolist(), 1) for i in range(150)]
    got = vectors.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {(r["n_links"], r["component_id"]) for r in got} == {(149, 0)}


def clustered(count: int, width: int, seed: int) -> np.ndarray:
    """Vectors around many centres, so that the cosines of a group lie on both sides of the limit."""
    rng = np.random.default_rng(seed)
    centres = np.repeat(rng.standard_normal((count // 10, width)), 10, axis=0)
    return centres + rng.standard_normal(centres.shape) * rng.uniform(0.05, 0.4, (len(centres), 1))


def links_of(points: np.ndarray) -> np.ndarray:
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    return (unit @ unit.T >= 0.93).sum(1) - 1


@pytest.mark.parametrize("exact", [False, True])
def test_large_labels_are_parted_without_losing_links(spark, monkeypatch, exact):
    monkeypatch.setattr(vectors, "CHUNK", 40)
    monkeypatch.setattr(vectors, "WHOLE_CHUNKS", 5)
    points = clustered(1500, 32, 3)
    given = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(points)], "vec_id long, embedding array<double>, label int")
    got = np.array([r["n_links"] for r in vectors.near_duplicates(given, exact=exact).orderBy("vec_id").collect()])
    expected = links_of(points)
    assert expected.sum() > 3000 and (got <= expected).all()
    assert got.sum() >= (1 if exact else 0.99) * expected.sum()


def test_vectors_meet_as_many_others_however_large_their_label():
    met = []
    for level in (0, 3, 6):
        start, lines = vectors.end_lines(level, 0.93, 0.999)
        share = math.erfc(start / math.sqrt(2)) / 2
        met.append(2 * lines * share * share * vectors.CHUNK * vectors.WHOLE_CHUNKS * 2 ** level)
    assert max(met) < 2 * min(met)


def test_rows_that_share_an_id_are_judged_by_their_own_vectors(spark):
    rows = [(1, [1.0, 0.0], 0), (1, [0.0, 1.0], 0), (2, [0.0, 1.0], 0), (3, [0.01, 1.0], 0), (4, [-1.0, 0.0], 0)]
    got = vectors.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert sorted(map(tuple, got)) == [(1, 0, 1, True), (1, 2, 1, True), (2, 2, 1, False), (3, 2, 1, False), (4, 0, 4, True)]


def test_chats_of_any_layout_read_back(spark):
    # Made-up chat records that quote the format's own marks.
    quoted = "a </turn>\n<turn assistant>\n\\</turn> \\\\"
    records = spark.createDataFrame([
        (1, quoted, "answer", None, None, None), (2, None, None, "do", quoted, None),
        (3, None, None, None, None, [("human", "q"), ("gpt", None)]), (4, None, None, None, None, []), (5, None, None, None, None, None)],
        "id long, prompt string, response string, instruction string, output string, conversations array<struct<from:string,value:string>>")
    got = {r["id"]: r for r in chat.format_chats(records).withColumn("back", chat.read_turns(F.col("formatted"))).collect()}
    turns = {i: r["back"] and [tuple(t) for t in r["back"]] for i, r in got.items()}
    assert turns == {1: [("user", quoted), ("assistant", "answer")], 2: [("user", "do"), ("assistant", quoted)],
                     3: [("user", "q"), ("assistant", "")], 4: [], 5: None}
    assert [s["text"] for s in got[1]["segments"] if s["loss"]] == ["answer"]


def test_digests_of_odd_turn_rows(spark):
    rows = spark.createDataFrame([(1, 1, "assistant", "x"), (1, 0, "user>\n", None), (1, 0, "user>\n", None), (2, None, None, "é")],
                                 "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in chat.conversation_digests(rows).collect()}
    assert (got[1]["n_turns"], got[1]["loss_chars"], got[2]["n_turns"], got[2]["loss_chars"]) == (3, 1, 1, 0)
    assert chat.conversation_digests(rows.limit(0)).count() == 0


def test_articles_keep_sections_whatever_their_ids():
    text = "Plain words of the article that go on for a while, sentence after sentence. " * 4
    page = (f"<body><nav><a href=x>Home</a></nav><article><h1>Title</h1><p>{text}</p><h2 id='related-work'>Related work</h2>"
            f"<section id='search'><p>{text}</p></section><div class='related'><h1>More to read</h1><p>Other page</p></div></article></body>")
    assert main_text(page).split("\n\n") == ["Title", text.strip(), "Related work", text.strip()]


@pytest.mark.parametrize("page", ["<div>" * 50000, "<div><header>" * 25000, "<ul>" + "<div>" * 25000 + "<li>x</li>" * 25000])
def test_deeply_nested_pages_take_time_in_proportion(page):
    import time

    def seconds(html: str) -> float:
        start = time.process_time()
        main_text(html)
        return time.process_time() - start

    assert seconds(page) < 5


def test_frequent_pieces_outlast_a_full_memory(monkeypatch):
    monkeypatch.setattr(byte_bpe, "_REMEMBERED", 3)
    ranks = byte_bpe.read_ranks(byte_bpe.vocabulary())
    bpe, plain = byte_bpe.ByteBpe(ranks), tiktoken.Encoding("x", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    for text in made_up_texts(50):
        assert np.frombuffer(bpe.encode(text), "<u4").tolist() == plain.encode_ordinary(text)


def test_empty_tables_give_no_rows(spark):
    from martkit.llm import main_text as pages

    rows = spark.createDataFrame([], "text string")
    assert rows.select(byte_bpe.encode(F.col("text"), byte_bpe.vocabulary())).count() == 0
    assert rows.select(pages.extract(F.col("text"))).count() == 0
