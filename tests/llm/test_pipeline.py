"""The corpus pipeline on a small table with odd rows."""

import random

import corpus_pipeline
from martkit.llm import byte_bpe
from martkit.sources.tables import TableSource
from tests.llm.test_text_operators import words_apart


def test_pipeline_keeps_good_documents_and_drops_odd_ones(spark, out_dir):
    rng = random.Random(2)
    texts = {i: "\n".join(" ".join(words_apart(1000 + 20 * i + j, rng.randint(9, 15))) for j in range(9)) for i in range(60)}
    notice, nameless = " ".join(words_apart(5, 30)), " ".join(words_apart(6, 100))
    rows = [(i, f"{text}\n{notice}" if i % 2 else text, "en", "news" if i % 3 else None, 7) for i, text in texts.items()]
    rows += [(100, None, "en", "news", None), (101, "", None, None, 0), (102, "word " * 500, "en", "news", 1),
             (103, rows[4][1], "en", "news", 1), (None, nameless, "en", "news", 1)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{out_dir}/documents.parquet")
    docs = TableSource(spark, out_dir).table("documents")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, out_dir)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        path = f"{out_dir}/{stage.__name__}"
        docs.write.parquet(path)
        docs = spark.read.parquet(path)
    kept = {r["doc_id"]: r["text"] for r in docs.collect()}
    # Empty and repetitive documents go, and all that repeats an earlier document.
    assert kept == {i: f"{text}\n{notice}" if i == 1 else text for i, text in texts.items()} | {None: nameless, 103: ""}
    tokens = corpus_pipeline.run(spark, out_dir)
    decoded = tokens.select("doc_id", byte_bpe.decode(tokens["ids"], byte_bpe.vocabulary()).cast("string").alias("text")).collect()
    assert {r["doc_id"] for r in decoded} == set(kept) and all(r["text"] == kept[r["doc_id"]] for r in decoded)
