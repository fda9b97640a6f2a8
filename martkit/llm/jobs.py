"""The operators applied to whole source tables: one job per operator.

Each job takes (spark, source_dir), reads the tables there and returns one row
for each document, page, vector or conversation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm import (
    byte_bpe,
    infill,
    line_templates,
    main_text,
    mixing,
    quality,
    secret_scan,
    sharding,
    simhash,
    token_files,
    vectors,
)
from martkit.llm.native import share_code, stored, word_count
from martkit.runtime import new_run_dir
from martkit.sources.tables import TableSource


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    share_code(spark)
    return TableSource(spark, source_dir).table(name)


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every document: counts by rule and the place of each find."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    model = secret_scan.train(secret_scan.labelled_samples(docs))
    found = secret_scan.find_secrets(docs, model)

    def count(kind: str):
        return F.size(F.filter("rule_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[count(kind) for kind in secret_scan.RULES],
                        F.sha2(secret_scan.spans_text(F.col("rule_spans")), 256).alias("base_sha256"),
                        secret_scan.spans_text(F.col("secret_spans")).alias("spans"))


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "lang", "source", "text")
    measured = stored(quality.measure(docs).drop("text"), "quality-measured")
    return quality.judge(measured).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_capitals", "lang", "source")


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often the training mix takes each document, in words."""
    docs = _table(spark, source_dir, "documents")
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sized")
    return mixing.place(sized).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "source", "shards")


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    return simhash.near_duplicates(docs).withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))).select(
        "doc_id", "fingerprint", "component_id")


def token_file_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every document's token ids to packed files, and list what they hold."""
    path = new_run_dir(spark, "token-files")
    token_files.write_tokens(_table(spark, source_dir, "documents"), path, token_files.tokenizer_text())
    return token_files.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def byte_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Byte-level token ids of every document, and the text that decoding gives back."""
    ranks = byte_bpe.vocabulary()
    docs = _table(spark, source_dir, "documents")
    encoded = docs.select("doc_id", byte_bpe.encode(F.col("text"), ranks).alias("ids"))
    return encoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(byte_bpe.decode(F.col("ids"), ranks), 256).alias("decoded_sha256"))


def near_duplicate_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return vectors.near_duplicates(_table(spark, source_dir, "embeddings"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = _table(spark, source_dir, "pages")
    return pages.select("page_id", "url", main_text.extract(F.col("html")).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))


def distinct_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the lines that recur across documents."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    return line_templates.drop_recurring_lines(docs).select("doc_id", "n_dropped", "text")


def document_shards(spark: SparkSession, source_dir: str, shards: int = 24) -> DataFrame:
    """The shard of every document and its place there, and the shard it would move to
    if there were one more."""
    docs = _table(spark, source_dir, "documents")
    placed = docs.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("key").alias("law"),
        sharding.shard_of(F.col("doc_id"), [1] * shards).alias("shard"),
        sharding.shard_of(F.col("doc_id"), [1] * (shards + 1)).alias("grown_shard"))
    return sharding.numbered(placed).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def infill_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document rearranged for infilling, as digests, and restored again."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, source_dir, "documents").select("doc_id", text.alias("text"), infill.draws(F.col("doc_id")).alias("drawn"))
    formed = docs.withColumn("form", infill.form_of(F.col("text"), F.col("drawn")))
    arranged = F.when(F.col("form") != infill.PLAIN, F.col("text"))
    parts = infill.cut(arranged, F.col("drawn")[0], F.col("drawn")[1])
    output = formed.withColumn("parts", parts).withColumn("output", infill.arranged(F.col("text"), F.col("form"), F.col("parts")))
    return output.select(
        "doc_id", F.length("text").cast("long").alias("n"), "form", "parts.prefix_chars", "parts.middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infill.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
