"""Prepare a corpus for training: filter, deduplicate, mix and tokenize.

Each stage takes (spark, docs, source_dir) and returns the next stage's documents;
what one stage returns is written as a table that the next one reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm import byte_bpe, line_templates, mixing, quality, simhash
from martkit.llm.native import share_code, stored
from martkit.sources.tables import TableSource


def good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source."""
    return quality.keep_good(docs)


def distinct_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without lines that recur across documents; n_chars follows the text."""
    return line_templates.drop_recurring_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    share_code(spark)
    return simhash.drop_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The training mix: documents in shuffled shards, repeated where their source is."""
    return mixing.mix(docs)


def token_ids(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Byte-level token ids of the mix, little-endian unsigned 32-bit integers."""
    share_code(spark)
    ids = byte_bpe.encode(F.col("text"), byte_bpe.vocabulary())
    return docs.select("doc_id", "source", ids.alias("ids")).withColumn("n_tokens", (F.length("ids") / 4).cast("long"))


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", distinct_lines),
    ("near-duplicates", distinct_documents),
    ("source mix", mixed_sources),
    ("byte-level tokens", token_ids),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages, from the table ``documents`` to token ids."""
    docs = TableSource(spark, source_dir).table("documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, source_dir)
