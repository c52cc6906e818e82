"""From raw documents to token ids: five stages, each working on all that the one before kept.

Every stage takes ``(spark, docs, folder)`` and returns a DataFrame; ``run``
writes it to the shared folder and hands the written table to the next stage.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm import byte_pairs, chunks, decontaminate, language, near_text
from candlewick.llm.queries import table, vocabulary
from candlewick.llm.staging import staged


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose language can be told; null texts and texts without letters go."""
    return language.drop_unknown(docs, language.fit(docs.where(~language.held_out())))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_text.drop_near_duplicates(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document holds out of the texts; ``n_chars`` follows."""
    return chunks.remove_repeats(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item."""
    return decontaminate.drop_contaminated(docs, table(spark, folder, "benchmark"))


def tokenized(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, their number, and the text decoded from them."""
    tokens = vocabulary()
    rows = byte_pairs.decode(byte_pairs.encode(docs.select("doc_id", "lang", "source", "text"), tokens).drop("text"), tokens)
    return rows.select("doc_id", "lang", "source", "token_ids", F.size("token_ids").alias("n_tokens"),
                       F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("repeated_passages", without_repeated_passages),
    ("benchmarks", without_benchmarks),
    ("tokens", tokenized),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, folder))
    return docs
