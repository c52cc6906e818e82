"""The operators applied to the whole tables of a folder: functions of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm import byte_pairs, chunks, decontaminate, dialogue, language, licenses, near_text, repeats, resampling, \
    space_curves, vectors, wrappers

VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def vocabulary(folder: str | None = None) -> list[bytes]:
    """Tokens of the multilingual vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    return byte_pairs.read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY))


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the passages that earlier documents hold, with bytes before and bytes removed."""
    return chunks.remove_repeats(table(spark, folder, "documents").select("doc_id", "text"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Component of each document under links of 80 percent similar sets of four-word shingles."""
    return near_text.near_duplicates(table(spark, folder, "documents"), shingle_words=4, percent=80)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of each document, digest of its ids and of the bytes decoded from them."""
    return byte_pairs.digests(table(spark, folder, "documents"), vocabulary())


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in a ten-word window of a benchmark item, and the items found."""
    return decontaminate.report(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document and its probability."""
    return language.identify(table(spark, folder, "documents"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of each document inside strings of 400 bytes that occur elsewhere, and the digest of the rest."""
    return repeats.report(table(spark, folder, "documents"))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Number of links and component of each vector under cosines of 0.9 or more."""
    return vectors.near_duplicates(table(spark, folder, "embeddings"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in the documents, with the share of each notice that was found."""
    return licenses.find_notices(table(spark, folder, "documents"), licenses.notices(spark))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each web page and its length."""
    return wrappers.main_text(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def speaker_views(spark: SparkSession, folder: str) -> DataFrame:
    """Each conversation as a training text from every participant's point of view."""
    return dialogue.perspectives(table(spark, folder, "conversations"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Ten nearest vectors of every hundredth vector."""
    return space_curves.neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def benchmark_like(spark: SparkSession, folder: str) -> DataFrame:
    """Weight of each document by its likeness to the benchmark, and the quarter drawn by it."""
    return resampling.resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
