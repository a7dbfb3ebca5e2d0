"""Runnable jobs: each applies one operation to a folder of input tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.llm import (bpe, decontamination, exact_duplicates, language_id, line_dedup, near_duplicates, passage_dedup,
                          personal_data, quality_rules, token_counts, url_filters, vector_clusters)
from matchday.llm.tables import read_table

URL_RULES = (
    url_filters.prefix_rule("allow", "org", "/"),
    url_filters.prefix_rule("block", "example.org", "/es/"),
    url_filters.prefix_rule("block", "example.org", "/en/1"),
    url_filters.prefix_rule("allow", "com", "/fr/"),
    url_filters.prefix_rule("block", "com", "/de/"),
)


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds the model's context."""
    return token_counts.token_counts(read_table(spark, folder, "documents"), tokenizer_path("piece_bpe_32k.model"))


def url_verdicts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every crawled page by its address."""
    return url_filters.judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def language_job(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    trees = language_id.learn(docs.where(~held_out).select("doc_id", "text", "lang"))
    return language_id.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), trees)


def bpe_job(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, and the round trip back to text, as digests."""
    return bpe.encode_documents(read_table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"),
                                with_ids=False)


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Keep or reject every document by its text statistics."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    rules = quality_rules.learn_rules(docs, read_table(spark, folder, "labels"))
    return quality_rules.judge_quality(docs, rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, the terms that give it away, and what is left without them."""
    return personal_data.personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Group the documents that share nearly all their word triples; keep one of each group."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"), words=3, similarity=(85, 100))


def repeated_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Drop runs of lines that an earlier place in the corpus already holds."""
    return line_dedup.drop_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every passage of 50 bytes or more that an earlier document already holds."""
    return passage_dedup.remove_repeated_passages(read_table(spark, folder, "documents"))


def benchmark_leaks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Find benchmark items inside documents."""
    return decontamination.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def exact_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Group equal documents; the last of each group stays."""
    return exact_duplicates.exact_duplicates(read_table(spark, folder, "documents"), keep="largest")


def vector_clusters_job(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of the embedding vectors."""
    return vector_clusters.cluster_vectors(read_table(spark, folder, "embeddings"), k=8, rounds=10, seed=3)
