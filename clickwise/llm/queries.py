"""The corpus operators as jobs over a folder of stored tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from clickwise.llm import (
    byte_bpe, decontaminate, exact_dedup, language_id, license_scan, line_dedup, ngram_join, secret_scan, source_divergence, suffix_dedup,
    url_filter, vector_dedup)

TOKEN_FILE = "byte_bpe_multi_50k.tiktoken"


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(base_dir, "documents.parquet"))


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents stay when texts that are the same to the byte are kept once."""
    return exact_dedup.exact_duplicates(documents(spark, base_dir))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items found inside documents."""
    return decontaminate.find_leaks(documents(spark, base_dir), spark.read.parquet(os.path.join(base_dir, "benchmark.parquet")))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials in each document, as counts and spans."""
    return secret_scan.scan_documents(documents(spark, base_dir))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page's URL may be crawled, and by which rule."""
    return url_filter.judge_urls(spark.read.parquet(os.path.join(base_dir, "pages.parquet")).select("page_id", "url"))


def token_digests(spark: SparkSession, base_dir: str, token_dir: str | None = None) -> DataFrame:
    """Token counts and digests of each document's ids and of what they decode to.

    ``token_dir`` holds the rank file; by default the environment variable TOKENIZER_DIR names it.
    """
    path = os.path.join(token_dir or os.environ["TOKENIZER_DIR"], TOKEN_FILE)
    return byte_bpe.token_digests(documents(spark, base_dir), byte_bpe.load_vocabulary(path))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Known licences and licence notices in each document."""
    return license_scan.scan_licenses(documents(spark, base_dir))


def repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many lines of each document repeat an earlier run, and the digest of what is left."""
    return line_dedup.line_report(documents(spark, base_dir))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of each document, as learned from the labelled ones."""
    return language_id.identify(documents(spark, base_dir))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share 85 per cent of their four-word shingles."""
    return ngram_join.near_duplicates(documents(spark, base_dir), words=4, percent=85)


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without the passages of 50 bytes or more that an earlier one has."""
    return suffix_dedup.repeat_report(documents(spark, base_dir))


def source_divergence_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the sources of each language lie apart in their vocabulary, and the terms that set each one off."""
    return source_divergence.audit_sources(documents(spark, base_dir))


def near_duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return vector_dedup.near_duplicates(spark.read.parquet(os.path.join(base_dir, "embeddings.parquet")))
