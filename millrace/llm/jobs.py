"""The corpus operators applied to a data folder's tables, each with its production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.llm import (
    bpe_codec,
    collocations,
    decontamination,
    finding_reviews,
    language_id,
    licenses,
    near_dedup,
    pii,
    quality,
    secret_scan,
    token_counts,
    token_packing,
    toxicity,
)
from millrace.session import ship_package
from millrace.sources.tables import read_table


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    ship_package(spark)
    return read_table(spark, data_dir, "documents")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are alike by 80% or more."""
    return near_dedup.near_duplicates(_documents(spark, data_dir), words_each=4, percent=80)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    return language_id.identify_languages(_documents(spark, data_dir))


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licenses.scan_licenses(_documents(spark, data_dir))


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credential candidates in all documents, with the forest's verdict."""
    return secret_scan.scan_secrets(_documents(spark, data_dir))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unigram-model tokens of every document."""
    return token_counts.count_tokens(_documents(spark, data_dir))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of training sequences of 4096 tokens."""
    return token_packing.pack_documents(_documents(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that leaked into documents."""
    return decontamination.find_leaks(_documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts, a digest, and the spans."""
    return pii.personal_data_report(_documents(spark, data_dir))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labels."""
    return toxicity.score_toxicity(_documents(spark, data_dir), read_table(spark, data_dir, "labels"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality figures and the verdict for every document."""
    return quality.judge_quality(_documents(spark, data_dir), read_table(spark, data_dir, "labels"))


def set_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 firmest phrases of each language."""
    return collocations.mine_phrases(_documents(spark, data_dir))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document, and the text they decode to, as digests."""
    return bpe_codec.encoding_digests(_documents(spark, data_dir))


def reviewed_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of the secret scan on findings that people reviewed."""
    ship_package(spark)
    return finding_reviews.review_scan(read_table(spark, data_dir, "reviewed_files"), read_table(spark, data_dir, "finding_reviews"))
