"""Prepares a document table for language-model training, stage by stage.

Each stage takes the documents that the one before kept and returns those it
keeps, in the same columns; the last returns packed training sequences.

    spark-submit corpus_pipeline.py /data/folder /out/sequences
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from millrace.llm.common import written
from millrace.llm.decontamination import without_leaks
from millrace.llm.language_id import keep_identified
from millrace.llm.near_dedup import without_near_duplicates
from millrace.llm.secret_scan import redact_secrets
from millrace.llm.token_packing import pack_documents
from millrace.session import build_session, ship_package
from millrace.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sets each document's language; documents without any letter go."""
    ship_package(spark)
    return keep_identified(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates: five-word shingles, 80% alike."""
    ship_package(spark)
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold at least half of an item of the ``benchmark`` table."""
    ship_package(spark)
    return without_leaks(docs, read_table(spark, data_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces credentials in the texts."""
    ship_package(spark)
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the documents' tokens into training sequences."""
    ship_package(spark)
    return pack_documents(docs)


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", redact),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each result is written to shared storage and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name)
    return docs


if __name__ == "__main__":
    run(build_session("corpus-pipeline"), sys.argv[1]).write.parquet(sys.argv[2])
