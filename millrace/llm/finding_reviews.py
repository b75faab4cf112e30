"""Measures the secret scan against findings that people have reviewed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.common import written
from millrace.llm.secret_scan import scan_secrets

FINDING = ["file_id", "start_pos", "end_pos", "kind"]
#: Code points that share a key when spans are matched, so that a long file is spread over tasks.
STRETCH = 4096


def settled_findings(files: DataFrame, reviews: DataFrame) -> DataFrame:
    """``file_id, start_pos, end_pos, kind, is_secret`` of the findings whose reviewers agree.

    Undecided reviews (null) are passed over. Findings without a character, outside
    their file's text, or in files that are gone don't count.
    """
    agreed = reviews.where("is_secret is not null and start_pos >= 0 and start_pos < end_pos").groupBy(*FINDING).agg(
        F.min("is_secret").alias("is_secret"), F.max("is_secret").alias("other")).where("is_secret = other").drop("other")
    lengths = files.select("file_id", F.length("text").alias("size"))
    return agreed.join(lengths, "file_id").where("end_pos <= size").drop("size")


def _stretches(start: str, end: str):
    """Every stretch of the text that a span touches."""
    return F.explode(F.sequence(F.floor(F.col(start) / STRETCH), F.floor((F.col(end) - 1) / STRETCH))).alias("stretch")


def reported_findings(settled: DataFrame, flagged: DataFrame) -> DataFrame:
    """``settled`` with ``reported``: whether a flagged span (``file_id, start, end``) shares a character with the finding."""
    spans = flagged.select("file_id", "start", "end", _stretches("start", "end"))
    hits = settled.select(*FINDING, _stretches("start_pos", "end_pos")).join(spans, ["file_id", "stretch"]).where(
        "start < end_pos and start_pos < end").select(*FINDING).distinct().withColumn("hit", F.lit(True))
    return settled.join(hits, FINDING, "left").withColumn("reported", F.coalesce("hit", F.lit(False))).drop("hit")


def scan_quality(judged: DataFrame) -> DataFrame:
    """Precision and recall per kind, from findings with their verdict and whether they were reported."""
    secret, reported = F.col("is_secret"), F.col("reported")
    counts = judged.groupBy("kind").agg(
        F.count_if(secret).alias("secrets"), F.count_if(~secret).alias("others"),
        F.count_if(secret & reported).alias("reported_secrets"), F.count_if(~secret & reported).alias("reported_others"))
    return counts.select("*", F.try_divide("reported_secrets", F.col("reported_secrets") + F.col("reported_others")).alias("precision"),
                         F.try_divide("reported_secrets", "secrets").alias("recall"))


def review_scan(files: DataFrame, reviews: DataFrame) -> DataFrame:
    """Scans all ``files`` (``file_id, path, text``) for secrets and compares with what reviewers said.

    The scan never sees a verdict. Each settled finding is written, with its verdict and
    whether the scan reports it, before the rates per kind are taken.
    """
    found = scan_secrets(files.select(F.col("file_id").alias("doc_id"), F.col("path").alias("source"), "text"))
    flagged = found.where("is_secret").select(F.col("doc_id").alias("file_id"), "start", "end")
    return scan_quality(written(reported_findings(settled_findings(files, reviews), flagged), "reviewed-findings"))
