"""Key-value store jobs over ``kv_writes``, ``blob_files`` and ``events``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.messages import utf8_text
from millrace.operators import kv
from millrace.session import new_work_dir
from millrace.sources import blobs, topics
from millrace.sources.tables import read_table


def kv_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of the store: the last write to each key in each database."""
    return kv.kv_latest(read_table(spark, data_dir, "kv_writes"))


def kv_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every key of the log looked up in databases 0 and 1."""
    return kv.kv_lookup(read_table(spark, data_dir, "kv_writes"))


def events_kv_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest event per user, by ``(ts, event_id)`` and then the rest of the row."""
    events = read_table(spark, data_dir, "events")
    latest = kv.latest_row(events, "user_id", ["ts", "event_id"], ["event_type", "value", "props"])
    return latest.select("user_id", "event_id", "ts", "event_type", "value", "props")


def blob_ingest_files(spark: SparkSession, files: DataFrame, topic_location: str, topic: str = "blobs") -> DataFrame:
    """Publish each file as one keyed message (key = path) and read the messages back."""
    messages = blobs.blob_messages(files).select(
        F.encode("key", "UTF-8").alias("key"), "value", F.lit(topic).alias("topic")
    )
    topics.publish(messages, topic_location)
    back = topics.read_topics(spark, topic_location, [topic])
    return back.select(
        utf8_text(F.col("key")).alias("key"),
        "value",
        F.octet_length("value").cast("bigint").alias("length"),
        "offset",
    )


def folder_ingest(spark: SparkSession, directory: str, topic_location: str) -> DataFrame:
    """Publish every file of a folder tree as one message, keyed by its path in the folder; ``key, value, length`` read back."""
    return blob_ingest_files(spark, blobs.read_folder(spark, directory), topic_location).drop("offset")


def blob_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole files of ``blob_files`` as keyed messages on the blob topic."""
    files = read_table(spark, data_dir, "blob_files")
    out = new_work_dir(spark, "blob-topic")
    return blob_ingest_files(spark, files, out).select("key", "value", "length")


def export_store(spark: SparkSession, writes: DataFrame, directory: str, namespace: int = 1) -> DataFrame:
    """Write the current values of one database as files; ``key, length, md5`` read back."""
    state = kv.kv_latest(writes).where(F.col("namespace") == namespace)
    return blobs.export_blobs(state, directory).select("key", "length", "md5")


def blob_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files for the current blob values (database 1) of the store."""
    out = new_work_dir(spark, "blob-export")
    return export_store(spark, read_table(spark, data_dir, "kv_writes"), out)


def blob_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files → keyed messages → store (database 1) → files; each file's length and md5."""
    work = new_work_dir(spark, "blob-roundtrip")
    files = read_table(spark, data_dir, "blob_files")
    messages = blob_ingest_files(spark, files, os.path.join(work, "topic"))
    writes = messages.select(F.lit(1).alias("namespace"), "key", "value", F.col("offset").alias("seq"))
    exported = export_store(spark, writes, os.path.join(work, "files"))
    return exported.select(F.col("key").alias("path"), "length", "md5")


# DuckDB statements over the same tables that state what the key-value jobs return.
KV_LATEST_SQL = "SELECT namespace, key, arg_max(value, seq) AS value, max(seq) AS seq FROM kv_writes GROUP BY namespace, key"

KV_LOOKUP_SQL = """
WITH latest AS (SELECT namespace, key, arg_max(value, seq) AS value FROM kv_writes GROUP BY namespace, key),
     lookups AS (SELECT CAST(ns AS INTEGER) AS namespace, key FROM (SELECT DISTINCT key FROM kv_writes), (VALUES (0), (1)) v(ns))
SELECT l.namespace, l.key, s.value FROM lookups l LEFT JOIN latest s ON l.namespace = s.namespace AND l.key = s.key
"""

EVENTS_KV_LATEST_SQL = """
SELECT user_id, event_id, ts, event_type, value, props FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC NULLS LAST, event_id DESC NULLS LAST,
         event_type DESC NULLS LAST, value DESC NULLS LAST, props DESC NULLS LAST) AS rn
  FROM events WHERE user_id IS NOT NULL) WHERE rn = 1
"""

BLOB_INGEST_SQL = "SELECT path AS key, content AS value, CAST(octet_length(content) AS BIGINT) AS length FROM blob_files"

BLOB_EXPORT_SQL = """
SELECT key, CAST(octet_length(value) AS BIGINT) AS length, md5(value) AS md5
FROM (SELECT key, arg_max(value, seq) AS value FROM kv_writes WHERE namespace = 1 GROUP BY key)
"""

BLOB_ROUNDTRIP_SQL = "SELECT path, CAST(octet_length(content) AS BIGINT) AS length, md5(content) AS md5 FROM blob_files"
