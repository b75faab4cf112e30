"""Streaming jobs over a data folder's tables, each table read as a file stream.

Every job runs to the end of its input, then restarts once on the same
checkpoint (which must find nothing new) before its sink is read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from millrace.operators import scoring
from millrace.plans.scoring_jobs import IMAGE_DIM
from millrace.session import new_work_dir
from millrace.sources import topics
from millrace.sources.tables import read_table, stream_table
from millrace.streaming import jobs


def _stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    schema = read_table(spark, data_dir, name).schema
    return stream_table(spark, data_dir, name, schema)


def _twice(run) -> None:
    run()
    run()


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running a-to-f word counts over text lines as a stream, resumable from its checkpoint."""
    work = new_work_dir(spark, "stream-words")
    sink, ckpt = os.path.join(work, "counts"), os.path.join(work, "checkpoint")
    _twice(lambda: jobs.stream_word_count(_stream(spark, data_dir, "text_lines").select("value"), sink, ckpt))
    return jobs.word_counts_from_sink(spark, sink)


def stream_to_kv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest value per key from the write log as a stream, in a keyed sink."""
    work = new_work_dir(spark, "stream-kv")
    sink, ckpt = os.path.join(work, "store"), os.path.join(work, "checkpoint")
    _twice(lambda: jobs.stream_to_kv(_stream(spark, data_dir, "kv_writes"), sink, ckpt))
    return jobs.kv_from_sink(spark, sink)


def stream_resume(spark: SparkSession, data_dir: str, consumer: str = "archive-copier") -> DataFrame:
    """A named consumer copying the topic archive to a table, once per message."""
    work = new_work_dir(spark, "stream-resume")
    sink, ckpt = os.path.join(work, "table"), os.path.join(work, "consumers", consumer)
    _twice(lambda: jobs.copy_topic(_stream(spark, data_dir, "topic_messages"), sink, ckpt))
    return jobs.copied_topic(spark, sink).select("topic", "partition", "offset", "key", "value")


def topic_minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and bytes per topic per event-time minute, counted as a stream."""
    work = new_work_dir(spark, "minute-counts")
    sink, ckpt = os.path.join(work, "counts"), os.path.join(work, "checkpoint")
    _twice(lambda: jobs.minute_counts(_stream(spark, data_dir, "topic_messages"), sink, ckpt))
    return jobs.minute_counts_from_sink(spark, sink)


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's sessions over the notes and console topics, kept up as a stream."""
    work = new_work_dir(spark, "user-sessions")
    sink, ckpt = os.path.join(work, "activity"), os.path.join(work, "checkpoint")
    _twice(lambda: jobs.user_activity(_stream(spark, data_dir, "topic_messages"), sink, ckpt))
    return jobs.sessions_from_sink(spark, sink)


def score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON requests from the request topic scored into JSON score messages."""
    work = new_work_dir(spark, "score-stream")
    out, ckpt = os.path.join(work, "topics"), os.path.join(work, "checkpoint")
    loader = scoring.FixedModelLoader(IMAGE_DIM)
    _twice(lambda: jobs.score_stream(_stream(spark, data_dir, "image_messages"), out, ckpt, loader, IMAGE_DIM))
    return jobs.scores_from_topic(spark, out)


def score_payload_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyless request payloads scored into keyless JSON score payloads."""
    work = new_work_dir(spark, "score-payloads")
    out, ckpt = os.path.join(work, "topics"), os.path.join(work, "checkpoint")
    loader = scoring.FixedModelLoader(IMAGE_DIM)
    _twice(lambda: jobs.score_stream(topics.keyless(_stream(spark, data_dir, "image_messages")), out, ckpt,
                                     loader, IMAGE_DIM, out_topic="digit_score_payloads"))
    return jobs.scores_from_topic(spark, out, "digit_score_payloads")


def stream_staff_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded staff topic messages with readable keys, from the earliest offset."""
    work = new_work_dir(spark, "staff-audit")
    sink, quarantine, ckpt = (os.path.join(work, p) for p in ("audit", "quarantine", "checkpoint"))
    _twice(lambda: jobs.staff_audit(_stream(spark, data_dir, "staff_messages"), sink, quarantine, ckpt))
    return jobs.audit_from_sink(spark, sink)


# DuckDB statements over the same tables that state what the streaming jobs return.
STREAM_RESUME_SQL = 'SELECT DISTINCT topic, partition, "offset", key, value FROM topic_messages'

TOPIC_MINUTE_COUNTS_SQL = """
SELECT topic, date_trunc('minute', timestamp) AS window_start, count(*) AS messages,
       CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS bytes
FROM (SELECT DISTINCT topic, partition, "offset", timestamp, value FROM topic_messages)
GROUP BY 1, 2
"""
