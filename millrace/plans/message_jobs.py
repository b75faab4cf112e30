"""Messaging jobs over the ``topic_messages`` archive and the ``events`` table.

Jobs that publish write to a topic location in a fresh work folder under the
session's shared checkpoint folder (a Kafka location works the same way).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType

from millrace.functions.messages import utf8_text
from millrace.operators import messages as ops
from millrace.session import new_work_dir
from millrace.sources import topics
from millrace.sources.tables import read_table


def _topic(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    df = read_table(spark, data_dir, "topic_messages")
    return df.where(F.col("topic") == name) if name else df


def dedupe_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic archive with redelivered copies removed."""
    return ops.dedupe_messages(_topic(spark, data_dir))


def message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct message with readable key and value text."""
    return ops.message_audit(_topic(spark, data_dir))


def route_by_initial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each ``names`` message to partition 0 or 1 and publish it there."""
    routed = ops.route_by_initial(_topic(spark, data_dir, "names"))
    out = new_work_dir(spark, "names-routed")
    topics.publish(
        routed.select(
            F.lit(None).cast("binary").alias("key"),
            F.encode("name", "UTF-8").alias("value"),
            F.lit("names_routed").alias("topic"),
            F.col("route").alias("partition"),
        ),
        out,
    )
    return routed


def console_lines_to_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split ``console`` lines into keyed messages; lines without a comma are reported."""
    accepted, rejected = ops.split_key_value_lines(_topic(spark, data_dir, "console"))
    out = new_work_dir(spark, "console-keyed")
    topics.publish(
        accepted.select(
            F.encode("key", "UTF-8").alias("key"),
            F.encode("value", "UTF-8").alias("value"),
            F.lit("console_keyed").alias("topic"),
        ),
        os.path.join(out, "topics"),
    )
    rejected.write.parquet(os.path.join(out, "rejected"))
    return accepted


def notes_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the JSON ``notes`` topic, with a corrupt-record column."""
    return ops.json_messages_to_rows(_topic(spark, data_dir, "notes"), ops.NOTE_SCHEMA)


def topic_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten messages of the ``names`` topic."""
    return ops.topic_head(_topic(spark, data_dir, "names"), 10)


def distinct_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct keys and exact distinct messages per topic."""
    return ops.distinct_keys_approx(_topic(spark, data_dir))


EVENT_SCHEMA = StructType(
    [
        StructField("event_id", LongType()),
        StructField("ts", TimestampNTZType()),
        StructField("user_id", LongType()),
        StructField("event_type", StringType()),
        StructField("value", DoubleType()),
        StructField("props", StringType()),
    ]
)

# Full microseconds, so a timestamp survives the JSON round trip unchanged.
_JSON_OPTIONS = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def events_as_messages(events: DataFrame, partitions: int = 3) -> DataFrame:
    """Events as JSON messages keyed by user, one topic per event type.

    The partition is the non-negative remainder of ``user_id`` by ``partitions``,
    so each user's events stay in order within one partition.
    """
    cols = [F.col(f.name) for f in EVENT_SCHEMA.fields]
    return events.where(F.col("user_id").isNotNull() & F.col("event_type").isNotNull()).select(
        F.encode(F.col("user_id").cast("string"), "UTF-8").alias("key"),
        F.encode(F.to_json(F.struct(*cols), _JSON_OPTIONS), "UTF-8").alias("value"),
        F.col("event_type").alias("topic"),
        F.pmod(F.col("user_id"), F.lit(partitions)).cast("int").alias("partition"),
        # The event time is a UTC wall-clock reading; make it that instant whatever the session zone.
        F.convert_timezone(F.lit("UTC"), F.current_timezone(), F.col("ts")).cast("timestamp").alias("timestamp"),
    )


def events_from_messages(messages: DataFrame) -> DataFrame:
    """Events parsed back from their JSON messages."""
    parsed = F.from_json(utf8_text(F.col("value")), EVENT_SCHEMA, _JSON_OPTIONS).alias("e")
    return messages.select("topic", "partition", utf8_text(F.col("key")).alias("key_text"), parsed).select(
        "topic", "partition", "key_text", *[F.col(f"e.{f.name}") for f in EVENT_SCHEMA.fields]
    )


def events_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the events table as JSON messages and read every message back."""
    events = read_table(spark, data_dir, "events", EVENT_SCHEMA)
    out = new_work_dir(spark, "events-topics")
    topics.publish(events_as_messages(events), out)
    return events_from_messages(topics.read_topics(spark, out))


def topic_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lost and redelivered messages of all archived topics."""
    tables = [read_table(spark, data_dir, t).select("topic", "partition", "offset") for t in ("topic_messages", "image_messages", "staff_messages")]
    return ops.topic_completeness(tables[0].unionByName(tables[1]).unionByName(tables[2]))


# DuckDB statements over the same tables that state what the message jobs return.
DEDUPE_MESSAGES_SQL = "SELECT DISTINCT key, value, topic, partition, \"offset\", timestamp FROM topic_messages"

ROUTE_BY_INITIAL_SQL = """
SELECT partition, "offset", name,
       CAST(CASE WHEN length(name) > 0 AND substr(name, 1, 1) < 'N' THEN 0 ELSE 1 END AS INTEGER) AS route
FROM (SELECT DISTINCT partition, "offset", decode(value) AS name FROM topic_messages WHERE topic = 'names')
"""

CONSOLE_LINES_TO_MESSAGES_SQL = """
SELECT partition, "offset", substr(line, 1, instr(line, ',') - 1) AS key, substr(line, instr(line, ',') + 1) AS value
FROM (SELECT DISTINCT partition, "offset", decode(value) AS line FROM topic_messages WHERE topic = 'console')
WHERE instr(line, ',') > 0
"""

TOPIC_HEAD_SQL = """
SELECT partition, "offset", decode(value) AS value_text
FROM (SELECT DISTINCT partition, "offset", value FROM topic_messages WHERE topic = 'names')
ORDER BY "offset", partition LIMIT 10
"""

EVENTS_TO_TOPIC_SQL = """
SELECT event_type AS topic, CAST(((user_id % 3) + 3) % 3 AS INTEGER) AS partition, CAST(user_id AS VARCHAR) AS key_text,
       event_id, ts, user_id, event_type, value, props
FROM events WHERE user_id IS NOT NULL AND event_type IS NOT NULL
"""
