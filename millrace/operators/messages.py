"""Operators on message envelopes (``key, value, topic, partition, offset, timestamp``).

Topics are delivered at least once, so an archive may hold several copies of a
message; ``(topic, partition, offset)`` identifies it. Every operator here that
speaks of messages removes the copies first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from millrace.functions.messages import json_of, key_text, message_id, typed_json_fields, utf8_text


def dedupe_messages(df: DataFrame) -> DataFrame:
    """One row per message: ``(topic, partition, offset)``, and ``run`` in a topic folder; idempotent."""
    return df.dropDuplicates(message_id(df))


def message_audit(df: DataFrame) -> DataFrame:
    """Readable table of messages: decoded key text and value text."""
    staged = dedupe_messages(df).withColumn("_key_json", json_of(F.col("key")))
    return staged.select(
        "topic", "partition", "offset",
        key_text(F.col("key"), F.col("_key_json")).alias("key_text"),
        utf8_text(F.col("value")).alias("value_text"),
    )


def route_code(text: Column, boundary: str = "N") -> Column:
    """0 when the text is non-empty and its first character sorts before ``boundary``, else 1.

    The comparison is by character code, so it is case-sensitive: lower-case
    initials go to 1 and digits to 0. Null and empty text go to 1.
    """
    return (
        F.when((F.length(text) > 0) & (F.substring(text, 1, 1) < F.lit(boundary)), F.lit(0))
        .otherwise(F.lit(1))
        .cast("int")
    )


def route_by_initial(df: DataFrame, boundary: str = "N") -> DataFrame:
    """Output partition of each name message from the first character of its value."""
    named = dedupe_messages(df).select("partition", "offset", utf8_text(F.col("value")).alias("name"))
    return named.withColumn("route", route_code(F.col("name"), boundary))


def split_key_value_lines(df: DataFrame, sep: str = ",", keep: tuple[str, ...] = ("partition", "offset")) -> tuple[DataFrame, DataFrame]:
    """Typed ``key<sep>value`` lines into keyed messages, split at the first separator.

    Returns ``(accepted, rejected)``: accepted has ``*keep, key, value``;
    rejected holds lines without a separator and null values.
    """
    lines = dedupe_messages(df).select(*keep, utf8_text(F.col("value")).alias("line"))
    at = F.instr(F.col("line"), sep)
    accepted = lines.where(at > 0).select(
        *keep,
        F.substring_index(F.col("line"), sep, 1).alias("key"),
        F.expr(f"substr(line, instr(line, '{sep}') + {len(sep)})").alias("value"),
    )
    rejected = lines.where(F.coalesce(at, F.lit(0)) == 0)
    return accepted, rejected


NOTE_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("user", StringType()),
        StructField("text", StringType()),
        StructField("sent", LongType()),
        StructField("tags", ArrayType(StringType())),
    ]
)


def json_messages_to_rows(df: DataFrame, schema: StructType, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Typed rows from JSON message values, with a ``corrupt`` column for undecodable ones."""
    staged = dedupe_messages(df).withColumn("_json", json_of(F.col("value")))
    corrupt, fields = typed_json_fields(F.col("value"), schema, F.col("_json"))
    return staged.select(*keep, *fields, corrupt)


def topic_head(df: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` distinct messages by offset, then partition (a per-task top-n, merged once)."""
    firsts = dedupe_messages(df).orderBy("offset", "partition").limit(n)
    return firsts.select("partition", "offset", utf8_text(F.col("value")).alias("value_text"))


def minute_counts(df: DataFrame, size: Column | None = None) -> DataFrame:
    """Messages and value bytes per topic per UTC minute of the message timestamp; ``size`` may hold a value's bytes."""
    return (
        df.groupBy("topic", F.window("timestamp", "1 minute").start.alias("window_start"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.coalesce(F.sum(F.octet_length("value") if size is None else size), F.lit(0)).cast("bigint").alias("bytes"),
        )
    )


def distinct_keys_approx(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per topic: estimated distinct non-null key byte strings, and exact distinct messages."""
    return (
        dedupe_messages(df)
        .groupBy("topic")
        .agg(
            F.approx_count_distinct(F.hex("key"), rsd).cast("double").alias("keys"),
            F.count(F.lit(1)).alias("messages"),
        )
    )


def rows_to_json_messages(df: DataFrame, topic: str, key: str | None = None) -> DataFrame:
    """Each row as one UTF-8 JSON message (nulls written as null) for ``topic``; null key unless given."""
    value = F.encode(F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"}), "UTF-8")
    k = F.encode(F.col(key).cast("string"), "UTF-8") if key else F.lit(None).cast("binary")
    return df.select(k.alias("key"), value.alias("value"), F.lit(topic).alias("topic"))


def topic_completeness(df: DataFrame) -> DataFrame:
    """Distinct messages, copies and missing offsets of each topic partition.

    A gap starts where an offset's successor is in no row. Successors are looked
    up by their full identity, so a large partition is spread over all tasks.
    """
    ident = ["topic", "partition", "offset"]
    seen = df.groupBy(*ident).agg(F.count("*").alias("rows"))
    totals = seen.groupBy("topic", "partition").agg(
        F.count("*").alias("messages"), (F.sum("rows") - F.count("*")).alias("copies"),
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"))
    after = seen.select("topic", "partition", (F.col("offset") + 1).alias("offset"))
    gaps = after.join(seen.select(*ident), ident, "left_anti").groupBy("topic", "partition").agg(F.min("offset").alias("gap"))
    missing = F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages")
    return totals.join(gaps, ["topic", "partition"], "left").select(
        *totals.columns, missing.alias("missing"), F.when(missing > 0, F.col("gap")).alias("first_missing"))


#: Longest pause within a session, in microseconds.
PAUSE = 30 * 60 * 1_000_000


def activity(df: DataFrame) -> DataFrame:
    """``user, slot, started, ended, messages, notes``: what each user sent in each half hour.

    Counts note and console messages that name a user. A slot is as long as the longest
    pause within a session, so its messages always belong to one session.
    """
    notes = json_messages_to_rows(df.where("topic = 'notes'"), NOTE_SCHEMA, keep=("timestamp",)).select("user", "timestamp", F.lit(1).alias("note"))
    lines, _ = split_key_value_lines(df.where("topic = 'console'"), keep=("timestamp",))
    sent = notes.unionByName(lines.select(F.col("key").alias("user"), "timestamp", F.lit(0).alias("note"))).where("user <> ''")
    return sent.groupBy("user", F.floor(F.unix_micros("timestamp") / PAUSE).alias("slot")).agg(
        F.min("timestamp").alias("started"), F.max("timestamp").alias("ended"), F.count("*").alias("messages"), F.sum("note").alias("notes"))


def sessions(slots: DataFrame) -> DataFrame:
    """``user, started, ended, messages, notes`` per session, from the rows of :func:`activity`.

    A session ends at a pause of more than 30 minutes. A user has at most 48 rows for
    each day, however many messages they send, so ordering them by user stays light.
    """
    by_time = Window.partitionBy("user").orderBy("slot")
    pause = F.unix_micros("started") - F.unix_micros(F.lag("ended").over(by_time))
    numbered = slots.withColumn("first", F.coalesce(pause > PAUSE, F.lit(True)).cast("int")).withColumn("session", F.sum("first").over(by_time))
    return numbered.groupBy("user", "session").agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("messages").alias("messages"), F.sum("notes").alias("notes")).drop("session")
