"""Structured Streaming jobs.

Each job reads its input as a stream (a Kafka topic, or new files in a folder),
keeps progress in a checkpoint, and runs with ``trigger(availableNow=True)``:
it consumes what is there and stops; the next run on the same checkpoint
resumes where the last one stopped. Restarting on a fresh checkpoint starts
from the beginning. Stateful steps (deduplication, aggregation) keep their
state in the checkpoint too; large state belongs in the RocksDB state store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from millrace.functions.messages import MESSAGE_ID, message_id, utf8_text
from millrace.functions.numbers import trim_white
from millrace.operators import kv, messages, records, scoring, staff
from millrace.operators import text as text_ops
from millrace.sources import topics
from millrace.streaming.sinks import keyed_log_writer, read_keyed_log, read_once_log, run_to_end
from millrace.streaming.totals import SeenMessages, TotalsLog


def _start(df: DataFrame, checkpoint: str, *, foreach=None, mode: str = "update", path: str | None = None,
           fmt: str = "parquet", partition_by: list[str] | None = None, state_partitions: int | None = None):
    """Start an ``availableNow`` query.

    A stateful query fixes its number of state partitions at its first start,
    from ``spark.sql.shuffle.partitions``; it is set to ``state_partitions``
    (default: the cluster's core count) only while the query starts.
    """
    writer = df.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if foreach is not None:
        writer = writer.outputMode(mode).foreachBatch(foreach)
    else:
        writer = writer.outputMode("append").format(fmt).option("path", path)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
    return with_state_partitions(df.sparkSession, state_partitions, writer.start)


def with_state_partitions(spark: SparkSession, partitions: int | None, start):
    """Call ``start`` with ``spark.sql.shuffle.partitions`` set to the state partition count."""
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(partitions or spark.sparkContext.defaultParallelism))
    try:
        return start()
    finally:
        spark.conf.set(key, previous)


# Text ---------------------------------------------------------------------------------------------

def running_word_counts(lines: DataFrame, text: str = "value") -> DataFrame:
    """Streaming a-to-f word counts (update mode: changed words per micro-batch)."""
    return text_ops.word_count(lines, text)


def stream_word_count(lines: DataFrame, sink: str, checkpoint: str, state_partitions: int | None = None) -> None:
    """Run the running word count over all available lines into a keyed sink."""
    run_to_end(_start(running_word_counts(lines), checkpoint, foreach=keyed_log_writer(sink, ["word"], ["n"]),
                      state_partitions=state_partitions))


def word_counts_from_sink(spark: SparkSession, sink: str) -> DataFrame:
    return read_keyed_log(spark, sink, ["word"], ["n"]).select("word", "n")


# Key-value ----------------------------------------------------------------------------------------

def stream_to_kv(writes: DataFrame, sink: str, checkpoint: str, state_partitions: int | None = None) -> None:
    """Keep the latest value per ``(namespace, key)`` from a stream of writes in a keyed sink."""
    run_to_end(_start(kv.kv_latest(writes), checkpoint, foreach=keyed_log_writer(sink, ["namespace", "key"], ["seq"]),
                      state_partitions=state_partitions))


def kv_from_sink(spark: SparkSession, sink: str) -> DataFrame:
    return read_keyed_log(spark, sink, ["namespace", "key"], ["seq"]).select("namespace", "key", "value", "seq")


# Messages -----------------------------------------------------------------------------------------

def copy_topic(source: DataFrame, sink: str, checkpoint: str) -> None:
    """A consumer copying every delivery of a topic into a Parquet table (exactly-once file sink).

    Redelivered copies are dropped when the table is read, so the consumer keeps no state.
    """
    rows = source.select(*message_id(source), "key", "value")
    run_to_end(_start(rows, checkpoint, path=sink))


def copied_topic(spark: SparkSession, sink: str) -> DataFrame:
    return messages.dedupe_messages(spark.read.parquet(sink))


def follow_topic(source: DataFrame, sink: str, checkpoint: str):
    """Starts a live consumer that delivers every message of ``source`` to ``sink``, with the number of its batch.

    Returns the running query. A batch that is repeated after a failure replaces what it delivered before.
    """
    def deliver(batch: DataFrame, batch_id: int) -> None:
        batch.select(*MESSAGE_ID, "key", "value").write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    return source.writeStream.option("checkpointLocation", checkpoint).foreachBatch(deliver).start()


def followed_topic(spark: SparkSession, sink: str) -> DataFrame:
    """``topic, partition, offset, key, value, batch`` of what a consumer delivered; redelivered copies count in their first batch."""
    first = F.min(F.struct(F.col("batch").cast("bigint").alias("batch"), "key", "value")).alias("m")
    return spark.read.parquet(sink).groupBy(*MESSAGE_ID).agg(first).select(*MESSAGE_ID, "m.key", "m.value", "m.batch")


def minute_counts(source: DataFrame, sink: str, checkpoint: str) -> None:
    """Logs identity, time and size of every delivery; late messages are rows like any others."""
    rows = source.select(*message_id(source), "timestamp", F.octet_length("value").alias("size"))
    run_to_end(_start(rows, checkpoint, path=sink))


def minute_counts_from_sink(spark: SparkSession, sink: str) -> DataFrame:
    """Messages and bytes per topic per event-time minute, each message counted once."""
    return messages.minute_counts(messages.dedupe_messages(spark.read.parquet(sink)), F.col("size"))


def _activity_log(spark: SparkSession, sink: str) -> TotalsLog:
    return TotalsLog(spark, sink, ["user", "slot"], {"started": F.min, "ended": F.max, "messages": F.sum, "notes": F.sum})


def user_activity(source: DataFrame, sink: str, checkpoint: str) -> None:
    """Keeps up each user's activity per half hour from the notes and console topics.

    Late messages add to their own half hour, and redelivered ones count once.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = SeenMessages(spark, f"{checkpoint}/seen", message_id(batch))
        fresh = seen.unseen(batch, batch_id).persist()
        try:
            _activity_log(spark, sink).add(messages.activity(fresh), batch_id)
            seen.add(fresh, batch_id)
        finally:
            fresh.unpersist()

    run_to_end(_start(source.where(F.col("topic").isin("notes", "console")), checkpoint, foreach=write, mode="append"))


def sessions_from_sink(spark: SparkSession, sink: str) -> DataFrame:
    """``user, started, ended, messages, notes`` of every session so far."""
    return messages.sessions(_activity_log(spark, sink).read())


# Scoring ------------------------------------------------------------------------------------------

SCORE_MESSAGE_SCHEMA = StructType(
    [StructField("imageKey", LongType())] + [StructField(f"pred{i}", DoubleType()) for i in range(scoring.CLASSES)]
)


def _batch_run(checkpoint: str, batch_id: int) -> str:
    """The name under which a query publishes a micro-batch, the same when it is replayed."""
    return f"{uuid.uuid5(uuid.NAMESPACE_URL, checkpoint).hex[:16]}-{batch_id}"


def score_stream(requests: DataFrame, location: str, checkpoint: str, loader, dim: int,
                 out_topic: str = "digit_scores", quarantine_topic: str = "digit_requests_rejected",
                 options: dict[str, str] | None = None) -> None:
    """Streaming scoring: requests from a topic, JSON scores to ``out_topic``.

    Rejected requests go to ``quarantine_topic`` as they came, keyed by the reason.
    They pass the model as zero vectors, so that one pass over a micro-batch reads,
    parses and answers all requests; only the answers are kept until they are
    published. A replayed micro-batch adds nothing. Which messages were handled is
    kept beside the checkpoint's own files, one bit each.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        seen = SeenMessages(batch.sparkSession, f"{checkpoint}/seen", message_id(batch))
        checked = records.checked_requests(records.request_rows(seen.unseen(batch, batch_id)), dim)
        request = F.struct(F.struct(*message_id(batch)).alias("id"), "key", "reason", F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"))
        usable = F.coalesce("features", F.array_repeat(F.lit(0.0).cast("float"), dim))
        rows = records.rows_where(checked, F.lit(True), [request.alias("request"), usable.alias("features")])
        scored = scoring.widen_scores(scoring.batch_score(rows, loader, dim, key="request"), key="key.key", keep=("key",))
        valid = F.col("key.reason").isNull()
        scores = F.encode(F.to_json(F.struct(*scoring.score_columns())), "UTF-8")
        answers = scored.select(
            "key.id", F.encode("key.reason", "UTF-8").alias("key"), F.when(valid, scores).otherwise(F.col("key.value")).alias("value"),
            F.when(valid, F.lit(out_topic)).otherwise(F.lit(quarantine_topic)).alias("topic")).persist()
        try:
            topics.publish(answers.drop("id"), location, options=options, run=_batch_run(checkpoint, batch_id))
            seen.add(answers.select("id.*"), batch_id)
        finally:
            answers.unpersist()

    run_to_end(_start(requests, checkpoint, foreach=write, mode="append"))


def scores_from_topic(spark: SparkSession, location: str, out_topic: str = "digit_scores") -> DataFrame:
    """Score messages parsed back into ``imageKey, pred0..``."""
    msgs = topics.read_topics(spark, location, [out_topic])
    parsed = F.from_json(utf8_text(F.col("value")), SCORE_MESSAGE_SCHEMA).alias("s")
    return msgs.select(parsed).select("s.*")


def request_lines_to_messages(lines: DataFrame, dim: int) -> DataFrame:
    """Valid keyed lines as JSON request messages with a null key."""
    checked = records.check_keyed_lines(lines, dim)
    valid = records.rows_where(checked, F.col("reason").isNull(), ["key", "value"])
    payload = F.substring_index(F.col("value"), ":", -1)
    return valid.select(
        F.lit(None).cast("binary").alias("key"),
        F.encode(F.to_json(F.struct(F.col("key").alias("key"), trim_white(payload).alias("image"))), "UTF-8").alias("value"),
    )


def files_to_topic(spark: SparkSession, directory: str, location: str, checkpoint: str, dim: int,
                   topic: str = "digit_requests", max_files: int = 1) -> None:
    """Publish valid keyed lines of text files as JSON requests, ``max_files`` files per trigger.

    A micro-batch replayed after a failure replaces what it published in a topic
    folder; Kafka gets it again (at least once, as from any producer).
    """
    lines = spark.readStream.option("maxFilesPerTrigger", str(max_files)).option("lineSep", "\n").text(directory)

    def publish(batch: DataFrame, batch_id: int) -> None:
        topics.publish(request_lines_to_messages(batch, dim).withColumn("topic", F.lit(topic)), location,
                       run=_batch_run(checkpoint, batch_id))

    run_to_end(_start(lines, checkpoint, foreach=publish, mode="append"))


REQUEST_JSON = StructType([StructField("key", LongType()), StructField("image", StringType())])


def requests_from_topic(spark: SparkSession, location: str, topic: str = "digit_requests") -> DataFrame:
    msgs = topics.read_topics(spark, location, [topic])
    return msgs.select(F.from_json(utf8_text(F.col("value")), REQUEST_JSON).alias("r")).select("r.key", "r.image")


# Staff topic ----------------------------------------------------------------------------------------

def staff_audit(source: DataFrame, sink: str, quarantine: str, checkpoint: str) -> None:
    """Decoded staff messages with readable keys into a log; undecodable ones quarantined."""

    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = staff.decode_staff_messages(batch).persist()
        try:
            staff.staff_audit(decoded).write.mode("append").parquet(sink)
            staff.staff_rejects(decoded).write.mode("append").parquet(quarantine)
        finally:
            decoded.unpersist()

    run_to_end(_start(source, checkpoint, foreach=write, mode="append"))


def audit_from_sink(spark: SparkSession, sink: str) -> DataFrame:
    return read_once_log(spark, sink, MESSAGE_ID)


def staff_to_table(source: DataFrame, url: str, table: str, quarantine: str, checkpoint: str,
                   properties: dict[str, str] | None = None) -> None:
    """Apply each micro-batch of a framed-Avro staff stream to a relational table by upsert."""
    from millrace.plans.staff_jobs import upsert_staff_rows

    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = staff.decode_staff_messages(batch).persist()
        try:
            staff.staff_rejects(decoded).write.mode("append").parquet(quarantine)
            upsert_staff_rows(staff.staff_rows(decoded), url, table, properties)
        finally:
            decoded.unpersist()

    run_to_end(_start(source, checkpoint, foreach=write, mode="append"))
