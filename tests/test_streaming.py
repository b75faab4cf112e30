import datetime as dt

import pytest

from millrace.operators import kv, messages
from millrace.streaming import jobs

ENVELOPE = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
T0 = dt.datetime(2026, 3, 1, 12, 0, 0, tzinfo=dt.timezone.utc)


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(str(folder / "*"))


@pytest.fixture
def folders(tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    return src, str(tmp_path / "sink"), str(tmp_path / "ckpt")


def test_stream_to_kv_equals_batch(spark, folders):
    src, sink, ckpt = folders
    schema = "namespace int, key string, value binary, seq long"
    parts = [
        [(0, "k", bytearray(b"1"), 1), (0, "k", bytearray(b"3"), 3)],
        [(0, "k", bytearray(b"2"), 2), (1, "k", bytearray(b""), 4), (0, "k", bytearray(b"3"), 3)],
        [(1, "../x", bytearray(bytes(range(256))), 5)],
    ]
    for i, rows in enumerate(parts):
        spark.createDataFrame(rows, schema).write.parquet(str(src / f"p{i}"))
        jobs.stream_to_kv(_stream(spark, src, schema), sink, ckpt)
    jobs.stream_to_kv(_stream(spark, src, schema), sink, ckpt)
    everything = spark.read.parquet(str(src / "*"))
    expected = {(r.namespace, r.key): (bytes(r.value), r.seq) for r in kv.kv_latest(everything).collect()}
    got = {(r.namespace, r.key): (bytes(r.value), r.seq) for r in jobs.kv_from_sink(spark, sink).collect()}
    assert got == expected


def _envelopes(spark, rows):
    return spark.createDataFrame([(None, v if v is None else bytearray(v), t, p, o, ts) for v, t, p, o, ts in rows], ENVELOPE)


def test_copy_topic_resumes_without_repeats(spark, folders):
    src, sink, ckpt = folders
    first = [(b"a", "t", 0, 0, T0), (b"b", "t", 0, 1, T0), (b"a", "t", 0, 0, T0)]
    _envelopes(spark, first).write.parquet(str(src / "p0"))
    jobs.copy_topic(_stream(spark, src, ENVELOPE), sink, ckpt)
    jobs.copy_topic(_stream(spark, src, ENVELOPE), sink, ckpt)
    assert jobs.copied_topic(spark, sink).count() == 2
    _envelopes(spark, [(b"b", "t", 0, 1, T0), (b"c", "t", 1, 0, T0)]).write.parquet(str(src / "p1"))
    jobs.copy_topic(_stream(spark, src, ENVELOPE), sink, ckpt)
    assert sorted((r.partition, r.offset) for r in jobs.copied_topic(spark, sink).collect()) == [(0, 0), (0, 1), (1, 0)]


def test_minute_counts_stream_keeps_late_messages(spark, folders):
    src, sink, ckpt = folders
    late = T0 - dt.timedelta(hours=6)
    _envelopes(spark, [(b"ab", "t", 0, 0, T0), (b"c", "t", 0, 1, T0 + dt.timedelta(minutes=1))]).write.parquet(str(src / "p0"))
    _envelopes(spark, [(b"xyz", "t", 0, 2, late), (b"ab", "t", 0, 0, T0), (b"d", "t", 1, 0, T0)]).write.parquet(str(src / "p1"))
    jobs.minute_counts(_stream(spark, src, ENVELOPE), sink, ckpt)
    batch = messages.minute_counts(messages.dedupe_messages(spark.read.parquet(str(src / "*"))))
    assert sorted(map(tuple, jobs.minute_counts_from_sink(spark, sink).collect())) == sorted(map(tuple, batch.collect()))


def _direct_sessions(rows):
    """Sessions of ``(user, time, is_note)`` rows, one message after the other."""
    found = {}
    for user, at, note in sorted(rows):
        own = found.setdefault(user, [])
        if not own or at - own[-1][1] > dt.timedelta(minutes=30):
            own.append([at, at, 0, 0])
        own[-1][1:] = [at, own[-1][2] + 1, own[-1][3] + note]
    return sorted((user, *s) for user, own in found.items() for s in own)


def test_sessions_join_late_messages_and_count_copies_once(spark, folders, monkeypatch):
    import random

    from millrace.streaming import totals

    monkeypatch.setattr(totals, "FAN_IN", 2)
    src, sink, ckpt = folders
    rng, rows, expected = random.Random(4), [], []
    for i in range(120):  # made-up messages of three users, in no order of time
        user, at, note = rng.choice("abé"), T0 + dt.timedelta(minutes=rng.choice([0, 30, 31]) * rng.randrange(40), seconds=rng.choice([0, 0, 1])), i % 2
        value = f'{{"user": "{user}"}}' if note else f"{user},hello, you"
        rows.append((value.encode(), "notes" if note else "console", i % 3, i * 1000, at))
        expected.append((user, at, note))
    odd = [(b'{"user": ""}', "notes", 0, 7, T0), (b"no comma", "console", 0, 8, T0), (b",x", "console", 0, 9, T0),
           (b"", "notes", 0, 10, T0), (b'{"user": 5}', "notes", 0, 11, T0), (b"a,b", "names", 0, 12, T0)]
    parts = [rows[:40] + odd, rows[30:70] + rows[:3], rows[60:100], rows[100:] + rows[::7], rows[:50]]
    for k, part in enumerate(parts):
        _envelopes(spark, part).write.parquet(str(src / f"p{k}"))
        if k != 1:
            jobs.user_activity(_stream(spark, src, ENVELOPE), sink, ckpt)
    got = [(r.user, r.started.astimezone(dt.timezone.utc), r.ended.astimezone(dt.timezone.utc), r.messages, r.notes)
           for r in jobs.sessions_from_sink(spark, sink).collect()]
    assert sorted(got) == _direct_sessions(expected)


def test_replayed_batch_sees_only_earlier_messages(spark, tmp_path):
    from millrace.streaming.totals import SeenMessages

    batch = lambda *offsets: spark.createDataFrame([("t", 0, o) for o in offsets], "topic string, partition int, offset long")
    seen = SeenMessages(spark, str(tmp_path / "seen"), ["topic", "partition", "offset"])
    unseen = lambda rows, n: sorted(r.offset for r in seen.unseen(rows, n).collect())
    seen.add(batch(0, 7, 8, 32_767, 32_768, 2**40), 0)
    assert unseen(batch(0, 1, 7, 8, 9, 32_767, 32_768, 32_769, 2**40, 2**40 + 1), 1) == [1, 9, 32_769, 2**40 + 1]
    seen.add(batch(1, 9), 1)
    assert unseen(batch(1, 9, 0), 1) == [1, 9]
    assert unseen(batch(1, 9, 0, 2), 2) == [2]
