import datetime as dt
import json

from millrace.operators import messages as ops

ENVELOPE = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
T0 = dt.datetime(2026, 3, 1, 12, 0, 30, tzinfo=dt.timezone.utc)


def _msgs(spark, values, topic="t", keys=None):
    rows = []
    for i, v in enumerate(values):
        k = keys[i] if keys else None
        rows.append((None if k is None else bytearray(k), None if v is None else bytearray(v), topic, i % 2, i, T0))
    return spark.createDataFrame(rows, ENVELOPE)


def test_route_by_initial(spark):
    # Made-up names.
    names = ["Mia", "9", " Ann", "Ned", "alice", "Émile", "", None, "𝒜"]
    df = _msgs(spark, [None if n is None else n.encode() for n in names], "names")
    got = {r.name: r.route for r in ops.route_by_initial(df).collect()}
    assert got == {"Mia": 0, "9": 0, " Ann": 0, "Ned": 1, "alice": 1, "Émile": 1, "": 1, None: 1, "𝒜": 1}


def test_split_key_value_lines(spark):
    # Made-up console lines.
    lines = [b"k,v,w", b",x", b"x,", b"nocomma", None, b"a,b"]
    accepted, rejected = ops.split_key_value_lines(_msgs(spark, lines, "console"))
    got = sorted((r.key, r.value) for r in accepted.collect())
    assert got == [("", "x"), ("a", "b"), ("k", "v,w"), ("x", "")]
    assert rejected.count() == 2


def test_message_audit_key_text(spark):
    # Made-up message keys: JSON strings, JSON numbers, bare text and broken bytes.
    keys = [None, b'"u0042"', b"42", b"u0042", b"\xff\xfe", b'{"a": 1}', b'"k', b' "s" ']
    df = _msgs(spark, [b"v"] * len(keys), keys=keys)
    got = [r.key_text for r in ops.message_audit(df).orderBy("offset").collect()]
    assert got == ["", "u0042", "42", "u0042", "��", '{"a": 1}', '"k', "s"]


def test_dedupe_is_idempotent(spark):
    df = _msgs(spark, [b"a", b"b", b"c"])
    doubled = df.union(df)
    once = ops.dedupe_messages(doubled)
    assert once.count() == 3
    assert sorted(map(tuple, ops.dedupe_messages(once).collect())) == sorted(map(tuple, once.collect()))


def test_notes_decoding(spark):
    # Made-up notes: typed fields, wrong types, escapes, broken JSON and bytes.
    values = [
        json.dumps({"id": 1, "user": "u1", "text": "ζ", "sent": 5, "tags": ["a", None]}, ensure_ascii=True).encode(),
        json.dumps({"id": 1, "user": "u1", "text": "ζ", "sent": 5}, ensure_ascii=False).encode(),
        b'{"id": "2", "user": 3, "text": null, "sent": 1.5, "tags": [1], "x": 0}',
        b'{"id": 3',
        b"\xff",
        b"[1]",
        None,
    ]
    got = {r.offset: r for r in ops.json_messages_to_rows(_msgs(spark, values), ops.NOTE_SCHEMA).collect()}
    assert (got[0].id, got[0].user, got[0].text, got[0].sent, got[0].tags, got[0].corrupt) == (1, "u1", "ζ", 5, ["a", None], None)
    assert got[1].text == got[0].text and got[1].tags is None
    assert (got[2].id, got[2].user, got[2].text, got[2].sent, got[2].tags, got[2].corrupt) == (None, None, None, None, None, None)
    assert got[3].corrupt == '{"id": 3' and got[3].id is None
    assert got[4].corrupt == "�"
    assert got[5].corrupt == "[1]"
    assert got[6].corrupt is None and got[6].id is None


def test_topic_head_order(spark):
    df = _msgs(spark, [f"m{i}".encode() for i in range(30)])
    got = [(r.partition, r.offset) for r in ops.topic_head(df.union(df), 10).collect()]
    assert got == sorted(got, key=lambda p: (p[1], p[0])) and len(got) == 10 and got[0] == (0, 0)


def test_minute_counts_batch(spark):
    rows = [
        (None, bytearray(b"abc"), "t", 0, 0, T0),
        (None, None, "t", 0, 1, T0 + dt.timedelta(seconds=20)),
        (None, bytearray(b"z"), "t", 0, 2, T0 + dt.timedelta(seconds=40)),
    ]
    got = {(r.window_start.minute, r.messages, r.bytes) for r in ops.minute_counts(spark.createDataFrame(rows, ENVELOPE)).collect()}
    assert got == {(0, 2, 3), (1, 1, 1)}


def test_distinct_keys_per_topic(spark):
    df = _msgs(spark, [b"v"] * 5, keys=[b'"u1"', b"u1", None, b"u1", b"u2"]).union(_msgs(spark, [b"v"], "empty"))
    got = {r.topic: (r.keys, r.messages) for r in ops.distinct_keys_approx(df).collect()}
    assert got == {"t": (3.0, 5), "empty": (0.0, 1)}


def test_only_whole_json_values_count(spark):
    # Made-up messages: broken off, followed by more text, and with a member named twice.
    texts = ['{"id": 1}', '{"id": 1} x', '{"id": 1', "1] x", "1,2", "", '{"id": 1, "id": 2}', '"u1"', '"u1" x']
    df = spark.createDataFrame([(bytearray(t.encode()), "notes", 0, i) for i, t in enumerate(texts)], "value binary, topic string, partition int, offset long")
    rows = sorted(ops.json_messages_to_rows(df, ops.NOTE_SCHEMA).collect(), key=lambda r: r.offset)
    assert [r.id for r in rows] == [1, None, None, None, None, None, 2, None, None]
    assert [r.corrupt is None for r in rows] == [True, False, False, False, False, False, True, False, False]
    keys = df.withColumnRenamed("value", "key").withColumn("value", ops.F.lit(None).cast("binary"))
    assert [r.key_text for r in ops.message_audit(keys).orderBy("offset").collect()][7:] == ["u1", '"u1" x']


def test_completeness_finds_gaps_and_copies(spark):
    rows = [("a", 0, o) for o in (3, 4, 4, 7, 8, 11)] + [("a", 1, 5), ("b", 0, 1), ("b", 0, 2)]
    got = {tuple(r)[:2]: tuple(r)[2:] for r in ops.topic_completeness(spark.createDataFrame(rows, "topic string, partition int, offset long")).collect()}
    assert got == {("a", 0): (5, 1, 3, 11, 4, 5), ("a", 1): (1, 0, 5, 5, 0, None), ("b", 0): (2, 0, 1, 2, 0, None)}
