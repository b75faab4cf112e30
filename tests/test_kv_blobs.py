import datetime as dt
import hashlib
import os

from millrace.operators import kv
from millrace.plans import kv_jobs
from millrace.sources import blobs

WRITES = "namespace int, key string, value binary, seq long"


def _writes(spark, rows):
    return spark.createDataFrame([(n, k, bytearray(v), s) for n, k, v, s in rows], WRITES)


def test_latest_and_lookup(spark):
    w = _writes(spark, [(0, "k", b"10", 1), (0, "k", b"20", 2), (1, "k", b"x", 3), (0, "k", b"20", 2), (0, "other", b"o", 0)])
    latest = {(r.namespace, r.key): (bytes(r.value), r.seq) for r in kv.kv_latest(w).collect()}
    assert latest == {(0, "k"): (b"20", 2), (1, "k"): (b"x", 3), (0, "other"): (b"o", 0)}
    found = {(r.namespace, r.key): None if r.value is None else bytes(r.value) for r in kv.kv_lookup(w).collect()}
    assert found == {(0, "k"): b"20", (1, "k"): b"x", (0, "other"): b"o", (1, "other"): None}


def test_lookup_keys_join(spark):
    w = _writes(spark, [(0, "k", b"1", 1)])
    keys = spark.createDataFrame([(0, "k"), (0, "K"), (1, "k")], "namespace int, key string")
    got = {(r.namespace, r.key): r.value for r in kv.lookup_keys(kv.kv_latest(w), keys).collect()}
    assert got[(0, "k")] == bytearray(b"1") and got[(0, "K")] is None and got[(1, "k")] is None


def test_latest_row_nulls_lowest(spark):
    t = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame(
        [(1, 1, None, "a"), (1, 2, t, None), (1, 2, t, "b"), (1, 2, t, "b"), (2, 5, None, "z")],
        "user_id long, event_id long, ts timestamp_ntz, event_type string",
    )
    got = {r.user_id: (r.event_id, r.event_type) for r in kv.latest_row(df, "user_id", ["ts", "event_id"], ["event_type"]).collect()}
    assert got == {1: (2, "b"), 2: (5, "z")}


def test_blob_export_is_byte_exact_and_contained(spark, tmp_path):
    # Made-up keys that try to escape the folder or collide by case.
    all_bytes = bytes(range(256))
    rows = [(1, "../x", all_bytes, 1), (1, "a/b", b"ab", 2), (1, "", b"", 3), (1, "A", b"upper", 4),
            (1, "a", b"lower", 5), (1, "ü " * 150, b"long", 6), (0, "skip", b"text", 7)]
    target = tmp_path / "out"
    got = {r.key: (r.length, r.md5) for r in kv_jobs.export_store(spark, _writes(spark, rows), str(target)).collect()}
    expected = {k: (len(v), hashlib.md5(v).hexdigest()) for n, k, v, _ in rows if n == 1}
    assert got == expected
    names = os.listdir(target)
    assert all("/" not in n and n not in (".", "..") for n in names)
    assert not any(n.startswith(".part-") for n in names)
    assert len([n for n in names if n[:2] in ("k_", "h_")]) == 6


def test_blob_messages_keep_empty_files(spark):
    files = spark.createDataFrame([("file:/a b", dt.datetime(2024, 1, 1), 0, bytearray(b""))],
                                  "path string, modification_time timestamp, length long, content binary")
    row = blobs.blob_messages(files).first()
    assert row.key == "file:/a b" and bytes(row.value) == b"" and row.length == 0


def test_blob_roundtrip_on_table(spark, sf_test):
    import pyarrow.parquet as pq

    source = pq.read_table(f"{sf_test}/blob_files.parquet").to_pylist()
    got = {r.path: (r.length, r.md5) for r in kv_jobs.blob_roundtrip(spark, sf_test).collect()}
    assert got == {f["path"]: (len(f["content"]), hashlib.md5(f["content"]).hexdigest()) for f in source}


def test_folder_read_includes_empty_files(spark, tmp_path):
    (tmp_path / "a b.txt").write_bytes(b"xy")
    (tmp_path / "none").write_bytes(b"")
    got = {r.path.rsplit("/", 1)[1]: (r.length, bytes(r.content)) for r in blobs.read_blob_files(spark, str(tmp_path)).collect()}
    assert sorted(got.values()) == [(0, b""), (2, b"xy")]


def test_every_file_of_a_folder_tree_becomes_a_message(spark, tmp_path):
    files = {"a/b/c/deep.bin": b"\x00\xff", "a/x [1]%2F.bin": b"one", "a/empty.done": b"", "top é.txt": b"two", "_hidden/.dot": b"three"}
    for name, data in files.items():
        path = tmp_path / "tree" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(data)
    (tmp_path / "tree" / "no files here").mkdir()
    rows = kv_jobs.folder_ingest(spark, str(tmp_path / "tree"), str(tmp_path / "topic")).collect()
    assert {r.key: (bytes(r.value), r.length) for r in rows} == {k: (v, len(v)) for k, v in files.items()} and len(rows) == len(files)
