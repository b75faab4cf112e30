import datetime as dt

from pyspark.sql import functions as F

from millrace.operators import forms
from millrace.plans import form_jobs

# Made-up form posts from the accepted and rejected examples.
CASES = [("Ann Lee", "pear", True), (" ", "fig", True), ("bob1", "fig", False), ("Ann", "fig!", False),
         ("Zoë", "fig", False), ("", "fig", False), (None, "fig", False), ("dragon\tfruit\x0b", "kiwi\r\n", True)]


def test_validate_rows(spark):
    df = spark.createDataFrame([(i, n, f) for i, (n, f, _) in enumerate(CASES)], "request_id long, name string, fav_fruit string")
    got = {r.request_id: r.accepted for r in forms.validate_rows(df, form_jobs.FORM_FIELDS).collect()}
    assert got == {i: ok for i, (_, _, ok) in enumerate(CASES)}


def test_field_verdicts(spark):
    df = spark.createDataFrame([(1, "small ring", "Brand#13")], "p_partkey long, p_name string, p_brand string")
    got = {(r.field, r.accepted) for r in forms.field_verdicts(df, "p_partkey", ("p_name", "p_brand")).collect()}
    assert got == {("p_name", True), ("p_brand", False)}


def test_dense_ids_across_ranges(spark):
    n = 500
    df = spark.range(n).select((F.lit(n) - F.col("id")).alias("o"), F.col("id").alias("tie")).repartition(7)
    got = forms.assign_dense_ids(df, ["o", "tie"], 41, partitions=5).select("id", "o").collect()
    ids = sorted(r.id for r in got)
    assert ids == list(range(42, 42 + n))
    assert all(r.id == 41 + r.o for r in got)


def _posts(spark, rows):
    return spark.createDataFrame(rows, "request_id long, received_at timestamp, name string, fav_fruit string")


def test_append_posts_continues_ids_and_skips_repeats(spark, tmp_path):
    store = str(tmp_path / "persons")
    form_jobs.store_from_table(spark.createDataFrame([(3, "Old", "fig"), (9, "Gap", "kiwi")], "id long, name string, fav_fruit string"), store)
    t = dt.datetime(2026, 3, 1)
    posts = _posts(spark, [(5, t, "Bea", "lime"), (4, t, "Al", "pear"), (4, t, "Al", "pear"), (6, t - dt.timedelta(1), "Cy", "fig"),
                           (7, t, "bad1", "fig")])
    first = {r.id: r.name for r in form_jobs.append_posts(spark, posts, store, str(tmp_path / "rej")).collect()}
    assert first == {3: "Old", 9: "Gap", 10: "Cy", 11: "Al", 12: "Bea"}
    again = {r.id: r.name for r in form_jobs.append_posts(spark, posts, store).collect()}
    assert again == first
    assert spark.read.parquet(str(tmp_path / "rej")).count() == 1


def test_append_to_empty_store_starts_at_one(spark, tmp_path):
    store = str(tmp_path / "persons")
    form_jobs.store_from_table(spark.createDataFrame([], "id long, name string, fav_fruit string"), store)
    posts = _posts(spark, [(1, dt.datetime(2026, 3, 1), "Ann", "pear")])
    assert [r.id for r in form_jobs.append_posts(spark, posts, store).collect()] == [1]
