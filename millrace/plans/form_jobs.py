"""Validated form ingest over ``form_posts``, ``persons`` and the ``part`` table.

The stored person table is a Parquet folder with columns ``id, name,
fav_fruit, request_id``; ``request_id`` records which post created a row, so
a rerun over the same posts appends nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators import forms
from millrace.operators.messages import route_code
from millrace.sources.tables import read_table

FORM_FIELDS = ("name", "fav_fruit")


def validate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post with its verdict: both fields wholly ASCII letters and white space."""
    posts = read_table(spark, data_dir, "form_posts").select("request_id", "name", "fav_fruit")
    return forms.validate_rows(posts, FORM_FIELDS)


def store_from_table(persons: DataFrame, store: str) -> None:
    """Create a person store from an existing ``id, name, fav_fruit`` table."""
    persons.select("id", "name", "fav_fruit", F.lit(None).cast("bigint").alias("request_id")).write.mode(
        "overwrite"
    ).parquet(store)


def append_posts(spark: SparkSession, posts: DataFrame, store: str, rejects: str | None = None) -> DataFrame:
    """Validate posts and append the accepted, not yet stored ones with new ids.

    Ids continue after the store's largest id in ``(received_at, request_id)``
    order. Rejected posts are written to ``rejects`` when given. Returns the
    whole stored table after the append.
    """
    accepted, rejected = forms.split_valid(posts, FORM_FIELDS)
    if rejects:
        rejected.write.mode("append").parquet(rejects)
    table = spark.read.parquet(store)
    stored = table.select("request_id").where(F.col("request_id").isNotNull())
    fresh = accepted.dropDuplicates(["request_id"]).join(stored, "request_id", "left_anti")
    top = table.agg(F.max("id")).first()[0] or 0
    new_rows = forms.assign_dense_ids(fresh, ["received_at", "request_id"], top)
    new_rows.select("id", "name", "fav_fruit", "request_id").write.mode("append").parquet(store)
    return spark.read.parquet(store).select("id", "name", "fav_fruit")


def form_ingest_into(spark: SparkSession, posts: DataFrame, store: str, work: str) -> DataFrame:
    """The whole ingest job against a person store: validate, report, append, list."""
    return append_posts(spark, posts, store, os.path.join(work, "rejected_posts"))


def part_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-field verdict for each part's name and brand."""
    parts = read_table(spark, data_dir, "part").select("p_partkey", "p_name", "p_brand")
    return forms.field_verdicts(parts, "p_partkey", ("p_name", "p_brand"))


def part_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Output partition 0 or 1 of each part from the first character of its type."""
    parts = read_table(spark, data_dir, "part").select("p_partkey", "p_type")
    return parts.select("p_partkey", route_code(F.col("p_type")).alias("route"))


# DuckDB statements over the same tables that state what the form jobs return.
_DUCK_LETTERS = "regexp_full_match({c}, '[A-Za-z \\t\\n\\v\\f\\r]+')"


def _duck_passes(col: str) -> str:
    return f"coalesce({_DUCK_LETTERS.format(c=col)}, false)"


VALIDATE_ROWS_SQL = (
    f"SELECT request_id, name, fav_fruit, {_duck_passes('name')} AND {_duck_passes('fav_fruit')} AS accepted FROM form_posts"
)

PART_VALIDATE_SQL = (
    f"SELECT p_partkey, 'p_name' AS field, {_duck_passes('p_name')} AS accepted FROM part "
    f"UNION ALL SELECT p_partkey, 'p_brand' AS field, {_duck_passes('p_brand')} AS accepted FROM part"
)

PART_ROUTE_SQL = (
    "SELECT p_partkey, CAST(CASE WHEN length(p_type) > 0 AND substr(p_type, 1, 1) < 'N' THEN 0 ELSE 1 END AS INTEGER) AS route "
    "FROM part"
)

APPEND_WITH_IDS_SQL = f"""
WITH accepted AS (
  SELECT DISTINCT request_id, received_at, name, fav_fruit FROM form_posts
  WHERE {_duck_passes('name')} AND {_duck_passes('fav_fruit')}
)
SELECT id, name, fav_fruit FROM persons
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM persons) + row_number() OVER (ORDER BY received_at, request_id) AS id, name, fav_fruit
FROM accepted
"""
