"""Validated ingest: whole-field checks and appends with generated ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A field passes when it is non-empty and every character is an ASCII letter or
# one of space, tab, line feed, vertical tab, form feed, carriage return. The
# anchors make it a whole-field match (``rlike`` alone accepts a partial one).
LETTERS_AND_SPACE = r"\A[A-Za-z \t\n\x0B\f\r]+\z"


def letters_and_space(field: Column) -> Column:
    """True when the whole field is ASCII letters and white space; null fails."""
    return F.coalesce(field.rlike(LETTERS_AND_SPACE), F.lit(False))


def validate_rows(df: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """Adds ``accepted``: every listed field passes :func:`letters_and_space`."""
    verdict = F.lit(True)
    for name in fields:
        verdict = verdict & letters_and_space(F.col(name))
    return df.withColumn("accepted", verdict)


def split_valid(df: DataFrame, fields: tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
    """``(accepted, rejected)`` rows under :func:`validate_rows`."""
    checked = validate_rows(df, fields)
    return checked.where("accepted"), checked.where("NOT accepted")


def field_verdicts(df: DataFrame, key: str, fields: tuple[str, ...]) -> DataFrame:
    """One row per input row and field: ``key, field, accepted``."""
    per_field = F.array(
        *[F.struct(F.lit(name).alias("field"), letters_and_space(F.col(name)).alias("accepted")) for name in fields]
    )
    return df.select(key, F.explode(per_field).alias("v")).select(key, "v.field", "v.accepted")


def assign_dense_ids(df: DataFrame, order_by: list[str], start: int, partitions: int | None = None) -> DataFrame:
    """Number rows ``start + 1, start + 2, ...`` in ``order_by`` order, without gaps.

    The rows are range-partitioned on the order and sorted within each range;
    a reliable checkpoint then fixes the ranges, so the per-range row counts
    (one row per range) give each range its first id. No step gathers all rows
    in one task, and a lost executor recomputes from the checkpoint.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_range", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
    )
    from millrace.session import shared_root

    shared_root(spark)
    fixed = ranged.checkpoint(eager=True)
    counts = fixed.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    numbered = fixed.join(F.broadcast(offsets.select("_range", "_before", "_first")), "_range")
    ids = F.lit(start) + F.col("_before") + (F.col("_seq") - F.col("_first")) + F.lit(1)
    return numbered.withColumn("id", ids.cast("bigint")).drop("_range", "_seq", "_before", "_first")
