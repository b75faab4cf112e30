"""Key, not-null and length constraints checked before a table is replaced.

Spark does not enforce keys, so a reload first looks for violations with one
aggregation per check and writes only when there are none.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def violations(df: DataFrame, key: str, not_null: dict[str, str] | None = None,
               max_lengths: dict[str, tuple[int, str]] | None = None,
               duplicate: str = "duplicate") -> DataFrame:
    """``key, problem`` rows, one per key and broken constraint.

    ``not_null`` maps a column to its problem name; ``max_lengths`` maps a
    column to ``(characters, problem name)``; a key on two or more rows gives
    ``duplicate``.
    """
    dupes = (
        df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > 1)
        .select(key, F.lit(duplicate).alias("problem"))
    )
    checks = []
    for col, problem in (not_null or {}).items():
        checks.append(F.when(F.col(col).isNull(), F.lit(problem)))
    for col, (limit, problem) in (max_lengths or {}).items():
        checks.append(F.when(F.length(F.col(col)) > limit, F.lit(problem)))
    parts = [dupes]
    if checks:
        per_row = df.select(key, F.explode(F.array_compact(F.array(*checks))).alias("problem"))
        parts.append(per_row.distinct())
    return reduce(DataFrame.unionByName, parts)


def reload_if_valid(df: DataFrame, found: DataFrame, write) -> bool:
    """Run ``write(df)`` only when ``found`` (the violations) is empty; returns whether it ran."""
    if found.limit(1).count() > 0:
        return False
    write(df)
    return True


def table_reload(df: DataFrame, target: str, schema, key: str, not_null: dict[str, str] | None = None,
                 max_lengths: dict[str, tuple[int, str]] | None = None) -> DataFrame:
    """Drop, recreate and fill the table at ``target`` only when ``df`` breaks no constraint.

    Returns the violations (``key, problem``), computed once and kept for the caller.
    """
    from pyspark import StorageLevel

    from millrace.sources.tables import table_overwrite

    found = violations(df, key, not_null, max_lengths).persist(StorageLevel.MEMORY_AND_DISK)
    reload_if_valid(df, found, lambda rows: table_overwrite(rows, target, schema))
    return found
