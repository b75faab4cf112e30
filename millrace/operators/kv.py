"""Key-value store state from a write log ``namespace, key, value, seq``.

The store keeps one value per ``(namespace, key)``; the write with the greatest
``seq`` wins. Both operators are one aggregation with map-side combining, so a
key that takes a large share of all writes costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def kv_latest(writes: DataFrame) -> DataFrame:
    """Current value and winning ``seq`` of every key written at least once."""
    return writes.groupBy("namespace", "key").agg(
        F.max_by("value", "seq").alias("value"),
        F.max("seq").alias("seq"),
    )


def kv_lookup(writes: DataFrame, namespaces: tuple[int, ...] = (0, 1)) -> DataFrame:
    """Look up every distinct key of the log in each namespace: value or null.

    One aggregation by key gathers the latest value per namespace, then each key
    fans out to one row per namespace, so no join against the store is needed.
    """
    latest = writes.groupBy("key").agg(
        *[
            F.max_by("value", F.when(F.col("namespace") == ns, F.col("seq"))).alias(f"v{ns}")
            for ns in namespaces
        ]
    )
    pairs = F.array(*[F.struct(F.lit(ns).cast("int").alias("namespace"), F.col(f"v{ns}").alias("value")) for ns in namespaces])
    return latest.select("key", F.explode(pairs).alias("p")).select("p.namespace", "key", "p.value")


def lookup_keys(store: DataFrame, keys: DataFrame) -> DataFrame:
    """Value of each requested ``(namespace, key)`` in a store state, null when missing."""
    return keys.join(store.select("namespace", "key", "value"), ["namespace", "key"], "left")


def latest_row(df: DataFrame, key: str, order: list[str], payload: list[str]) -> DataFrame:
    """The greatest row per key by ``order`` then ``payload`` columns, nulls lowest.

    ``max`` over a struct compares field by field with nulls lowest, so fully
    repeated rows give one result and the choice never depends on arrival order.
    """
    fields = order + [c for c in payload if c not in order]
    best = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(F.struct(*fields)).alias("w"))
    return best.select(key, *[F.col(f"w.{c}").alias(c) for c in fields])
