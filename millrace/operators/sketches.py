"""Frequent items in bounded memory: mergeable Misra-Gries summaries.

Each task keeps at most ``k`` counters over its words (exact counts of one
Arrow batch are folded in, then the summary is cut back to ``k``), so a task's
memory is bounded by one batch plus ``k`` counters whatever the data size.
Summaries are merged by summing counters per word (a distributed aggregate of at
most ``k`` rows per task) and cutting once more to ``k``. With ``N`` tokens and
counters summing to ``M``, every true count lies within ``(N - M) / (k + 1)``
below its counter (Agarwal et al., "Mergeable Summaries", PODS 2012), which
turns counters into upper estimates with a known error.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_SUMMARY_SCHEMA = "word string, c long"


def _summarize_partition(k: int):
    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pandas as pd
        import pyarrow.compute as pc

        summary = pd.Series(dtype="int64")
        total = 0
        for batch in batches:
            col = batch.column(0)
            total += len(col) - col.null_count
            counted = pc.value_counts(col.drop_null())
            if len(counted) == 0:
                continue
            fresh = pd.Series(
                counted.field("counts").to_numpy(zero_copy_only=False).astype("int64"),
                index=counted.field("values").to_pylist(),
            )
            summary = summary.add(fresh, fill_value=0).astype("int64")
            if len(summary) > k:
                cut = summary.nlargest(k + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        if total:
            words = list(summary.index) + [None]
            counts = list(summary.to_numpy()) + [total]
            yield pa.RecordBatch.from_arrays(
                [pa.array(words, pa.string()), pa.array(counts, pa.int64())], names=["word", "c"]
            )

    return summarize


def frequent_items(values: DataFrame, support: float = 0.005, error: float = 0.001) -> DataFrame:
    """Items of the single column of ``values`` whose share of rows is at least ``support``.

    Returns ``word, n`` with ``c <= n <= c + error * N`` for true count ``c``;
    every item with ``c >= support * N`` is reported and none with
    ``c < (support - error) * N``.
    """
    k = int(1.0 / error)
    col = values.columns[0]
    summaries = values.select(F.col(col).cast("string").alias("word")).mapInArrow(
        _summarize_partition(k), _SUMMARY_SCHEMA
    )
    combined = summaries.groupBy("word").agg(F.sum("c").alias("c"))
    # The null word carries the token total, which is at least any count, so
    # the k + 2 largest rows hold the total and the k + 1 largest counters.
    head = combined.orderBy(F.col("c").desc()).limit(k + 2)
    whole = Window.partitionBy(F.lit(0))
    ranked = head.withColumn(
        "r", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("word").isNull(), F.col("c").desc()))
    )
    cut = (
        ranked.withColumn("total", F.max(F.when(F.col("word").isNull(), F.col("c"))).over(whole))
        .withColumn("cut", F.coalesce(F.max(F.when(F.col("r") == k + 1, F.col("c"))).over(whole), F.lit(0)))
        .where(F.col("word").isNotNull() & (F.col("c") > F.col("cut")))
        .withColumn("kept", F.col("c") - F.col("cut"))
    )
    estimated = cut.withColumn("kept_total", F.sum("kept").over(whole)).withColumn(
        "n", F.col("kept") + F.floor((F.col("total") - F.col("kept_total")) / F.lit(k + 1)).cast("bigint")
    )
    threshold = F.col("total").cast("double") * F.lit(support) * F.lit(1.0 - 1e-12)
    return estimated.where(F.col("n") >= threshold).select("word", F.col("n").cast("bigint").alias("n"))
