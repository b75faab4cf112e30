"""Running totals of a stream, and a compact record of the messages it has seen.

A totals log keeps, for each micro-batch, what that batch adds per key. Readers
merge the parts, so no state has to be held open between batches and late rows
simply add to their key. A micro-batch that is replayed after a stop replaces its
own part. Parts of batches that are over are merged :data:`FAN_IN` at a time, level
by level. Merged parts stay on storage for readers that have begun with them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.sources.cursors import load_state, save_state

#: Parts of one level that are merged into one of the next.
FAN_IN = 8
#: Offsets that share one bit map, as ``bitmap_construct_agg`` sizes it.
BLOCK = 32_768


class TotalsLog:
    """Totals per ``keys``; ``totals`` names for each value column the aggregate that merges two parts.

    A log belongs to one checkpoint and has one writer at a time.
    """

    def __init__(self, spark: SparkSession, directory: str, keys: list[str], totals: dict[str, Callable[[str], Column]]):
        self.spark, self.directory, self.keys, self.totals = spark, directory, keys, totals
        self.index = f"{directory}/_parts.json"

    def _parts(self) -> list[dict]:
        return (load_state(self.index) or {"parts": []})["parts"]

    def _merged(self, parts: list[dict]) -> DataFrame:
        rows = self.spark.read.parquet(*[f"{self.directory}/{p['path']}" for p in parts])
        return rows.groupBy(*self.keys).agg(*[merge(c).alias(c) for c, merge in self.totals.items()])

    def _written(self, rows: DataFrame, batch_id: int, level: int) -> dict:
        path = f"parts/{batch_id}-{level}-{uuid.uuid4().hex[:12]}"
        rows.write.parquet(f"{self.directory}/{path}")
        return {"path": path, "level": level, "batch": batch_id}

    def read(self, before: int | None = None) -> DataFrame | None:
        """The totals, of batches before ``before`` if that is given; None if there are none."""
        parts = [p for p in self._parts() if before is None or p["batch"] < before]
        return self._merged(parts) if parts else None

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Adds a batch's rows, which hold each key at most once, in place of what the same batch added before."""
        parts = [p for p in self._parts() if p["batch"] < batch_id]
        for level in range(len(parts)):
            alike = [p for p in parts if p["level"] == level]
            if len(alike) >= FAN_IN:
                parts = [p for p in parts if p["level"] != level]
                parts.append(self._written(self._merged(alike), max(p["batch"] for p in alike), level + 1))
        save_state(self.index, {"parts": parts + [self._written(rows, batch_id, 0)]})


class SeenMessages:
    """The messages that a stream has handled, one bit each, so that copies count once however late they come.

    ``identity`` ends with the offset; the columns before it say where the offset counts.
    """

    def __init__(self, spark: SparkSession, directory: str, identity: list[str]):
        self.place = [c for c in identity if c != "offset"]
        self.log = TotalsLog(spark, directory, [*self.place, "block"], {"bits": F.bitmap_or_agg})

    @staticmethod
    def _located(messages: DataFrame) -> DataFrame:
        offset = F.col("offset")
        return messages.withColumn("block", F.floor(offset / BLOCK)).withColumn("bit", F.pmod(offset, F.lit(BLOCK)))

    def unseen(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The rows of ``batch`` whose message is in no earlier batch; copies within the batch stay."""
        earlier = self.log.read(before=batch_id)
        if earlier is None:
            return batch
        located = self._located(batch)
        # Only bit maps within the batch's range of blocks are read.
        first, last = located.agg(F.min("block"), F.max("block")).first()
        held = earlier.where(F.col("block").between(first, last))
        byte = F.conv(F.hex(F.substring("bits", (F.col("bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        known = F.getbit(byte, (F.col("bit") % 8).cast("int")) == 1
        return located.join(held, [*self.place, "block"], "left").where(~F.coalesce(known, F.lit(False))).select(*batch.columns)

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Marks the messages of a batch as handled; call it when the batch's results are written."""
        bits = self._located(batch).groupBy(*self.place, "block").agg(F.bitmap_construct_agg("bit").alias("bits"))
        self.log.add(bits.sortWithinPartitions("block"), batch_id)
