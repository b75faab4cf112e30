"""Whole binary files in and out.

Files are read with Spark's ``binaryFile`` source (one row per file with its
path, modification time, length and bytes). Export writes one file per key
from the executors through a PyArrow file system, so the target may be a local,
shared or object-store folder; each file is written under a temporary name and
then renamed, so a reader never sees a partial file and a retried task simply
writes the same file again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.session import new_work_dir
from millrace.sources.storage import empty_files, open_store, qualified

_MAX_NAME = 200


def read_blob_files(spark: SparkSession, pattern: str) -> DataFrame:
    """One row per file, empty ones included: ``path, modification_time, length, content``."""
    df = spark.read.format("binaryFile").load(pattern)
    full = df.select("path", F.col("modificationTime").alias("modification_time"), "length", "content")
    empty = spark.createDataFrame(empty_files(spark, pattern), "path string, ms long")
    return full.where("length > 0").unionByName(empty.select(
        "path", F.timestamp_millis("ms").alias("modification_time"), F.lit(0).cast("bigint").alias("length"),
        F.lit(b"").alias("content")))


def folder_files(spark: SparkSession, directory: str) -> DataFrame:
    """One row per file of a folder tree, at any depth and whatever its name or size: ``path`` within the folder, and ``length``.

    The folders of a level are listed by tasks, and what they find is written to
    shared storage, so the driver only learns whether there is another level.
    """
    root = qualified(spark, directory).rstrip("/")

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        filesystem, top = open_store(root)
        for batch in batches:
            for folder in batch.column("path").to_pylist():
                found = filesystem.get_file_info(fs.FileSelector(f"{top}/{folder}".rstrip("/")))
                paths = [f"{folder}/{f.base_name}".lstrip("/") for f in found]
                sizes = [None if f.type == fs.FileType.Directory else f.size for f in found]
                yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string()), pa.array(sizes, pa.int64())], ["path", "length"])

    work, level, levels = new_work_dir(spark, "folder"), spark.createDataFrame([("",)], "path string"), []
    while not level.isEmpty():
        at = f"{work}/{len(levels)}"
        level.mapInArrow(listed, "path string, length long").write.parquet(at)
        levels.append(spark.read.parquet(at))
        level = levels[-1].where("length is null").select("path").repartition(spark.sparkContext.defaultParallelism)
    return reduce(DataFrame.unionByName, levels).where("length is not null")


def read_folder(spark: SparkSession, directory: str) -> DataFrame:
    """``path, length, content`` of every file of a folder tree; ``path`` is as on disk, relative to the folder."""
    root = qualified(spark, directory).rstrip("/")

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, top = open_store(root)
        for batch in batches:
            for path in batch.column("path").to_pylist():
                with filesystem.open_input_stream(f"{top}/{path}") as src:
                    data = src.read()
                yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([len(data)]), pa.array([data], pa.binary())], ["path", "length", "content"])

    files = folder_files(spark, directory).repartition(spark.sparkContext.defaultParallelism * 4)
    return files.select("path").mapInArrow(contents, "path string, length long, content binary")


def blob_messages(files: DataFrame) -> DataFrame:
    """One keyed message per file: key = path, value = content byte for byte."""
    return files.select(
        F.col("path").alias("key"),
        F.coalesce(F.col("content"), F.lit(b"").cast("binary")).alias("value"),
    ).withColumn("length", F.octet_length("value").cast("bigint"))


def file_name_for(key: Column) -> Column:
    """A safe file name for a key: distinct keys give distinct names inside the folder.

    The key's UTF-8 bytes in hex (so ``..``, ``/``, the empty key and names that
    differ only in case are all safe), or a SHA-256 of the key when too long.
    """
    hexed = F.lower(F.hex(F.encode(key, "UTF-8")))
    return F.when(F.length(hexed) <= _MAX_NAME, F.concat(F.lit("k_"), hexed)).otherwise(
        F.concat(F.lit("h_"), F.sha2(F.encode(key, "UTF-8"), 256))
    )


def _writer(directory: str):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import hashlib
        import uuid

        filesystem, root = open_store(directory)
        filesystem.create_dir(root, recursive=True)
        for batch in batches:
            sizes, digests = [], []
            for name, value in zip(batch["name"], batch["value"]):
                data = bytes(value) if value is not None else b""
                final = f"{root}/{name}"
                temp = f"{root}/.part-{uuid.uuid4().hex}"
                with filesystem.open_output_stream(temp) as out:
                    out.write(data)
                filesystem.move(temp, final)
                with filesystem.open_input_stream(final) as src:
                    written = src.read()
                sizes.append(len(written))
                digests.append(hashlib.md5(written).hexdigest())
            yield pd.DataFrame({"name": batch["name"], "length": pd.Series(sizes, dtype="int64"), "md5": digests})

    return write


def export_blobs(values: DataFrame, directory: str, key: str = "key", value: str = "value") -> DataFrame:
    """Write each row's value to its own file in ``directory``.

    Runs the writes eagerly. Each task reads back every file it published, and
    the result holds ``key, name, length, md5`` of the files as written (Spark's
    file readers skip zero-length files, so they cannot do this check).
    """
    directory = qualified(values.sparkSession, directory)
    named = values.select(F.col(key).alias("key"), file_name_for(F.col(key)).alias("name"), F.col(value).alias("value"))
    done = named.select("name", "value").mapInPandas(_writer(directory), "name string, length long, md5 string")
    written = directory.rstrip("/") + "/_written"
    done.write.parquet(written)
    return named.select("key", "name").join(done.sparkSession.read.parquet(written), "name")
