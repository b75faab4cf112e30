"""Named Parquet tables in a data folder, and warehouse tables.

A data folder holds one ``<name>.parquet`` file or directory per table. Reads
always name their columns, so the scan reads only what a job needs.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType


#: Start of a version's folder name; Spark's readers pass over such names when they list the folder above.
VERSION = "_version-"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Batch read of one table of the data folder, with an optional declared schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a table: each new file in its location becomes input.

    A table stored as a directory is watched as is; a single-file table is
    watched through its parent folder, restricted to that file name.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    local = path[len("file:"):] if path.startswith("file:") else path
    while local.startswith("//"):
        local = local[1:]
    if os.path.isfile(local):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def _versions(spark: SparkSession, folder: str) -> list[str]:
    """Names of the complete versions in a table's folder, the oldest first."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    where = hadoop.Path(folder)
    store = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not store.exists(where):
        return []
    names = [s.getPath().getName() for s in store.listStatus(where) if s.isDirectory()]
    return sorted(n for n in names if n.startswith(VERSION) and store.exists(hadoop.Path(f"{folder}/{n}/_SUCCESS")))


def table_exists(spark: SparkSession, name: str) -> bool:
    """Whether :func:`table_overwrite` has ever completed a table of this name or folder."""
    return bool(_versions(spark, name)) if "/" in name else spark.catalog.tableExists(name)


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """Whole table from the session catalog, or in a folder: its latest complete version, or the Parquet files there."""
    if "/" not in name:
        return spark.read.table(name)
    versions = _versions(spark, name)
    return spark.read.parquet(f"{name.rstrip('/')}/{versions[-1]}" if versions else name)


def table_overwrite(df: DataFrame, target: str, schema: StructType) -> None:
    """Create the table if needed and replace all its rows, under a declared schema.

    ``target`` is a catalog table name, or a folder that :func:`table_scan` reads.
    The rows go to a new version beside the old one, which takes effect in one step
    when all of them are written: a write that fails changes nothing, readers see
    the old rows or the new ones, and ``df`` may read the table itself. Old versions
    stay for those who still read them, until their owner removes them.
    Columns are matched by name and cast to the declared types and order;
    not-null columns are the caller's to check beforehand (see
    :mod:`millrace.operators.constraints`), as Parquet does not enforce them.
    """
    spark = df.sparkSession
    relaxed = StructType([StructField(f.name, f.dataType, True, f.metadata) for f in schema.fields])
    named = "/" not in target
    folder = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{target}.versions" if named else target.rstrip("/")
    versions = _versions(spark, folder)
    number = int(versions[-1][len(VERSION):].split("-")[0]) + 1 if versions else 1
    written = f"{folder}/{VERSION}{number:010d}-{uuid.uuid4().hex[:8]}"
    df.to(relaxed).write.parquet(written)
    if not named:
        return
    if spark.catalog.tableExists(target) and spark.read.table(target).schema == relaxed:
        spark.sql(f"ALTER TABLE {target} SET LOCATION '{written}'")
        spark.catalog.refreshTable(target)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {target}")
        spark.catalog.createTable(target, path=written, source="parquet", schema=relaxed)
