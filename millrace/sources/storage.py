"""Single files on the storage that Spark uses: states, models and blobs.

Spark resolves a path without a scheme against its default file system;
:func:`qualified` does the same on the driver, and :func:`open_store` opens the
result anywhere, executors included.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def qualified(spark: SparkSession, path: str) -> str:
    """The path with scheme and authority, as Spark's readers and writers take it."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(where).toString()


def open_store(uri: str):
    """The PyArrow file system and the path within it of a qualified path."""
    from pyarrow import fs

    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    if scheme in ("s3a", "s3n"):
        uri = "s3:" + rest
    return fs.FileSystem.from_uri(uri)


def empty_files(spark: SparkSession, pattern: str) -> list[tuple[str, int]]:
    """Path and modification time (epoch ms) of the zero-length files that ``pattern`` or its folders hold.

    Spark's file sources make no split for such files and so never return them.
    """
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    store = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    for match in store.globStatus(where) or ():
        for status in store.listStatus(match.getPath()) if match.isDirectory() else (match,):
            if status.isFile() and status.getLen() == 0 and status.getPath().getName()[0] not in "._":
                found.append((status.getPath().toString(), status.getModificationTime()))
    return found
