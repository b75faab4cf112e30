"""Text files in and out.

Reading keeps each line's file path; writing produces Spark's sharded part
files, unordered, one record per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def text_scan(spark: SparkSession, pattern: str) -> DataFrame:
    """One row per line of the files matching ``pattern``: ``path, value``. Only a line feed ends a line."""
    return spark.read.option("lineSep", "\n").text(pattern).select(F.col("_metadata.file_path").alias("path"), "value")


def text_sink(lines: DataFrame, path: str, column: str = "value") -> None:
    """Write one text line per row (the ``column`` string) as sharded text files."""
    lines.select(F.col(column).alias("value")).write.text(path)


def json_lines_sink(rows: DataFrame, path: str) -> None:
    """Write rows as JSON Lines, null fields written as null."""
    rows.write.option("ignoreNullFields", "false").json(path)
