"""Text-statistics jobs over a data folder's ``text_lines`` and ``documents`` tables.

``text_lines`` holds one row per line of a text file (``path``, ``line_no``,
``value``), as a line reader returns it; ``documents`` holds whole texts.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.text import format_count, initial_between
from millrace.operators import sketches
from millrace.operators import text as ops
from millrace.session import new_work_dir, spread
from millrace.sources import files
from millrace.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "text_lines").select("value"))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each lower-cased word starting with a letter from a to f."""
    return ops.word_count(_lines(spark, data_dir))


def initial_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of words by first character, over all words."""
    return ops.initial_count(_lines(spark, data_dir))


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per word occurrence with its file, line and position in the line."""
    lines = spread(read_table(spark, data_dir, "text_lines").select("path", "line_no", "value"))
    return ops.tokenize(lines, "value", keep=("path", "line_no"))


def document_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The a-to-f word count over whole documents."""
    docs = spread(read_table(spark, data_dir, "documents").select("text"))
    return ops.word_count(docs, "text")


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most frequent words with counts and ranks."""
    return ops.top_words(_lines(spark, data_dir), k=100)


def distinct_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct words (1% standard error) and the exact token count."""
    return ops.distinct_words_approx(_lines(spark, data_dir))


def frequent_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words with at least 0.5% of all occurrences, counted within 0.1% of the total."""
    return sketches.frequent_items(ops.words(_lines(spark, data_dir)), support=0.005, error=0.001)


def set_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 1,000 pairs of neighbouring words that stand together most clearly more often than chance."""
    pairs = os.path.join(new_work_dir(spark, "word-pairs"), "pairs")
    ops.word_pairs(_lines(spark, data_dir)).write.parquet(pairs)
    return ops.set_phrases(spark.read.parquet(pairs))


def word_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search index over the text files, written as a table sorted by word."""
    lines = spread(read_table(spark, data_dir, "text_lines").select("path", "line_no", "value"))
    target = os.path.join(new_work_dir(spark, "word-index"), "index")
    ops.word_index(lines).repartitionByRange("word").sortWithinPartitions("word").write.parquet(target)
    return spark.read.parquet(target)


# DuckDB statements over the same tables that state what the jobs return. DuckDB
# lower-cases İ to a bare i and has no final-sigma rule, so both are spelled out.
_DUCK_TOKEN = "[\\p{L}\\p{N}_'']+"
_DUCK_SIGMA = "([\\p{Lu}\\p{Ll}\\p{Lt}][''\\p{Lm}]*)Σ([''\\p{Lm}]*(?:[^\\p{Lu}\\p{Ll}\\p{Lt}''\\p{Lm}]|$))"


def _duck_lower(token: str) -> str:
    return f"lower(replace(regexp_replace({token}, '{_DUCK_SIGMA}', '\\1ς\\2', 'g'), 'İ', 'i' || chr(775)))"


def _duck_words(text: str, table: str) -> str:
    return (
        f"SELECT {_duck_lower('t')} AS word FROM "
        f"(SELECT unnest(regexp_extract_all({text}, '{_DUCK_TOKEN}')) AS t FROM {table})"
    )


WORD_COUNT_SQL = (
    "SELECT word, count(*) AS n FROM (" + _duck_words("value", "text_lines") + ") "
    "WHERE substr(word, 1, 1) BETWEEN 'a' AND 'f' GROUP BY word"
)

INITIAL_COUNT_SQL = (
    "SELECT substr(word, 1, 1) AS initial, count(*) AS n FROM (" + _duck_words("value", "text_lines") + ") GROUP BY 1"
)

DOCUMENT_WORD_COUNT_SQL = (
    "SELECT word, count(*) AS n FROM (" + _duck_words("text", "documents") + ") "
    "WHERE substr(word, 1, 1) BETWEEN 'a' AND 'f' GROUP BY word"
)

TOP_WORDS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n FROM ("
    "SELECT word, count(*) AS n FROM (" + _duck_words("value", "text_lines") + ") GROUP BY word) "
    "ORDER BY n DESC, word LIMIT 100"
)

TOKENIZE_LINES_SQL = (
    f"SELECT path, line_no, CAST(i AS INTEGER) AS pos, {_duck_lower('arr[i]')} AS word FROM ("
    "SELECT path, line_no, arr, unnest(generate_series(1, len(arr))) AS i FROM ("
    f"SELECT path, line_no, regexp_extract_all(value, '{_DUCK_TOKEN}') AS arr FROM text_lines))"
)


def text_report(spark: SparkSession, pattern: str, words_out: str, initials_out: str) -> DataFrame:
    """The whole text-statistics job over text files matching ``pattern``.

    Lines are tokenized once: the per-word counts are kept and feed both
    outputs, the a-to-f words and the initials of all words, each written as
    ``key: n`` text lines. Returns ``output, line`` for every written line.
    """
    lines = files.text_scan(spark, pattern).select("value")
    counts = ops.all_word_counts(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        words = counts.where(initial_between(F.col("word"))).select(format_count(F.col("word"), F.col("n")).alias("value"))
        initials = ops.initials_from_counts(counts).select(format_count(F.col("initial"), F.col("n")).alias("value"))
        files.text_sink(words, words_out)
        files.text_sink(initials, initials_out)
    finally:
        counts.unpersist()
    return spark.read.text(words_out).select(F.lit("words").alias("output"), F.col("value").alias("line")).unionByName(
        spark.read.text(initials_out).select(F.lit("initials").alias("output"), F.col("value").alias("line"))
    )
