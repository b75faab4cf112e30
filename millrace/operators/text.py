"""Word statistics over text: tokens, counts, top words and sketches.

All counting is built-in aggregation: tokens are generated and filtered inside
one codegen stage, partially aggregated per task, then shuffled by word. A hot
word therefore costs one partial-count row per task, not one row per use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.text import initial, initial_between, lower_word, raw_tokens
from millrace.session import new_work_dir


def words(df: DataFrame, text: str = "value") -> DataFrame:
    """One row per token occurrence: ``word``, lower-cased. Null text gives nothing."""
    return df.select(F.explode(raw_tokens(F.col(text))).alias("token")).select(
        lower_word(F.col("token")).alias("word")
    )


def tokenize(df: DataFrame, text: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token occurrence with its 1-based position in the text."""
    exploded = df.select(*keep, F.posexplode(raw_tokens(F.col(text))).alias("pos0", "token"))
    return exploded.select(
        *keep,
        (F.col("pos0") + 1).cast("int").alias("pos"),
        lower_word(F.col("token")).alias("word"),
    )


def word_count(df: DataFrame, text: str = "value", lo: str = "a", hi: str = "f") -> DataFrame:
    """Occurrences of each lower-cased word whose first code point lies in [lo, hi]."""
    return (
        words(df, text)
        .where(initial_between(F.col("word"), lo, hi))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def all_word_counts(df: DataFrame, text: str = "value") -> DataFrame:
    """Occurrences of every lower-cased word."""
    return words(df, text).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def initial_count(df: DataFrame, text: str = "value") -> DataFrame:
    """Occurrences of words by their first code point, over all words."""
    return (
        words(df, text)
        .select(initial(F.col("word")).alias("initial"))
        .groupBy("initial")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def initials_from_counts(counts: DataFrame) -> DataFrame:
    """Initial counts derived from per-word counts (far fewer rows than tokens)."""
    return (
        counts.select(initial(F.col("word")).alias("initial"), "n")
        .groupBy("initial")
        .agg(F.sum("n").cast("bigint").alias("n"))
    )


def top_words(df: DataFrame, k: int = 100, text: str = "value") -> DataFrame:
    """The k most frequent words, ties by word; ranks 1..k without gaps.

    The limit runs as a per-task top-k merged once, so only k rows per task
    travel; the rank window then sees at most k rows.
    """
    top = all_word_counts(df, text).orderBy(F.col("n").desc(), F.col("word").asc()).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("word").asc())).cast("int")
    )
    return ranked.select("rank", "word", "n")


def distinct_words_approx(df: DataFrame, text: str = "value", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct words, and the exact token count, in one pass."""
    return words(df, text).agg(
        F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words"),
        F.count(F.lit(1)).alias("tokens"),
    )


def word_index(lines: DataFrame) -> DataFrame:
    """For each word and file (``path``): occurrences, first line, and a weight that grows with the word's rarity.

    The weight is the occurrences times the logarithm of all files over those
    that hold the word. Copies of a line (``path, line_no``) count once.
    The counts are written before their words are: lines are tokenized once, and
    Spark knows the vocabulary's size when it plans the join. Up to its broadcast
    limit the counts stay where they are, beyond it both sides are shuffled.
    """
    spark, work = lines.sparkSession, new_work_dir(lines.sparkSession, "word-counts")
    unique = lines.dropDuplicates(["path", "line_no"])
    files = unique.agg(F.countDistinct("path").alias("files"))
    tokenize(unique, "value", keep=("path", "line_no")).groupBy("word", "path").agg(
        F.count("*").alias("n"), F.min("line_no").alias("first_line")).write.parquet(f"{work}/counts")
    counts = spark.read.parquet(f"{work}/counts")
    counts.groupBy("word").agg(F.count("*").alias("held")).write.parquet(f"{work}/words")
    weight = F.col("n") * F.log(files.scalar() / F.col("held"))
    return counts.join(spark.read.parquet(f"{work}/words"), "word").select("word", "path", "n", "first_line", weight.alias("weight"))


def word_pairs(df: DataFrame, text: str = "value") -> DataFrame:
    """``first, second, n``: how often two lower-cased words follow each other in a text, whatever separates them."""
    tokens = df.select(F.transform(raw_tokens(F.col(text)), lambda t: lower_word(t)).alias("w"))
    pairs = F.transform(F.slice("w", 2, F.greatest(F.size("w") - 1, F.lit(0))), lambda t, i: F.struct(F.get("w", i).alias("first"), t.alias("second")))
    return tokens.select(F.explode(pairs).alias("p")).groupBy("p.first", "p.second").agg(F.count("*").alias("n"))


def set_phrases(pairs: DataFrame, k: int = 1000) -> DataFrame:
    """``rank, first, second, n, score``: the ``k`` pairs that stand together most clearly more often than chance.

    ``pairs`` has ``first, second, n``. The score is the log-likelihood ratio of the two-by-two table of a pair, to
    three decimals; pairs that are rarer than chance don't count. Ties go by code point.
    """
    total = F.broadcast(pairs.agg(F.sum("n").alias("all")))
    starts = pairs.groupBy("first").agg(F.sum("n").alias("a"))
    ends = pairs.groupBy("second").agg(F.sum("n").alias("b"))
    n, a, b, every = (F.col(c).cast("double") for c in ("n", "a", "b", "all"))

    def cell(k, row, column):
        return F.when(k > 0, k * F.log(k * every / (row * column))).otherwise(0.0)

    ratio = 2 * (cell(n, a, b) + cell(a - n, a, every - b) + cell(b - n, every - a, b) + cell(every - a - b + n, every - a, every - b))
    scored = pairs.join(starts, "first").join(ends, "second").crossJoin(total).where(n > a * b / every)
    best = scored.select("first", "second", "n", F.round(ratio, 3).alias("score")).orderBy(F.desc("score"), "first", "second").limit(k)
    order = Window.orderBy(F.desc("score"), "first", "second")  # over k rows
    return best.select(F.row_number().over(order).alias("rank"), "first", "second", "n", "score")
