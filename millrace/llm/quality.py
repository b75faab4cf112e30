"""Quality rules for documents, and a log-likelihood ratio between trusted and raw text.

Everything here is made of Spark's own functions. Words and word pairs are
hashed into buckets. Two multinomials over the buckets, one from documents
labelled as good and one from the whole corpus, give each bucket a
log-likelihood ratio; a document's score is the mean over its buckets. It is kept
if it reaches what nearly all trusted documents reach.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.common import only_among, written

BUCKETS = 8192
#: Share of the trusted documents that may score below the threshold.
TRUSTED_LOSS = 0.001

_SPACE = r"[ \t-\r]+"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    """Runs of characters other than space and U+0009 to U+000D; none for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), _SPACE), lambda w: w != "")


def repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window which the text holds twice or more.

    Windows are compared as 64-bit hashes. Only texts with a repeat sort theirs;
    equal hashes are then neighbours, and each repeated window covers the words up
    to the next one, three at most.
    """
    windows = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
                          lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeats = _let(placed, lambda p: F.sort_array(F.transform(F.filter(
            p, lambda e, k: F.coalesce(e["h"] == F.get(p, k - 1)["h"], F.lit(False)) | F.coalesce(e["h"] == F.get(p, k + 1)["h"], F.lit(False))),
            lambda e: e["i"])))
        steps = _let(repeats, lambda r: F.transform(r, lambda at, k: F.least(F.lit(3), F.coalesce(F.get(r, k + 1) - at, F.lit(3)))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda a, x: a + x)

    return _let(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(F.lit(0).cast("long")))


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    return _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def buckets_of(words: Column) -> Column:
    """Hash buckets of the words and of the pairs of neighbours."""
    def bucket(*parts: Column) -> Column:
        return F.pmod(F.xxhash64(*parts), F.lit(BUCKETS)).cast("int")

    pairs = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), lambda w, i: bucket(w, F.get(words, i + 1)))
    return F.concat(F.transform(words, lambda w: bucket(w)), pairs)


def log_ratios(raw: DataFrame, trusted: DataFrame) -> DataFrame:
    """One row with ``ratios``: for each bucket, log P(trusted) - log P(raw), with one occurrence added to all. Both have ``text``."""
    def counts(docs: DataFrame, name: str) -> DataFrame:
        return docs.select(F.explode(_let(words_of(F.col("text")), buckets_of)).alias("bucket")).groupBy("bucket").agg(F.count("*").alias(name))

    both = raw.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket")).join(
        counts(raw, "raw"), "bucket", "left").join(counts(trusted, "target"), "bucket", "left").na.fill(0)
    ordered = both.agg(F.sort_array(F.collect_list(F.struct("bucket", "raw", "target"))).alias("b"),
                       F.sum("raw").alias("raws"), F.sum("target").alias("targets"))
    ratio = F.transform("b", lambda x: F.log((x["target"] + 1) / (F.col("targets") + BUCKETS)) - F.log((x["raw"] + 1) / (F.col("raws") + BUCKETS)))
    return ordered.select(F.when(F.col("targets") > 0, ratio).otherwise(F.array_repeat(F.lit(0.0), BUCKETS)).alias("ratios"))


def likelihood_ratio(words: Column, ratios: Column) -> Column:
    """Mean log-likelihood ratio over a text's buckets; 0 without words."""
    total = _let(buckets_of(words), lambda b: F.aggregate(b, F.lit(0.0), lambda a, x: a + F.get(ratios, x)) / F.size(b))
    return F.when(F.size(words) > 0, total).otherwise(F.lit(0.0))


def nth_lowest(scores: DataFrame, n: int) -> float:
    """The value with ``n`` scores before it in ascending order, found without sorting or gathering them.

    Scores are counted in a thousand ranges, then in a thousand parts of the range
    that holds the one sought, until a single value is left.
    """
    low, high = scores.agg(F.min("score"), F.max("score")).first()
    while low < high:
        ranges = scores.where(F.col("score").between(low, high)).groupBy(
            F.width_bucket("score", F.lit(low), F.lit(high), F.lit(1000)).alias("range")).agg(
            F.count("*").alias("n"), F.min("score").alias("low"), F.max("score").alias("high")).orderBy("range").collect()
        for r in ranges:
            low, high = r["low"], r["high"]
            if n < r["n"]:
                break
            n -= r["n"]
    return low


def low_percentile(scores: DataFrame, share: float) -> float | None:
    """The exact percentile of ``score`` at ``share``; null without rows."""
    last = scores.count() - 1
    if last < 0:
        return None
    place = share * last
    low, high = nth_lowest(scores, int(place)), nth_lowest(scores, min(int(place) + 1, last))
    return low + (place - int(place)) * (high - low)


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Figures and verdict for each document (``doc_id, text``); ``labels`` has ``doc_id, quality``.

    ``n_words``; ``word_chars`` code points in words; ``n_symbols`` of ``#*$%&|<>``;
    ``n_dup_lines``; ``n_repeat_words``; ``base_failed``, for fewer than 50 words or
    more than half of them repeated; ``kept``; ``score``, the ratio. Null and empty
    texts have no words and fail. Without trusted documents only the rules decide.
    """
    good = labels.where("quality = 1").select("doc_id").distinct()
    ratios = log_ratios(docs.select("text"), only_among(docs.select("doc_id", "text"), good, "doc_id"))

    text = F.coalesce("text", F.lit(""))
    plain = F.translate(text, " \t\n\x0b\f\r", "")
    figures = docs.select("doc_id", "text", ratios.scalar().alias("ratios")).select(
        "doc_id", F.length(plain).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        duplicate_lines(text).cast("long").alias("n_dup_lines"),
        _let(words_of(text), lambda w: F.struct(F.size(w).cast("long").alias("n_words"), repeated_words(w).alias("n_repeat_words"),
                                                likelihood_ratio(w, F.col("ratios")).alias("score"))).alias("by_word"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = written(figures.select("*", "by_word.*").drop("by_word").withColumn("base_failed", failed), "quality")
    least = low_percentile(written(judged.where("n_words >= 50").join(good, "doc_id", "left_semi").select("score"), "trusted"), TRUSTED_LOSS)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & F.coalesce(F.col("score") >= F.lit(least), F.lit(True))).alias("kept"), "score")
