"""Toxicity scores from a weighted lexicon that is learned from labelled documents.

Texts are folded first: look-alike letters of other scripts and digits that stand
in for letters become the plain letters. The lexicon's entries are word
beginnings and exception words, matched in one pass by an Aho-Corasick automaton.
An exception is a whole word that starts like an entry and is harmless; it takes
the entry's weight back. The sum of weights, with the text's length, gives the score.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.common import bounded_sample, id_remainder, map_texts, slices

#: Labelled documents of each class that the lexicon and the score are fitted on at most.
TRAINING_ROWS = 10_000
#: Lengths of the word beginnings that can become entries; a shorter word counts whole.
SHORTEST, LONGEST = 4, 8
#: Lexicon entries need this log-odds ratio and this many toxic documents.
LEAST_WEIGHT, LEAST_DOCUMENTS = 1.5, 4
ENTRIES = 5000

#: Cyrillic and Greek letters and signs that look like Latin letters, and digits used for letters.
HOMOGLYPHS = {"а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ѕ": "s", "ј": "j", "к": "k",
              "м": "m", "т": "t", "в": "b", "н": "h", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p",
              "τ": "t", "υ": "u", "χ": "x", "@": "a", "$": "s"}
DIGITS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t"}

_LOOK_ALIKES = re.compile("[" + re.escape("".join(HOMOGLYPHS)) + "](?=[a-z])|(?<=[a-z])[" + re.escape("".join(HOMOGLYPHS)) + "]")
_STAND_INS = re.compile("(?<=[a-z])[013457](?=[a-z])|(?<=[a-z][a-z])[013457]|[013457](?=[a-z][a-z])")
_WORDS = re.compile(r"[^\W\d_]+")


def folded(text: str | None) -> str:
    """Words in lower case and plain letters, each with a space before and after it."""
    text = (text or "").lower()
    if not text.isascii() or "@" in text or "$" in text:
        text = _LOOK_ALIKES.sub(lambda m: HOMOGLYPHS[m[0]], text)
    text = _STAND_INS.sub(lambda m: DIGITS[m[0]], text)
    return " " + "  ".join(_WORDS.findall(text)) + " "


def _features(text: str | None) -> set[str]:
    """Whole words, and beginnings of longer words."""
    words = set(folded(text).split())
    return {f" {w} " for w in words} | {" " + w[:n] for w in words for n in range(SHORTEST, min(LONGEST, len(w) - 1) + 1)}


class Lexicon:
    """Entries with weights, and the curve from their sum and the text's length to a score."""

    def __init__(self, weights: dict[str, float], curve: tuple[float, ...] = (-3.0, 1.0, 0.0)) -> None:
        from ahocorasick import Automaton

        self.curve, self.automaton = curve, None
        if weights:
            self.automaton = Automaton()
            for entry, weight in weights.items():
                self.automaton.add_word(entry, (entry, weight))
            self.automaton.make_automaton()

    def hits(self, text: str | None) -> tuple[float, int]:
        """Sum of weights over the text's words, and the number of its words.

        A word counts with its longest entry; a whole-word entry is longer than any beginning.
        """
        plain = folded(text)
        words = plain.count("  ") + 1 if len(plain) > 2 else 0
        total, start, weight = 0.0, -1, 0.0
        for end, (entry, w) in self.automaton.iter(plain) if self.automaton else ():
            at = end - len(entry) + 1
            if at != start:
                total, start = total + weight, at
            weight = w
        return total + weight, words

    def inputs(self, total: float, words: int) -> tuple[float, float, float]:
        """Constant, root of the sum, and the sum spread over the text's length."""
        return 1.0, math.sqrt(max(total, 0.0)), max(total, 0.0) / math.log(16 + words)

    def score(self, text: str | None) -> float:
        x = sum(a * b for a, b in zip(self.curve, self.inputs(*self.hits(text))))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, x))))


def _weights(train: DataFrame) -> dict[str, float]:
    """Log-odds of features over ``toxic, text`` rows: toxic beginnings and words, and harmless words that begin like them."""
    sizes = {r["toxic"]: r["count"] for r in train.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return {}

    def make():
        return lambda label, text: [(f, label) for f in _features(text)]

    odds = F.log((F.col("t") + 0.5) / (toxic - F.col("t") + 0.5)) - F.log((F.col("c") + 0.5) / (clean - F.col("c") + 0.5))
    counted = map_texts(train, "feature string, label int", make, flat=True).groupBy("feature").agg(
        F.sum("label").alias("t"), F.sum(1 - F.col("label")).alias("c")).select("feature", "t", "c", odds.alias("w"))
    entries = counted.where((F.col("w") >= LEAST_WEIGHT) & (F.col("t") >= LEAST_DOCUMENTS)).orderBy(
        F.desc(F.col("w") * F.sqrt("t")), "feature").limit(ENTRIES).collect()
    weights = {r["feature"]: r["w"] for r in entries}
    begins = F.substring("feature", 1, 1 + SHORTEST)
    stems = sorted({e[: 1 + SHORTEST] for e in weights if len(e) > SHORTEST})
    known = counted.where(F.col("feature").endswith(" ") & begins.isin(stems) & (F.col("c") >= 3) & (F.col("w") < LEAST_WEIGHT))
    exceptions = known.orderBy(F.desc("c"), "feature").limit(ENTRIES).collect()
    return weights | {r["feature"]: 0.0 for r in exceptions}


def _curve(lexicon: Lexicon, train: DataFrame) -> tuple[float, ...]:
    """Logistic regression of the label on the lexicon's inputs, both classes weighing the same."""

    def make():
        return lambda label, text: (label, *lexicon.hits(text))

    rows = np.array([tuple(r) for r in map_texts(train, "label int, total double, words int", make).collect()], float)
    x, y = np.array([lexicon.inputs(t, n) for _, t, n in rows]), rows[:, 0]
    weight = np.where(y == 1, 0.5 / max(y.mean(), 1e-9), 0.5 / max(1 - y.mean(), 1e-9))
    beta = np.zeros(3)
    for _ in range(25):  # Newton's method with a little shrinkage
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (weight * (p - y)) + 0.1 * beta
        bend = (x * (weight * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3)
        beta -= np.linalg.solve(bend, slope)
    return tuple(beta.tolist())


def train_lexicon(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> Lexicon:
    """A lexicon from at most ``most`` documents of each class of ``labels`` (``doc_id, toxic``).

    The sample's ids are the only thing broadcast. Null labels and texts don't
    count; without both classes every text scores alike, near 0.
    """
    samples = [bounded_sample(labels.where(F.col("toxic") == y), "doc_id", most).withColumn("toxic", F.lit(y)) for y in (0, 1)]
    train = docs.select("doc_id", "text").where("text is not null").join(
        F.broadcast(samples[0].unionByName(samples[1])), "doc_id").select("toxic", "text").persist()
    try:
        weights = _weights(train)
        lexicon = Lexicon(weights)
        return Lexicon(weights, _curve(lexicon, train)) if weights else lexicon
    finally:
        train.unpersist()


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document; null and empty texts are scored as texts without words.

    Labels of the held-out fifth, taken by id hash, aren't learned from.
    """
    held_out = id_remainder("doc_id", 5) == 0
    model = train_lexicon(docs, labels.where(~held_out))
    weights = {k: v[1] for k, v in model.automaton.items()} if model.automaton else {}
    curve = model.curve

    def make():
        lexicon = Lexicon(weights, curve)
        return lambda doc_id, out, text: (doc_id, out, s := lexicon.score(text), int(s >= 0.5))

    return map_texts(docs.select("doc_id", held_out.alias("held_out"), "text"),
                     "doc_id long, held_out boolean, score double, predicted int", make)
