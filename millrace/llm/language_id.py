"""Language identification with hyperdimensional profiles.

Every letter owns a fixed random vector of +1 and -1. A letter trigram is bound
by multiplying the vectors of its letters, each rotated by its place, and a text
is the sum (bundle) of its trigrams. A language's prototype is the sum of the
normalised vectors of its training texts; a text gets the language whose
prototype has the largest cosine with it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from millrace.llm.common import id_remainder, slices

DIMENSIONS = 1024
#: Code points share letter vectors modulo this number, which keeps alphabets apart and the table small.
LETTERS = 4096
UNKNOWN = "und"
#: Training texts per language at most.
TRAINING_ROWS = 4000

_NOT_LETTERS = re.compile(r"[\W\d_]+")
_RESULT = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType())])


class Encoder:
    """Texts to vectors. The three tables hold every letter's vector, rotated by its place in a trigram."""

    def __init__(self) -> None:
        letters = np.random.default_rng(11).integers(0, 2, (LETTERS, DIMENSIONS), np.int8) * 2 - 1
        self.places = [np.roll(letters, shift, axis=1) for shift in (2, 1, 0)]

    def vector(self, text: str | None) -> np.ndarray | None:
        """The normalised bundle of the whole text's trigrams, word edges included; None without a letter."""
        words = _NOT_LETTERS.sub(" ", (text or "").lower()).strip()
        if not any(map(str.isalpha, words)):  # digits such as ½ or Ⅷ are no letters
            return None
        codes = np.frombuffer(f" {words} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64) % LETTERS
        if len(codes) < 3:
            return None
        grams, counts = np.unique((codes[:-2] * LETTERS + codes[1:-1]) * LETTERS + codes[2:], return_counts=True)
        total = np.zeros(DIMENSIONS, np.float32)
        for i in range(0, len(grams), 4096):
            g, n = grams[i : i + 4096], counts[i : i + 4096].astype(np.float32)
            bound = self.places[0][g // LETTERS**2] * self.places[1][g // LETTERS % LETTERS] * self.places[2][g % LETTERS]
            total += n @ bound.astype(np.float32)
        return total / max(float(np.linalg.norm(total)), 1e-9)


def train_prototypes(docs: DataFrame, text_column: str = "text", lang_column: str = "lang",
                     id_column: str = "doc_id", most: int = TRAINING_ROWS) -> dict[str, list[float]]:
    """One unit vector per language from at most ``most`` texts of each; rows without text or language don't count.

    Tasks send one partial sum per language, so what reaches the driver is bounded
    by the number of languages.
    """
    known = docs.where(F.col(lang_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.col(lang_column).alias("lang"), F.col(text_column).alias("text"))
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return {}
    share = F.create_map(*[x for lang, n in sizes.items() for x in (F.lit(lang), F.lit(min(1.0, most / n)))])
    taken = known.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sums = Encoder(), {}
        for batch in batches:
            for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                if (v := encoder.vector(text)) is not None:
                    sums[lang] = sums.get(lang, 0) + v.astype(np.float64)
        rows = [(lang, i, float(x)) for lang, v in sums.items() for i, x in enumerate(v)]
        columns = zip(*rows) if rows else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int32(), pa.float64()))],
                                         ["lang", "i", "x"])

    parts = taken.select("lang", "text").mapInArrow(bundle, "lang string, i int, x double")
    vectors = parts.groupBy("lang", "i").agg(F.sum("x").alias("x")).groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("i", "x"))).alias("v"))
    prototypes = {r["lang"]: np.array([e["x"] for e in r["v"]]) for r in vectors.collect()}
    return {lang: (v / max(np.linalg.norm(v), 1e-9)).tolist() for lang, v in sorted(prototypes.items())}


def predictor(prototypes: dict[str, list[float]]):
    """A column function from text to ``lang_pred, score``.

    The score is the cosine with the nearest prototype, at least 0; equal cosines
    go to the alphabetically first language. Null texts, texts without a letter,
    and every text if nothing was learned, get ``und`` and 0.
    """
    names = list(prototypes)
    matrix = np.array([prototypes[n] for n in names], np.float32).reshape(len(names), DIMENSIONS)

    @F.arrow_udf(_RESULT)
    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder()
        for array in texts:
            langs, scores = [], []
            for part in slices(pa.RecordBatch.from_arrays([array], ["text"]), 0):
                for text in part.column(0).to_pylist():
                    v = encoder.vector(text) if names else None
                    near = matrix @ v if v is not None else None
                    best = int(near.argmax()) if near is not None else -1
                    langs.append(names[best] if best >= 0 else UNKNOWN)
                    scores.append(min(1.0, max(0.0, float(near[best]))) if best >= 0 else 0.0)
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                             ["lang_pred", "score"])

    return predict.asNondeterministic()


def identify_languages(docs: DataFrame) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for each document.

    Prototypes come from documents whose id hash isn't in the held-out quarter.
    Predictions read the text alone. See :func:`predictor` for null and empty texts.
    """
    held_out = id_remainder("doc_id", 4) == 2
    predict = predictor(train_prototypes(docs.where(~held_out)))
    found = docs.select("doc_id", held_out.alias("held_out"), predict("text").alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def keep_identified(docs: DataFrame) -> DataFrame:
    """``docs`` with ``lang`` set to the language of the text; rows whose text has none are dropped.

    Prototypes are learned from the rows that have a ``lang``; without any, all rows stay as they are.
    """
    prototypes = train_prototypes(docs)
    if not prototypes:
        return docs
    found = docs.withColumn("lang", predictor(prototypes)("text")["lang_pred"])
    return found.where(F.col("lang") != UNKNOWN)
