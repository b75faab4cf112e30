"""Finds credentials in texts; a random forest removes the false positives.

Candidates are published key formats, blocks of keys, passwords in the
addresses of services, every value assigned to a credential's name, and other
long runs of key characters with a digit in them. Each is
described by its length, changes of character class, variety of characters, the
share of it that is made of words the text uses elsewhere, its path and the words
around it. The forest learns from labelled findings. Without any from
reviewers, findings whose form or context settles the matter serve as labels:
published key formats, private keys, and quoted or digit-bearing values assigned to a credential's name on one
side; plain numbers, plain words, variables, checksums and values without variety on the other.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from millrace.llm.common import map_texts, slices

#: Labelled findings that the forest is fitted on at most.
TRAINING_FINDINGS = 20_000
TREES, DEPTH = 20, 6
#: Share of trees that must call a candidate a secret.
THRESHOLD = 0.5
REDACTED = "<SECRET>"

_RUN = re.compile(r"[A-Za-z0-9_+/-]{16,}+(?:={1,2}(?![\w+/=\"'`-]))?")
_KNOWN = re.compile(r"(?<![A-Za-z0-9])(?:AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|AIza[0-9A-Za-z_-]{35}|sk_live_[0-9a-zA-Z]{24,})(?![A-Za-z0-9])")
#: Keys and certificates in their armour; whoever reads the name knows which of them are secret.
_KEY_BLOCK = re.compile(r"-----BEGIN ([A-Z]+(?: [A-Z]+)*)-----(?:[A-Za-z0-9+/=\s\\:,.]|-(?!----))*+-----END \1-----")
#: The password between user and host of an address.
_LOGIN = re.compile(r"://[^\s/:@\"'`]*+:([^\s/@\"'`]++)@")
_BEFORE_PASSWORD = re.compile(r"://[^\s/:@\"'`]*:$")
#: What stands for a value that is elsewhere, and words joined to a name.
_VARIABLE = re.compile(r"\$\{?\w[^}]*\}?|\{\{.*|<.*>|%\w+%")
_NAME = re.compile(r"[^\W\d_]+(?:[_. -]+[^\W\d_]+)*")
_SECRET_WORD = re.compile(r"token|secret|passw|api.?key|access.?key|private.?key|auth(?!or(?!i))|credential|bearer", re.I)
#: A credential's name and its value: all between quotes, or else up to white space or a quote.
_NAMED = re.compile(rf"(?:{_SECRET_WORD.pattern})[\w.-]*+[\"'`]?\]?[ \t]*(?:=>|:=|[=:])[ \t]*(?:(?:bearer|basic)[ \t]+)?"
                    r"(?:([\"'`])((?:\\.|(?!\1)[^\\\n])++)\1|([^\s\"'`]*[^\s\"'`,;.)\]}]))", re.I)
_HARMLESS_WORD = re.compile(r"sha\d*|md5|checksum|digest|commit|revision|uuid|guid|etag|example|sample|dummy", re.I)
_TEST_PATH = re.compile(r"test|example|sample|mock|fixture|docs?/", re.I)
_ASSIGNED = re.compile(r"(?:=>|[=:])\s*(?:(?i:bearer|basic)\s+)?[\"'`]?$")
_RUNS = re.compile(r"[A-Za-z]+|[0-9]+|[^A-Za-z0-9]+")

FEATURES = ("length", "changes", "variety", "entropy", "digits", "upper", "dictionary",
            "test_path", "secret_word", "harmless_word", "assigned", "quoted")


def spans_of(text: str) -> list[tuple[int, int]]:
    """``start, end`` of all candidates, in order and apart from each other."""
    found: list[tuple[int, int]] = []
    for spans in ((m.span() for m in _KEY_BLOCK.finditer(text)), (m.span() for m in _KNOWN.finditer(text)),
                  (m.span(1) for m in _LOGIN.finditer(text)), (m.span(2 if m[2] else 3) for m in _NAMED.finditer(text))):
        known = 0
        for start, end in spans:
            while known < len(found) and found[known][1] <= start:
                known += 1
            if text[start:end] != REDACTED and (known == len(found) or found[known][0] >= end):
                found.insert(known, (start, end))
    gaps = zip([0, *(end for _, end in found)], [*(start for start, _ in found), len(text)])
    runs = [m.span() for a, b in gaps for m in _RUN.finditer(text, a, b) if any(map(m[0].__contains__, "0123456789"))]
    return sorted(found + runs)


def candidates(text: str | None, path: str | None = None) -> list[tuple[int, int, list[float], int | None]]:
    """``start, end, features, label`` of each candidate, in code points; the label is None when nothing settles it."""
    spans = spans_of(text or "")
    if not spans:
        return []
    rest = " ".join(text[a:b] for a, b in zip([0, *(end for _, end in spans)], [*(start for start, _ in spans), len(text)]))
    found, words = [], set(re.findall(r"[a-z]{3,}", rest.lower()))
    for start, end in spans:
        value = text[start:end]
        digits = sum(map(value.count, "0123456789"))
        before, after = text[max(0, start - 40) : start], text[end : end + 20]
        runs, counts, n = _RUNS.findall(value), Counter(value), len(value)
        entropy = -sum(c / n * math.log2(c / n) for c in counts.values())
        block = _KEY_BLOCK.fullmatch(value)
        private = block and "PRIVATE KEY" in block[1]
        features = [n, (len(runs) - 1) / n, len(counts) / n, entropy, digits / n, sum(map(str.isupper, value)) / n,
                    sum(len(r) for r in runs if r.lower() in words) / n, bool(_TEST_PATH.search(path or "")),
                    bool(private or not block and (_SECRET_WORD.search(before) or _BEFORE_PASSWORD.search(before))),
                    bool(block and not private or _HARMLESS_WORD.search(before)), bool(_ASSIGNED.search(before)),
                    before[-1:] in ('"', "'", "`") and after[:1] == before[-1:]]
        named = features[8] and features[10] and not features[9]
        mixed = len(runs) > 1 and not re.search(r"\s", value)
        label = None
        if block:
            # A block whose body is left out is no key.
            label = int(bool(private and re.search(r"[A-Za-z0-9+/]{32}", value)))
        elif _VARIABLE.fullmatch(value):
            label = 0
        elif _KNOWN.fullmatch(value) or named and (features[11] or digits) and (n >= 20 and entropy >= 3 or n >= 8 and mixed and entropy >= 2.5):
            label = 1
        elif digits == n or features[9] and not features[8] or len(counts) <= min(6, n // 2) or _NAME.fullmatch(value) and not features[11]:
            label = 0
        found.append((start, end, [float(x) for x in features], label))
    return found


def labelled_findings(docs: DataFrame, path_column: str = "source") -> DataFrame:
    """``features, label`` of the candidates in all texts whose form or context settles what they are."""

    def make():
        return lambda path, text: [(features, float(label)) for _, _, features, label in candidates(text, path) if label is not None]

    return map_texts(docs.select(path_column, "text"), "features array<double>, label double", make, flat=True)


def _nodes(node) -> tuple:
    """A fitted tree as nested tuples: feature, threshold, below, above; or a leaf's class."""
    if node.subtreeDepth() == 0:
        return (node.prediction(),)
    return node.split().featureIndex(), node.split().threshold(), _nodes(node.leftChild()), _nodes(node.rightChild())


def train_forest(findings: DataFrame, most: int = TRAINING_FINDINGS) -> list[tuple]:
    """The trees fitted on at most ``most`` rows of ``findings`` (``features, label``), by hash order.

    With findings of one class only, or none, there is one leaf of that class, or of 0.
    """
    # Kept while they are selected from, so that the texts behind the findings are read once.
    findings = findings.persist()
    try:
        classes = [r["label"] for r in findings.select("label").distinct().collect()]
        if len(classes) < 2:
            return [(classes[0] if classes else 0.0,)]
        # Both classes get half of the room, so that a common one can't crowd out the other.
        taken = [findings.where(F.col("label") == y).orderBy(F.xxhash64("features"), "features").limit(most // 2) for y in (0.0, 1.0)]
        rows = taken[0].unionByName(taken[1]).select(array_to_vector("features").alias("features"), "label")
        model = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=5).fit(rows)
        return [_nodes(tree._java_obj.rootNode()) for tree in model.trees]
    finally:
        findings.unpersist()


def forest_score(trees: list[tuple], features: list[float]) -> float:
    """Share of the trees that call a candidate a secret."""
    votes = 0.0
    for node in trees:
        while len(node) > 1:
            node = node[2] if features[node[0]] <= node[1] else node[3]
        votes += node[0]
    return votes / len(trees)


_FINDINGS = ArrayType(StructType([StructField("start", IntegerType()), StructField("end", IntegerType()), StructField("score", DoubleType())]))


def findings_in(trees: list[tuple], text: str | Column = "text", path: str | Column = "source") -> Column:
    """A column of all candidates of a text, with the forest's score; empty for null and empty texts."""
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    @F.arrow_udf(_FINDINGS)
    def scan(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for paths, texts in columns:
            yield pa.array([
                [{"start": a, "end": b, "score": forest_score(trees, x)} for a, b, x, _ in candidates(t, p)]
                for part in slices(pa.RecordBatch.from_arrays([paths, texts], ["path", "text"]), 1)
                for p, t in zip(*(c.to_pylist() for c in part.columns))], kind)

    return scan.asNondeterministic()(path, text)


def scan_secrets(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """``doc_id, start, end, score, is_secret, sha256`` for each candidate of ``doc_id, source, text`` rows.

    Spans are in code points, the end exclusive; the hash stands in for the value,
    which is never shown. ``labelled`` holds reviewed findings (``features, label``).
    """
    trees = train_forest(labelled if labelled is not None else labelled_findings(docs))
    found = docs.select("doc_id", "text", findings_in(trees).alias("found")).select("doc_id", "text", F.explode("found").alias("f"))
    return found.select("doc_id", "f.start", "f.end", "f.score", (F.col("f.score") >= THRESHOLD).alias("is_secret"),
                        F.sha2(F.expr("substring(text, f.start + 1, f.end - f.start)").cast("binary"), 256).alias("sha256"))


def redact_secrets(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by :data:`REDACTED`; ``n_chars``, if there, follows."""
    trees = train_forest(labelled if labelled is not None else labelled_findings(docs))

    @F.arrow_udf("string")
    def redact(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for paths, texts in columns:
            made = []
            for path, text in zip(paths.to_pylist(), texts.to_pylist()):
                for start, end, features, _ in reversed(candidates(text, path)):
                    if forest_score(trees, features) >= THRESHOLD:
                        text = text[:start] + REDACTED + text[end:]
                made.append(text)
            yield pa.array(made, pa.string())

    clean = docs.withColumn("text", redact.asNondeterministic()("source", "text"))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean
