"""Personal data in texts: fixed formats, extended by contexts in which such data keeps appearing.

Matches of the fixed formats are the seed instances. Every identifier-like token
is an instance; the word before it, and the last two words, are its contexts.
Contexts and instances form a graph over the whole corpus, which Spark scores in
turns: a context is as good as the instances it introduces, an instance as good
as the contexts that introduce it. Tokens behind a context of high confidence are
reported too, whatever their format.
"""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.common import map_texts, written

KINDS = ("email", "ip", "card", "phone")
ROUNDS = 3
#: What a context needs: different seed instances, and the mean score of all its instances.
LEAST_SEEDS, LEAST_CONFIDENCE = 5, 0.9
#: Share of its uses in which a context must introduce an identifier; words such as "the" stay out.
LEAST_SHARE = 0.5

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match takes all digits it can, so none can start behind a digit; saying so keeps long runs of digits cheap.
_IP = re.compile(r"(?<![0-9])[0-9]++\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")
_INSTANCE = re.compile(r"(?<!\S)(\S{1,40}) [\"'(<]?([^\s\"'()<>]*[0-9][^\s\"'()<>]*[^\s\"'()<>.,;:!?])")
#: A number written in groups, such as 030 123 4567.
_GROUPS = re.compile(r"\+?[0-9]+\)?(?:[ /-]\(?[0-9]{2,}\)?)+(?!\w)")
#: Digits that an identifier has at least.
_LEAST_DIGITS = 6
_WORD = re.compile(r"\w+")
_SPANS = "array<struct<start: int, end: int, kind: int>>"


def _emails(text: str) -> list[tuple[int, int]]:
    """Leftmost matches of a local part, @ and a dotted domain, found from each @."""
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((start, domain.end()))
        last = domain.end() if domain else at + 1
        at = text.find("@", last)
    return found


def passes_luhn(digits: str) -> bool:
    return (sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _small(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or 0) <= 255


def fixed_formats(text: str) -> list[tuple[int, int, int]]:
    """``start, end, kind`` of e-mail addresses, IPv4 addresses, payment cards and phone numbers, in order."""
    found = [(a, b, 0) for a, b in _emails(text)]
    found += [(m.start(), m.end(), 1) for m in _IP.finditer(text) if all(map(_small, m[0].split(".")))]
    for m in _CARD.finditer(text):
        digits = _NOT_DIGITS.sub("", m[0])
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((m.start(), m.end(), 2))
    for m in _PHONE.finditer(text):
        if 10 <= len(_NOT_DIGITS.sub("", m[0])) <= 15:
            found.append((m.start(), m.end(), 3))
    return sorted(found, key=lambda s: (s[0], s[2]))


def _digits(value: str) -> int:
    return sum(map(str.isdigit, value))


def instances(text: str, seeds: list[tuple[int, int, int]]) -> list[tuple]:
    """``start, end, value, kind, contexts`` of identifier-like tokens.

    The kind is that of the seed they overlap, or None. Each context comes with its
    uses in the whole text, which only its first instance there carries.
    """
    found, k, uses = [], 0, None
    for m in _INSTANCE.finditer(text):
        start, end = m.span(2)
        if _digits(m[2]) < _LEAST_DIGITS and (groups := _GROUPS.match(text, start)):
            end = groups.end()
        value = text[start:end].lower()
        before = _WORD.findall(m[1].lower())
        if _digits(value) < _LEAST_DIGITS or not before or not any(map(str.isalpha, before[-1])):
            continue
        if uses is None:
            words = _WORD.findall(text.lower())
            uses = Counter(words)
            uses.update(map(" ".join, zip(words, words[1:])))
        while k < len(seeds) and seeds[k][1] <= start:
            k += 1
        kind = seeds[k][2] if k < len(seeds) and seeds[k][0] < end else None
        before = (_WORD.findall(text[max(0, m.start() - 40) : m.start()].lower()) + before)[-2:]
        contexts = []
        for context in {before[-1], " ".join(before)}:
            contexts.append({"context": context, "uses": uses[context]})
            uses[context] = 0
        found.append((start, end, value, kind, contexts))
    return found


def _trusted_contexts(graph: DataFrame) -> DataFrame:
    """``context, found`` of the contexts whose instances score high, from rows of ``value, kind, context, uses``.

    Each turn is two aggregations over distinct context-instance pairs, combined
    before the shuffle, so a context with many instances is no hot spot.
    """
    edges = written(graph.groupBy("context", "value").agg(
        F.min("kind").alias("kind"), F.count("*").alias("n"), F.sum("uses").alias("uses")), "context-graph")
    telling = edges.groupBy("context").agg(
        (F.sum("n") / F.greatest(F.sum("uses"), F.lit(1))).alias("share"), F.count("kind").alias("seeds"),
        F.mode("kind", True).alias("found")).where(F.col("share") >= LEAST_SHARE)
    edges = edges.join(telling, "context", "left_semi").select("context", "value", F.col("kind").isNotNull().cast("double").alias("score"))
    for _ in range(ROUNDS):
        contexts = edges.groupBy("context").agg((F.sum("score") / (F.count("*") + 1)).alias("confidence"))
        known = edges.join(contexts, "context")
        values = known.groupBy("value").agg(F.greatest(F.max("score"), F.avg("confidence")).alias("score"))
        edges = written(edges.drop("score").join(values, "value"), "context-scores")
    good = edges.groupBy("context").agg(F.avg("score").alias("confidence")).where(F.col("confidence") >= LEAST_CONFIDENCE)
    return good.join(telling.where(F.col("seeds") >= LEAST_SEEDS), "context").select("context", "found")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, base, spans`` of every text: spans of fixed formats, and those with what contexts add.

    Both are arrays of ``start, end, kind`` in order; positions are code points,
    the end exclusive, and kinds number :data:`KINDS`. Null and empty texts have
    empty arrays; repeated texts have equal ones.
    """

    def make():
        def row(doc_id, text):
            seeds = fixed_formats(text or "")
            return (doc_id, [dict(zip(("start", "end", "kind"), s)) for s in seeds],
                    [dict(zip(("start", "end", "value", "kind", "contexts"), i)) for i in instances(text or "", seeds)])

        return row

    tokens = "array<struct<start: int, end: int, value: string, kind: int, contexts: array<struct<context: string, uses: int>>>>"
    read = written(map_texts(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"),
                             f"doc_id long, base {_SPANS}, tokens {tokens}", make), "spans")
    tokens = read.select("doc_id", F.explode("tokens").alias("t")).select("doc_id", "t.*")
    graph = tokens.select("*", F.explode("contexts").alias("c")).select("doc_id", "start", "end", "value", "kind", "c.*")
    contexts = _trusted_contexts(graph.select("value", "kind", "context", "uses"))
    added = graph.where("kind is null").join(contexts, "context").groupBy("doc_id", "start", "end").agg(F.min("found").alias("kind"))
    more = added.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end", "kind")).alias("more"))
    spans = F.array_sort(F.concat("base", F.coalesce("more", F.array().cast(_SPANS))),
                         lambda a, b: F.when((a["start"] < b["start"]) | ((a["start"] == b["start"]) & (a["kind"] < b["kind"])), -1).when(
                             (a["start"] == b["start"]) & (a["kind"] == b["kind"]), 0).otherwise(1))
    return read.select("doc_id", "base").join(more, "doc_id", "left").select("doc_id", "base", spans.alias("spans"))


def span_list(spans: str):
    """An array of spans as ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Counts of each fixed format for every document, a digest of their spans, and the list of all spans."""
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return find_personal_data(docs).select(
        "doc_id", *counts, F.sha2(span_list("base").cast("binary"), 256).alias("base_sha256"), span_list("spans").alias("spans"))
