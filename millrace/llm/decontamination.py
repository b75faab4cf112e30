"""Finds benchmark items that leaked into documents, by greedy string tiling.

A document and an item that share a run of :data:`SEED` words are compared by
tiling: the longest common run of words that no tile covers yet becomes a tile,
again and again, so passages are found in any order. An item counts as leaked
when tiles cover enough of it. Seeds are Karp-Rabin hashes, rolled over the words;
equal seeds that follow one another on a diagonal make up a longer run, so no
run is ever compared word by word.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from millrace.llm.common import slices

SEED = 5
#: Share of an item's words that tiles must cover.
LEAST_COVERAGE = 0.5
#: Characters of benchmark items that one index holds; a larger benchmark gets several.
INDEX_CHARS = 32 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORDS = re.compile(rb"[0-9a-z\x80-\xff]+")
_LEAKS = ArrayType(StructType([StructField("item_id", LongType()), StructField("coverage", DoubleType()),
                               StructField("tiles", LongType())]))


def words_of(text: str | None) -> list[bytes]:
    """Runs of letters and digits after case folding, as UTF-8."""
    return _WORDS.findall((text or "").casefold().encode("utf-8", "surrogatepass"))


def seeds_of(ids: np.ndarray) -> np.ndarray:
    """Hashes of all runs of :data:`SEED` word numbers."""
    if len(ids) < SEED:
        return np.empty(0, np.uint64)
    rolled = np.zeros(len(ids) - SEED + 1, np.uint64)
    for i in range(SEED):
        rolled = rolled * _BASE + ids[i : len(ids) - SEED + 1 + i]
    return rolled ^ (rolled >> np.uint64(32))


def tile(at_doc: np.ndarray, at_item: np.ndarray, item_length: int) -> tuple[int, int]:
    """Words of the item that tiles cover, and the number of tiles, given where equal seeds stand in both."""
    order = np.lexsort((at_doc, at_doc - at_item))
    at_doc, at_item = at_doc[order], at_item[order]
    ends = np.flatnonzero((np.diff(at_doc) != 1) | (np.diff(at_item) != 1))
    first, last = np.r_[0, ends + 1], np.r_[ends, len(at_doc) - 1]
    runs = [(-(int(at_doc[b] - at_doc[a]) + SEED), int(at_doc[a]), int(at_item[a])) for a, b in zip(first, last)]
    heapify(runs)
    marked_doc: set[int] = set()
    marked_item, tiles = bytearray(item_length), 0
    while runs:
        length, i, j = heappop(runs)
        free, start = [k for k in range(-length) if not marked_item[j + k] and i + k not in marked_doc], 0
        if len(free) == -length:
            marked_doc.update(range(i, i - length))
            marked_item[j : j - length] = b"\1" * -length
            tiles += 1
            continue
        for k in range(1, len(free) + 1):  # what earlier tiles leave of the run waits for its turn
            if k == len(free) or free[k] != free[k - 1] + 1:
                if k - start >= SEED:
                    heappush(runs, (start - k, i + free[start], j + free[start]))
                start = k
    return sum(marked_item), tiles


class BenchmarkIndex:
    """Word numbers, seeds and their places for a set of benchmark items."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        self.numbers: dict[bytes, int] = {}
        self.items, places = [], defaultdict(list)
        for item_id, text in items:
            words = words_of(text)
            ids = np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in words], np.uint64)
            for at, seed in enumerate(seeds_of(ids).tolist()):
                places[seed].append((len(self.items), at))
            self.items.append((item_id, len(words)))
        self.places = dict(places)
        self.seeds = np.array(sorted(places), np.uint64)

    def leaks(self, text: str | None, least: float) -> list[dict]:
        words = words_of(text)
        if len(words) < SEED or not len(self.seeds):
            return []
        number = self.numbers.get
        found = seeds_of(np.fromiter((number(w, 0) for w in words), np.uint64, len(words)))
        near = self.seeds[np.minimum(np.searchsorted(self.seeds, found), len(self.seeds) - 1)]
        shared = defaultdict(list)
        for i in np.flatnonzero(near == found).tolist():
            for item, at in self.places[int(found[i])]:
                shared[item].append((i, at))
        leaked = []
        for item, pairs in shared.items():
            item_id, length = self.items[item]
            if len({at for _, at in pairs}) * SEED >= least * length:
                covered, tiles = tile(*np.array(pairs).T, length)
                if covered >= least * length:
                    leaked.append({"item_id": item_id, "coverage": covered / length, "tiles": tiles})
        return sorted(leaked, key=lambda x: x["item_id"])


def _lookup(shared: Broadcast, least: float):
    """A column function from text to its leaks among the broadcast items."""
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("coverage", pa.float64()), ("tiles", pa.int64())]))

    @F.arrow_udf(_LEAKS)
    def leaks(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = BenchmarkIndex(shared.value)
        for array in texts:
            yield pa.array([index.leaks(t, least) for part in slices(pa.RecordBatch.from_arrays([array], ["text"]), 0)
                            for t in part.column(0).to_pylist()], kind)

    return leaks.asNondeterministic()


def leaks_in(benchmark: DataFrame, text: Column | str, least: float = LEAST_COVERAGE) -> Column:
    """A column with the items of ``benchmark`` (``item_id``, ``text``) that leaked into ``text``.

    Each index is broadcast and holds about :data:`INDEX_CHARS` characters, or one
    longer item; a larger benchmark is dealt over several, all looked up in one scan.
    """
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text").distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    count, context, found = 1 + 2 * chars // INDEX_CHARS, benchmark.sparkSession.sparkContext, []
    for part in range(count):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == part).collect()
        found.append(_lookup(context.broadcast([tuple(r) for r in rows]), least)(text))
    return F.concat(*found)


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: float = LEAST_COVERAGE) -> DataFrame:
    """``doc_id, item_id, coverage, tiles`` for each benchmark item that leaked into a document.

    Texts and items are compared as case-folded words of letters and digits. Items
    with fewer than :data:`SEED` words can't be told from chance and never match;
    nor do null or empty texts. Repeated items count once.
    """
    return docs.select("doc_id", F.explode(leaks_in(benchmark, "text", least)).alias("leak")).select("doc_id", "leak.*")


def without_leaks(docs: DataFrame, benchmark: DataFrame, least: float = LEAST_COVERAGE) -> DataFrame:
    """The rows of ``docs``, as they are, into which no item leaked."""
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    return docs.select(row, leaks_in(benchmark, "text", least).alias("leaks")).where(F.size("leaks") == 0).select("row.*")
