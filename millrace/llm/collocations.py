"""Set phrases of each language: runs of two to four words that stand together more often than their parts suggest.

A word becomes a 64-bit code that holds a mark of its language, so texts of all languages
are counted together, and a text is stored once as the codes of its words with 0 at
each break. The mark also lets phrases be ranked before any word is spelt. Candidates are found level by level. A phrase is frequent only if both of its
shorter phrases are, so a level only looks at places where those may be; hashed
counts of what stands there leave candidates that miss no frequent phrase. One more
reading of the texts sends the words at these places, each run once with its count, into shares by
their first two words. Each share puts its candidates into double-array tries of bounded size, and
all its runs enter a trie at once: an array of states takes one word after the
other, and the states that are reached are counted. So the texts are read equally often for any number of candidates.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.common import slices, written

#: Candidates in one trie.
TRIE_PHRASES = 1 << 19
#: Bits of the map of hashes that a level lets pass. If very many set bits, more candidates pass, but none is lost.
MARK_BITS = 1 << 26
#: Bits of a phrase's hash: enough to tell candidates from the rest, and few to shuffle.
PHRASE_BITS = 36
#: Where a code holds its language's mark: between the bits that choose a share and those that choose a place in a map.
LANG_SHIFT, LANG_BITS = 26, 12
#: Different words, phrases, and hashes of phrases, that a task holds before it sends them on.
WORDS_AT_ONCE, PHRASES_AT_ONCE, HASHES_AT_ONCE = 500_000, 1_000_000, 4_000_000

_TOKEN = re.compile(rb"[.,;:!?\n-\r]|[^ \t.,;:!?\n-\r]+")
_BREAKS = [bytes([c]) for c in b".,;:!?\n\x0b\x0c\r"]
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(h: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def lang_mark(lang: str) -> int:
    """A language's mark; a few languages may share one."""
    return zlib.crc32(lang.encode()) % (1 << LANG_BITS)


def _codes(tokens: list[bytes], lang: str) -> np.ndarray:
    from xxhash import xxh3_64_intdigest

    hashes = np.fromiter(map(xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    mixed = _mixed(hashes + np.uint64(xxh3_64_intdigest(lang.encode())))
    return mixed & ~np.uint64(((1 << LANG_BITS) - 1) << LANG_SHIFT) | np.uint64(lang_mark(lang) << LANG_SHIFT)


def _tokens(text: str | None) -> list[bytes]:
    return _TOKEN.findall((text or "").encode("utf-8", "surrogatepass").lower())


def _spell(shared):
    """Language and text of the marked words, once for each task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks, seen = shared.value, defaultdict(set)
        for batch in batches:
            for part in slices(batch, 1):
                for lang, text in zip(*(c.to_pylist() for c in part.columns)):
                    seen[lang].update(_tokens(text))
                if sum(map(len, seen.values())) > WORDS_AT_ONCE:
                    yield from _marked_words(seen, marks)
                    seen.clear()
        yield from _marked_words(seen, marks)

    return run


def _marked_words(seen: dict[str, set], marks: np.ndarray) -> Iterator[pa.RecordBatch]:
    for lang, words in seen.items():
        found = pa.array(words, pa.binary())
        codes = _codes(list(words), lang)
        keep = pa.array(_is_marked(codes, marks))
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(codes), pa.string()), found.cast(pa.string()), pa.array(codes.view(np.int64))], ["lang", "word", "code"]).filter(keep)


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    breaks = set(_BREAKS)
    for batch in batches:
        for part in slices(batch, 1):
            made, words, marks = [], [], []
            for lang, text in zip(*(c.to_pylist() for c in part.columns)):
                tokens = _tokens(text)
                codes = _codes(tokens, lang)
                codes[[i for i, t in enumerate(tokens) if t in breaks]] = 0
                made.append(codes.tobytes() + bytes(8))
                words.append(np.count_nonzero(codes))
                marks.append(lang_mark(lang))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(marks, pa.int64()), pa.array(words, pa.int64()), pa.array(made, pa.binary())], ["lang", "mark", "n", "codes"])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The stored codes, many texts at once; each text ends with a break."""
    for batch in batches:
        for part in slices(batch, 0, 8 << 20):
            yield np.frombuffer(b"".join(part.column(0).to_pylist()), np.uint64)


def _is_marked(hashes: np.ndarray, marks: np.ndarray) -> np.ndarray:
    bit = hashes & np.uint64(MARK_BITS - 1)
    return (marks[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


class _Levels:
    """Where the phrases of each length may be frequent, by the marks of the lengths so far."""

    def __init__(self, marks: list) -> None:
        self.marks = [m.value for m in marks]

    def __call__(self, codes: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For the lengths from 1 on, each place's hash, and which places may hold a frequent phrase of that length."""
        grams, hashes, open_ = codes, codes, codes != 0
        for length in range(1, longest + 1):
            if length > 1:
                grams = _mixed(grams[:-1] * _ODD + codes[length - 1 :])
                hashes = grams >> np.uint64(64 - PHRASE_BITS)
                open_ = open_[:-1] & open_[1:]
            if length <= len(self.marks):
                at = np.flatnonzero(open_)
                open_ = np.zeros(len(grams), bool)
                open_[at] = _is_marked(hashes[at], self.marks[length - 1])
            yield hashes, open_


def _marked(hashes: DataFrame):
    """A broadcast map in which the bit of each ``h``, modulo :data:`MARK_BITS`, is set."""
    place = F.pmod("h", F.lit(MARK_BITS)) + 1  # Spark counts bits from 1
    parts = hashes.select(place.alias("p")).groupBy(F.bitmap_bucket_number("p").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("p")).alias("bits")).collect()
    table = np.zeros((-(-MARK_BITS // 32768), 4096), np.uint8)
    for part in parts:
        table[part["part"] - 1] = np.frombuffer(part["bits"], np.uint8)
    return hashes.sparkSession.sparkContext.broadcast(table.reshape(-1))


def _summed(hashes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes in order, and the sum of each one's counts."""
    every = np.concatenate(hashes)
    order = np.argsort(every)
    every = every[order]
    first = np.flatnonzero(np.append(True, every[1:] != every[:-1])[: len(every)])
    return every[first], np.add.reduceat(np.concatenate(counts)[order], first) if len(first) else np.empty(0, np.int64)


def _planes(values: np.ndarray) -> bytes:
    """64-bit numbers compressed by byte: all first bytes, then all second ones, most of them alike."""
    return zlib.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes(), 1)


def _unplaned(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zlib.decompress(data), np.uint8).reshape(8, -1).T).view(np.uint64).reshape(-1)


def _hashed_counts(marks: list, parts: int):
    """Counts of the hashes at the places that may hold a frequent phrase, one word longer than the marks reach.

    A task sums its texts. It sends the hashes of each of ``parts`` shares in order, as the steps between them.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = _Levels(marks)
        held: tuple[list, list] = ([], [])

        def flush() -> Iterator[pa.RecordBatch]:
            hashes, counts = _summed(*held)
            bits = PHRASE_BITS if marks else 64
            edges = np.array([(p << bits) // parts for p in range(1, parts)], np.uint64)  # shares are ranges, so steps are short
            cuts = [0, *np.searchsorted(hashes, edges).tolist(), len(hashes)]
            rows = [(p, slice(a, b)) for p, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
            yield pa.RecordBatch.from_arrays(
                [pa.array([p for p, _ in rows], pa.int64()), pa.array([_planes(np.diff(hashes[at], prepend=np.uint64(0))) for _, at in rows], pa.binary()),
                 pa.array([_planes(counts[at]) for _, at in rows], pa.binary())], ["part", "steps", "counts"])

        for codes in _runs(batches):
            *_, (hashes, open_) = levels(codes, len(marks) + 1)
            found, n = np.unique(hashes[open_], return_counts=True)
            held[0].append(found)
            held[1].append(n)
            if sum(map(len, held[0])) > HASHES_AT_ONCE:
                yield from flush()
                held = ([], [])
        if held[0]:
            yield from flush()

    return run


def _frequent_hashes(least: int):
    def run(table: pa.Table) -> pa.Table:
        hashes = [np.cumsum(_unplaned(x), dtype=np.uint64) for x in table["steps"].to_pylist()]
        every, n = _summed(hashes, [_unplaned(x).view(np.int64) for x in table["counts"].to_pylist()])
        return pa.table({"h": every[n >= least].view(np.int64), "n": n[n >= least]})

    return run


def _distinct_rows(rows: np.ndarray) -> np.ndarray:
    """The different rows, in order."""
    rows = rows[np.lexsort(rows.T[::-1])]
    return rows[np.append(True, (rows[1:] != rows[:-1]).any(axis=1))[: len(rows)]]


def _tallied_rows(rows: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Equal rows brought together, and the sum of their counts. Rows whose hashes are equal may stay apart."""
    keys = np.zeros(len(rows), np.uint64)
    for column in rows.T:
        keys = _mixed(keys * _ODD + column)
    order = np.argsort(keys)
    rows = rows[order]
    first = np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]).any(axis=1))[: len(rows)])
    return rows[first], np.add.reduceat(counts[order], first) if len(first) else np.empty(0, np.int64)


def _windows(marks: list, parts: int):
    """The words at each place where a phrase of two or more passes the marks, as far as they pass, and how often they stand there.

    They go into ``parts`` shares by their first two words. A
    share holds its different words in order, as steps, and the windows as places among them, 0 after the last word.
    """
    longest = len(marks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = _Levels(marks)
        held: tuple[list, list] = ([], [])

        def flush() -> pa.RecordBatch:
            windows, counts = _tallied_rows(*map(np.concatenate, held))
            share = _share(windows, parts)
            order = np.argsort(share, kind="stable")
            cuts = np.searchsorted(share[order], np.arange(parts + 1, dtype=np.uint64)).tolist()
            rows = []
            for part, (a, b) in enumerate(zip(cuts, cuts[1:])):
                if a < b:
                    own = windows[order[a:b]]
                    words = np.unique(np.append(own, np.uint64(0)))
                    places = np.searchsorted(words, own.T.reshape(-1)).astype(np.uint64)
                    rows.append((part, _planes(np.diff(words)), _planes(places), _planes(counts[order[a:b]])))
            return pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), *[pa.binary()] * 3))], ["part", "steps", "places", "counts"])

        for codes in _runs(batches):
            depth = np.zeros(len(codes), np.int8)
            for length, (_, open_) in enumerate(levels(codes, longest), 1):
                depth[: len(open_)][open_] = length
            at = np.flatnonzero(depth > 1)
            padded = np.append(codes, np.zeros(longest, np.uint64))
            found = np.column_stack([np.where(depth[at] > i, padded[at + i], np.uint64(0)) for i in range(longest)])
            for kept, new in zip(held, _tallied_rows(found, np.ones(len(at), np.int64))):
                kept.append(new)
            if sum(map(len, held[0])) > PHRASES_AT_ONCE:
                yield flush()
                held = ([], [])
        if held[0]:
            yield flush()

    return run


def _share(windows: np.ndarray, parts: int) -> np.ndarray:
    """A share for each window, by its first two words: all windows that begin with a phrase are in the phrase's share."""
    return _mixed(windows[:, 0] * _ODD + windows[:, 1]) % np.uint64(parts)


class _Slots:
    """Free places of a double array, which grows as needed."""

    def __init__(self, taken: int) -> None:
        self.used = np.ones(taken, bool)
        self.at = taken

    def place(self, symbols: np.ndarray) -> int:
        """A base at which all ``symbols`` fall on free places, which are then taken."""
        while True:
            need = self.at + 64 + int(symbols[-1]) + 1
            if need > len(self.used):
                self.used = np.concatenate([self.used, np.zeros(need, bool)])
            fits = ~self.used[self.at + np.arange(64)[:, None] + (symbols - symbols[0])].any(axis=1)
            if fits.any():
                base = self.at + int(fits.argmax()) - int(symbols[0])
                self.used[base + symbols] = True
                return base
            self.at += 64

    def place_singles(self, symbols: np.ndarray) -> np.ndarray:
        """A base for each single symbol."""
        free = np.flatnonzero(~self.used)
        if len(free) < len(symbols):
            self.used = np.concatenate([self.used, np.zeros(len(symbols), bool)])
            free = np.flatnonzero(~self.used)
        self.used[free[: len(symbols)]] = True
        return free[: len(symbols)] - symbols


def double_array(phrases: np.ndarray) -> dict[str, np.ndarray]:
    """A double-array trie over phrases, the rows of ``phrases``: words as unsigned codes, 0 after the last.

    Each phrase's beginnings of two or more words are phrases too. ``words`` are the
    words in order; the state after a phrase's first word is the word's place there.
    From state s the word at place i leads to ``t = base[s] + i`` if ``check[t] == s``.
    ``states`` has the state at the end of each phrase.
    """
    words = np.unique(phrases[phrases != 0])
    ids = np.searchsorted(words, phrases)
    lengths = (phrases != 0).sum(axis=1)
    slots, states = _Slots(len(words)), np.zeros(len(phrases), np.int64)
    links = []
    above: dict[bytes, int] = {}
    for length in range(2, phrases.shape[1] + 1):
        rows = np.flatnonzero(lengths == length)
        if not len(rows):
            break
        heads = [phrases[r, : length - 1].tobytes() for r in rows]
        parents = ids[rows, 0] if length == 2 else np.array([above[h] for h in heads])
        order = np.lexsort((ids[rows, length - 1], parents))
        rows, parents = rows[order], parents[order]
        symbols = ids[rows, length - 1]
        nodes, first, sizes = np.unique(parents, return_index=True, return_counts=True)
        bases = np.zeros(len(nodes), np.int64)
        slots.at = len(words)
        for g in np.argsort(-sizes, kind="stable")[: int((sizes > 1).sum())]:
            bases[g] = slots.place(symbols[first[g] : first[g] + sizes[g]])
        single = sizes == 1
        bases[single] = slots.place_singles(symbols[first[single]])
        states[rows] = np.repeat(bases, sizes) + symbols
        links.append((nodes, bases, parents, states[rows]))
        above = {phrases[r, :length].tobytes(): int(states[r]) for r in rows}
    size = len(slots.used) + len(words)
    base, check = np.zeros(size, np.int32), np.full(size, -1, np.int32)
    for nodes, bases, parents, reached in links:
        base[nodes] = bases
        check[reached] = parents
    return {"words": words, "base": base, "check": check, "states": states}


def count_states(trie: dict[str, np.ndarray], codes: np.ndarray, longest: int, times: np.ndarray | None = None) -> np.ndarray:
    """How often each state is reached from all places of ``codes``, after two words or more.

    A place counts as often as ``times`` says, once if it isn't given.
    """
    words, base, check = trie["words"], trie["base"], trie["check"]
    times = np.ones(len(codes), np.int64) if times is None else times
    ids = np.minimum(np.searchsorted(words, codes), len(words) - 1)
    ids = np.concatenate([np.where(words[ids] == codes, ids, -1), np.full(longest, -1)])
    at = np.flatnonzero((ids[: len(codes)] >= 0) & (times > 0))
    states = ids[at]
    counts = np.zeros(len(check), np.int64)
    for step in range(1, longest):
        then = ids[at + step]
        reached = base[states] + then
        on = (then >= 0) & (check[reached] == states)
        at, states = at[on], reached[on]
        np.add.at(counts, states, times[at])
    return counts


def _frequent_phrases(least: int, longest: int, most: int):
    """The phrases of a share that occur ``least`` times or more, counted by tries of some ``most`` phrases."""
    def run(table: pa.Table) -> pa.Table:
        held: tuple[list, list] = ([], [])
        for steps, places, counts in zip(*(table[c].to_pylist() for c in ("steps", "places", "counts"))):
            words = np.append(np.uint64(0), np.cumsum(_unplaned(steps), dtype=np.uint64))
            held[0].append(words[_unplaned(places).astype(np.int64)].reshape(longest, -1).T)
            held[1].append(_unplaned(counts).view(np.int64))
        windows, counts = _tallied_rows(*map(np.concatenate, held))
        tries = -(-len(windows) // most)
        group = _mixed(_mixed(windows[:, 0] + _ODD) + windows[:, 1]) % np.uint64(tries)
        found, sums = [np.empty((0, longest), np.uint64)], [np.empty(0, np.int64)]
        for own in (group == g for g in range(tries)):
            if own.any():
                heads = [np.where(np.arange(longest) < n, windows[own], np.uint64(0)) for n in range(2, longest + 1)]
                phrases = _distinct_rows(np.concatenate(heads))
                trie = double_array(phrases)
                times = np.zeros((len(heads[0]), longest), np.int64)
                times[:, 0] = counts[own]
                f = count_states(trie, windows[own].reshape(-1), longest, times.reshape(-1))[trie["states"]]
                found.append(phrases[f >= least])
                sums.append(f[f >= least])
        phrases = np.concatenate(found)
        return pa.table({f"w{i}": np.ascontiguousarray(phrases[:, i]).view(np.int64) for i in range(longest)} | {"f": np.concatenate(sums)})

    return run


def phrase_counts(codes: DataFrame, words: int, least: int, longest: int) -> DataFrame:
    """``w``, the codes of the words, and ``f`` for each word and phrase that ``codes`` holds ``least`` times or more.

    ``words`` is the number of all words; it decides how many shares the hashes are summed in.
    """
    parts = words // HASHES_AT_ONCE + 16
    marks, single = [], None
    while len(marks) < longest:
        seen = written(codes.mapInArrow(_hashed_counts(marks, parts), "part long, steps binary, counts binary").groupBy("part").applyInArrow(
            _frequent_hashes(least), "h long, n long"), "hashes")
        single = single or seen
        marks.append(_marked(seen))
    names = [f"w{i}" for i in range(longest)]
    columns = ", ".join(f"{c} long" for c in names)
    counted = written(codes.mapInArrow(_windows(marks, parts), "part long, steps binary, places binary, counts binary").groupBy("part").applyInArrow(
        _frequent_phrases(least, longest, TRIE_PHRASES), f"{columns}, f long"), "counts")
    for m in marks:
        m.destroy()
    return single.select(F.array("h").alias("w"), F.col("n").alias("f")).unionByName(
        counted.select(F.filter(F.array(*names), lambda c: c != 0).alias("w"), "f"))


def _leading(phrases: DataFrame, langs: DataFrame, most: int) -> DataFrame:
    """The phrases that may be among the ``most`` of their language, found without their words.

    ``langs`` has each language's ``mark``. Where languages share a mark, all their phrases stay.
    """
    marks = langs.groupBy("mark").agg(F.count("*").alias("langs"))
    marked = phrases.withColumn("mark", F.shiftrightunsigned(F.col("w")[0], LANG_SHIFT).bitwiseAND((1 << LANG_BITS) - 1))
    order = Window.partitionBy("mark").orderBy(F.desc("score"), F.desc("a"))
    alone = marked.join(marks.where("langs = 1"), "mark", "left_semi").withColumn("place", F.rank().over(order)).where(F.col("place") <= most)
    return alone.drop("place").unionByName(marked.join(marks.where("langs > 1"), "mark", "left_semi")).drop("mark")


def mine_phrases(docs: DataFrame, least: int = 30, longest: int = 4, most: int = 2000, covered: int = 80) -> DataFrame:
    """The ``most`` firmest phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``docs`` has ``text`` and ``lang``; a null language counts as ``und``, a null text as
    empty. A-Z are lower-cased. Phrases don't cross ``.,;:!?`` or the ends of lines; their words are split by
    spaces and tabs. A phrase of two to ``longest`` words is a candidate if it
    occurs a >= ``least`` times, overlaps included. Each cut into two parts that occur l and r times scores
    2000000 a / (l + r), rounded down, and the lowest score counts, with equal ones
    that of the earliest cut. A phrase goes if a longer candidate around it occurs at least ``covered``
    percent as often. Higher scores come first, then greater a, then the phrase in
    byte order. ``n`` is the language's number of words. Repeated rows count each time; other columns are
    ignored, and without a candidate the result is empty.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    stored = written(texts.mapInArrow(_encode, "lang string, mark long, n long, codes binary"), "codes")
    langs = stored.groupBy("lang", "mark").agg(F.sum("n").alias("n"))
    words = stored.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    parts = written(phrase_counts(stored.select("codes"), words, least, longest), "phrases")
    size = F.size("w")
    phrases = parts.where(size > 1)
    cuts = phrases.select("w", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    sides = cuts.select("w", "a", "cut", F.slice("w", 1, F.col("cut")).alias("head"), F.slice("w", F.col("cut") + 1, size - F.col("cut")).alias("tail"))
    known = sides.join(parts.select(F.col("w").alias("head"), F.col("f").alias("l")), "head").join(
        parts.select(F.col("w").alias("tail"), F.col("f").alias("r")), "tail")
    scored = known.withColumn("score", F.expr("cast(a as decimal(19, 0)) * 2000000 div (cast(l as decimal(19, 0)) + r)"))
    weakest = scored.groupBy("w", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("cut")).select("w", "a", "cut.score", "cut.l", "cut.r")

    inside = phrases.where(size > 2).select("w", "f", F.explode(F.sequence(F.lit(2), size - 1)).alias("k")).select(
        "w", "f", "k", F.explode(F.sequence(F.lit(1), size - F.col("k") + 1)).alias("i")).select(F.slice("w", F.col("i"), F.col("k")).alias("w"), "f")
    around = inside.groupBy("w").agg(F.max("f").alias("longer"))
    free = weakest.join(around, "w", "left").where(
        F.expr(f"longer is null or 100 * cast(longer as decimal(19, 0)) < {covered} * cast(a as decimal(19, 0))")).drop("longer")

    free = written(_leading(written(free, "free"), langs, most), "leading")
    places = free.select("w", F.posexplode("w").alias("at", "code"))
    wanted = places.select("code").distinct()
    marks = _marked(wanted.withColumnRenamed("code", "h"))
    spelt = texts.mapInArrow(_spell(marks), "lang string, word string, code long").distinct()
    names = places.join(spelt, "code").groupBy("w").agg(F.first("lang").alias("lang"), F.sort_array(F.collect_list(F.struct("at", "word"))).alias("words"))
    named = free.join(names.select("w", "lang", F.array_join("words.word", " ").alias("phrase")), "w")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    first = named.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return first.join(langs, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
