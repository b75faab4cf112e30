"""Near-duplicate groups of documents by HyperMinHash signatures, confirmed on whole shingle sets.

Documents with equal shingle sets are folded into one representative first, so
exact copies cost nothing further. Each representative gets a signature of
``BANDS * ROWS`` registers. A register keeps the smallest hash of its share of
the shingles as a leading-zero count (6 bits) and the 10 bits that follow the
leading one. Bands of registers are bucket keys. Within a bucket every member is
compared with a pivot, the member that shares most buckets with others (in a
group of copies that is the text the others were made from), never with all
other members, so what a hot bucket sends on is linear in its size.
Candidates pass a Jaccard estimate from their registers, corrected for
accidental register collisions, and are then confirmed on the full sets. Only
confirmed links make groups.
Members that stay apart from their pivot's group are few, and all the same are
compared with every member of another group in their buckets: as candidate
pairs in buckets of at most ``SMALL`` members, and block by block on the full
sets in larger ones.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.common import map_texts, only_among, written
from millrace.llm.components import connected_components

#: A pair of similarity 0.8 shares no band with probability (1 - 0.8**5)**28 = 1.5e-5.
BANDS, ROWS = 28, 5
REGISTERS = BANDS * ROWS
MANTISSA_BITS = 10
#: Standard errors of the register estimate by which a candidate may fall short and still be confirmed exactly.
MARGIN = 5.0
#: Buckets up to this size list the pairs that their pivots leave apart; larger ones are compared in blocks.
SMALL = 32
#: Shingles in a block, on the side of the members and on that of those left apart.
BLOCK, APART_BLOCK = 1 << 18, 1 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX1, _MIX2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def _mixed(h: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit (the splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * _MIX1
    h = (h ^ (h >> np.uint64(27))) * _MIX2
    return h ^ (h >> np.uint64(31))


def shingle_set(text: str | None, words_each: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles.

    A-Z are lower-cased; words end at a space or at U+0009 to U+000D. A text with
    fewer words than ``words_each`` has one shingle, its whole sequence; a text
    without words has none.
    """
    from xxhash import xxh3_64_intdigest

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(words_each, len(words))
    rolled = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        rolled = _mixed(rolled * _ODD + hashes[i : len(words) - width + 1 + i])
    return np.unique(rolled)


def _probes() -> np.ndarray:
    """For each register, the order in which it looks for a filled one to copy: itself first, so filled ones stay."""
    order = np.random.default_rng(7).random((REGISTERS, REGISTERS))
    np.fill_diagonal(order, -1)
    return np.argsort(order, axis=1).astype(np.intp)


def signature(shingles: np.ndarray, probes: np.ndarray) -> bytes:
    """The registers of a shingle set as little-endian 16-bit numbers; empty ones copy a filled one."""
    mixed = _mixed(shingles + _ODD)
    share = ((mixed >> np.uint64(40)) * np.uint64(REGISTERS) >> np.uint64(24)).astype(np.intp)
    least = np.full(REGISTERS, np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(least, share, _mixed(mixed ^ _ODD))
    filled = np.zeros(REGISTERS, bool)
    filled[share] = True
    fraction, exponent = np.frexp(least.astype(np.float64))
    zeros = np.clip(64 - exponent, 0, 63)
    registers = (zeros << MANTISSA_BITS) | ((fraction - 0.5) * (2 << MANTISSA_BITS)).astype(np.int64)
    if not filled.all():
        source = probes[np.arange(REGISTERS), filled[probes].argmax(axis=1)]
        registers = registers[source]
    return registers.astype("<u2").tobytes()


def estimates(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Jaccard estimates of signature pairs (rows of registers), without the share that agrees by accident.

    Two unrelated registers agree with probability of about
    0.17 * 2**-MANTISSA_BITS * 4 n_a n_b / (n_a + n_b)**2 for sets of n_a and n_b shingles.
    """
    agree = (a == b).mean(axis=1)
    accident = 0.17 * 2.0**-MANTISSA_BITS * 4 * n_a * n_b / (n_a + n_b) ** 2
    return (agree - accident) / (1 - accident)


def _fingerprints(docs: DataFrame, words_each: int) -> DataFrame:
    def make():
        from xxhash import xxh3_128_digest

        probes = _probes()

        def row(doc_id, text):
            s = shingle_set(text, words_each)
            return (doc_id, len(s), xxh3_128_digest(s.tobytes()), signature(s, probes)) if len(s) else (doc_id, 0, None, None)

        return row

    return map_texts(docs, "id long, n long, same binary, registers binary", make)


def _plausible(pairs: DataFrame, prints: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` whose sizes allow the similarity and whose estimate comes near enough."""
    least = percent / 100

    def check(batches):
        import pyarrow as pa

        for batch in batches:
            if not batch.num_rows:
                continue
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), "<u2").reshape(-1, REGISTERS) for c in ("ra", "rb"))
            n_a, n_b = (batch.column(c).to_numpy().astype(float) for c in ("na", "nb"))
            found = estimates(a, b, n_a, n_b)
            filled = REGISTERS * -np.expm1(-np.minimum(n_a, n_b) / REGISTERS)
            keep = found >= least - MARGIN * np.sqrt(least * (1 - least) / filled)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    left = prints.select(F.col("id").alias("a"), F.col("n").alias("na"), F.col("registers").alias("ra"))
    right = prints.select(F.col("id").alias("b"), F.col("n").alias("nb"), F.col("registers").alias("rb"))
    joined = pairs.join(left, "a").join(right, "b").where(f"100 * least(na, nb) >= {percent} * greatest(na, nb)")
    return joined.select("a", "b", "na", "nb", "ra", "rb").mapInArrow(check, "a long, b long")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` whose full shingle sets reach the similarity."""

    def make():
        def row(a, b, sa, sb):
            x, y = np.frombuffer(sa, np.uint64), np.frombuffer(sb, np.uint64)
            both = len(np.intersect1d(x, y, assume_unique=True))
            return a, b, 100 * both >= percent * (len(x) + len(y) - both)

        return row

    joined = pairs.select("a", "b").join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("sa")), "a").join(
        sets.select(F.col("id").alias("b"), F.col("shingles").alias("sb")), "b").select("a", "b", "sa", "sb")
    return map_texts(joined, "a long, b long, linked boolean", make).where("linked").select("a", "b")


def _buckets(prints: DataFrame) -> DataFrame:
    """``key, id`` of the bands whose bucket has more than one member."""
    width = 2 * ROWS
    banded = prints.select("id", "registers", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))).alias("band"))
    keys = banded.select(F.xxhash64("band", F.expr(f"substring(registers, band * {width} + 1, {width})")).alias("key"), "id")
    return keys.join(keys.groupBy("key").agg(F.count("*").alias("size")).where("size > 1"), "key")


def _pivots(buckets: DataFrame) -> DataFrame:
    """``key, b`` and the other columns of each bucket's pivot, the member with most company in all its buckets."""
    company = buckets.groupBy("id").agg(F.sum("size").alias("company"))
    rest = [c for c in buckets.columns if c not in ("key", "id", "size")]
    return buckets.join(company, "id").groupBy("key").agg(
        F.max_by(F.struct(F.col("id").alias("b"), *rest), F.struct("company", -F.col("id"))).alias("pivot")).select("key", "pivot.*")


def _pivot_pairs(buckets: DataFrame) -> DataFrame:
    """Distinct pairs ``a, b`` of each member and its bucket's pivot, the smaller id first."""
    return buckets.join(_pivots(buckets), "key").where("id <> b").select(F.least("id", "b").alias("a"), F.greatest("id", "b").alias("b")).distinct()


def _grouped(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """Bucket members with the ``component`` that they belong to so far, their own id if none."""
    return buckets.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))


def _open_pairs(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """Distinct pairs ``a, b`` from different groups that share a bucket."""
    members = _grouped(buckets, groups).select("key", "id", "component")
    several = members.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y")
    members = written(members.join(several.select("key"), "key", "left_semi"), "open")
    other = members.select("key", F.col("id").alias("b"), F.col("component").alias("c"))
    return members.join(other, "key").where("id < b and component <> c").select(F.col("id").alias("a"), "b").distinct()


def _links_of_blocks(percent: int):
    """Compares each set of one table with all of another; one link per set and group is enough."""

    def compare(apart, members):
        import pyarrow as pa

        sizes = np.array([len(s) // 8 for s in members["shingles"].to_pylist()])
        values = np.frombuffer(b"".join(members["shingles"].to_pylist()), np.uint64)
        order = np.argsort(values, kind="stable")
        values, owners = values[order], np.repeat(np.arange(len(sizes)), sizes)[order]
        ids, groups = members["id"].to_numpy(), members["component"].to_numpy()
        found = []
        for doc_id, group, shingles in zip(*(apart[c].to_pylist() for c in ("id", "component", "shingles"))):
            wanted = np.frombuffer(shingles, np.uint64)
            first, last = np.searchsorted(values, wanted), np.searchsorted(values, wanted, "right")
            runs = last - first
            at = np.arange(runs.sum()) + np.repeat(first - np.cumsum(runs) + runs, runs)
            both = np.bincount(owners[at], minlength=len(sizes))
            near = np.flatnonzero((100 * both >= percent * (len(wanted) + sizes - both)) & (groups != group))
            found += [(doc_id, int(ids[i])) for i in near[np.unique(groups[near], return_index=True)[1]]]
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return compare


def _links_across(buckets: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` between groups that share a bucket, found by comparing full sets in blocks.

    Buckets whose pivots belong to one group form a family, so their common members
    are compared once. Members outside the pivots' group are compared with the
    whole family.
    """
    grouped = _grouped(buckets, groups)
    family = grouped.join(_pivots(grouped).select("key", F.col("component").alias("family")), "key").select("family", "id", "component").distinct()
    mixed = family.where("component <> family").select("family").distinct()
    members = written(family.join(mixed, "family", "left_semi").join(sets, "id"), "families")
    size, apart = F.octet_length("shingles") / 8, F.col("component") != F.col("family")
    blocks = members.groupBy("family").agg(
        F.ceil(F.sum(size) / BLOCK).alias("blocks"), F.ceil(F.sum(F.when(apart, size)) / APART_BLOCK).alias("apart_blocks"))
    dealt = members.join(blocks, "family")

    def cells(rows: DataFrame, own: str, other: str, own_count: str, other_count: str) -> DataFrame:
        return rows.select("family", F.pmod(F.xxhash64("id"), own_count).alias(own),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.col(other_count) - 1)).alias(other), "id", "component", "shingles")

    left = cells(dealt.where(apart), "i", "j", "apart_blocks", "blocks")
    right = cells(dealt, "j", "i", "blocks", "apart_blocks").toDF("family", "j", "i", "id", "component", "shingles")
    return left.groupBy("family", "i", "j").cogroup(right.groupBy("family", "i", "j")).applyInArrow(_links_of_blocks(percent), "a long, b long")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    words_each: int = 5, percent: int = 80) -> DataFrame:
    """``id_column, n_shingles, component_id, kept`` for each row: its near-duplicate group and whether it stays.

    Two texts are linked when 100 * shared shingles >= ``percent`` * all
    shingles of both; a group is what links connect, named by its smallest id,
    whose row is the one kept. Texts that are null or without words have no
    shingles and are linked with nothing. Ids are integers, not null and unique;
    other columns are ignored. An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    all_prints = written(_fingerprints(texts, words_each), "prints")
    same = all_prints.where("n > 0").groupBy("same").agg(F.min("id").alias("id"))
    # Different sets as small as this can't be alike enough.
    linkable = all_prints.where(f"n * {100 - percent} >= {percent}")
    prints = written(linkable.join(same.select("id"), "id", "left_semi").select("id", "n", "registers"), "representatives")
    buckets = written(_buckets(prints), "buckets")
    large = buckets.where(F.col("size") > SMALL)

    def make():
        return lambda doc_id, text: (doc_id, shingle_set(text, words_each).tobytes())

    def sets_of(ids: DataFrame) -> DataFrame:
        involved = written(ids.distinct(), "involved")
        return written(map_texts(only_among(texts, involved, "id"), "id long, shingles binary", make), "sets")

    def ends(pairs: DataFrame) -> DataFrame:
        return pairs.select(F.col("a").alias("id")).union(pairs.select("b"))

    first = written(_plausible(_pivot_pairs(buckets), prints, percent), "candidates")
    sets = sets_of(ends(first).union(large.select("id")))
    near = connected_components(_confirmed(first, sets, percent))
    left_apart = _open_pairs(buckets.where(F.col("size") <= SMALL), near).join(first, ["a", "b"], "left_anti")
    second = written(_plausible(left_apart, prints, percent), "candidates")
    more = _links_across(large, near, sets, percent)
    if not second.isEmpty():
        new = ends(second).join(sets.select("id"), "id", "left_anti")
        more = more.union(_confirmed(second, sets.union(sets_of(new)), percent))
    more = written(more, "links")
    groups = near if more.isEmpty() else connected_components(
        near.select(F.col("id").alias("a"), F.col("component").alias("b")).union(more))

    members = same.join(groups, "id", "left").select("same", F.coalesce("component", "id").alias("component"))
    found = all_prints.select("id", "n", "same").join(members, "same", "left")
    return found.select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
        F.coalesce("component", "id").alias("component_id"),
        (F.coalesce("component", "id") == F.col("id")).alias("kept"))


def without_near_duplicates(docs: DataFrame, words_each: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs``, as they are, that stand for their near-duplicate group: those with its smallest id."""
    kept = near_duplicates(docs, words_each=words_each, percent=percent).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)
