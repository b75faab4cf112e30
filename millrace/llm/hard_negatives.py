"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

The rows are dealt into shards of bounded size, and a task builds a cover tree over
each. The score is an inner product, so every vector first gets one more component
that gives all of them the same norm; the nearest neighbours of an anchor, whose
further component is 0, are then the rows with the highest inner product. A node
holds the rows within its covering radius of its centre, which bounds their scores
from both sides. Blocks of anchors go down the levels of each tree and leave out
nodes that can't hold a score of interest; the leaves that are left are verified
exactly, the most promising first. The best rows of all shards are then merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.common import written

#: Rows in a cover tree, and anchors that search one together.
TREE_ROWS, ANCHOR_ROWS = 4096, 1024
#: Rows below which a node isn't split, and by how much covering radii shrink from level to level.
LEAF, SHRINK = 16, 1.3

_TREE = ("shard long, width int, ids binary, labels binary, points binary, centres binary, radii binary, "
         "parents binary, levels binary, leaf_of binary")
_TYPES = {"ids": "<i8", "labels": "<i8", "centres": "<i4", "radii": "<f8", "parents": "<i4", "levels": "<i4", "leaf_of": "<i4"}


def _matrix(vectors: list, scale: float) -> np.ndarray:
    """Rows of ``floor(scale * x)``; shorter vectors end in zeros."""
    width = max(map(len, vectors), default=0)
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return np.floor(scale * out)


def cover_tree(points: np.ndarray) -> dict[str, np.ndarray]:
    """A cover tree over the rows of ``points``, as arrays with an entry per node, the root first.

    ``centres`` has a node's central row, ``radii`` how far its rows lie from it at
    most, ``parents`` the node above, and ``levels`` its depth; ``leaf_of`` has the leaf
    of each row. Nodes of a level follow each other.
    """
    centres, radii, parents, levels = [], [], [], []
    leaf_of = np.zeros(len(points), np.int32)
    level = [(-1, 0, np.arange(len(points)))]
    depth = 0
    while level:
        below = []
        for parent, centre, rows in level:
            away = np.sqrt(((points[rows] - points[centre]) ** 2).sum(axis=1))
            node, radius = len(centres), float(away.max())
            centres.append(centre)
            radii.append(radius)
            parents.append(parent)
            levels.append(depth)
            leaf_of[rows] = node
            if len(rows) <= LEAF or not radius:
                continue
            while len(rows):  # the node's own centre goes on, then each first row that nothing covers yet
                near = away <= radius / SHRINK
                below.append((node, centre, rows[near]))
                rows = rows[~near]
                if len(rows):
                    centre = rows[0]
                    away = np.sqrt(((points[rows] - points[centre]) ** 2).sum(axis=1))
        level, depth = below, depth + 1
    return {"centres": np.array(centres, np.int32), "radii": np.array(radii), "parents": np.array(parents, np.int32),
            "levels": np.array(levels, np.int32), "leaf_of": leaf_of}


def _augmented(points: np.ndarray) -> np.ndarray:
    """The points with one more component, which gives all of them the norm of the longest."""
    squares = (points**2).sum(axis=1)
    return np.column_stack([points, np.sqrt(squares.max(initial=0) - squares)])


def _build(scale: float):
    """Makes one row of :data:`_TREE` from the rows of a shard."""

    def build(key: tuple, table: pa.Table) -> pa.Table:
        points = _matrix(table["embedding"].to_pylist(), scale)
        single = np.abs(points).max(initial=0) <= 1 << 24  # such integers are exact as 32-bit floats
        arrays = {"ids": table["id"].to_numpy(), "labels": table["label"].to_numpy()} | cover_tree(_augmented(points))
        made = {n: arrays[n].astype(t).tobytes() for n, t in _TYPES.items()}
        made |= {"shard": key[0].as_py(), "width": points.shape[1], "points": points.astype("<f4" if single else "<f8").tobytes()}
        return pa.Table.from_pylist([made]).select([x.split()[0] for x in _TREE.split(", ")]).cast(
            pa.schema([(x.split()[0], {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}[x.split()[1]]) for x in _TREE.split(", ")]))

    return build


class Searcher:
    """Finds the best rows of one tree for anchors, exactly."""

    def __init__(self, tree: dict) -> None:
        for name, kind in _TYPES.items():
            setattr(self, name, np.frombuffer(tree[name], kind))
        size, width = len(self.ids), tree["width"]
        self.points = np.frombuffer(tree["points"], f"<f{len(tree['points']) // max(size * width, 1) or 4}").reshape(size, width).astype(float)
        self.square = (self.points**2).sum(axis=1).max(initial=0)
        self.starts = np.searchsorted(self.levels, np.arange(self.levels.max(initial=-1) + 2))

    def upper_bounds(self, anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """For each anchor and node, a bound on its rows' scores; -inf where none lies between ``low`` and ``high``.

        With all norms alike, distance and score give each other, so a node's rows
        score as at its centre's distance, give or take the covering radius.
        """
        bounds = np.full((len(anchors), len(self.centres)), -np.inf)
        both = (anchors**2).sum(axis=1)[:, None] + self.square
        for first, stop in zip(self.starts, self.starts[1:]):
            nodes = np.arange(first, stop)
            above = bounds[:, self.parents[nodes]] > -np.inf if first else np.ones((len(anchors), 1), bool)
            some = above.any(axis=0)
            nodes, above = nodes[some], above[:, some]
            away = np.sqrt(np.maximum(both - 2 * anchors @ self.points[self.centres[nodes]].T, 0))
            slack = 0.5 + 1e-7 * np.sqrt(both) + 1e-12 * both
            most = (both - np.maximum(away - self.radii[nodes], 0) ** 2) / 2 + slack
            least = (both - (away + self.radii[nodes]) ** 2) / 2 - slack
            bounds[:, nodes] = np.where(above & (most >= low[:, None]) & (least <= high[:, None]), most, -np.inf)
        return bounds

    def best(self, anchor: np.ndarray, bounds: np.ndarray, allowed: np.ndarray, windows: list[tuple], most: int) -> list[list[tuple]]:
        """For each window, the first ``most`` allowed rows as ``(score, id)``: higher scores, then smaller ids.

        A window ``(a, b)`` holds scores s with a <= 100 s <= b. ``bounds`` is the anchor's row of :meth:`upper_bounds`.
        """
        bound = bounds[self.leaf_of]
        for take in (64, 512, len(bound)):
            least = -np.partition(-bound, take)[take] if take < len(bound) else -np.inf
            rows = np.flatnonzero(allowed & (bound >= least) & (bound > -np.inf))
            scores = self.points[rows] @ anchor
            inside = [scores[(100 * scores >= a) & (100 * scores <= b)] for a, b in windows]
            # What isn't verified yet scores less than ``least``.
            if all(np.partition(s, -most)[-most] >= least if len(s) >= most else 100 * least <= a for s, (a, _) in zip(inside, windows)):
                break
        found = []
        for a, b in windows:
            fit = np.flatnonzero((100 * scores >= a) & (100 * scores <= b))
            order = fit[np.lexsort((self.ids[rows[fit]], -scores[fit]))]
            ids, first = np.unique(self.ids[rows[order]], return_index=True)
            found.append([(int(scores[order[i]]), int(self.ids[rows[order[i]]])) for i in np.sort(first)[:most]])
        return found


_FOUND = "anchor_id long, positive_id long, positive_score long, id long, score long"


def _search(scale: float, most: int, low: int):
    """Searches one tree for a block of anchors: for positives, or for the negatives of those positives that they have."""

    def search(trees: pa.Table, block: pa.Table) -> pa.Table:
        out = []
        if trees.num_rows and block.num_rows:
            tree = Searcher(trees.to_pylist()[0])
            for start in range(0, block.num_rows, 128):
                rows = block.slice(start, 128).to_pylist()
                anchors = np.zeros((len(rows), tree.points.shape[1]))
                given = _matrix([r["embedding"] for r in rows], scale)[:, : anchors.shape[1]]
                anchors[:, : given.shape[1]] = given
                wanted = [[(p["id"], p["score"]) for p in r["positives"]] if r["positives"] is not None else None for r in rows]
                windows = [[(-np.inf, np.inf)] if w is None else [(low * s, 100 * s) for _, s in w] for w in wanted]
                bounds = tree.upper_bounds(anchors, np.array([min(w)[0] / 100 for w in windows]), np.array([max(b for _, b in w) / 100 for w in windows]))
                for row, anchor, bound, positives, spans in zip(rows, anchors, bounds, wanted, windows):
                    same = tree.labels == row["label"]
                    allowed = same & (tree.ids != row["id"]) if positives is None else ~same
                    for positive, found in zip(positives or [(None, None)], tree.best(anchor, bound, allowed, spans, most)):
                        out += [(row["id"], *positive, i, s) for s, i in found]
        columns = list(zip(*out)) or [()] * 5
        return pa.table({x.split()[0]: pa.array(c, pa.int64()) for x, c in zip(_FOUND.split(", "), columns)})

    return search


def _first(found: DataFrame, keys: list[str], most: int) -> DataFrame:
    """The ``most`` best rows for each value of ``keys``, with their ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine_hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5,
                        low: int = 80, scale: float = 256.0) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``: hard negatives of some rows.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``anchors`` is a condition on
    them that picks the rows to search for. Components become ``floor(scale * x)``,
    and a score is the integer inner product, exact below 2**53 / 100. An anchor's positives are the first ``positives``
    other rows of its label, higher scores first, then smaller ids. For each, the
    negatives are the first ``negatives`` rows of other labels that score at most as
    high as the positive and at least ``low`` percent of it; there are none if the
    positive scores below 0.

    Rows without id, label or vector, or with a component that is null or not
    finite, take no part. Shorter vectors count as if they ended in zeros. Ids name
    rows, so equal rows count once. Other columns are ignored, and an empty table
    gives an empty result.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    rows = rows.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), "embedding", anchors.alias("anchor"))
    size, wanted = rows.agg(F.count("*"), F.count_if("anchor")).first()
    shards, blocks = max(-(-size // TREE_ROWS), 1), max(-(-wanted // ANCHOR_ROWS), 1)

    dealt = rows.select(F.pmod(F.monotonically_increasing_id(), F.lit(shards)).alias("shard"), "id", "label", "embedding")
    trees = written(dealt.groupBy("shard").applyInArrow(_build(scale), _TREE), "trees")
    spread = trees.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    queries = rows.where("anchor").groupBy("id").agg(F.min(F.struct("label", "embedding")).alias("r")).select("id", "r.*")

    def found(asked: DataFrame, most: int) -> DataFrame:
        dealt_out = asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn(
            "shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))
        return spread.groupBy("shard", "block").cogroup(dealt_out.groupBy("shard", "block")).applyInArrow(_search(scale, most, low), _FOUND)

    pair = F.struct("id", "score")
    near = _first(found(queries.withColumn("positives", F.lit(None).cast("array<struct<id:long,score:long>>")), positives), ["anchor_id"], positives)
    near = written(near.where("score >= 0").groupBy("anchor_id").agg(F.sort_array(F.collect_list(pair)).alias("positives")), "positives")
    asked = queries.join(near, queries["id"] == near["anchor_id"]).drop("anchor_id")
    best = _first(found(asked, negatives), ["anchor_id", "positive_id"], negatives)
    return best.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
