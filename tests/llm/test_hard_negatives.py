import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.llm import hard_negatives
from millrace.llm.hard_negatives import cover_tree, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string, shard int"


def _direct(rows, picked):
    """The same rows by comparing every anchor with all others."""
    fit = {i: (np.floor(256 * np.array(v, np.float32).astype(float)), c) for i, v, c in rows
           if c is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)}
    out = set()
    for a in filter(picked, fit):
        scores = {i: int(fit[a][0] @ v) for i, (v, _) in fit.items()}
        order = sorted((i for i in fit if i != a), key=lambda i: (-scores[i], i))
        for p in [i for i in order if fit[i][1] == fit[a][1]][:5]:
            hard = [i for i in order if fit[i][1] != fit[a][1] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            out |= {(a, p, r + 1, n, scores[p], scores[n]) for r, n in enumerate(hard[:5])}
    return out


@pytest.mark.parametrize("tree_rows", [40, 4096])
def test_negatives_equal_a_full_comparison(spark, monkeypatch, tree_rows):
    monkeypatch.setattr(hard_negatives, "TREE_ROWS", tree_rows)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 20)
    rng = random.Random(tree_rows)
    middle = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = [(i, [x + rng.gauss(0, 0.6) for x in middle[i % 4]], rng.choice([i % 4, rng.randrange(4)])) for i in range(300)]
    rows += [(i, [1.0, 0.5, 0.0, 0.0, 0.0, 0.25], i % 3) for i in range(300, 360)]  # ties
    rows += [(400, None, 1), (410, [1.0] * 6, None), (420, [None] * 6, 1), (430, [float("nan")] * 6, 1),
             (440, [float("inf")] * 6, 1), (450, [0.0] * 6, 2), (460, [-3.0] * 6, 7)]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    found = mine_hard_negatives(table, F.col("vec_id") % 10 == 0)
    want = _direct(rows, lambda i: i % 10 == 0)
    assert want and {tuple(r) for r in found.collect()} == want
    doubled = mine_hard_negatives(table.union(table), F.col("vec_id") % 10 == 0)
    assert {tuple(r) for r in doubled.collect()} == want and doubled.count() == len(want)


def test_no_vectors(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0


def test_cover_tree_radii_hold_all_rows():
    points = np.random.default_rng(5).normal(size=(500, 3))
    tree = cover_tree(points)
    for row, node in enumerate(tree["leaf_of"]):
        while node >= 0:
            assert np.linalg.norm(points[row] - points[tree["centres"][node]]) <= tree["radii"][node] + 1e-9
            node = tree["parents"][node]
    assert (np.diff(tree["levels"]) >= 0).all() and len(tree["centres"]) > 10
