import random

import numpy as np

from millrace.llm import near_dedup
from millrace.llm.components import connected_components


def _shingles(text, k):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def _brute_force(texts, k):
    """Smallest reachable id by comparing every pair."""
    sets, group = {i: _shingles(t, k) for i, t in texts.items()}, {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return {i: (len(sets[i]), group[i]) for i in texts}


def _corpus():
    rng, texts = random.Random(3), {}
    words = [f"w{i}" for i in range(400)]
    for base in range(12):
        text = [rng.choice(words) for _ in range(rng.choice([3, 8, 60, 200]))]
        for copy in range(rng.choice([1, 2, 12])):
            edited = list(text)
            for _ in range(rng.randrange(0, 3) * len(text) // 60):
                edited[rng.randrange(len(edited))] = rng.choice(words)
            texts[len(texts) + 10] = " ".join(edited)
    texts |= {0: None, 1: "", 2: " \n\t", 3: "Once", 4: "once", 5: "A b c d", 6: "a B c\x0bd", 7: "a b c", 8: "x " * 30_000, 9: "x " * 25_000}
    return texts


def test_groups_equal_brute_force(make_docs):
    texts = _corpus()
    rows = near_dedup.near_duplicates(make_docs(texts), words_each=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == _brute_force(texts, 4)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_stage_keeps_one_row_of_each_group_as_it_was(make_docs):
    docs = make_docs({5: "a b c d e f g", 3: "a b c d e f g", 9: None, 7: "other words than those"})
    kept = near_dedup.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted((tuple(r) for r in docs.collect() if r.doc_id != 5), key=str)


def test_empty_table(make_docs):
    assert near_dedup.near_duplicates(make_docs({})).collect() == []


def test_estimate_is_near_the_true_similarity():
    rng = np.random.default_rng(1)
    shared, a, b = (rng.integers(0, 2**63, n).astype(np.uint64) for n in (8000, 1000, 1000))
    probes = near_dedup._probes()
    x, y = (np.frombuffer(near_dedup.signature(np.concatenate([shared, s]), probes), "<u2")[None] for s in (a, b))
    size = np.array([9000.0])
    assert abs(near_dedup.estimates(x, y, size, size)[0] - 0.8) < 0.12


def test_alike_sets_of_any_size_share_a_band():
    rng, probes, width = np.random.default_rng(2), near_dedup._probes(), near_dedup.ROWS
    for size in (4, 9, 40, 140, 600, 1000, 3000):
        for _ in range(60):
            values = rng.integers(0, 2**63, size + size // 4).astype(np.uint64)
            x, y = (np.frombuffer(near_dedup.signature(v, probes), "<u2").reshape(-1, width) for v in (values[:size], values))
            assert (x == y).all(axis=1).any(), size


def test_large_families_are_linked_as_by_brute_force(make_docs, monkeypatch):
    # Copies of one text, each with its own edits: many are alike only to some of the others.
    monkeypatch.setattr(near_dedup, "SMALL", 4)
    monkeypatch.setattr(near_dedup, "BLOCK", 2000)
    monkeypatch.setattr(near_dedup, "APART_BLOCK", 1000)
    rng = random.Random(5)
    text, texts = [f"w{rng.randrange(500)}" for _ in range(120)], {}
    for i in range(90):
        edited = list(text)
        for _ in range(rng.choice([1, 2, 3, 4, 5])):
            edited[rng.randrange(12) * 10] = f"new{rng.randrange(3)}"
        texts[i] = " ".join(edited[: rng.choice([100, 120])])
    rows = near_dedup.near_duplicates(make_docs(texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == _brute_force(texts, 5)


def test_only_confirmed_links_spare_a_comparison(make_docs, monkeypatch):
    # By their registers 1 and 2 are alike to the pivot 0, by their shingles only to each other. All share one bucket.
    monkeypatch.setattr(near_dedup, "_buckets", lambda prints: prints.selectExpr("1L as key", "id", "3L as size"))
    words = [f"f232w{i}" for i in range(54)]
    texts = {0: " ".join(words[:48]), 1: " ".join(words[5:53]), 2: " ".join(words[5:])}
    rows = near_dedup.near_duplicates(make_docs(texts)).collect()
    assert {r.doc_id: r.component_id for r in rows} == {0: 0, 1: 1, 2: 1}


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80), (80, 90), (70, 70), (None, 1)], "a long, b long")
    found = {r.id: r.component for r in connected_components(edges).collect()}
    assert found == {i: 0 for i in range(41)} | {80: 80, 90: 80}
