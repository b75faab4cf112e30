import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from millrace.llm import collocations
from millrace.llm.collocations import count_states, double_array, lang_mark, mine_phrases


def _direct(texts, langs, least, most, longest=4):
    """The same phrases, by counting every run of words."""
    counts, totals = defaultdict(Counter), Counter()
    for i, text in texts.items():
        lang = langs.get(i) or "und"
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        phrases = [p for p, a in f.items() if len(p) > 1 and a >= least]
        around = Counter()
        for p in phrases:
            for part in {p[i:j] for i in range(len(p)) for j in range(i + 2, len(p) + 1)} - {p}:
                around[part] = max(around[part], f[p])
        rows = []
        for p in phrases:
            if 100 * around[p] < 80 * f[p]:
                score, cut = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -f[p], " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, totals[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(rows)[:most])]
    return out


@pytest.mark.parametrize("trie_phrases", [15, 1 << 19])
def test_phrases_equal_a_full_count(make_docs, monkeypatch, trie_phrases):
    monkeypatch.setattr(collocations, "TRIE_PHRASES", trie_phrases)
    rng = random.Random(trie_phrases)
    words = ["the", "New", "york", "city", "hall", "of", "ünïcode", "漢字", "x", "-", "%", "\xa0y"]
    texts = {i: " ".join(rng.choice(words[: rng.choice([4, 12])]) + rng.choice(["", "", "", "", ".", ",\n", "\t"]) for _ in range(60)) for i in range(120)}
    texts |= {200: None, 201: "", 202: "a b " * 30_000, 203: "... !", 204: "new york city hall " * 40}
    langs = {i: rng.choice(["en", "de", None]) for i in texts}
    found = mine_phrases(make_docs(texts, langs), least=8, most=50)
    want = _direct(texts, langs, 8, 50)
    assert len({r[0] for r in want}) == 3 and sorted(map(tuple, found.collect())) == sorted(want)


def test_texts_are_read_equally_often_for_any_number_of_tries(make_docs, monkeypatch):
    rng = random.Random(5)
    docs = make_docs({i: " ".join(rng.choice("abcdefgh") for _ in range(80)) for i in range(60)})
    table, reads = type(docs), []
    map_texts = table.mapInArrow
    monkeypatch.setattr(table, "mapInArrow", lambda *args, **kwargs: reads.append(1) or map_texts(*args, **kwargs))
    found = []
    for most in (1 << 19, 10):
        monkeypatch.setattr(collocations, "TRIE_PHRASES", most)
        found.append((sorted(map(tuple, mine_phrases(docs, least=5, most=20).collect())), len(reads)))
        reads.clear()
    assert found[0] == found[1] and len(found[0][0]) == 20


def test_ranks_of_languages_with_one_mark(make_docs):
    twin = next(name for i in range(10**6) if lang_mark(name := f"x{i}") == lang_mark("en"))
    rng = random.Random(3)
    texts = {i: " ".join(rng.choice("abcdefgh") for _ in range(80)) for i in range(90)}
    langs = {i: ["en", twin, "de"][i % 3] for i in texts}
    found = mine_phrases(make_docs(texts, langs), least=5, most=7)
    want = _direct(texts, langs, 5, 7)
    assert len(want) == 21 and sorted(map(tuple, found.collect())) == sorted(want)


def test_no_phrases(make_docs):
    assert mine_phrases(make_docs({})).count() == 0
    assert mine_phrases(make_docs({1: "too rare to count", 2: None})).count() == 0


def test_double_array_counts_its_phrases_alone():
    rng = np.random.default_rng(2)
    codes = rng.integers(0, 9, 5000).astype(np.uint64)
    pairs = {(a, b) for a in range(1, 9) for b in range(1, 9) if (a + b) % 3}
    triples = {(a, b, c) for a, b in pairs for c in range(1, 6) if (a * c) % 2}
    phrases = np.array([(*p, 0) for p in sorted(pairs)] + sorted(triples), np.uint64)
    trie = double_array(phrases)
    counts = count_states(trie, codes, 3)
    text = codes.tolist()
    want = [sum(text[i : i + k] == p[:k] for i in range(len(text) - k + 1)) for p in phrases.tolist() for k in [3 - (p[2] == 0)]]
    assert counts[trie["states"]].tolist() == want and counts.sum() == sum(want)
    times = rng.integers(0, 4, len(codes))
    want = [sum(n for i, n in enumerate(times.tolist()) if text[i : i + k] == p[:k]) for p in phrases.tolist() for k in [3 - (p[2] == 0)]]
    assert count_states(trie, codes, 3, times)[trie["states"]].tolist() == want
