import itertools
import random

from millrace.llm import decontamination, language_id, licenses, token_counts


def _prose(rng, parts, n):
    return " ".join("".join(rng.choice(parts) for _ in range(rng.randrange(1, 4))) for _ in range(n))


def test_languages_held_out_accuracy_and_odd_texts(make_docs):
    rng = random.Random(1)
    parts = {"en": ["th", "ing", "and", "er"], "de": ["sch", "ung", "ein", "ä"], "el": ["και", "το", "σι", "ν"]}
    langs = {i: list(parts)[i % 3] for i in range(150)}
    texts = {i: _prose(rng, parts[lang], 30) for i, lang in langs.items()} | {200: None, 201: "", 202: "12 ½ ² Ⅷ %%", 203: "thing " * 40_000}
    rows = {r.doc_id: r for r in language_id.identify_languages(make_docs(texts, langs)).collect()}
    assert len(rows) == len(texts) and all(0 <= r.score <= 1 for r in rows.values())
    assert {rows[i].lang_pred for i in (200, 201, 202)} == {"und"} and rows[203].lang_pred == "en"
    held_out = [i for i in langs if rows[i].held_out]
    assert held_out and all(rows[i].lang_pred == langs[i] for i in held_out)
    kept = language_id.keep_identified(make_docs(texts, langs))
    assert {r.doc_id for r in kept.collect()} == set(texts) - {200, 201, 202} and kept.columns == make_docs({}).columns


def test_languages_without_labels(make_docs):
    assert {r.lang_pred for r in language_id.identify_languages(make_docs({1: "some text"})).collect()} == {"und"}
    assert language_id.keep_identified(make_docs({1: "some text"})).count() == 1


def test_license_phrases_and_notices(make_docs):
    texts = {
        1: "Released under the MIT License. mit, license!", 2: "code\nLicensed under CC BY-NC 4.0.", 3: None, 4: "",
        5: "Under the GNU Lesser General Public License as published by the Free Software Foundation", 6: "the license of by and",
        7: "word " * 30_000 + "Apache License", 8: "permitted license mit", 9: "Licensed under CC BY-NC 4.0." * 2}
    rows = {r.doc_id: tuple(r)[1:] for r in licenses.scan_licenses(make_docs(texts)).collect()}
    assert rows[1] == (7, 2, 3, 5, "mit", "mit", 1.0)
    assert rows[2] == (8, 0, None, None, "", "cc-by-nc", 1.0)
    assert rows[3] == rows[4] == (0, 0, None, None, "", "", 0.0)
    assert rows[5][1:6] == (1, 4, 4, "gpl", "gpl,lgpl")
    assert rows[6][1:] == (0, None, None, "", "", 0.0)
    assert rows[7][:4] == (30_002, 1, 30_000, 30_000)
    assert rows[8][1:6] == (0, None, None, "", "")


def test_short_license_names_suffice(make_docs):
    texts = {1: "License: CC BY-SA 4.0", 2: "CC BY 4.0", 3: "CC0 1.0 Universal", 4: "(CC BY-NC-SA)", 5: "Mozilla Public License 2.0", 6: "cc by mail"}
    rows = {r.doc_id: r.labels for r in licenses.scan_licenses(make_docs(texts)).collect()}
    assert rows == {1: "cc-by-sa", 2: "cc-by", 3: "cc0", 4: "cc-by-nc-sa", 5: "mpl", 6: ""}


def _best_segmentation(word, scores, unknown):
    """Pieces of the best of all ways to cut the word, by trying each."""
    best = None
    for cuts in itertools.product([0, 1], repeat=len(word) - 1):
        parts, part = [], word[0]
        for cut, c in zip(cuts, word[1:]):
            parts, part = (parts + [part], c) if cut else (parts, part + c)
        parts.append(part)
        if all(p in scores or len(p) == 1 for p in parts):
            total = sum(scores.get(p, unknown) for p in parts)
            n = sum(1 if p in scores else len(p.encode()) for p in parts)
            if best is None or total > best[0] + 1e-9:
                best = (total, n)
    return best[1]


def test_token_counts_equal_all_segmentations(make_docs, tokenizer_dir):
    scores = token_counts.rank_scores(token_counts.sentencepiece_pieces(f"{tokenizer_dir}/piece_bpe_32k.model"))
    trie = token_counts.PieceTrie(scores)
    words = ["▁the", "▁there", "▁therefore", "▁zqxj", "▁naïve", "▁ab一\U0001f600", "▁thing,", "▁"]
    assert trie.counts(set(words)) == {w: _best_segmentation(w, scores, trie.unknown) for w in words}
    texts = {1: "there therefore", 2: None, 3: "", 4: "a" * 50_000, 5: "there\ttherefore "}
    rows = {r.doc_id: (r.n_words, r.n_tokens) for r in token_counts.count_tokens(make_docs(texts)).collect()}
    assert rows[1] == rows[5] == (2, trie.counts({"▁there"})["▁there"] + trie.counts({"▁therefore"})["▁therefore"])
    assert rows[2] == rows[3] == (0, 0) and rows[4][0] == 1 and rows[4][1] > 1000


def _longest_first(doc, item):
    """Greedy string tiling by comparing all pairs of places again for each tile."""
    used_doc, used_item = set(), set()
    while True:
        best = (0, 0, 0)
        for i in range(len(doc)):
            for j in range(len(item)):
                n = 0
                while (i + n < len(doc) and j + n < len(item) and doc[i + n] == item[j + n]
                       and i + n not in used_doc and j + n not in used_item):
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < decontamination.SEED:
            return len(used_item)
        used_doc.update(range(i, i + n))
        used_item.update(range(j, j + n))


def test_tiling_equals_direct_comparison():
    rng = random.Random(5)
    for _ in range(60):
        item = [rng.choice("abcdefgh") for _ in range(30)]
        doc = item[15:] + [rng.choice("abcxyz") for _ in range(9)] + item[:12] + item[5:20]
        index = decontamination.BenchmarkIndex([(1, " ".join(item))])
        found = index.leaks(" ".join(doc), 0.01)
        assert found and abs(found[0]["coverage"] * 30 - _longest_first(doc, item)) <= decontamination.SEED


def test_leaks_in_reordered_passages_and_odd_rows(spark, make_docs):
    words = [f"q{i}" for i in range(40)]
    item = " ".join(words)
    benchmark = spark.createDataFrame([(7, item), (7, item), (8, "too short"), (9, None), (None, "x y z a b c"), (10, "")], "item_id long, text string")
    texts = {1: "Start " + item.upper() + ", end", 2: " ".join(words[20:] + ["and", "so"] + words[:20]), 3: " ".join(words[:12]),
             4: None, 5: "", 6: "too short", 11: "pad " * 40_000 + item}
    docs = make_docs(texts)
    found = {(r.doc_id, r.item_id): (r.coverage, r.tiles) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {(1, 7): (1.0, 1), (2, 7): (1.0, 2), (11, 7): (1.0, 1)}
    kept = decontamination.without_leaks(docs, benchmark)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {3, 4, 5, 6}
    assert decontamination.without_leaks(docs, benchmark.limit(0)).count() == len(texts)


def test_upper_case_passages_with_accents_leak(spark, make_docs):
    item = "Die größten Flüsse überqueren große Täler, où l'été déjà près des forêts brûlées s'achève; ο δρόμος τελειώνει"
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = decontamination.find_leaks(make_docs({5: item.upper(), 6: item}), benchmark).collect()
    assert {(r.doc_id, r.coverage) for r in found} == {(5, 1.0), (6, 1.0)}


def test_long_words_are_segmented_whole(make_docs, tokenizer_dir):
    trie = token_counts.PieceTrie(token_counts.rank_scores(token_counts.sentencepiece_pieces(f"{tokenizer_dir}/piece_bpe_32k.model")))
    texts = {i: "therefore" * 100 + "x" * i for i in range(3)} | {5: "international" * 90}
    rows = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(make_docs(texts)).collect()}
    assert rows == {i: trie.counts({token_counts.START + t})[token_counts.START + t] for i, t in texts.items()}
