import hashlib
import random
import re
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest

from millrace.llm import pii, quality, secret_scan, token_packing, toxicity
from millrace.llm.common import only_among


def test_fullest_window_equals_all_subsets():
    rng = random.Random(2)
    for _ in range(40):
        counts = {rng.randrange(1, 40): rng.randrange(1, 4) for _ in range(5)}
        sums = {0}
        for length, n in counts.items():
            sums = {s + k * length for s in sums for k in range(n + 1) if s + k * length <= 60}
        taken = token_packing.fullest(counts, 60)
        assert sum(n * k for n, k in taken.items()) == max(sums) and all(k <= counts[n] for n, k in taken.items())


def test_pieces_cover_every_token_once(make_docs, tokenizer_dir):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/word_bpe_49k.json")
    rng = random.Random(4)
    texts = {i: " ".join(rng.choice(["Thing,", "über", "don't", "x1%%", "İΣ́", "a b", "<|endoftext|>", "\n", ""])
                         for _ in range(rng.randrange(900))) for i in range(30)} | {40: None, 41: "", 42: "long text " * 9000}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in token_packing.pack_documents(make_docs(texts)).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, text in texts.items():
        ids, at = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4"), 0
        for r in sorted(pieces[doc_id], key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), crc32(ids[at : at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)
    for placed in sequences.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at <= 4096 and at & (at - 1) == 0
    assert token_packing.pack_documents(make_docs({})).count() == 0


# The addresses, numbers and credentials below are made up for the tests.
def test_fixed_formats():
    text = ("a.b@x.org, c@d 300.1.1.1 10.20.030.4 1.2.3 or 4111 1111-1111 1111 or 4111111111111112 +1 (555) 010-9999 +12 "
            "x@y@z.com é@q.com @no.com 1.2.3.4.5")
    found = [(text[a:b], pii.KINDS[k]) for a, b, k in pii.fixed_formats(text)]
    assert found == [("a.b@x.org", "email"), ("10.20.030.4", "ip"), ("4111 1111-1111 1111", "card"), ("+1 (555) 010-9999", "phone"),
                     ("y@z.com", "email"), ("1.2.3.4", "ip")]
    assert pii.fixed_formats("1" * 100_000 + "." + "a" * 100_000) == []


def test_patterns_discover_identifiers_of_other_formats(make_docs):
    good = [n for n in range(10**15, 10**15 + 400) if pii.passes_luhn(str(n))]
    texts = {i: f"pay from account {n} now" for i, n in enumerate(good)} | {90: f"from account {good[0] + 1} now", 91: None, 92: "", 93: f"number {good[0] + 1}"}
    rows = {r.doc_id: r for r in pii.personal_data_report(make_docs(texts)).collect()}
    assert rows[0].n_card == 1 and rows[0].spans == "card:17:33"
    assert rows[0].base_sha256 == hashlib.sha256(b"card:17:33").hexdigest()
    assert rows[90].n_card == 0 and rows[90].spans == "card:13:29"
    assert {rows[i].spans for i in (91, 92, 93)} == {""} and rows[91].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert pii.personal_data_report(make_docs({})).count() == 0


def test_trusted_contexts_admit_other_formats(make_docs):
    texts = {i: f"my phone +1555010{i:04d} rings" for i in range(40)}
    texts |= {50: "Phone: 030-1234567", 51: "phone 030 123 4567 or so", 52: "phone AB1234567", 53: "order 030-1234567",
              54: "list " + " ".join(f"phone +1555020{i:04d}" for i in range(60))}
    rows = {r.doc_id: r.spans for r in pii.personal_data_report(make_docs(texts)).collect()}
    assert [rows[i] for i in (50, 51, 52, 53)] == ["phone:7:18", "phone:6:18", "phone:6:15", ""]
    assert rows[0] == "phone:9:21" and rows[54].count("phone") == 60


def test_forest_keeps_credentials_and_drops_numbers(make_docs):
    rng = random.Random(6)
    key = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(40))
    texts = {i: f'the token = "{key()}" here' if i % 2 else f"order {rng.randrange(10**15, 10**16)} sent" for i in range(60)}
    texts |= {100: f"my secret: {key()}", 101: None, 102: "", 103: "plain words"}
    docs = make_docs(texts)
    found = {r.doc_id: r.is_secret for r in secret_scan.scan_secrets(docs).collect()}
    assert all(found[i] == bool(i % 2) for i in range(60)) and not {101, 102, 103} & set(found)
    clean = {r.doc_id: r for r in secret_scan.redact_secrets(docs).collect()}
    assert clean[1].text == f'the token = "{secret_scan.REDACTED}" here' and clean[1].n_chars == len(clean[1].text)
    assert clean[0].text == texts[0] and clean[101].text is None and clean[102].text == ""
    assert secret_scan.scan_secrets(make_docs({})).count() == 0


# The passwords and keys below are made up for the test.
def test_short_passwords_and_keys_without_digits_are_candidates(make_docs):
    key = "AKIA" + "QWERTYUIOPASDFGH"
    cases = {f"API_KEY={key}": key, f"use {key}, please": key, 'password = "p@ss;w0rd!"': "p@ss;w0rd!", "db_password: hunter2!": "hunter2!",
             '{"secret": "Zebra-Moon"}': "Zebra-Moon", "author: somebody": None, "plain words only": None}
    for text, value in cases.items():
        assert [text[a:b] for a, b, *_ in secret_scan.candidates(text)] == ([value] if value else []), text
    rng = random.Random(7)
    texts = {i: f'password = "{"".join(rng.sample("abcdefghkmn23456789!@#%", 10))}"' if i % 2 else f"token: {rng.choice(['the', 'word', 'string'])} is" for i in range(60)}
    clean = {r.doc_id: r.text for r in secret_scan.redact_secrets(make_docs(texts | {70: f"API_KEY={key}"})).collect()}
    assert clean[70] == f"API_KEY={secret_scan.REDACTED}"
    assert all(clean[i] == (f'password = "{secret_scan.REDACTED}"' if i % 2 else texts[i]) for i in range(60))


def test_toxicity_held_out_and_disguised_words(spark, make_docs):
    rng = random.Random(8)
    plain = ["the", "table", "walks", "under", "green", "river", "stone", "light"]
    texts = {i: " ".join(rng.choices(plain, k=40) + (["badword", "nastyword"] if i % 3 == 0 else [])) for i in range(240)}
    texts |= {900: "a b@dw0rd and a nаstywоrd too", 901: None, 902: "", 903: "river"}
    labels = spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i in range(240)] + [(903, 1, None)], "doc_id long, quality int, toxic int")
    rows = {r.doc_id: r for r in toxicity.score_toxicity(make_docs(texts), labels).collect()}
    assert len(rows) == len(texts) and all(rows[i].predicted == int(i % 3 == 0) for i in range(240) if rows[i].held_out)
    assert rows[900].predicted == 1 and rows[901].predicted == rows[902].predicted == rows[903].predicted == 0
    assert toxicity.score_toxicity(make_docs(texts), labels.limit(0)).where("predicted = 1").count() == 0


def _figures(text):
    """The figures by direct counting."""
    words = [w for w in re.split(r"[ \t-\r]+", text or "") if w]
    windows = defaultdict(list)
    for i in range(len(words) - 2):
        windows[tuple(words[i : i + 3])].append(i)
    covered = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(3)}
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\r\x0b\f")]
    return (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered))


def test_quality_figures_equal_direct_counts(spark, make_docs):
    rng = random.Random(9)
    texts = {i: rng.choice([" ", "\n"]).join(rng.choice(["a", "b", "c#", "dé", "\t", "e\r"] + [f"w{k}" for k in range(30 * (i % 3))])
                                            for _ in range(rng.randrange(120))) for i in range(60)} | {70: None, 71: "", 72: "x y z " * 20_000}
    labels = spark.createDataFrame([(i, int(i % 3 == 2)) for i in range(60)], "doc_id long, quality int")
    for known in (labels, labels.limit(0)):
        rows = {r.doc_id: r for r in quality.judge_quality(make_docs(texts), known).collect()}
        for i, text in texts.items():
            r, want = rows[i], _figures(text)
            assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, i
            assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0]) and not (r.base_failed and r.kept)


def test_every_trusted_document_counts_towards_the_threshold(spark):
    docs = spark.range(30_000).selectExpr(
        "id as doc_id", "array_join(transform(sequence(1, 60), i -> concat('w', pmod(xxhash64(id, i), 40 + id % 900))), ' ') as text")
    rows = quality.judge_quality(docs, docs.selectExpr("doc_id", "int(doc_id % 10 > 0) as quality")).toPandas()
    least = np.quantile(rows.score[(rows.doc_id % 10 > 0) & (rows.n_words >= 50)], quality.TRUSTED_LOSS)
    clear = ~rows.base_failed & (abs(rows.score - least) > 1e-12)
    assert (rows.kept == (rows.score >= least))[clear].all()


def test_ratios_equal_direct_counts(spark):
    from xxhash import xxh64_intdigest

    rng = random.Random(12)
    texts = [" ".join(rng.choice(["a", "b", "c", "dé", "e"]) for _ in range(rng.randrange(12))) for _ in range(80)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    good = docs.where("doc_id % 3 = 0").select("doc_id")

    def buckets(text):
        words = [w.encode() for w in text.split()]
        hashes = [xxh64_intdigest(w, 42) for w in words] + [xxh64_intdigest(b, xxh64_intdigest(a, 42)) for a, b in zip(words, words[1:])]
        return [h % quality.BUCKETS for h in hashes]

    raw, trusted = (np.bincount([b for t in x for b in buckets(t)], minlength=quality.BUCKETS) + 1 for x in (texts, texts[::3]))
    found = quality.log_ratios(docs, only_among(docs, good, "doc_id")).first().ratios
    assert np.allclose(found, np.log(trusted / trusted.sum()) - np.log(raw / raw.sum()))


def test_low_percentile_of_ties_and_no_scores(spark):
    scores = [0.5] * 40 + [0.25, -1.0, 7.0, 0.25]
    for share in (0, 0.03, 0.1, 1):
        found = quality.low_percentile(spark.createDataFrame([(x,) for x in scores], "score double"), share)
        assert found == pytest.approx(np.quantile(scores, share))
    assert quality.low_percentile(spark.createDataFrame([], "score double"), 0.1) is None


def test_each_different_word_is_looked_up_once_for_many_texts():
    asked = []

    def ids(words):
        asked.extend(words)
        return [np.array([ord(c) for c in w], "<u4").tobytes() for w in words]

    made = token_packing.ids_by_word(["b ab\nb", "", "ab  é"], ids)
    assert sorted(asked) == ["", "ab", "b", "é"]
    assert ["".join(map(chr, x)) for x in made] == ["babb", "", "abé"]
