import os
import random
from hashlib import sha256

from millrace.llm import bpe_codec

PIECES = ["ab", "the", "ing", "é", "ß", "漢", "字", "ا", "  ", "1", "'s", "'", "<|endoftext|>", "́", "İ", "Σ", "</w>", "!", "?!",
          "😀", "\t", "\xa0", "\n", "x", "tion", "aaaa"]


def test_joined_halves_equal_the_library(tokenizer_dir, monkeypatch):
    monkeypatch.setattr(bpe_codec, "LONG", 16)
    codec = bpe_codec.Codec(os.path.join(tokenizer_dir, "word_bpe_49k.json"))
    rng = random.Random(3)
    texts = ["".join(rng.choice(PIECES) for _ in range(rng.randrange(100))) for _ in range(500)]
    texts += ["".join(rng.choice("abcdethionsr") for _ in range(rng.randrange(400))) for _ in range(500)]
    for text, ids in zip(texts, codec.encode(texts)):
        want = codec.tokenizer.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == want, text
        assert codec.decode(ids) == codec.tokenizer.decode(want, skip_special_tokens=False)


def test_documents_and_their_digests(make_docs, tokenizer_dir):
    texts = {1: "Hello, World's end", 2: None, 3: "", 4: "ab" * 60_000, 5: "one two " * 20_000}
    docs = make_docs(texts)
    rows = {r.doc_id: r for r in bpe_codec.encode_documents(docs).collect()}
    tokenizer = bpe_codec.Codec(os.path.join(tokenizer_dir, "word_bpe_49k.json")).tokenizer
    for i, text in texts.items():
        assert rows[i].ids == tokenizer.encode(text or "", add_special_tokens=False).ids
    assert rows[2].decoded == rows[3].decoded == ""
    for r in bpe_codec.encoding_digests(docs.union(docs)).collect():
        assert r.n_tokens == len(rows[r.doc_id].ids)
        assert r.ids_sha256 == sha256(" ".join(map(str, rows[r.doc_id].ids)).encode()).hexdigest()
        assert r.decoded_sha256 == sha256(rows[r.doc_id].decoded.encode()).hexdigest()
    assert bpe_codec.encoding_digests(make_docs({})).count() == 0


def test_plain_words_skip_the_normalising_steps(tokenizer_dir):
    codec = bpe_codec.Codec(os.path.join(tokenizer_dir, "word_bpe_49k.json"))
    library = codec.tokenizer
    texts = ["Plain words, \u00c9tranger again!! and again!!", "again, plain%%%"]
    want = [library.encode(t, add_special_tokens=False).ids for t in texts]
    codec.tokenizer = codec.words.tokenizer = None  # any use of the whole tokenizer fails
    assert [ids.tolist() for ids in codec.encode(texts)] == want
