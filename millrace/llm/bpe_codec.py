"""Byte-pair encoding of whole texts, and decoding, with words of any length.

A tokenizer whose tokens never span spaces gives a text the ids of its words, so
each word is encoded once per task and remembered. A word may still be as long as
the text, such as a line of encoded data or a script without spaces. It is cut in
halves, again and again; the tokenizer's threads encode these parts in parallel, and
the parts are joined up the tree. At each join a window of tokens on both sides is
encoded anew, and the window grows until its first and last token are those that
stood there before. Then the result is exactly that of the whole word: merges
depend on neighbours alone, so a row of tokens is right if each pair in it is.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.common import slices
from millrace.llm.token_packing import WordIds, ids_by_word

#: Characters from which a word is cut in halves, and which no part exceeds.
LONG = 4096


class Codec:
    """Ids of texts, and texts of ids, as the tokenizer in the file ``path`` gives them without special tokens around."""

    def __init__(self, path: str) -> None:
        self.path, self.words = path, WordIds(path)
        self.tokenizer = self.words.tokenizer
        self.tokens = [self.tokenizer.id_to_token(i) for i in range(self.tokenizer.get_vocab_size())]

    @cached_property
    def _spec(self) -> dict:
        with open(self.path, encoding="utf-8") as f:
            return json.load(f)

    def _merges(self, suffix: str | None):
        """The merge table alone, with or without the mark that it sets at the end of a word."""
        from tokenizers import Tokenizer

        model = self._spec["model"] | {"end_of_word_suffix": suffix}
        return Tokenizer.from_str(json.dumps({"version": "1.0", "added_tokens": [], "model": model}))

    @cached_property
    def _inner(self):
        return self._merges(None)

    @cached_property
    def _final(self):
        return self._merges(self._spec["model"]["end_of_word_suffix"])

    def _ids(self, word: str, start: int, stop: int) -> list[int]:
        """Ids of a part of a word; only the last part has the word's end."""
        return (self._final if stop == len(word) else self._inner).encode(word[start:stop]).ids

    def _joined(self, word: str, left: tuple, right: tuple) -> tuple:
        """Two neighbouring parts ``(start, stop, ids)`` of a word as one."""
        (start, at, a), (_, stop, b) = left, right
        width = 4
        while True:
            begin = start if width >= len(a) else at - sum(len(self.tokens[i]) for i in a[-width:])
            end = stop if width >= len(b) else at + sum(len(self.tokens[i]) for i in b[:width])
            made = self._ids(word, begin, end)
            if (begin == start or made[0] == a[-width]) and (end == stop or made[-1] == b[width - 1]):
                return start, stop, a[:-width] + made + b[width:]
            width *= 2

    def merge_word(self, word: str) -> list[int]:
        """Ids of one normalised word, however long."""
        n = 1
        while len(word) > n * LONG:
            n *= 2
        cuts = [len(word) * i // n for i in range(n + 1)]
        inner = self._inner.encode_batch([word[i:j] for i, j in zip(cuts[:-2], cuts[1:-1])]) if n > 1 else []
        parts = list(zip(cuts, cuts[1:], [e.ids for e in inner] + [self._ids(word, cuts[-2], len(word))]))
        while len(parts) > 1:
            parts = [self._joined(word, *parts[i : i + 2]) for i in range(0, len(parts), 2)]
        return parts[0][2]

    def _unsplit(self, run: str) -> bytes:
        """Ids of a long run without spaces: its words are found in the whole run, then merged one by one."""
        special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        ids: list[int] = []
        for part in re.split("(" + "|".join(map(re.escape, special)) + ")", run) if special else [run]:
            if part in special:
                ids.append(special[part])
            elif part:
                normal = self.tokenizer.normalizer.normalize_str(part) if self.tokenizer.normalizer else part
                for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal):
                    ids += self.merge_word(word)
        return np.array(ids, "<u4").tobytes()

    def _word_ids(self, words: list[str]) -> list[bytes]:
        short = iter(self.words.ids([w for w in words if len(w) <= LONG]))
        return [next(short) if len(w) <= LONG else self._unsplit(w) for w in words]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text."""
        return ids_by_word(texts, self._word_ids)

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids, special tokens included."""
        if self.tokenizer.decoder is None:  # then the library joins the tokens by spaces
            return " ".join(map(self.tokens.__getitem__, ids.tolist()))
        return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)


@lru_cache(1)
def _codec(path: str) -> Codec:
    """The codec of a Python worker, which keeps it from task to task."""
    return Codec(path)


def _map_encoded(docs: DataFrame, path: str | None, schema: str, make: Callable[[Codec], Callable[..., tuple]]) -> DataFrame:
    """One row per document from what ``make`` returns, a function of the id, the token ids and the text that they give."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    fields = [x.split()[0] for x in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(path)
        row = make(codec)
        for batch in batches:
            for part in slices(batch, 1):
                texts = [t or "" for t in part.column(1).to_pylist()]
                made = [row(doc_id, ids, codec.decode(ids)) for doc_id, ids in zip(part.column(0).to_pylist(), codec.encode(texts))]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*made)], fields)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)


def encode_documents(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """``doc_id``, the text's token ``ids``, and ``decoded``, the text that these ids give, for each row.

    ``tokenizer_path`` is a byte-pair ``tokenizers`` file whose tokens don't span
    spaces, by default ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR``
    names; executors must see it. Null and empty texts have no ids and decode to an
    empty text. Repeated rows stay repeated, a null id stays null; other columns,
    whatever their names, are ignored. An empty table gives an empty result.
    """
    return _map_encoded(docs, tokenizer_path, "doc_id long, ids array<int>, decoded string",
                        lambda codec: lambda doc_id, ids, decoded: (doc_id, ids.astype(np.int32), decoded))


def encoding_digests(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` for each row: what :func:`encode_documents` gives, as digests.

    The ids count as decimal numbers joined by one space. Texts are digested where
    they are encoded, so neither ids nor decoded texts leave their task.
    """
    def make(codec: Codec):
        numbers = [str(i) for i in range(len(codec.tokens))]

        def digest(text: str) -> str:
            return sha256(text.encode("utf-8")).hexdigest()

        return lambda doc_id, ids, decoded: (
            doc_id, len(ids), digest(" ".join(map(numbers.__getitem__, ids.tolist()))), digest(decoded))

    return _map_encoded(docs, tokenizer_path, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string", make)
