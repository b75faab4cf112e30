"""Packs documents into fixed-length training sequences by minimum bin slack.

Whole windows are cut from long documents first. What remains of each document
is shorter than a window; for every next window a subset-sum table over the
remaining lengths, kept as one bit set for each distinct length, finds the
multiset that comes closest to the capacity, and walking back through the table
gives how many pieces of each length it takes. Pieces that no window can hold
whole at the end of a task are cut, and the last tokens fill sequences whose
lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import os
import re
from codecs import charmap_decode
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import batched
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.common import slices

WINDOW = 4096
#: Remainders of documents that a task packs at once; their token ids are what it holds in memory.
POOL = 2048
#: Distinct words whose ids a task remembers.
CACHE = 400_000

SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


class WordIds:
    """Token ids of whole texts. Words between spaces are encoded once and remembered.

    That gives the tokenizer's own ids as long as its tokens never span white
    space. A new word of plain Latin letters, then ASCII punctuation, skips the
    tokenizer's normalising steps. Its parts go to the merge table in lower case,
    many at once: the mark at the end of a word tells where each one's ids end.
    This path is taken only if it gives the same ids for a few probes.
    """

    _PLAIN = re.compile("([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]*)([!-&(-/:-@\\[-`{-~]*)")
    _PROBES = ("Window,", "\u00c9tranger", "stra\u00dfe!!", "the.", "a", "d'accord", "internationalisation.,", "|", "of%%%", "a_")

    def __init__(self, tokenizer_path: str) -> None:
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.known: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {"": b""}
        self.merges = Tokenizer.from_file(tokenizer_path)
        self.merges.normalizer = normalizers.Sequence([])
        self.merges.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(" ")
        to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        letters = {chr(c): to_bytes.pre_tokenize_str(chr(c))[0][0] for c in range(0xC0, 0x100)}
        symbols = {*map(chr, range(0x21, 0x7F)), *"".join(letters.values())}
        #: The character that stands for each byte of a text; spaces stay.
        self.bytes = "".join({b: c for k, v in letters.items() for b, c in zip(k.encode(), v)}.get(b, chr(b)) for b in range(256))
        mark, vocabulary = getattr(self.tokenizer.model, "end_of_word_suffix", None), self.tokenizer.get_vocab()
        self.plain = bool(mark) and all(c in vocabulary and c + mark in vocabulary for c in symbols - set(map(chr, range(0x41, 0x5B))))
        if self.plain:
            self.last = np.zeros(max(vocabulary.values()) + 1, bool)
            self.last[[i for token, i in vocabulary.items() if token.endswith(mark)]] = True
            self.plain = all(self.new([w]) == {w: self._whole([w])[0]} for w in self._PROBES)

    def _whole(self, words: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _learn(self, parts: list[str]) -> None:
        """Remembers the ids of new parts of words."""
        text = charmap_decode(" ".join(parts).encode(), "strict", self.bytes)[0]
        ids = np.array(self.merges.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
        ends = ((np.flatnonzero(self.last[ids]) + 1) * 4).tolist()
        data = ids.tobytes()
        self.parts |= {part: data[i:j] for part, i, j in zip(parts, [0, *ends], ends)}

    def new(self, words: list[str]) -> dict[str, bytes]:
        """Ids of words that aren't known yet."""
        plain, letters, signs, rest = [], [], [], words
        if self.plain:
            rest, match = [], self._PLAIN.fullmatch
            for word in words:
                if m := match(word):
                    plain.append(word)
                    letters.append(m[1].lower())
                    signs.append(m[2])
                else:
                    rest.append(word)
            if parts := list({*letters, *signs}.difference(self.parts)):
                self._learn(parts)
        ids = self.parts
        made = {word: ids[a] + ids[b] for word, a, b in zip(plain, letters, signs)}
        return made | dict(zip(rest, self._whole(rest))) if rest else made

    def ids(self, words: list[str]) -> list[bytes]:
        """Ids of each word, as little-endian 32-bit numbers."""
        if len(self.known) > CACHE:
            self.known, self.parts = {}, {"": b""}
        known = self.known
        known |= self.new([w for w in words if w not in known])
        return [known[w] for w in words]

    def encode(self, texts: list[str], end: int) -> list[np.ndarray]:
        """Little-endian 32-bit ids of each text, followed by ``end``."""
        return [np.append(ids, np.uint32(end)) for ids in ids_by_word(texts, self.ids)]


def ids_by_word(texts: list[str], ids: Callable[[list[str]], list[bytes]]) -> list[np.ndarray]:
    """Ids of each text, put together from those of its words. ``ids`` gets each different word once."""
    split = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.large_string()), "\n", " "), " ")
    words = split.flatten().dictionary_encode()
    found = pa.array(ids(words.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary()).take(words.indices)
    _, offsets, data = found.buffers()
    at = np.frombuffer(offsets, np.int64, len(found) + 1)[split.offsets.to_numpy()] // 4
    every = np.frombuffer(data or b"", "<u4", int(at[-1]))
    return [every[i:j] for i, j in zip(at[:-1].tolist(), at[1:].tolist())]


@lru_cache(1)
def _word_ids(path: str) -> WordIds:
    """The encoder of a Python worker, which keeps it from task to task."""
    return WordIds(path)


def fullest(counts: dict[int, int], capacity: int = WINDOW) -> dict[int, int]:
    """How many pieces of each length fill a window closest to ``capacity``; ``counts`` has those on offer.

    Lengths are added from the longest to the shortest, and the search ends when
    the window can be filled exactly. Bit s of ``reach`` is set when the pieces
    so far can sum to s.
    """
    whole = (1 << capacity + 1) - 1
    reach, steps = 1, []
    for length in sorted(counts, reverse=True):
        before, left, chunk = reach, min(counts[length], capacity // length), 1
        while left > 0:  # 1, 2, 4, ... pieces at once reach every number of them
            take = min(chunk, left)
            reach |= reach << take * length & whole
            left, chunk = left - take, chunk * 2
        steps.append((length, before))
        if reach >> capacity:
            break
    at, taken = reach.bit_length() - 1, {}
    for length, before in reversed(steps):
        while not before >> at & 1:
            at -= length
            taken[length] = taken.get(length, 0) + 1
    return taken


class _Packer:
    """Lays pieces of token ids into numbered sequences; rows are ``(doc_id, start, ids, doc_tokens)``."""

    def __init__(self, first_sequence: int) -> None:
        self.sequence, self.out = first_sequence, []
        self.pool: dict[int, list] = defaultdict(list)
        self.waiting = 0

    def _lay(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, total in pieces:
            self.out.append((doc_id, start, len(ids), crc32(ids.tobytes()), total, self.sequence, offset))
            offset += len(ids)
        self.sequence += 1

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        """Lays the whole windows of a document and keeps the rest for later."""
        full = len(ids) - len(ids) % WINDOW
        for start in range(0, full, WINDOW):
            self._lay([(doc_id, start, ids[start : start + WINDOW], len(ids))])
        if full < len(ids):
            self.pool[len(ids) - full].append((doc_id, full, ids[full:].copy(), len(ids)))
            self.waiting += 1

    def pack(self, keep: int) -> None:
        """Fills windows exactly from the waiting pieces while more than ``keep`` wait and such windows exist."""
        while self.waiting > keep:
            taken = fullest({n: len(pieces) for n, pieces in self.pool.items()})
            if sum(n * k for n, k in taken.items()) < WINDOW:
                break
            self._take(taken)

    def _take(self, taken: dict[int, int]) -> None:
        pieces = []
        for length, n in taken.items():
            pieces += [self.pool[length].pop() for _ in range(n)]
            if not self.pool[length]:
                del self.pool[length]
        self.waiting -= len(pieces)
        self._lay(pieces)

    def finish(self) -> None:
        """Lays everything that waits: exact windows, then cut pieces, then sequences of 2**k tokens."""
        self.pack(0)
        rest = [p for length in sorted(self.pool, reverse=True) for p in self.pool[length]]
        self.pool, self.waiting = defaultdict(list), 0
        left = sum(len(p[2]) for p in rest)
        while left:
            room = size = min(WINDOW, 1 << left.bit_length() - 1)
            pieces = []
            while room:
                doc_id, start, ids, total = rest.pop(0)
                pieces.append((doc_id, start, ids[:room], total))
                if len(ids) > room:
                    rest.insert(0, (doc_id, start + room, ids[room:], total))
                room -= len(pieces[-1][2])
            self._lay(pieces)
            left -= size

    def batch(self) -> pa.RecordBatch:
        columns = list(zip(*self.out)) or [()] * 7
        self.out = []
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], [x.split()[0] for x in SCHEMA.split(", ")])


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, end: int = 2) -> DataFrame:
    """One row per piece of a document: where it starts there, its length, and its sequence and offset.

    ``tokenizer_path`` is a ``tokenizers`` file whose tokens don't span white
    space, by default ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR``
    names; executors must see it. A document's ids are those of its text, then ``end``; a null
    or empty text has only that. Each id lies in exactly one piece, sequences
    hold :data:`WINDOW` ids or a power of two, and each task packs its own part of the
    table, so no sequence spans tasks. ``ids_crc32`` is the CRC-32 of the piece's
    ids as little-endian 32-bit numbers. Columns besides ``doc_id`` and ``text`` are ignored.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = _word_ids(path), _Packer(TaskContext.get().partitionId() << 40)
        for batch in batches:
            for parts in batched(slices(batch, 1, 1 << 20), 4):  # words that several parts share are looked up once
                tokens = iter(encoder.encode([t or "" for part in parts for t in part.column(1).to_pylist()], end))
                for part in parts:
                    for doc_id in part.column(0).to_pylist():
                        packer.add(doc_id, next(tokens))
                    packer.pack(POOL)
                    yield packer.batch()
        packer.finish()
        yield packer.batch()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(pack, SCHEMA)
