"""Licence notices in texts, found through a positional index of rare words.

The index holds short licence notices as word sequences and, for each of their
words, where it stands. A text is looked up by the licence words it holds that
are rarest in the corpus; each hit votes for a notice at a relative position,
and positions on which enough rare words agree are verified word by word and
must hold the notice's key phrase. Short licence names are looked up in the same
way and need no notice around them.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.common import map_texts

#: Phrases that name a licence wherever their words stand consecutively, and its label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Label, key phrase and usual notice of common licences.
NOTICES = (
    ("mit", "mit license", "released under the mit license"),
    ("mit", "free of charge", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("apache", "apache license", "licensed under the apache license version 2 0"),
    ("gpl", "general public license", "this work is licensed under the gnu general public license version 3"),
    ("gpl", "gnu general public license", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("lgpl", "lesser general public license", "under the terms of the gnu lesser general public license as published by the free software foundation"),
    ("agpl", "affero general public license", "under the terms of the gnu affero general public license as published by the free software foundation"),
    ("bsd", "redistribution and use", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("mpl", "mozilla public license", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("cc-by", "cc by 4 0", "licensed under cc by 4 0"),
    ("cc-by-sa", "cc by sa", "licensed under cc by sa 4 0"),
    ("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
    ("cc-by-nc-sa", "cc by nc sa", "licensed under cc by nc sa 4 0"),
    ("cc-by-nd", "cc by nd", "licensed under cc by nd 4 0"),
    ("cc0", "cc0 1 0", "released under cc0 1 0 universal"),
    ("unlicense", "public domain", "this is free and unencumbered software released into the public domain"),
    ("isc", "for any purpose", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
)

#: Label and short name of licences; the name alone, word for word, is enough. Of names that start together the longest counts.
NAMES = (
    *(("cc-by", f"cc by {version}") for version in ("1 0", "2 0", "2 5", "3 0", "4 0")),
    ("cc-by-sa", "cc by sa"), ("cc-by-nc", "cc by nc"), ("cc-by-nc-sa", "cc by nc sa"), ("cc-by-nd", "cc by nd"),
    ("cc-by-nc-nd", "cc by nc nd"), ("cc0", "cc0"), ("lgpl", "lesser general public license"),
    ("agpl", "affero general public license"), ("mpl", "mozilla public license"), ("bsd", "bsd license"), ("isc", "isc license"),
)

#: Rare words of a text that are looked up for each notice, and the share of a notice's words that must stand in place.
RARE_WORDS, LEAST_SHARE = 4, 0.75

_WORDS = re.compile(rb"[0-9a-z\x80-\xff]+")


def words_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, after lower-casing A-Z, as UTF-8."""
    return _WORDS.findall((text or "").encode("utf-8", "surrogatepass").lower())


def notice_words() -> set[bytes]:
    return {w for _, *texts in NOTICES + NAMES for text in texts for w in text.encode().split()}


def document_frequencies(docs: DataFrame, text_column: str = "text") -> tuple[int, dict[bytes, int]]:
    """The number of texts, and for each notice word the number of texts that hold it, over all rows."""
    vocabulary = notice_words()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(vocabulary.intersection(words_of(text.as_py())))
                seen[b""] += 1
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())], ["word", "n"])

    found = {bytes(r["word"]): r["n"] for r in docs.select(text_column).mapInArrow(count, "word binary, n long").groupBy("word").agg(
        F.sum("n").alias("n")).collect()}
    return found.pop(b"", 0), found


class NoticeIndex:
    """Postings from notice words to notices and positions, with the words' rarity in the corpus."""

    def __init__(self, texts: int, frequencies: dict[bytes, int]) -> None:
        self.rarity = {w: math.log((1 + texts) / (1 + frequencies.get(w, 0))) for w in notice_words()}
        self.notices = [(label, key.encode().split(), notice.encode().split()) for label, key, notice in NOTICES]
        self.notices += [(label, name.encode().split(), None) for label, name in NAMES]
        self.postings = defaultdict(list)
        self.rare = []
        for t, (_, key, notice) in enumerate(self.notices):
            words = notice or key
            rare = sorted(set(words), key=lambda w: (-self.rarity[w], w))[: RARE_WORDS if notice else 1]
            self.rare.append(len(rare))
            for at, word in enumerate(words):
                if word in rare:
                    self.postings[word].append((t, at))
        self.phrases = [(p.encode().split(), label) for p, label in PHRASES.items()]
        self.needed = set(self.postings) | {p[0] for p, _ in self.phrases}

    def scan(self, text: str | None) -> tuple[int, int, int | None, int | None, str, str, float]:
        """Words, phrase places, first and last place, labels of phrases, labels of both ways, and the best share."""
        words = words_of(text)
        places, base, labels, best = [], set(), set(), 0.0
        if not self.needed.isdisjoint(words):
            starts = {p[0] for p, _ in self.phrases}
            votes: dict[tuple[int, int], set] = defaultdict(set)
            for i, word in enumerate(words):
                if word in self.needed:
                    if word in starts:
                        for phrase, label in self.phrases:
                            if words[i : i + len(phrase)] == phrase:
                                places.append(i)
                                base.add(label)
                    for t, at in self.postings.get(word, ()):
                        votes[t, i - at].add(word)
            names: dict[int, tuple[int, str]] = {}
            for (t, start), rare in votes.items():
                label, key, notice = self.notices[t]
                if notice is None:
                    if start >= 0 and words[start : start + len(key)] == key:
                        names[start] = max(names.get(start, (0, "")), (len(key), label))
                elif 2 * len(rare) >= self.rare[t]:
                    held = sum(a == b for a, b in zip(notice[max(0, -start) :], words[max(0, start) : start + len(notice)]))
                    window = words[max(0, start) : start + len(notice) + len(key)]
                    if held >= LEAST_SHARE * len(notice) and any(window[i : i + len(key)] == key for i in range(len(window))):
                        labels.add(label)
                        best = max(best, held / len(notice))
            if names:
                labels.update(label for _, label in names.values())
                best = 1.0
        return (len(words), len(places), min(places, default=None), max(places, default=None),
                ",".join(sorted(base)), ",".join(sorted(base | labels)), 1.0 if base else best)


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Licence phrases and notices of every text, one row each.

    ``n_words`` words; ``n_base`` places of a :data:`PHRASES` entry, ``first_word``
    and ``last_word`` the smallest and largest of them (null without any);
    ``base_labels`` their labels and ``labels`` those of notices too, distinct,
    sorted and comma-joined; ``score`` 1 with a phrase or a licence's name, else the share of the
    best notice's words in place, 0 without one. Null and empty texts have no words.
    Other columns are ignored.
    """
    texts, frequencies = document_frequencies(docs, text_column)

    def make():
        index = NoticeIndex(texts, frequencies)
        return lambda doc_id, text: (doc_id, *index.scan(text))

    kind = docs.schema[id_column].dataType.simpleString()
    return map_texts(docs.select(id_column, text_column),
                     f"`{id_column}` {kind}, n_words long, n_base long, first_word long, last_word long, "
                     "base_labels string, labels string, score double", make)
