"""Counts unigram-model tokens of texts with forward scores shared between words.

A word's best segmentation is the one whose pieces have the highest total
log-probability. The score of a prefix depends on that prefix alone, so the
distinct words of a batch are put in a trie and each node, a prefix that many
words share, is scored once; the node at which a word ends stores its number of
pieces, and a text's count is the sum over its words.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.common import slices

#: Marks the start of a word in the vocabulary.
START = "▁"
#: Distinct words whose counts a task remembers.
CACHE = 400_000

_WORDS = re.compile(r"\S+")


def rank_scores(pieces: list[str]) -> dict[str, float]:
    """Log-probabilities of a vocabulary's pieces by Zipf's law over their ranks, most frequent first."""
    total = math.log(sum(1 / (rank + 2.7) for rank in range(len(pieces))))
    scores: dict[str, float] = {}
    for rank, piece in enumerate(pieces):
        scores.setdefault(piece, -math.log(rank + 2.7) - total)
    return scores


def sentencepiece_pieces(path: str) -> list[str]:
    """The pieces of a SentencePiece model in the order of their scores; control, unknown and byte pieces are left out."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    usable = [i for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    return [model.id_to_piece(i) for i in sorted(usable, key=lambda i: (-model.get_score(i), i))]


class PieceTrie:
    """Scores words against a vocabulary. A character that no piece covers costs one piece for each UTF-8 byte."""

    def __init__(self, scores: dict[str, float]) -> None:
        self.scores = scores
        self.unknown = min(scores.values(), default=0.0) - 10.0
        self.longest = max(map(len, scores), default=1)

    def counts(self, words: set[str]) -> dict[str, int]:
        """Pieces in the best segmentation of each word; equal scores go to the longer last piece.

        Sorted words visit the trie depth first. ``path`` holds the forward score and
        the piece count of each node from the root to the current one, so a word
        starts at the node where it leaves its predecessor.
        """
        found, before, path = {}, "", [(0.0, 0)]
        scores, longest = self.scores, self.longest
        for word in sorted(words):
            same = len(os.path.commonprefix((before, word)))
            del path[same + 1 :]
            for end in range(same + 1, len(word) + 1):
                score, count = path[end - 1]
                best = (score + self.unknown, count + len(word[end - 1].encode("utf-8", "surrogatepass")))
                for start in range(max(0, end - longest), end):
                    if (piece := scores.get(word[start:end])) is not None and path[start][0] + piece > best[0]:
                        best = (path[start][0] + piece, path[start][1] + 1)
                path.append(best)
            found[word] = path[-1][1]
            before = word
        return found


def count_tokens(docs: DataFrame, model_path: str | None = None, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``id_column, n_words, n_tokens`` of every whole text; null and empty texts have none of either.

    Words are runs without white space. ``model_path`` is a SentencePiece model
    whose vocabulary is used, by default ``piece_bpe_32k.model`` in the folder
    that ``TOKENIZER_DIR`` names; the driver reads it. Other columns are ignored.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    scores = docs.sparkSession.sparkContext.broadcast(rank_scores(sentencepiece_pieces(path)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, known = PieceTrie(scores.value), {}
        for batch in batches:
            for part in slices(batch, 1):
                split = [_WORDS.findall(t or "") for t in part.column(1).to_pylist()]
                new = {w for words in split for w in words}.difference(known)
                known |= {w[len(START) :]: n for w, n in trie.counts({START + w for w in new}).items()}
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(map(len, split), pa.int64()),
                     pa.array([sum(map(known.__getitem__, words)) for words in split], pa.int64())],
                    [id_column, "n_words", "n_tokens"])
                if len(known) > CACHE:
                    known = {}

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column), F.col(text_column)).mapInArrow(count, f"`{id_column}` {kind}, n_words long, n_tokens long")
