"""Token counts of texts under a unigram vocabulary, without building the tokens, and the ids of single words.

An Aho-Corasick automaton finds every piece that ends at each character of a word. Walking the
ends from left to right, the best score and its number of pieces are carried along. The rules
are those of unigram tokenizers: the highest sum of scores wins, among equal sums the piece
that starts first; a character without a piece of its own may be spelled in bytes at a penalty.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from haulmetrics.llm.pieces import Pieces, load_pieces, words_of

MOST_WORDS = 1_000_000
# Longer words are rarely seen again and not remembered.
LONGEST_KEPT = 1000


class PieceCounter:
    """Counts pieces; remembers the counts of up to a million words between texts."""

    def __init__(self, pieces: Pieces):
        self.pieces, self.unknown, self.longest = pieces, pieces.unknown_score, pieces.longest
        self.found = ahocorasick.Automaton()
        for piece, score in pieces.scores.items():
            self.found.add_word(piece, (len(piece), score))
        self.found.make_automaton()
        self.counts: dict[str, int] = {}

    def steps(self, word: str) -> Iterator[tuple[int, bool]]:
        """For each character, the length of the last piece of the best split up to it, and whether it is a piece.

        Only the scores that a piece can reach back to are held, so a word may have any length.
        """
        size = self.longest + 1
        best = [0.0] * size
        matches = self.found.iter(word)
        at, match = next(matches, (-1, None))
        for end in range(len(word)):
            top, last, single = None, 0, False
            while at == end:  # the longest first
                length, score = match
                score += best[(end + 1 - length) % size]
                single |= length == 1
                if top is None or score > top:
                    top, last = score, length
                at, match = next(matches, (-1, None))
            known = True
            if not single:
                score = best[end % size] + self.unknown
                if top is None or score > top:
                    top, last, known = score, 1, False
            best[(end + 1) % size] = top
            yield last, known

    def word(self, word: str) -> int:
        """The number of pieces of the best split of one word."""
        size = self.longest + 1
        counts = [0] * size
        for end, (length, known) in enumerate(self.steps(word), 1):
            counts[end % size] = counts[(end - length) % size] + (1 if known else len(word[end - 1].encode()))
        return counts[len(word) % size]

    def ids(self, word: str) -> list[int]:
        """The pieces of the best split of one word; a character without a piece becomes those of its bytes."""
        lengths = array("h", (length if known else 0 for length, known in self.steps(word)))
        ids, end = [], len(word)
        while end:
            start = end - (lengths[end - 1] or 1)
            if lengths[end - 1]:
                ids.append(self.pieces.ids[word[start:end]])
            else:
                ids += [self.pieces.first_byte + byte for byte in reversed(word[start].encode())]
            end = start
        return ids[::-1]

    def text(self, text: str | None) -> int:
        total = 0
        for word in words_of(text):
            n = self.counts.get(word)
            if n is None:
                n = self.word(word)
                if len(self.counts) >= MOST_WORDS:
                    self.counts.clear()
                if len(word) <= LONGEST_KEPT:
                    self.counts[word] = n
            total += n
        return total


@lru_cache(maxsize=1)
def _counter(model_file: str) -> PieceCounter:
    """One counter for all tasks of a Python worker."""
    return PieceCounter(load_pieces(model_file))


def token_count(model_file: str, text: Column) -> Column:
    """The number of pieces of each whole text; 0 for null and empty texts.

    ``model_file`` is a SentencePiece model with byte pieces, in a place that all executors have.
    """
    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        counter = _counter(model_file)
        return pa.array(np.fromiter((counter.text(x.as_py()) for x in texts), np.int64, len(texts)))

    return count(text.cast("string"))
