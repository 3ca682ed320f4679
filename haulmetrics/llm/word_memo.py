"""Token ids of texts from the ids of their words, which are remembered between the texts of a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

JOINED_WORDS = 1000
TEXTS_AT_ONCE = 256


class WordMemo:
    """Encodes texts, asking the tokenizer once for all words that differ in case or a last comma or full stop.

    That holds for tokenizers that lower-case text, drop white space and keep letters and signs
    apart. Words that may behave otherwise are encoded as they stand. At most about ``most`` words
    are remembered; then the memory starts afresh.
    """

    def __init__(self, tokenizer, most: int = 1_200_000):
        self.tokenizer, self.most = tokenizer, most
        # With a suffix on the last token of each word, many words can be encoded as one text and told apart again.
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        self.ends_word = np.zeros(tokenizer.get_vocab_size(), bool)
        if suffix:
            self.ends_word[[k for token, k in tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
        self._clear()

    def _clear(self):
        self.words: dict[str, int] = {}
        # The numbers of the two parts of each word; the empty part stands for a missing sign.
        self.pairs = np.zeros((0, 2), np.int64)
        self.number: dict[str, int] = {"": 0}
        self.sizes, self.values = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    @staticmethod
    def parts(word: str) -> tuple[str, str]:
        """A word without its last comma or full stop, in lower case if it is ASCII, and that sign."""
        if "<" in word:
            return word, ""
        if word.isascii():
            word = word.lower()
        # Beyond the Latin letters, libraries may disagree on what a letter is.
        if word[-1:] in (".", ",") and word[-2:-1].isalpha() and word[-2] < "ɐ":
            return word[:-1], word[-1]
        return word, ""

    def _encode(self, words: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Numbers of ids and the ids of some words, both in several arrays."""
        ids = [np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return [np.fromiter(map(len, ids), np.int64, len(ids))], ids

    def _learn(self, words: list[str]) -> None:
        parts = [part for word in words for part in self.parts(word)]
        self._learn_parts(list(set(parts) - self.number.keys()))
        self.words.update(zip(words, range(len(self.words), len(self.words) + len(words))))
        pairs = np.fromiter(map(self.number.__getitem__, parts), np.int64, len(parts)).reshape(-1, 2)
        self.pairs = np.concatenate([self.pairs, pairs])

    def _learn_parts(self, words: list[str]) -> None:
        plain = [word for word in words if word.isalpha()]
        other = [word for word in words if not word.isalpha()]
        sizes, values = [self.sizes], [self.values]
        for k in range(0, len(plain), JOINED_WORDS):
            some = plain[k:k + JOINED_WORDS]
            ids = np.array(self.tokenizer.encode(" ".join(some), add_special_tokens=False).ids, np.uint32)
            ends = np.flatnonzero(self.ends_word[ids])
            # Each word has one end at least, so as many ends as words are one for each.
            found = ([np.diff(ends, prepend=-1)], [ids]) if len(ends) == len(some) else self._encode(some)
            sizes += found[0]
            values += found[1]
        found = self._encode(other)
        self.number.update(zip(plain + other, range(len(self.number), len(self.number) + len(words))))
        self.sizes, self.values = np.concatenate(sizes + found[0]), np.concatenate(values + found[1])

    def ids(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of every text; none for null."""
        if len(self.words) > self.most:
            self._clear()
        words = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        coded = words.flatten().dictionary_encode()
        different = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [word for word in different if word not in self.words]
        if new:
            self._learn(new)
        pairs = self.pairs[np.fromiter(map(self.words.__getitem__, different), np.int64, len(different))]
        places, borders = coded.indices.to_numpy(), words.offsets.to_numpy()
        starts = np.cumsum(self.sizes) - self.sizes
        for k in range(0, len(texts), TEXTS_AT_ONCE):
            ends = borders[k:k + TEXTS_AT_ONCE + 1]
            at = pairs[places[ends[0]:ends[-1]]].ravel()
            n = self.sizes[at]
            to = np.cumsum(n)
            flat = self.values[np.arange(n.sum()) + np.repeat(starts[at] - to + n, n)]
            yield from np.split(flat, np.concatenate([[0], to])[2 * (ends[1:-1] - ends[0])])
