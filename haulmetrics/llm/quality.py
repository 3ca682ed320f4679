"""Quality of texts, by word vectors from random indexing and a small calibrated network.

Every word has a sparse random index vector. A word's own vector is the sum of the index
vectors of the words around it, over the whole corpus, so words used alike get like vectors. A
text is the mean and the spread of its words' vectors, and a network with two layers, trained in
numpy on labelled texts, turns these into a probability. A temperature, fitted on labelled texts
that the training didn't see, corrects its confidence.

Words are known by ``2 ** BITS`` hash numbers and share a vector if their numbers are equal. So the
table of vectors has the same few megabytes for every corpus, and every word counts, however
rare. The sums are whole numbers: they don't depend on how the corpus is partitioned.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from haulmetrics.llm.common import written

BITS = 16
DIMENSIONS = 32
REACH = 2
PIECE_BYTES = 1 << 20
# Rows of the table that travel together, and the tasks that sum up one part before the last one does.
ROWS_PER_PART = 512
SALTS = 64
MIX = np.uint64(0x9E3779B97F4A7C15)
POWERS = np.cumprod(np.full(1 << 16, 0x100000001B3, np.uint64))
# Kinds of bytes: blanks, signs, and letters or digits (all bytes outside ASCII are letters).
KINDS = np.array([0 if c in b" \t\n\v\f\r" else 2 if c > 127 or chr(c).isalnum() else 1 for c in range(256)], np.uint8)
_RANDOM = np.random.default_rng(11)
# Index vectors: two places of each, and their signs.
PLACES = _RANDOM.integers(DIMENSIONS, size=(1 << BITS, 2))
SIGNS = _RANDOM.choice(np.array([-1, 1]), size=(1 << BITS, 2))


def word_numbers(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For about a megabyte of text at a time: each word's number, text and piece of text.

    A word is a run of letters and digits or a run of signs, case kept. Texts over a megabyte
    are several pieces, cut at blanks.
    """
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1].tolist()
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    starts, owners, begin = [], [], offsets[0]
    for owner, (start, end) in enumerate(zip(offsets, offsets[1:])):
        while start < end:
            stop = end
            if end - start > PIECE_BYTES:
                blank = np.flatnonzero(KINDS[data[start + PIECE_BYTES: end]] == 0)
                stop = start + PIECE_BYTES + int(blank[0]) if len(blank) else end
            starts.append(start - begin)
            owners.append(owner)
            if stop - begin >= PIECE_BYTES:
                yield _numbers(data[begin: stop], np.array(starts), np.array(owners))
                starts, owners, begin = [], [], stop
            start = stop
    if starts:
        yield _numbers(data[begin: offsets[-1]], np.array(starts), np.array(owners))


def _numbers(data: np.ndarray, starts: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    kinds = KINDS[data]
    new = np.ones(len(data), bool)
    new[1:] = kinds[1:] != kinds[:-1]
    new[starts] = True
    first = np.flatnonzero(new)
    place = np.arange(len(data)) - np.repeat(first, np.diff(np.append(first, len(data))))
    hashes = np.add.reduceat((data + np.uint64(1)) * POWERS[place & 0xFFFF], first)
    word = kinds[first] > 0
    piece = np.searchsorted(starts, first[word], side="right") - 1
    hashes = (hashes[word] ^ (hashes[word] >> np.uint64(32))) * MIX
    return (hashes >> np.uint64(64 - BITS)).astype(np.intp), owners[piece], piece


def word_vectors(texts: DataFrame, text_col: str = "text") -> np.ndarray:
    """Unit vectors of all word numbers, from the words within two places of them in all texts.

    Every task sums up its own texts. The parts are added up in two steps, so no task gets the
    sums of all others. Only the finished table, whose size is fixed, comes to the driver.
    """
    n_parts = (1 << BITS) // ROWS_PER_PART
    schema = "part long, salt long, sums binary"

    def rows(parts, salt):
        for part, sums in parts:
            yield pa.RecordBatch.from_pydict({"part": pa.array([part]), "salt": pa.array([salt]),
                                              "sums": pa.array([zlib.compress(sums.tobytes(), 1)])})

    def count(batches):
        sums = np.zeros((1 << BITS) * DIMENSIONS, np.int64)
        for batch in batches:
            for number, _, piece in word_numbers(batch[0]):
                for step in range(1, REACH + 1):
                    left, right = number[:-step], number[step:]
                    same = piece[:-step] == piece[step:]
                    left, right = left[same], right[same]
                    for word, other in ((left, right), (right, left)):
                        for k in (0, 1):
                            np.add.at(sums, word * DIMENSIONS + PLACES[other, k], SIGNS[other, k])
        salt = TaskContext.get().partitionId() % SALTS
        yield from rows(((k, x) for k, x in enumerate(np.split(sums, n_parts)) if x.any()), salt)

    def add(batches):
        sums = {}
        for batch in batches:
            for part, salt, more in zip(*(batch[c].to_pylist() for c in ("part", "salt", "sums"))):
                more = np.frombuffer(zlib.decompress(more), np.int64)
                sums[part, salt] = sums[part, salt] + more if (part, salt) in sums else more
        for (part, salt), total in sums.items():
            yield from rows([(part, total)], salt)

    counted = texts.select(F.col(text_col).cast("binary")).where(F.col(text_col).isNotNull()).mapInArrow(count, schema)
    salted = counted.repartition("part", "salt").mapInArrow(add, schema).withColumn("salt", F.lit(0).cast("long"))
    table = np.zeros((n_parts, ROWS_PER_PART * DIMENSIONS))
    for row in salted.repartition("part").mapInArrow(add, schema).collect():
        table[row["part"]] = np.frombuffer(zlib.decompress(row["sums"]), np.int64)
    table = table.reshape(-1, DIMENSIONS)
    return (table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1)).astype(np.float32)


def pooled(vectors: np.ndarray, texts: pa.Array) -> np.ndarray:
    """For each text the means of its words' vectors, their squares and their products with the next; zeros without words."""
    sums, sizes = np.zeros((len(texts), 3, DIMENSIONS)), np.zeros(len(texts))
    for number, owner, piece in word_numbers(texts):
        found = vectors[number]
        first = np.flatnonzero(np.diff(piece, prepend=-1))
        for text, start, end in zip(owner[first].tolist(), first.tolist(), [*first[1:].tolist(), len(piece)]):
            x = found[start:end]
            sums[text] += x.sum(axis=0), np.einsum("ij,ij->j", x, x), np.einsum("ij,ij->j", x[1:], x[:-1])
            sizes[text] += end - start
    return sums.reshape(len(texts), -1) / np.maximum(sizes, 1)[:, None]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class QualityModel:
    """Word vectors, the network's weights and the temperature its outputs are divided by."""

    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def raw(self, features: np.ndarray) -> np.ndarray:
        first, first_bias, second, second_bias = self.weights
        return np.tanh((features - self.centre) / self.scale @ first + first_bias) @ second + second_bias

    def scores(self, texts: pa.Array) -> np.ndarray:
        return _sigmoid(self.raw(pooled(self.vectors, texts)) / self.temperature)


def fit(vectors: np.ndarray, features: np.ndarray, labels: np.ndarray, *, hidden: int = 32, steps: int = 600,
        batch: int = 512, rate: float = 0.01, decay: float = 1e-3, seed: int = 7) -> QualityModel:
    """Trains the network on four fifths of the rows and the temperature on the others."""
    rng = np.random.default_rng(seed)
    aside = np.arange(len(labels)) % 5 == 4
    x, y = features[~aside], labels[~aside]
    model = QualityModel(vectors, x.mean(axis=0), x.std(axis=0) + 1e-6, [
        rng.standard_normal((x.shape[1], hidden)) / np.sqrt(x.shape[1]), np.zeros(hidden),
        rng.standard_normal(hidden) / np.sqrt(hidden), np.zeros(1)])
    x = (x - model.centre) / model.scale
    means, squares = [np.zeros_like(w) for w in model.weights], [np.zeros_like(w) for w in model.weights]
    for step in range(1, steps + 1):
        drawn = rng.integers(len(x), size=batch)
        first, first_bias, second, second_bias = model.weights
        inner = np.tanh(x[drawn] @ first + first_bias)
        error = (_sigmoid(inner @ second + second_bias) - y[drawn]) / batch
        back = error[:, None] * second * (1 - inner * inner)
        gradients = [x[drawn].T @ back + decay * first, back.sum(axis=0), inner.T @ error + decay * second, error.sum(keepdims=True)]
        now = rate * (1 - 0.95 * step / steps)
        for w, g, m, v in zip(model.weights, gradients, means, squares):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= now * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    if aside.any():
        raw, y = model.raw(features[aside]), labels[aside]
        choices = np.geomspace(0.25, 8, 61)
        # With a wrong label more on each side, no set of rows asks for endless confidence.
        losses = [np.logaddexp(0, np.where(y == 1, -raw, raw) / t).sum() + np.logaddexp(0, np.abs(raw).mean() / t) for t in choices]
        model.temperature = float(choices[np.argmin(losses)])
    return model


def train(corpus: DataFrame, labelled: DataFrame, *, text_col: str = "text", label_col: str = "label",
          most_rows: int = 20_000) -> QualityModel | None:
    """A model with word vectors of the whole ``corpus``, trained on about ``most_rows`` labelled texts at most.

    Labels are 1 for good and 0 for bad texts. Rows are drawn by a hash of the text; copies of a
    text with the same label count once. Rows without label or text teach nothing; without any
    other row there is no model.
    """
    rows = labelled.select(F.col(text_col).cast("binary").alias("text"), F.col(label_col).cast("double").alias("label"))
    rows = rows.where(F.col("text").isNotNull() & F.col("label").isNotNull()).withColumn("key", F.xxhash64("text"))
    n = rows.count()
    if n == 0:
        return None
    if n > most_rows:
        rows = rows.where(F.pmod(F.xxhash64(F.lit(3), "key"), F.lit(1_000_003)) < most_rows / n * 1_000_003)
    vectors = word_vectors(corpus, text_col)

    def features(batches):
        for batch in batches:
            found = pooled(vectors, batch["text"])
            yield pa.RecordBatch.from_arrays([batch["key"], batch["label"], pa.array([x.tobytes() for x in found], pa.binary())],
                                             names=["key", "label", "features"])

    sample = written(rows.mapInArrow(features, "key long, label double, features binary").distinct(), "quality-sample")
    sample = sample.orderBy("key", "label").limit(2 * most_rows).collect()
    if not sample:
        return None
    return fit(vectors, np.array([np.frombuffer(r["features"]) for r in sample]), np.array([r["label"] for r in sample]))


def quality(model: QualityModel | None, text: Column) -> Column:
    """The probability that a text is a good one; null and empty texts get that of no words.

    Without a model every text gets 0.5.
    """
    if model is None:
        return F.lit(0.5)

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    return F.arrow_udf(score, "double")(F.coalesce(text, F.lit("")).cast("binary"))
