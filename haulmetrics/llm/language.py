"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads a text's UTF-8 bytes in windows, once forwards and once backwards, and gives
every position a probability for each language. A document's probabilities are the means over
all its positions. Training is plain numpy: cross-entropy at every position, backpropagation
through time over the whole window, Adam steps.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
WINDOW = 64
PAD = 256
HIDDEN = 8


def _direction(codes, table, across, keep=None):
    """States (steps, windows, hidden) of one gated recurrent layer over codes (steps, windows).

    ``table`` holds what a byte adds to the update gate, the reset gate and the new state,
    ``across`` what the previous state does. Gates are linear between 0 and 1. Each part is an
    array of its own, so that all work runs over contiguous memory.
    """
    states = np.empty((*codes.shape, across.shape[-1]), np.float32)
    h = np.zeros_like(states[0])
    for t, code in enumerate(codes):
        gates = []
        for part in (0, 1):
            gate = h @ across[part]
            gate += table[part].take(code, axis=0)
            np.clip(gate, 0, 1, out=gate)
            gates.append(gate)
        z, r = gates
        a = h @ across[2]
        new = a * r
        new += table[2].take(code, axis=0)
        np.tanh(new, out=new)
        if keep is not None:
            keep.append((h, z, r, a, new))
        h = np.subtract(h, new, out=states[t])
        h *= z
        h += new
    return states


def _direction_gradients(codes, across, kept, d_states):
    """Gradients of one layer's table and recurrent weights for the gradient of each of its states."""
    d_across, carried = np.zeros_like(across), np.zeros_like(d_states[0])
    parts = np.empty((3, *d_states.shape), np.float32)
    for t in range(len(codes) - 1, -1, -1):
        before, z, r, a, new = kept[t]
        d = d_states[t] + carried
        d_new = d * (1 - z) * (1 - new * new)
        d_z = d * (before - new) * ((z > 0) & (z < 1))
        d_r = d_new * a * ((r > 0) & (r < 1))
        parts[:, t] = d_z, d_r, d_new
        carried = d * z
        for part, d_part in enumerate((d_z, d_r, d_new * r)):
            d_across[part] += before.T @ d_part
            carried += d_part @ across[part].T
    # What a byte adds gets the sum over all positions that hold the byte.
    order = np.argsort(codes, axis=None, kind="stable")
    present, starts = np.unique(codes.ravel()[order], return_index=True)
    d_table = np.zeros((3, PAD + 1, across.shape[-1]), np.float32)
    d_table[:, present] = np.add.reduceat(parts.reshape(3, -1, across.shape[-1])[:, order], starts, axis=1)
    return d_table, d_across


def _softmax(scores):
    scores -= scores.max(axis=-2, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=-2, keepdims=True)
    return scores


@dataclass
class LanguageModel:
    """Languages and weights: a table per byte and the recurrent weights of both directions, the output layer."""

    languages: list[str]
    weights: list[np.ndarray]

    def positions(self, codes: np.ndarray) -> np.ndarray:
        """Probabilities (steps, languages, windows) for codes (steps, windows); 256 stands for no byte."""
        table_f, across_f, table_b, across_b, out, bias = self.weights
        hidden = across_f.shape[-1]
        scores = np.matmul(out[:, :hidden], _direction(codes, table_f, across_f).transpose(0, 2, 1))
        scores += np.matmul(out[:, hidden:], _direction(codes[::-1], table_b, across_b).transpose(0, 2, 1))[::-1]
        scores += bias
        return _softmax(scores)


def fit(texts: list[bytes], labels: list[str], *, hidden: int = HIDDEN, steps: int = 240, batch: int = 256,
        rate: float = 0.02, seed: int = 5) -> LanguageModel:
    """Trains the network on text windows of up to 64 bytes, drawing the languages equally often."""
    languages = sorted(set(labels))
    rng = np.random.default_rng(seed)
    codes = np.full((WINDOW, len(texts)), PAD, np.intp)
    for k, text in enumerate(texts):
        codes[: len(text[:WINDOW]), k] = np.frombuffer(text[:WINDOW], np.uint8)
    label = np.searchsorted(languages, labels)
    of = [np.flatnonzero(label == k) for k in range(len(languages))]
    sizes = [(3, PAD + 1, hidden), (3, hidden, hidden)] * 2 + [(len(languages), 2 * hidden), (len(languages), 1)]
    weights = [(rng.standard_normal(s) * 0.3).astype(np.float32) for s in sizes]
    weights[-1][:] = 0
    for table in (weights[0], weights[2]):
        table[:2] += 0.5
    model = LanguageModel(languages, weights)
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        kind = rng.integers(len(languages), size=batch)
        drawn = np.array([rng.choice(of[k]) for k in kind])
        x = codes[:, drawn].copy()
        # Half of the windows are cut short, as short texts and the ends of long ones are.
        x[np.arange(WINDOW)[:, None] >= np.where(rng.random(batch) < 0.5, WINDOW, rng.integers(4, WINDOW, batch))] = PAD
        table_f, across_f, table_b, across_b, out, bias = weights
        kept_f, kept_b = [], []
        forward = _direction(x, table_f, across_f, kept_f)
        backward = _direction(x[::-1], table_b, across_b, kept_b)[::-1]
        states = np.concatenate([forward, backward], axis=2)
        d = _softmax(np.matmul(out, states.transpose(0, 2, 1)) + bias)
        d[:, kind, np.arange(batch)] -= 1
        d *= (x != PAD)[:, None, :]
        d /= max(1, (x != PAD).sum())
        d_states = np.matmul(d.transpose(0, 2, 1), out)
        grads = [*_direction_gradients(x, across_f, kept_f, d_states[..., :hidden]),
                 *_direction_gradients(x[::-1], across_b, kept_b, d_states[::-1, :, hidden:]),
                 np.matmul(d, states).sum(axis=0), d.sum(axis=(0, 2))[:, None]]
        now = rate * (1 - 0.9 * step / steps)
        for w, g, m, v in zip(weights, grads, first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= now * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-7)
    return model


def train(labelled: DataFrame, *, text_col: str = "text", lang_col: str = "lang", per_language: int = 2000,
          **options) -> LanguageModel | None:
    """A model from a bounded sample: about ``per_language`` windows of 64 characters for each language.

    Texts are drawn by a hash and a window by a second hash, so the sample doesn't depend on
    partitions. Copies of a text count once, so they take no other text's place. Every language is
    learned. Rows without text, letter or language teach nothing; without any other row there is
    no model.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where(
        F.col("lang").isNotNull() & has_letter(F.col("text")))
    key = F.xxhash64("text")
    counts = {r["lang"]: r["count"] for r in rows.select("lang", key.alias("key")).distinct().groupBy("lang").count()
              .orderBy(F.desc("count"), "lang").collect()}
    if not counts:
        return None
    parts = F.create_map(*[F.lit(v) for k, n in counts.items() for v in (k, min(1.0, per_language / n))])
    dice = F.pmod(F.xxhash64(F.lit(1), "text"), F.lit(1_000_003)) / 1_000_003
    start = F.pmod(F.xxhash64(F.lit(2), "text"), F.greatest(F.length("text") - WINDOW, F.lit(0)) + 1) + 1
    sample = (rows.where(F.col("lang").isin(list(counts)) & (dice < F.element_at(parts, F.col("lang"))))
              .select("lang", key.alias("key"), F.substr("text", start.cast("int"), F.lit(WINDOW)).alias("window")).distinct()
              .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("key", "window")))
              .where(F.col("place") <= 2 * per_language).orderBy("lang", "window").collect())
    sample = [r for r in sample if r["window"].strip()]
    if not sample:
        return None
    return fit([r["window"].encode() for r in sample], [r["lang"] for r in sample], **options)


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def pooled(model: LanguageModel, texts: pa.Array, windows_at_once: int = 4096) -> tuple[np.ndarray, np.ndarray]:
    """Mean probabilities (texts, languages), and counts of positions that each language is the likeliest at."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    lengths = np.diff(offsets)
    pieces = -(-lengths // WINDOW)
    text_of = np.repeat(np.arange(len(texts)), pieces)
    number = np.arange(len(text_of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = offsets[text_of] + number * WINDOW
    sizes = np.minimum(WINDOW, offsets[text_of + 1] - starts)
    sums = np.zeros((len(texts), len(model.languages)))
    counts = np.zeros((len(texts), len(model.languages)), np.int64)
    steps = np.arange(WINDOW)[:, None]
    for k in range(0, len(starts), windows_at_once):
        start, size, owner = (x[k: k + windows_at_once] for x in (starts, sizes, text_of))
        inside = steps < size
        codes = np.where(inside, data[np.minimum(start + steps, len(data) - 1)], PAD).astype(np.intp)
        chances = model.positions(codes)
        chances *= inside[:, None, :]
        best = chances.max(axis=1)
        np.add.at(sums, owner, chances.sum(axis=0).T)
        likeliest = ((chances == best[:, None, :]) & inside[:, None, :]).sum(axis=0)
        np.add.at(counts, owner, likeliest.T)
    return sums / np.maximum(lengths, 1)[:, None], counts


def language(model: LanguageModel | None, text: Column) -> Column:
    """A struct for each text: ``lang`` (a learned language), ``score`` (0 to 1) and ``share``.

    ``score`` is the language's mean probability over all positions of the text, ``share`` the
    part of the positions at which it is the likeliest one; a low share marks mixed texts. A
    text that is null or has no letter, and any text if there is no model, is ``und`` with
    score and share 0.
    """
    nothing = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"), F.lit(0.0).alias("share"))
    if model is None:
        return nothing

    @F.arrow_udf("lang string, score double, share double")
    def label(texts: pa.Array) -> pa.Array:
        chances, counts = pooled(model, texts)
        best = chances.argmax(axis=1)
        rows = np.arange(len(best))
        share = counts[rows, best] / np.maximum(counts.sum(axis=1), 1)
        return pa.StructArray.from_arrays(
            [pa.array(np.array(model.languages, object)[best], pa.string()),
             pa.array(np.clip(chances[rows, best], 0.0, 1.0)), pa.array(np.clip(share, 0.0, 1.0))],
            names=["lang", "score", "share"])

    return F.when(has_letter(text), label(text.cast("binary"))).otherwise(nothing)
