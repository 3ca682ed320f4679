"""Stretches of a text that repeat themselves word by word, found in tiles of every scale.

A run is a stretch of words with a smallest period q: words q apart are the same. It is at
least 24 words and three periods long and can't be made longer on either side.

Periods are searched by octaves. For an octave every text gets boundaries at a spacing of about
its shortest period, and each boundary has a tile: the words around it, overlapping the next
tiles. A run that belongs to the octave covers a boundary and the whole block of words behind
it, and repeats this block one period later. So only tiles whose block comes back at a distance
within the octave go on; hashes of blocks, doubled from octave to octave, tell which.

Tiles are rows of their own, dealt out to all tasks, and each is solved by itself: two
Z-functions give for every period how far the words on both sides of the boundary repeat. What
a tile finds ends where the tile ends. Spark gathers these fragments by text and period, and
joins those that touch to whole runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulmetrics.llm.common import free_names, word_slices, written

LEAST_WORDS = 24
LEAST_PERIODS = 3
# With boundaries 8 words apart, every run of 24 words covers one and the 8 words behind it.
LEAST_SPACING = 8
MIX = np.uint64(0x9E3779B97F4A7C15)
RUNS = "array<struct<start:bigint,period:bigint,length:bigint>>"


def slices(texts: pa.Array, size: int = 1 << 17) -> Iterator[tuple[int, pa.Array]]:
    """``texts`` in slices of about ``size`` bytes, each with the number of its first text."""
    total = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    cuts = np.flatnonzero(np.diff(total // size, prepend=-1, append=-1)).tolist()
    for start, end in pairwise(cuts):
        yield start, texts[start:end]


def word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A number for each word of all texts, the same for the same words, and where each text's words begin and end.

    Texts are binary. The numbers of one text follow those of the text before it.
    """
    as_text = pc.cast(pc.fill_null(texts, b""), options=pc.CastOptions(pa.string(), allow_invalid_utf8=True))
    words = pc.ascii_split_whitespace(as_text)
    # Blanks at the ends of a text split off empty words.
    filled = pc.greater(pc.binary_length(words.flatten()), 0).to_numpy(zero_copy_only=False)
    ends = np.concatenate([[0], np.cumsum(filled)])[words.offsets.to_numpy() - words.offsets[0].as_py()]
    return words.flatten().dictionary_encode().indices.to_numpy()[filled], ends


def numbered_by_text(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """``codes`` with numbers that start at 0 in every text, so that they take less room in a shuffle."""
    texts = np.arange(len(ends) - 1) << 32
    sizes = np.diff(ends)
    words, number = np.unique(np.repeat(texts, sizes) | codes, return_inverse=True)
    return (number - np.repeat(np.searchsorted(words, texts), sizes)).astype(np.int32)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x * MIX
    return x ^ (x >> np.uint64(29))


def repeated_blocks(codes: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per octave its shortest period, and text and boundary of all blocks that come back at a distance within it.

    ``codes`` are the words' numbers of several texts, one text after another, and ``ends`` where they begin and end.
    The octaves are 1 to 7, 8 to 15, 16 to 31 and so on, up to a third of the longest text.
    """
    starts, ends = ends[:-1], ends[1:]
    sizes = ends - starts
    longest, width = sizes.max(initial=0), 1
    if longest < LEAST_WORDS:
        return
    hashes = _mixed(codes.astype(np.uint64) + np.uint64(1))
    low, high = 1, LEAST_SPACING
    while low * LEAST_PERIODS <= longest:
        spacing = max(low, LEAST_SPACING)
        while width < spacing:
            hashes = _mixed(hashes[:-width] * np.uint64(3) + hashes[width:])
            width *= 2
        n_boundaries = np.where(sizes >= max(LEAST_WORDS, low * LEAST_PERIODS), (sizes - width) // spacing + 1, 0)
        text = np.repeat(np.arange(len(sizes)), n_boundaries)
        boundary = (np.arange(len(text)) - np.repeat(np.cumsum(n_boundaries) - n_boundaries, n_boundaries)) * spacing
        at = starts[text] + boundary
        # Block hashes are odd, so the zeros behind the end equal none of them.
        blocks = np.concatenate([hashes | np.uint64(1), np.zeros(2 * high, np.uint64)])
        # A row for each boundary: the blocks at distances ``low`` to ``high - 1``.
        same = sliding_window_view(blocks, high - low)[at + low] == blocks[at, None]
        k, distance = np.divmod(np.flatnonzero(same), high - low)
        # What comes back in the next text doesn't count.
        k = np.unique(k[at[k] + low + distance + width <= ends[text[k]]])
        yield low, text[k], boundary[k]
        low, high = high, 2 * high


def first_word(low: int, boundary: int) -> int:
    """Where the tile around a boundary begins."""
    return max(0, boundary - max(low, LEAST_SPACING))


def tiles(codes: np.ndarray, ends: np.ndarray | None = None) -> Iterator[tuple[int, int, int, np.ndarray, int]]:
    """Tiles that may hold a part of a run: shortest period, boundary, first word, the words' numbers and the text.

    ``codes`` are those of one text, or of several with ``ends`` as in ``repeated_blocks``.
    """
    ends = np.array([0, len(codes)]) if ends is None else ends
    for low, texts, boundaries in repeated_blocks(codes, ends):
        spacing = max(low, LEAST_SPACING)
        for text, boundary in zip(texts.tolist(), boundaries.tolist()):
            first = first_word(low, boundary)
            start, end = ends[text], ends[text + 1]
            yield low, boundary, first, codes[start + first: min(start + boundary + 4 * spacing, end)], text


def z_function(x: list[int], places: int) -> list[int]:
    """For the first ``places`` of ``x``, how many items from there on are those that ``x`` starts with."""
    n = len(x)
    z = [0] * min(places, n)
    z[0] = n
    left = right = 0
    for i in range(1, len(z)):
        k = z[i - left] if i < right else 0
        if i + k >= right:
            k = max(0, right - i)
            while i + k < n and x[k] == x[i + k]:
                k += 1
            left, right = i, i + k
        z[i] = k
    return z


def fragments(low: int, boundary: int, first: int, words: list[int]) -> Iterator[tuple[int, int, int]]:
    """Period, start and end of the stretches around a boundary whose words equal those one period later."""
    spacing = max(low, LEAST_SPACING)
    high = max(2 * low, LEAST_SPACING)
    at = boundary - first
    ahead = z_function(words[at:], high)
    found = [p for p in range(low, len(ahead)) if ahead[p] >= spacing]
    if not found:
        return
    # What is repeated with a period that divides p is a run of that shorter period.
    reach = list(accumulate((q + ahead[q] for q in range(1, found[-1])), max, initial=0))
    found = [p for p in found if reach[min(ahead[p], p - 1)] < p + ahead[p]]
    if not found:
        return
    before = words[:at][::-1]
    behind = z_function([*before, -1, *words[: at + found[-1]][::-1]], at + 2 + found[-1] - found[0])
    for p in found:
        yield p, boundary - behind[at + 1 + found[-1] - p], boundary + ahead[p]


def periodic_runs(texts: DataFrame, keys: list[str], text_col: str = "text") -> DataFrame:
    """One row per run of every text: ``keys``, ``start`` (word number from 0), ``period`` and ``length``.

    Rows with the same keys must have the same text; they give its runs once. Words are
    separated by blanks. Null, empty and short texts have no runs. One text's words must fit
    in a task's memory; its tiles are spread over tasks.
    """
    fields = [texts.schema[k] for k in keys]
    key_ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)

    def cut(batches):
        for batch in batches:
            owner, rows, size = [], [], 0
            # Tiles of the same text are much alike. In short slices they stay close, which packs better in the shuffle.
            for start, texts in slices(batch[text_col], 1 << 15):
                codes, ends = word_codes(texts)
                for *tile, text in tiles(numbered_by_text(codes, ends), ends):
                    owner.append(start + text)
                    rows.append(tile)
                    size += len(tile[3])
                    if size > 1 << 20:
                        yield tile_batch(batch, owner, rows)
                        owner, rows, size = [], [], 0
            if rows:
                yield tile_batch(batch, owner, rows)

    def tile_batch(batch, owner, rows):
        low, boundary, _, words = zip(*rows)
        return pa.RecordBatch.from_arrays(
            [*(batch[k].take(pa.array(owner)) for k in keys), pa.array(low, pa.int64()), pa.array(boundary, pa.int64()),
             pa.array([x.tobytes() for x in words], pa.binary())],
            names=[*keys, "low", "boundary", "words"])

    def solve(batches):
        for batch in batches:
            owner, found = [], []
            rows = zip(*(batch[c].to_pylist() for c in ("low", "boundary", "words")))
            for k, (low, boundary, words) in enumerate(rows):
                for fragment in fragments(low, boundary, first_word(low, boundary), np.frombuffer(words, np.int32).tolist()):
                    owner.append(k)
                    found.append(fragment)
            if found:
                yield pa.RecordBatch.from_arrays(
                    [*(batch[k].take(pa.array(owner)) for k in keys), *(pa.array(x, pa.int64()) for x in zip(*found))],
                    names=[*keys, "period", "start", "stop"])

    cut_up = texts.select(*keys, F.col(text_col).cast("binary").alias(text_col)).mapInArrow(
        cut, f"{key_ddl}, low long, boundary long, words binary")
    parts = cut_up.repartition(*keys, "low", "boundary").mapInArrow(solve, f"{key_ddl}, period long, start long, stop long")
    in_order = Window.partitionBy(*keys, "period").orderBy("start", "stop")
    reached = F.max("stop").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    joined = (parts.withColumn("opens", F.when(F.col("start") <= reached, 0).otherwise(1))
              .withColumn("run", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
              .groupBy(*keys, "period", "run").agg(F.min("start").alias("start"), F.max("stop").alias("stop")))
    length = F.col("stop") - F.col("start") + F.col("period")
    return (joined.select(*keys, "start", "period", length.alias("length"))
            .where(F.col("length") >= F.greatest(F.lit(LEAST_WORDS), LEAST_PERIODS * F.col("period"))))


def may_repeat(texts: pa.Array) -> pa.Array:
    """Whether a text has any tile that may hold a part of a run."""
    found = np.zeros(len(texts), bool)
    for start, part in slices(texts):
        for _, text, _ in repeated_blocks(*word_codes(part)):
            found[start + text] = True
    return pa.array(found)


def with_runs(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, str]:
    """``docs`` with the runs of every text as an array by start, then period, and that column's name.

    The column is ``runs``, with underscores in front if ``docs`` has one of that name. Texts without
    runs, null and empty ones among them, have an empty array. Rows may repeat, and ids too.

    Only the texts with suspicious tiles are written, cut up and joined with their runs. All
    others go straight to the result, so few texts are shuffled at any size.
    """
    runs, text_key, own_id, own_key = free_names(docs, "runs", "text_key", "run_id", "run_key")
    suspicious = F.arrow_udf(may_repeat, "boolean")(F.col(text_col).cast("binary"))
    keyed = written(docs.where(suspicious).withColumn(text_key, F.xxhash64(F.col(text_col))), "repeating-texts")
    narrow = keyed.select(F.col(id_col).alias("id"), F.col(text_key).alias("key"), F.col(text_col).alias("text"))
    found = periodic_runs(narrow, ["id", "key"]).groupBy(F.col("id").alias(own_id), F.col("key").alias(own_key)).agg(
        F.array_sort(F.collect_list(F.struct("start", "period", "length"))).alias(runs))
    joined = keyed.join(found, F.col(id_col).eqNullSafe(F.col(own_id)) & (F.col(text_key) == F.col(own_key)), "left")
    columns = [F.col(f"`{c}`") for c in docs.columns]
    nothing = F.array().cast(RUNS)
    return (docs.where(~suspicious).select(*columns, nothing.alias(runs))
            .union(joined.select(*columns, F.coalesce(runs, nothing).alias(runs)))), runs


def without_repeats(text: pa.Array, runs: pa.Array) -> pa.Array:
    """The words of each text joined by single spaces, of every run only its first period."""
    parts = [pa.array([], pa.binary())]
    for start, part in slices(text):
        out = []
        for value, found in zip(part, runs[start: start + len(part)]):
            words = [word for words in word_slices(value.as_py() or b"") for word in words]
            if len(found):
                kept = np.ones(len(words), bool)
                for run in found.as_py():
                    kept[run["start"] + run["period"]: run["start"] + run["length"]] = False
                words = [words[k] for k in np.flatnonzero(kept)]
            out.append(b" ".join(words))
        parts.append(pa.array(out, pa.binary()))
    return pa.concat_arrays(parts).cast(pa.string())


def collapsed(text: Column, runs: Column) -> Column:
    """``text`` with every run cut down to its first period, as words joined by single spaces; never null."""
    return F.arrow_udf(without_repeats, "string")(text.cast("binary"), runs)
